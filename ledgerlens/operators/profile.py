"""Summary counts describing a ledger's size and shape, one row per metric."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import month_start


def _stacked(df: DataFrame, metrics: dict[str, F.Column]) -> DataFrame:
    """One aggregate pass over ``df`` computing every metric, stacked into (metric, value) rows."""
    one = df.agg(*[value.cast("bigint").alias(name) for name, value in metrics.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in metrics)
    return one.selectExpr(f"stack({len(metrics)}, {pairs}) as (metric, value)")


def ledger_profile(users: DataFrame, stocks: DataFrame, trades: DataFrame, fiat: DataFrame) -> DataFrame:
    """(metric, value) rows: table sizes, distinct ids and months, tied and untimed trades.

    Plain counts share one aggregate pass per table and every distinct count is a
    partially aggregated distinct; tied_trades counts rows whose
    (stock_id, executed_at) is shared, from a grouped count rather than a self-join.
    """
    timed = F.col("executed_at").isNotNull()
    ties = trades.where(timed).groupBy("stock_id", "executed_at").agg(F.count(F.lit(1)).alias("_n"))
    traders = trades.select(F.col("user_id").alias("id")).distinct()
    parts = [
        _stacked(users, {"users": F.count(F.lit(1))}),
        _stacked(users.join(traders, "id", "left_semi"), {"users_with_trades": F.count(F.lit(1))}),
        _stacked(stocks, {"stocks": F.count(F.lit(1)), "company_names": F.count_distinct("company_name")}),
        _stacked(trades, {"trade_rows": F.count(F.lit(1)), "untimed_trades": F.count(F.when(~timed, 1))}),
        # Each distinct count gets its own pass: several in one aggregate would expand every row.
        _stacked(trades.select("id").distinct(), {"trade_ids": F.count("id")}),
        _stacked(
            trades.where(timed).select(month_start("executed_at").alias("_m")).distinct(), {"trade_months": F.count("_m")}
        ),
        _stacked(fiat, {"cash_rows": F.count(F.lit(1))}),
        _stacked(ties, {"tied_trades": F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))}),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
