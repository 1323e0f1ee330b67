"""Positions: net shares per account and listing, rollups per company, position states.

Trades are signed by type (+quantity for an exact 'BUY', -quantity otherwise) and summed
with Spark's partial aggregation, so a hot account is pre-summed inside every map task
before the shuffle. The 60-row listings table is joined map-side once its size is
checked; a large listings table falls back to aggregating first and joining after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import signed_quantity, ts_literal
from ledgerlens.operators.common import is_small

ROLLUP_TOTAL = "TOTAL"


def _signed_trades(trades: DataFrame, user_id=None, cutoff=None) -> DataFrame:
    t = trades
    if user_id is not None:
        t = t.where(F.col("user_id") == F.lit(user_id))
    if cutoff is not None:
        t = t.where(F.col("executed_at") <= ts_literal(cutoff))
    return t.select("user_id", "stock_id", signed_quantity().alias("q"))


def _positions_by_listing(trades: DataFrame, stocks: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of signed quantity per ``keys`` + (ticker, company_name) of listed stocks."""
    listings = stocks.select(F.col("id").alias("stock_id"), "ticker", "company_name")
    names = [*keys, "ticker", "company_name"]
    if is_small(stocks):
        joined = trades.join(F.broadcast(listings), "stock_id")
        return joined.groupBy(*names).agg(F.sum("q").alias("stock_balance"))
    pre = trades.groupBy(*keys, "stock_id").agg(F.sum("q").alias("q"))
    return pre.join(listings, "stock_id").groupBy(*names).agg(F.sum("q").alias("stock_balance"))


def holdings(trades: DataFrame, stocks: DataFrame, user_id) -> DataFrame:
    """Long positions of one account: (ticker, company_name, stock_balance > 0), all history."""
    pos = _positions_by_listing(_signed_trades(trades, user_id), stocks, [])
    return pos.where(F.col("stock_balance") > 0)


def holdings_all_users(trades: DataFrame, stocks: DataFrame, cutoff=None) -> DataFrame:
    """Long positions of every account that traded: (user_id, ticker, company_name, stock_balance).

    With ``cutoff`` only trades executed at or before it count (NULL times never do).
    """
    pos = _positions_by_listing(_signed_trades(trades, cutoff=cutoff), stocks, ["user_id"])
    return pos.where(F.col("stock_balance") > 0).select("user_id", "ticker", "company_name", "stock_balance")


def holdings_as_of(trades: DataFrame, stocks: DataFrame, cutoff) -> DataFrame:
    """Long positions of every account as they stood at ``cutoff`` (inclusive)."""
    return holdings_all_users(trades, stocks, cutoff=cutoff)


def short_positions(trades: DataFrame, stocks: DataFrame) -> DataFrame:
    """Net short positions per account and listing; stock_balance is the negative net."""
    pos = _positions_by_listing(_signed_trades(trades), stocks, ["user_id"])
    return pos.where(F.col("stock_balance") < 0).select("user_id", "ticker", "company_name", "stock_balance")


POSITION_STATES = ["long", "closed", "short", "unknown"]


def position_census(trades: DataFrame) -> DataFrame:
    """Count (user_id, stock_id) positions that are long, closed, short or unknown (all-NULL quantity).

    One aggregation to positions, then one global aggregate with conditional counts, so
    all four states are present even when some count is zero.
    """
    nets = _signed_trades(trades).groupBy("user_id", "stock_id").agg(F.sum("q").alias("net"))
    net = F.col("net")
    counts = nets.agg(
        F.count(F.when(net > 0, 1)).alias("long"),
        F.count(F.when(net == 0, 1)).alias("closed"),
        F.count(F.when(net < 0, 1)).alias("short"),
        F.count(F.when(net.isNull(), 1)).alias("unknown"),
    )
    stacked = ", ".join(f"'{s}', `{s}`" for s in POSITION_STATES)
    return counts.selectExpr(f"stack({len(POSITION_STATES)}, {stacked}) as (position_state, positions)")


def _company_sums(trades: DataFrame, stocks: DataFrame, keys: list[str]) -> DataFrame:
    """Signed quantity per ``keys`` + company_name; unknown listings give a NULL company."""
    names = stocks.select(F.col("id").alias("stock_id"), "company_name")
    if is_small(stocks):
        joined = trades.join(F.broadcast(names), "stock_id", "left")
        return joined.groupBy(*keys, "company_name").agg(F.sum("q").alias("stock_balance"))
    pre = trades.groupBy(*keys, "stock_id").agg(F.sum("q").alias("q"))
    return pre.join(names, "stock_id", "left").groupBy(*keys, "company_name").agg(F.sum("q").alias("stock_balance"))


def _rollup_kind() -> F.Column:
    # 0: a named company, 1: trades without a company, 2: the total row.
    return F.when(F.col("company_name").isNull(), F.lit(1)).otherwise(F.lit(0))


def holdings_rollup(trades: DataFrame, stocks: DataFrame, user_id) -> DataFrame:
    """Net shares of one account per company (flat and short kept), then a 'TOTAL' row.

    Ordered by company name in code-point order, then the NULL-company row if any, then
    TOTAL. An account without trades gives exactly ('TOTAL', NULL); the total comes from
    an ungrouped aggregate, which returns its row even on empty input.
    """
    signed = _signed_trades(trades, user_id)
    groups = _company_sums(signed, stocks, []).select("company_name", "stock_balance", _rollup_kind().alias("_kind"))
    total = signed.agg(F.sum("q").alias("stock_balance")).select(
        F.lit(ROLLUP_TOTAL).alias("company_name"), "stock_balance", F.lit(2).alias("_kind")
    )
    return (
        groups.unionByName(total)
        .orderBy("_kind", F.col("company_name").asc_nulls_last())
        .select("company_name", "stock_balance")
    )


def holdings_rollup_all_users(trades: DataFrame, stocks: DataFrame, users: DataFrame) -> DataFrame:
    """holdings_rollup for every account in users or in trades, with a per-account sort_order."""
    sums = _company_sums(_signed_trades(trades), stocks, ["user_id"])
    totals = sums.groupBy("user_id").agg(F.sum("stock_balance").alias("stock_balance"))
    accounts = users.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    total_rows = accounts.join(totals, "user_id", "full").select(
        "user_id", F.lit(ROLLUP_TOTAL).alias("company_name"), "stock_balance", F.lit(2).alias("_kind")
    )
    rows = sums.select("user_id", "company_name", "stock_balance", _rollup_kind().alias("_kind")).unionByName(
        total_rows
    )
    # Each account has at most one row per company plus two, so this window's groups stay small.
    order = Window.partitionBy("user_id").orderBy("_kind", F.col("company_name").asc_nulls_last())
    return rows.select(
        "user_id",
        F.row_number().over(order).cast("int").alias("sort_order"),
        "company_name",
        "stock_balance",
    )
