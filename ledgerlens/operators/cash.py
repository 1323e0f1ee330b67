"""Point-in-time cash balances from the cash ledger and the trade ledger.

Balance = exact 'DEPOSIT' amounts - other cash amounts + exact 'SELL' values - exact
'BUY' values, over rows timed at or before the cutoff (NULL times never count). Both
ledgers are reduced to (user_id, delta) rows, unioned and summed with partial
aggregation, so a hot account never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions import cash_delta, trade_cash_delta, ts_literal
from ledgerlens.functions.ledger import resolve_cutoff

BALANCE_TYPE = DecimalType(32, 2)


def cash_flows(fiat: DataFrame, trades: DataFrame, user_id=None, cutoff=None, time_name: str | None = None) -> DataFrame:
    """(user_id, delta[, time]) rows of both ledgers with a non-NULL time at or before ``cutoff``."""
    f = fiat.where(F.col("created_at").isNotNull())
    t = trades.where(F.col("executed_at").isNotNull())
    if user_id is not None:
        f = f.where(F.col("user_id") == F.lit(user_id))
        t = t.where(F.col("user_id") == F.lit(user_id))
    if cutoff is not None:
        f = f.where(F.col("created_at") <= ts_literal(cutoff))
        t = t.where(F.col("executed_at") <= ts_literal(cutoff))
    f_cols = ["user_id", cash_delta().cast(DecimalType(21, 2)).alias("delta")]
    t_cols = ["user_id", trade_cash_delta().alias("delta")]
    if time_name:
        f_cols.append(F.col("created_at").alias(time_name))
        t_cols.append(F.col("executed_at").alias(time_name))
    return f.select(*f_cols).unionByName(t.select(*t_cols))


def _balances(flows: DataFrame) -> DataFrame:
    return flows.groupBy("user_id").agg(F.sum("delta").alias("_sum"))


def _with_accounts(accounts: DataFrame, sums: DataFrame, cutoff) -> DataFrame:
    named = accounts.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    return named.join(sums, "user_id", "left").select(
        "user_id",
        "user_name",
        F.coalesce(F.col("_sum"), F.lit(0)).cast(BALANCE_TYPE).alias("total_fiat_balance"),
        ts_literal(cutoff).alias("calculated_at"),
    )


def cash_balance_all_users(users: DataFrame, fiat: DataFrame, trades: DataFrame, cutoff=None) -> DataFrame:
    """Balance of every users row at ``cutoff`` (default: now): (user_id, user_name, total_fiat_balance, calculated_at)."""
    cutoff = resolve_cutoff(cutoff)
    return _with_accounts(users, _balances(cash_flows(fiat, trades, cutoff=cutoff)), cutoff)


def cash_balance(users: DataFrame, fiat: DataFrame, trades: DataFrame, user_id, cutoff=None) -> DataFrame:
    """Balance of one account at ``cutoff`` (default: now); no row when the account is not in users."""
    cutoff = resolve_cutoff(cutoff)
    sums = _balances(cash_flows(fiat, trades, user_id=user_id, cutoff=cutoff))
    return _with_accounts(users.where(F.col("id") == F.lit(user_id)), sums, cutoff)


def negative_balance_accounts(users: DataFrame, fiat: DataFrame, trades: DataFrame, cutoff=None) -> DataFrame:
    """Accounts whose balance at ``cutoff`` (default: now) is below zero."""
    return (
        cash_balance_all_users(users, fiat, trades, resolve_cutoff(cutoff))
        .where(F.col("total_fiat_balance") < 0)
        .select("user_id", "user_name", "total_fiat_balance")
    )


def month_starts(first_month, last_month) -> list[_dt.datetime]:
    """Midnight on the first day of every month from ``first_month`` through ``last_month``."""
    def parse(v):
        if isinstance(v, str):
            v = _dt.datetime.fromisoformat(v)
        return _dt.datetime(v.year, v.month, 1)

    cur, last = parse(first_month), parse(last_month)
    out = []
    while cur <= last:
        out.append(cur)
        cur = _dt.datetime(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return out


def cash_balance_history(users: DataFrame, fiat: DataFrame, trades: DataFrame, first_month, last_month) -> DataFrame:
    """Balance of every account at 00:00 on the first of every month in the range.

    Each ledger row goes to the first month start at or after its time and is summed per
    (account, month) with partial aggregation. Those sums and one marker row per (users
    row, month) then meet in a single running-sum window per account, ordered by month
    with the sums first, so each account's window holds at most two rows per month and
    never a whole ledger; no join is needed.
    """
    months = month_starts(first_month, last_month)
    if not months:
        raise ValueError("first_month is after last_month")
    first, last = ts_literal(months[0]), ts_literal(months[-1])
    flows = cash_flows(fiat, trades, cutoff=months[-1], time_name="ts")
    start = F.trunc(F.to_date("ts"), "month").cast("timestamp_ntz")
    bucket = (
        F.when(F.col("ts") <= first, first)
        .when(F.col("ts") == start, start)
        .otherwise(F.add_months(start, 1).cast("timestamp_ntz"))
    )
    sums = (
        flows.groupBy("user_id", bucket.alias("as_of"))
        .agg(F.sum("delta").alias("_delta"))
        .withColumn("_marker", F.lit(False))
    )
    markers = users.select(
        F.col("id").alias("user_id"),
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("as_of"),
        F.lit(None).cast(sums.schema["_delta"].dataType).alias("_delta"),
        F.lit(True).alias("_marker"),
    )
    running = (
        Window.partitionBy("user_id").orderBy("as_of", "_marker").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sums.unionByName(markers)
        .withColumn("_balance", F.sum("_delta").over(running))
        .where(F.col("_marker"))
        .select(
            "user_id",
            "as_of",
            F.coalesce(F.col("_balance"), F.lit(0)).cast(BALANCE_TYPE).alias("total_fiat_balance"),
        )
    )
