"""Market analytics over the trade ledger: moving averages, leaderboards, growth, top traders.

None of these needs a window over the whole ledger. Top-k cuts run before any ranking
(a dense rank depends only on larger values, all of which are inside the cut), per-group
limits use ``row_number`` filters that Spark turns into a partial group limit before the
shuffle, and month series are aggregated to one row per month before the ``lag``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions import growth_percentage, month_start, trade_value
from ledgerlens.operators.common import check_limit, global_positions, saved

MOVING_WINDOW = 10
# Up to this many rows a top-k cut runs as a partial top-k in every task; a larger cut
# numbers rows with a distributed sort instead.
TOP_K_IN_TASK = 100_000
# Per-group limits up to this size run as row_number filters, which Spark turns into a
# partial group limit before the shuffle (its default window group limit threshold);
# larger ones use distributed per-group positions.
GROUP_LIMIT_IN_TASK = 1_000


def newest_first():
    return [F.col("executed_at").desc_nulls_first(), F.col("id").desc()]


def _volume_order():
    return [F.col("total_volume").desc_nulls_first(), F.col("user_id").asc()]


def moving_average(trades: DataFrame, stock_id, limit: int = 50) -> DataFrame:
    """The last ``limit`` trades of one listing, newest first, with the 10-trade mean price.

    Trades are ordered by executed_at (NULL last) then id. Only the newest ``limit + 9``
    trades are needed for the means of the newest ``limit``, so they are cut with a
    partial top-k before the small window runs.
    """
    limit = check_limit(limit)
    cols = ["id", "executed_at", "transaction_type", "quantity", "price"]
    listing = trades.where(F.col("stock_id") == F.lit(stock_id)).select(*cols)
    keep = limit + MOVING_WINDOW - 1
    if keep <= TOP_K_IN_TASK:
        recent = listing.orderBy(*newest_first()).limit(keep)
        ranked = recent.withColumn("_pos", F.row_number().over(Window.orderBy(*newest_first())))
    else:
        ranked = global_positions(listing, newest_first(), "_pos").where(F.col("_pos") <= keep)
    frame = Window.orderBy("_pos").rowsBetween(0, MOVING_WINDOW - 1)
    return (
        ranked.withColumn("avg_price_last_10", F.avg("price").over(frame).cast(DecimalType(14, 6)))
        .where(F.col("_pos") <= limit)
        .orderBy("_pos")
        .select("executed_at", "transaction_type", "quantity", "price", "avg_price_last_10")
    )


def moving_average_all_stocks(trades: DataFrame, limit: int = 50) -> DataFrame:
    """moving_average for every listing in one job, with the newest-first ``position``."""
    limit = check_limit(limit)
    cols = ["stock_id", "id", "executed_at", "transaction_type", "quantity", "price"]
    keep = limit + MOVING_WINDOW - 1
    if keep <= GROUP_LIMIT_IN_TASK:
        newest = Window.partitionBy("stock_id").orderBy(*newest_first())
        recent = trades.select(*cols).withColumn("position", F.row_number().over(newest)).where(F.col("position") <= keep)
    else:
        recent = group_positions(trades.select(*cols), ["stock_id"], newest_first(), "position").where(
            F.col("position") <= keep
        )
    frame = Window.partitionBy("stock_id").orderBy("position").rowsBetween(0, MOVING_WINDOW - 1)
    return (
        recent.withColumn("avg_price_last_10", F.avg("price").over(frame).cast(DecimalType(14, 6)))
        .where(F.col("position") <= limit)
        .select(
            "stock_id",
            F.col("position").cast("int").alias("position"),
            "id",
            "executed_at",
            "transaction_type",
            "quantity",
            "price",
            "avg_price_last_10",
        )
    )


def user_volumes(trades: DataFrame, keys=("user_id",)) -> DataFrame:
    """Exact traded money value per key, buys and sells alike; NULL when every product is NULL."""
    return trades.groupBy(*keys).agg(F.sum(trade_value()).alias("total_volume"))


def _named(volumes: DataFrame, users: DataFrame) -> DataFrame:
    names = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    return volumes.join(names, "user_id")


def leaderboard(trades: DataFrame, users: DataFrame, limit: int = 10) -> DataFrame:
    """Known accounts ranked by traded value: (rank, user_id, user_name, total_volume).

    The first ``limit`` rows by (total_volume desc with NULL first, user_id) are cut with a
    partial top-k, then densely ranked by total_volume alone.
    """
    return rank_volumes(user_volumes(trades), users, limit)


def rank_volumes(volumes: DataFrame, users: DataFrame, limit: int = 10) -> DataFrame:
    """Leaderboard from per-account totals (user_id, total_volume), e.g. kept up to date by a stream."""
    limit = check_limit(limit)
    named = _named(volumes, users)
    if limit <= TOP_K_IN_TASK:
        top = named.orderBy(*_volume_order()).limit(limit)
        rank = F.dense_rank().over(Window.orderBy(F.col("total_volume").desc_nulls_first()))
        ranked = top.withColumn("rank", rank.cast("bigint"))
    else:
        # A long board: number the rows and the distinct totals with distributed sorts
        # instead of gathering the cut into one task.
        top = global_positions(named, _volume_order(), "_pos").where(F.col("_pos") <= limit).drop("_pos")
        totals = top.select("total_volume").distinct()
        ranks = global_positions(totals, [F.col("total_volume").desc_nulls_first()], "rank")
        ranked = top.join(ranks, top["total_volume"].eqNullSafe(ranks["total_volume"])).select(
            top["user_id"], top["user_name"], top["total_volume"], ranks["rank"].cast("bigint").alias("rank")
        )
    return ranked.orderBy(*_volume_order()).select("rank", "user_id", "user_name", "total_volume")


def leaderboard_by_stock(trades: DataFrame, users: DataFrame, limit: int = 10) -> DataFrame:
    """The top ``limit`` known accounts by traded value within every listing, densely ranked."""
    limit = check_limit(limit)
    volumes = _named(user_volumes(trades, ("stock_id", "user_id")), users)
    if limit <= GROUP_LIMIT_IN_TASK:
        by_stock = Window.partitionBy("stock_id").orderBy(*_volume_order())
        top = volumes.withColumn("_n", F.row_number().over(by_stock)).where(F.col("_n") <= limit)
        rank = F.dense_rank().over(Window.partitionBy("stock_id").orderBy(F.col("total_volume").desc_nulls_first()))
        return top.select("stock_id", rank.cast("bigint").alias("rank"), "user_id", "user_name", "total_volume")
    top = group_positions(volumes, ["stock_id"], _volume_order(), "_n").where(F.col("_n") <= limit)
    totals = top.select("stock_id", "total_volume").distinct()
    ranks = group_positions(totals, ["stock_id"], [F.col("total_volume").desc_nulls_first()], "rank")
    joined = top.join(
        ranks, (top["stock_id"] == ranks["stock_id"]) & top["total_volume"].eqNullSafe(ranks["total_volume"])
    )
    return joined.select(
        top["stock_id"], ranks["rank"].cast("bigint").alias("rank"), "user_id", "user_name", top["total_volume"]
    )


def group_positions(df: DataFrame, keys: list[str], order: list, name: str) -> DataFrame:
    """1-based positions within each group of ``keys`` in ``order`` (a total order), with no group in one task.

    Rows get global positions in (keys, order) from a range-partitioned sort, which splits
    a hot group across tasks; a group's positions are then offsets from its first row.
    """
    numbered = global_positions(df, [*[F.col(k).asc() for k in keys], *order], "_g")
    firsts = numbered.groupBy(*keys).agg(F.min("_g").alias("_first"))
    return numbered.join(firsts, keys).withColumn(name, F.col("_g") - F.col("_first") + 1).drop("_g", "_first")


def _growth_series(trades: DataFrame, keys: list[str]) -> DataFrame:
    monthly = (
        trades.select(*keys, month_start("executed_at").alias("trade_month"), trade_value().alias("_v"))
        .groupBy(*keys, "trade_month")
        .agg(F.sum("_v").alias("current_volume"))
    )
    return with_growth(monthly, keys)


def with_growth(monthly: DataFrame, keys: list[str]) -> DataFrame:
    """Add the volume of the previous traded month and the percent change to volumes per month."""
    prior = Window.partitionBy(*keys).orderBy(F.col("trade_month").asc_nulls_last())
    return monthly.withColumn("previous_volume", F.lag("current_volume").over(prior)).withColumn(
        "growth_percentage", growth_percentage("current_volume", "previous_volume")
    )


def monthly_growth(trades: DataFrame) -> DataFrame:
    """Traded value per month and exact percent change from the previous month with trades.

    Newest month first; trades without a time form one NULL month, last for the change
    and first in the output.
    """
    return _growth_series(trades, []).orderBy(F.col("trade_month").desc_nulls_first())


def monthly_growth_by_stock(trades: DataFrame) -> DataFrame:
    """monthly_growth computed separately for every stock_id in trades."""
    return _growth_series(trades, ["stock_id"]).select(
        "stock_id", "trade_month", "current_volume", "previous_volume", "growth_percentage"
    )


def top_volume_cut(volumes: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows by (total_volume desc NULL first, user_id): a count cut."""
    if k <= TOP_K_IN_TASK:
        return volumes.orderBy(*_volume_order()).limit(k)
    numbered = global_positions(volumes, _volume_order(), "_pos")
    return numbered.where(F.col("_pos") <= k).drop("_pos")


def top_percentile(trades: DataFrame, users: DataFrame) -> DataFrame:
    """The first ceil(N/100) of the N trading accounts by traded value, then only known accounts.

    This is NTILE(100) = 1 without a single-partition window: the per-account totals are
    computed once and checkpointed, N is counted from them, then the cut is a top-k.
    """
    totals = saved(user_volumes(trades))
    n = totals.count()
    k = math.ceil(n / 100)
    top = top_volume_cut(totals, k)
    return (
        _named(top, users)
        .orderBy(*_volume_order())
        .select("user_id", "user_name", "total_volume", F.lit(1).cast("int").alias("percentile_group"))
    )


def cohort_activity(trades: DataFrame, users: DataFrame) -> DataFrame:
    """Activity of signup cohorts: per (signup month, trade month), active accounts and traded value.

    Accounts are grouped by the month of ``users.created_at`` (NULL forms its own cohort);
    trades without a time and accounts not in users are left out. Trades are first summed
    per (account, month) with partial aggregation, so the join to the accounts and the
    distinct count both run on one row per account and month.
    """
    per_account = (
        trades.where(F.col("executed_at").isNotNull())
        .groupBy("user_id", month_start("executed_at").alias("trade_month"))
        .agg(F.sum(trade_value()).alias("_v"), F.count(F.lit(1)).alias("_n"))
    )
    cohorts = users.select(F.col("id").alias("user_id"), month_start("created_at").alias("cohort_month")).distinct()
    joined = per_account.join(cohorts, "user_id")
    return (
        joined.groupBy("cohort_month", "trade_month")
        .agg(
            F.count(F.lit(1)).alias("active_accounts"),
            F.sum("_n").alias("trade_rows"),
            F.sum("_v").alias("traded_volume"),
        )
        .select(
            "cohort_month",
            "trade_month",
            F.months_between("trade_month", "cohort_month").cast("int").alias("months_since_signup"),
            "active_accounts",
            "trade_rows",
            "traded_volume",
        )
    )


def daily_price_bars(trades: DataFrame) -> DataFrame:
    """Open, high, low and close price of every listing and day, with shares and money traded.

    Counts trades with a time and a quantity and price above zero. The first and last price are
    taken by time, then id, as mergeable aggregates, so a hot listing is summed up before any
    shuffle and the bars do not depend on the order of the stored rows.
    """
    valid = trades.where(F.col("executed_at").isNotNull() & (F.col("quantity") > 0) & (F.col("price") > 0))
    when = F.struct("executed_at", "id")
    return valid.groupBy("stock_id", F.to_date("executed_at").alias("trade_date")).agg(
        F.min_by("price", when).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", when).alias("close_price"),
        F.sum("quantity").alias("shares"),
        F.sum(trade_value()).cast(DecimalType(31, 2)).alias("traded_value"),
    )
