"""Sketch-based estimates: percentile thresholds, distinct traders, value quantiles, heavy traders.

Each runs as an ordinary grouped aggregate whose partial state is a fixed-size sketch
(quantile summaries or HyperLogLog++), merged after the shuffle, so no task ever holds
a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions import month_start, trade_value
from ledgerlens.operators.common import bounded_broadcast, saved
from ledgerlens.operators.market import user_volumes

# Quantile summaries with accuracy a have a rank error of at most n/a: the top-percentile
# threshold may miss by 0.01% of the accounts, a listing's quantiles by 0.1% of its trades.
THRESHOLD_ACCURACY = 10_000
QUANTILE_ACCURACY = 1_000
# Amounts in cents below 2**53 keep every digit in a double.
EXACT_IN_DOUBLE = 2**53 // 100
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def top_percentile_threshold(trades: DataFrame) -> DataFrame:
    """Approximate traded value needed to be in the top 1% of accounts: (n_accounts, threshold_volume).

    The 99th percentile of per-account totals from a quantile summary; its rank is within
    N/accuracy of the k-th largest total, k = ceil(N/100).
    """
    totals = saved(user_volumes(trades).where(F.col("total_volume").isNotNull()))
    estimate = totals.agg(F.percentile_approx(F.col("total_volume").cast("double"), 0.99, THRESHOLD_ACCURACY)).first()[0]
    # The summary holds doubles; the answer is the stored total that the double stands for.
    stored = F.min(F.when(F.col("total_volume").cast("double") >= F.lit(estimate), F.col("total_volume")))
    return totals.agg(
        F.count(F.lit(1)).alias("n_accounts"), stored.cast(DecimalType(31, 2)).alias("threshold_volume")
    )


def monthly_active_traders(trades: DataFrame) -> DataFrame:
    """Approximate distinct accounts trading in each calendar month (NULL times left out)."""
    return (
        trades.where(F.col("executed_at").isNotNull())
        .groupBy(month_start("executed_at").alias("trade_month"))
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("bigint").alias("active_traders"))
    )


def trade_value_quantiles(trades: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trade value per listing, with exact counts.

    A listing without any valued trade has a count of 0 and NULL percentiles. The summaries
    hold doubles; for listings with values that a double rounds, a second pass finds the
    stored value that each answer stands for.
    """
    valued = trades.select("stock_id", trade_value().alias("_v"))
    q = F.percentile_approx(F.col("_v").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    found = saved(
        valued.groupBy("stock_id").agg(F.count("_v").alias("trade_rows"), q.alias("_q"), F.max(F.abs("_v")).alias("_top"))
    )
    names = ["p50", "p90", "p99"]
    rounded = found.where(F.col("_top") >= EXACT_IN_DOUBLE)
    if not rounded.isEmpty():
        stored = [F.min(F.when(F.col("_v").cast("double") >= F.col("_q")[i], F.col("_v"))).alias(n) for i, n in enumerate(names)]
        sides = rounded.select(F.col("stock_id").alias("_s"), "_q")
        exact = valued.join(bounded_broadcast(sides), F.col("stock_id").eqNullSafe(F.col("_s"))).groupBy("stock_id").agg(*stored)
        rest = found.where(F.col("_top").isNull() | (F.col("_top") < EXACT_IN_DOUBLE))
        exact = exact.join(found.select(F.col("stock_id").alias("_s"), "trade_rows"), F.col("stock_id").eqNullSafe(F.col("_s")))
        exact = exact.select("stock_id", "trade_rows", *[F.col(n).cast(DecimalType(21, 2)).alias(n) for n in names])
    else:
        rest, exact = found, None
    plain = rest.select(
        "stock_id", "trade_rows", *[F.col("_q")[i].cast(DecimalType(21, 2)).alias(n) for i, n in enumerate(names)]
    )
    return plain if exact is None else plain.unionByName(exact)


# Accounts at or above this share of all traded value are reported; the cut sits between
# the required 0.1% and the excluded 0.09%.
HEAVY_SHARE = 0.00095


def heavy_traders(trades: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Accounts whose absolute traded value is at least ``share`` of the ledger's total.

    Per-account totals come from one partially aggregated pass over the ledger (exact, so
    the estimate error is zero) and are checkpointed; the ledger total is then summed
    from those totals, not from the ledger again.
    """
    value = F.abs(trade_value())
    valued = trades.select("user_id", value.alias("_v")).where(F.col("_v").isNotNull())
    per_user = saved(valued.groupBy("user_id").agg(F.sum("_v").alias("est_volume")))
    total = per_user.agg(F.sum("est_volume")).first()[0]
    out = per_user.select("user_id", F.col("est_volume").cast(DecimalType(31, 2)).alias("est_volume"))
    if total is None:
        return out.limit(0)
    bound = F.lit(str(total)).cast(DecimalType(38, 2)) * F.lit(str(share)).cast(DecimalType(10, 8))
    return out.where(F.col("est_volume") >= bound)
