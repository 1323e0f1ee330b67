"""Building blocks shared by the operators: checked broadcasts, limits, global positions and running sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A dimension side is broadcast only when it has at most this many rows; larger sides
# take an ordinary shuffle join instead.
BROADCAST_MAX_ROWS = 200_000


# Size checks of plans over a few unchanged files, keyed by (plan, limit, files and their
# modification times): a dimension table is checked once, not once per query.
_CHECKED: dict[tuple, bool] = {}
_CACHEABLE_FILES = 16


def _file_key(df: DataFrame, max_rows: int):
    from ledgerlens.session import fs_path

    files = df.inputFiles()
    if not files or len(files) > _CACHEABLE_FILES:
        return None
    stamps = []
    for f in files:
        fs, jpath = fs_path(df.sparkSession, f)
        stamps.append(int(fs.getFileStatus(jpath).getModificationTime()))
    return (df.semanticHash(), max_rows, tuple(files), tuple(stamps))


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    The rows are counted where they lie and only the total reaches the driver. The answer
    for a plan over a few files is remembered until one of them changes.
    """
    key = _file_key(df, max_rows)
    if key is not None and key in _CHECKED:
        return _CHECKED[key]
    small = df.count() <= max_rows
    if key is not None:
        _CHECKED[key] = small
    return small


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if its row count is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed to the shared checkpoint folder.

    For an aggregate read by several actions: they read the checkpoint instead of
    scanning the ledger again, and a lost executor does not force a recomputation.
    """
    from ledgerlens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialized_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Checkpoint an expensive, usually small join side, then broadcast it if its count is proven small.

    The side is computed once: the size check and the join both read the checkpoint in the
    shared checkpoint folder instead of recomputing the aggregation behind it.
    """
    from ledgerlens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    return F.broadcast(saved) if is_small(saved, max_rows) else saved


def check_limit(limit: int) -> int:
    """Validate a row limit: zero is allowed (no rows), negative is an error."""
    if limit is None or int(limit) != limit or limit < 0:
        raise ValueError(f"limit must be a non-negative integer, got {limit!r}")
    return int(limit)


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    return df.first()[0]


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add consecutive 1-based positions in a total ``order``, computed without one big task.

    The rows are range-partitioned and sorted, checkpointed to the shared checkpoint
    folder so both passes see identical partitions, then each row's position is its
    partition's offset (a running sum over per-partition counts, one row per partition)
    plus its index inside the partition. ``order`` must be a total order for the result
    to be deterministic.
    """
    from ledgerlens.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    local = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)
    )
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_pid", "_local", "_offset")
    )


def running_sums(df: DataFrame, keys: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over each row's group (``keys``) up to and including the row, in ``order``.

    The rows are range-partitioned by group and order, so a group of any size is spread over as
    many tasks as it fills. Each task sums its own rows, and a group that goes on in the next
    partition takes its total along: at most one group per partition does, which bounds what is
    broadcast by the number of partitions. ``order`` must be total but for rows that are copies.
    """
    from ledgerlens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [*map(F.col, keys), *order]
    rows = df.repartitionByRange(parts, *by).sortWithinPartitions(*by).checkpoint(eager=True)
    rows = rows.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_line"))
    within = Window.partitionBy("_part", *keys).orderBy("_line").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("_part", *keys).agg(F.sum(value).alias("_total"))
    carried = carried.withColumn("_carried", F.sum("_total").over(earlier)).filter("_carried is not null")
    carried = carried.select("_part", F.struct(*keys).alias("_group"), "_carried")
    goes_on = F.struct(*keys).eqNullSafe(F.col("_group"))
    summed = rows.withColumn(name, F.sum(value).over(within)).join(F.broadcast(carried), "_part", "left")
    total = F.col(name) + F.when(goes_on, F.col("_carried")).otherwise(0)
    return summed.withColumn(name, total).drop("_part", "_line", "_group", "_carried")
