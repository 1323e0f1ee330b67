"""Contiguous shards of nearly equal byte size, cut from a global running total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.common import saved

SHARDS = 8


def balanced_shards(rows: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's gapless place in its shard, from 0).

    Rows keep the total order of the columns ``order``; shard k takes the rows whose running
    byte total before them lies in the k-th of ``shards`` equal spans, so shards are
    contiguous and differ by at most one row's size. Only per-partition and per-shard totals
    are ever gathered. ``size`` is a column of positive integers; nulls in ``order`` come
    first, equal rows follow each other, and an empty table gives an empty result. A shard
    stays empty when one row is larger than its whole span.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order))
    placed = ranged.select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_line")
    )
    totals = placed.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy("_part").orderBy("_line")
    span = F.expr(f"(_total + {shards - 1}) div {shards}")  # the last span may be shorter
    sharded = (
        placed.withColumn("_upto", F.sum(size).over(inside))
        .withColumn("_index", F.row_number().over(inside))
        .join(F.broadcast(offsets), "_part")  # one row per partition
        .withColumn("_start", F.col("_bytes_before") + F.col("_upto") - F.col(size))
        .withColumn("_place", F.col("_rows_before") + F.col("_index"))
        .withColumn("_span", span)
        .withColumn("shard", F.expr("_start div _span").cast("int"))
    )
    sharded = saved(sharded.select(*rows.columns, "shard", "_place"))
    first = sharded.groupBy("shard").agg(F.min("_place").alias("_first"))
    return (
        sharded.join(F.broadcast(first), "shard")  # one row per shard
        .withColumn("slot", F.col("_place") - F.col("_first"))
        .select(*rows.columns, "shard", "slot")
    )


def document_shards_job(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Every document's place in ``shards`` contiguous shards of nearly equal size.

    A document's size is its text's UTF-8 bytes (a null text has none) plus one. Texts are
    not moved: the result places documents by id, for a writer to follow.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = balanced_shards(rows, ["doc_id", "text_crc32"], "size", shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
