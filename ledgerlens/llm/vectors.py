"""Stored vectors as rows fit for search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, zero: bool = False) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that a search can use.

    Vectors that are null, hold null or non-finite components, have no id or another length
    than most take no part; nor do zero vectors unless ``zero`` is set. Of rows that share an
    id one stays.
    """
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = table.select(F.col("vec_id").cast("long"), x.cast("array<double>").alias("embedding"))
    rows = rows.filter(F.col("vec_id").isNotNull() & x.isNotNull() & ~F.coalesce(bad, F.lit(True)))
    if not zero:
        rows = rows.filter(F.exists(x, lambda v: v != 0))
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.filter(F.size("embedding") == (length["length"] if length else 0))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def sampled(rows: DataFrame, n: int) -> list:
    """The embeddings of at most ``n`` rows that a hash of the id picks, the same ones every time."""
    return [r["embedding"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).collect()]
