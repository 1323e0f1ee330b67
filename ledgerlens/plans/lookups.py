"""Reads of one account or one listing through a clustered layout that grows with the ledger.

A ledger's trades and cash rows are copied into the layout once. When source files are added,
only their rows are laid out, as a further segment that names the files it covers; a segment
whose source files have changed or gone is left out and its other files are laid out anew.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.session import checkpoint_root, list_dir
from ledgerlens.sources import layout
from ledgerlens.sources.tables import conform, stored_paths, table_path
from ledgerlens.sources.versions import current_version, without_deleted

LAID_OUT = ["trades", "fiat_transactions"]
MOST_SEGMENTS = 8  # segments that a lookup reads; beyond them all rows are laid out together again
SOURCE = ["name", "path", "mark"]


def _source_files(spark: SparkSession, root: str) -> DataFrame:
    """The current files of a ledger's trades and cash rows, with a mark of their size and time.

    Spark lists the files, also those in subfolders; their content is not read.
    """
    found = []
    for name in LAID_OUT:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stored_paths(spark, root, name))
        mark = F.xxhash64("length", F.unix_micros("modificationTime"))
        found.append(files.select(F.lit(name).alias("name"), "path", mark.alias("mark")))
    return reduce(DataFrame.union, found)


def _usable(current: DataFrame, covered: DataFrame) -> list[str]:
    """The segments whose source files are all current and that no other one covers too."""
    first = covered.groupBy(*SOURCE).agg(F.min("segment").alias("first"))
    judged = covered.join(first, SOURCE).join(current.withColumn("is_current", F.lit(True)), SOURCE, "left")
    good = F.coalesce(F.col("is_current"), F.lit(False)) & (F.col("first") == F.col("segment"))
    segments = judged.groupBy("segment").agg(F.min(good).alias("good"))
    return sorted(r.segment for r in segments.where("good").collect())


def ensure_layout(spark: SparkSession, root: str) -> list[str]:
    """The segments that together hold every trade and cash row stored under ``root``, each once.

    Segments live under the shared checkpoint folder, so later lookups find those of earlier ones.
    """
    base = f"{checkpoint_root(spark)}/ledgerlens/layouts/{uuid.uuid5(uuid.NAMESPACE_URL, root.rstrip('/')).hex}"
    current = _source_files(spark, root)
    new, usable = current, []
    complete = [n for n in list_dir(spark, base) if layout.is_complete(spark, f"{base}/{n}")]
    if complete:
        covered = spark.read.parquet(*[layout.sources_path(f"{base}/{n}") for n in complete])
        usable = _usable(current, covered)
        new = current.join(covered.where(F.col("segment").isin(usable)), SOURCE, "left_anti")
    files = new.collect()  # names of new files only; Spark's own scan lists them too
    if files and len(usable) >= MOST_SEGMENTS:
        files, usable = current.collect(), []
    if files:
        segment = uuid.uuid4().hex
        rows = {}
        for name in LAID_OUT:
            paths, schema = [f.path for f in files if f.name == name], schemas.TABLES[name]
            rows[name] = conform(spark.read.parquet(*paths), schema, name) if paths else spark.createDataFrame([], schema)
        sources = spark.createDataFrame(files, "name string, path string, mark long").withColumn("segment", F.lit(segment))
        layout.write_clustered(spark, *rows.values(), f"{base}/{segment}", sources=sources)
        usable.append(segment)
    return [f"{base}/{n}" for n in usable]


def _looked_up(spark: SparkSession, root: str, name: str, read, key) -> DataFrame:
    """The rows that ``read`` finds for a key in all segments, without those of deleted accounts."""
    rows = reduce(DataFrame.union, [read(spark, segment, key) for segment in ensure_layout(spark, root)])
    version = current_version(spark, root)
    return rows if version is None else without_deleted(spark, version, name, rows)


def listing_trades(spark: SparkSession, root: str, stock_id) -> DataFrame:
    """Every trade of one listing in the ledger at ``root``."""
    return _looked_up(spark, root, "trades", layout.listing_trades, stock_id)


def account_trades(spark: SparkSession, root: str, user_id) -> DataFrame:
    """Every trade of one account in the ledger at ``root``."""
    return _looked_up(spark, root, "trades", layout.account_trades, user_id)


def account_cash(spark: SparkSession, root: str, user_id) -> DataFrame:
    """Every cash movement of one account in the ledger at ``root``."""
    return _looked_up(spark, root, "fiat_transactions", layout.account_cash, user_id)
