"""Clustered storage of the ledgers for fast one-account and one-listing reads.

Trades and cash rows are written as Parquet files that each hold a range of accounts, or as
one folder per listing. A small index beside them names the files that hold each account, so
a lookup opens those files only, however many there are; Parquet row-group statistics on the
sorted key skip most of what is left.

Writes range-partition on (key, id), so one hot account is spread over several write tasks
instead of landing whole in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens import schemas
from ledgerlens.sources.tables import is_committed, table_path, write_tables_atomically

TRADES_BY_ACCOUNT = "trades_by_account"
TRADES_BY_LISTING = "trades_by_listing"
CASH_BY_ACCOUNT = "cash_by_account"
INDEX = "account_files"
SOURCES = "source_files"


def _clustered(df: DataFrame, key: str, write_tasks: int) -> DataFrame:
    return df.repartitionByRange(write_tasks, key, "id").sortWithinPartitions(key, "id")


def write_clustered(
    spark: SparkSession, trades: DataFrame, fiat: DataFrame, target: str, write_tasks: int | None = None,
    sources: DataFrame | None = None,
) -> str:
    """Write trades by account, trades by listing and cash by account under ``target``, then their index.

    ``sources`` may describe the files that the rows come from; it is stored with the index.
    """
    tasks = write_tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = {
        TRADES_BY_ACCOUNT: _clustered(trades, "user_id", tasks),
        TRADES_BY_LISTING: _clustered(trades.withColumn("listing", F.col("stock_id")), "listing", tasks),
        CASH_BY_ACCOUNT: _clustered(fiat, "user_id", tasks),
    }
    write_tables_atomically(spark, tables, target, partition_by={TRADES_BY_LISTING: "listing"})
    write_index(spark, target, sources)
    return target


def write_index(spark: SparkSession, root: str, sources: DataFrame | None = None) -> None:
    """List, for every account, the files of the layout that hold its rows."""
    held = {
        name: spark.read.parquet(table_path(root, name))
        .select("user_id", F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file"))
        .distinct()
        for name in [TRADES_BY_ACCOUNT, CASH_BY_ACCOUNT]
    }
    tables = {name: df.repartitionByRange("user_id").sortWithinPartitions("user_id") for name, df in held.items()}
    if sources is not None:
        tables[SOURCES] = sources
    write_tables_atomically(spark, tables, f"{root.rstrip('/')}/{INDEX}")


def sources_path(root: str) -> str:
    """The table of source files stored with the index of the layout at ``root``."""
    return table_path(f"{root.rstrip('/')}/{INDEX}", SOURCES)


def is_complete(spark: SparkSession, root: str) -> bool:
    """True once the layout at ``root`` and its index are written."""
    return is_committed(spark, f"{root.rstrip('/')}/{INDEX}")


def _of_account(spark: SparkSession, root: str, name: str, user_id) -> DataFrame:
    """The rows of one account, read from the files that hold some of them."""
    index = spark.read.parquet(table_path(f"{root.rstrip('/')}/{INDEX}", name))
    files = [r.file for r in index.where(F.col("user_id") == F.lit(user_id)).select("file").collect()]
    path = table_path(root, name)
    if not files:
        return spark.read.parquet(path).limit(0)
    return spark.read.parquet(*[f"{path}/{f}" for f in files]).where(F.col("user_id") == F.lit(user_id))


def account_trades(spark: SparkSession, root: str, user_id) -> DataFrame:
    """Every stored trade of one account."""
    return _of_account(spark, root, TRADES_BY_ACCOUNT, user_id).select(*schemas.TRADES.fieldNames())


def account_cash(spark: SparkSession, root: str, user_id) -> DataFrame:
    """Every stored cash movement of one account."""
    return _of_account(spark, root, CASH_BY_ACCOUNT, user_id).select(*schemas.FIAT_TRANSACTIONS.fieldNames())


def listing_trades(spark: SparkSession, root: str, stock_id) -> DataFrame:
    """Every stored trade of one listing, read from that listing's folder only."""
    by_listing = StructType([*schemas.TRADES.fields, StructField("listing", LongType())])
    df = spark.read.schema(by_listing).parquet(table_path(root, TRADES_BY_LISTING))  # a layout may hold no trades
    hit = df.where((F.col("listing") == F.lit(stock_id)) & (F.col("stock_id") == F.lit(stock_id)))
    return hit.select(*schemas.TRADES.fieldNames())
