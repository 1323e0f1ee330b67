"""Declared-schema scans of ledger tables and atomic multi-table writes.

A table lives at ``<root>/<name>.parquet``: one Parquet file or a folder of them.
Reads never infer types: the stored schema (read from the Parquet footers only) must
supply every declared column with the declared type, or a type that widens to it
without loss, and the job fails before any row is returned otherwise.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, StructType

from ledgerlens import schemas
from ledgerlens.session import path_exists, remove_own, rename, touch, write_text
from ledgerlens.sources.versions import COMMIT_MARKER, Version, current_version, without_deleted


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with an unreadable type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _widens(stored: DataType, declared: DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, LongType) and isinstance(stored, IntegerType):
        return True
    if isinstance(declared, DecimalType) and isinstance(stored, DecimalType):
        return stored.scale == declared.scale and stored.precision <= declared.precision
    return False


def conform(df: DataFrame, schema: StructType, what: str = "table") -> DataFrame:
    """Project ``df`` onto a declared schema, failing on missing or mistyped columns."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _widens(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(
        [
            F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


# Single-file tables whose stored schema matched the declared one exactly, keyed by (path,
# declared schema, modification time): a later read of the unchanged file skips the footer
# check. Folders are always checked, since files can be added without changing their time.
_VERIFIED: dict[tuple[str, str, int], bool] = {}


def _modified(spark: SparkSession, path: str) -> int | None:
    """Modification time of a single-file table; None for folders, whose time may not change."""
    from ledgerlens.session import fs_path

    fs, jpath = fs_path(spark, path)
    if not fs.exists(jpath):
        return None
    status = fs.getFileStatus(jpath)
    return int(status.getModificationTime()) if status.isFile() else None


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan Parquet at ``path`` with a fixed declared schema (no inference, checked types).

    The stored schema comes from the Parquet footers. When it equals the declared schema,
    the scan uses the declared schema directly; otherwise the declared columns are
    projected and safely widened, and a missing or mistyped column fails the job.
    """
    stamp = _modified(spark, path)
    key = (path, schema.json(), stamp)
    if stamp is not None and _VERIFIED.get(key):
        return spark.read.schema(schema).parquet(path)
    stored = spark.read.parquet(path)
    out = conform(stored, schema, path)
    if stamp is not None and [(f.name, f.dataType) for f in stored.schema.fields] == [
        (f.name, f.dataType) for f in schema.fields
    ]:
        _VERIFIED[key] = True
    return out


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    Where versions of the ledger are published under ``root``, this is the newest one's table.
    """
    schema = schema or schemas.TABLES[name]
    version = current_version(spark, root) if name in schemas.LEDGER_TABLES else None
    if version is None:
        return read_parquet(spark, table_path(root, name), schema)
    return read_version(spark, version, name, schema=schema)


def read_version(
    spark: SparkSession, version: Version, name: str, parts: list[str] | None = None, schema: StructType | None = None
) -> DataFrame:
    """Ledger table ``name`` as of ``version``, or only those of its rows that lie in ``parts``."""
    schema = schema or schemas.TABLES[name]
    parts = version.parts[name] if parts is None else parts
    if not parts:
        return spark.createDataFrame([], schema)
    rows = reduce(DataFrame.unionByName, [read_parquet(spark, path, schema) for path in parts])
    return without_deleted(spark, version, name, rows)


def stored_paths(spark: SparkSession, root: str, name: str) -> list[str]:
    """Where the rows of a ledger table lie: one path, or the parts that the current version lists."""
    version = current_version(spark, root)
    return [table_path(root, name)] if version is None else list(version.parts[name])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Read ledger table ``name`` from a live database over JDBC, checked against its declared schema.

    With ``num_partitions`` the read is split into id ranges between the table's smallest
    and largest id, one connection per range. The JDBC driver of the database must be on
    Spark's class path.
    """
    props = dict(properties or {})
    if num_partitions:
        bounds = (
            spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {name}) b",
                            properties=props)
            .first()
        )
        if bounds is not None and bounds.lo is not None:
            df = spark.read.jdbc(
                url, name, column=partition_column, lowerBound=int(bounds.lo), upperBound=int(bounds.hi) + 1,
                numPartitions=num_partitions, properties=props,
            )
            return conform(df, schemas.TABLES[name], f"{url} {name}")
    return conform(spark.read.jdbc(url, name, properties=props), schemas.TABLES[name], f"{url} {name}")


def read_ledger(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four ledger tables under ``root``, keyed by name."""
    return {name: read_table(spark, root, name) for name in schemas.LEDGER_TABLES}


def keys(df: DataFrame, column: str = "id") -> DataFrame:
    """Distinct ids of a table, kept distributed (the loaders' id listing)."""
    return df.select(column).distinct()


def write_tables_atomically(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    target: str,
    partition_by: dict[str, str] | None = None,
    texts: dict[str, str] | None = None,
) -> str:
    """Write several tables under a new folder ``target``, all of them or none.

    Every table is written into a staging folder next to ``target``; one rename then
    publishes them together, so readers see either no folder or a complete one. A
    failed write removes only the staging folder this call created. ``texts`` are small
    text files to publish with the tables, by file name.
    """
    target = target.rstrip("/")
    if path_exists(spark, target):
        raise FileExistsError(f"{target} already exists")
    staging = f"{target}._staging-{uuid.uuid4().hex[:12]}"
    try:
        for name, df in tables.items():
            writer = df.write.mode("errorifexists")
            if partition_by and name in partition_by:
                writer = writer.partitionBy(partition_by[name])
            writer.parquet(table_path(staging, name))
        for name, text in (texts or {}).items():
            write_text(spark, f"{staging}/{name}", text)
        touch(spark, f"{staging}/{COMMIT_MARKER}")
        rename(spark, staging, target)
    except BaseException:
        remove_own(spark, staging)
        raise
    return target


def is_committed(spark: SparkSession, target: str) -> bool:
    return path_exists(spark, f"{target.rstrip('/')}/{COMMIT_MARKER}")


def append(df: DataFrame, path: str) -> None:
    """Append rows to the table folder at ``path`` as new Parquet files."""
    df.write.mode("append").parquet(path)


def create_tables(spark: SparkSession, target: str, names=None) -> str:
    """Create empty, typed ledger tables under a new folder ``target`` (all of them or none)."""
    names = list(names or schemas.LEDGER_TABLES)
    empty = {n: spark.createDataFrame([], schemas.TABLES[n]) for n in names}
    return write_tables_atomically(spark, empty, target)
