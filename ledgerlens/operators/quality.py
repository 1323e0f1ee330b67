"""Data-quality checks of the ledger's declared rules.

Parquet enforces none of the rules the ledger was designed with, so every check runs as
a Spark job and returns its violations as rows ``(table_name, rule, column_name,
row_id, ...)``, one per distinct offending (table, column, row id). Repeated rows give
one violation. Each check filters first, so only offending rows ever reach a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.common import is_small, materialized_side

VIOLATION_KEY = ["table_name", "rule", "column_name", "row_id"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _head(table: str, rule: str, column) -> list:
    col = F.lit(column) if isinstance(column, str) else column
    return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), col.alias("column_name"), F.col("id").alias("row_id")]


def row_rules(table: str, df: DataFrame) -> list[tuple[str, str, Column, Column | None]]:
    """(rule, column, violated, extra) for every rule that a single row can break on its own."""
    rules = []
    for c in df.columns:
        if (table, c) not in schemas.NULLABLE:
            rules.append(("not_null", c, F.col(c).isNull(), None))
    for c in schemas.POSITIVE.get(table, []):
        rules.append(("positive", c, F.round(F.col(c), 2) <= 0, None))
    for (t, c), allowed in schemas.ENUMS.items():
        if t == table:
            rules.append(("enum", c, F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.col(c)))
    for (t, c), limit in schemas.MAX_LENGTH.items():
        if t == table:
            length = F.length(F.rtrim(F.col(c)))
            rules.append(("length", c, length > limit, length.cast("int")))
    return rules


def _row_violations(
    tables: dict[str, DataFrame], rules: set[str], extra: str | None = None,
    references: list[tuple[str, str, DataFrame]] | None = None,
) -> DataFrame:
    """Violations of row-local ``rules``, one scan per table: every broken rule of a row is
    one array element, and only rows breaking at least one rule are exploded.

    The same scan checks ``references``: (table, column, ids it may hold), ids proven few."""
    parts = []
    for table, df in tables.items():
        chosen = [r for r in row_rules(table, df) if r[0] in rules]
        for child, c, parents in references or []:
            if child == table:
                known = parents.select(F.col("_ref").alias(c), F.lit(True).alias(f"_known_{c}"))
                df = df.join(F.broadcast(known), c, "left")
                chosen.append(("foreign_key", c, F.col(c).isNotNull() & F.col(f"_known_{c}").isNull(), None))
        if not chosen:
            continue
        hit_type = "struct<rule:string,column_name:string,extra:string>"
        hits = F.array(
            *[
                F.when(
                    cond,
                    F.struct(
                        F.lit(rule).alias("rule"),
                        F.lit(c).alias("column_name"),
                        (x.cast("string") if x is not None else F.lit(None).cast("string")).alias("extra"),
                    ),
                ).cast(hit_type)
                for rule, c, cond, x in chosen
            ]
        )
        broken = reduce(lambda a, b: a | b, [F.coalesce(cond, F.lit(False)) for _, _, cond, _ in chosen])
        rows = (
            df.where(broken)
            .select(F.col("id").alias("row_id"), F.explode(hits).alias("_hit"))
            .where(F.col("_hit").isNotNull())
        )
        cols = [
            F.lit(table).alias("table_name"),
            F.col("_hit.rule").alias("rule"),
            F.col("_hit.column_name").alias("column_name"),
            "row_id",
        ]
        if extra:
            cols.append(F.col("_hit.extra").alias("_extra"))
        parts.append(rows.select(*cols))
    return _union(parts).distinct()


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows leaving a required column NULL (every column but the three timestamps)."""
    return _row_violations(tables, {"not_null"})


def check_positive(tables: dict[str, DataFrame]) -> DataFrame:
    """Quantities, prices and amounts that are not above zero once rounded to 2 decimals."""
    return _row_violations(tables, {"positive"})


def check_enum(tables: dict[str, DataFrame]) -> DataFrame:
    """Type labels other than the two allowed ones, compared byte for byte; NULLs are not reported."""
    return _row_violations(tables, {"enum"}, extra="value").withColumnRenamed("_extra", "value")


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose key, email or ticker value occurs on two or more rows of the table.

    Values are counted with a partial aggregation. A repeated id names its rows already; other
    repeated values are checkpointed once and joined back to their rows, map-side when proven
    few. ``occurrences`` is the number of rows carrying the value.
    """
    parts = []
    for table, cols in schemas.UNIQUE.items():
        if table not in tables:
            continue
        df = tables[table]
        for c in cols:
            dup = (
                df.where(F.col(c).isNotNull())
                .groupBy(F.col(c).alias("_v"))
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
            )
            if c == "id":
                rows = dup.withColumnRenamed("_v", "id")
            else:
                rows = df.select("id", F.col(c).alias("_v")).join(materialized_side(dup), "_v")
            parts.append(rows.select(*_head(table, "unique", c), "occurrences"))
    return _union(parts).groupBy(*VIOLATION_KEY).agg(F.max("occurrences").alias("occurrences"))


def _references(tables: dict[str, DataFrame]) -> list[tuple[str, str, DataFrame, bool]]:
    """(table, column, ids it may hold, whether these are few) for every reference between ``tables``."""
    found, few = [], {}
    for (child, c), (parent, pc) in schemas.FOREIGN_KEYS.items():
        if child in tables and parent in tables:
            parents = tables[parent].where(F.col(pc).isNotNull()).select(F.col(pc).alias("_ref")).distinct()
            if parent not in few:
                few[parent] = is_small(parents)
            found.append((child, c, parents, few[parent]))
    return found


def _missing_references(tables: dict[str, DataFrame], references: list[tuple[str, str, DataFrame, bool]]) -> list[DataFrame]:
    parts = []
    for child, c, parents, few in references:
        refs = tables[child].where(F.col(c).isNotNull()).select("id", F.col(c).alias("_ref"))
        if few:
            rows = refs.join(F.broadcast(parents), "_ref", "left_anti")
        else:
            missing = materialized_side(refs.select("_ref").distinct().join(parents, "_ref", "left_anti"))
            rows = refs.join(missing, "_ref", "left_semi")
        parts.append(rows.select(*_head(child, "foreign_key", c), F.col("_ref").alias("missing_id")))
    return parts


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL references to an account or listing id that does not exist.

    A parent whose ids are proven few is broadcast and anti-joined map-side. Otherwise the
    distinct referenced values (partially aggregated, so a hot account is one row per
    task) are anti-joined to the parent ids first, and only the missing values are
    matched back to the referencing rows, map-side when their count is proven small.
    """
    return _union(_missing_references(tables, _references(tables))).distinct()


def check_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its declared length, in characters after removing trailing spaces."""
    out = _row_violations(tables, {"length"}, extra="length")
    return out.select(*VIOLATION_KEY, F.col("_extra").cast("int").alias("length"))


CHECKS = [check_not_null, check_positive, check_enum, check_unique, check_foreign_keys, check_bounds]


def ledger_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every declared rule: distinct (table_name, rule, column_name, row_id).

    With few accounts and listings, each table is scanned once for its rows' own rules and their
    references, and once for repeated ids.
    """
    references = _references(tables)
    few = [r[:3] for r in references if r[3]]
    row_local = _row_violations(tables, {"not_null", "positive", "enum", "length"}, references=few)
    missing = _missing_references(tables, [r for r in references if not r[3]])
    keyed = [df.select(*VIOLATION_KEY) for df in [check_unique(tables), *missing]]
    return _union([row_local, *keyed]).distinct()


def validation_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per (table_name, rule, column_name), for monitoring a ledger's health."""
    return (
        ledger_violations(tables)
        .groupBy("table_name", "rule", "column_name")
        .agg(F.count(F.lit(1)).alias("violations"))
    )
