"""Splitting a ledger into the rows its declared rules allow and those they refuse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.common import is_small, materialized_side, saved
from ledgerlens.operators.quality import row_rules

BROKEN = "broken_rules"
# Lists of single ids are sent to every executor up to this number, some 50 MB.
MAX_SENT_IDS = 2_000_000


def _also(broken: Column, rule: str) -> Column:
    """Add ``rule`` to the broken rules of the rows where ``broken`` holds."""
    return F.when(broken, F.array_append(BROKEN, F.lit(rule))).otherwise(F.col(BROKEN))


def _row_by_row(table: str, rows: DataFrame) -> DataFrame:
    """Each row with the rules that it breaks on its own, as ``rule:column``."""
    rules = row_rules(table, rows)
    broken = [F.when(violated, f"{rule}:{column}").otherwise("") for rule, column, violated, _ in rules]
    # Most rows break no rule, so the list is put together only for those that do.
    any_broken = reduce(Column.__or__, [violated for _, _, violated, _ in rules])
    none = F.array().cast("array<string>")
    return rows.withColumn(BROKEN, F.when(any_broken, F.array_remove(F.array(*broken), "")).otherwise(none))


def _one_of_copies(rows: DataFrame) -> DataFrame:
    """Refuse all but one of the allowed rows that share an id; only repeated ids are sorted."""
    allowed = F.size(BROKEN) == 0
    repeated = rows.where(allowed).groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("id")
    repeated = materialized_side(repeated, MAX_SENT_IDS)
    stored = [c for c in rows.columns if c != BROKEN]
    copies = rows.where(allowed).join(repeated, "id", "left_semi")
    numbered = copies.withColumn("_copy", F.row_number().over(Window.partitionBy("id").orderBy(F.xxhash64(*stored), *stored)))
    # Kept and refused rows are written one after the other: number the copies once for both.
    judged = saved(numbered.withColumn(BROKEN, _also(F.col("_copy") > 1, "unique:id")).drop("_copy"))
    rest = rows.where(allowed).join(repeated, "id", "left_anti").unionByName(rows.where(~allowed))
    return rest.select(*rows.columns).unionByName(judged.select(*rows.columns))


def _lowest_id_of(rows: DataFrame, column: str) -> DataFrame:
    """Of the allowed rows that share a value, refuse all but the one with the lowest id."""
    allowed = F.size(BROKEN) == 0
    shared = rows.where(allowed).groupBy(column).agg(F.min("id").alias("_kept"), F.count(F.lit(1)).alias("_n"))
    shared = materialized_side(shared.where("_n > 1").select(column, "_kept"))
    judged = rows.join(shared, column, "left").withColumn(
        BROKEN, _also(allowed & F.col("_kept").isNotNull() & (F.col("id") != F.col("_kept")), f"unique:{column}")
    )
    return judged.select(*rows.columns)


def _of_kept(facts: DataFrame, column: str, kept: DataFrame) -> DataFrame:
    """Refuse facts whose ``column`` names no row of ``kept``.

    Few kept ids are looked up while the facts are read. Of many, the values to refuse are found
    first. They are few even then, so the facts themselves stay where they are.
    """
    kept = kept.withColumnRenamed("id", column)
    if is_small(kept):
        others = F.broadcast(kept.withColumn("_known", F.lit(True)))
        unknown = F.col(column).isNotNull() & F.col("_known").isNull()
    else:
        named = facts.where(F.col(column).isNotNull()).select(column).distinct()
        others = materialized_side(named.join(kept, column, "left_anti"), MAX_SENT_IDS).withColumn("_unknown", F.lit(True))
        unknown = F.col("_unknown")
    judged = facts.join(others, column, "left")
    return judged.withColumn(BROKEN, _also(unknown, f"foreign_key:{column}")).select(*facts.columns)


def judged_ledger(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four ledger tables with ``broken_rules``, which is empty for the rows to keep.

    A row that breaks a rule of its own is refused. Of those left that share an email, a ticker
    or an id, one is kept. A trade or cash movement also needs its account and listing among the
    kept ones, so a refused account takes its facts with it. Stored values are never changed.
    """
    judged = {n: _row_by_row(n, df) for n, df in tables.items()}
    kept = {}
    for table, column in (("users", "email"), ("stocks", "ticker")):
        judged[table] = _lowest_id_of(_one_of_copies(judged[table]), column)
        ids = judged[table].where(F.size(BROKEN) == 0).select("id")
        kept[table] = saved(ids)
    for (table, column), (parent, _) in schemas.FOREIGN_KEYS.items():
        judged[table] = _of_kept(judged[table], column, kept[parent])
    for table in ("trades", "fiat_transactions"):
        judged[table] = _one_of_copies(judged[table])
    return judged
