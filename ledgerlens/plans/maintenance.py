"""Jobs that validate, load, merge and delete, writing new table versions atomically.

Stored tables are never modified in place: a job writes every table it changes (and
the reports it lists) into a new folder through one staged rename, so readers see the
old version or the complete new one. Re-running a job on its own output changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ledgerlens import schemas
from ledgerlens.operators import maintenance as mt
from ledgerlens.operators import quality
from ledgerlens.operators.cleaning import BROKEN, judged_ledger
from ledgerlens.operators.common import bounded_broadcast, is_small, saved
from ledgerlens.session import list_dir, new_work_dir, path_exists
from ledgerlens.sources.tables import (
    conform,
    is_committed,
    read_ledger,
    read_parquet,
    read_table,
    table_path,
    write_tables_atomically,
)

DEFAULT_LOAD_TIME = "2025-01-01 00:00:00"


class LedgerRuleViolation(RuntimeError):
    """Raised after reporting when a load finds rule violations; ``report`` holds the counts."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


class RequestBlocked(RuntimeError):
    """Raised after reporting when a delete request must be refused whole."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


# ---------------------------------------------------------------- validation


def ledger_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Every violation of the ledger's declared rules in the four stored tables."""
    return quality.ledger_violations(read_ledger(spark, root))


def validation_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per table, rule and column of the four stored ledger tables."""
    return quality.validation_summary(read_ledger(spark, root))


def _check_job(check, names):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return check({n: read_table(spark, root, n) for n in names})

    job.__doc__ = check.__doc__
    return job


check_not_null_job = _check_job(quality.check_not_null, list(schemas.LEDGER_TABLES))
check_positive_job = _check_job(quality.check_positive, ["trades", "fiat_transactions"])
check_enum_job = _check_job(quality.check_enum, ["trades", "fiat_transactions"])
check_unique_job = _check_job(quality.check_unique, list(schemas.LEDGER_TABLES))
check_foreign_keys_job = _check_job(quality.check_foreign_keys, list(schemas.LEDGER_TABLES))
check_bounds_job = _check_job(quality.check_bounds, ["users", "stocks"])

_LOAD_REPORT = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows_read", LongType()),
        StructField("violations", LongType()),
        StructField("written", BooleanType()),
    ]
)


def validated_load(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Copy the four ledger tables to ``target`` only if none breaks a rule; else write nothing and raise.

    Returns one report row per table (rows_read, violations, written). On violations the
    target stays absent and :class:`LedgerRuleViolation` carries the report. A target
    already committed by an earlier successful run is left as it is.
    """
    counts = {n: df.count() for n, df in tables.items()}
    per_table = dict(
        quality.ledger_violations(tables).groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    clean = all(per_table.get(n, 0) == 0 for n in tables)
    if clean and not is_committed(spark, target):
        write_tables_atomically(spark, tables, target)
    report = spark.createDataFrame(
        [(n, counts[n], int(per_table.get(n, 0)), clean) for n in tables], _LOAD_REPORT
    )
    if not clean:
        raise LedgerRuleViolation(f"ledger has {sum(per_table.values())} rule violations; nothing written", report)
    return report


def validated_load_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The load report; on violations the report of the refused load (nothing is written)."""
    target = target or new_work_dir(spark, "validated-load")
    try:
        return validated_load(spark, read_ledger(spark, root), target)
    except LedgerRuleViolation as refused:
        return refused.report


def clean_ledger(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the allowed rows of the four ledger tables to ``target``; the kept trades.

    Beside each table lies ``quarantine_<table>`` with every other stored row and ``broken_rules``,
    the rules it breaks. All eight tables appear together, and the source stays as it is.
    """
    written = {}
    for name, rows in judged_ledger(tables).items():
        allowed = F.size(BROKEN) == 0
        written[name] = rows.where(allowed).select(*schemas.LEDGER_TABLES[name].fieldNames())
        written[f"quarantine_{name}"] = rows.where(~allowed)
    write_tables_atomically(spark, written, target)
    return read_table(spark, target, "trades")


def clean_ledger_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Split the stored ledger into valid rows and a quarantine under ``target``, by default a fresh folder."""
    return clean_ledger(spark, read_ledger(spark, root), target or new_work_dir(spark, "clean-ledger"))


# ---------------------------------------------------------------- intake


def fill_defaults_job(spark: SparkSession, root: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Intake times, with the load time for batches that were sent without any time."""
    return mt.fill_defaults(read_table(spark, root, "trade_intake"), load_time).select(
        "batch_id", "line_no", "executed_at"
    )


def intake_rejections_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected intake batches with counts of each fault kind, so senders can fix them."""
    return mt.intake_rejections(
        read_table(spark, root, "trade_intake"), read_table(spark, root, "users"), read_table(spark, root, "stocks")
    )


def assign_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """New trade ids for the stored intake rows, above every stored id, in arrival order."""
    rows = mt.distinct_intake_rows(read_table(spark, root, "trade_intake")).select(*mt.INTAKE_KEY)
    base = mt.max_id(read_table(spark, root, "trades"))
    return mt.assign_ids(rows, mt.INTAKE_KEY, base)


LOADS = "trade_loads"
INTAKE_TRADES = StructType(
    [StructField("batch_id", LongType()), StructField("line_no", schemas.TRADE_INTAKE["line_no"].dataType)]
    + list(schemas.TRADES.fields)
)


def committed_loads(spark: SparkSession, load_root: str) -> list[str]:
    base = f"{load_root.rstrip('/')}/{LOADS}"
    return [
        f"{base}/{name}"
        for name in list_dir(spark, base)
        if not name.startswith((".", "_")) and "._staging-" not in name and is_committed(spark, f"{base}/{name}")
    ]


BATCH_OF_LOAD = ["load_id", "batch_id"]


def _in_force(spark: SparkSession, load_root: str, name: str) -> DataFrame | None:
    """A table of all committed loads, without the batches that a later load has replaced or withdrawn."""
    loads = committed_loads(spark, load_root)
    if not loads:
        return None
    replaced = spark.read.parquet(*[table_path(p, "replaced_batches") for p in loads])
    rows = spark.read.parquet(*[table_path(p, name) for p in loads])
    return rows.join(bounded_broadcast(replaced), BATCH_OF_LOAD, "left_anti")


def loaded_trades(spark: SparkSession, load_root: str) -> DataFrame | None:
    """Trades appended by earlier intake loads (with their batch_id and line_no), or None."""
    rows = _in_force(spark, load_root, "trades")
    return None if rows is None else conform(rows, INTAKE_TRADES, "loaded trades")


def appended_batches(spark: SparkSession, load_root: str) -> DataFrame | None:
    """The batches that earlier loads appended (load_id, batch_id), or None.

    Rejected batches are not among them, so a corrected batch loads. Each load lists its
    batch ids in a small table, so this never rereads appended trades.
    """
    return _in_force(spark, load_root, "accepted_batches")


def _changed_batches(accepted: DataFrame, loaded: DataFrame) -> DataFrame:
    """Ids of accepted batches that hold a line which is not loaded, or not with these values."""
    values = ["batch_id", "line_no", "user_id", "stock_id", "transaction_type", "quantity", "price"]
    sent = accepted.withColumn("price", F.round("price", 2).cast(schemas.TRADES["price"].dataType))
    stored = loaded.select(*values, F.col("executed_at").alias("_stored_at"))
    known = sent.join(stored, values).where("executed_at is null or executed_at = _stored_at")
    return sent.join(known.select("batch_id", "line_no"), ["batch_id", "line_no"], "left_anti").select("batch_id").distinct()


def high_water_mark(spark: SparkSession, root: str, load_root: str) -> int:
    """Largest trade id in the ledger: recorded by the last committed load, else scanned once.

    The base trade table is never changed by loads, so after the first load every later
    one reads a one-row table instead of the whole id column.
    """
    loads = committed_loads(spark, load_root)
    marks = [table_path(p, "high_water") for p in loads if path_exists(spark, table_path(p, "high_water"))]
    if marks and len(marks) == len(loads):
        return int(spark.read.parquet(*marks).agg(F.max("max_id")).first()[0])
    return mt.max_id(ledger_trades(spark, root, load_root))


def ledger_trades(spark: SparkSession, root: str, load_root: str) -> DataFrame:
    """The stored trade ledger: the base table plus every committed intake load."""
    base = read_table(spark, root, "trades")
    extra = loaded_trades(spark, load_root)
    return base if extra is None else base.unionByName(extra.select(*schemas.TRADES.fieldNames()))


def trade_intake_load(
    spark: SparkSession,
    intake: DataFrame,
    root: str,
    load_root: str,
    load_time,
    load_id: str | None = None,
    revise: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Validate intake batches, then append the accepted ones to the trade ledger in one commit.

    Returns (appended rows, rejected batch ids), both read back from the commit. ``intake``
    holds whole batches. Batches an earlier load appended are skipped, so a re-sent batch is
    never appended twice, while a corrected batch is judged anew; a load whose id is already
    committed is returned as it was, so re-running after a failure never appends twice.

    With ``revise``, ``intake`` holds all lines known of its batches, and batches appended before
    are judged again: one that has grown or changed is appended anew in place of its old rows,
    and one that is faulty by now is withdrawn. Both happen in the same commit.
    """
    load_id = load_id or uuid.uuid4().hex[:16]
    target = f"{load_root.rstrip('/')}/{LOADS}/{load_id}"
    if not is_committed(spark, target):
        users, stocks = read_table(spark, root, "users"), read_table(spark, root, "stocks")
        appended = appended_batches(spark, load_root)
        accepted, rejected = mt.split_intake(intake, users, stocks, None if revise else appended)
        replaced = spark.createDataFrame([], "load_id string, batch_id long")
        if revise and appended is not None:
            own = loaded_trades(spark, load_root).join(intake.select("batch_id").distinct(), "batch_id", "left_semi")
            changed = saved(_changed_batches(accepted, own))
            accepted = accepted.join(changed, "batch_id", "left_semi")
            replaced = appended.join(changed.union(rejected), "batch_id", "left_semi").select(*BATCH_OF_LOAD)
        base = high_water_mark(spark, root, load_root)
        new = mt.prepare_trades(accepted, load_time, base)
        mark = new.agg(F.greatest(F.coalesce(F.max("id"), F.lit(base)), F.lit(base)).alias("max_id"))
        new = new.withColumn("load_id", F.lit(load_id))
        written = {
            "trades": new, "accepted_batches": new.select(*BATCH_OF_LOAD).distinct(), "rejected_batches": rejected,
            "replaced_batches": replaced, "high_water": mark,
        }
        write_tables_atomically(spark, written, target)
    return (
        read_parquet(spark, table_path(target, "trades"), INTAKE_TRADES),
        spark.read.parquet(table_path(target, "rejected_batches")),
    )


def trade_intake_load_job(
    spark: SparkSession, root: str, load_time=DEFAULT_LOAD_TIME, load_root: str | None = None
) -> DataFrame:
    """Load the stored intake batches into ``load_root``, by default a fresh folder; the appended rows."""
    load_root = load_root or new_work_dir(spark, "trade-intake")
    appended, _ = trade_intake_load(spark, read_table(spark, root, "trade_intake"), root, load_root, load_time)
    return appended


# ---------------------------------------------------------------- merges


def stock_listing_merge(spark: SparkSession, submissions: DataFrame, stocks: DataFrame, target: str) -> DataFrame:
    """Write the merged listings to ``target`` (tables stocks, inserted, invalid); the inserted rows."""
    new, bad = mt.stock_listing_merge(submissions, stocks)
    merged = stocks.unionByName(new.select(*schemas.STOCKS.fieldNames()))
    write_tables_atomically(spark, {"inserted": new, "invalid": bad, "stocks": merged}, target)
    return spark.read.parquet(table_path(target, "inserted"))


def stock_listing_merge_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Insert submitted listings with a new ticker into a new listings table; the inserted rows."""
    target = target or new_work_dir(spark, "stock-merge")
    return stock_listing_merge(
        spark, read_table(spark, root, "stock_submissions"), read_table(spark, root, "stocks"), target
    )


def user_signup_merge(
    spark: SparkSession, signups: DataFrame, users: DataFrame, load_time, target: str
) -> DataFrame:
    """Write the merged accounts to ``target`` (tables users, inserted, invalid); the new accounts."""
    new, bad = mt.user_signup_merge(signups, users, load_time)
    merged = users.unionByName(new.select(*schemas.USERS.fieldNames()))
    write_tables_atomically(spark, {"inserted": new, "invalid": bad, "users": merged}, target)
    return spark.read.parquet(table_path(target, "inserted"))


def user_signup_merge_job(
    spark: SparkSession, root: str, load_time=DEFAULT_LOAD_TIME, target: str | None = None
) -> DataFrame:
    """Register signups with an untaken email into a new accounts table; the new accounts."""
    target = target or new_work_dir(spark, "signup-merge")
    return user_signup_merge(
        spark, read_table(spark, root, "user_signups"), read_table(spark, root, "users"), load_time, target
    )


# ---------------------------------------------------------------- deletes

_DELETE_REPORT = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows_before", LongType()),
        StructField("rows_after", LongType()),
        StructField("rows_deleted", LongType()),
    ]
)


def account_deletion(
    spark: SparkSession, closures: DataFrame, tables: dict[str, DataFrame], target: str
) -> DataFrame:
    """Delete requested accounts with all their trades and cash rows, writing the three tables together."""
    # The ids are read by three size checks and three anti-joins: compute them once.
    ids = saved(mt.accounts_to_delete(closures, tables["users"]))
    kept = {
        "users": mt.without_accounts(tables["users"], ids, "id"),
        "trades": mt.without_accounts(tables["trades"], ids, "user_id"),
        "fiat_transactions": mt.without_accounts(tables["fiat_transactions"], ids, "user_id"),
    }
    before = {n: tables[n].count() for n in kept}
    write_tables_atomically(spark, kept, target)
    after = {n: spark.read.parquet(table_path(target, n)).count() for n in kept}
    return spark.createDataFrame(
        [(n, before[n], after[n], before[n] - after[n]) for n in kept], _DELETE_REPORT
    )


def account_deletion_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Delete the accounts asked for, with their trades and cash rows; row counts per table."""
    target = target or new_work_dir(spark, "account-deletion")
    tables = {n: read_table(spark, root, n) for n in ["users", "trades", "fiat_transactions"]}
    return account_deletion(spark, read_table(spark, root, "account_closures"), tables, target)


def account_merge(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Merge accounts that share an email into the one with the lowest id, writing the three tables together.

    The trades and cash rows of the others move to it; no row is lost or changed otherwise, so the
    balances of all accounts still add up to the same. Returns each removed account with the one
    that took over and the number of trades and cash rows moved.
    """
    merged = saved(mt.shared_email_accounts(tables["users"]))
    facts = {"trades": "trades_moved", "fiat_transactions": "cash_rows_moved"}
    moved = {n: mt.with_kept_accounts(tables[n], merged) for n in facts}
    removed = merged.select(F.col("user_id").alias("id"))
    write_tables_atomically(spark, {"users": mt.without_accounts(tables["users"], removed, "id")} | moved, target)
    report, small = merged, is_small(merged)
    for name, column in facts.items():
        owned = tables[name].select("user_id").join(F.broadcast(merged) if small else merged, "user_id", "left_semi")
        report = report.join(owned.groupBy("user_id").agg(F.count(F.lit(1)).alias(column)), "user_id", "left")
    return report.select("user_id", "kept_user_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in facts.values()])


def account_merge_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the accounts that share an email; one row per account removed."""
    tables = {n: read_table(spark, root, n) for n in ["users", "trades", "fiat_transactions"]}
    return account_merge(spark, tables, target or new_work_dir(spark, "account-merge"))


_DELIST_REPORT = StructType(
    [
        StructField("stock_id", LongType()),
        StructField("listed", BooleanType()),
        StructField("trade_rows", LongType()),
        StructField("deleted", BooleanType()),
    ]
)

DEFAULT_DELISTING = [58, 59, 60, 99]


def stock_delisting(
    spark: SparkSession, stock_ids: list[int], stocks: DataFrame, trades: DataFrame, target: str
) -> DataFrame:
    """Delete the requested listings unless any still has trades; then refuse the whole request.

    Trades are never changed. When blocked, nothing is written and :class:`RequestBlocked`
    carries the report.
    """
    requested = sorted({int(i) for i in stock_ids})
    listed = {r[0] for r in stocks.where(F.col("id").isin(requested)).select("id").distinct().collect()}
    traded = dict(
        trades.where(F.col("stock_id").isin(requested)).groupBy("stock_id").count().collect()
    )
    blocked = any(traded.get(i, 0) > 0 for i in requested)
    rows = [(i, i in listed, int(traded.get(i, 0)), (not blocked) and i in listed) for i in requested]
    report = spark.createDataFrame(rows, _DELIST_REPORT)
    if blocked:
        raise RequestBlocked("listings with trades cannot be deleted; nothing deleted", report)
    write_tables_atomically(spark, {"stocks": stocks.where(~F.col("id").isin(requested))}, target)
    return report


def stock_delisting_job(
    spark: SparkSession, root: str, stock_ids=tuple(DEFAULT_DELISTING), target: str | None = None
) -> DataFrame:
    """The delisting report; for a refused request, the report of what blocked it."""
    target = target or new_work_dir(spark, "stock-delisting")
    try:
        return stock_delisting(
            spark, list(stock_ids), read_table(spark, root, "stocks"), read_table(spark, root, "trades"), target
        )
    except RequestBlocked as refused:
        return refused.report
