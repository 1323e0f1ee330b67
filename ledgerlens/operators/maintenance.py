"""Table maintenance as DataFrame operators: defaults, new ids, merges, deletes, intake checks.

These compute what a load, merge or delete changes; the jobs in
:mod:`ledgerlens.plans.maintenance` write the results atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions import ts_literal
from ledgerlens.operators.common import bounded_broadcast, global_positions, is_small, saved

INTAKE_KEY = ["batch_id", "line_no"]
# Prices are stored as DECIMAL(10,2): after rounding they must be above zero and below this.
PRICE_CEILING = "100000000.00"


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest stored id, 0 for an empty table."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def distinct_intake_rows(intake: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no); rows equal in that key are copies."""
    return intake.dropDuplicates(INTAKE_KEY)


def add_missing_time(df: DataFrame, column: str, load_time) -> DataFrame:
    """A batch sent without a time column gets ``load_time`` in it; a column that is present,
    NULLs included, is kept as sent."""
    if column in df.columns:
        return df
    return df.withColumn(column, ts_literal(load_time))


def fill_defaults(intake: DataFrame, load_time) -> DataFrame:
    """Give every row of a batch sent without times (executed_at NULL on all its rows) ``load_time``.

    Other batches keep their times as sent, isolated NULLs included. The per-batch test is
    a partially aggregated count, so one huge batch never sits whole in a task.
    """
    rows = distinct_intake_rows(intake)
    timed = rows.groupBy("batch_id").agg(F.count("executed_at").alias("_timed"))
    return rows.join(timed, "batch_id").withColumn(
        "executed_at",
        F.when(F.col("_timed") == 0, ts_literal(load_time)).otherwise(F.col("executed_at")),
    ).drop("_timed")


def assign_ids(rows: DataFrame, order: list[str], base: int, name: str = "id") -> DataFrame:
    """New ids above ``base``, consecutive and increasing in ``order`` (which must be a unique key).

    The numbering is a distributed sort, so it does not depend on how the input is split.
    """
    numbered = global_positions(rows, [F.col(c).asc() for c in order], "_pos")
    return numbered.withColumn(name, F.lit(base) + F.col("_pos")).drop("_pos")


def intake_row_faults(rows: DataFrame, users: DataFrame, stocks: DataFrame) -> DataFrame:
    """Flag each intake row with ``_faulty``: an unknown account or listing, a bad label, a bad quantity or price."""
    accounts = users.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id"))
    listings = stocks.where(F.col("id").isNotNull()).select(F.col("id").alias("stock_id")).distinct()
    asked = rows.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    if is_small(asked):
        # Few accounts in this intake: probe the accounts table map-side instead of shuffling it.
        accounts = accounts.join(F.broadcast(asked), "user_id", "left_semi")
    accounts = accounts.distinct().withColumn("_known_user", F.lit(True))
    listings = bounded_broadcast(listings.withColumn("_known_stock", F.lit(True)))
    price = F.round(F.col("price"), 2)
    faults = {
        "unknown_account": F.col("_known_user").isNull(),
        "unknown_listing": F.col("_known_stock").isNull(),
        "bad_label": ~F.coalesce(F.col("transaction_type").isin("BUY", "SELL"), F.lit(False)),
        "bad_quantity": F.coalesce(F.col("quantity") <= 0, F.lit(True)),
        "bad_price": F.coalesce(
            (price <= 0) | (price >= F.lit(PRICE_CEILING).cast(DecimalType(12, 2))), F.lit(True)
        ),
    }
    flagged = rows.join(accounts, "user_id", "left").join(listings, "stock_id", "left")
    for name, cond in faults.items():
        flagged = flagged.withColumn(f"_{name}", cond)
    any_fault = F.lit(False)
    for name in faults:
        any_fault = any_fault | F.col(f"_{name}")
    return flagged.withColumn("_faulty", any_fault).drop("_known_user", "_known_stock")


INTAKE_FAULTS = ["unknown_account", "unknown_listing", "bad_label", "bad_quantity", "bad_price"]


def intake_rejections(intake: DataFrame, users: DataFrame, stocks: DataFrame) -> DataFrame:
    """Every rejected intake batch with its row count and the number of rows with each fault kind.

    Repeated (batch_id, line_no) rows count once; a row may show several faults.
    """
    flagged = intake_row_faults(distinct_intake_rows(intake), users, stocks)
    per_batch = flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("_faulty").cast("int")).alias("_bad"),
        *[F.count(F.when(F.col(f"_{name}"), 1)).alias(name) for name in INTAKE_FAULTS],
    )
    return per_batch.where(F.col("_bad") == 1).drop("_bad")


def split_intake(intake: DataFrame, users: DataFrame, stocks: DataFrame, loaded_batches: DataFrame | None = None):
    """Split intake into (accepted rows, rejected batch ids); a batch with any faulty row is rejected whole.

    Batches listed in ``loaded_batches`` (a ``batch_id`` column) were appended before and
    are skipped, so a batch is never appended twice.
    """
    rows = distinct_intake_rows(intake)
    if loaded_batches is not None:
        rows = rows.join(loaded_batches.select("batch_id").distinct(), "batch_id", "left_anti")
    flagged = intake_row_faults(rows, users, stocks)
    # One row per batch, checkpointed: the accepted rows and the rejected list both read it,
    # so the accounts table is probed once.
    verdict = saved(flagged.groupBy("batch_id").agg(F.max(F.col("_faulty").cast("int")).alias("_bad")))
    rejected = verdict.where(F.col("_bad") == 1).select("batch_id")
    good = verdict.where(F.col("_bad") == 0).select("batch_id")
    accepted = rows.join(good, "batch_id", "left_semi")
    return accepted, rejected


def prepare_trades(accepted: DataFrame, load_time, base_id: int) -> DataFrame:
    """Accepted intake rows as ledger trades: default times, rounded prices and new ids."""
    filled = fill_defaults(accepted, load_time)
    priced = filled.withColumn("price", F.round(F.col("price"), 2).cast(DecimalType(10, 2)))
    numbered = assign_ids(priced, INTAKE_KEY, base_id)
    return numbered.select(
        "batch_id", "line_no", "id", "user_id", "stock_id", "transaction_type", "quantity", "price", "executed_at"
    )


def _too_long(c: str, limit: int):
    return F.length(F.rtrim(F.col(c))) > limit


def merge_new_keys(
    offered: DataFrame,
    stored: DataFrame,
    key: str,
    order_col: str,
    invalid,
    base_id: int,
) -> tuple[DataFrame, DataFrame]:
    """Insert-if-absent: (new rows with ids, invalid rows).

    Valid offered rows whose ``key`` is not stored yet are inserted, the lowest
    ``order_col`` winning among rows sharing a key; stored rows are never changed. Keys
    are compared byte for byte. New ids increase with ``order_col``.
    """
    bad = offered.where(invalid)
    valid = offered.where(~invalid)
    fresh = valid.join(stored.select(F.col(key)).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    winners = fresh.groupBy(key).agg(F.min(order_col).alias(order_col))
    firsts = fresh.join(winners, [key, order_col], "left_semi")
    return assign_ids(firsts, [order_col], base_id), bad


def stock_listing_merge(
    submissions: DataFrame, stocks: DataFrame, base_id: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """(inserted listings, invalid submissions) for submitted listings whose ticker is new.

    New ids lie above ``base_id``, by default the highest stored one.
    """
    invalid = (
        F.col("ticker").isNull()
        | F.col("company_name").isNull()
        | _too_long("ticker", 10)
        | _too_long("company_name", 150)
    )
    new, bad = merge_new_keys(submissions, stocks, "ticker", "submission_id", invalid, max_id(stocks) if base_id is None else base_id)
    return new.select("id", "ticker", "company_name", "submission_id"), bad


def user_signup_merge(
    signups: DataFrame, users: DataFrame, load_time, base_id: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """(new accounts, invalid signups) for signups whose email is not taken yet.

    New ids lie above ``base_id``, by default the highest stored one.
    """
    invalid = (
        F.col("name").isNull() | F.col("email").isNull() | _too_long("name", 100) | _too_long("email", 100)
    )
    new, bad = merge_new_keys(signups, users, "email", "signup_id", invalid, max_id(users) if base_id is None else base_id)
    return new.select("id", "name", "email", ts_literal(load_time).alias("created_at"), "signup_id"), bad


def accounts_to_delete(closures: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct requested account ids that exist in users."""
    requested = closures.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    return requested.join(users.select("id").distinct(), "id", "left_semi")


def without_accounts(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not one of ``ids`` (column ``id``); NULL keys stay."""
    drop = ids.select(F.col("id").alias(column))
    drop = F.broadcast(drop) if is_small(drop) else drop
    return df.join(drop, column, "left_anti")


def shared_email_accounts(users: DataFrame) -> DataFrame:
    """(user_id, kept_user_id) of every account whose email an account with a lower id has too.

    Emails are compared byte for byte; accounts without one share it with nobody.
    """
    lowest = users.where(F.col("email").isNotNull()).groupBy("email").agg(F.min("id").alias("kept_user_id"), F.max("id").alias("_last"))
    shared = lowest.where(F.col("_last") > F.col("kept_user_id")).drop("_last")
    both = users.join(shared, "email").where(F.col("id") != F.col("kept_user_id"))
    return both.select(F.col("id").alias("user_id"), "kept_user_id").distinct()


def with_kept_accounts(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with the account that stays in place of each ``merged`` one; all others are unchanged."""
    merged = F.broadcast(merged) if is_small(merged) else merged
    moved = rows.join(merged, "user_id", "left").withColumn("user_id", F.coalesce("kept_user_id", "user_id"))
    return moved.select(*rows.columns)
