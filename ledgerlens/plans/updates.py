"""Changes to a whole ledger, waiting requests or generated rows, published as its current version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlens import schemas
from ledgerlens.operators import generate
from ledgerlens.operators import maintenance as mt
from ledgerlens.operators.common import bounded_broadcast, saved
from ledgerlens.plans.generation import DEFAULT_NOW, DEFAULT_SEED
from ledgerlens.plans.maintenance import DEFAULT_LOAD_TIME
from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import read_ledger, read_table, table_path, write_tables_atomically
from ledgerlens.sources.versions import ACCOUNT_COLUMNS, CONTENTS, Version, current_version, version_path

REQUESTS = ["stock_submissions", "user_signups", "trade_intake", "account_closures"]
_REPORT = StructType(
    [StructField("table_name", StringType())]
    + [StructField(c, LongType()) for c in ("rows_before", "rows_added", "rows_deleted", "rows_after")]
)


def first_version(spark: SparkSession, tables: str) -> Version:
    """The plain ledger tables under ``tables`` as the version that the first update builds on."""
    stored = read_ledger(spark, tables)
    found = {n: df.agg(F.count(F.lit(1)), F.max("id")).first() for n, df in stored.items()}
    return Version(
        0, {n: [table_path(tables, n)] for n in stored},
        rows={n: r[0] for n, r in found.items()}, highest={n: r[1] or 0 for n, r in found.items()},
    )


def _open(requests: DataFrame, done: DataFrame | None, kind: str, key: str) -> DataFrame:
    """The requests of one kind that no earlier update has carried out."""
    if done is None:
        return requests
    return requests.join(done.filter(F.col("kind") == kind).select(F.col("request_id").alias(key)), key, "left_anti")


def ledger_update(
    spark: SparkSession, requests: dict[str, DataFrame], tables: str, ledger: str, load_time=DEFAULT_LOAD_TIME,
    used: dict[str, int] | None = None, first: Version | None = None,
) -> DataFrame:
    """Apply waiting listings, signups, trade batches and closures, and publish the new current ledger.

    ``requests`` has the tables of ``REQUESTS``. The first update builds on the plain tables under
    ``tables``, later ones on the newest version under ``ledger``. Every request is judged against
    the ledger as it was: a new account makes no faulty batch good, and the email of an account
    being closed is still taken. Closing an account removes its trades and cash movements, those
    loaded in this run included. A request carried out before is never carried out again.
    New ids lie above all that the ledger ever gave and, by table, above those in ``used``.
    ``first`` is as in :func:`latest`.

    Readers of ``ledger`` see the new version of all four tables at once. Beside them lie the
    tables invalid_submissions, invalid_signups and rejected_batches. Returns the rows before,
    added, deleted and after for each ledger table. A second update that runs at the same time
    fails without changing anything, as both would publish the same version.
    """
    before, stored = latest(spark, tables, ledger, first)
    done = spark.read.parquet(*before.requests) if before.requests else None
    top = {n: max(highest, (used or {}).get(n, 0)) for n, highest in before.highest.items()}

    listings, bad_listings = mt.stock_listing_merge(
        _open(requests["stock_submissions"], done, "listing", "submission_id"), stored["stocks"], top["stocks"]
    )
    accounts, bad_signups = mt.user_signup_merge(
        _open(requests["user_signups"], done, "signup", "signup_id"), stored["users"], load_time, top["users"]
    )
    accepted, rejected = mt.split_intake(
        _open(requests["trade_intake"], done, "batch", "batch_id"), stored["users"], stored["stocks"]
    )
    trades = mt.prepare_trades(accepted, load_time, top["trades"])
    # Counted, listed as carried out and written: compute each once.
    new = {"stocks": saved(listings), "users": saved(accounts), "trades": saved(trades)}
    closed = saved(mt.accounts_to_delete(requests["account_closures"], stored["users"]))

    carried_out = [("stocks", "listing", "submission_id"), ("users", "signup", "signup_id"), ("trades", "batch", "batch_id")]
    carried_out = [new[n].select(F.lit(kind).alias("kind"), F.col(key).alias("request_id")) for n, kind, key in carried_out]
    deleted, leaving = {}, bounded_broadcast(closed)
    for name, column in ACCOUNT_COLUMNS.items():
        owners = stored[name].select(F.col(column).alias("id"))
        if name == "trades":
            owners = owners.union(new[name].select("user_id"))
        deleted[name] = owners.join(leaving, "id", "left_semi").count()
    beside = {"invalid_submissions": bad_listings, "invalid_signups": bad_signups, "rejected_batches": rejected}
    requested = carried_out[0].union(carried_out[1]).union(carried_out[2]).distinct()
    after, added = _publish(spark, ledger, before, new, beside, requested, closed, deleted)
    rows = [(n, before.rows[n], added[n], deleted.get(n, 0), after.rows[n]) for n in stored]
    return spark.createDataFrame(rows, _REPORT)


def _publish(
    spark: SparkSession, ledger: str, before: Version, new: dict[str, DataFrame], beside: dict[str, DataFrame] | None = None,
    carried_out: DataFrame | None = None, closed: DataFrame | None = None, deleted: dict[str, int] | None = None,
) -> tuple[Version, dict[str, int]]:
    """Publish the version after ``before``: its tables with ``new`` rows and without ``closed`` accounts.

    Also returns the number of new rows of each table.
    """
    target = version_path(ledger, before.number + 1)
    found = {n: df.agg(F.count(F.lit(1)), F.max("id")).first() for n, df in new.items()}
    added = {n: found[n][0] if n in found else 0 for n in before.parts}
    tables = {n: new[n].select(*schemas.LEDGER_TABLES[n].fieldNames()) for n in new if added[n]} | (beside or {})
    if carried_out is not None:
        tables["carried_out"] = carried_out
    if closed is not None:
        tables["deleted_accounts"] = closed
    version = Version(
        before.number + 1,
        parts={n: paths + ([table_path(target, n)] if added[n] else []) for n, paths in before.parts.items()},
        deleted=before.deleted + ([table_path(target, "deleted_accounts")] if closed is not None else []),
        requests=before.requests + ([table_path(target, "carried_out")] if carried_out is not None else []),
        rows={n: rows + added[n] - (deleted or {}).get(n, 0) for n, rows in before.rows.items()},
        highest={n: max(highest, (found[n][1] if n in found else 0) or 0) for n, highest in before.highest.items()},
    )
    write_tables_atomically(spark, tables, target, texts={CONTENTS: version.to_json()})
    return version, added


def latest(
    spark: SparkSession, tables: str, ledger: str, first: Version | None = None
) -> tuple[Version, dict[str, DataFrame]]:
    """The version that a change of ``ledger`` builds on, with its tables; ``tables`` holds the first one's.

    A caller that knows the ``first`` version from an earlier call saves counting those tables again.
    """
    before = current_version(spark, ledger)
    stored = read_ledger(spark, tables if before is None else ledger)
    return before or first or first_version(spark, tables), stored


def ledger_simulation(
    spark: SparkSession, tables: str, ledger: str, stocks: int = 15, users: int = 1000, trades: int = 1_000_000,
    seed: int = DEFAULT_SEED, now=DEFAULT_NOW,
) -> DataFrame:
    """Append generated listings, accounts, cash movements and trades, and publish them together.

    Each step sees what the ones before it made: new accounts get cash, and new accounts and
    listings trade. The first load builds on the plain tables under ``tables``, later ones on the
    newest version under ``ledger``. If a step fails, nothing is published. Equal parameters and
    an equal ledger give equal rows. Returns the rows before, added and after for each table.
    """
    before, stored = latest(spark, tables, ledger)
    top = before.highest
    new = {
        "stocks": saved(generate.gen_stocks(spark, stored["stocks"], stocks, seed, top["stocks"])),
        "users": saved(generate.gen_users(spark, stored["users"], users, seed, now, top["users"])),
    }
    accounts = stored["users"].unionByName(new["users"])
    listings = stored["stocks"].unionByName(new["stocks"])
    fiat = "fiat_transactions"
    new[fiat] = generate.gen_cash(accounts, stored[fiat], seed, now, top[fiat])
    new["trades"] = generate.gen_trades(spark, accounts, listings, stored["trades"], trades, seed, now, top["trades"])
    after, added = _publish(spark, ledger, before, new)
    report = StructType([f for f in _REPORT.fields if f.name != "rows_deleted"])
    return spark.createDataFrame([(n, before.rows[n], added[n], after.rows[n]) for n in stored], report)


def ledger_simulation_job(
    spark: SparkSession, root: str, ledger: str | None = None, stocks: int = 15, users: int = 1000,
    trades: int = 1_000_000, seed: int = DEFAULT_SEED, now=DEFAULT_NOW,
) -> DataFrame:
    """Fill the ledger stored under ``root`` with generated rows, published in ``ledger``; row counts per table."""
    return ledger_simulation(spark, root, ledger or new_work_dir(spark, "simulation"), stocks, users, trades, seed, now)


def ledger_update_job(
    spark: SparkSession, root: str, ledger: str | None = None, load_time=DEFAULT_LOAD_TIME
) -> DataFrame:
    """Apply the requests waiting under ``root`` and publish the current ledger in ``ledger``; row counts per table.

    ``ledger`` is by default a fresh folder. Give it to any analytics job to read the published ledger.
    """
    requests = {n: read_table(spark, root, n) for n in REQUESTS}
    return ledger_update(spark, requests, root, ledger or new_work_dir(spark, "ledger"), load_time)
