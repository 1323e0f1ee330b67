"""Report tables that follow a ledger's versions: after a change, only what it touched is computed anew."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions import month_start, trade_value
from ledgerlens.operators import market, reports
from ledgerlens.operators.common import bounded_broadcast, materialized_side, saved
from ledgerlens.plans.analytics import DEFAULT_CUTOFF
from ledgerlens.plans.maintenance import DEFAULT_LOAD_TIME
from ledgerlens.plans.updates import REQUESTS, latest, ledger_update
from ledgerlens.session import list_dir, new_work_dir, read_text
from ledgerlens.sources.tables import is_committed, read_ledger, read_table, read_version, table_path, write_tables_atomically
from ledgerlens.sources.versions import ACCOUNT_COLUMNS, Version, changes

REPORTS = ["account_snapshots", "leaderboard_report", "growth_series"]
BASIS = "basis.json"  # the ledger version and the settings that a set of reports was made with
_REPORT = "table_name string, rows_before long, rows_removed long, rows_added long, rows_after long"


def _newest(spark: SparkSession, target: str) -> str | None:
    """The folder of the newest complete set of reports under ``target``."""
    names = [n for n in list_dir(spark, target) if n.isdigit() and is_committed(spark, f"{target}/{n}")]
    return f"{target}/{max(names)}" if names else None


def _month_volumes(trades: DataFrame, sign: int = 1) -> DataFrame:
    """Sums per month that further trades can be added to and taken from."""
    value = trade_value()
    return trades.groupBy(month_start("executed_at").alias("trade_month")).agg(
        (F.sum(value) * sign).cast(DecimalType(38, 2)).alias("value"),
        (F.count(value) * sign).alias("priced"),
        (F.count(F.lit(1)) * sign).alias("trade_rows"),
    )


def _of(rows: DataFrame, column: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose ``column`` is one of ``ids``, or with ``left_anti`` the others."""
    return rows.join(ids.select(F.col("id").alias(column)), column, how).select(*rows.columns)


def _differences(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """How many rows are gone and how many are new, when equal rows are matched one to one."""
    both = before.withColumn("_n", F.lit(-1)).union(after.select(*before.columns).withColumn("_n", F.lit(1)))
    net = both.groupBy(*before.columns).agg(F.sum("_n").alias("_n"))
    gone, new = F.sum(F.greatest(-F.col("_n"), F.lit(0))), F.sum(F.greatest("_n", F.lit(0)))
    return tuple(n or 0 for n in net.agg(gone, new).first())


def _touched(spark: SparkSession, before: Version, after: Version, stored: dict[str, DataFrame]) -> DataFrame:
    """Ids of the accounts whose rows, or whose positions' listings, differ between two versions."""
    parts, deleted = changes(before, after)
    ids = [read_version(spark, after, n, parts[n]).select(F.col(c).alias("id")) for n, c in ACCOUNT_COLUMNS.items() if parts[n]]
    if deleted:
        ids.append(spark.read.schema("id long").parquet(*deleted))
    if parts["stocks"]:  # a new listing may have an id that trades used before it was listed
        listed = materialized_side(read_version(spark, after, "stocks", parts["stocks"]).select("id").distinct())
        # Most new ids lie above all that trades use: the range lets the scan skip files by their statistics.
        lowest, highest = listed.agg(F.min("id"), F.max("id")).first()
        near = stored["trades"].where(F.col("stock_id").between(lowest, highest))
        ids.append(_of(near, "stock_id", listed).select(F.col("user_id").alias("id")))
    if not ids:
        return spark.createDataFrame([], "id long")
    return reduce(DataFrame.union, ids).distinct()


def _publish_reports(
    spark: SparkSession, tables: str, ledger: str, target: str, cutoff, limit: int, first: Version | None = None
) -> tuple[str | None, str, DataFrame | None]:
    """Publish the next set of reports: the folders of the last set and of this one, and the accounts renewed.

    The accounts are None where all were. ``first`` is as in :func:`ledgerlens.plans.updates.latest`.
    """
    version, stored = latest(spark, tables, ledger, first)
    last = _newest(spark, target)
    basis = {"cutoff": str(cutoff), "limit": limit}
    made_with = json.loads(read_text(spark, f"{last}/{BASIS}")) if last else {}

    accounts, touched = {n: stored[n] for n in ACCOUNT_COLUMNS}, None
    if all(made_with.get(k) == v for k, v in basis.items()):
        before = Version(**made_with["version"])
        touched = materialized_side(_touched(spark, before, version, stored))
        accounts = {n: _of(stored[n], c, touched) for n, c in ACCOUNT_COLUMNS.items()}
    snapshots = reports.account_snapshot_all_users(
        accounts["users"], accounts["fiat_transactions"], accounts["trades"], stored["stocks"], cutoff
    )
    if touched is None:
        volumes, months = market.user_volumes(stored["trades"]), _month_volumes(stored["trades"])
    else:
        old = {n: spark.read.parquet(table_path(last, n)) for n in ("account_snapshots", "account_volumes", "month_volumes")}
        snapshots = _of(old["account_snapshots"], "user_id", touched, "left_anti").unionByName(snapshots)
        volumes, months = [old["account_volumes"]], [old["month_volumes"]]
        parts, deleted = changes(before, version)
        if deleted:
            gone = bounded_broadcast(spark.read.schema("id long").parquet(*deleted).distinct())
            volumes = [_of(old["account_volumes"], "user_id", gone, "left_anti")]
            months.append(_month_volumes(_of(read_version(spark, before, "trades"), "user_id", gone), -1))
        if parts["trades"]:
            added = read_version(spark, version, "trades", parts["trades"])
            volumes.append(market.user_volumes(added))
            months.append(_month_volumes(added))
        total = F.sum("total_volume").cast(DecimalType(31, 2)).alias("total_volume")
        volumes = reduce(DataFrame.unionByName, volumes).groupBy("user_id").agg(total)
        sums = [F.sum(c).alias(c) for c in ("value", "priced", "trade_rows")]
        months = reduce(DataFrame.unionByName, months).groupBy("trade_month").agg(*sums).where("trade_rows > 0")
        months = months.withColumn("value", F.col("value").cast(DecimalType(38, 2)))
    volumes, months = saved(volumes), saved(months)

    current = F.when(F.col("priced") > 0, F.col("value")).cast(DecimalType(31, 2)).alias("current_volume")
    new = {
        "account_snapshots": snapshots,
        "leaderboard_report": reports.board_rows(market.rank_volumes(volumes, stored["users"], limit)),
        "growth_series": reports.growth_rows(market.with_growth(months.select("trade_month", current), [])),
        "account_volumes": volumes,
        "month_volumes": months,
    }
    number = int(last.rsplit("/", 1)[1]) + 1 if last else 1
    path = f"{target}/{number:08d}"
    write_tables_atomically(spark, new, path, texts={BASIS: json.dumps(basis | {"version": version.__dict__})})
    return last, path, touched


def update_reports(
    spark: SparkSession, tables: str, ledger: str, target: str, cutoff=DEFAULT_CUTOFF, limit: int = 10
) -> DataFrame:
    """Bring the dashboard's report tables under ``target`` up to date with the current ledger.

    The ledger is the newest version under ``ledger`` or, before the first one, the tables under
    ``tables``. Snapshots are computed again only for accounts that changed since the last set of
    reports. The traded totals of accounts and months get the value of new trades added and that
    of deleted ones taken away. The leaderboard and the growth series follow from those totals.
    Everything is computed where there are no reports yet, or where they have another cutoff or limit.

    The reports equal those of a full refresh and are published together, as the next numbered
    folder. Returns for each report table its rows before, removed, added and after.
    """
    last, path, touched = _publish_reports(spark, tables, ledger, target, cutoff, limit)
    rows = []
    for name in REPORTS:
        after = spark.read.parquet(table_path(path, name))
        earlier = spark.read.parquet(table_path(last, name)) if last else after.limit(0)
        sides = earlier, after
        if touched is not None and name == "account_snapshots":  # the other accounts' rows were copied
            sides = [_of(side, "user_id", touched) for side in sides]
        rows.append((name, earlier.count(), *_differences(*sides), after.count()))
    return spark.createDataFrame(rows, _REPORT)


def used_ids(ledger: dict[str, DataFrame], requests: dict[str, DataFrame]) -> dict[str, int]:
    """The highest account and listing ids that stored or waiting rows refer to, whether these exist or not."""
    found = {"users": 0, "stocks": 0}
    for rows in (ledger["trades"], ledger["fiat_transactions"], requests["trade_intake"], requests["account_closures"]):
        columns = {"users": "user_id", "stocks": "stock_id"}
        columns = {n: c for n, c in columns.items() if c in rows.columns}
        highest = rows.agg(*[F.max(c) for c in columns.values()]).first()
        found |= {n: max(found[n], top or 0) for n, top in zip(columns, highest)}
    return found


def dashboard_update(
    spark: SparkSession, requests: dict[str, DataFrame], tables: str, ledger: str, target: str,
    load_time=DEFAULT_LOAD_TIME, cutoff=DEFAULT_CUTOFF, limit: int = 10,
) -> DataFrame:
    """Apply the waiting requests to the ledger, then renew what they change in the report tables.

    New accounts and listings get ids that no stored or waiting row refers to, so none starts with
    the trades of an unknown one. Returns for each report table its rows before, removed, added and
    after; a row with a changed value counts as removed and as added.
    """
    version, stored = latest(spark, tables, ledger)
    if _newest(spark, target) is None:
        _publish_reports(spark, tables, ledger, target, cutoff, limit, version)
    ledger_update(spark, requests, tables, ledger, load_time, used_ids(stored, requests), version)
    return update_reports(spark, tables, ledger, target, cutoff, limit)


def dashboard_update_job(
    spark: SparkSession, root: str, ledger: str | None = None, target: str | None = None,
    load_time=DEFAULT_LOAD_TIME, cutoff=DEFAULT_CUTOFF, limit: int = 10,
) -> DataFrame:
    """Apply the requests waiting under ``root`` and bring the dashboard's reports up to date; changes per table."""
    requests = {n: read_table(spark, root, n) for n in REQUESTS}
    ledger, target = ledger or new_work_dir(spark, "ledger"), target or new_work_dir(spark, "dashboard")
    return dashboard_update(spark, requests, root, ledger, target, load_time, cutoff, limit)
