"""Report, export, layout and profile jobs over a stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import profile, reports
from ledgerlens.plans import lookups
from ledgerlens.plans.analytics import DEFAULT_CUTOFF, DEFAULT_STOCK_ID, DEFAULT_USER_ID
from ledgerlens.session import new_work_dir
from ledgerlens.sources import json_export, layout
from ledgerlens.sources.tables import read_ledger, read_table, table_path, write_tables_atomically


def account_snapshot_job(spark: SparkSession, root: str, user_id=DEFAULT_USER_ID, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """One account's balance at the cutoff with its long positions, formatted for display."""
    t = read_ledger(spark, root)
    return reports.account_snapshot(t["users"], t["fiat_transactions"], t["trades"], t["stocks"], user_id, cutoff)


def account_snapshot_all_users_job(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The display snapshot of every account in one job."""
    t = read_ledger(spark, root)
    return reports.account_snapshot_all_users(t["users"], t["fiat_transactions"], t["trades"], t["stocks"], cutoff)


def leaderboard_report_job(spark: SparkSession, root: str, limit=10) -> DataFrame:
    """The leaderboard with display names, money labels and a top-three flag."""
    return reports.leaderboard_report(read_table(spark, root, "trades"), read_table(spark, root, "users"), limit)


def growth_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly value and growth as a chart series, oldest month first, with month labels."""
    return reports.growth_series(read_table(spark, root, "trades"))


def _panel(name: str, df: DataFrame, ordered: bool) -> DataFrame:
    """A dashboard panel as (panel, row_no, json) rows; row_no keeps display order."""
    rows = df.withColumn("_i", F.monotonically_increasing_id()) if ordered else df.withColumn("_i", F.lit(0))
    return rows.select(
        F.lit(name).alias("panel"),
        F.row_number().over(Window.orderBy("_i")).cast("int").alias("row_no"),
        json_export.json_column(df).alias("json"),
    )


def dashboard_load(tables: dict[str, DataFrame], user_id, cutoff, limit: int = 10) -> DataFrame:
    """One account's dashboard from a single read of the four tables: (panel, row_no, json).

    Panels: 'snapshot' (balance at the cutoff with long positions), 'leaderboard' and
    'growth' (oldest month first). All panels are built from the same DataFrames, so
    they see the same stored files.
    """
    u, f, t, s = tables["users"], tables["fiat_transactions"], tables["trades"], tables["stocks"]
    snapshot = reports.account_snapshot(u, f, t, s, user_id, cutoff)
    board = reports.leaderboard_report(t, u, limit)
    growth = reports.growth_series(t)
    return (
        _panel("snapshot", snapshot, False)
        .unionByName(_panel("leaderboard", board, True))
        .unionByName(_panel("growth", growth, True))
    )


def dashboard_load_job(spark: SparkSession, root: str, user_id=DEFAULT_USER_ID, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """One account's dashboard panels from a single read of the ledger."""
    return dashboard_load(read_ledger(spark, root), user_id, cutoff)


def dashboard_refresh(spark: SparkSession, tables: dict[str, DataFrame], cutoff, target: str, limit: int = 10) -> DataFrame:
    """Rebuild the dashboard report tables for all accounts under ``target`` in one commit.

    Writes account_snapshots, leaderboard_report and growth_series; returns (table_name, rows).
    """
    u, f, t, s = tables["users"], tables["fiat_transactions"], tables["trades"], tables["stocks"]
    out = {
        "account_snapshots": reports.account_snapshot_all_users(u, f, t, s, cutoff),
        "leaderboard_report": reports.leaderboard_report(t, u, limit),
        "growth_series": reports.growth_series(t),
    }
    write_tables_atomically(spark, out, target)
    counts = [(name, spark.read.parquet(table_path(target, name)).count()) for name in out]
    return spark.createDataFrame(counts, "table_name string, rows long")


def dashboard_refresh_job(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Rebuild the dashboard report tables for all accounts in a new folder; rows per table."""
    return dashboard_refresh(spark, read_ledger(spark, root), cutoff, new_work_dir(spark, "dashboard"))


def result_json_export_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every trades row as a JSON object, written as lines under ``target``; returns (id, json)."""
    target = target or new_work_dir(spark, "json-export")
    return json_export.export_json(read_table(spark, root, "trades"), target, key="id")


def clustered_trade_layout_job(
    spark: SparkSession, root: str, user_id=DEFAULT_USER_ID, target: str | None = None
) -> DataFrame:
    """Write the clustered layouts, then read one account's trades back from them."""
    target = target or new_work_dir(spark, "layout")
    layout.write_clustered(spark, read_table(spark, root, "trades"), read_table(spark, root, "fiat_transactions"), target)
    return layout.account_trades(spark, target, user_id)


def stock_trade_lookup_job(spark: SparkSession, root: str, stock_id=DEFAULT_STOCK_ID) -> DataFrame:
    """One listing's trades, read from the listing-clustered layout of the ledger."""
    return lookups.listing_trades(spark, root, stock_id)


def cash_movement_lookup_job(spark: SparkSession, root: str, user_id=DEFAULT_USER_ID) -> DataFrame:
    """One account's cash movements, read from the account-clustered layout of the ledger."""
    return lookups.account_cash(spark, root, user_id)


def ledger_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Size and shape counts of the ledger, one row per metric."""
    t = read_ledger(spark, root)
    return profile.ledger_profile(t["users"], t["stocks"], t["trades"], t["fiat_transactions"])
