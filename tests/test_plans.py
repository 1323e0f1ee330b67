"""Physical plans: filters reach the scans, no Python in the hot path, no ledger-sized single-task window."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import analytics
from ledgerlens.sources import layout
from ledgerlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_account_filter_is_pushed_into_the_scan(spark, root):
    plan = _plan(analytics.holdings_job(spark, root))
    assert "EqualTo(user_id,1)" in plan
    assert "BroadcastHashJoin" in plan


def test_cutoff_filter_is_pushed_into_both_scans(spark, root):
    plan = _plan(analytics.cash_balance_job(spark, root))
    assert "LessThanOrEqual(executed_at" in plan and "LessThanOrEqual(created_at" in plan


@pytest.mark.parametrize(
    "job",
    [
        analytics.holdings_all_users_job, analytics.cash_balance_all_users_job, analytics.leaderboard_job,
        analytics.monthly_growth_job, analytics.moving_average_all_stocks_job, analytics.holdings_rollup_all_users_job,
        analytics.leaderboard_by_stock_job,
    ],
)
def test_no_python_in_analytics(spark, root, job):
    plan = _plan(job(spark, root))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, root):
    plan = _plan(analytics.monthly_growth_job(spark, root))
    assert "ReadSchema: struct<quantity:int,price:decimal(10,2),executed_at:timestamp_ntz>" in plan or (
        "user_id" not in plan.split("ReadSchema")[1].split("\n")[0]
    )


def test_per_listing_top_rows_are_limited_before_the_shuffle(spark, root):
    df = analytics.moving_average_all_stocks_job(spark, root)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_leaderboard_cuts_before_ranking(spark, root):
    plan = _plan(analytics.leaderboard_job(spark, root))
    assert "TakeOrderedAndProject" in plan or "limit" in plan.lower()


def _files_read(df) -> int:
    """Files the scan actually opened, from the scan node's metrics after running the query."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return int(scan.metrics().apply("numFiles").value())


def _files_with(spark, path: str, key: str, value: int) -> int:
    """Files below ``path`` that hold rows of the given key."""
    rows = spark.read.parquet(path).where(F.col(key) == value)
    return rows.select(F.input_file_name()).distinct().count()


def test_lookups_open_only_files_with_the_requested_key(spark, root, scratch):
    target = os.path.join(scratch, "layout")
    tables = {n: read_table(spark, root, n) for n in ["trades", "fiat_transactions"]}
    layout.write_clustered(spark, tables["trades"], tables["fiat_transactions"], target, write_tasks=16)
    for user in [1, 2, 17, 40]:
        for name, read in [("trades_by_account", layout.account_trades), ("cash_by_account", layout.account_cash)]:
            held = _files_with(spark, os.path.join(target, f"{name}.parquet"), "user_id", user)
            assert held == 0 or _files_read(read(spark, target, user)) == held
    by_listing = os.path.join(target, "trades_by_listing.parquet")
    assert _files_read(layout.listing_trades(spark, target, 1)) == _files_with(spark, by_listing, "stock_id", 1)
    assert layout.account_trades(spark, target, -5).count() == 0


@pytest.mark.parametrize(
    "job",
    [analytics.holdings_all_users_job, analytics.cash_balance_all_users_job, analytics.leaderboard_job,
     analytics.monthly_growth_job, analytics.leaderboard_by_stock_job],
)
def test_per_key_sums_are_partial_before_the_shuffle(spark, root, job):
    """A hot account is pre-summed in every map task: a partial aggregate sits below each exchange."""
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    below = plan.split("Exchange hashpartitioning")[1:]
    assert any("partial_sum" in part.split("Exchange")[0] for part in below)
