"""Lookups through the clustered layout stay exact while the ledger's files come, change and go."""

import os

import pytest

from ledgerlens.plans import analytics, lookups, updates
from ledgerlens.sources.tables import read_table, table_path
from tests.conftest import data_dir
from tests.ledger_rows import T0, fiat, simple_users, stocks, trades
from tests.test_updates import LOAD, requests


def add_trades(spark, root, first, n=3):
    rows = [(first + i, 1 + i % 2, 1, "BUY", 1, "1.00", T0) for i in range(n)]
    trades(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/trades.parquet")


@pytest.fixture()
def growing(spark, scratch):
    """A made-up ledger whose trades lie in a folder that more files can be added to."""
    root = f"{scratch}/ledger"
    add_trades(spark, root, 1)
    fiat(spark, [(1, 1, "DEPOSIT", "9.00", T0)]).write.parquet(f"{root}/fiat_transactions.parquet")
    simple_users(spark, [1, 2]).write.parquet(f"{root}/users.parquet")
    stocks(spark, [(1, "AAA", "Alpha")]).write.parquet(f"{root}/stocks.parquet")
    return root


def ids(rows):
    return sorted(r.id for r in rows.collect())


def laid_out(spark, segment):
    return ids(spark.read.parquet(table_path(segment, "trades_by_account")))


def test_a_new_file_lays_out_only_its_own_rows(spark, growing):
    (first,) = lookups.ensure_layout(spark, growing)
    assert lookups.ensure_layout(spark, growing) == [first]
    add_trades(spark, growing, 10)
    segments = lookups.ensure_layout(spark, growing)
    assert first in segments and len(segments) == 2
    (second,) = set(segments) - {first}
    assert laid_out(spark, first) == [1, 2, 3] and laid_out(spark, second) == [10, 11, 12]
    assert ids(lookups.account_trades(spark, growing, 1)) == [1, 3, 10, 12]
    assert ids(lookups.listing_trades(spark, growing, 1)) == [1, 2, 3, 10, 11, 12]
    assert ids(lookups.account_cash(spark, growing, 1)) == [1]


def test_files_that_are_gone_take_their_rows_along(spark, growing):
    add_trades(spark, growing, 10)
    lookups.ensure_layout(spark, growing)
    folder = f"{growing}/trades.parquet"
    gone = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    os.remove(f"{folder}/{gone}")
    assert ids(lookups.listing_trades(spark, growing, 1)) == ids(read_table(spark, growing, "trades"))


def test_many_segments_become_one(spark, growing, monkeypatch):
    monkeypatch.setattr(lookups, "MOST_SEGMENTS", 2)
    for first in (10, 20, 30):
        lookups.ensure_layout(spark, growing)
        add_trades(spark, growing, first)
    assert len(lookups.ensure_layout(spark, growing)) <= 2
    assert ids(lookups.listing_trades(spark, growing, 1)) == ids(read_table(spark, growing, "trades"))


def test_a_published_ledger_is_looked_up_in_its_current_version(spark, growing, scratch):
    ledger = f"{scratch}/published"
    updates.ledger_update(spark, requests(spark, batches=[(1, 1, 1, 1, 5)]), growing, ledger, LOAD)
    assert len(ids(lookups.account_trades(spark, ledger, 1))) == 3
    updates.ledger_update(spark, requests(spark, closures=[(1, T0)]), growing, ledger, LOAD)
    assert ids(lookups.account_trades(spark, ledger, 1)) == ids(lookups.account_cash(spark, ledger, 1)) == []
    assert ids(lookups.listing_trades(spark, ledger, 1)) == [2]


def test_one_key_jobs_give_the_same_rows_from_the_layout(spark):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir()}/{folder}"
        for job in (analytics.holdings_job, analytics.holdings_rollup_job, analytics.cash_balance_job, analytics.moving_average_job):
            for key in (1, 7, 404):
                looked_up, scanned = job(spark, root, key, clustered=True).collect(), job(spark, root, key).collect()
                assert sorted(map(str, looked_up)) == sorted(map(str, scanned))
