"""Ledger updates: all tables change together, readers follow, and nothing is carried out twice."""

from decimal import Decimal

import pytest

from ledgerlens import schemas
from ledgerlens.operators import quality
from ledgerlens.plans import analytics, updates
from ledgerlens.sources.tables import read_ledger, read_table, write_tables_atomically
from ledgerlens.sources.versions import current_version
from tests.conftest import data_dir
from tests.ledger_rows import T0, fiat, simple_users, stocks, trades

LOAD = "2025-01-01 00:00:00"


@pytest.fixture()
def small(spark, scratch):
    """A made-up ledger of three accounts and two listings."""
    return write_tables_atomically(spark, {
        "users": simple_users(spark, [1, 2, 3]),
        "stocks": stocks(spark, [(1, "AAA", "Alpha"), (2, "BBB", "Beta")]),
        "trades": trades(spark, [(1, 1, 1, "BUY", 10, "1.00", T0), (2, 2, 1, "BUY", 5, "2.00", T0), (3, 3, 2, "SELL", 1, "3.00", T0)]),
        "fiat_transactions": fiat(spark, [(1, 2, "DEPOSIT", "10.00", T0), (2, 3, "DEPOSIT", "20.00", T0)]),
    }, f"{scratch}/tables")


def requests(spark, listings=(), signups=(), batches=(), closures=()):
    rows = [(b, n, u, s, "BUY", q, Decimal("4.0000"), T0) for b, n, u, s, q in batches]
    given = {"stock_submissions": listings, "user_signups": signups, "trade_intake": rows, "account_closures": closures}
    return {n: spark.createDataFrame(list(r), schemas.TABLES[n]) for n, r in given.items()}


def counts(report):
    return {r.table_name: tuple(r)[1:] for r in report.collect()}


def test_published_changes_are_what_jobs_read(spark, small, scratch):
    ledger = f"{scratch}/ledger"
    waiting = requests(
        spark,
        listings=[(1, "CCC", "Gamma", T0), (2, "AAA", "Again", T0), (3, None, "No ticker", T0)],
        signups=[(1, "New", "new@example.com", T0), (2, "Taken", "trader2@example.com", T0), (3, None, "x@example.com", T0)],
        batches=[(1, 1, 1, 1, 7), (1, 2, 2, 1, 7), (2, 1, 1, 1, 7), (2, 2, 4, 1, 7), (3, 1, 1, 3, 1)],
        closures=[(2, T0), (2, T0), (4, T0), (99, T0)],
    )
    report = counts(updates.ledger_update(spark, waiting, small, ledger, LOAD))
    assert report == {
        "users": (3, 1, 1, 3), "stocks": (2, 1, 0, 3), "trades": (3, 2, 2, 3), "fiat_transactions": (2, 0, 1, 1)
    }
    for name, (_, _, _, after) in report.items():
        assert read_table(spark, ledger, name).count() == after
    assert {r.id for r in read_table(spark, ledger, "users").collect()} == {1, 3, 4}
    assert [(r.stock_balance) for r in analytics.holdings_job(spark, ledger, 1).collect()] == [17]
    assert {r.user_id: r.total_volume for r in analytics.leaderboard_job(spark, ledger).collect()} == {1: 38, 3: 3}
    published = f"{ledger}/ledger_versions/00000001"
    assert [r[0] for r in spark.read.parquet(f"{published}/invalid_submissions.parquet").select("submission_id").collect()] == [3]
    assert [r[0] for r in spark.read.parquet(f"{published}/invalid_signups.parquet").select("signup_id").collect()] == [3]
    assert sorted(r[0] for r in spark.read.parquet(f"{published}/rejected_batches.parquet").collect()) == [2, 3]
    assert read_table(spark, small, "users").count() == 3  # the source stays as it was

    # The same requests again: batches that are good by now load, nothing loads twice, ids stay unique.
    again = counts(updates.ledger_update(spark, waiting, small, ledger, LOAD))
    assert again["stocks"] == (3, 0, 0, 3) and again["fiat_transactions"] == (1, 0, 0, 1)
    assert again["trades"][1] == 3  # batches 2 and 3, whose account and listing exist now
    ids = [r.id for r in read_table(spark, ledger, "trades").collect()]
    assert len(ids) == len(set(ids))


def test_a_closed_account_is_not_registered_again_from_the_same_signup(spark, small, scratch):
    ledger = f"{scratch}/ledger"
    signup = [(1, "New", "new@example.com", T0)]
    updates.ledger_update(spark, requests(spark, signups=signup), small, ledger, LOAD)
    updates.ledger_update(spark, requests(spark, closures=[(4, T0)]), small, ledger, LOAD)
    report = counts(updates.ledger_update(spark, requests(spark, signups=signup), small, ledger, LOAD))
    assert report["users"] == (3, 0, 0, 3)
    later = [(2, "Later", "new@example.com", T0)]
    updates.ledger_update(spark, requests(spark, signups=later), small, ledger, LOAD)
    assert {r.id for r in read_table(spark, ledger, "users").collect()} == {1, 2, 3, 5}  # id 4 is not given again


def test_a_failed_update_publishes_nothing(spark, small, scratch, monkeypatch):
    ledger = f"{scratch}/ledger"

    def broken(*args):
        raise OSError("made up: no space left")

    monkeypatch.setattr("ledgerlens.sources.tables.write_text", broken)
    with pytest.raises(OSError):
        updates.ledger_update(spark, requests(spark, closures=[(1, T0)]), small, ledger, LOAD)
    assert current_version(spark, ledger) is None


def test_stored_requests_follow_the_law_of_counts(spark, scratch):
    root, ledger = f"{data_dir()}/sf0.01", f"{scratch}/ledger"
    report = counts(updates.ledger_update_job(spark, root, ledger))
    for name, (before, added, deleted, after) in report.items():
        assert before == spark.read.parquet(f"{root}/{name}.parquet").count()
        assert after == before + added - deleted == read_table(spark, ledger, name).count()
    assert report["trades"][1] > 0 and report["users"][2] > 0


def generated(spark, ledger):
    return {n: sorted(map(str, read_table(spark, ledger, n).collect())) for n in schemas.LEDGER_TABLES}


def test_generated_rows_are_stored_together_and_keep_the_rules(spark, small, scratch):
    updates.ledger_update(spark, requests(spark, closures=[(3, T0)]), small, f"{scratch}/a", LOAD)
    updates.ledger_update(spark, requests(spark, closures=[(3, T0)]), small, f"{scratch}/b", LOAD)
    for ledger in ("a", "b"):
        report = counts(updates.ledger_simulation(spark, small, f"{scratch}/{ledger}", 5, 20, 2000))
        assert report["stocks"] == (2, 5, 7) and report["users"] == (2, 20, 22) and report["trades"] == (2, 2000, 2002)
        before, added, after = report["fiat_transactions"]
        assert (before, after) == (1, 1 + added) and 2 * 22 <= added <= 6 * 22
        for name, numbers in report.items():
            assert read_table(spark, f"{scratch}/{ledger}", name).count() == numbers[-1]
    assert generated(spark, f"{scratch}/a") == generated(spark, f"{scratch}/b")
    tables = read_ledger(spark, f"{scratch}/a")
    assert quality.ledger_violations(tables).count() == 0
    traded = {r.user_id for r in tables["trades"].collect()}
    assert len(traded) > 15 and 3 not in traded  # new accounts trade; the closed one's id is not given again
    again = counts(updates.ledger_simulation(spark, small, f"{scratch}/a", 5, 20, 100))
    assert again["trades"] == (2002, 100, 2102) and again["stocks"][1] <= 5


def test_a_failed_simulation_stores_nothing(spark, small, scratch):
    with pytest.raises(ValueError):
        updates.ledger_simulation(spark, small, f"{scratch}/ledger", 5, 20, -1)
    assert current_version(spark, f"{scratch}/ledger") is None
