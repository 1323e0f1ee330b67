"""Reports renewed after a change equal those of a full refresh, and only the change is counted."""

from collections import Counter

from ledgerlens import schemas
from ledgerlens.operators import market
from ledgerlens.plans import dashboard, reporting, updates
from ledgerlens.sources.tables import read_ledger, read_table, write_tables_atomically
from tests.conftest import data_dir
from tests.ledger_rows import T0, fiat, simple_users, stocks, trades

CUTOFF = "2024-07-01 00:00:00"


def rows(spark, folder):
    return {n: Counter(map(tuple, spark.read.parquet(f"{folder}/{n}.parquet").collect())) for n in dashboard.REPORTS}


def check(spark, report, ledger, target, before, number, scratch, cutoff=CUTOFF):
    """The reports equal a full refresh of the ledger, and the counts fit the rows; returns the rows."""
    full = f"{scratch}/full-{number}"
    reporting.dashboard_refresh(spark, read_ledger(spark, ledger), cutoff, full)
    now = rows(spark, f"{target}/{number:08d}")
    assert now == rows(spark, full)
    totals = spark.read.parquet(f"{target}/{number:08d}/account_volumes.parquet").collect()
    assert Counter(map(tuple, totals)) == Counter(map(tuple, market.user_volumes(read_table(spark, ledger, "trades")).collect()))
    for r in report.collect():
        old, new = before[r.table_name], now[r.table_name]
        assert tuple(r)[1:] == (old.total(), (old - new).total(), (new - old).total(), new.total())
    return now


def test_stored_requests_change_the_reports_like_a_full_refresh(spark, scratch):
    for folder in ("sf0.001", "odd"):
        root, ledger, target = f"{data_dir()}/{folder}", f"{scratch}/{folder}/ledger", f"{scratch}/{folder}/reports"
        report = dashboard.dashboard_update_job(spark, root, ledger, target)
        before = rows(spark, f"{target}/00000001")
        check(spark, report, ledger, target, before, 2, f"{scratch}/{folder}")
        known = {r.id for r in read_table(spark, root, "users").collect()}
        new = {r.id for r in read_table(spark, ledger, "users").collect()} - known
        asked = {r.user_id for r in read_table(spark, root, "account_closures").collect()}
        assert new and not new & (asked | {r.user_id for r in read_table(spark, root, "trades").collect()})


def test_each_kind_of_change(spark, scratch):
    # Made-up rows: trades of account 9 and listing 3 are stored before these exist; trade 5 comes twice.
    small = write_tables_atomically(spark, {
        "users": simple_users(spark, [1, 2, 8]),
        "stocks": stocks(spark, [(1, "AAA", "Alpha"), (2, "BBB", "Beta")]),
        "trades": trades(spark, [
            (1, 1, 1, "BUY", 10, "1.00", T0), (2, 2, 2, "BUY", 5, None, T0.replace(month=3)),
            (3, 9, 1, "BUY", 4, "2.00", None), (4, 1, 3, "BUY", 7, "1.00", T0.replace(month=2)),
            (5, 8, 1, "BUY", 1, None, T0), (5, 8, 1, "BUY", 1, None, T0), (6, 1, 1, "SELL", None, "1.00", T0),
        ]),
        "fiat_transactions": fiat(spark, [(1, 2, "DEPOSIT", "10.00", T0)]),
    }, f"{scratch}/tables")
    ledger, target = f"{scratch}/ledger", f"{scratch}/reports"

    def update(cutoff=CUTOFF):
        return dashboard.update_reports(spark, small, ledger, target, cutoff)

    none = {n: Counter() for n in dashboard.REPORTS}
    before = check(spark, update(), small, target, none, 1, scratch)

    def apply(**given):
        waiting = {n: spark.createDataFrame(given.get(n, []), schemas.TABLES[n]) for n in updates.REQUESTS}
        updates.ledger_update(spark, waiting, small, ledger, CUTOFF)

    # Account 9 and listing 3 appear; the month in which only account 2 traded goes with that account.
    apply(
        user_signups=[(1, "New", "new@example.com", T0)], stock_submissions=[(1, "CCC", "Gamma", T0)],
        account_closures=[(2, T0)],
    )
    before = check(spark, update(), ledger, target, before, 2, scratch)
    assert {r[0] for r in before["account_snapshots"]} == {1, 8, 9}
    assert len(before["growth_series"]) == 3
    # Two changes of the ledger, one of the reports.
    updates.ledger_simulation(spark, small, ledger, 2, 5, 200)
    apply(account_closures=[(1, T0)])
    before = check(spark, update(), ledger, target, before, 3, scratch)
    before = check(spark, update(), ledger, target, before, 4, scratch)
    check(spark, update("2030-01-01 00:00:00"), ledger, target, before, 5, scratch, "2030-01-01 00:00:00")


def test_an_update_counts_the_stored_tables_once(spark, scratch, monkeypatch):
    counted, count = [], updates.first_version
    monkeypatch.setattr(updates, "first_version", lambda *given: counted.append(given) or count(*given))
    dashboard.dashboard_update_job(spark, f"{data_dir()}/sf0.001", f"{scratch}/ledger", f"{scratch}/reports")
    assert len(counted) == 1


def test_trades_of_new_listings_are_sought_by_range(spark, scratch):
    root, ledger = f"{data_dir()}/sf0.001", f"{scratch}/ledger"
    before = updates.latest(spark, root, ledger)[0]
    updates.ledger_simulation(spark, root, ledger, 2, 1, 1)
    touched = dashboard._touched(spark, before, *updates.latest(spark, root, ledger))
    assert "GreaterThanOrEqual(stock_id," in touched._jdf.queryExecution().executedPlan().toString()
