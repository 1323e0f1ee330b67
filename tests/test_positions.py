"""Positions, snapshots and the top percentile of a small ledger, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import market, portfolio, reports
from tests.ledger_rows import T0, fiat, simple_users, stocks, trades

D = Decimal
MAY = dt.datetime(2024, 5, 1)


@pytest.fixture(scope="module")
def ledger(spark):
    u = simple_users(spark, [1, 2, 3])
    s = stocks(spark, [(1, "AAA", "Alpha"), (2, "BBB", "Beta"), (3, "BBB", "Beta")])
    t = trades(spark, [
        (1, 1, 1, "BUY", 1500, "2.00", T0),
        (2, 1, 1, "SELL", 250, "3.00", MAY),
        (3, 1, 2, "BUY", 4, "10.00", T0),
        (4, 1, 3, "BUY", 6, "10.00", MAY),  # another listing with the same ticker and company
        (5, 2, 1, "SELL", 8, "5.00", T0),
        (6, 2, 2, "BUY", 5, "1.00", None),
        (7, 2, 2, "SELL", 5, "1.00", T0),
        (8, 3, 9, "BUY", 1, "1.00", T0),  # no such listing
    ])
    f = fiat(spark, [(1, 1, "DEPOSIT", "5000.00", T0), (2, 2, "WITHDRAWAL", "1234.50", T0)])
    return u, f, t, s


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_long_and_short_positions(ledger):
    _, _, t, s = ledger
    assert rows(portfolio.holdings(t, s, 1)) == [("AAA", "Alpha", 1250), ("BBB", "Beta", 10)]
    assert rows(portfolio.holdings_all_users(t, s)) == [(1, "AAA", "Alpha", 1250), (1, "BBB", "Beta", 10)]
    assert rows(portfolio.short_positions(t, s)) == [(2, "AAA", "Alpha", -8)]


def test_positions_at_a_cutoff_leave_out_later_and_untimed_trades(ledger):
    _, _, t, s = ledger
    got = rows(portfolio.holdings_as_of(t, s, dt.datetime(2024, 4, 30)))
    assert got == [(1, "AAA", "Alpha", 1500), (1, "BBB", "Beta", 4)]


def test_rollup_ends_with_the_total(ledger):
    _, _, t, s = ledger
    assert [tuple(r) for r in portfolio.holdings_rollup(t, s, 1).collect()] == [
        ("Alpha", 1250), ("Beta", 10), ("TOTAL", 1260)
    ]


def test_snapshots_show_balance_and_positions(ledger):
    u, f, t, s = ledger
    cutoff = dt.datetime(2024, 4, 30, 9, 5)
    # 5000 - 1500 * 2 - 4 * 10; the trades of May come later.
    label = "30/04/2024, 09:05:00"
    first = [
        (1, "Trader 1", D("1960.00"), "$1,960.00", False, label, "AAA", "Alpha", 1250, "1,250"),
        (1, "Trader 1", D("1960.00"), "$1,960.00", False, label, "BBB", "Beta", 10, "10"),
    ]
    assert rows(reports.account_snapshot(u, f, t, s, 1, cutoff)) == first
    # -1234.50 + 8 * 5 + 5; the purchase without a time never counts.
    others = [
        (2, "Trader 2", D("-1189.50"), "-$1,189.50", True, label, None, None, None, None),
        (3, "Trader 3", D("-1.00"), "-$1.00", True, label, None, None, None, None),
    ]
    assert rows(reports.account_snapshot_all_users(u, f, t, s, cutoff)) == first + others


def test_top_percentile_keeps_the_largest_known_account(ledger):
    u, _, t, _ = ledger
    # 3000 + 750 + 40 + 60 traded by account 1, far above the others.
    assert rows(market.top_percentile(t, u)) == [(1, "Trader 1", D("3850.00"), 1)]


def test_times_that_a_clock_change_skips_stay_as_stored(spark):
    from ledgerlens.functions import timestamp_label
    from ledgerlens.sources.json_export import iso_local

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        t = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-31 02:30:00' AS t UNION ALL SELECT TIMESTAMP_NTZ'2024-03-31 02:30:00.25'")
        got = rows(t.select(timestamp_label("t"), iso_local("t")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [("31/03/2024, 02:30:00", "2024-03-31T02:30:00"), ("31/03/2024, 02:30:00", "2024-03-31T02:30:00.25")]


def test_quantiles_keep_listings_without_prices_and_answer_with_stored_values(spark):
    from ledgerlens.operators import approx

    big = ["99999999.97", "99999999.99"]
    t = trades(spark, [(1, 1, 1, "BUY", 3, None, T0), (2, 1, 2, "BUY", 2, "1.50", T0)]
               + [(10 + i, 1, 3, "BUY", 2_000_000_001, p, T0) for i, p in enumerate(big)])
    got = {r.stock_id: tuple(r)[1:] for r in approx.trade_value_quantiles(t).collect()}
    assert got[1] == (0, None, None, None)
    assert got[2] == (1, D("3.00"), D("3.00"), D("3.00"))
    values = {D(p) * 2_000_000_001 for p in big}
    assert got[3][0] == 2 and set(got[3][1:]) <= values
    assert approx.top_percentile_threshold(t).first().threshold_volume == sum(values) + 3
