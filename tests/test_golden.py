"""Hand-computed cases: the service's own three cases plus edge cases of every analytics operator."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import cash, market, portfolio, quality
from tests.ledger_rows import T0, fiat, simple_users, stocks, trades, users

D = Decimal


def test_leaderboard_ranks_buys_and_sells_by_money(spark):
    u = simple_users(spark, [1, 2], {1: "Ada Quill", 2: "Bo Fenn"})
    t = trades(spark, [(1, 1, 1, "BUY", 100, "100.00", T0), (2, 2, 1, "SELL", 10, "50.00", T0)])
    rows = [tuple(r) for r in market.leaderboard(t, u, 10).collect()]
    assert rows == [(1, 1, "Ada Quill", D("10000.00")), (2, 2, "Bo Fenn", D("500.00"))]


def test_negative_price_and_amount_are_violations(spark):
    t = trades(spark, [(1, 1, 1, "BUY", 10, "-500.00", T0)])
    f = fiat(spark, [(1, 1, "DEPOSIT", "-1000.00", T0)])
    got = {tuple(r) for r in quality.check_positive({"trades": t, "fiat_transactions": f}).collect()}
    assert got == {("trades", "positive", "price", 1), ("fiat_transactions", "positive", "amount", 1)}


def test_balance_counts_cash_and_purchases(spark):
    u = simple_users(spark, [1])
    f = fiat(spark, [(1, 1, "DEPOSIT", "10000", T0), (2, 1, "WITHDRAWAL", "2000", T0)])
    t = trades(spark, [(1, 1, 1, "BUY", 10, "300", T0)])
    row = cash.cash_balance(u, f, t, 1, dt.datetime(2024, 6, 1)).first()
    assert row.total_fiat_balance == D("5000.00")


@pytest.fixture()
def positions(spark):
    s = stocks(spark, [(1, "AAA", "Alpha"), (2, "AAB", "Alpha"), (3, "BBB", "Beta"), (4, "CCC", "Gamma")])
    t = trades(
        spark,
        [
            (1, 1, 1, "BUY", 10, "1.00", T0), (2, 1, 1, "SELL", 4, "1.00", T0), (3, 1, 2, "BUY", 5, "1.00", T0),
            (4, 1, 3, "BUY", 3, "1.00", T0), (5, 1, 3, "SELL", 3, "1.00", T0), (6, 1, 4, "SELL", 7, "1.00", T0),
        ],
    )
    return s, t


def test_holdings_and_rollup(spark, positions):
    s, t = positions
    assert {tuple(r) for r in portfolio.holdings(t, s, 1).collect()} == {("AAA", "Alpha", 6), ("AAB", "Alpha", 5)}
    assert [tuple(r) for r in portfolio.holdings_rollup(t, s, 1).collect()] == [
        ("Alpha", 11), ("Beta", 0), ("Gamma", -7), ("TOTAL", 4)
    ]
    assert portfolio.holdings(t, s, 2).count() == 0
    assert [tuple(r) for r in portfolio.holdings_rollup(t, s, 2).collect()] == [("TOTAL", None)]


def test_rollup_for_all_accounts_matches_one_account(spark, positions):
    s, t = positions
    u = simple_users(spark, [1, 2])
    rows = sorted(tuple(r) for r in portfolio.holdings_rollup_all_users(t, s, u).collect())
    assert rows == [
        (1, 1, "Alpha", 11), (1, 2, "Beta", 0), (1, 3, "Gamma", -7), (1, 4, "TOTAL", 4), (2, 1, "TOTAL", None)
    ]


def test_rollup_keeps_unknown_listings_in_a_null_row(spark, positions):
    s, t = positions
    t = t.unionByName(trades(spark, [(7, 1, 404, "BUY", 2, "1.00", T0)]))
    assert [tuple(r) for r in portfolio.holdings_rollup(t, s, 1).collect()] == [
        ("Alpha", 11), ("Beta", 0), ("Gamma", -7), (None, 2), ("TOTAL", 6)
    ]


def test_position_census_always_has_four_states(spark, positions):
    _, t = positions
    got = dict(tuple(r) for r in portfolio.position_census(t).collect())
    assert got == {"long": 2, "closed": 1, "short": 1, "unknown": 0}


def test_cutoff_is_inclusive_and_untimed_rows_never_count(spark):
    u = simple_users(spark, [1])
    f = fiat(spark, [(1, 1, "DEPOSIT", "1000.00", dt.datetime(2024, 1, 1)), (2, 1, "WITHDRAWAL", "50.00", None)])
    t = trades(
        spark,
        [(1, 1, 1, "BUY", 2, "100.00", dt.datetime(2024, 1, 2)), (2, 1, 1, "SELL", 1, "150.00", dt.datetime(2024, 1, 3))],
    )
    def at(day):
        return cash.cash_balance(u, f, t, 1, day).first().total_fiat_balance

    assert at(dt.datetime(2023, 12, 31)) == D("0.00")
    assert at(dt.datetime(2024, 1, 2)) == D("800.00")
    assert at(dt.datetime(2024, 1, 3)) == D("950.00")
    assert cash.cash_balance(u, f, t, 99, dt.datetime(2024, 1, 3)).count() == 0
    history = {r.as_of.month: r.total_fiat_balance for r in cash.cash_balance_history(u, f, t, "2024-01-01", "2024-02-01").collect()}
    assert history == {1: D("1000.00"), 2: D("950.00")}


@pytest.mark.parametrize("same_time", [False, True])
def test_moving_average_frame(spark, same_time):
    rows = [
        (i, 1, 1, "BUY", 1, f"{i}.00", T0 if same_time else T0 + dt.timedelta(minutes=i)) for i in range(1, 13)
    ]
    t = trades(spark, rows)
    top3 = [r.avg_price_last_10 for r in market.moving_average(t, 1, 3).collect()]
    assert top3 == [D("7.5"), D("6.5"), D("5.5")]
    full = [r.avg_price_last_10 for r in market.moving_average(t, 1, 50).collect()]
    assert len(full) == 12 and full[-2:] == [D("1.5"), D("1.0")]
    per_stock = market.moving_average_all_stocks(t, 3).orderBy("position").collect()
    assert [(r.position, r.avg_price_last_10) for r in per_stock] == [(1, D("7.5")), (2, D("6.5")), (3, D("5.5"))]


def test_moving_average_puts_untimed_trades_newest(spark):
    t = trades(spark, [(1, 1, 1, "BUY", 1, "2.00", T0), (2, 1, 1, "BUY", 1, "4.00", None)])
    rows = market.moving_average(t, 1, 50).collect()
    assert [r.executed_at for r in rows] == [None, T0]
    assert [r.avg_price_last_10 for r in rows] == [D("3"), D("2")]


def test_leaderboard_ties_and_limits(spark):
    u = simple_users(spark, [1, 2, 3, 4, 5])
    t = trades(
        spark,
        [(1, 1, 1, "BUY", 5, "100", T0), (2, 2, 1, "SELL", 5, "100", T0), (3, 3, 1, "BUY", 3, "100", T0),
         (4, 4, 1, "BUY", 1, "100", T0)],
    )
    assert [(r.rank, r.user_id) for r in market.leaderboard(t, u, 10).collect()] == [(1, 1), (1, 2), (2, 3), (3, 4)]
    assert [r.user_id for r in market.leaderboard(t, u, 1).collect()] == [1]
    assert market.leaderboard(t, u, 0).count() == 0
    with pytest.raises(ValueError):
        market.leaderboard(t, u, -1)


def test_monthly_growth_gaps_and_null_month(spark):
    t = trades(
        spark,
        [(1, 1, 1, "BUY", 1, "100", dt.datetime(2024, 1, 5)), (2, 1, 1, "BUY", 1, "150", dt.datetime(2024, 2, 5)),
         (3, 1, 1, "BUY", 1, "75", dt.datetime(2024, 4, 5)), (4, 1, 1, "BUY", 1, "30", None)],
    )
    rows = [(r.trade_month, r.growth_percentage) for r in market.monthly_growth(t).collect()]
    assert rows == [
        (None, D("-60.00")), (dt.datetime(2024, 4, 1), D("-50.00")), (dt.datetime(2024, 2, 1), D("50.00")),
        (dt.datetime(2024, 1, 1), None),
    ]


def test_growth_is_rounded_once(spark):
    t = trades(
        spark,
        [(1, 1, 1, "BUY", 100, "1000000.00", dt.datetime(2024, 1, 5)),
         (2, 1, 1, "BUY", 100, "1123449.96", dt.datetime(2024, 2, 5))],
    )
    assert market.monthly_growth(t).first().growth_percentage == D("12.34")


@pytest.mark.parametrize("n,expected", [(1, 1), (99, 1), (100, 1), (101, 2), (150, 2), (1000, 10), (1499, 15)])
def test_top_percentile_is_a_count_cut(spark, n, expected):
    u = simple_users(spark, range(1, n + 1))
    t = trades(spark, [(i, i, 1, "BUY", 1, f"{i}.00", T0) for i in range(1, n + 1)])
    rows = market.top_percentile(t, u).collect()
    assert len(rows) == expected
    assert [r.user_id for r in rows] == list(range(n, n - expected, -1))


def test_large_count_cut_uses_distributed_numbering(spark, monkeypatch):
    monkeypatch.setattr(market, "TOP_K_IN_TASK", 0)
    u = simple_users(spark, range(1, 301))
    t = trades(spark, [(i, i, 1, "BUY", 1, f"{i % 7}.00", T0) for i in range(1, 301)])
    got = [r.user_id for r in market.top_percentile(t, u).collect()]
    monkeypatch.setattr(market, "TOP_K_IN_TASK", 100_000)
    want = [r.user_id for r in market.top_percentile(t, u).collect()]
    assert got == want and len(got) == 3


def test_long_leaderboard_uses_distributed_ranks(spark, monkeypatch):
    u = simple_users(spark, range(1, 41))
    t = trades(spark, [(i, i, 1, "BUY", 1, f"{i % 6}.00", T0) for i in range(1, 41)] + [(99, 7, 1, "BUY", None, "1", T0)])
    want = [tuple(r) for r in market.leaderboard(t, u, 25).collect()]
    monkeypatch.setattr(market, "TOP_K_IN_TASK", 0)
    got = [tuple(r) for r in market.leaderboard(t, u, 25).collect()]
    assert got == want and len(got) == 25


def test_growth_with_zero_and_negative_bases(spark):
    # Made-up faulty rows: a zero price and a negative quantity give zero and negative volumes.
    t = trades(
        spark,
        [(1, 1, 1, "BUY", 5, "0.00", dt.datetime(2024, 1, 5)), (2, 1, 1, "BUY", 1, "100.00", dt.datetime(2024, 2, 5)),
         (3, 1, 1, "BUY", -1, "100.00", dt.datetime(2024, 3, 5)), (4, 1, 1, "BUY", 1, "50.00", dt.datetime(2024, 4, 5)),
         (5, 1, 1, "BUY", 3, "0.33", dt.datetime(2024, 5, 5))],
    )
    got = {r.trade_month.month: r.growth_percentage for r in market.monthly_growth(t).collect()}
    # Feb over a zero base is NULL; Mar: (-100 - 100) / 100; Apr: (50 + 100) / -100; May: (0.99 - 50) / 50.
    assert got == {1: None, 2: None, 3: D("-200.00"), 4: D("-150.00"), 5: D("-98.02")}


def test_long_per_listing_limits_use_distributed_positions(spark, monkeypatch):
    rows = [(i, i % 7 + 1, i % 3 + 1, "BUY", 1, f"{(i * 37) % 11}.00", T0 + dt.timedelta(minutes=i % 13)) for i in range(1, 200)]
    t = trades(spark, rows + [(500, 1, 1, "SELL", 2, None, None)])
    u = simple_users(spark, range(1, 8))
    want_ma = sorted(map(tuple, market.moving_average_all_stocks(t, 40).collect()))
    want_lb = sorted(map(tuple, market.leaderboard_by_stock(t, u, 4).collect()))
    monkeypatch.setattr(market, "GROUP_LIMIT_IN_TASK", 0)
    assert sorted(map(tuple, market.moving_average_all_stocks(t, 40).collect())) == want_ma
    assert sorted(map(tuple, market.leaderboard_by_stock(t, u, 4).collect())) == want_lb


def test_long_moving_average_uses_distributed_positions(spark, monkeypatch):
    rows = [(i, 1, 1, "BUY", 1, f"{(i * 37) % 11}.00", T0 + dt.timedelta(minutes=i % 13)) for i in range(1, 120)]
    t = trades(spark, rows)
    want = [tuple(r) for r in market.moving_average(t, 1, 60).collect()]
    monkeypatch.setattr(market, "TOP_K_IN_TASK", 0)
    assert [tuple(r) for r in market.moving_average(t, 1, 60).collect()] == want


def test_default_cutoff_is_now(spark):
    u = simple_users(spark, [1])
    f = fiat(spark, [(1, 1, "DEPOSIT", "10000", T0), (2, 1, "WITHDRAWAL", "2000", T0)])
    t = trades(spark, [(1, 1, 1, "BUY", 10, "300", T0), (2, 1, 1, "SELL", 1, "5", dt.datetime(2999, 1, 1))])
    row = cash.cash_balance(u, f, t, 1).first()
    assert row.total_fiat_balance == D("5000.00")
    assert abs((row.calculated_at - dt.datetime.now()).total_seconds()) < 600


def test_cohort_activity_counts_accounts_once_per_month(spark):
    u = users(
        spark,
        [(1, "A", "a@example.com", dt.datetime(2024, 1, 15)), (2, "B", "b@example.com", dt.datetime(2024, 1, 20)),
         (3, "C", "c@example.com", None)],
    )
    t = trades(
        spark,
        [(1, 1, 1, "BUY", 1, "10.00", dt.datetime(2024, 1, 20)), (2, 1, 1, "SELL", 2, "10.00", dt.datetime(2024, 1, 21)),
         (3, 2, 1, "BUY", 1, "5.00", dt.datetime(2024, 3, 1)), (4, 3, 1, "BUY", 1, "1.00", dt.datetime(2024, 3, 2)),
         (5, 9, 1, "BUY", 1, "1.00", dt.datetime(2024, 3, 2)), (6, 1, 1, "BUY", 1, "1.00", None)],
    )
    got = {
        (r.cohort_month, r.trade_month, r.months_since_signup, r.active_accounts, r.trade_rows, r.traded_volume)
        for r in market.cohort_activity(t, u).collect()
    }
    jan, mar = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)
    assert got == {(jan, jan, 0, 1, 2, D("30.00")), (jan, mar, 2, 1, 1, D("5.00")), (None, mar, None, 1, 1, D("1.00"))}


def test_census_counts_positions_of_unknown_size(spark):
    # Made-up faulty rows: NULL quantities on one position, a lower-case label on another.
    t = trades(
        spark,
        [(1, 1, 1, "BUY", None, "1.00", T0), (2, 1, 1, "SELL", None, "1.00", T0),
         (3, 2, 1, "buy", 5, "1.00", T0), (4, 2, 2, "BUY", 5, "1.00", T0), (4, 2, 2, "BUY", 5, "1.00", T0)],
    )
    got = dict(tuple(r) for r in portfolio.position_census(t).collect())
    assert got == {"long": 1, "closed": 0, "short": 1, "unknown": 1}
