"""Monthly gains agree with account values at every month start; risk agrees with plain scenario losses."""

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import accounts, performance
from ledgerlens.operators.cash import month_starts
from tests.ledger_rows import T0, fiat, simple_users, stocks, trades


def made_up_trades(n, seed):
    """A third of the trades belong to account 1; some have no time, price or known listing."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        when = T0 + dt.timedelta(hours=12 * rng.randrange(200)) if rng.random() < 0.97 else None
        price = None if rng.random() < 0.03 else f"{rng.randrange(0, 900) / 100:.2f}"
        user = 1 if rng.random() < 0.33 else rng.randrange(2, 12)
        rows.append((i, user, rng.randrange(1, 6), rng.choice(["BUY", "SELL", "x"]), rng.randrange(1, 9), price, when))
    return rows


LISTED = [(i, f"T{i}", f"Company {i}") for i in range(1, 5)]  # listing 5 is unknown


def test_monthly_gains_follow_the_account_values(spark):
    t, s, u = trades(spark, made_up_trades(600, 1)), stocks(spark, LISTED), simple_users(spark, range(1, 14))
    booked = [
        (1, 1, "DEPOSIT", "50.00", dt.datetime(2024, 2, 1)), (2, 1, "WITHDRAWAL", "20.00", dt.datetime(2024, 2, 1, 0, 0, 1)),
        (3, 13, "DEPOSIT", "5.00", dt.datetime(2023, 5, 1)), (4, 13, "DEPOSIT", None, dt.datetime(2024, 2, 9)),
        (5, 13, "DEPOSIT", "7.00", dt.datetime(2024, 4, 1)), (5, 13, "DEPOSIT", "7.00", dt.datetime(2024, 4, 1)),
        (6, 1, "DEPOSIT", "9.00", dt.datetime(2024, 4, 1, 1)), (7, 99, "DEPOSIT", "9.00", dt.datetime(2024, 2, 2)),
    ]
    f = fiat(spark, booked)
    instants = month_starts("2023-12-01", "2024-04-01")
    worth = {
        at: {r.user_id: r.total_value for r in accounts.account_value(u, s, t, f, at).collect()} for at in instants
    }
    want = {}
    for month, end in zip(instants, instants[1:]):
        for user in range(1, 14):
            paid = sum(
                (Decimal(m) if a == "DEPOSIT" else -Decimal(m) for _, who, a, m, at in booked if who == user and m and month < at <= end),
                Decimal(0),
            )
            opening, closing = worth[month][user], worth[end][user]
            want[user, month] = (opening, paid, closing - opening - paid, closing)
    rows = performance.account_performance(u, s, t, f, "2023-12-01", "2024-03-01").collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("days", [1, 45])
def test_risk_equals_the_losses_of_every_scenario(spark, days):
    rows, cutoff = made_up_trades(600, 2), dt.datetime(2024, 3, 1, 12)
    known = [r for r in rows if r[2] < 5 and r[6] is not None]

    def price(stock, at):
        found = [(r[6], r[0], float(r[5])) for r in known if r[2] == stock and r[6] <= at and r[5] and float(r[5]) > 0]
        return max(found)[2] if found else None

    shares = defaultdict(int)
    for r in known:
        if r[6] <= cutoff:
            shares[r[1], r[2]] += r[4] if r[3] == "BUY" else -r[4]
    losses = defaultdict(list)
    for n in range(days):
        end = cutoff - dt.timedelta(days=n)
        falls = {}
        for stock in range(1, 5):
            a, b, now = price(stock, end - dt.timedelta(days=1)), price(stock, end), price(stock, cutoff)
            falls[stock] = now * (1 - b / a) if a else 0
        for user in range(1, 14):
            losses[user].append(sum(shares[user, stock] * falls[stock] for stock in falls))
    k = math.ceil(days / 20)
    u = simple_users(spark, range(1, 14))
    got = performance.portfolio_risk(u, stocks(spark, LISTED), trades(spark, rows), cutoff, days).collect()
    value = accounts.account_value(u, stocks(spark, LISTED), trades(spark, rows), fiat(spark, []), cutoff)
    assert {r.user_id: r.positions_value for r in got} == {r.user_id: r.positions_value for r in value.collect()}
    for r in got:
        worst = sorted(losses[r.user_id], reverse=True)[:k]
        assert r.value_at_risk == pytest.approx(worst[-1], abs=0.006)
        assert r.expected_shortfall == pytest.approx(sum(worst) / k, abs=0.006)
    assert {(r.value_at_risk, r.expected_shortfall) for r in got if r.user_id > 11} == {(0, 0)}


def test_no_trades_at_all(spark):
    none, s, u = trades(spark, []), stocks(spark, LISTED), simple_users(spark, [1])
    assert [tuple(r) for r in performance.portfolio_risk(u, s, none, T0).collect()] == [(1, 0, 0, 0)]
    rows = performance.account_performance(u, s, none, fiat(spark, []), "2024-01-01", "2024-12-01").collect()
    assert len(rows) == 12 and {tuple(r)[2:] for r in rows} == {(0, 0, 0, 0)}


def test_no_task_sums_for_too_many_accounts(spark, monkeypatch):
    monkeypatch.setattr(performance, "SUMS_PER_TASK", 100)
    held = spark.range(4000).select((F.col("id") % 400).alias("user_id"), F.col("id").alias("stock_id"))
    dealt = performance._by_account(held, held, 25).groupBy(F.spark_partition_id()).agg(F.countDistinct("user_id").alias("n"))
    found = [r.n for r in dealt.collect()]
    assert sum(found) == 400 and max(found) <= 20
