"""Positions and monthly growth of the stored ledgers, added up row by row in plain Python."""

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerlens.plans import analytics, reporting
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark):
    root = os.path.join(data_dir(), request.param)
    rows = {n: spark.read.parquet(f"{root}/{n}.parquet").collect() for n in ("trades", "stocks", "users")}
    return root, rows


def net_shares(trades, key):
    """Net shares per key; None where every quantity is missing."""
    sums = {}
    for t in trades:
        sums.setdefault(key(t), None)
        if t.quantity is not None:
            sums[key(t)] = (sums[key(t)] or 0) + (t.quantity if t.transaction_type == "BUY" else -t.quantity)
    return sums


def growth(trades):
    """(month, value, value before, percent) in order of time, trades without a time last."""
    months = {}
    for t in trades:
        month = t.executed_at and dt.datetime(t.executed_at.year, t.executed_at.month, 1)
        months.setdefault(month, None)
        if t.price is not None and t.quantity is not None:
            months[month] = (months[month] or 0) + t.price * t.quantity
    rows, before = [], None
    for month in sorted(months, key=lambda m: (m is None, m or dt.datetime.min)):
        value, percent = months[month], None
        if value is not None and before:
            percent = (100 * (value - before) / before).quantize(Decimal("0.01"), ROUND_HALF_UP)
        rows.append((month, value, before, percent))
        before = value
    return rows


def test_monthly_growth_and_its_series(spark, stored):
    root, rows = stored
    want = growth(rows["trades"])
    got = [tuple(r) for r in analytics.monthly_growth_job(spark, root).collect()]
    assert got == want[::-1]
    series = [(r.trade_month, r.current_volume, r.previous_volume, r.growth_percentage)
              for r in reporting.growth_series_job(spark, root).collect()]
    assert series == sorted(want, key=lambda r: (r[0] is not None, r[0] or dt.datetime.min))


def test_monthly_growth_of_each_listing(spark, stored):
    root, rows = stored
    by_stock = defaultdict(list)
    for t in rows["trades"]:
        by_stock[t.stock_id].append(t)
    want = {(stock, r[0]): r[1:] for stock, own in by_stock.items() for r in growth(own)}
    got = {(r[0], r[1]): tuple(r)[2:] for r in analytics.monthly_growth_by_stock_job(spark, root).collect()}
    assert got == want


def test_positions_by_state(spark, stored):
    root, rows = stored
    nets = net_shares(rows["trades"], lambda t: (t.user_id, t.stock_id)).values()
    states = ["unknown" if n is None else "long" if n > 0 else "short" if n < 0 else "closed" for n in nets]
    got = dict(map(tuple, analytics.position_census_job(spark, root).collect()))
    assert got == {s: states.count(s) for s in ("long", "closed", "short", "unknown")}


def test_company_totals_of_every_account(spark, stored):
    root, rows = stored
    company = {s.id: s.company_name for s in rows["stocks"]}
    nets = net_shares(rows["trades"], lambda t: (t.user_id, company.get(t.stock_id)))
    totals = net_shares(rows["trades"], lambda t: t.user_id)
    want = []
    for user in {u.id for u in rows["users"]} | totals.keys():
        own = sorted(((c is None, c or ""), c, n) for (u, c), n in nets.items() if u == user)
        lines = [(c, n) for _, c, n in own] + [("TOTAL", totals.get(user))]
        want += [(user, at, *line) for at, line in enumerate(lines, 1)]
    got = [tuple(r) for r in analytics.holdings_rollup_all_users_job(spark, root).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
