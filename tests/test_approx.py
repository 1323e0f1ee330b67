"""Sketch-based estimates checked against exact answers computed with pandas."""

import math
import os
from decimal import Decimal

import pandas as pd
import pytest

from ledgerlens.operators import approx
from ledgerlens.sources.tables import read_table


@pytest.fixture(scope="module")
def ledger(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    trades = read_table(spark, root, "trades")
    rows = trades.collect()
    pdf = pd.DataFrame(
        {
            "user_id": [r.user_id for r in rows],
            "stock_id": [r.stock_id for r in rows],
            "executed_at": pd.to_datetime([r.executed_at for r in rows]),
            "value": [None if r.price is None or r.quantity is None else r.price * r.quantity for r in rows],
        }
    )
    return trades, pdf


def test_threshold_rank_is_close_to_the_cut(ledger):
    trades, pdf = ledger
    totals = pdf.dropna(subset=["value"]).groupby("user_id")["value"].apply(lambda s: sum(s, Decimal(0)))
    row = approx.top_percentile_threshold(trades).first()
    n = len(totals)
    assert row.n_accounts == n
    k = math.ceil(n / 100)
    a = int((totals > row.threshold_volume).sum())
    b = int((totals >= row.threshold_volume).sum())
    assert row.threshold_volume in set(totals)
    assert any(abs(c - k) <= 0.001 * n + 1 for c in range(a + 1, b + 1))


def test_active_traders_within_five_percent(ledger):
    trades, pdf = ledger
    timed = pdf.dropna(subset=["executed_at"])
    exact = timed.groupby(timed["executed_at"].dt.to_period("M"))["user_id"].nunique()
    got = {r.trade_month.strftime("%Y-%m"): r.active_traders for r in approx.monthly_active_traders(trades).collect()}
    assert len(got) == len(exact)
    for month, n in exact.items():
        assert abs(got[str(month)] - n) <= 0.05 * n


def test_value_quantiles_meet_rank_bounds(ledger):
    trades, pdf = ledger
    valued = pdf.dropna(subset=["value"])
    for r in approx.trade_value_quantiles(trades).collect():
        vals = sorted(valued.loc[valued["stock_id"] == r.stock_id, "value"])
        n = len(vals)
        assert r.trade_rows == n
        for q, ans in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert ans in set(vals)
            a = sum(v < ans for v in vals)
            b = sum(v <= ans for v in vals)
            assert a <= q * n + 0.01 * n + 1 and b >= q * n - 0.01 * n - 1


def test_heavy_traders_bounds(ledger):
    trades, pdf = ledger
    valued = pdf.dropna(subset=["value"])
    per_user = valued.groupby("user_id")["value"].apply(lambda s: sum((abs(v) for v in s), Decimal(0)))
    total = sum(per_user)
    got = {r.user_id: r.est_volume for r in approx.heavy_traders(trades).collect()}
    for u, v in per_user.items():
        if v >= Decimal("0.001") * total:
            assert u in got
        if v < Decimal("0.0009") * total:
            assert u not in got
        if u in got:
            assert abs(got[u] - v) <= Decimal("0.0001") * total
