"""Small ledgers built in tests. All names, emails and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens import schemas

T0 = dt.datetime(2024, 1, 1)


def users(spark, rows):
    return spark.createDataFrame([(i, n, e, c) for i, n, e, c in rows], schemas.USERS)


def stocks(spark, rows):
    return spark.createDataFrame(rows, schemas.STOCKS)


def trades(spark, rows):
    """rows: (id, user_id, stock_id, type, quantity, price, executed_at)."""
    return spark.createDataFrame(
        [(i, u, s, t, q, None if p is None else Decimal(str(p)), ts) for i, u, s, t, q, p, ts in rows], schemas.TRADES
    )


def fiat(spark, rows):
    """rows: (id, user_id, action_type, amount, created_at)."""
    return spark.createDataFrame(
        [(i, u, a, None if m is None else Decimal(str(m)), ts) for i, u, a, m, ts in rows], schemas.FIAT_TRANSACTIONS
    )


def simple_users(spark, ids, names=None):
    names = names or {}
    return users(spark, [(i, names.get(i, f"Trader {i}"), f"trader{i}@example.com", T0) for i in ids])
