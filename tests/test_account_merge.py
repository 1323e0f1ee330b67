"""Merging accounts with one email: rows move, nothing is lost, and a second merge finds nothing."""

from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.operators.cash import cash_balance_all_users
from ledgerlens.plans.maintenance import account_merge, account_merge_job
from ledgerlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.ledger_rows import T0, fiat, trades, users

NAMES = ["users", "trades", "fiat_transactions"]


def read(spark, root):
    return {n: read_table(spark, root, n) for n in NAMES}


def test_rows_move_to_the_lowest_id(spark, scratch):
    # Made-up accounts: 2, 5 and 7 share an email; case, spaces and missing emails keep others apart.
    people = [(5, "a@x.com"), (2, "a@x.com"), (7, "a@x.com"), (3, "A@x.com"), (4, "a@x.com "), (8, None), (9, None)]
    tables = {
        "users": users(spark, [(i, f"U{i}", email, T0) for i, email in people]),
        "trades": trades(spark, [(n, u, 1, "BUY", 1, "1.00", T0) for n, u in enumerate([5, 5, 2, 3, 99, 9])] * 2),
        "fiat_transactions": fiat(spark, [(1, 7, "DEPOSIT", "1.00", T0), (2, 8, "DEPOSIT", None, None)]),
    }
    report = account_merge(spark, tables, f"{scratch}/merged")
    assert sorted(map(tuple, report.collect())) == [(5, 2, 4, 0), (7, 2, 0, 1)]
    after = read(spark, f"{scratch}/merged")
    assert {r.id for r in after["users"].collect()} == {2, 3, 4, 8, 9}
    assert Counter(r.user_id for r in after["trades"].collect()) == {2: 6, 3: 2, 99: 2, 9: 2}
    assert sorted(r.user_id for r in after["fiat_transactions"].collect()) == [2, 8]
    assert account_merge(spark, after, f"{scratch}/again").count() == 0


def test_stored_accounts_keep_their_money_in_sum(spark, scratch):
    for folder in ("sf0.01", "odd"):
        root, target = f"{data_dir()}/{folder}", f"{scratch}/{folder}"
        removed = account_merge_job(spark, root, target).count()
        before, after = read(spark, root), read(spark, target)
        assert after["users"].count() == before["users"].count() - removed
        assert all(after[n].count() == before[n].count() for n in NAMES[1:])
        repeated = after["users"].where("email is not null").groupBy("email").count().where("count > 1")
        assert repeated.count() == 0
        sums = [
            cash_balance_all_users(t["users"], t["fiat_transactions"], t["trades"], "2100-01-01").agg(F.sum("total_fiat_balance")).first()[0]
            for t in (before, after)
        ]
        assert sums[0] == sums[1]
