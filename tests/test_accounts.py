"""Statements, gains, values, bars and cleaning on hand-worked rows and on one very busy account."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import accounts, cleaning, market, quality
from ledgerlens.operators.cash import cash_balance
from ledgerlens.operators.cleaning import judged_ledger
from ledgerlens.plans.maintenance import clean_ledger
from ledgerlens.sources.tables import read_ledger
from tests.conftest import data_dir
from tests.ledger_rows import T0, fiat, simple_users, stocks, trades, users


def day(n, hour=0):
    return T0 + dt.timedelta(days=n, hours=hour)


def made_up_trades(n, seed=1):
    """Trades of which account 1 makes a third, with copies, short sales, missing times and faulty rows."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        when = None if rng.random() < 0.02 else day(rng.randrange(40), rng.randrange(3))
        kind = rng.choice(["BUY", "BUY", "SELL", "SELL", "buy"])
        user = 1 if rng.random() < 0.33 else rng.randrange(2, 30)
        rows.append((i, user, rng.randrange(1, 4), kind, rng.randrange(0, 9), f"{rng.randrange(0, 500) / 100:.2f}", when))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    return rows


def test_gains_equal_those_of_pairing_share_by_share(spark):
    rows = made_up_trades(3000)
    shares = defaultdict(lambda: {"BUY": [], "SELL": []})
    for i, user, stock, kind, quantity, price, when in sorted(rows, key=lambda r: (r[6] is None, r[6] or T0, r[0])):
        if kind in ("BUY", "SELL") and quantity > 0 and Decimal(price) > 0:
            shares[user, stock][kind] += [Decimal(price)] * quantity
    want = {}
    for key, sides in shares.items():
        n = min(map(len, sides.values()))
        gain = sum((s - b for s, b in zip(sides["SELL"], sides["BUY"])), Decimal(0))
        want[key] = (n, gain, len(sides["BUY"]) - len(sides["SELL"]), sum(sides["BUY"][n:] + sides["SELL"][n:], Decimal(0)))
    got = {(r[0], r[1]): tuple(r)[2:] for r in accounts.realised_gains(trades(spark, rows)).collect()}
    assert got == want


def test_statement_balances_of_a_busy_account(spark):
    rows = made_up_trades(3000, 2)
    cash = [(i, 1 + i % 5, "DEPOSIT" if i % 3 else "WITHDRAWAL", f"{i}.50", day(i % 40)) for i in range(300)]
    t, f, u = trades(spark, rows), fiat(spark, cash), simple_users(spark, range(1, 25))
    entries = accounts.account_statement(u, f, t).collect()
    by_account = defaultdict(list)
    for e in entries:
        by_account[e.user_id].append(e)
    assert set(by_account) <= set(range(1, 25))
    for user, own in by_account.items():
        total = Decimal(0)
        for at in sorted({(e.booked_at, e.source, e.entry_id) for e in own}):
            here = [e for e in own if (e.booked_at, e.source, e.entry_id) == at]
            balances = {total + k * here[0].amount for k in range(1, len(here) + 1)}
            assert {e.balance for e in here} == balances  # copies follow one another
            total += sum(e.amount for e in here)
    for cutoff in (day(10), day(100)):
        last = max(  # of copies, the one that the others' amounts lead up to
            (e for e in by_account[1] if e.booked_at <= cutoff),
            key=lambda e: (e.booked_at, e.source, e.entry_id, e.balance if e.amount > 0 else -e.balance),
        )
        assert cash_balance(u, f, t, 1, cutoff).first().total_fiat_balance == last.balance


def test_statement_does_not_depend_on_the_number_of_partitions(spark):
    t, f, u = trades(spark, made_up_trades(500, 3)), fiat(spark, []), simple_users(spark, range(1, 30))
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "40"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(Counter(map(tuple, accounts.account_statement(u, f, t).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_value_of_long_short_and_unpriced_positions(spark):
    t = trades(spark, [
        (1, 1, 1, "BUY", 10, "5.00", day(1)), (2, 2, 1, "SELL", 4, "6.00", day(2)), (3, 3, 1, "BUY", 1, "7.00", day(2)),
        (4, 1, 1, "BUY", 1, "9.00", day(9)), (5, 1, 2, "BUY", 3, None, day(1)), (6, 1, 99, "BUY", 3, "1.00", day(1)),
        (7, 3, 1, "BUY", 1, "0.00", day(3)),
    ])
    f = fiat(spark, [(1, 1, "DEPOSIT", "100.00", day(0))])
    s = stocks(spark, [(1, "AAA", "Alpha"), (2, "BBB", "Beta")])
    got = {r[0]: tuple(r)[1:] for r in accounts.account_value(simple_users(spark, [1, 2, 3, 4]), s, t, f, day(5)).collect()}
    # The last price of listing 1 by day 5 is 7.00: of two trades at the same time the higher id counts.
    assert got == {1: (47, 70, 117), 2: (24, -28, -4), 3: (-7, 14, 7), 4: (0, 0, 0)}


def test_bars_take_the_first_and_last_price_by_time_then_id(spark):
    rows = [
        (5, 1, 1, "BUY", 1, "5.00", day(1, 3)), (2, 1, 1, "SELL", 2, "2.00", day(1, 3)), (9, 1, 1, "x", 3, "9.00", day(1, 9)),
        (8, 1, 1, "BUY", 4, "1.00", day(1, 9)), (7, 1, 1, "BUY", 0, "99.00", day(1)), (6, 1, 1, "BUY", 1, "3.00", day(2)),
        (4, 1, 1, "BUY", 1, "3.00", None),
    ]
    for order in (rows, rows[::-1]):
        bars = {r.trade_date.day: tuple(r)[2:] for r in market.daily_price_bars(trades(spark, order).repartition(3)).collect()}
        assert bars == {2: (2, 9, 1, 9, 10, 40), 3: (3, 3, 3, 3, 1, 3)}


def test_refused_accounts_take_their_facts_along(spark, scratch):
    # Made-up rows: account 2 shares an email with 1, account 3 has no name, listing 2 is too long.
    tables = {
        "users": users(spark, [(1, "A", "a@example.com", T0), (2, "B", "a@example.com", T0), (3, None, "c@example.com", T0)]),
        "stocks": stocks(spark, [(1, "AAA", "Alpha"), (2, "ABCDEFGHIJK", "Long")]),
        "trades": trades(spark, [
            (1, 1, 1, "BUY", 1, "1.00", None), (1, 1, 1, "BUY", 1, "1.00", None), (2, 2, 1, "BUY", 1, "1.00", T0),
            (3, 3, 1, "BUY", 1, "1.00", T0), (4, 1, 2, "BUY", 1, "1.00", T0), (5, 1, 1, "buy", 0, "1.00", T0),
        ]),
        "fiat_transactions": fiat(spark, [(1, 1, "DEPOSIT", "1.00", T0), (2, 2, "DEPOSIT", "1.00", T0)]),
    }
    assert [r.id for r in clean_ledger(spark, tables, f"{scratch}/clean").collect()] == [1]
    refused = spark.read.parquet(f"{scratch}/clean/quarantine_trades.parquet").collect()
    assert sorted((r.id, tuple(sorted(r.broken_rules))) for r in refused) == [
        (1, ("unique:id",)), (2, ("foreign_key:user_id",)), (3, ("foreign_key:user_id",)), (4, ("foreign_key:stock_id",)),
        (5, ("enum:transaction_type", "positive:quantity")),
    ]


def test_clean_ledger_has_no_violation_and_loses_no_row(spark, scratch):
    for folder in ("sf0.001", "odd"):
        stored = read_ledger(spark, f"{data_dir()}/{folder}")
        target = f"{scratch}/{folder}"
        clean_ledger(spark, stored, target)
        clean = read_ledger(spark, target)
        assert quality.ledger_violations(clean).count() == 0
        for name, rows in stored.items():
            refused = spark.read.parquet(f"{target}/quarantine_{name}.parquet")
            assert refused.where(F.size("broken_rules") == 0).count() == 0
            both = clean[name].union(refused.select(*schemas.LEDGER_TABLES[name].fieldNames()))
            assert Counter(map(tuple, both.collect())) == Counter(map(tuple, rows.collect()))
        clean_ledger(spark, clean, f"{target}-again")
        for name in stored:
            assert spark.read.parquet(f"{target}-again/quarantine_{name}.parquet").count() == 0


def test_facts_stay_in_place_however_many_accounts_are_kept(spark):
    many = spark.range(200_002).select("id", F.lit("A").alias("name"), F.concat(F.lit("e"), "id").alias("email"))
    tables = {
        "users": many, "stocks": stocks(spark, [(1, "T1", "Company 1")]),
        "trades": trades(spark, [(1, 5, 1, "BUY", 1, "1.00", T0), (2, 200_002, 1, "BUY", 1, "1.00", T0)]),
        "fiat_transactions": fiat(spark, [(1, 1, "DEPOSIT", "1.00", T0)]),
    }
    judged = judged_ledger(tables)["trades"]
    assert {r.id: r.broken_rules for r in judged.collect()} == {1: [], 2: ["foreign_key:user_id"]}
    assert "hashpartitioning(user_id" not in judged._jdf.queryExecution().executedPlan().toString()


def test_few_and_many_kept_ids_refuse_the_same_facts(spark, monkeypatch):
    # Made-up rows: accounts and listings that are missing, unnamed or refused, and a trade that comes twice.
    tables = {
        "users": users(spark, [(1, "A", "a@example.com", T0), (2, None, "b@example.com", T0), (None, "C", "c@example.com", T0)]),
        "stocks": stocks(spark, [(1, "AAA", "Alpha"), (1, "AAA", "Alpha"), (2, "BBB", None)]),
        "trades": trades(spark, [
            (1, 1, 1, "BUY", 1, "1.00", T0), (1, 1, 1, "BUY", 1, "1.00", T0), (2, 2, 1, "BUY", 1, "1.00", T0), (3, 1, 2, "BUY", 1, "1.00", T0),
            (4, None, 1, "BUY", 1, "1.00", T0), (5, 1, None, "BUY", 1, "1.00", T0), (6, 7, 8, None, 1, "1.00", None),
        ]),
        "fiat_transactions": fiat(spark, [(1, 1, "DEPOSIT", "1.00", T0), (2, None, "DEPOSIT", "1.00", T0), (3, 9, None, None, T0)]),
    }

    def broken():
        return {n: sorted((str(r.id), *sorted(r.broken_rules)) for r in df.collect()) for n, df in judged_ledger(tables).items()}

    few = broken()
    assert few["trades"] == [
        ("1",), ("1", "unique:id"), ("2", "foreign_key:user_id"), ("3", "foreign_key:stock_id"), ("4", "not_null:user_id"),
        ("5", "not_null:stock_id"), ("6", "foreign_key:stock_id", "foreign_key:user_id", "not_null:transaction_type"),
    ]
    monkeypatch.setattr(cleaning, "is_small", lambda rows: False)
    assert broken() == few


def test_each_written_table_reads_the_stored_facts_once(spark):
    judged = judged_ledger(read_ledger(spark, f"{data_dir()}/odd"))
    for rows in (judged["trades"], judged["fiat_transactions"]):
        for chosen in (F.size("broken_rules") == 0, ~(F.size("broken_rules") == 0)):
            assert rows.where(chosen)._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1


def test_rules_are_judged_in_compiled_code(spark):
    judged = judged_ledger(read_ledger(spark, f"{data_dir()}/odd"))["trades"]
    assert "lambda" not in judged._jdf.queryExecution().executedPlan().toString()
