"""Rule checks, defaults, ids, merges, deletes and loads on small ledgers with planted faults."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import maintenance as mt
from ledgerlens.operators import quality
from ledgerlens.operators.common import global_positions
from ledgerlens.plans import maintenance
from tests.ledger_rows import T0, fiat, simple_users, stocks, trades, users


def test_each_planted_fault_hits_its_rule(spark):
    # Made-up accounts and listings, one fault each.
    u = users(spark, [(1, None, "a@example.com", T0), (2, "B", "dup@example.com", T0), (3, "C", "dup@example.com", T0)])
    s = stocks(spark, [(1, "AAA", "Alpha"), (2, "ABCDEFGHIJK", "Long ticker")])
    t = trades(
        spark,
        [
            (1, 2, 1, "BUY", 0, "1.00", T0),
            (2, 2, 1, "BUY", 1, "0.004", T0),
            (3, 2, 1, "buy", 1, "1.00", T0),
            (4, 99, 1, "BUY", 1, "1.00", T0),
        ],
    )
    f = fiat(spark, [(1, 2, "DEPOSIT", "10.00", None)])
    tables = {"users": u, "stocks": s, "trades": t, "fiat_transactions": f}
    got = {tuple(r) for r in quality.ledger_violations(tables).collect()}
    assert got == {
        ("users", "not_null", "name", 1),
        ("trades", "positive", "quantity", 1),
        ("trades", "positive", "price", 2),
        ("trades", "enum", "transaction_type", 3),
        ("users", "unique", "email", 2),
        ("users", "unique", "email", 3),
        ("trades", "foreign_key", "user_id", 4),
        ("stocks", "length", "ticker", 2),
    }
    assert quality.check_unique(tables).where("row_id = 2").first().occurrences == 2
    assert quality.check_foreign_keys(tables).first().missing_id == 99
    assert quality.check_bounds(tables).first().length == 11


def test_lengths_count_characters_after_trailing_spaces(spark):
    u = users(spark, [(1, "é" * 100 + "   ", "x@example.com", T0), (2, " " + "a" * 100, "y@example.com", T0)])
    got = {(r.row_id, r.length) for r in quality.check_bounds({"users": u}).collect()}
    assert got == {(2, 101)}


def test_price_ceiling_is_rejected(spark):
    row = {"batch_id": 1, "line_no": 1, "user_id": 1, "stock_id": 1, "transaction_type": "BUY", "quantity": 1}
    intake = spark.createDataFrame(
        [
            {**row, "price": Decimal("100000000.0000"), "executed_at": T0},
            {**row, "batch_id": 2, "price": Decimal("99999999.9949"), "executed_at": T0},
        ],
        schemas.TRADE_INTAKE,
    )
    accepted, rejected = mt.split_intake(intake, simple_users(spark, [1]), stocks(spark, [(1, "AAA", "Alpha")]))
    assert [r.batch_id for r in rejected.collect()] == [1]
    assert [r.batch_id for r in accepted.collect()] == [2]


def test_defaults_only_for_batches_sent_without_times(spark):
    load = dt.datetime(2025, 1, 1)
    rows = [(1, 1, None), (1, 2, None), (2, 1, T0), (2, 2, None), (2, 2, None)]
    intake = spark.createDataFrame(
        [(b, n, 1, 1, "BUY", 1, Decimal("1.0000"), ts) for b, n, ts in rows], schemas.TRADE_INTAKE
    )
    got = sorted(tuple(r) for r in mt.fill_defaults(intake, load).select("batch_id", "line_no", "executed_at").collect())
    assert got == [(1, 1, load), (1, 2, load), (2, 1, T0), (2, 2, None)]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_global_positions_do_not_depend_on_splits(spark, parts):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(parts)
    got = [tuple(r) for r in global_positions(df, [F.col("k").asc()], "pos").orderBy("pos").collect()]
    assert got == [(k, k + 1) for k in range(1000)]


def test_insert_if_absent_keeps_stored_rows_and_first_submission(spark, scratch):
    stored = stocks(spark, [(1, "AAA", "Old")])
    subs = spark.createDataFrame(
        [(1, "AAA", "New", T0), (2, "BBB", "First", T0), (3, "BBB", "Second", T0), (4, None, "No ticker", T0)],
        schemas.STOCK_SUBMISSIONS,
    )
    target = os.path.join(scratch, "merged")
    inserted = maintenance.stock_listing_merge(spark, subs, stored, target)
    assert [tuple(r) for r in inserted.collect()] == [(2, "BBB", "First", 2)]
    merged = spark.read.parquet(os.path.join(target, "stocks.parquet"))
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "AAA", "Old"), (2, "BBB", "First")]
    assert spark.read.parquet(os.path.join(target, "invalid.parquet")).count() == 1
    again = maintenance.stock_listing_merge(spark, subs, merged, os.path.join(scratch, "again"))
    assert again.count() == 0


def test_deleting_accounts_and_refusing_traded_listings(spark, scratch):
    u = simple_users(spark, [1, 2])
    s = stocks(spark, [(1, "AAA", "Alpha"), (2, "DDD", "Delta")])
    t = trades(spark, [(1, 1, 1, "BUY", 1, "1.00", T0), (2, 2, 1, "BUY", 1, "1.00", T0)])
    f = fiat(spark, [(1, 1, "DEPOSIT", "5.00", T0)])
    with pytest.raises(maintenance.RequestBlocked):
        maintenance.stock_delisting(spark, [1, 2], s, t, os.path.join(scratch, "blocked"))
    assert not os.path.exists(os.path.join(scratch, "blocked"))
    report = maintenance.stock_delisting(spark, [2, 2, 3], s, t, os.path.join(scratch, "delisted"))
    assert sorted(tuple(r) for r in report.collect()) == [(2, True, 0, True), (3, False, 0, False)]
    closures = spark.createDataFrame([(1, T0), (1, T0), (7, T0)], schemas.ACCOUNT_CLOSURES)
    tables = {"users": u, "trades": t, "fiat_transactions": f}
    target = os.path.join(scratch, "deleted")
    report = {r.table_name: r.rows_deleted for r in maintenance.account_deletion(spark, closures, tables, target).collect()}
    assert report == {"users": 1, "trades": 1, "fiat_transactions": 1}
    after = {n: spark.read.parquet(os.path.join(target, f"{n}.parquet")) for n in tables}
    again = maintenance.account_deletion(spark, closures, after, os.path.join(scratch, "again"))
    assert {r.rows_deleted for r in again.collect()} == {0}


def test_failed_load_writes_nothing(spark, scratch):
    u = simple_users(spark, [1])
    s = stocks(spark, [(1, "AAA", "Alpha")])
    t = trades(spark, [(1, 1, 1, "BUY", 10, "-500.00", T0)])
    f = fiat(spark, [(1, 1, "DEPOSIT", "5.00", T0)])
    target = os.path.join(scratch, "loaded")
    with pytest.raises(maintenance.LedgerRuleViolation) as refused:
        maintenance.validated_load(spark, {"users": u, "stocks": s, "trades": t, "fiat_transactions": f}, target)
    assert not os.path.exists(target)
    assert {r.table_name: r.violations for r in refused.value.report.collect()}["trades"] == 1
    good = trades(spark, [(1, 1, 1, "BUY", 10, "500.00", T0)])
    report = maintenance.validated_load(spark, {"users": u, "stocks": s, "trades": good, "fiat_transactions": f}, target)
    assert {r.written for r in report.collect()} == {True}
    assert spark.read.parquet(os.path.join(target, "trades.parquet")).count() == 1


def test_intake_load_never_appends_a_batch_twice(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    intake = spark.read.parquet(os.path.join(root, "trade_intake.parquet"))
    load_root = os.path.join(scratch, "loads")
    first, rejected = maintenance.trade_intake_load(spark, intake, root, load_root, "2025-01-01 00:00:00")
    n = first.count()
    assert n > 0 and rejected.count() > 0
    second, _ = maintenance.trade_intake_load(spark, intake, root, load_root, "2025-01-02 00:00:00")
    assert second.count() == 0
    ids = [r.id for r in first.orderBy("batch_id", "line_no").collect()]
    stored_max = spark.read.parquet(os.path.join(root, "trades.parquet")).agg(F.max("id")).first()[0]
    assert ids == sorted(ids) and len(set(ids)) == n and ids[0] > stored_max
    assert maintenance.ledger_trades(spark, root, load_root).count() == (
        spark.read.parquet(os.path.join(root, "trades.parquet")).count() + n
    )


def test_generated_tables_pass_the_rules(spark):
    from ledgerlens.operators import generate

    s0, u0 = stocks(spark, [(5, "AAAA", "Alpha")]), simple_users(spark, [3, 10])
    s = generate.gen_stocks(spark, s0, 40, seed=3)
    u = generate.gen_users(spark, u0, 50, seed=3)
    all_s, all_u = s0.unionByName(s), u0.unionByName(u)
    f = generate.gen_cash(all_u, fiat(spark, []), seed=3)
    t = generate.gen_trades(spark, all_u, all_s, trades(spark, []), 2000, seed=3)
    tables = {"users": all_u, "stocks": all_s, "trades": t, "fiat_transactions": f}
    assert quality.ledger_violations(tables).count() == 0
    assert s.count() == 40 and u.count() == 50 and t.count() == 2000
    per_user = f.groupBy("user_id").agg(F.sum(F.when(F.col("action_type") == "DEPOSIT", 1)).alias("d"), F.count("*").alias("n"))
    assert {r.d for r in per_user.collect()} == {1}
    assert all(2 <= r.n <= 6 for r in per_user.collect())
    again = generate.gen_trades(spark, all_u, all_s, trades(spark, []), 2000, seed=3).repartition(5)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, t.collect()))


def test_an_omitted_time_column_gets_the_load_time(spark):
    load = dt.datetime(2025, 1, 1)
    batch = spark.createDataFrame([(1, 1), (1, 2)], "batch_id long, line_no int")
    assert {r.executed_at for r in mt.add_missing_time(batch, "executed_at", load).collect()} == {load}
    sent = spark.createDataFrame([(1, None)], "batch_id long, executed_at timestamp_ntz")
    assert mt.add_missing_time(sent, "executed_at", load).first().executed_at is None


@pytest.mark.parametrize("parts", [1, 5])
def test_new_ids_do_not_depend_on_how_intake_is_split(spark, parts):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    intake = spark.read.parquet(os.path.join(root, "trade_intake.parquet"))
    rows = mt.distinct_intake_rows(intake).select(*mt.INTAKE_KEY)
    want = sorted(map(tuple, mt.assign_ids(rows, mt.INTAKE_KEY, 1000).collect()))
    got = sorted(map(tuple, mt.assign_ids(rows.repartition(parts), mt.INTAKE_KEY, 1000).collect()))
    assert got == want
    keys = [r[:2] for r in want]
    assert [r[2] for r in want] == list(range(1001, 1001 + len(keys))) and keys == sorted(keys)


def test_signup_merge_compares_emails_byte_for_byte(spark, scratch):
    # Made-up accounts and signups.
    stored = users(spark, [(5, "Old", "a@example.com", T0)])
    signups = spark.createDataFrame(
        [(1, "Same", "a@example.com", T0), (2, "Case", "A@example.com", T0), (3, "Space", " a@example.com", T0),
         (4, "Later", "A@example.com", T0), (5, None, "b@example.com", T0), (6, "Long", "x" * 101, T0)],
        schemas.USER_SIGNUPS,
    )
    load = dt.datetime(2025, 1, 1)
    target = os.path.join(scratch, "merged")
    new = sorted(tuple(r) for r in maintenance.user_signup_merge(spark, signups, stored, load, target).collect())
    assert new == [(6, "Case", "A@example.com", load, 2), (7, "Space", " a@example.com", load, 3)]
    assert spark.read.parquet(os.path.join(target, "invalid.parquet")).count() == 2
    merged = spark.read.parquet(os.path.join(target, "users.parquet"))
    assert maintenance.user_signup_merge(spark, signups, merged, load, os.path.join(scratch, "again")).count() == 0


def test_delisting_a_traded_listing_refuses_the_whole_request(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    report = {r.stock_id: r for r in maintenance.stock_delisting_job(spark, root, stock_ids=(58, 59, 60, 99, 46)).collect()}
    assert report[46].trade_rows > 0 and not any(r.deleted for r in report.values())
    assert report[99].listed is False
    target = os.path.join(scratch, "refused")
    with pytest.raises(maintenance.RequestBlocked):
        maintenance.stock_delisting(
            spark, [58, 46], spark.read.parquet(os.path.join(root, "stocks.parquet")),
            spark.read.parquet(os.path.join(root, "trades.parquet")), target,
        )
    assert not os.path.exists(target)
