"""Laws that tie the operators together, and exact arithmetic checked against Python decimals."""

import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions import growth_percentage
from ledgerlens.operators import generate, market, portfolio
from ledgerlens.sources.tables import read_table


def _ledger(spark, folder="sf0.01"):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    return {n: read_table(spark, root, n) for n in ["users", "stocks", "trades", "fiat_transactions"]}


def test_rollup_total_is_the_sum_of_its_rows(spark):
    t = _ledger(spark)
    rows = portfolio.holdings_rollup_all_users(t["trades"], t["stocks"], t["users"])
    parts = rows.where(~F.col("company_name").eqNullSafe("TOTAL")).groupBy("user_id").agg(F.sum("stock_balance").alias("s"))
    totals = rows.where(F.col("company_name") == "TOTAL").select("user_id", F.col("stock_balance").alias("t"))
    bad = totals.join(parts, "user_id", "left").where(~F.col("t").eqNullSafe(F.col("s")))
    assert bad.count() == 0


def test_month_volumes_sum_to_account_volumes(spark):
    t = _ledger(spark)
    months = market.monthly_growth(t["trades"]).agg(F.sum("current_volume")).first()[0]
    accounts = market.user_volumes(t["trades"]).agg(F.sum("total_volume")).first()[0]
    assert months == accounts


def test_top_percentile_is_a_prefix_of_the_board(spark):
    t = _ledger(spark)
    top = [r.user_id for r in market.top_percentile(t["trades"], t["users"]).collect()]
    board = [r.user_id for r in market.leaderboard(t["trades"], t["users"], 1000).collect()]
    assert top and board[: len(top)] == top


def test_generation_does_not_depend_on_partition_counts(spark):
    t = _ledger(spark, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    runs = []
    try:
        for parts in ["3", "11"]:
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            cash = generate.gen_cash(t["users"], t["fiat_transactions"], seed=5)
            trades = generate.gen_trades(spark, t["users"], t["stocks"], t["trades"], 500, seed=5)
            runs.append((sorted(map(tuple, cash.collect())), sorted(map(tuple, trades.collect()))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert runs[0] == runs[1]


def _exact_growth(cur: Decimal, prev: Decimal):
    if prev == 0:
        return None
    return (100 * (cur - prev) / prev).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


cents = st.integers(min_value=-(10**15), max_value=10**15).map(lambda c: Decimal(c) / 100)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=20))
def test_growth_matches_exact_decimal_arithmetic(spark, pairs):
    from decimal import localcontext

    df = spark.createDataFrame(
        [(c, p) for c, p in pairs], "current_volume decimal(31,2), previous_volume decimal(31,2)"
    )
    got = [r[0] for r in df.select(growth_percentage()).collect()]
    with localcontext() as ctx:
        ctx.prec = 80
        want = [_exact_growth(c, p) for c, p in pairs]
    assert got == want


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=14), min_size=1, max_size=15))
def test_lengths_count_code_points_after_trailing_spaces(spark, tickers):
    from ledgerlens.operators import quality
    from tests.ledger_rows import stocks

    rows = [(i, t + " " * (i % 3), "Co") for i, t in enumerate(tickers)]
    got = {r.row_id: r.length for r in quality.check_bounds({"stocks": stocks(spark, rows)}).collect()}
    want = {i: len(t.rstrip(" ")) for i, t, _ in rows if len(t.rstrip(" ")) > 10}
    assert got == want
