"""What happened in each account and what it is worth: statements, realised gains, account values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions import cash_delta, signed_quantity, trade_cash_delta, ts_literal
from ledgerlens.functions.ledger import BUY, SELL
from ledgerlens.operators.cash import cash_balance_all_users
from ledgerlens.operators.common import bounded_broadcast, materialized_side, running_sums

MONEY = DecimalType(32, 2)
TOTAL = DecimalType(38, 2)


def account_statement(users: DataFrame, fiat: DataFrame, trades: DataFrame) -> DataFrame:
    """Every deposit, withdrawal, sale and purchase of the known accounts with the balance after it.

    Entries are ordered by time, then cash before trades, then id; repeated rows count each time.
    Rows without a time or an amount, and trades of another type than BUY and SELL, are left out.
    """
    cash = fiat.select(
        "user_id", F.col("created_at").alias("booked_at"), F.lit("cash").alias("source"),
        F.col("id").alias("entry_id"), cash_delta().cast(MONEY).alias("amount"),
    )
    traded = trades.select(
        "user_id", F.col("executed_at").alias("booked_at"), F.lit("trade").alias("source"),
        F.col("id").alias("entry_id"), trade_cash_delta().cast(MONEY).alias("amount"),
    )
    known = bounded_broadcast(users.select(F.col("id").alias("user_id")).distinct())
    entries = cash.union(traded).where("booked_at is not null and amount is not null").join(known, "user_id", "left_semi")
    order = [F.col("booked_at"), F.col("source"), F.col("entry_id")]
    return running_sums(entries, ["user_id"], order, "amount", "balance").select(
        "user_id", "booked_at", "source", "entry_id", "amount", F.col("balance").cast(MONEY).alias("balance")
    )


def realised_gains(trades: DataFrame) -> DataFrame:
    """Gain of each account and listing when the first share sold is set against the first one bought.

    The n-th share sold pairs with the n-th share bought, whichever came first, so short sales
    count too. The sum over all pairs is what the first ``matched_shares`` sold brought in less
    what as many bought cost. So each trade only needs to know how many shares came before it,
    and no share or pair becomes a row of its own.
    """
    valid = trades.where(F.col("transaction_type").isin(BUY, SELL) & (F.col("quantity") > 0) & (F.col("price") > 0))
    key = ["user_id", "stock_id"]
    bought = F.col("transaction_type") == BUY
    shares = F.col("quantity").cast("long")
    totals = valid.groupBy(*key).agg(
        F.coalesce(F.sum(F.when(bought, shares)), F.lit(0)).alias("_bought"),
        F.coalesce(F.sum(F.when(~bought, shares)), F.lit(0)).alias("_sold"),
    )
    rows = valid.select(*key, "transaction_type", "quantity", "price", "executed_at", "id")
    order = [F.col("executed_at").asc_nulls_last(), F.col("id")]
    rows = running_sums(rows, [*key, "transaction_type"], order, "quantity", "_upto").join(materialized_side(totals), key)
    matched = F.least("_bought", "_sold")
    paired = F.greatest(F.lit(0), F.least(F.col("quantity"), matched - F.col("_upto") + F.col("quantity"))).cast("int")
    value = paired * F.col("price")
    rest = (F.col("quantity") - paired) * F.col("price")
    return rows.groupBy(*key).agg(
        F.first(matched).alias("matched_shares"),
        F.sum(F.when(bought, -value).otherwise(value)).cast(TOTAL).alias("realised_gain"),
        F.first(F.col("_bought") - F.col("_sold")).alias("open_shares"),
        F.sum(rest).cast(TOTAL).alias("open_value"),
    )


def last_prices(trades: DataFrame) -> DataFrame:
    """The price of each listing's latest trade with a price above zero, by time, then id."""
    priced = trades.where(F.col("executed_at").isNotNull() & (F.col("price") > 0))
    return priced.groupBy("stock_id").agg(F.max_by("price", F.struct("executed_at", "id")).alias("last_price"))


def account_value(users: DataFrame, stocks: DataFrame, trades: DataFrame, fiat: DataFrame, cutoff) -> DataFrame:
    """Cash and positions of every account at ``cutoff``, positions at their listing's last price by then.

    Short positions count negative; listings that are unknown or were never traded at a price add nothing.
    """
    listed = bounded_broadcast(stocks.select(F.col("id").alias("stock_id")).distinct())
    by_then = trades.where(F.col("executed_at") <= ts_literal(cutoff)).join(listed, "stock_id", "left_semi")
    positions = by_then.groupBy("user_id", "stock_id").agg(F.sum(signed_quantity()).alias("_shares"))
    held = positions.join(materialized_side(last_prices(by_then)), "stock_id")
    worth = held.groupBy("user_id").agg(F.sum(F.col("_shares") * F.col("last_price")).cast(TOTAL).alias("_worth"))
    cash = cash_balance_all_users(users, fiat, trades, cutoff).select("user_id", F.col("total_fiat_balance").alias("cash_value"))
    positions_value = F.coalesce("_worth", F.lit(0)).cast(TOTAL)
    return cash.join(worth, "user_id", "left").select(
        "user_id", "cash_value", positions_value.alias("positions_value"),
        (F.col("cash_value") + positions_value).cast(TOTAL).alias("total_value"),
    )
