"""How accounts fare as prices move: gains per month, and what positions could lose in a day.

Both need each listing's last price at many instants. Those prices form one array per listing, so
each position meets its listing's prices once, and only sums per account and instant remain.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions import cash_delta, month_start, signed_quantity, ts_literal
from ledgerlens.operators.accounts import MONEY, TOTAL
from ledgerlens.operators.cash import cash_balance_history, month_starts
from ledgerlens.operators.common import bounded_broadcast, materialized_side, scalar

PRICE = DecimalType(10, 2)
# Arrays of prices are sent to every executor only up to this number of prices, about 80 MB.
MAX_SENT_PRICES = 10_000_000
# One task makes about so many sums per account and instant, however many accounts there are.
SUMS_PER_TASK = 500_000


def _prices(trades: DataFrame, step: Column, steps: int) -> DataFrame:
    """(stock_id, prices): the last price of each listing at each of ``steps`` instants.

    ``step`` numbers, from 0, the first instant at or after a trade. A price is null before the
    listing's first trade at a price above zero; of trades at one time, the highest id counts.
    """
    priced = trades.where(F.col("price") > 0)
    latest = priced.groupBy("stock_id", step.alias("_step")).agg(
        F.max_by("price", F.struct("executed_at", "id")).alias("_price")
    )
    found = latest.groupBy("stock_id").agg(F.map_from_entries(F.collect_list(F.struct("_step", "_price"))).alias("_found"))

    def next_price(prices, i):
        return F.concat(prices, F.array(F.coalesce(F.try_element_at("_found", i), F.try_element_at(prices, F.lit(-1)))))

    none = F.array().cast(f"array<{PRICE.simpleString()}>")
    return found.select("stock_id", F.aggregate(F.sequence(F.lit(0), F.lit(steps - 1)), none, next_price).alias("prices"))


def _listed(trades: DataFrame, stocks: DataFrame, until) -> DataFrame:
    """Trades of known listings up to and including ``until``."""
    known = bounded_broadcast(stocks.select(F.col("id").alias("stock_id")).distinct())
    return trades.where(F.col("executed_at") <= ts_literal(until)).join(known, "stock_id", "left_semi")


def _by_account(positions: DataFrame, trades: DataFrame, instants: int) -> DataFrame:
    """``positions`` in ``trades``, dealt by account so that no task makes too many sums per account and instant.

    Positions are few bytes until each meets its listing's prices, so their own size would put
    many accounts into one task.
    """
    accounts = scalar(trades.agg(F.approx_count_distinct("user_id")))
    cores = positions.sparkSession.sparkContext.defaultParallelism
    return positions.repartition(max(cores, math.ceil(accounts * instants / SUMS_PER_TASK)), "user_id")


def _month_step(when: str, first) -> Column:
    """The number, from 0, of the first month start at or after a time, counted from the month ``first``."""
    months = (F.year(when) - first.year) * 12 + F.month(when) - first.month
    return F.greatest(F.lit(0), months + (F.col(when) > month_start(when)).cast("int"))


def account_performance(
    users: DataFrame, stocks: DataFrame, trades: DataFrame, fiat: DataFrame, first_month, last_month
) -> DataFrame:
    """What every account gained in each month, apart from what was paid in or out.

    An account's value is its cash plus its positions at their listings' last prices, as in
    ``account_value``; a month runs from its first midnight, exclusive, to that of the next month.
    The gain is the change in value less net deposits. Months without activity are included.
    """
    months = month_starts(first_month, last_month)
    if not months:
        raise ValueError("first_month is after last_month")
    first, last = months[0], months[-1]
    end = last.replace(year=last.year + last.month // 12, month=last.month % 12 + 1)
    steps = len(months) + 1

    counted = _listed(trades, stocks, end)
    step = _month_step("executed_at", first)
    prices = materialized_side(_prices(counted, step, steps), MAX_SENT_PRICES // steps)
    bought = counted.groupBy("user_id", "stock_id", step.alias("_from")).agg(F.sum(signed_quantity()).alias("_shares"))
    # Shares count from their first month start on, at each later one's price.
    held = _by_account(bought, trades, steps).join(prices, "stock_id").select(
        "user_id", "_from", "_shares", F.posexplode(F.slice("prices", F.col("_from") + 1, F.lit(steps))).alias("_i", "_price")
    )
    at = F.add_months(ts_literal(first), F.col("_from") + F.col("_i")).cast("timestamp_ntz").alias("as_of")
    worth = held.groupBy("user_id", at).agg(F.sum(F.col("_shares") * F.col("_price")).cast(TOTAL).alias("value"))

    cash = cash_balance_history(users, fiat, trades, first, end)
    paid = fiat.where((F.col("created_at") > ts_literal(first)) & (F.col("created_at") <= ts_literal(end)))
    closing = F.add_months(ts_literal(first), _month_step("created_at", first)).cast("timestamp_ntz").alias("as_of")
    paid = paid.groupBy("user_id", closing).agg(F.sum(cash_delta()).cast(MONEY).alias("net_deposits"))

    parts = cash.select("user_id", "as_of", F.col("total_fiat_balance").cast(TOTAL).alias("value"), F.lit(True).alias("_known"))
    parts = parts.unionByName(worth, True).unionByName(paid, True)
    values = parts.groupBy("user_id", "as_of").agg(
        F.sum("value").cast(TOTAL).alias("closing_value"),
        F.coalesce(F.sum("net_deposits"), F.lit(0)).cast(MONEY).alias("net_deposits"),
        F.max("_known").alias("_known"),
    )
    before = F.lag("closing_value").over(Window.partitionBy("user_id").orderBy("as_of"))
    return values.where("_known").withColumn("opening_value", before).where(F.col("as_of") > ts_literal(first)).select(
        "user_id", F.add_months("as_of", -1).cast("timestamp_ntz").alias("month"), "opening_value", "net_deposits",
        (F.col("closing_value") - F.col("opening_value") - F.col("net_deposits")).cast(TOTAL).alias("gain"), "closing_value",
    )


def portfolio_risk(users: DataFrame, stocks: DataFrame, trades: DataFrame, cutoff, days: int = 250) -> DataFrame:
    """What every account's positions at ``cutoff`` could lose in one day, judged by the past ``days`` days.

    Each past day is a scenario in which every listing's last price moves as it did on that day; a
    listing without a price at the day's start keeps its price. Of the losses, the value at risk is
    the one that a twentieth of the scenarios reach, and the expected shortfall is the mean of that
    twentieth. Short positions lose when prices rise; accounts without positions have zeros.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, got {days!r}")
    counted = _listed(trades, stocks, cutoff)
    # Whole days between a trade and the cutoff; trades before the first scenario give its opening prices.
    age = F.extract(F.lit("DAY"), ts_literal(cutoff) - F.col("executed_at")).cast("int")
    prices = _prices(counted, F.greatest(F.lit(0), F.lit(days) - age), days + 1)
    last = F.element_at("prices", -1)

    def fall(i):
        start, end = F.element_at("prices", i), F.element_at("prices", i + 1)
        return F.coalesce(last.cast("double") * (1 - end.cast("double") / start.cast("double")), F.lit(0.0))

    moves = prices.select("stock_id", last.alias("_last"), F.transform(F.sequence(F.lit(1), F.lit(days)), fall).alias("_falls"))
    positions = counted.groupBy("user_id", "stock_id").agg(F.sum(signed_quantity()).alias("_shares"))
    # By account: the sums per scenario and the ranking then need no further shuffle.
    held = _by_account(positions, trades, days).join(materialized_side(moves, MAX_SENT_PRICES // days), "stock_id")
    held = held.select("user_id", (F.col("_shares") * F.col("_last")).alias("_worth"), "_shares", F.posexplode("_falls").alias("_day", "_fall"))
    losses = held.groupBy("user_id", "_day").agg(F.sum("_worth").alias("_worth"), F.sum(F.col("_shares") * F.col("_fall")).alias("_loss"))
    k = math.ceil(days / 20)
    worst = F.slice(F.sort_array(F.collect_list("_loss"), False), 1, k)
    ranked = losses.groupBy("user_id").agg(F.first("_worth").alias("_worth"), worst.alias("_worst"))
    mean = F.aggregate("_worst", F.lit(0.0), lambda total, loss: total + loss) / k

    def money(value):
        return F.coalesce(F.round(value, 2), F.lit(0.0)) + 0.0

    return users.select(F.col("id").alias("user_id")).join(ranked, "user_id", "left").select(
        "user_id", F.coalesce("_worth", F.lit(0)).cast(TOTAL).alias("positions_value"),
        money(F.try_element_at("_worst", F.lit(k))).alias("value_at_risk"), money(mean).alias("expected_shortfall"),
    )
