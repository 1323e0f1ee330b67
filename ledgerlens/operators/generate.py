"""Synthetic ledger generation as Spark jobs.

Every value is derived from (seed, column, row number) with ``xxhash64``, so the same
parameters give the same rows however the work is split, and no row passes through
the driver. Ids continue above the stored maximum, or above ``base_id`` where one is given.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions import ts_literal
from ledgerlens.operators.common import bounded_broadcast, global_positions
from ledgerlens.operators.maintenance import max_id

# Invented word parts for display names and company names.
NAME_PARTS = ["Ala", "Bren", "Cor", "Dav", "Eli", "Fen", "Gar", "Hal", "Iri", "Jor", "Kel", "Lun",
              "Mar", "Nor", "Osk", "Per", "Quin", "Ros", "Sel", "Tam", "Ulm", "Ves", "Wyn", "Yar", "Zel"]
NAME_ENDS = ["a", "en", "is", "o", "ric", "wyn", "an", "ette", "us", "ine", "ard", "el"]
COMPANY_WORDS = ["Northwind", "Bluerock", "Silverline", "Crestview", "Ironleaf", "Brightwater", "Stonebridge",
                 "Redfield", "Oakmont", "Clearpath", "Goldcrest", "Westmark", "Lakeshore", "Highgate", "Pinecone"]
COMPANY_KINDS = ["Holdings", "Industries", "Systems", "Energy", "Foods", "Logistics", "Capital", "Labs",
                 "Materials", "Networks", "Motors", "Health"]

SECONDS_PER_DAY = 86_400


def _h(seed: int, tag: str, *cols) -> Column:
    """A uniform 64-bit value from (seed, column tag, row keys)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)


def _uniform(seed: int, tag: str, lo: int, hi: int, *cols) -> Column:
    """An integer uniform in [lo, hi]."""
    return F.pmod(_h(seed, tag, *cols), F.lit(hi - lo + 1)) + F.lit(lo)


def _pick(words: list[str], seed: int, tag: str, *cols) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), _uniform(seed, tag, 1, len(words), *cols).cast("int"))


def _ago(now, seed: int, tag: str, lo_days: int, hi_days: int, *cols) -> Column:
    """A time between ``hi_days`` and ``lo_days`` days before ``now``, to the second."""
    secs = _uniform(seed, tag, lo_days * SECONDS_PER_DAY, hi_days * SECONDS_PER_DAY, *cols)
    return (ts_literal(now) - F.make_dt_interval(secs=secs.cast("decimal(18,6)"))).cast("timestamp_ntz")


def _cents(seed: int, tag: str, lo: str, hi: str, scale_type: DecimalType, *cols) -> Column:
    lo_c, hi_c = round(float(lo) * 100), round(float(hi) * 100)
    return (_uniform(seed, tag, lo_c, hi_c, *cols).cast("decimal(20,0)") / 100).cast(scale_type)


def gen_stocks(spark: SparkSession, stocks: DataFrame, n: int = 15, seed: int = 1, base_id: int | None = None) -> DataFrame:
    """``n`` invented listings; candidates whose ticker is already listed are skipped.

    Tickers are the base-26 letters of (offset + i) at a fixed length, so they are unique
    among the candidates by construction.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    length = max(4, math.ceil(math.log(max(n, 2), 26)) + 1)
    if length > 10:
        raise ValueError("too many listings for 10-letter tickers")
    space = 26**length
    base = max_id(stocks) if base_id is None else base_id
    i = F.col("id")
    offset = F.pmod(_h(seed, "ticker-offset"), F.lit(space - n))
    digits = F.conv((offset + i).cast("string"), 10, 26)
    letters = F.translate(digits, "0123456789ABCDEFGHIJKLMNOP", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    cands = spark.range(n).select(
        (F.lit(base) + i + 1).alias("id"),
        F.lpad(letters, length, "A").alias("ticker"),
        F.concat_ws(" ", _pick(COMPANY_WORDS, seed, "company", i), _pick(COMPANY_KINDS, seed, "kind", i)).alias(
            "company_name"
        ),
    )
    taken = stocks.where(F.col("ticker").isNotNull()).select("ticker").distinct()
    return cands.join(taken, "ticker", "left_anti").select("id", "ticker", "company_name")


def gen_users(
    spark: SparkSession, users: DataFrame, count: int = 1000, seed: int = 1, now="2025-01-01 00:00:00",
    base_id: int | None = None,
) -> DataFrame:
    """``count`` invented accounts; an email already stored is skipped. Emails carry the new id."""
    if count < 0:
        raise ValueError("count must be >= 0")
    base = max_id(users) if base_id is None else base_id
    i = F.col("id")
    first = F.concat(_pick(NAME_PARTS, seed, "first", i), _pick(NAME_ENDS, seed, "first-end", i))
    last = F.concat(_pick(NAME_PARTS, seed, "last", i), _pick(NAME_ENDS, seed, "last-end", i))
    new_id = F.lit(base) + i + 1
    cands = spark.range(count).select(
        new_id.alias("id"),
        F.concat_ws(" ", first, last).alias("name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), F.lit("."), new_id.cast("string"), F.lit("@example.com")).alias(
            "email"
        ),
        ts_literal(now).alias("created_at"),
    )
    taken = users.where(F.col("email").isNotNull()).select("email").distinct()
    return cands.join(taken, "email", "left_anti").select("id", "name", "email", "created_at")


def gen_cash(
    users: DataFrame, fiat: DataFrame, seed: int = 1, now="2025-01-01 00:00:00", base_id: int | None = None
) -> DataFrame:
    """Per account: one deposit of 100,000-1,000,000 dated 1-2 years ago and 1-5 withdrawals of 100-5,000 in the last year."""
    base = max_id(fiat) if base_id is None else base_id
    u = F.col("user_id")
    accounts = users.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id")).distinct()
    rows = accounts.select(
        "user_id", F.explode(F.sequence(F.lit(0), _uniform(seed, "withdrawals", 1, 5, u).cast("int"))).alias("j")
    )
    j = F.col("j")
    deposit = j == 0
    shaped = rows.select(
        "user_id",
        "j",
        F.when(deposit, F.lit("DEPOSIT")).otherwise(F.lit("WITHDRAWAL")).alias("action_type"),
        F.when(deposit, _cents(seed, "deposit", "100000.00", "1000000.00", DecimalType(15, 2), u, j))
        .otherwise(_cents(seed, "withdrawal", "100.00", "5000.00", DecimalType(15, 2), u, j))
        .alias("amount"),
        F.when(deposit, _ago(now, seed, "deposit-time", 365, 730, u, j))
        .otherwise(_ago(now, seed, "withdrawal-time", 0, 365, u, j))
        .alias("created_at"),
    )
    numbered = global_positions(shaped, [F.col("user_id").asc(), F.col("j").asc()], "_pos")
    return numbered.select((F.lit(base) + F.col("_pos")).alias("id"), "user_id", "action_type", "amount", "created_at")


def gen_trades(
    spark: SparkSession,
    users: DataFrame,
    stocks: DataFrame,
    trades: DataFrame,
    count: int = 1_000_000,
    seed: int = 1,
    now="2025-01-01 00:00:00",
    base_id: int | None = None,
) -> DataFrame:
    """``count`` random trades between existing accounts and listings (ids may have gaps).

    Accounts and listings get dense positions, and each trade joins the positions its
    hashes pick, so the choice is uniform however the ids are spread. Position tables
    proven small are broadcast, so the generated trades are never shuffled for them.
    """
    if count < 0:
        raise ValueError("count must be >= 0")
    accounts = global_positions(
        users.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id")).distinct(), [F.col("user_id").asc()], "_u"
    )
    listings = global_positions(
        stocks.where(F.col("id").isNotNull()).select(F.col("id").alias("stock_id")).distinct(), [F.col("stock_id").asc()], "_s"
    )
    n_users, n_stocks = accounts.count(), listings.count()
    if n_users == 0 or n_stocks == 0:
        raise ValueError("trades need at least one account and one listing")
    base = max_id(trades) if base_id is None else base_id
    i = F.col("id")
    drawn = spark.range(count).select(
        (F.lit(base) + i + 1).alias("id"),
        _uniform(seed, "user", 1, n_users, i).alias("_u"),
        _uniform(seed, "stock", 1, n_stocks, i).alias("_s"),
        F.when(_uniform(seed, "side", 0, 1, i) == 0, F.lit("BUY")).otherwise(F.lit("SELL")).alias("transaction_type"),
        _uniform(seed, "quantity", 1, 100, i).cast("int").alias("quantity"),
        _cents(seed, "price", "10.00", "5000.00", DecimalType(10, 2), i).alias("price"),
        _ago(now, seed, "time", 0, 730, i).alias("executed_at"),
    )
    return (
        drawn.join(bounded_broadcast(accounts), "_u")
        .join(bounded_broadcast(listings), "_s")
        .select("id", "user_id", "stock_id", "transaction_type", "quantity", "price", "executed_at")
    )
