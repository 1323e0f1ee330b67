"""Generation jobs: invented listings, accounts, cash movements and trades for a stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import generate
from ledgerlens.sources.tables import read_table

DEFAULT_SEED = 42
DEFAULT_NOW = "2025-01-01 00:00:00"


def gen_stocks_job(spark: SparkSession, root: str, n: int = 15, seed: int = DEFAULT_SEED) -> DataFrame:
    """Invented listings with new tickers (default 15), skipping tickers already listed."""
    return generate.gen_stocks(spark, read_table(spark, root, "stocks"), n, seed)


def gen_users_job(spark: SparkSession, root: str, count: int = 1000, seed: int = DEFAULT_SEED, now=DEFAULT_NOW) -> DataFrame:
    """Invented trader accounts with unique emails (default 1,000)."""
    return generate.gen_users(spark, read_table(spark, root, "users"), count, seed, now)


def gen_cash_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, now=DEFAULT_NOW) -> DataFrame:
    """An opening deposit and one to five withdrawals for every stored account."""
    return generate.gen_cash(read_table(spark, root, "users"), read_table(spark, root, "fiat_transactions"), seed, now)


def gen_trades_job(
    spark: SparkSession, root: str, count: int = 1_000_000, seed: int = DEFAULT_SEED, now=DEFAULT_NOW
) -> DataFrame:
    """Random trades between stored accounts and listings (default 1,000,000)."""
    return generate.gen_trades(
        spark,
        read_table(spark, root, "users"),
        read_table(spark, root, "stocks"),
        read_table(spark, root, "trades"),
        count,
        seed,
        now,
    )
