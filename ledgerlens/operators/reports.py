"""Report tables for the dashboard: account snapshots, the leaderboard report, the growth series.

Each is a projection over the analytics operators with display labels built from
built-in string functions, so formatting runs inside the same code-generated stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import money_label, month_label, shares_label, timestamp_label, ts_literal
from ledgerlens.functions.ledger import resolve_cutoff
from ledgerlens.operators import cash, market, portfolio

SNAPSHOT_COLUMNS = [
    "user_id", "user_name", "total_fiat_balance", "balance_label", "is_negative",
    "as_of_label", "ticker", "company_name", "stock_balance", "shares_label",
]


def _snapshot(balances: DataFrame, positions: DataFrame, cutoff) -> DataFrame:
    joined = balances.join(positions, "user_id", "left")
    return joined.select(
        "user_id",
        "user_name",
        "total_fiat_balance",
        money_label("total_fiat_balance").alias("balance_label"),
        (F.col("total_fiat_balance") < 0).alias("is_negative"),
        timestamp_label(ts_literal(cutoff)).alias("as_of_label"),
        "ticker",
        "company_name",
        "stock_balance",
        shares_label("stock_balance").alias("shares_label"),
    )


def account_snapshot(users, fiat, trades, stocks, user_id, cutoff=None) -> DataFrame:
    """One account's balance at ``cutoff`` with each long position (all history), formatted.

    No rows for an unknown account; one row with NULL position columns when it holds none.
    The cutoff defaults to now.
    """
    cutoff = resolve_cutoff(cutoff)
    balance = cash.cash_balance(users, fiat, trades, user_id, cutoff)
    positions = portfolio.holdings_all_users(trades.where(F.col("user_id") == F.lit(user_id)), stocks)
    return _snapshot(balance, positions, cutoff)


def account_snapshot_all_users(users, fiat, trades, stocks, cutoff=None) -> DataFrame:
    """account_snapshot for every users row in one job."""
    cutoff = resolve_cutoff(cutoff)
    balances = cash.cash_balance_all_users(users, fiat, trades, cutoff)
    return _snapshot(balances, portfolio.holdings_all_users(trades, stocks), cutoff)


def leaderboard_report(trades, users, limit: int = 10) -> DataFrame:
    """The leaderboard with display names, formatted volumes and a top-three flag, in order."""
    return board_rows(market.leaderboard(trades, users, limit))


def board_rows(board: DataFrame) -> DataFrame:
    """Rows of a leaderboard, prepared for display."""
    return board.select(
        "rank",
        "user_id",
        F.coalesce(F.col("user_name"), F.concat(F.lit("User "), F.col("user_id").cast("string"))).alias(
            "display_name"
        ),
        "total_volume",
        money_label("total_volume", null_as_zero=True).alias("volume_label"),
        (F.col("rank") <= 3).alias("is_top_three"),
    )


def growth_series(trades) -> DataFrame:
    """monthly_growth oldest month first (the NULL month first), with 'Mar 24' style labels."""
    return growth_rows(market.monthly_growth(trades))


def growth_rows(growth: DataFrame) -> DataFrame:
    """Monthly volumes and their growth, prepared for a chart."""
    return growth.orderBy(F.col("trade_month").asc_nulls_first()).select(
        "trade_month",
        month_label("trade_month").alias("month_label"),
        "current_volume",
        "previous_volume",
        "growth_percentage",
    )
