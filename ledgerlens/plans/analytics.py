"""Analytics jobs over a stored ledger: positions, balances, market views and approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import accounts, approx, cash, market, performance, portfolio
from ledgerlens.plans import lookups
from ledgerlens.sources.tables import read_table

DEFAULT_USER_ID = 1
DEFAULT_STOCK_ID = 1
DEFAULT_CUTOFF = "2024-07-01 00:00:00"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _of_account(spark: SparkSession, root: str, name: str, user_id, clustered: bool) -> DataFrame:
    """A fact table to read one account from: the whole table, or the account's rows in the clustered layout."""
    if not clustered:
        return _t(spark, root, name)
    return (lookups.account_trades if name == "trades" else lookups.account_cash)(spark, root, user_id)


def trade_ledger_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored trade ledger with its declared schema; fails on a missing or mistyped column."""
    return _t(spark, root, "trades")


def account_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids of all accounts."""
    from ledgerlens.sources.tables import keys

    return keys(_t(spark, root, "users"))


def holdings_job(spark: SparkSession, root: str, user_id=DEFAULT_USER_ID, clustered: bool = False) -> DataFrame:
    """Long positions of one account per listing over all history (default account 1).

    With ``clustered``, here and in the other jobs on one account or listing, the rows come from
    the clustered layout: written at first use, it spares every later call a scan of the ledger.
    """
    return portfolio.holdings(_of_account(spark, root, "trades", user_id, clustered), _t(spark, root, "stocks"), user_id)


def holdings_all_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Long positions of every trading account per listing, in one job."""
    return portfolio.holdings_all_users(_t(spark, root, "trades"), _t(spark, root, "stocks"))


def holdings_as_of_job(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Long positions of every account from trades executed at or before the cutoff."""
    return portfolio.holdings_as_of(_t(spark, root, "trades"), _t(spark, root, "stocks"), cutoff)


def short_positions_job(spark: SparkSession, root: str) -> DataFrame:
    """Net short positions per account and listing, with the size of the shortfall."""
    return portfolio.short_positions(_t(spark, root, "trades"), _t(spark, root, "stocks"))


def position_census_job(spark: SparkSession, root: str) -> DataFrame:
    """How many account-listing positions are long, closed, short or of unknown size."""
    return portfolio.position_census(_t(spark, root, "trades"))


def holdings_rollup_job(spark: SparkSession, root: str, user_id=DEFAULT_USER_ID, clustered: bool = False) -> DataFrame:
    """One account's net shares per company, flat and short kept, then a TOTAL row."""
    trades = _of_account(spark, root, "trades", user_id, clustered)
    return portfolio.holdings_rollup(trades, _t(spark, root, "stocks"), user_id)


def holdings_rollup_all_users_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-company net shares and a TOTAL row for every account, with a sort order."""
    return portfolio.holdings_rollup_all_users(
        _t(spark, root, "trades"), _t(spark, root, "stocks"), _t(spark, root, "users")
    )


def _ledgers(spark, root):
    return _t(spark, root, "users"), _t(spark, root, "fiat_transactions"), _t(spark, root, "trades")


def cash_balance_job(
    spark: SparkSession, root: str, user_id=DEFAULT_USER_ID, cutoff=DEFAULT_CUTOFF, clustered: bool = False
) -> DataFrame:
    """Cash of one account at the cutoff from deposits, withdrawals, sales and purchases."""
    facts = [_of_account(spark, root, n, user_id, clustered) for n in ("fiat_transactions", "trades")]
    return cash.cash_balance(_t(spark, root, "users"), *facts, user_id, cutoff)


def cash_balance_all_users_job(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Cash of every account at the cutoff, 0 for accounts without activity."""
    return cash.cash_balance_all_users(*_ledgers(spark, root), cutoff)


def negative_balance_accounts_job(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Accounts whose cash at the cutoff is below zero (shown in red on the dashboard)."""
    return cash.negative_balance_accounts(*_ledgers(spark, root), cutoff)


def cash_balance_history_job(
    spark: SparkSession, root: str, first_month="2023-01-01", last_month="2025-01-01"
) -> DataFrame:
    """Cash of every account at midnight on the first of each month in a range."""
    return cash.cash_balance_history(*_ledgers(spark, root), first_month, last_month)


def moving_average_job(
    spark: SparkSession, root: str, stock_id=DEFAULT_STOCK_ID, limit=50, clustered: bool = False
) -> DataFrame:
    """The newest trades of one listing with the mean price of each and the nine before it."""
    trades = lookups.listing_trades(spark, root, stock_id) if clustered else _t(spark, root, "trades")
    return market.moving_average(trades, stock_id, limit)


def moving_average_all_stocks_job(spark: SparkSession, root: str, limit=50) -> DataFrame:
    """The newest trades of every listing with their ten-trade mean price and position."""
    return market.moving_average_all_stocks(_t(spark, root, "trades"), limit)


def leaderboard_job(spark: SparkSession, root: str, limit=10) -> DataFrame:
    """Known accounts ranked by traded money value, buys and sells alike; the first rows."""
    return market.leaderboard(_t(spark, root, "trades"), _t(spark, root, "users"), limit)


def leaderboard_by_stock_job(spark: SparkSession, root: str, limit=10) -> DataFrame:
    """The top accounts by traded value within every listing, densely ranked."""
    return market.leaderboard_by_stock(_t(spark, root, "trades"), _t(spark, root, "users"), limit)


def monthly_growth_job(spark: SparkSession, root: str) -> DataFrame:
    """Traded value per month with the exact percent change from the previous traded month."""
    return market.monthly_growth(_t(spark, root, "trades"))


def monthly_growth_by_stock_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly traded value and growth computed separately for every listing."""
    return market.monthly_growth_by_stock(_t(spark, root, "trades"))


def top_percentile_job(spark: SparkSession, root: str) -> DataFrame:
    """The top one percent of trading accounts by traded value, cut by count."""
    return market.top_percentile(_t(spark, root, "trades"), _t(spark, root, "users"))


def top_percentile_threshold_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated traded value needed to be in the top one percent, without a full sort."""
    return approx.top_percentile_threshold(_t(spark, root, "trades"))


def monthly_active_traders_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct trading accounts in each month."""
    return approx.monthly_active_traders(_t(spark, root, "trades"))


def trade_value_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of trade value per listing."""
    return approx.trade_value_quantiles(_t(spark, root, "trades"))


def heavy_traders_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that each make up at least about 0.1% of all traded value."""
    return approx.heavy_traders(_t(spark, root, "trades"))


def cohort_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Active accounts, trade rows and traded value per signup month and trade month."""
    return market.cohort_activity(_t(spark, root, "trades"), _t(spark, root, "users"))


def account_statement_job(spark: SparkSession, root: str) -> DataFrame:
    """Every booked entry of every account with the balance after it."""
    return accounts.account_statement(*[_t(spark, root, n) for n in ("users", "fiat_transactions", "trades")])


def realised_gains_job(spark: SparkSession, root: str) -> DataFrame:
    """Realised gain and open shares of every account and listing, first in, first out."""
    return accounts.realised_gains(_t(spark, root, "trades"))


def account_value_job(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Cash plus positions of every account at the cutoff, at the last traded prices."""
    return accounts.account_value(
        *[_t(spark, root, n) for n in ("users", "stocks", "trades", "fiat_transactions")], cutoff
    )


def daily_price_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low and close prices of every listing, with shares and value traded."""
    return market.daily_price_bars(_t(spark, root, "trades"))


def account_performance_job(
    spark: SparkSession, root: str, first_month="2023-01-01", last_month="2024-12-01"
) -> DataFrame:
    """Gain of every account in each month, with deposits and withdrawals set apart."""
    tables = [_t(spark, root, n) for n in ("users", "stocks", "trades", "fiat_transactions")]
    return performance.account_performance(*tables, first_month, last_month)


def portfolio_risk_job(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF, days: int = 250) -> DataFrame:
    """What every account's positions could lose in one day, by how prices moved before the cutoff."""
    return performance.portfolio_risk(*[_t(spark, root, n) for n in ("users", "stocks", "trades")], cutoff, days)
