"""ledgerlens: Spark jobs and DataFrame operators for a brokerage trading ledger.

The ledger has four tables: ``stocks`` (listings), ``users`` (trader accounts),
``trades`` (the trade ledger) and ``fiat_transactions`` (the cash ledger).
Operators take DataFrames and return lazy DataFrames, so Catalyst can push
filters into the Parquet scans and plan the shuffles; jobs in
:mod:`ledgerlens.plans` wire operators to tables stored under a root folder.
"""

__version__ = "0.1.0"
