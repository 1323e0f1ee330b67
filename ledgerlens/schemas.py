"""Declared schemas of the ledger tables and of the raw inputs the loaders receive.

Ids are BIGINT, money is exact decimal and times are TIMESTAMP_NTZ (local wall-clock
time, no zone), so no value changes when a job runs in another session time zone.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STOCKS = _schema(("id", LongType()), ("ticker", StringType()), ("company_name", StringType()))

USERS = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("created_at", TimestampNTZType()),
)

TRADES = _schema(
    ("id", LongType()),
    ("user_id", LongType()),
    ("stock_id", LongType()),
    ("transaction_type", StringType()),
    ("quantity", IntegerType()),
    ("price", DecimalType(10, 2)),
    ("executed_at", TimestampNTZType()),
)

FIAT_TRANSACTIONS = _schema(
    ("id", LongType()),
    ("user_id", LongType()),
    ("action_type", StringType()),
    ("amount", DecimalType(15, 2)),
    ("created_at", TimestampNTZType()),
)

STOCK_SUBMISSIONS = _schema(
    ("submission_id", LongType()),
    ("ticker", StringType()),
    ("company_name", StringType()),
    ("submitted_at", TimestampNTZType()),
)

USER_SIGNUPS = _schema(
    ("signup_id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("submitted_at", TimestampNTZType()),
)

TRADE_INTAKE = _schema(
    ("batch_id", LongType()),
    ("line_no", IntegerType()),
    ("user_id", LongType()),
    ("stock_id", LongType()),
    ("transaction_type", StringType()),
    ("quantity", IntegerType()),
    ("price", DecimalType(14, 4)),
    ("executed_at", TimestampNTZType()),
)

ACCOUNT_CLOSURES = _schema(("user_id", LongType()), ("requested_at", TimestampNTZType()))

# The four tables that make up a ledger, in load order (dimensions before facts).
LEDGER_TABLES = {
    "users": USERS,
    "stocks": STOCKS,
    "trades": TRADES,
    "fiat_transactions": FIAT_TRANSACTIONS,
}

TABLES = {
    **LEDGER_TABLES,
    "stock_submissions": STOCK_SUBMISSIONS,
    "user_signups": USER_SIGNUPS,
    "trade_intake": TRADE_INTAKE,
    "account_closures": ACCOUNT_CLOSURES,
}

# Declared rules of the ledger tables.
# Columns that may be NULL; every other ledger column is required.
NULLABLE = {("users", "created_at"), ("trades", "executed_at"), ("fiat_transactions", "created_at")}
# Values that must be above zero after rounding to 2 decimals.
POSITIVE = {"trades": ["quantity", "price"], "fiat_transactions": ["amount"]}
# Allowed labels of the two type columns, compared byte for byte.
ENUMS = {
    ("trades", "transaction_type"): ["BUY", "SELL"],
    ("fiat_transactions", "action_type"): ["DEPOSIT", "WITHDRAWAL"],
}
# Columns whose non-NULL values must not repeat within their table.
UNIQUE = {"users": ["id", "email"], "stocks": ["id", "ticker"], "trades": ["id"], "fiat_transactions": ["id"]}
# (child table, child column) -> (parent table, parent column)
FOREIGN_KEYS = {
    ("trades", "user_id"): ("users", "id"),
    ("trades", "stock_id"): ("stocks", "id"),
    ("fiat_transactions", "user_id"): ("users", "id"),
}
# Maximum characters after removing trailing spaces.
MAX_LENGTH = {
    ("users", "name"): 100,
    ("users", "email"): 100,
    ("stocks", "ticker"): 10,
    ("stocks", "company_name"): 150,
}
