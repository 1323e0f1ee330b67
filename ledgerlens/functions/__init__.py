"""Column expressions shared by the operators: signs, months, exact growth, display labels."""

from ledgerlens.functions.ledger import (
    cash_delta,
    growth_percentage,
    month_start,
    round_half_away,
    ts_literal,
    signed_quantity,
    trade_cash_delta,
    trade_value,
)
from ledgerlens.functions.display import money_label, shares_label, timestamp_label, month_label

__all__ = [
    "cash_delta",
    "growth_percentage",
    "month_start",
    "round_half_away",
    "ts_literal",
    "signed_quantity",
    "trade_cash_delta",
    "trade_value",
    "money_label",
    "shares_label",
    "timestamp_label",
    "month_label",
]
