"""Ledger arithmetic as built-in Spark column expressions (JVM-side, code-generated)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Type labels, compared byte for byte.
BUY, SELL = "BUY", "SELL"
DEPOSIT, WITHDRAWAL = "DEPOSIT", "WITHDRAWAL"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_quantity(transaction_type="transaction_type", quantity="quantity") -> Column:
    """+quantity for an exact 'BUY', -quantity for anything else (NULL type included)."""
    q = _c(quantity)
    return F.when(_c(transaction_type) == F.lit(BUY), q).otherwise(-q)


def trade_value(price="price", quantity="quantity") -> Column:
    """Money value of a trade, price x quantity, exact decimal(21,2)."""
    return _c(price) * _c(quantity)


def trade_cash_delta(transaction_type="transaction_type", price="price", quantity="quantity") -> Column:
    """Cash effect of a trade: + value for an exact 'SELL', - value for an exact 'BUY', else NULL."""
    t = _c(transaction_type)
    v = trade_value(price, quantity)
    return F.when(t == F.lit(SELL), v).when(t == F.lit(BUY), -v)


def cash_delta(action_type="action_type", amount="amount") -> Column:
    """Cash effect of a movement: + amount for an exact 'DEPOSIT', - amount otherwise."""
    a = _c(amount)
    return F.when(_c(action_type) == F.lit(DEPOSIT), a).otherwise(-a)


def month_start(ts="executed_at") -> Column:
    """00:00:00 on the first day of the timestamp's month, still TIMESTAMP_NTZ."""
    return F.trunc(F.to_date(_c(ts)), "month").cast("timestamp_ntz")


def round_half_away(c, scale: int) -> Column:
    """Round a decimal half away from zero (``round`` uses HALF_UP, never banker's rounding)."""
    return F.round(_c(c), scale)


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor(num / den) for non-negative decimal(38,0) num and positive den.

    The decimal quotient may be rounded in its last digit, so the floor is corrected by
    one step in either direction with exact integer products.
    """
    q = F.floor(num / den).cast(DecimalType(38, 0))
    too_big = F.when(q * den > num, F.lit(1)).otherwise(F.lit(0))
    too_small = F.when((q + 1) * den <= num, F.lit(1)).otherwise(F.lit(0))
    return q - too_big + too_small


def growth_percentage(current="current_volume", previous="previous_volume") -> Column:
    """100 * (current - previous) / previous, computed exactly and rounded once to 2 decimals.

    Half away from zero; NULL when previous is NULL or zero. Both volumes are decimals
    with 2 decimals, so in whole cents the result in hundredths of a percent is
    sign * floor((|d| * 20000 + |p|) / (2 |p|)) with d = current - previous.
    """
    cur, prev = _c(current), _c(previous)
    cents = DecimalType(38, 0)
    d = ((cur - prev) * 100).cast(cents)
    p = (prev * 100).cast(cents)
    abs_d, abs_p = F.abs(d), F.abs(p)
    hundredths = _floor_div(abs_d * 20000 + abs_p, abs_p * 2)
    sign = F.when((d < 0) != (p < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (hundredths * sign * F.lit(0.01).cast(DecimalType(2, 2))).cast(DecimalType(38, 2))
    return F.when(prev.isNull() | (prev == 0) | cur.isNull(), F.lit(None).cast(DecimalType(38, 2))).otherwise(value)


def resolve_cutoff(value=None):
    """The cutoff to use: ``value``, or the local wall-clock time now, read once per job."""
    import datetime as _dt

    return _dt.datetime.now() if value is None else value


def ts_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive ``datetime`` or an ISO string; zoned values are rejected."""
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            raise ValueError("cutoffs are local wall-clock times; pass a naive datetime")
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")
