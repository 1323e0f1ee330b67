"""Display labels used by the report tables, as built-in string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_label(amount, null_as_zero: bool = False) -> Column:
    """'$1,234.50' or '-$1,234.50': sign, dollar, comma thousands, exactly two decimals."""
    a = _c(amount)
    if null_as_zero:
        a = F.coalesce(a, F.lit(0))
    return F.concat(F.when(a < 0, F.lit("-$")).otherwise(F.lit("$")), F.format_number(F.abs(a), 2))


def shares_label(shares) -> Column:
    """Share count with comma thousands separators and no decimals ('12,345')."""
    return F.format_number(_c(shares), 0)


def timestamp_label(ts) -> Column:
    """Day-first 24-hour label, 'dd/MM/yyyy, HH:mm:ss', of a time without a zone.

    Built from the time's own text: ``date_format`` would read it in the session's zone and
    move times that a clock change skips.
    """
    text = _c(ts).cast("timestamp_ntz").cast("string")
    return F.regexp_replace(text, r"^(\S+)-(\d\d)-(\d\d) (\d\d:\d\d:\d\d).*$", "$3/$2/$1, $4")


def month_label(ts) -> Column:
    """English three-letter month and two-digit year ('Mar 24'); NULL stays NULL."""
    return F.date_format(_c(ts), "MMM yy")
