"""Query results as JSON objects, one per row, keeping NULL fields as the service returned them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

JSON_OPTIONS = {"ignoreNullFields": "false"}


def iso_local(ts) -> Column:
    """'yyyy-MM-ddTHH:mm:ss', with the fraction of a second only when it is not zero.

    The text of a time without a zone has this form already, whatever the session's zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.translate(c.cast("string"), " ", "T")


def json_column(df: DataFrame) -> Column:
    """Every column of ``df`` as one JSON object; NULLs are written as null, never omitted."""
    fields = [
        iso_local(f.name).alias(f.name) if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def to_json_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """(key, json) rows, or just json when no key column is named."""
    cols = [F.col(key)] if key else []
    return df.select(*cols, json_column(df).alias("json"))


def export_json(df: DataFrame, target: str, key: str | None = None) -> DataFrame:
    """Write one JSON object per line under ``target`` and return the (key, json) rows."""
    rows = to_json_rows(df, key)
    rows.select("json").write.mode("errorifexists").text(target)
    return rows
