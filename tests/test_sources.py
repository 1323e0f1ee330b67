"""Declared-schema scans fail on missing or mistyped columns and widen safely; empty tables are typed."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlens import schemas
from ledgerlens.sources.tables import SchemaMismatch, create_tables, read_table


def _write(root, name, table):
    os.makedirs(root, exist_ok=True)
    pq.write_table(table, os.path.join(root, f"{name}.parquet"))


def test_missing_column_fails(spark, scratch):
    _write(scratch, "stocks", pa.table({"id": pa.array([1], pa.int64()), "ticker": ["AAA"]}))
    with pytest.raises(SchemaMismatch, match="company_name"):
        read_table(spark, scratch, "stocks")


def test_mistyped_column_fails(spark, scratch):
    _write(scratch, "stocks", pa.table({"id": ["1"], "ticker": ["AAA"], "company_name": ["Alpha"]}))
    with pytest.raises(SchemaMismatch, match="id"):
        read_table(spark, scratch, "stocks")


def test_narrower_integers_widen(spark, scratch):
    _write(scratch, "stocks", pa.table({"id": pa.array([1], pa.int32()), "ticker": ["AAA"], "company_name": ["Alpha"]}))
    df = read_table(spark, scratch, "stocks")
    assert df.schema == schemas.STOCKS or [f.dataType for f in df.schema.fields] == [f.dataType for f in schemas.STOCKS.fields]
    assert df.first().id == 1


def test_text_and_times_come_back_unchanged(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = sorted((r.id, r.transaction_type, r.executed_at) for r in read_table(spark, root, "trades").collect())
    table = pq.read_table(os.path.join(root, "trades.parquet"))
    want = sorted(
        zip(table.column("id").to_pylist(), table.column("transaction_type").to_pylist(), table.column("executed_at").to_pylist()),
        key=lambda r: (r[0], r[1] is None, r[1] or "", r[2] is None, r[2] or 0),
    )
    assert len(got) == len(want)
    assert sorted(got, key=lambda r: (r[0], r[1] is None, r[1] or "", r[2] is None, r[2] or 0)) == want


def test_created_tables_are_empty_and_typed(spark, scratch):
    target = create_tables(spark, os.path.join(scratch, "ledger"))
    for name, schema in schemas.LEDGER_TABLES.items():
        df = read_table(spark, target, name)
        assert df.count() == 0 and [f.dataType for f in df.schema.fields] == [f.dataType for f in schema.fields]
