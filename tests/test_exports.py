"""JSON export round-trips exactly; dashboard panels equal the report queries they show."""

import datetime as dt
import json
import os
from decimal import Decimal

from ledgerlens.plans import reporting
from ledgerlens.sources.json_export import export_json
from tests.ledger_rows import trades


def _parse_ts(v):
    return None if v is None else dt.datetime.fromisoformat(v)


def test_json_rows_round_trip_with_nulls(spark, scratch):
    # Made-up trades, one with NULL fields and one with a fractional second.
    t = trades(
        spark,
        [
            (1, 1, 1, "BUY", 3, "12.50", dt.datetime(2024, 3, 1, 9, 30)),
            (2, 2, 404, None, None, None, None),
            (3, 3, 1, "Sell ", 1, "0.01", dt.datetime(2024, 3, 1, 9, 30, 0, 250000)),
            (3, 3, 1, "Sell ", 1, "0.01", dt.datetime(2024, 3, 1, 9, 30, 0, 250000)),
        ],
    )
    target = os.path.join(scratch, "json")
    rows = export_json(t, target, key="id").collect()
    assert len(rows) == 4
    written = [json.loads(line) for f in sorted(os.listdir(target)) if f.endswith(".txt") or f.startswith("part-")
               for line in open(os.path.join(target, f)) if line.strip()]
    assert len(written) == 4
    for r in rows:
        obj = json.loads(r.json, parse_float=Decimal)
        assert set(obj) == {"id", "user_id", "stock_id", "transaction_type", "quantity", "price", "executed_at"}
        assert obj["id"] == r.id
    by_id = {r.id: json.loads(r.json, parse_float=Decimal) for r in rows}
    assert by_id[2] == {"id": 2, "user_id": 2, "stock_id": 404, "transaction_type": None, "quantity": None,
                        "price": None, "executed_at": None}
    assert by_id[1]["executed_at"] == "2024-03-01T09:30:00" and by_id[1]["price"] == Decimal("12.50")
    assert _parse_ts(by_id[3]["executed_at"]) == dt.datetime(2024, 3, 1, 9, 30, 0, 250000)
    assert by_id[3]["transaction_type"] == "Sell "


def test_export_job_covers_every_stored_row(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = reporting.result_json_export_job(spark, root)
    stored = spark.read.parquet(os.path.join(root, "trades.parquet"))
    assert out.count() == stored.count()
    sample = {r.id: json.loads(r.json) for r in out.limit(200).collect()}
    for r in stored.where(stored.id.isin(list(sample))).collect():
        obj = sample[r.id]
        assert obj["user_id"] == r.user_id and obj["quantity"] == r.quantity
        assert (obj["price"] is None) == (r.price is None)
        assert _parse_ts(obj["executed_at"]) == r.executed_at


def test_dashboard_panels_equal_the_reports(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    panels = reporting.dashboard_load_job(spark, root).collect()
    board = [json.loads(r.json) for r in sorted(panels, key=lambda r: r.row_no) if r.panel == "leaderboard"]
    want = reporting.leaderboard_report_job(spark, root).collect()
    assert [b["user_id"] for b in board] == [r.user_id for r in want]
    growth = [json.loads(r.json) for r in sorted(panels, key=lambda r: r.row_no) if r.panel == "growth"]
    assert [g["month_label"] for g in growth] == [r.month_label for r in reporting.growth_series_job(spark, root).collect()]
    snap = [r for r in panels if r.panel == "snapshot"]
    assert len(snap) == reporting.account_snapshot_job(spark, root).count()
    refresh = {r.table_name: r.rows for r in reporting.dashboard_refresh_job(spark, root).collect()}
    assert refresh["account_snapshots"] == reporting.account_snapshot_all_users_job(spark, root).count()
    assert refresh["leaderboard_report"] == len(want)


def test_lookups_see_files_that_arrive_in_a_subfolder(spark, scratch):
    from ledgerlens.plans import reporting
    from tests.ledger_rows import T0, fiat, trades

    def add(n, folder=""):
        path = os.path.join(scratch, "trades.parquet", folder)
        trades(spark, [(n, 1, 1, "BUY", 1, "1.00", T0)]).write.mode("append").parquet(path)

    fiat(spark, [(1, 1, "DEPOSIT", "1.00", T0)]).write.parquet(os.path.join(scratch, "fiat_transactions.parquet"))
    add(1, "day=1")
    assert reporting.stock_trade_lookup_job(spark, scratch).count() == 1
    add(2, "day=1")
    assert reporting.stock_trade_lookup_job(spark, scratch).count() == 2
