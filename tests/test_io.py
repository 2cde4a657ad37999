"""Typed loads, the snapshot load job and exports, as exact round trips on the small fixture."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from dapur.plans import ingest
from dapur.sources import export
from dapur.sources.tables import SchemaMismatch, load_tables, table_inventory

from fixture import TABLES, _order, write_tables


@pytest.fixture(scope="module")
def folder(spark):
    orders = list(TABLES["pos_orders"])
    # A made-up customer with non-ASCII characters, to check the JSON export keeps them as text.
    orders[0] = _order(1, 1, "completed", "2026-01-06 10:00:00", "200000", name="Ñoño Café 食堂")
    return write_tables(spark, tempfile.mkdtemp(prefix="dapur-io-"), {"pos_orders": orders})


def test_inventory_counts_rows_as_stored(spark, folder):
    rows = {r["table_name"]: (r["row_count"], r["column_count"])
            for r in table_inventory(load_tables(spark, folder, strict=True)).collect()}
    assert rows["pos_order_lines"] == (8, 12)
    assert rows["pos_orders"] == (7, 17)
    assert len(rows) == 9


def test_stored_type_mismatch_is_an_error(spark):
    bad = tempfile.mkdtemp(prefix="dapur-bad-")
    spark.createDataFrame([(1, "Food")], "id int, name string").write.parquet(
        os.path.join(bad, "menu_categories.parquet"))
    with pytest.raises(SchemaMismatch):
        table_inventory(load_tables(spark, bad, strict=True), ["menu_categories"]).collect()


def test_ingest_drops_only_exact_repeats_and_replaces_the_version_before(spark, folder):
    out = os.path.join(tempfile.mkdtemp(prefix="dapur-ingest-"), "run")
    first = {r["table_name"]: tuple(r)[1:] for r in ingest.ingest_pos_snapshot(spark, folder, out).collect()}
    assert first["pos_order_lines"] == (8, 7, 1)
    assert first["order_changes"] == (10, 9, 1)
    assert first["pos_orders"] == (7, 7, 0) and len(first) == 12
    before = ingest.current_version(spark, out)
    ingest.ingest_pos_snapshot(spark, folder, out)
    now = ingest.current_version(spark, out)
    assert now != before
    for table in ("pos_orders", "pos_order_lines", "menu_dishes"):
        a = sorted(map(tuple, spark.read.parquet(f"{before}/{table}").collect()))
        b = sorted(map(tuple, spark.read.parquet(f"{now}/{table}").collect()))
        assert a == b
    statuses = {r["status"] for r in spark.read.parquet(f"{now}/pos_orders").collect()}
    assert "cancelled" in statuses and "Cancelled" not in statuses
    assert glob.glob(f"{now}/pos_orders/day=*")
    assert spark.read.parquet(f"{now}/_constraint_audit").count() == 71


def test_json_export_round_trip_keeps_text(spark, folder):
    db = load_tables(spark, folder)
    path = os.path.join(tempfile.mkdtemp(prefix="dapur-json-"), "report")
    export.export_report_json(db, path, "2026-01-01", "2026-01-06")
    back = sorted(map(tuple, export.read_report_json(spark, path).collect()))
    want = sorted(map(tuple, export.orders_for_export(db, "2026-01-01", "2026-01-06").collect()))
    assert back == want and len(back) == 6
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(os.path.join(path, "*.json")))
    assert "Ñoño Café 食堂" in text and '"items":[]' in text


def test_csv_exports_round_trip(spark, folder):
    db = load_tables(spark, folder)
    path = os.path.join(tempfile.mkdtemp(prefix="dapur-csv-"), "menu")
    export.export_menu_performance_csv(db, path, "2026-01-01", "2026-01-06")
    back = [tuple(r) for r in export.read_csv_export(spark, path, export.MENU_PERFORMANCE_CSV).collect()]
    assert [r[0] for r in back] == ["Tea", "Tofu", "Clams", "Tofu"]
    path = os.path.join(tempfile.mkdtemp(prefix="dapur-csv-"), "tx")
    export.export_transactions_csv(db, path, "2026-01-01", "2026-01-06")
    rows = export.read_csv_export(spark, path, export.TRANSACTIONS_CSV).collect()
    assert len(rows) == 6 and rows[0]["Order Number"] == "ORD-20260106-0004"


def test_import_csv_sets_bad_lines_aside(spark):
    from dapur.sources.tables import import_csv

    folder = tempfile.mkdtemp(prefix="dapur-csvin-")
    # Made-up stock rows: one has a text where a number belongs.
    with open(os.path.join(folder, "stock.csv"), "w", encoding="utf-8") as f:
        f.write("id,item_name,category,unit,current_stock,minimum_stock,unit_price,supplier,last_restock_date,"
                "created_at,updated_at\n")
        f.write('1,"Rice, long",dry,kg,5.00,10.00,12000.00,,2026-01-02,2026-01-01 08:00:00,\n')
        f.write("2,Tea,drink,pack,lots,3.00,4000.00,,,2026-01-01 08:00:00,\n")
    good, bad = import_csv(spark, folder, "stock_levels")
    (row,) = good.collect()
    assert (row["item_name"], str(row["current_stock"]), str(row["updated_at"])) == (
        "Rice, long", "5.00", "2026-01-01 08:00:00")
    assert [r["_corrupt_record"].split(",")[1] for r in bad.collect()] == ["Tea"]


def test_export_json_keeps_nested_reports(spark, folder):
    from dapur.plans import screens

    db = load_tables(spark, folder)
    path = os.path.join(tempfile.mkdtemp(prefix="dapur-rep-"), "report")
    report = screens.sales_report(db, "2026-01-01", "2026-01-06")
    export.export_json(report, path)
    back = spark.read.schema(report.schema).json(path).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in report.collect()]
