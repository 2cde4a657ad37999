"""Hand-checked lists, screens and staff reports on the small fixture."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from dapur.operators import reports, views
from dapur.plans import screens
from dapur.sources.tables import load_tables

from fixture import AS_OF, END, START, write_tables


@pytest.fixture(scope="module")
def db(spark):
    return load_tables(spark, write_tables(spark, tempfile.mkdtemp(prefix="dapur-fixture-")))


def values(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_orders_by_status_folds_case_and_counts_cancelled(db):
    assert values(reports.orders_by_status(db, START, END), "status", "count") == [
        ("cancelled", 1), ("completed", 1), ("pending", 2), ("preparing", 1), ("served", 1)]


def test_top_menu_counts_a_repeated_line_once_and_no_cancelled_order(db):
    assert values(reports.top_menu(db, AS_OF), "id", "total_sold", "revenue")[:3] == [
        (2, 5, D("75000.00")), (3, 4, D("20000.00")), (1, 2, D("170000.00"))]


def test_list_menu_orders_by_category_and_treats_unknown_as_available(db):
    assert values(views.list_menu(db), "id", "category_name") == [(1, "Food"), (2, "Food"), (3, "Sides"), (4, "Sides")]
    assert values(views.list_menu(db, available=True, category_id=2), "id") == [(3,)]


def test_payment_history_keeps_to_the_period(db):
    assert values(views.payment_history(db, START, END), "id", "order_number", "customer_name", "order_total") == [
        (1, "ORD-20260106-0001", "Budi", D("230000.00"))]


def test_recent_orders_are_the_newest_first(db):
    assert values(views.recent_orders(db, 3), "position", "id", "table_number") == [(1, 4, None), (2, 3, "T01"), (3, 7, None)]


def test_payment_mix_folds_the_method(db):
    assert values(reports.payment_mix(db, "2025-12-01", END), "date", "payment_method", "payments", "amount") == [
        (dt.date(2025, 12, 30), "card", 1, D("34500.00")), (dt.date(2026, 1, 6), "cash", 1, D("230000.00"))]


def test_hourly_sales_average_over_sold_orders(db):
    assert values(reports.hourly_sales(db, START, END), "hour", "orders", "revenue", "average_ticket") == [
        (10, 1, D("230000.00"), D("230000.00")), (11, 3, D("34500.00"), D("11500.00")), (23, 1, D("5750.00"), D("5750.00"))]


def test_cashier_performance_names_who_took_the_orders(db):
    assert values(reports.cashier_performance(db, START, END), "staff_id", "full_name", "orders", "revenue", "average_ticket") == [
        (1, "Ana Kasir", 5, D("270250.00"), D("54050.00"))]


def test_dashboard_refresh_nests_its_parts(db):
    (row,) = screens.dashboard_refresh(db, AS_OF).collect()
    assert [r["id"] for r in row["recent_orders"]] == [4, 3, 7, 2, 1, 5, 6]
    assert [r["id"] for r in row["top_menu"]][:3] == [2, 3, 1]
    assert [(r["date"], r["revenue"]) for r in row["recent_sales"]] == [
        (dt.date(2025, 12, 30), D("34500.00")), (dt.date(2026, 1, 5), D("5750.00")), (dt.date(2026, 1, 6), D("264500.00"))]


def test_kitchen_board_refresh_shows_only_todays_open_orders(db):
    (row,) = screens.kitchen_board_refresh(db, AS_OF).collect()
    assert {(r["id"], r["elapsed_time"], r["is_late"], r["line_count"]) for r in row["orders"]} == {(3, 31, True, 1), (4, 30, False, 1)}
