"""Hand-checked results on the small fixture, one per semantic trap."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from dapur.operators import audit, changelog, kitchen, reports, views
from dapur.sources.tables import load_tables

from fixture import AS_OF, END, START, write_tables


@pytest.fixture(scope="module")
def db(spark):
    folder = write_tables(spark, tempfile.mkdtemp(prefix="dapur-fixture-"))
    return load_tables(spark, folder)


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_sales_summary_excludes_cancelled_in_any_case(db):
    (r,) = rows(reports.sales_summary(db, START, END))
    assert r == {"total_orders": 5, "total_sales": D("270250.00"), "subtotal": D("235000.00"),
                 "total_tax": D("23500.00"), "total_service": D("11750.00")}


def test_sales_summary_is_zero_when_empty_and_rejects_bad_dates(db):
    (r,) = rows(reports.sales_summary(db, "2030-01-01", "2030-01-31"))
    assert r["total_orders"] == 0 and r["total_sales"] == D("0.00")
    with pytest.raises(ValueError):
        reports.sales_summary(db, "2026-13-45", END)


def test_sales_trend_day_boundary_and_sum(db):
    got = {r["date"]: (r["orders"], r["revenue"]) for r in rows(reports.sales_trend(db, START, END))}
    assert got == {dt.date(2026, 1, 5): (1, D("5750.00")), dt.date(2026, 1, 6): (4, D("264500.00"))}


def test_recent_sales_covers_days_plus_one(db):
    got = [r["date"] for r in rows(reports.recent_sales(db, AS_OF, 7))]
    assert got == [dt.date(2025, 12, 30), dt.date(2026, 1, 5), dt.date(2026, 1, 6)]


def test_dashboard_stats(db):
    (r,) = rows(reports.dashboard_stats(db, AS_OF))
    assert (r["total_orders"], r["revenue"], r["active_orders"]) == (5, D("264500.00"), 4)
    assert (r["occupied_tables"], r["total_tables"], r["table_occupancy"]) == (1, 3, 33)


def test_menu_performance_intended_and_actual(db):
    intended = {r["id"]: (r["total_sold"], r["revenue"], r["position"]) for r in
                rows(reports.menu_performance(db, START, END))}
    assert intended == {3: (4, D("20000.00"), 1), 2: (3, D("45000.00"), 2), 1: (2, D("170000.00"), 3),
                        4: (0, D("0.00"), 4)}
    actual = {r["id"]: (r["total_sold"], r["revenue"]) for r in rows(reports.menu_performance_all_time(db))}
    assert actual == {1: (7, D("595000.00")), 2: (5, D("75000.00")), 3: (4, D("20000.00")), 4: (0, D("0.00"))}


def test_menu_ranking_percent_of_leader(db):
    got = [(r["id"], r["percent_of_leader"]) for r in rows(reports.menu_ranking(db, START, END, 3))]
    assert got == [(3, D("100.00")), (2, D("75.00")), (1, D("50.00"))]


def test_category_counts_and_menu_stats(db):
    got = {r["name"]: (r["item_count"], r["available_count"]) for r in rows(reports.category_counts(db))}
    assert got == {"Empty": (0, 0), "Food": (2, 2), "Sides": (2, 1)}
    (s,) = rows(reports.menu_stats(db))
    assert s == {"total_items": 4, "available_items": 3, "total_categories": 3, "average_price": D("28750.00")}


def test_top_items_groups_by_id_not_name(db):
    got = [(r["position"], r["id"], r["total_quantity"]) for r in rows(reports.top_items(db, START, END, 10))]
    assert got == [(1, 3, 4), (2, 2, 3), (3, 1, 2)]


def test_kitchen_stats_late_starts_at_31_minutes(db):
    (r,) = rows(kitchen.kitchen_stats(db, AS_OF))
    assert r == {"pending": 1, "preparing": 1, "ready": 0, "late": 1}


def test_kitchen_orders_order_and_lateness(db):
    got = [(r["id"], r["elapsed_time"], r["is_late"], r["position"]) for r in rows(kitchen.kitchen_orders(db, AS_OF))]
    assert got == [(4, 30, False, 1), (3, 31, True, 2)]


def test_kitchen_queue_keeps_lines_of_cancelled_orders(db):
    assert [r["id"] for r in rows(kitchen.kitchen_queue(db, AS_OF))] == [5, 3, 4]


def test_table_board_counts_today_only(db):
    got = {r["table_number"]: r["active_orders"] for r in rows(kitchen.table_board(db, AS_OF))}
    assert got == {"T01": 1, "T02": 0, "T03": 0}


def test_table_current_order(db):
    got = {r["table_number"]: (r["order_id"], r["items_count"], r["duration"])
           for r in rows(kitchen.table_current_order(db, AS_OF))}
    assert got == {"T01": (3, 1, 31), "T02": (None, None, None), "T03": (None, None, None)}


def test_order_details_empty_items_and_no_duplicate_lines(db):
    got = {r["id"]: r["items"] for r in rows(views.order_details(db))}
    assert got[7] == []
    assert [i["id"] for i in got[6]] == [7]
    assert [i["id"] for i in got[1]] == [1, 2]


def test_list_orders_pages_are_disjoint_and_complete(db):
    pages = [rows(views.list_orders(db, page=p, limit=3)) for p in (1, 2, 3)]
    ids = [r["id"] for page in pages for r in page]
    assert sorted(ids) == list(range(1, 8)) and len(set(ids)) == 7
    assert [r["position"] for page in pages for r in page] == list(range(1, 8))
    assert {(r["total"], r["total_pages"]) for page in pages for r in page} == {(7, 3)}


def test_list_orders_filters_normalise(db):
    assert [r["id"] for r in rows(views.list_orders(db, status="CANCELLED"))] == [2]
    assert [r["id"] for r in rows(views.list_orders(db, order_type="delivery"))] == [6]


def test_search_is_literal_and_case_insensitive(db):
    assert [r["id"] for r in rows(views.search_menu(db, "TOFU"))] == [2, 4]
    assert [r["id"] for r in rows(views.search_menu(db, "100%"))] == [3]
    assert [r["id"] for r in rows(views.search_menu(db, "jasmine_"))] == [3]
    assert rows(views.search_menu(db, "j_smine")) == []
    assert [r["id"] for r in rows(views.search_menu(db, "j_smine", wildcards=True))] == [3]
    assert sorted(r["id"] for r in rows(views.search_orders(db, "SRI"))) == [2, 3]


def test_low_stock_exact_shortfall(db):
    got = {r["id"]: (r["shortfall"], r["shortfall_cost"]) for r in rows(views.low_stock(db))}
    assert got == {1: (D("5.00"), D("60000.00")), 2: (D("0.00"), None)}


def test_group_settings(db):
    got = {r["setting_key"]: r["group_name"] for r in rows(views.group_settings(db))}
    assert got == {"tax_rate": "financial", "bank_name": "bank_accounts", "receipt_header": "receipt",
                   "theme": "general"}


def test_payment_for_order_and_reconcile(db):
    assert {r["order_id"]: r["payment_id"] for r in rows(views.payment_for_order(db))} == {1: 1, 6: 2}
    issues = {(r["order_id"], r["issue"]) for r in rows(audit.reconcile_payments(db))}
    assert issues == set()
    diffs = {r["order_id"]: (r["subtotal_diff"], r["parts_diff"]) for r in rows(audit.reconcile_order_totals(db))}
    assert diffs == {}


def test_clean_text_and_formats(db):
    got = {r["id"]: (r["customer_name"], r["notes"]) for r in rows(audit.clean_text(db))}
    assert got[2] == ("Sri", "no &lt;chili&gt; &amp; &#039;ice&#039;")
    fmt = {r["id"]: r for r in rows(audit.format_report(db, AS_OF))}
    assert fmt[1]["total_text"] == "Rp 230.000"
    assert fmt[3]["age_text"] == "31 menit yang lalu"
    assert fmt[5]["age_text"] == "12 jam yang lalu"
    assert fmt[6]["age_text"] == "30/12/2025 00:00"
    assert fmt[1]["completed_text"] == "-"


def test_audit_fields_phone_rules(db):
    got = {r["id"]: r["phone_ok"] for r in rows(audit.audit_fields(db))}
    assert got[1] is True and got[3] is None
    staff = {r["id"]: (r["phone_ok"], r["email_ok"]) for r in rows(audit.audit_staff_contacts(db))}
    assert staff == {1: (True, True), 2: (False, False)}


def test_change_log_state(db):
    cur = {r["order_id"]: (r["version"], r["status"]) for r in rows(changelog.current_order_status(db))}
    assert cur == {1: (2, "completed"), 2: (2, "cancelled"), 3: (1, "pending"), 4: (2, "preparing"),
                   6: (2, "completed")}
    then = {r["order_id"]: r["status"] for r in rows(changelog.order_status_as_of(db, "2026-01-06 10:40:00"))}
    assert then == {1: "pending", 2: "pending", 6: "completed"}


def test_check_constraints_counts_duplicates_and_enums(db):
    got = {(r["table_name"], r["rule"]): r["violations"] for r in rows(audit.check_constraints(db))}
    assert got[("pos_order_lines", "unique:id")] == 2
    assert got[("pos_orders", "enum:status")] == 1
    assert got[("pos_orders", "enum:order_type")] == 1
    assert got[("menu_dishes", "enum:spicy_level")] == 1
    assert got[("pos_payments", "enum:payment_method")] == 1
    assert got[("menu_dishes", "orphan:category_id")] == 0


def test_conform_accepts_old_names_and_is_idempotent(spark):
    from dapur.sources.conform import conform

    # Made-up rows in an old layout: creator stored as user_id, no updated_at, dirty enums.
    old = spark.createDataFrame(
        [(1, "ORD-1", 7, " Dine In", None, None, None), (2, "ORD-2", 8, None, "COMPLETED ", 5.5, 1.0)],
        "id bigint, order_number string, user_id bigint, order_type string, status string, "
        "discount double, service_charge double",
    )
    once = conform(old, "pos_orders")
    rows = {r["id"]: r for r in once.collect()}
    assert (rows[1]["created_by"], rows[1]["order_type"], rows[1]["status"]) == (7, "dine_in", "pending")
    assert (rows[2]["status"], rows[2]["discount"], rows[1]["service_charge"]) == ("completed", D("5.50"), D("0.00"))
    assert sorted(map(tuple, conform(once, "pos_orders").collect())) == sorted(map(tuple, once.collect()))
    dishes = {r["id"]: r for r in conform(spark.createDataFrame(
        [(1, None, " Very Hot"), (2, False, None)], "id bigint, is_available boolean, spicy_level string"),
        "menu_dishes").collect()}
    assert (dishes[1]["is_available"], dishes[1]["spicy_level"]) == (True, "very_hot")
    assert (dishes[2]["is_available"], dishes[2]["spicy_level"]) == (False, "none")
