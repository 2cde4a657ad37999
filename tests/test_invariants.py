"""Invariants at scale 0.01 and checks on the physical plans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from dapur.operators import audit, kitchen, reports, views
from dapur.sources.tables import load_tables

from conftest import sf_dir


@pytest.fixture(scope="module")
def db(spark):
    return load_tables(spark, sf_dir("0.01"))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_trend_sums_to_summary(db):
    (s,) = reports.sales_summary(db).collect()
    t = reports.sales_trend(db).agg(F.sum("orders").alias("o"), F.sum("revenue").alias("r")).collect()[0]
    assert (t["o"], t["r"]) == (s["total_orders"], s["total_sales"])


def test_menu_performance_all_time_bounds_period(db):
    period = {r["id"]: r["total_sold"] for r in reports.menu_performance(db).collect()}
    all_time = {r["id"]: r["total_sold"] for r in reports.menu_performance_all_time(db).collect()}
    assert period.keys() == all_time.keys()
    assert all(all_time[k] >= period[k] for k in period)


def test_pages_are_disjoint_and_cover_all_matches(db):
    total = db.pos_orders.filter(F.to_date("created_at") == "2026-06-30").count()
    limit = 17
    pages = (total + limit - 1) // limit
    seen = []
    for page in range(1, pages + 1):
        rows = views.list_transactions(db, page=page, limit=limit).collect()
        assert all(r["total"] == total and r["total_pages"] == pages for r in rows)
        seen += [r["order_number"] for r in rows]
    assert len(seen) == len(set(seen)) == total


def test_approximate_customers_within_five_percent(db):
    (a,) = reports.approx_sales_kpis(db).collect()
    (e,) = reports.sales_kpis(db, "2025-07-01", "2026-06-30").collect()
    assert abs(a["unique_customers"] - e["unique_customers"]) <= 0.05 * e["unique_customers"]
    assert (a["total_transactions"], a["total_revenue"], a["revenue_change"]) == (
        e["total_transactions"], e["total_revenue"], e["revenue_change"])


def test_results_do_not_depend_on_partitioning(spark, db):
    before = sorted(tuple(r) for r in reports.menu_performance(db).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(tuple(r) for r in reports.menu_performance(db).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


@pytest.mark.parametrize("make", [
    lambda db: reports.sales_summary(db),
    lambda db: reports.menu_performance(db),
    lambda db: kitchen.kitchen_orders(db),
    lambda db: views.list_transactions(db),
])
def test_date_filters_reach_the_scan(db, make):
    plan = _plan(make(db))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


@pytest.mark.parametrize("make", [
    lambda db: reports.category_breakdown(db),
    lambda db: views.order_details(db),
    lambda db: audit.check_constraints(db),
    lambda db: audit.clean_text(db),
    lambda db: kitchen.table_current_order(db),
])
def test_batch_plans_have_no_python(db, make):
    plan = _plan(make(db))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
