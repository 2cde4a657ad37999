"""Guest and planning queries on hand-built rows (all made up), and the forecast's error on stored weeks."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dapur.operators import changelog, forecast, guests
from dapur.sources.tables import load_tables

from conftest import sf_dir
from fixture import _line, _order, ts, write_tables

ORDERS = [
    _order(1, 1, "completed", "2026-01-05 10:00:00", "100", name="Sri"),
    _order(2, 1, "served", "2026-01-05 23:30:00", "200", name=" SRI "),
    _order(3, 2, "completed", "2026-02-10 09:00:00", "300", name="sri"),
    _order(4, 2, "Cancelled", "2026-01-05 10:00:00", "999", name="Sri"),
    _order(5, None, "completed", "2026-01-06 10:00:00", "50", name="Séra"),
    _order(6, 3, "completed", "2026-01-06 10:00:00", "50", name="  "),
]
ENDS = {1: "2026-01-05 11:00:00", 2: "2026-01-06 00:30:00", 4: "2026-01-05 10:30:00", 6: "2026-01-06 10:00:00"}
LINES = [
    _line(1, 1, 2, 2, "50", "served", "2026-01-05 10:00:00"), _line(1, 1, 2, 2, "50", "served", "2026-01-05 10:00:00"),
    _line(2, 1, 1, 3, "50", "served", "2026-01-05 10:00:00"), _line(3, 2, 2, 1, "50", "served", "2026-01-05 23:30:00"),
    _line(4, 3, 3, 1, "50", "served", "2026-02-10 09:00:00"), _line(5, 3, 99, 40, "50", "served", "2026-02-10 09:00:00"),
    _line(6, 5, 99, 1, "50", "served", "2026-01-06 10:00:00"), _line(7, 3, 1, 0, "50", "served", "2026-02-10 09:00:00"),
]


def _change(order, version, at, status):
    return (order, version, ts(f"2026-01-05 {at}"), ts("2026-01-05 10:00:00"), status, D("1.00"), ts(f"2026-01-05 {at}"))


CHANGES = [
    _change(1, 1, "10:00:00", "pending"), _change(1, 2, "10:01:00", "ready"), _change(1, 3, "10:02:00", " Preparing"),
    _change(1, 4, "10:05:10", "ready"), _change(1, 4, "10:05:10", "ready"), _change(1, 5, "10:09:00", "ready"),
    _change(2, 1, "10:03:01", "preparing"), _change(3, 1, "10:10:00", "ready"),
]


@pytest.fixture(scope="module")
def db(spark):
    orders = [(*row[:-1], ts(ENDS[row[0]]) if row[0] in ENDS else None) for row in ORDERS]
    return load_tables(spark, write_tables(spark, tempfile.mkdtemp(prefix="dapur-guests-"), {
        "pos_orders": orders, "pos_order_lines": LINES, "order_changes": CHANGES}))


def test_customers_are_told_apart_by_name_whatever_its_case(db):
    got = {r["customer"]: tuple(r)[1:] for r in guests.customer_profiles(db).collect()}
    # Dishes 1 and 2 tie at three units over Sri's orders: the lower id wins. Dish 99 is not on the menu.
    assert got == {"sri": (3, D("690.00"), D("230.00"), ts("2026-01-05 10:00:00"), ts("2026-02-10 09:00:00"), 1),
                   "séra": (1, D("57.50"), D("57.50"), ts("2026-01-06 10:00:00"), ts("2026-01-06 10:00:00"), None)}


def test_returning_customers_per_month(db):
    got = [tuple(r) for r in guests.customer_retention(db).orderBy("month").collect()]
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert got == [(january, january, 2, 2, D("100.00"), D("402.50")), (january, february, 2, 1, D("50.00"), D("345.00"))]


def test_pairs_count_each_order_once(db):
    got = {(r["dish_a"], r["dish_b"]): tuple(r)[2:] for r in guests.dish_pairs(db).collect()}
    assert got == {(1, 2): (1, 2, 2, 0.75), (1, 3): (1, 2, 1, 1.5)}


def test_tables_in_use_past_midnight(db):
    got = [tuple(r) for r in guests.table_usage(db).orderBy("date").collect()]
    # On the 5th tables 1 and 2 were both taken from 10:00 on; table 1 was taken again until half past midnight.
    assert got == [(dt.date(2026, 1, 5), 2, D("120.00"), 2, ts("2026-01-05 10:00:00")),
                   (dt.date(2026, 1, 6), 1, D("30.00"), 1, ts("2026-01-06 00:00:00"))]


def test_a_ready_before_the_start_is_ignored(db):
    (row,) = changelog.kitchen_times(db).collect()
    assert tuple(row) == (dt.date(2026, 1, 5), 2, D("2.51"), 1, D("3.17"), D("3.17"))


def test_forecast_beats_the_recent_average(spark):
    db = load_tables(spark, sf_dir("0.1"))
    orders = db.pos_orders.filter(F.lower(F.trim("status")) != "cancelled").select(F.col("id").alias("order_id"), F.to_date("created_at").alias("date"))
    units = {(r["date"], r["menu_item_id"]): r["units"] for r in db.pos_order_lines.dropDuplicates(["id"]).join(orders, "order_id")
             .groupBy("date", "menu_item_id").agg(F.sum("quantity").alias("units")).collect()}
    error = average = 0.0
    for today in (dt.date(2026, 5, 31), dt.date(2026, 6, 14)):
        rows = forecast.demand_forecast(db, today).collect()
        assert len(rows) == 7 * db.menu_dishes.count() and min(r["expected_units"] for r in rows) >= 0
        for r in rows:
            sold = units.get((r["date"], r["dish_id"]), 0)
            mean = sum(units.get((today - dt.timedelta(days=k), r["dish_id"]), 0) for k in range(28)) / 28
            error, average = error + (sold - r["expected_units"]) ** 2, average + (sold - mean) ** 2
    assert error <= 0.95 * average
