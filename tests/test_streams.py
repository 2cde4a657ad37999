"""Streams equal their batch twins, with out-of-order, repeated input and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dapur import schemas
from dapur.operators import changelog
from dapur.sources.tables import load_tables
from dapur.streaming import changes

from fixture import TABLES, write_tables


@pytest.fixture(scope="module")
def parts(spark):
    """The fixture's change log split into two arrival files; the late rows are in the second."""
    folder = tempfile.mkdtemp(prefix="dapur-stream-src-")
    rows = TABLES["order_changes"]
    first, second = rows[:5], rows[5:]
    paths = []
    for i, chunk in enumerate((first, second)):
        path = os.path.join(folder, f"part{i}")
        spark.createDataFrame(chunk, schemas.ORDER_CHANGES).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(src: str, part: str) -> None:
    for name in os.listdir(part):
        if name.endswith(".parquet"):
            os.link(os.path.join(part, name), os.path.join(src, os.path.basename(part) + name))


@pytest.fixture(scope="module")
def twin(spark):
    db = load_tables(spark, write_tables(spark, tempfile.mkdtemp(prefix="dapur-stream-twin-")))
    return db


def test_kitchen_board_survives_restart(spark, parts, twin):
    src, out = tempfile.mkdtemp(prefix="dapur-src-"), tempfile.mkdtemp(prefix="dapur-out-")
    _feed(src, parts[0])
    changes.run_kitchen_board(spark, src, out)
    _feed(src, parts[1])
    state = changes.run_kitchen_board(spark, src, out)
    got = {tuple(r) for r in changes.kitchen_board_table(spark, state).collect()}
    want = {tuple(r) for r in changelog.current_order_status(twin).collect()}
    assert got == want


def test_daily_sales_takes_back_cancelled_revenue(spark, parts, twin):
    src, out = tempfile.mkdtemp(prefix="dapur-src-"), tempfile.mkdtemp(prefix="dapur-out-")
    _feed(src, parts[0])
    first = changes.daily_sales_table(spark, changes.run_daily_sales(spark, src, out)).collect()
    # Only orders 1 (completed), 2 (cancelled) and 3 (pending) have arrived: two of them count.
    assert {r["date"].isoformat(): r["orders"] for r in first}["2026-01-06"] == 2
    _feed(src, parts[1])
    daily = changes.run_daily_sales(spark, src, out, max_files_per_trigger=1)
    got = {(r["date"], r["orders"], r["revenue"]) for r in changes.daily_sales_table(spark, daily).collect()}
    latest = changelog.current_order_status(twin).filter(F.lower("status") != "cancelled")
    want = {tuple(r) for r in latest.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)), F.sum("total").cast("decimal(20,2)")).collect()}
    assert got == want


def test_late_orders_alert_once_per_order(spark, parts):
    src, out = tempfile.mkdtemp(prefix="dapur-src-"), tempfile.mkdtemp(prefix="dapur-out-")
    _feed(src, parts[1])
    _feed(src, parts[0])
    state = changes.run_late_orders(spark, src, out, minutes=30, max_files_per_trigger=1)
    got = {r["order_id"]: r["status_at_late"] for r in changes.late_orders_table(spark, state).collect()}
    # Order 1 was completed only after its 10:31 deadline; order 2 was cancelled 20 minutes in;
    # order 4 was preparing at its deadline; order 3 never moved; order 6 was done in 20 minutes.
    assert got == {1: "pending", 3: "pending", 4: "preparing"}


def _change(order, version, minute, status):
    """A made-up change, ``minute`` minutes after its order was created at 18:00."""
    created = dt.datetime(2026, 1, 5, 18)
    at = created + dt.timedelta(minutes=minute)
    return (order, version, at, created, status, D("1.00"), at)


def _arrive(spark, src, name, rows):
    part = tempfile.mkdtemp(prefix="dapur-part-") + f"/{name}"
    spark.createDataFrame(rows, schemas.ORDER_CHANGES).coalesce(1).write.parquet(part)
    _feed(src, part)


def test_alerts_wait_for_the_deadline(spark):
    src, out = tempfile.mkdtemp(prefix="dapur-src-"), tempfile.mkdtemp(prefix="dapur-out-")
    sent = lambda: [(r["order_id"], r["status_at_late"]) for r in changes.sent_alerts(spark, out).orderBy("order_id").collect()]
    _arrive(spark, src, "a", [_change(1, 1, 0, "pending"), _change(2, 1, 0, "pending"), _change(3, 1, 0, "pending")])
    changes.run_late_orders(spark, src, out)
    assert sent() == []
    _arrive(spark, src, "b", [_change(1, 2, 5, "completed"), _change(2, 2, 20, "preparing")])
    changes.run_late_orders(spark, src, out)
    assert sent() == []
    # An order of another day moves the clock past the deadlines; orders 2 and 3 are still open then.
    _arrive(spark, src, "c", [(4, 1, dt.datetime(2026, 1, 6, 9), dt.datetime(2026, 1, 6, 9), "pending", D("1.00"), dt.datetime(2026, 1, 6, 9))])
    changes.run_late_orders(spark, src, out)
    assert sent() == [(2, "preparing"), (3, "pending")]
    _arrive(spark, src, "d", [_change(2, 3, 60, "ready"), _change(3, 1, 0, "pending")])
    changes.run_late_orders(spark, src, out)
    assert sent() == [(2, "preparing"), (3, "pending")]


def test_merged_state_reads_like_all_batches(spark, parts, twin):
    src, out = tempfile.mkdtemp(prefix="dapur-src-"), tempfile.mkdtemp(prefix="dapur-out-")
    _feed(src, parts[0])
    state = changes.run_kitchen_board(spark, src, out)
    before = set(changes.kitchen_board_table(spark, state).collect())
    changes.merge_state(spark, state)
    assert set(changes.kitchen_board_table(spark, state).collect()) == before
    # A merge that stopped before it was named is never read.
    spark.range(3).write.parquet(f"{state}/merged-unfinished")
    _feed(src, parts[1])
    changes.run_kitchen_board(spark, src, out)
    want = {tuple(r) for r in changelog.current_order_status(twin).collect()}
    assert {tuple(r) for r in changes.kitchen_board_table(spark, state).collect()} == want
    changes.merge_state(spark, state)
    assert changes.state_rows(spark, state).count() == len(want)
    assert {tuple(r) for r in changes.kitchen_board_table(spark, state).collect()} == want
