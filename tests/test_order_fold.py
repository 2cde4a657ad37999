"""The time-ordered fold of order actions equals a one-by-one replay (all requests made up)."""

from __future__ import annotations

import tempfile

import pytest

from dapur.plans import replay
from dapur.sources.tables import load_tables

from fixture import TABLES, action, write_tables

# Interleaved actions on orders 3 (pending), 4 (preparing) and 5 (pending), with kitchen steps
# arriving before, between and after outright status changes.
ACTIONS = [
    action(1, "2026-01-06 12:00:00", "mark_ready", order_id=3),
    action(2, "2026-01-06 12:01:00", "item_status", item_id=4, status="pending"),
    action(3, "2026-01-06 12:02:00", "start_cooking", order_id=3),
    action(4, "2026-01-06 12:03:00", "update", order_id=4, status="Pending"),
    action(5, "2026-01-06 12:04:00", "mark_ready", order_id=4),
    action(6, "2026-01-06 12:05:00", "start_cooking", order_id=4),
    action(7, "2026-01-06 12:06:00", "mark_ready", order_id=4),
    action(8, "2026-01-06 12:07:00", "start_cooking", order_id=5),
    action(9, "2026-01-06 12:08:00", "cancel", order_id=5),
    action(10, "2026-01-06 12:09:00", "start_cooking", order_id=5),
    action(11, "2026-01-06 12:10:00", "item_status", item_id=5, status="pending"),
    action(12, "2026-01-06 12:11:00", "start_cooking", order_id=4),
    action(13, "2026-01-06 12:12:00", "item_status", item_id=6, status="ready"),
    action(14, "2026-01-06 12:13:00", "update", order_id=3, status="completed"),
    action(15, "2026-01-06 12:14:00", "start_cooking", order_id=3),
]


def brute_force(orders: dict[int, str], lines: dict[int, tuple]) -> tuple[dict, dict]:
    """Apply ACTIONS one by one in time order to plain dictionaries.

    ``lines`` maps a line id to (order id, status, prepared_at).
    """
    orders, lines = dict(orders), dict(lines)
    for rid, at, kind, order_id, item_id, status, *_ in sorted(ACTIONS, key=lambda a: (a[1], a[0])):
        if kind == "update" and status is not None:
            orders[order_id] = status.strip().lower()
        elif kind == "cancel":
            orders[order_id] = "cancelled"
        elif kind in ("start_cooking", "mark_ready"):
            before, after = ("pending", "preparing") if kind == "start_cooking" else ("preparing", "ready")
            if orders[order_id] == before:
                orders[order_id] = after
            for lid, (oid, st, prepared) in lines.items():
                if oid == order_id and st == before:
                    lines[lid] = (oid, after, at if after == "ready" else prepared)
        elif kind == "item_status":
            oid, _, prepared = lines[item_id]
            new = status.strip().lower()
            lines[item_id] = (oid, new, at if new == "ready" else prepared)
    return orders, lines


@pytest.fixture(scope="module")
def snapshot(spark):
    folder = write_tables(spark, tempfile.mkdtemp(prefix="dapur-fold-"), {"order_actions": ACTIONS})
    return replay.apply_request_log(load_tables(spark, folder))[1]


def test_fold_equals_one_by_one_replay(snapshot):
    start_orders = {r[0]: r[7].strip().lower() for r in TABLES["pos_orders"]}
    start_lines = {r[0]: (r[1], r[7], r[9]) for r in TABLES["pos_order_lines"]}
    want_orders, want_lines = brute_force(start_orders, start_lines)
    got_orders = {r["id"]: r["status"].strip().lower() for r in snapshot.pos_orders.collect()}
    got_lines = {r["id"]: (r["order_id"], r["status"], r["prepared_at"]) for r in snapshot.pos_order_lines.collect()}
    assert got_orders == want_orders
    assert got_lines == want_lines
    # Order 4 was set back to pending, then started and readied in order; order 5 stays cancelled.
    assert (got_orders[3], got_orders[4], got_orders[5]) == ("completed", "ready", "cancelled")
    # Line 5 was readied by the 12:04 step; the 12:06 step found it ready already.
    assert str(got_lines[5][2]) == "2026-01-06 12:04:00" and got_lines[5][1] == "preparing"
