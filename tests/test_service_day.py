"""A service day's requests applied in parallel equal a one-by-one replay (all requests made up)."""

from __future__ import annotations

import json
import random
import tempfile
from decimal import Decimal as D

import pytest

from dapur.plans import service_day
from dapur.sources.tables import load_tables

from fixture import TABLES, action, write_tables

DISHES, TABLE_IDS = {1, 2, 3, 4}, {1, 2, 3}
METHODS = {"cash", "card", "qr_code", "transfer"}


def random_log(seed: int, n: int = 260) -> list[tuple]:
    """Requests on stored orders, on orders that the log creates before or after them, and on unknown ones."""
    rng = random.Random(seed)
    log = []
    for rid in rng.sample(range(1, 10 * n), n):
        at = f"2026-01-06 {rng.randrange(12, 18):02d}:{rng.randrange(0, 60, 7):02d}:00"
        kind = rng.choice(["create", "update", "cancel", "start_cooking", "mark_ready", "start_cooking", "mark_ready", "item_status", "pay"])
        order = rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 404, None])
        if kind == "create":
            items = [{"menu_item_id": rng.choice([1, 2, 3, 4, 4, 99] if rng.random() < 0.2 else [1, 2, 3]), "quantity": rng.choice([0, 1, 3]), "price": 100}
                     for _ in range(rng.randrange(1, 4))]
            body = {"order_type": rng.choice(["Dine In", "takeaway", "takeaway", "picnic"]), "table_id": rng.choice([None, 1, 2, 3, 77]), "items": items}
            log.append(action(rid, at, " Create", body=json.dumps(body)))
        elif kind == "update":
            log.append(action(rid, at, kind, order_id=order, status=rng.choice([None, " Pending", "preparing", "SERVED", "completed", "Cancelled"]),
                              name=rng.choice([None, "Ani", "Budi"]), notes=rng.choice([None, "x"])))
        elif kind == "item_status":
            log.append(action(rid, at, kind, item_id=rng.choice([*range(1, 16), 999, None]), status=rng.choice(["pending", " Preparing", "ready", "served", None])))
        elif kind == "pay":
            log.append(action(rid, at, kind, order_id=order, amount=rng.choice(["230000.00", "17250.01", "115.00", "345.00", None]),
                              method=rng.choice(["cash", " Card", "coins", ""])))
        else:
            log.append(action(rid, at, kind, order_id=order))
    return log


def one_by_one(log: list[tuple]) -> dict:
    """Apply every request in time order to plain dictionaries."""
    orders = {r[0]: {"number": r[1], "table": r[2], "type": r[6].lower(), "status": r[7].strip().lower(), "name": r[3], "notes": r[13],
                     "total": r[12], "completed": r[16]} for r in TABLES["pos_orders"]}
    lines = {r[0]: {"order": r[1], "status": r[7], "prepared": r[9]} for r in TABLES["pos_order_lines"]}
    tables = {r[0]: r[4] for r in TABLES["dining_tables"]}
    reasons, paid = {}, []
    sequence = {"20260106": 7}

    def close(order, at, free=True):
        order["completed"] = at
        if free and order["table"]:
            tables[order["table"]] = "available"

    for rid, at, kind, order_id, item_id, status, name, _, notes, amount, method, _, body in sorted(log, key=lambda a: (a[1], a[0])):
        kind, order, reason = kind.strip().lower(), orders.get(order_id), None
        if kind == "create":
            asked = json.loads(body)
            kind_of = asked["order_type"].lower().replace(" ", "_")
            dishes = {}
            for item in asked["items"]:
                dishes[item["menu_item_id"]] = dishes.get(item["menu_item_id"], 0) + (item["quantity"] or 1)
            if kind_of == "picnic":
                reason = "bad_order_type"
            elif dishes.keys() - DISHES:
                reason = "unknown_dish"
            elif asked["table_id"] and asked["table_id"] not in TABLE_IDS:
                reason = "unknown_table"
            else:
                sequence["20260106"] += 1
                total = (D(100) * sum(dishes.values()) * D("1.15")).quantize(D("0.01"))
                new = max(orders) + 1
                orders[new] = {"number": f"ORD-20260106-{sequence['20260106']:04d}", "table": asked["table_id"], "type": kind_of, "status": "pending",
                               "name": None, "notes": None, "total": total, "completed": None}
                for _ in dishes:
                    lines[max(lines) + 1] = {"order": new, "status": "pending", "prepared": None}
                if asked["table_id"]:
                    tables[asked["table_id"]] = "occupied"
        elif kind == "item_status":
            wanted = (status or "").strip().lower()
            if item_id not in lines:
                reason = "unknown_line"
            elif wanted not in ("pending", "preparing", "ready"):
                reason = "bad_status"
            else:
                lines[item_id]["status"] = wanted
                if wanted == "ready":
                    lines[item_id]["prepared"] = at
        elif kind == "pay" and (order_id is None or amount is None or not method):
            reason = "missing_fields"
        elif order is None:
            reason = "unknown_order"
        elif kind == "update":
            order["status"] = status.strip().lower() if status else order["status"]
            order["name"], order["notes"] = name or order["name"], notes or order["notes"]
            if status and order["status"] in ("completed", "cancelled"):
                close(order, at)
        elif kind == "cancel":
            order["status"] = "cancelled"
            close(order, at)
        elif kind == "pay":
            if method.strip().lower() not in METHODS:
                reason = "bad_method"
            elif abs(amount - order["total"]) > D("0.01"):
                reason = "amount_mismatch"
            else:
                paid.append((order_id, amount))
                order["status"] = "completed"
                close(order, at, order["type"] == "dine_in")
        else:
            before, after = ("pending", "preparing") if kind == "start_cooking" else ("preparing", "ready")
            order["status"] = after if order["status"] == before else order["status"]
            for line in lines.values():
                if line["order"] == order_id and line["status"] == before:
                    line["status"], line["prepared"] = after, at if after == "ready" else line["prepared"]
        reasons[rid] = reason
    return {"orders": orders, "lines": lines, "tables": tables, "reasons": reasons, "paid": paid}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_day_equals_one_by_one_replay(spark, seed):
    log = random_log(seed)
    folder = write_tables(spark, tempfile.mkdtemp(prefix="dapur-day-"), {"order_actions": log})
    want = one_by_one(log)
    assert len(want["orders"]) > 12 and len({*want["reasons"].values()}) > 7
    out = tempfile.mkdtemp(prefix="dapur-day-") + "/out"
    rows = {r["id"]: r for r in service_day.updated_orders(load_tables(spark, folder), out).collect()}
    after = load_tables(spark, out)
    refused = {r["request_id"]: r["reject_reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert refused == {k: v for k, v in want["reasons"].items() if v}
    lines = {r["id"]: {"order": r["order_id"], "status": r["status"], "prepared": r["prepared_at"]} for r in after.pos_order_lines.collect()}
    assert lines == want["lines"]
    assert {r["id"]: r["status"] for r in after.dining_tables.collect()} == want["tables"]
    new_payments = after.pos_payments.filter("id > 2").orderBy("id").collect()
    assert [(r["order_id"], r["amount"]) for r in new_payments] == want["paid"]
    assert [r["id"] for r in new_payments] == list(range(3, 3 + len(want["paid"])))
    assert {k: {"number": r["order_number"], "table": r["table_id"], "status": r["status"], "name": r["customer_name"], "notes": r["notes"],
                "total": r["total"], "completed": r["completed_at"]} for k, r in rows.items()} == {
        k: {name: value for name, value in order.items() if name != "type"} for k, order in want["orders"].items()}
    for k, row in rows.items():
        own = [line["status"] for line in want["lines"].values() if line["order"] == k]
        assert (row["line_count"], row["open_lines"]) == (len(own), sum(x in ("pending", "preparing") for x in own))


def test_a_day_without_requests_changes_nothing(spark):
    folder = write_tables(spark, tempfile.mkdtemp(prefix="dapur-day-"))
    db = load_tables(spark, folder)
    day = service_day.carry_out(db)
    assert day.requests.count() == 0
    for name in ("pos_orders", "pos_order_lines", "pos_payments", "dining_tables"):
        assert sorted(day.db[name].collect(), key=repr) == sorted(db[name].collect(), key=repr)
