"""Batch changes on hand-built request logs (all requests are made up for the tests)."""

from __future__ import annotations

import json
import tempfile
from decimal import Decimal as D

import pytest

from dapur.operators import catalog, lifecycle, ordering
from dapur.plans import replay
from dapur.sources import requests
from dapur.sources.tables import load_tables

from fixture import action, catalog_request, write_tables

CREATE_OK = json.dumps({"order_type": " Dine In", "table_id": 2, "customer_name": "Rina",
                        "items": [{"menu_item_id": 1, "quantity": 1, "price": 85000},
                                  {"menu_item_id": 3, "price": 5000},
                                  {"menu_item_id": 1, "quantity": 2, "price": 90000, "notes": "later"}]})
CREATE_CENTS = json.dumps({"order_type": "takeaway", "discount": 1000,
                           "items": [{"menu_item_id": 2, "quantity": 1, "price": "10.04"}]})
ACTIONS = [
    action(1, "2026-01-06 12:00:00", "create", body=CREATE_OK),
    action(2, "2026-01-06 12:01:00", "create", body='{"order_type": "takeaway", "items": [{"menu_item_id": 1'),
    action(3, "2026-01-06 12:02:00", "create", body='{"items": [{"menu_item_id": 1}]}'),
    action(4, "2026-01-06 12:03:00", "create", body='{"order_type": "takeaway", "items": []}'),
    action(5, "2026-01-06 12:04:00", "create", body='{"order_type": "picnic", "items": [{"menu_item_id": 1}]}'),
    action(6, "2026-01-06 12:05:00", "create", body='{"order_type": "takeaway", "items": [{"menu_item_id": 99}]}'),
    action(7, "2026-01-06 12:06:00", "create", body='{"order_type": "dine_in", "table_id": 77, "items": [{"menu_item_id": 1}]}'),
    action(8, "2026-01-07 09:00:00", "create", body=CREATE_CENTS),
    action(9, "2026-01-06 12:10:00", "pay", order_id=3, amount="17250.01", method=" CASH "),
    action(10, "2026-01-06 12:11:00", "pay", order_id=3, amount="17250.02", method="card"),
    action(11, "2026-01-06 12:12:00", "pay", order_id=3, amount="17250.00", method="bitcoin"),
    action(12, "2026-01-06 12:13:00", "pay", order_id=99, amount="1.00", method="cash"),
    action(13, "2026-01-06 12:14:00", "pay", order_id=3, amount=None, method="cash"),
    action(14, "2026-01-06 12:20:00", "start_cooking", order_id=3),
    action(15, "2026-01-06 12:21:00", "start_cooking", order_id=3),
    action(16, "2026-01-06 12:22:00", "start_cooking", order_id=4),
    action(17, "2026-01-06 12:23:00", "start_cooking", order_id=404),
    action(18, "2026-01-06 12:30:00", "mark_ready", order_id=4),
    action(19, "2026-01-06 12:31:00", "item_status", item_id=4, status=" Ready "),
    action(20, "2026-01-06 12:32:00", "item_status", item_id=4, status="preparing"),
    action(21, "2026-01-06 12:33:00", "item_status", item_id=6, status="served"),
    action(22, "2026-01-06 12:34:00", "item_status", item_id=999, status="ready"),
    action(23, "2026-01-06 12:40:00", "update", order_id=5, name="New", notes=None),
    action(24, "2026-01-06 12:41:00", "update", order_id=5, status="Completed", phone="0812"),
    action(25, "2026-01-06 12:42:00", "update", order_id=5, name=None, notes="done"),
    action(26, "2026-01-06 12:43:00", "update", order_id=404, status="completed"),
    action(27, "2026-01-06 12:50:00", "cancel", order_id=1),
    action(28, "2026-01-06 12:51:00", "cancel", order_id=1),
    action(29, "2026-01-06 12:52:00", "cancel", order_id=505),
]
CSV = 'name,category,price,description\nTempeh,food,12000,"Crispy, hot"\n,Food,1,x\nSoup,Sides,12.000,x\n' \
      'Rice,Nope,1000,x\nBad line,Food\n\n"Say ""hi""",SIDES ,7.5,\n'
CATALOG = [
    catalog_request(1, "2026-01-06 13:00:00", "menu_items", "add",
                    json.dumps({"name": " Squid ", "category": "food ", "price": "45000"})),
    catalog_request(2, "2026-01-06 13:01:00", "menu_items", "add", json.dumps({"name": "X", "category_id": 9, "price": 1})),
    catalog_request(3, "2026-01-06 13:02:00", "menu_items", "add", json.dumps({"name": "Y", "category_id": 2, "price": -5})),
    catalog_request(4, "2026-01-06 13:03:00", "menu_items", "add", json.dumps({"category_id": 2, "price": 5})),
    catalog_request(5, "2026-01-06 13:04:00", "menu_items", "add", "not json"),
    catalog_request(6, "2026-01-06 13:05:00", "categories", "delete", json.dumps({"id": 3})),
    catalog_request(7, "2026-01-06 13:06:00", "categories", "delete", json.dumps({"id": 3})),
    catalog_request(8, "2026-01-06 13:07:00", "categories", "delete", json.dumps({"id": 1})),
    catalog_request(9, "2026-01-06 13:08:00", "categories", "delete", json.dumps({"id": "x"})),
    catalog_request(10, "2026-01-06 13:09:00", "tables", "delete", json.dumps({"id": 1})),
    catalog_request(11, "2026-01-06 13:10:00", "tables", "delete", json.dumps({"id": 2})),
    catalog_request(12, "2026-01-06 13:11:00", "menu_items", "delete", json.dumps({"id": 3})),
    catalog_request(13, "2026-01-06 13:12:00", "settings", "update", json.dumps({"setting_key": "theme", "setting_value": True})),
    catalog_request(14, "2026-01-06 13:13:00", "settings", "update", json.dumps({"setting_key": "tax_rate", "setting_value": 11})),
    catalog_request(15, "2026-01-06 13:14:00", "settings", "update", json.dumps({"setting_key": "tax_rate", "setting_value": "10"})),
    catalog_request(16, "2026-01-06 13:15:00", "settings", "update", json.dumps({"setting_key": "nope", "setting_value": "1"})),
    catalog_request(17, "2026-01-06 13:16:00", "menu_items", "import", json.dumps({"csv": CSV})),
    catalog_request(18, "2026-01-06 13:17:00", "tables", "add", json.dumps({"table_number": "T09", "capacity": 4})),
    catalog_request(19, "2026-01-06 13:18:00", "tables", "add", json.dumps({"table_number": "t01", "capacity": 4})),
    catalog_request(20, "2026-01-06 13:19:00", "users", "add", json.dumps({"username": "ANA", "email": "x@y.id"})),
    catalog_request(21, "2026-01-06 13:20:00", "categories", "patch", json.dumps({"id": 3, "name": "Drinks"})),
    catalog_request(22, "2026-01-06 13:21:00", "tables", "patch", json.dumps({"id": 2, "calories": 5})),
    catalog_request(23, "2026-01-06 13:22:00", "menu_items", "patch", json.dumps({"id": 77, "name": "Ghost"})),
]


@pytest.fixture(scope="module")
def db(spark):
    folder = write_tables(spark, tempfile.mkdtemp(prefix="dapur-requests-"),
                          {"order_actions": ACTIONS, "catalog_requests": CATALOG})
    return load_tables(spark, folder)


def by_request(df):
    return {r["request_id"]: r.asDict(recursive=True) for r in df.collect()}


def test_parse_order_requests_reasons(db):
    got = by_request(requests.parse_order_requests(db))
    assert {k: v["reject_reason"] for k, v in got.items()} == {
        1: None, 2: "malformed_json", 3: "missing_order_type", 4: "missing_items", 5: None, 6: None, 7: None, 8: None}
    assert got[1]["order_type"] == "dine_in" and len(got[1]["items"]) == 3
    assert got[2]["items"] is None


def test_merge_and_price(db):
    ok = ordering.accepted_creates(db)
    merged = {(r["request_id"], r["menu_item_id"]): r for r in ordering.merge_cart_lines(ok).collect()}
    assert (merged[(1, 1)]["quantity"], merged[(1, 1)]["price"], merged[(1, 1)]["first_position"]) == (3, D("85000.00"), 1)
    assert merged[(1, 3)]["quantity"] == 1
    priced = by_request(ordering.price_orders(ok, ordering.merge_cart_lines(ok)))
    assert (priced[8]["subtotal"], priced[8]["tax"], priced[8]["service_charge"], priced[8]["total"]) == (
        D("10.04"), D("1.00"), D("0.50"), D("11.55"))
    assert priced[8]["discount"] == D("1000.00")


def test_place_orders(db):
    change = ordering.place_orders(db)
    got = by_request(change.result)
    assert {k: v["reject_reason"] for k, v in got.items()} == {
        1: None, 2: "malformed_json", 3: "missing_order_type", 4: "missing_items", 5: "bad_order_type",
        6: "unknown_dish", 7: "unknown_table", 8: None}
    assert got[1]["line_count"] == 2 and got[1]["subtotal"] == D("260000.00")
    # The fixture's 2026-01-06 orders end at suffix 0007, so numbering continues from there.
    numbers = {r["request_id"]: r["order_number"] for r in ordering.assign_order_numbers(db).collect()}
    assert numbers[1] == "ORD-20260106-0008" and numbers[8] == "ORD-20260107-0001"
    assert got[1]["order_number"] == numbers[1]
    new_orders = change.tables["pos_orders"].collect()
    assert {r["status"] for r in new_orders} == {"pending"} and len(new_orders) == 2
    assert {r["created_by"] for r in new_orders} == {1}
    assert change.tables["pos_order_lines"].count() == 3
    assert [(r["id"], r["status"]) for r in change.tables["dining_tables"].collect()] == [(2, "occupied")]


def test_refused_orders_take_no_number(spark, tmp_path):
    log = [action(1, "2026-01-06 12:00:00", "create", body=CREATE_OK), action(2, "2026-01-06 12:01:00", "create", body=ACTIONS[5][-1]),
           action(3, "2026-01-06 12:02:00", "create", body=CREATE_OK)]
    one_refused = load_tables(spark, write_tables(spark, str(tmp_path), {"order_actions": log}))
    got = {r["request_id"]: r["order_number"] for r in ordering.place_orders(one_refused).result.collect()}
    assert got == {1: "ORD-20260106-0008", 2: None, 3: "ORD-20260106-0009"}


def test_settle_payments(db):
    change = lifecycle.settle_payments(db)
    got = by_request(change.result)
    assert {k: v["reject_reason"] for k, v in got.items()} == {
        9: None, 10: "amount_mismatch", 11: "bad_method", 12: "unknown_order", 13: "missing_fields"}
    # One payment already exists on 2026-01-06.
    assert got[9]["payment_number"] == "PAY-20260106-0002"
    (paid,) = change.tables["pos_payments"].collect()
    assert (paid["payment_method"], paid["payment_status"]) == ("cash", "completed")
    orders = {r["id"]: r["status"] for r in change.tables["pos_orders"].collect()}
    assert orders[3] == "completed"
    assert [r["id"] for r in change.tables["dining_tables"].collect()] == [1]


def test_kitchen_steps_apply_in_order(db):
    got = by_request(lifecycle.start_cooking(db).result)
    assert (got[14]["order_changed"], got[14]["lines_changed"]) == (True, 1)
    assert (got[15]["order_changed"], got[15]["lines_changed"]) == (False, 0)
    assert (got[16]["order_changed"], got[16]["lines_changed"]) == (False, 0)
    assert got[17]["reject_reason"] == "unknown_order"
    ready = lifecycle.mark_ready(db)
    r = by_request(ready.result)
    assert (r[18]["order_changed"], r[18]["lines_changed"]) == (True, 1)
    line5 = [x for x in ready.tables["pos_order_lines"].collect() if x["id"] == 5][0]
    assert line5["status"] == "ready" and str(line5["prepared_at"]) == "2026-01-06 12:30:00"


def test_set_item_status(db):
    change = lifecycle.set_item_status(db)
    got = by_request(change.result)
    assert {k: v["reject_reason"] for k, v in got.items()} == {19: None, 20: None, 21: "bad_status", 22: "unknown_line"}
    line4 = [x for x in change.tables["pos_order_lines"].collect() if x["id"] == 4][0]
    assert line4["status"] == "preparing" and str(line4["prepared_at"]) == "2026-01-06 12:31:00"


def test_update_and_cancel(db):
    up = lifecycle.update_orders(db)
    (r,) = up.result.collect()
    assert (r["order_id"], r["status"], r["customer_name"], r["customer_phone"], r["notes"]) == (
        5, "completed", "New", "0812", "done")
    assert str(r["completed_at"]) == "2026-01-06 12:41:00" and r["freed_table"] == 1
    assert [q["request_id"] for q in up.tables["quarantine"].collect()] == [26]
    cancel = by_request(lifecycle.cancel_orders(db).result)
    assert cancel[27]["freed_table"] == 1 and cancel[29]["reject_reason"] == "unknown_order"


def test_catalog_changes(db):
    adds = by_request(catalog.add_menu_items(db).result)
    assert {k: v["reject_reason"] for k, v in adds.items()} == {
        1: None, 2: "unknown_category", 3: "bad_price", 4: "missing_name", 5: "bad_body"}
    assert (adds[1]["category_id"], adds[1]["price"], adds[1]["is_available"]) == (1, D("45000.00"), True)
    cats = by_request(catalog.delete_categories(db).result)
    assert [(cats[i]["reject_reason"], cats[i]["item_count"]) for i in (6, 7, 8)] == [
        (None, 0), ("unknown_category", 0), ("has_items", 2)]
    assert cats[9]["reject_reason"] == "bad_body"
    tabs = catalog.delete_tables(db)
    t = by_request(tabs.result)
    assert (t[10]["reject_reason"], t[11]["reject_reason"], t[11]["orders_detached"]) == ("has_open_orders", None, 1)
    assert [r["table_id"] for r in tabs.tables["pos_orders"].collect() if r["id"] == 2] == [None]
    dishes = by_request(catalog.delete_menu_items(db).result)
    assert dishes[12]["lines_removed"] == 2


def test_merge_settings(db):
    got = {r["setting_key"]: (r["setting_value"], r["changed"])
           for r in catalog.merge_settings(db, [("currency", "IDR", "string"), ("tax_rate", "5", "number")]).result.collect()}
    assert got["theme"] == ("1", True)
    assert got["tax_rate"] == ("10", False)
    assert got["currency"] == ("IDR", True)
    assert "nope" not in got


def test_dimension_rows_and_patches(db):
    got = by_request(catalog.add_dimension_rows(db).result)
    assert (got[18]["reject_reason"], got[19]["reject_reason"], got[20]["reject_reason"]) == (
        None, "duplicate_table_number", "duplicate_username")
    patched = by_request(catalog.patch_dimension(db).result)
    assert (patched[21]["reject_reason"], patched[22]["reject_reason"], patched[23]["reject_reason"]) == (
        None, "no_fields", "unknown_id")
    assert (patched[21]["id"], patched[21]["fields"], patched[23]["fields"]) == (3, ["name"], None)


def test_request_log_replay_accepts_or_rejects_each_request_once(db):
    outcomes, snapshot = replay.apply_request_log(db)
    rows = outcomes.collect()
    order_ids = sorted(r["request_id"] for r in rows if r["source"] == "order")
    assert order_ids == sorted(a[0] for a in ACTIONS)
    # Request 1 (12:00) orders dish 3 before its deletion at 13:11, so it is placed; the deletion
    # then cascades to its new line for dish 3. Table 2 is deleted at 13:10 and request 1 sat there.
    placed = {r["request_id"]: r["reject_reason"] for r in rows if r["step"] == "place_orders"}
    assert placed[1] is None and placed[8] is None
    assert snapshot.pos_orders.count() == 7 + 2
    new_order = [r for r in snapshot.pos_orders.collect() if r["id"] > 7 and r["order_type"] == "dine_in"][0]
    assert new_order["table_id"] is None
    assert {r["menu_item_id"] for r in snapshot.pos_order_lines.collect() if r["order_id"] == new_order["id"]} == {1}


def test_patches_check_every_value(spark, tmp_path):
    bodies = [("menu_items", {"id": 1, "price": " 9500.5 ", "is_available": 0, "category_id": "2"}), ("menu_items", {"id": 2, "price": "cheap", "name": "x"}),
              ("menu_items", {"id": 2, "category_id": 77}), ("tables", {"id": 1, "status": " Reserved"}), ("tables", {"id": 1, "status": "burnt"}),
              ("tables", {"id": 2, "table_number": " t01 "}), ("tables", {"id": "x"}), ("categories", {"id": 1, "name": None, "icon": "y"})]
    log = [catalog_request(k, "2026-01-06 13:00:00", target, "patch", json.dumps(body)) for k, (target, body) in enumerate(bodies)]
    change = catalog.patch_dimension(load_tables(spark, write_tables(spark, str(tmp_path), {"catalog_requests": log})))
    got = by_request(change.result)
    assert [got[k]["reject_reason"] for k in range(8)] == [
        None, "bad_value", "unknown_category", None, "bad_value", "duplicate_table_number", "bad_body", "no_fields"]
    assert got[0]["fields"] == ["category_id", "price", "is_available"] and got[6]["id"] is None
    dish = change.tables["menu_dishes"].filter("id = 1").first()
    assert (dish["price"], dish["is_available"], dish["category_id"]) == (D("9500.50"), False, 2)
    assert change.tables["dining_tables"].filter("id = 1").first()["status"] == "reserved"
