"""Catalog requests applied in parallel equal a one-by-one replay (all requests made up)."""

from __future__ import annotations

import json
import random

import pytest

from dapur.operators import catalog
from dapur.operators.catalog_log import apply_catalog_requests
from dapur.sources.tables import load_tables

from fixture import TABLES, catalog_request, write_tables

UPLOAD = "name,category,price,description\nSoup,{},5000,Hot\nRice,{},oops,\nCake,{},7000,Sweet"


def random_log(seed: int, n: int = 160) -> list[tuple]:
    """Requests that often depend on one another: few names, few numbers, and ids that the log itself adds."""
    rng = random.Random(seed)
    name = lambda: rng.choice(["Food", " sides", "Snacks", "EMPTY", "Sweets"])
    log = []
    for rid in rng.sample(range(1, 10 * n), n):
        at = f"2026-01-06 {rng.randrange(12, 18):02d}:{rng.randrange(0, 60, 5):02d}:00"
        target, op = rng.choice([("categories", "add"), ("categories", "patch"), ("categories", "delete"), ("menu_items", "add"), ("menu_items", "patch"),
                                 ("menu_items", "delete"), ("menu_items", "import"), ("tables", "add"), ("tables", "patch"), ("tables", "delete"), ("users", "add")])
        some_id = rng.randrange(1, 12)
        body = {
            ("categories", "add"): {"name": name()}, ("categories", "patch"): {"id": some_id, "name": name()}, ("categories", "delete"): {"id": some_id},
            ("menu_items", "add"): {"name": "Dish", "price": 9000, **rng.choice([{"category": name()}, {"category_id": some_id}])},
            ("menu_items", "patch"): {"id": some_id, **rng.choice([{"category_id": rng.randrange(1, 9)}, {"price": 1000 * some_id}, {"calories": 1}])},
            ("menu_items", "delete"): {"id": some_id}, ("menu_items", "import"): {"csv": UPLOAD.format(name(), name(), name())},
            ("tables", "add"): {"table_number": f"T0{some_id}", "capacity": 4}, ("tables", "delete"): {"id": some_id},
            ("tables", "patch"): {"id": rng.randrange(1, 6), "table_number": f" t0{rng.randrange(1, 7)}"},
            ("users", "add"): {"username": f"u{some_id}", "email": f"e{rng.randrange(9)}"},
        }[target, op]
        log.append(catalog_request(rid, at, target, op, json.dumps(body) if rng.random() < 0.97 else "{broken"))
    return log


def one_by_one(log: list[tuple]) -> dict:
    """Apply every request in time order to plain dictionaries. Every row asked for takes an id, accepted or not."""
    fold = lambda text: text.strip().lower()
    rows = {"categories": {r[0]: r[1] for r in TABLES["menu_categories"]}, "menu_items": {r[0]: (r[1], int(r[4])) for r in TABLES["menu_dishes"]},
            "tables": {r[0]: r[1] for r in TABLES["dining_tables"]}, "users": {r[0]: (r[1], r[2]) for r in TABLES["staff"]}}
    top = {target: max(own) for target, own in rows.items()}
    reasons = {}

    def new_id(target):
        top[target] += 1
        return top[target]

    def named(name):
        return min((k for k, own in rows["categories"].items() if fold(own) == fold(name)), default=None)

    for rid, _, target, op, text in sorted(log, key=lambda r: (r[1], r[0])):
        own, reason = rows[target], None
        if text == "{broken":
            reasons[rid] = "bad_body"
            if op == "add":
                new_id(target)
            elif op == "import":
                new_id(target)
            continue
        body = json.loads(text)
        key = new_id(target) if op == "add" else body.get("id")
        if op in ("patch", "delete") and key not in own:
            reason = "unknown_id" if op == "patch" else {"categories": "unknown_category", "menu_items": "unknown_dish", "tables": "unknown_table"}[target]
        elif op == "import":
            found = [(new_id(target), named(line.split(",")[1]), line.split(",")[2]) for line in body["csv"].split("\n")[1:]]
            good = {k: (category, int(price)) for k, category, price in found if category and price != "oops"}
            own.update(good)
            reason = None if good else "no_valid_line"
        elif target == "categories":
            if op != "delete":
                own[key] = body["name"].strip()
            elif any(category == key for category, _ in rows["menu_items"].values()):
                reason = "has_items"
            else:
                del own[key]
        elif target == "menu_items":
            if op == "delete":
                del own[key]
            elif op == "patch" and "calories" in body:
                reason = "no_fields"
            else:
                category = body["category_id"] if "category_id" in body else named(body["category"]) if "category" in body else own[key][0]
                if category not in rows["categories"] and (op == "add" or "category_id" in body):
                    reason = "unknown_category"
                else:
                    own[key] = (category, body.get("price") or own[key][1])
        elif target == "tables":
            if op == "delete":
                reason = "has_open_orders" if key == 1 else own.pop(key) and None
            elif any(fold(number) == fold(body["table_number"]) for k, number in own.items() if k != key):
                reason = "duplicate_table_number"
            else:
                own[key] = body["table_number"].strip()
        elif any(username == body["username"] for username, _ in own.values()):
            reason = "duplicate_username"
        elif any(email == body["email"] for _, email in own.values()):
            reason = "duplicate_email"
        else:
            own[key] = (body["username"], body["email"])
        reasons[rid] = reason
    return {"reasons": reasons, **rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_catalog_equals_one_by_one_replay(spark, tmp_path, seed):
    log = random_log(seed)
    want = one_by_one(log)
    assert len({*want["reasons"].values()}) > 10
    day = apply_catalog_requests(load_tables(spark, write_tables(spark, str(tmp_path), {"catalog_requests": log})))
    assert {r["request_id"]: r["reject_reason"] for r in day.requests.collect()} == want["reasons"]
    assert {r["id"]: r["name"] for r in day.db.menu_categories.collect()} == want["categories"]
    assert {r["id"]: (r["category_id"], int(r["price"])) for r in day.db.menu_dishes.collect()} == want["menu_items"]
    assert {r["id"]: r["table_number"] for r in day.db.dining_tables.collect()} == want["tables"]
    assert {r["id"]: (r["username"], r["email"]) for r in day.db.staff.collect()} == want["users"]


def test_a_patch_can_take_the_number_that_an_earlier_one_gave_up(spark, tmp_path):
    numbers = [(1, "T09"), (2, "T01"), (3, "t01 "), (1, "T02"), (3, "T01"), (2, "T02")]
    log = [catalog_request(k, "2026-01-06 13:00:00", "tables", "patch", json.dumps({"id": table, "table_number": number}))
           for k, (table, number) in enumerate(numbers)]
    change = catalog.patch_dimension(load_tables(spark, write_tables(spark, str(tmp_path), {"catalog_requests": log})))
    got = {r["request_id"]: r["reject_reason"] for r in change.result.collect()}
    taken = "duplicate_table_number"
    assert got == {0: None, 1: None, 2: taken, 3: None, 4: taken, 5: taken}
    assert {r["id"]: r["table_number"] for r in change.tables["dining_tables"].collect()} == {1: "T02", 2: "T01", 3: "T03"}


def test_a_catalog_without_requests_stays_as_it_is(spark, tmp_path):
    db = load_tables(spark, write_tables(spark, str(tmp_path)))
    day = apply_catalog_requests(db)
    assert day.requests.count() == 0
    for name in ("menu_categories", "menu_dishes", "dining_tables", "staff"):
        assert sorted(day.db[name].collect(), key=repr) == sorted(db[name].collect(), key=repr)
