"""A small restaurant, built by hand, that exercises the semantic traps.

Every row here is made up for the tests. Period 2026-01-01 to 2026-01-06,
``as_of`` 2026-01-06 12:00:00.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import SparkSession

from dapur import schemas

START, END, AS_OF = "2026-01-01", "2026-01-06", "2026-01-06 12:00:00"
T0 = dt.datetime(2025, 12, 1, 8, 0, 0)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def _order(i, table, status, created, sub, total=None, order_type="dine_in", name=None, phone=None, notes=None):
    sub = D(sub)
    tax = (sub * D("0.10")).quantize(D("0.01"))
    svc = (sub * D("0.05")).quantize(D("0.01"))
    total = tax + svc + sub if total is None else D(total)
    c = ts(created)
    return (i, f"ORD-{c:%Y%m%d}-{i:04d}", table, name, phone, 1, order_type, status, sub, tax, D("0.00"), svc,
            total, notes, c, c, None)


def _line(i, order, item, qty, price, status, created):
    price = D(price)
    return (i, order, item, qty, price, price * qty, None, status, None, None, ts(created), ts(created))


TABLES = {
    "menu_categories": [
        (1, "Food", None, None, 1, True, T0, T0),
        (2, "Sides", None, None, 2, True, T0, T0),
        (3, "Empty", None, None, 3, True, T0, T0),
    ],
    "menu_dishes": [
        (1, 1, "Clams", "Steamed clams", D("85000"), None, "clams.jpg", True, False, 20, None, None, "hot", T0, T0),
        (2, 1, "Tofu", None, D("15000"), None, None, True, False, 10, None, None, "none", T0, T0),
        (3, 2, "Tea", "Iced 100% jasmine_tea", D("5000"), None, None, None, False, 5, None, None, None, T0, T0),
        (4, 2, "Tofu", "Fried", D("10000"), None, None, False, False, 10, None, None, "Mild", T0, T0),
    ],
    "dining_tables": [
        (1, "T01", 4, "indoor", "occupied", None, T0, T0),
        (2, "T02", 2, "indoor", "available", None, T0, T0),
        (3, "T03", 6, "outdoor", "reserved", None, T0, T0),
    ],
    "staff": [
        (1, "ana", "ana@resto.example", "Ana Kasir", "cashier", "0812-3456-7890", None, True, None, T0, T0),
        (2, "budi", "budi@@bad", "Budi Dapur", "kitchen", "12345", None, True, None, T0, T0),
    ],
    "pos_settings": [
        (1, "tax_rate", "10", "number", None, T0, T0),
        (2, "bank_name", "Bank", "string", None, T0, T0),
        (3, "receipt_header", "Hi", "string", None, T0, T0),
        (4, "theme", None, "string", None, T0, T0),
    ],
    "stock_levels": [
        (1, "Rice", "dry", "kg", D("5.00"), D("10.00"), D("12000.00"), None, None, T0, T0),
        (2, "rice ", "dry", "kg", D("10.00"), D("10.00"), None, None, None, T0, T0),
        (3, "Tea", "drink", "pack", D("20.00"), D("3.00"), D("4000.00"), None, None, T0, T0),
    ],
    "pos_orders": [
        _order(1, 1, "completed", "2026-01-06 10:00:00", "200000", name="Budi", phone="0812 3456 7890"),
        _order(2, 2, "Cancelled", "2026-01-06 10:30:00", "425000", name="  Sri  ", notes="no <chili> & \\'ice\\'"),
        _order(3, 1, "pending", "2026-01-06 11:29:00", "15000", name="sri"),
        _order(4, None, "preparing", "2026-01-06 11:29:01", "15000", order_type="takeaway"),
        _order(5, 1, "pending", "2026-01-05 23:59:59", "5000"),
        _order(6, None, "completed", "2025-12-30 00:00:00", "30000", order_type="Delivery"),
        _order(7, None, "served", "2026-01-06 11:00:00", "0", order_type="takeaway"),
    ],
    "pos_order_lines": [
        _line(1, 1, 1, 2, "85000", "served", "2026-01-06 10:00:00"),
        _line(2, 1, 2, 2, "15000", "served", "2026-01-06 10:00:00"),
        _line(3, 2, 1, 5, "85000", "pending", "2026-01-06 10:30:00"),
        _line(4, 3, 2, 1, "15000", "pending", "2026-01-06 11:29:00"),
        _line(5, 4, 3, 3, "5000", "preparing", "2026-01-06 11:29:01"),
        _line(6, 5, 3, 1, "5000", "pending", "2026-01-05 23:59:59"),
        _line(7, 6, 2, 2, "15000", "served", "2025-12-30 00:00:00"),
        _line(7, 6, 2, 2, "15000", "served", "2025-12-30 00:00:00"),
    ],
    "pos_payments": [
        (1, "PAY-20260106-0001", 1, D("230000.00"), "cash", "completed", None, ts("2026-01-06 10:45:00"),
         ts("2026-01-06 10:45:00")),
        (2, "PAY-20251230-0001", 6, D("34500.00"), "Card", "completed", "tx-1", ts("2025-12-30 00:30:00"),
         ts("2025-12-30 00:30:00")),
    ],
    "order_changes": [
        (1, 1, ts("2026-01-06 10:00:00"), ts("2026-01-06 10:00:00"), "pending", D("230000.00"), ts("2026-01-06 10:00:01")),
        (1, 2, ts("2026-01-06 10:45:00"), ts("2026-01-06 10:00:00"), "completed", D("230000.00"), ts("2026-01-06 10:45:01")),
        (2, 1, ts("2026-01-06 10:30:00"), ts("2026-01-06 10:30:00"), "pending", D("488750.00"), ts("2026-01-06 10:30:01")),
        (2, 2, ts("2026-01-06 10:50:00"), ts("2026-01-06 10:30:00"), "cancelled", D("488750.00"), ts("2026-01-07 20:00:00")),
        (3, 1, ts("2026-01-06 11:29:00"), ts("2026-01-06 11:29:00"), "pending", D("17250.00"), ts("2026-01-06 11:29:01")),
        (3, 1, ts("2026-01-06 11:29:00"), ts("2026-01-06 11:29:00"), "pending", D("17250.00"), ts("2026-01-06 11:29:01")),
        (4, 2, ts("2026-01-06 11:40:00"), ts("2026-01-06 11:29:01"), "preparing", D("17250.00"), ts("2026-01-06 11:40:01")),
        (4, 1, ts("2026-01-06 11:29:01"), ts("2026-01-06 11:29:01"), "pending", D("17250.00"), ts("2026-01-06 11:50:00")),
        (6, 1, ts("2025-12-30 00:00:00"), ts("2025-12-30 00:00:00"), "pending", D("34500.00"), ts("2025-12-30 00:00:01")),
        (6, 2, ts("2025-12-30 00:20:00"), ts("2025-12-30 00:00:00"), "completed", D("34500.00"), ts("2025-12-30 00:20:01")),
    ],
    "order_actions": [],
    "catalog_requests": [],
}


def write_tables(spark: SparkSession, folder: str, overrides: dict | None = None) -> str:
    """Write the fixture (with some tables replaced by ``overrides``) as Parquet under ``folder``."""
    tables = dict(TABLES)
    tables.update(overrides or {})
    for name, schema in schemas.ALL_TABLES.items():
        spark.createDataFrame(tables[name], schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def action(rid, at, kind, order_id=None, item_id=None, status=None, name=None, phone=None, notes=None,
           amount=None, method=None, tx=None, body=None):
    return (rid, ts(at), kind, order_id, item_id, status, name, phone, notes,
            None if amount is None else D(amount), method, tx, body)


def catalog_request(rid, at, target, op, body):
    return (rid, ts(at), target, op, body)
