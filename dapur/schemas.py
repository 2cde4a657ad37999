"""Declared schemas of the point-of-sale tables.

Every table is read with one of these schemas, never with an inferred one.
Money is ``decimal(10,2)`` (rupiah), stock is ``decimal(10,2)``, times are
wall-clock timestamps without a zone, ids are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
TS = T.TimestampNTZType()
ID = T.LongType()
STR = T.StringType()
INT = T.IntegerType()
BOOL = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MENU_CATEGORIES = _struct(
    ("id", ID), ("name", STR), ("description", STR), ("icon", STR),
    ("sort_order", INT), ("is_active", BOOL), ("created_at", TS), ("updated_at", TS),
)

MENU_DISHES = _struct(
    ("id", ID), ("category_id", ID), ("name", STR), ("description", STR),
    ("price", MONEY), ("cost_price", MONEY), ("image_url", STR),
    ("is_available", BOOL), ("is_featured", BOOL), ("preparation_time", INT),
    ("stock_quantity", INT), ("calories", INT), ("spicy_level", STR),
    ("created_at", TS), ("updated_at", TS),
)

DINING_TABLES = _struct(
    ("id", ID), ("table_number", STR), ("capacity", INT), ("location", STR),
    ("status", STR), ("qr_code", STR), ("created_at", TS), ("updated_at", TS),
)

STAFF = _struct(
    ("id", ID), ("username", STR), ("email", STR), ("full_name", STR), ("role", STR),
    ("phone", STR), ("avatar", STR), ("is_active", BOOL), ("last_login", TS),
    ("created_at", TS), ("updated_at", TS),
)

POS_SETTINGS = _struct(
    ("id", ID), ("setting_key", STR), ("setting_value", STR), ("setting_type", STR),
    ("description", STR), ("created_at", TS), ("updated_at", TS),
)

STOCK_LEVELS = _struct(
    ("id", ID), ("item_name", STR), ("category", STR), ("unit", STR),
    ("current_stock", MONEY), ("minimum_stock", MONEY), ("unit_price", MONEY),
    ("supplier", STR), ("last_restock_date", T.DateType()),
    ("created_at", TS), ("updated_at", TS),
)

POS_ORDERS = _struct(
    ("id", ID), ("order_number", STR), ("table_id", ID), ("customer_name", STR),
    ("customer_phone", STR), ("created_by", ID), ("order_type", STR), ("status", STR),
    ("subtotal", MONEY), ("tax", MONEY), ("discount", MONEY), ("service_charge", MONEY),
    ("total", MONEY), ("notes", STR), ("created_at", TS), ("updated_at", TS),
    ("completed_at", TS),
)

POS_ORDER_LINES = _struct(
    ("id", ID), ("order_id", ID), ("menu_item_id", ID), ("quantity", INT),
    ("price", MONEY), ("subtotal", MONEY), ("notes", STR), ("status", STR),
    ("prepared_by", ID), ("prepared_at", TS), ("created_at", TS), ("updated_at", TS),
)

POS_PAYMENTS = _struct(
    ("id", ID), ("payment_number", STR), ("order_id", ID), ("amount", MONEY),
    ("payment_method", STR), ("payment_status", STR), ("transaction_id", STR),
    ("paid_at", TS), ("created_at", TS),
)

ORDER_CHANGES = _struct(
    ("order_id", ID), ("version", ID), ("changed_at", TS), ("created_at", TS),
    ("status", STR), ("total", MONEY), ("received_at", TS),
)

ORDER_ACTIONS = _struct(
    ("request_id", ID), ("at", TS), ("action", STR), ("order_id", ID), ("item_id", ID),
    ("status", STR), ("customer_name", STR), ("customer_phone", STR), ("notes", STR),
    ("amount", MONEY), ("payment_method", STR), ("transaction_id", STR), ("body", STR),
)

CATALOG_REQUESTS = _struct(
    ("request_id", ID), ("at", TS), ("target", STR), ("op", STR), ("body", STR),
)

# The nine stored tables of the application, then the change log and the two request logs.
SNAPSHOT_TABLES = {
    "menu_categories": MENU_CATEGORIES,
    "menu_dishes": MENU_DISHES,
    "dining_tables": DINING_TABLES,
    "staff": STAFF,
    "pos_settings": POS_SETTINGS,
    "stock_levels": STOCK_LEVELS,
    "pos_orders": POS_ORDERS,
    "pos_order_lines": POS_ORDER_LINES,
    "pos_payments": POS_PAYMENTS,
}
LOG_TABLES = {
    "order_changes": ORDER_CHANGES,
    "order_actions": ORDER_ACTIONS,
    "catalog_requests": CATALOG_REQUESTS,
}
ALL_TABLES = {**SNAPSHOT_TABLES, **LOG_TABLES}

# Lower-case value domains of the enum columns, default value first.
ORDER_STATUSES = ("pending", "confirmed", "preparing", "ready", "served", "completed", "cancelled")
ORDER_TYPES = ("dine_in", "takeaway", "delivery")
LINE_STATUSES = ("pending", "preparing", "ready", "served")
TABLE_STATUSES = ("available", "occupied", "reserved", "maintenance")
PAYMENT_METHODS = ("cash", "card", "qr_code", "transfer")
PAYMENT_STATUSES = ("pending", "completed", "failed", "refunded")
STAFF_ROLES = ("cashier", "admin", "kitchen", "waiter")
SPICY_LEVELS = ("none", "mild", "medium", "hot", "very_hot")

# The three meanings of an "open" order used by different screens.
OPEN_FOR_KITCHEN = ("pending", "preparing")
OPEN_ON_TABLE = ("pending", "preparing", "ready")
CLOSED = ("completed", "cancelled")

# Nested line type of a new-order request body.
REQUEST_ITEM = T.StructType([
    T.StructField("menu_item_id", ID),
    T.StructField("quantity", INT),
    T.StructField("price", MONEY),
    T.StructField("notes", STR),
])

# Fields a patch may change, per target table.
PATCHABLE = {
    "categories": {"name": "string", "description": "string"},
    "menu_items": {"name": "string", "category_id": "bigint", "price": "decimal(10,2)", "description": "string",
                   "image_url": "string", "is_available": "boolean"},
    "tables": {"table_number": "string", "capacity": "int", "location": "string", "status": "string",
               "qr_code": "string"},
}
TARGET_TABLE = {"categories": "menu_categories", "menu_items": "menu_dishes", "tables": "dining_tables",
                "users": "staff", "settings": "pos_settings"}
