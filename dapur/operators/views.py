"""Operational views: menu, search, settings, stock, order and payment lists.

Dimension tables (menu, categories, dining tables, staff) are small and
fixed in size, so joins to them are left to the planner, which broadcasts
them behind its size threshold. Pages and top-k cuts happen before any
dimension is joined, so only the page's rows are widened.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dapur.functions.expr import dedupe_lines, in_period, norm_enum, parse_date, parse_ts
from dapur.sources.tables import PosTables

DEFAULT_AS_OF = "2026-06-30 21:00:00"


def _category_names(db: PosTables) -> DataFrame:
    return db.menu_categories.select(
        F.col("id").alias("category_id"), F.col("name").alias("category_name")
    )


def list_menu(
    db: PosTables,
    ids: Iterable[int] | None = None,
    category_id: int | None = None,
    available: bool | None = None,
) -> DataFrame:
    """Dishes with their category name in menu order, with optional filters."""
    dishes = db.menu_dishes
    if ids is not None:
        dishes = dishes.filter(F.col("id").isin([int(i) for i in ids]))
    if category_id is not None:
        dishes = dishes.filter(F.col("category_id") == int(category_id))
    avail = F.coalesce(F.col("is_available"), F.lit(True))
    if available is not None:
        dishes = dishes.filter(avail == F.lit(bool(available)))
    out = dishes.join(_category_names(db), "category_id", "left").select(
        "id", "category_id", "category_name", "name", "description", "price",
        avail.alias("is_available"), "preparation_time",
    )
    order = Window.orderBy(
        F.lower("category_name").asc_nulls_first(), F.lower("name").asc_nulls_first(), F.asc("id")
    )
    return out.withColumn("position", F.row_number().over(order).cast("int")).orderBy("position")


def _contains(c: str | Column, term: str, wildcards: bool) -> Column:
    lowered = F.lower(F.col(c) if isinstance(c, str) else c)
    if wildcards:
        return lowered.like("%" + term.lower().replace("\\", "\\\\") + "%")
    return lowered.contains(F.lit(term.lower()))


def search_menu(db: PosTables, term: str = "clams", wildcards: bool = False) -> DataFrame:
    """Dishes whose name or description contains ``term``, ignoring case.

    The term is literal unless ``wildcards`` is set, when ``%`` and ``_``
    act as in SQL ``LIKE``.
    """
    match = _contains("name", term, wildcards) | _contains("description", term, wildcards)
    return (
        db.menu_dishes.filter(F.coalesce(match, F.lit(False)))
        .join(_category_names(db), "category_id", "left")
        .select("id", "name", "description", "category_name", "price")
        .orderBy("id")
    )


def search_orders(db: PosTables, term: str = "ra") -> DataFrame:
    """Orders of any day whose number, customer name or table number contains ``term``."""
    tables = db.dining_tables.select(F.col("id").alias("table_id"), "table_number")
    orders = db.pos_orders.select("id", "order_number", "customer_name", "table_id", "status", "created_at")
    match = (
        _contains("order_number", term, False)
        | _contains("customer_name", term, False)
        | _contains("table_number", term, False)
    )
    return (
        orders.join(tables, "table_id", "left")
        .filter(F.coalesce(match, F.lit(False)))
        .select("id", "order_number", "customer_name", "table_number", "status", "created_at")
    )


def group_settings(db: PosTables, keys: Iterable[str] | None = None) -> DataFrame:
    """Settings labelled with their settings-page group (first matching rule wins)."""
    s = db.pos_settings
    if keys is not None:
        s = s.filter(F.col("setting_key").isin(list(keys)))
    key = F.col("setting_key")
    group = (
        F.when(key.startswith("bank_"), "bank_accounts")
        .when(key.startswith("ewallet_"), "e_wallets")
        .when(key.startswith("receipt_"), "receipt")
        .when(key.isin("tax_rate", "service_charge_rate", "currency"), "financial")
        .otherwise("general")
    )
    return s.select("setting_key", "setting_value", "setting_type", group.alias("group_name")).orderBy(
        "setting_key"
    )


def low_stock(db: PosTables) -> DataFrame:
    """Stock items at or below their minimum, with the shortfall and its refill cost."""
    s = db.stock_levels.filter(F.col("current_stock") <= F.col("minimum_stock"))
    shortfall = (F.col("minimum_stock") - F.col("current_stock")).cast("decimal(10,2)")
    return s.select(
        "id", "item_name", "unit", "current_stock", "minimum_stock",
        shortfall.alias("shortfall"),
        F.round(shortfall * F.col("unit_price"), 2).cast("decimal(20,2)").alias("shortfall_cost"),
    ).orderBy("id")


def _names(db: PosTables) -> tuple[DataFrame, DataFrame]:
    staff = db.staff.select(F.col("id").alias("created_by"), F.col("full_name").alias("staff_name"))
    tables = db.dining_tables.select(F.col("id").alias("table_id"), "table_number")
    return staff, tables


def empty_like(c: str, df: DataFrame) -> Column:
    """``c`` or, when it is null, an empty array of its type."""
    dtype = df.schema[c].dataType
    return F.coalesce(F.col(c), F.array().cast(dtype))


def nested_lines(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Per order, its lines as an array of structs sorted by line id.

    ``fields`` must start with ``id``; sorting the structs sorts by it.
    Orders have a handful of lines, so every group is small.
    """
    return lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("items")
    )


def order_details(db: PosTables, ids: Iterable[int] | None = None) -> DataFrame:
    """Orders with creator name, table number and their lines nested by line id."""
    orders = db.pos_orders
    lines = db.pos_order_lines
    if ids is not None:
        id_list = [int(i) for i in ids]
        orders = orders.filter(F.col("id").isin(id_list))
        lines = lines.filter(F.col("order_id").isin(id_list))
    dishes = db.menu_dishes.select(
        F.col("id").alias("menu_item_id"), F.col("name").alias("menu_name"), F.col("price").alias("menu_price")
    )
    # Copies of a line collapse in the set before the one shuffle by order.
    lines = lines.select("id", "order_id", "menu_item_id", "quantity", "price", "subtotal", "status", "notes").join(dishes, "menu_item_id", "inner")
    fields = ["id", "menu_item_id", "quantity", "price", "subtotal", "status", "notes", "menu_name", "menu_price"]
    items = lines.groupBy("order_id").agg(F.sort_array(F.collect_set(F.struct(*fields))).alias("items"))
    staff, tables = _names(db)
    joined = (
        orders.select("id", "order_number", "status", "order_type", "customer_name", "subtotal", "total",
                      "created_at", "created_by", "table_id")
        .join(items.withColumnRenamed("order_id", "id"), "id", "left")
        .join(staff, "created_by", "left")
        .join(tables, "table_id", "left")
    )
    return joined.select(
        "id", "order_number", "status", "order_type", "customer_name", "subtotal", "total", "created_at",
        F.col("staff_name").alias("created_by_name"), "table_number", empty_like("items", joined).alias("items"),
    )


def payment_history(db: PosTables, start=None, end=None, as_of=None) -> DataFrame:
    """Payments made in the period, with their order's number, customer and total; newest first."""
    today = parse_ts(as_of, DEFAULT_AS_OF).date()
    s = parse_date(start, (today - dt.timedelta(days=30)).isoformat())
    e = parse_date(end, today.isoformat())
    orders = db.pos_orders.select(
        F.col("id").alias("order_id"), "order_number", "customer_name", F.col("total").alias("order_total")
    )
    return (
        db.pos_payments.filter(in_period("created_at", s, e))
        .join(orders, "order_id", "inner")
        .select("id", "payment_number", "order_id", "amount", "payment_method", "payment_status", "paid_at",
                "created_at", "order_number", "customer_name", "order_total")
        .orderBy(F.desc("created_at"), F.desc("id"))
    )


def payment_for_order(db: PosTables, order_ids: Iterable[int] | None = None) -> DataFrame:
    """For each requested order with payments, its payment with the lowest id."""
    payments = db.pos_payments
    orders = db.pos_orders
    if order_ids is not None:
        id_list = [int(i) for i in order_ids]
        payments = payments.filter(F.col("order_id").isin(id_list))
        orders = orders.filter(F.col("id").isin(id_list))
    first = payments.groupBy("order_id").agg(
        F.min(F.struct("id", "payment_number", "amount", "payment_method", "payment_status", "paid_at")).alias("p")
    )
    orders = orders.select(F.col("id").alias("order_id"), "order_number", F.col("total").alias("order_total"))
    return first.join(orders, "order_id", "inner").select(
        "order_id", F.col("p.id").alias("payment_id"), "p.payment_number", "p.amount", "p.payment_method",
        "p.payment_status", "p.paid_at", "order_number", "order_total",
    )


def _page(matches: DataFrame, order: list[Column], page: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """One page of ``matches`` with global positions, plus the match count.

    Only ``page * limit`` rows per partition are kept while sorting, so a
    page never needs a global sort of all matches.
    """
    page, limit = int(page), int(limit)
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be positive")
    offset = (page - 1) * limit
    rows = matches.orderBy(*order).offset(offset).limit(limit) if offset else matches.orderBy(*order).limit(limit)
    rows = rows.withColumn(
        "position", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("bigint")
    )
    total = matches.agg(F.count(F.lit(1)).cast("bigint").alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(limit)).cast("bigint").alias("total_pages")
    )
    return rows, total


def list_orders(
    db: PosTables,
    status: str | None = None,
    order_type: str | None = None,
    date: str | dt.date | None = None,
    page: int = 1,
    limit: int = 50,
) -> DataFrame:
    """One page of the order list, newest first, with total and page count."""
    orders = db.pos_orders
    if status not in (None, ""):
        orders = orders.filter(norm_enum("status") == norm_enum(F.lit(status)))
    if order_type not in (None, ""):
        orders = orders.filter(norm_enum("order_type") == norm_enum(F.lit(order_type)))
    if date not in (None, ""):
        day = parse_date(date, "")
        orders = orders.filter(in_period("created_at", day, day))
    orders = orders.select("id", "order_number", "status", "order_type",
                           F.col("total").alias("total_amount"), "created_at", "created_by", "table_id")
    rows, total = _page(orders, [F.desc("created_at"), F.desc("id")], page, limit)
    counts = (
        dedupe_lines(db.pos_order_lines.select("id", "order_id").join(
            rows.select(F.col("id").alias("order_id")), "order_id", "left_semi"))
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))
    )
    staff, tables = _names(db)
    return (
        rows.join(counts.withColumnRenamed("order_id", "id"), "id", "left")
        .join(staff, "created_by", "left")
        .join(tables, "table_id", "left")
        .crossJoin(total)
        .select("position", "id", "order_number", "status", "order_type", "total_amount", "created_at",
                F.col("staff_name").alias("created_by_name"), "table_number",
                F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
                "total", "total_pages")
        .orderBy("position")
    )


def list_transactions(db: PosTables, start=None, end=None, page: int = 1, limit: int = 50,
                      as_of=None) -> DataFrame:
    """One page of the period's orders in every status, newest first."""
    today = parse_ts(as_of, DEFAULT_AS_OF).date().isoformat()
    s, e = parse_date(start, today), parse_date(end, today)
    orders = db.pos_orders.filter(in_period("created_at", s, e)).select(
        "id", "order_number", "created_at", "customer_name", "order_type", "status",
        F.col("total").alias("total_amount"), "table_id", "created_by")
    rows, total = _page(orders, [F.desc("created_at"), F.desc("id")], page, limit)
    staff, tables = _names(db)
    return (
        rows.join(staff, "created_by", "left").join(tables, "table_id", "left").crossJoin(total)
        .select("position", "order_number", "created_at", "customer_name", "order_type", "status",
                "total_amount", "table_number", F.col("staff_name").alias("cashier"), "total", "total_pages")
        .orderBy("position")
    )


def recent_orders(db: PosTables, k: int = 10) -> DataFrame:
    """The ``k`` newest orders of any status, with table number and cashier."""
    order = [F.desc("created_at"), F.desc("id")]
    newest = (
        db.pos_orders.select("id", "order_number", "customer_name", "status", "total", "created_at",
                             "table_id", "created_by")
        .orderBy(*order).limit(int(k))
        .withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    )
    staff, tables = _names(db)
    return (
        newest.join(tables, "table_id", "left").join(staff, "created_by", "left")
        .select("position", "id", "order_number", "customer_name", "status", "total", "created_at",
                "table_number", F.col("staff_name").alias("cashier"))
        .orderBy("position")
    )

