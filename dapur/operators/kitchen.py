"""Kitchen and floor screens: counters, order cards, the line queue and tables.

All screens answer for one explicit ``as_of`` instead of the clock. Today's
open orders are a small slice of the orders table, found by a range filter
on ``created_at`` that reaches the scan; lines are semi-joined to that
slice, so the line table is never shuffled whole. Display positions are
numbered per creation second and offset by the counts before it, so even a
very busy day is never ranked in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dapur.functions.expr import dedupe_lines, norm_status, on_day, parse_ts, ts_lit, whole_minutes
from dapur.functions.ranking import bucketed_rank
from dapur.operators.views import empty_like, nested_lines
from dapur.schemas import OPEN_FOR_KITCHEN, OPEN_ON_TABLE
from dapur.sources.tables import PosTables

DEFAULT_AS_OF = "2026-06-30 21:00:00"
LATE_MINUTES = 30


def _today_orders(db: PosTables, as_of):
    at = parse_ts(as_of, DEFAULT_AS_OF)
    return db.pos_orders.filter(on_day("created_at", at.date())), ts_lit(at)


def kitchen_stats(db: PosTables, as_of=None, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Today's pending, preparing, ready and late order counts in one pass."""
    orders, now = _today_orders(db, as_of)
    st = norm_status("status")
    late = st.isin(*OPEN_FOR_KITCHEN) & (whole_minutes("created_at", now) > int(late_minutes))
    return orders.agg(
        F.count_if(st == "pending").cast("bigint").alias("pending"),
        F.count_if(st == "preparing").cast("bigint").alias("preparing"),
        F.count_if(st == "ready").cast("bigint").alias("ready"),
        F.count_if(late).cast("bigint").alias("late"),
    )


def _cooking_first(status_col: str = "status"):
    return F.when(norm_status(status_col) == "preparing", 0).otherwise(1)


def kitchen_orders(db: PosTables, as_of=None, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Today's pending and preparing orders as kitchen cards with nested lines."""
    orders, now = _today_orders(db, as_of)
    orders = orders.filter(norm_status("status").isin(*OPEN_FOR_KITCHEN)).select(
        "id", "order_number", "status", "order_type", "table_id", "customer_name", "notes", "created_at"
    )
    dishes = db.menu_dishes.select(
        F.col("id").alias("menu_item_id"), "name", "preparation_time", "image_url"
    )
    lines = dedupe_lines(
        db.pos_order_lines.select("id", "order_id", "menu_item_id", "quantity", "notes", "status")
        .join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    ).join(dishes, "menu_item_id", "left")
    items = nested_lines(
        lines, ["id", "menu_item_id", "name", "quantity", "notes", "status", "preparation_time", "image_url"]
    )
    tables = db.dining_tables.select(F.col("id").alias("table_id"), "table_number")
    elapsed = whole_minutes("created_at", now)
    cards = (
        orders.join(items.withColumnRenamed("order_id", "id"), "id", "left")
        .join(tables, "table_id", "left")
    )
    cards = cards.select(
        "id", "order_number", "status", "order_type", "table_number", "customer_name", "notes",
        "created_at", elapsed.alias("elapsed_time"), (elapsed > int(late_minutes)).alias("is_late"),
        empty_like("items", cards).alias("items"),
    )
    ranked = bucketed_rank(cards.withColumn("_first", _cooking_first()), ["_first", "created_at"], ["id"])
    return ranked.drop("_first").orderBy("position")


def kitchen_queue(db: PosTables, as_of=None) -> DataFrame:
    """Pending and preparing lines of today's orders in cooking order.

    The order's own status is not checked, so lines of a cancelled order
    stay in the queue.
    """
    orders, now = _today_orders(db, as_of)
    orders = orders.select(
        F.col("id").alias("order_id"), "order_number", "table_id", "order_type",
        F.col("notes").alias("order_notes"), F.col("created_at").alias("order_created_at"),
    )
    dishes = db.menu_dishes.select(F.col("id").alias("menu_item_id"), "name", "preparation_time")
    tables = db.dining_tables.select(F.col("id").alias("table_id"), "table_number")
    lines = dedupe_lines(
        db.pos_order_lines.filter(norm_status("status").isin(*OPEN_FOR_KITCHEN))
        .select("id", "order_id", "menu_item_id", "quantity", "status", "notes")
        .join(orders.select("order_id"), "order_id", "left_semi")
    )
    queue = (
        lines.join(orders, "order_id", "inner")
        .join(dishes, "menu_item_id", "inner")
        .join(tables, "table_id", "left")
        .select(
            "id", "order_id", "menu_item_id", "name", "preparation_time", "quantity", "status", "notes",
            "order_number", "table_number", "order_type", "order_notes",
            whole_minutes("order_created_at", now).alias("elapsed_time"), "order_created_at",
        )
    )
    ranked = bucketed_rank(queue.withColumn("_first", _cooking_first()), ["_first", "order_created_at"], ["id"])
    return ranked.drop("_first", "order_created_at").orderBy("position")


def table_board(db: PosTables, as_of=None, status: str | None = None) -> DataFrame:
    """Every dining table with its count of today's active orders."""
    orders, _ = _today_orders(db, as_of)
    active = (
        orders.filter(norm_status("status").isin(*OPEN_ON_TABLE) & F.col("table_id").isNotNull())
        .groupBy("table_id").agg(F.count(F.lit(1)).alias("active_orders"))
    )
    tables = db.dining_tables.select(
        "id", "table_number", "capacity", "location", norm_status("status").alias("status")
    )
    if status is not None:
        tables = tables.filter(F.col("status") == norm_status(F.lit(status)))
    return (
        tables.join(active.withColumnRenamed("table_id", "id"), "id", "left")
        .select("id", "table_number", "capacity", "location", "status",
                F.coalesce("active_orders", F.lit(0)).cast("bigint").alias("active_orders"))
        .orderBy("table_number")
    )


def table_current_order(db: PosTables, as_of=None, ids: Iterable[int] | None = None) -> DataFrame:
    """Each table and, when occupied, its latest open order of any day.

    The latest order per table is a max over (created_at, id) with partial
    aggregation, so a busy table never gathers its orders in one task.
    """
    now = ts_lit(parse_ts(as_of, DEFAULT_AS_OF))
    tables = db.dining_tables.select("id", "table_number", "status")
    if ids is not None:
        tables = tables.filter(F.col("id").isin([int(i) for i in ids]))
    occupied = tables.filter(norm_status("status") == "occupied").select(F.col("id").alias("table_id"))
    latest = (
        db.pos_orders.filter(norm_status("status").isin(*OPEN_ON_TABLE))
        .join(occupied, "table_id", "left_semi")
        .groupBy("table_id")
        .agg(F.max(F.struct("created_at", "id", "order_number")).alias("o"))
        .select("table_id", F.col("o.id").alias("order_id"), F.col("o.order_number").alias("order_number"),
                whole_minutes("o.created_at", now).alias("duration"))
    )
    counts = (
        dedupe_lines(db.pos_order_lines.select("id", "order_id")
                     .join(latest.select("order_id"), "order_id", "left_semi"))
        .groupBy("order_id").agg(F.count(F.lit(1)).cast("bigint").alias("items_count"))
    )
    current = latest.join(counts, "order_id", "left").select(
        "table_id", "order_id", "order_number",
        F.coalesce("items_count", F.lit(0)).cast("bigint").alias("items_count"), "duration",
    )
    return (
        tables.join(current.withColumnRenamed("table_id", "id"), "id", "left")
        .select("id", "table_number", "status", "order_id", "order_number", "items_count", "duration")
        .orderBy("table_number")
    )
