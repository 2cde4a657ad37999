"""Order entry: merge cart lines, price, number and place new orders.

The request batch is small next to the order tables, so every step works
on the requests and touches the large tables only through aggregates
(highest order number per day) or key lookups (menu, tables).
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dapur import schemas
from dapur.functions.ranking import bucketed_rank
from dapur.operators.batch import BatchChange, changed_rows, rank_by_time
from dapur.runtime import cut_lineage
from dapur.sources.requests import parse_order_requests
from dapur.sources.tables import PosTables


def accepted_creates(db: PosTables) -> DataFrame:
    return parse_order_requests(db).filter(F.col("reject_reason").isNull())


def merge_cart_lines(requests: DataFrame) -> DataFrame:
    """Merge repeats of one dish within each request.

    A missing, null or zero quantity counts as 1; quantities add up; price
    and notes come from the dish's first item in list order.
    """
    items = requests.select("request_id", F.posexplode("items").alias("pos", "item"))
    qty = F.col("item.quantity")
    counted = F.when(qty.isNull() | (qty == 0), F.lit(1)).otherwise(qty)
    return (
        items.groupBy("request_id", F.col("item.menu_item_id").alias("menu_item_id"))
        .agg(
            F.sum(counted).cast("int").alias("quantity"),
            F.min(F.struct("pos", F.col("item.price").alias("price"), F.col("item.notes").alias("notes"))).alias("f"),
        )
        .select("request_id", "menu_item_id", "quantity", "f.price", "f.notes",
                (F.col("f.pos") + 1).cast("int").alias("first_position"))
    )


def _rate(r: Decimal):
    """A rate as a literal with all its decimals."""
    scale = max(0, -r.as_tuple().exponent)
    return F.lit(format(r, "f")).cast(f"decimal({scale + 4},{scale})")


def price_orders(requests: DataFrame, merged: DataFrame, tax: float | str = "0.10",
                 service: float | str = "0.05") -> DataFrame:
    """Subtotal, tax, service charge and total per request, in exact decimals.

    Tax and service are each rounded half-up to cents; the total is
    rounded once from the unrounded sum, so it can differ from the sum of
    the rounded parts by a cent. The body's discount is carried, not applied.
    """
    t, s = Decimal(str(tax)), Decimal(str(service))
    per = merged.groupBy("request_id").agg(
        F.sum(F.col("price") * F.col("quantity")).cast("decimal(20,2)").alias("subtotal")
    )
    sub = F.coalesce(F.col("subtotal"), F.lit(0).cast("decimal(20,2)"))
    return (
        requests.select("request_id", "discount")
        .join(per, "request_id", "left")
        .select(
            "request_id",
            sub.cast("decimal(20,2)").alias("subtotal"),
            F.round(sub * _rate(t), 2).cast("decimal(20,2)").alias("tax"),
            F.round(sub * _rate(s), 2).cast("decimal(20,2)").alias("service_charge"),
            "discount",
            F.round(sub * _rate(Decimal(1) + t + s), 2).cast("decimal(20,2)").alias("total"),
        )
    )


def _numbered(new: DataFrame, existing_max: DataFrame, prefix: str) -> DataFrame:
    """``prefix-yyyyMMdd-N`` with N continuing from a per-day base, at least four digits."""
    n = F.coalesce(F.col("base"), F.lit(0)) + F.col("rank")
    return (
        rank_by_time(new, "day").join(existing_max, "day", "left")
        .select("request_id", F.format_string(f"{prefix}-%s-%04d", F.translate(F.col("day").cast("string"), "-", ""),
                                              n.cast("bigint")).alias("number"))
    )


def assign_order_numbers(db: PosTables, new: DataFrame | None = None) -> DataFrame:
    """ORD-yyyyMMdd-N for new orders, continuing from the day's highest existing number.

    ``new`` defaults to the create requests that ``place_orders`` accepts, so
    a refused request leaves no gap. Only the days that receive new orders are
    aggregated; suffixes that are not digits are ignored.
    """
    if new is None:
        new = decide_orders(db)[0].filter(F.col("reason").isNull())
    new = new.select("request_id", "at", F.to_date("at").alias("day"))
    pattern = r"^ORD-([0-9]{8})-([0-9]+)$"
    existing = (
        db.pos_orders.select(
            F.try_to_date(F.regexp_extract("order_number", pattern, 1), "yyyyMMdd").alias("day"),
            F.regexp_extract("order_number", pattern, 2).try_cast("bigint").alias("suffix"),
        )
        .filter(F.col("suffix").isNotNull())
        .join(new.select("day").distinct(), "day", "left_semi")
        .groupBy("day").agg(F.max("suffix").alias("base"))
    )
    return _numbered(new, existing, "ORD").withColumnRenamed("number", "order_number")


def assign_payment_numbers(db: PosTables, new: DataFrame) -> DataFrame:
    """PAY-yyyyMMdd-N for new payments, continuing from the day's payment count."""
    new = new.select("request_id", "at", F.to_date("at").alias("day"))
    existing = (
        db.pos_payments.select(F.to_date("created_at").alias("day"))
        .join(new.select("day").distinct(), "day", "left_semi")
        .groupBy("day").agg(F.count(F.lit(1)).alias("base"))
    )
    return _numbered(new, existing, "PAY").withColumnRenamed("number", "payment_number")


def known_as_of(keys: DataFrame, key: str, snapshot_ids: DataFrame, events: DataFrame | None,
                kind: str) -> DataFrame:
    """Whether each (request, ``key``) refers to a row that existed at the request's ``at``.

    ``snapshot_ids`` holds the ids present before any event. ``events``
    (kind, key, at, exists) are later additions and deletions; the latest
    event at or before the request decides, else the snapshot does. Events
    per key are few, so the equi-join on the key with a time condition stays
    small, and the latest event is a grouped max.
    """
    base = keys.join(snapshot_ids.select(F.col("id").alias(key), F.lit(True).alias("_in_snapshot")), key, "left")
    if events is None:
        return base.select("request_id", key, F.coalesce("_in_snapshot", F.lit(False)).alias("_known"))
    ev = events.filter(F.col("kind") == kind).select(
        F.col("key").alias("_ev_key"), F.col("at").alias("_ev_at"), F.col("exists").alias("_ev_exists")
    )
    cand = base.join(ev, (F.col(key) == F.col("_ev_key")) & (F.col("_ev_at") <= F.col("at")), "left")
    last = cand.groupBy("request_id", key).agg(
        F.max(F.when(F.col("_ev_at").isNotNull(), F.struct("_ev_at", "_ev_exists"))).alias("_last"),
        F.max("_in_snapshot").alias("_in_snapshot"),
    )
    return last.select(
        "request_id", key,
        F.coalesce(F.col("_last._ev_exists"), F.col("_in_snapshot"), F.lit(False)).alias("_known"),
    )


def decide_orders(db: PosTables, catalog_events: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every create request with ``reason`` (null: accepted) and ``line_count``, and the merged lines.

    One bad line refuses its whole order.
    """
    parsed = parse_order_requests(db)
    ok = parsed.filter(F.col("reject_reason").isNull())
    merged = merge_cart_lines(ok)
    dish_keys = merged.select("request_id", "menu_item_id").join(ok.select("request_id", "at"), "request_id")
    unknown_dish = (
        known_as_of(dish_keys, "menu_item_id", db.menu_dishes, catalog_events, "dish")
        .groupBy("request_id")
        .agg(F.count_if(~F.col("_known")).alias("_unknown"), F.count(F.lit(1)).cast("int").alias("line_count"))
    )
    table_keys = ok.filter(F.col("table_id").isNotNull()).select("request_id", "table_id", "at")
    tables = known_as_of(table_keys, "table_id", db.dining_tables, catalog_events, "table").select(
        "request_id", F.when(F.col("_known"), F.lit(True)).alias("_table")
    )
    reason = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(~F.col("order_type").isin(*schemas.ORDER_TYPES), F.lit("bad_order_type"))
        .when(F.col("_unknown") > 0, F.lit("unknown_dish"))
        .when(F.col("table_id").isNotNull() & F.col("_table").isNull(), F.lit("unknown_table"))
    )
    checked = parsed.join(unknown_dish, "request_id", "left").join(tables, "request_id", "left")
    return checked.withColumn("reason", reason).drop("reject_reason", "_unknown", "_table", "items"), merged


@dataclass
class OrderEntry:
    """Decided create requests, and the orders and lines that the accepted ones add.

    ``orders`` and ``lines`` have the columns of their tables plus the
    ``request_id`` that made them.
    """

    decided: DataFrame
    orders: DataFrame
    lines: DataFrame


def enter_orders(db: PosTables, tax: float | str = "0.10", service: float | str = "0.05",
                 default_creator: int = 1, catalog_events: DataFrame | None = None) -> OrderEntry:
    """Decide, number and price the create requests once, and build the rows they add.

    New ids continue from the highest ones without gaps, orders by
    (at, request_id) and lines by their order and place in the cart. Ranks are
    counted per instant first, so no task holds all requests.
    """
    decided, merged = decide_orders(db, catalog_events)
    decided = cut_lineage(decided)
    ok = decided.filter(F.col("reason").isNull())
    merged = merged.join(ok.select("request_id", "at"), "request_id")
    top = db.pos_orders.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    zero = F.lit(0).cast(schemas.MONEY)
    orders = cut_lineage(
        bucketed_rank(ok, ["at"], ["request_id"], name="_nth")
        .join(assign_order_numbers(db, ok), "request_id")
        .join(price_orders(ok, merged, tax, service).drop("discount"), "request_id")
        .crossJoin(top)
        .select(
            "request_id", (F.col("_top") + F.col("_nth")).alias("id"), "order_number", "table_id", "customer_name",
            "customer_phone", F.coalesce("created_by", F.lit(int(default_creator)).cast("bigint")).alias("created_by"),
            "order_type", F.lit("pending").alias("status"),
            *[F.col(c).cast(schemas.MONEY).alias(c) for c in ("subtotal", "tax")],
            F.coalesce("discount", zero).alias("discount"),
            *[F.col(c).cast(schemas.MONEY).alias(c) for c in ("service_charge", "total")],
            "notes", F.col("at").alias("created_at"), F.col("at").alias("updated_at"),
            F.lit(None).cast(schemas.TS).alias("completed_at"),
        )
    )
    top_line = db.pos_order_lines.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    lines = (
        bucketed_rank(merged, ["at"], ["request_id", "first_position"], name="_nth")
        .join(orders.select("request_id", F.col("id").alias("order_id")), "request_id")
        .crossJoin(top_line)
        .select(
            "request_id", (F.col("_top") + F.col("_nth")).alias("id"), "order_id", "menu_item_id", "quantity", "price",
            (F.col("price") * F.col("quantity")).cast(schemas.MONEY).alias("subtotal"), "notes",
            F.lit("pending").alias("status"), F.lit(None).cast("bigint").alias("prepared_by"),
            F.lit(None).cast(schemas.TS).alias("prepared_at"), F.col("at").alias("created_at"),
            F.col("at").alias("updated_at"),
        )
    )
    return OrderEntry(decided, orders, lines)


def place_orders(db: PosTables, tax: float | str = "0.10", service: float | str = "0.05",
                 default_creator: int = 1, catalog_events: DataFrame | None = None) -> BatchChange:
    """Validate, merge, price and number new-order requests and build the appended rows.

    One bad line rejects its whole order. Outputs: ``pos_orders`` and
    ``pos_order_lines`` (appended rows), ``dining_tables`` (tables set
    occupied) and ``quarantine`` (rejected requests with their reason).

    With ``catalog_events`` (kind ``dish`` or ``table``, key, at, exists),
    dishes and tables are checked as they stood at each request's time on
    top of the snapshot in ``db``, as when replaying a day's log.
    """
    entry = enter_orders(db, tax, service, default_creator, catalog_events)
    money = [F.col(c).cast(schemas.MONEY_SUM).alias(c) for c in ("subtotal", "tax", "service_charge", "total")]
    result = entry.decided.join(entry.orders.select("request_id", "order_number", *money), "request_id", "left").select(
        "request_id", F.col("reason").alias("reject_reason"), "order_number", "subtotal", "tax", "service_charge", "total",
        F.when(F.col("reason").isNull(), F.col("line_count")).alias("line_count"),
    )
    occupied = (
        entry.orders.filter(F.col("table_id").isNotNull())
        .groupBy("table_id").agg(F.max("created_at").alias("updated_at"))
        .select(F.col("table_id").alias("id"), F.lit("occupied").alias("status"), "updated_at")
    )
    refused = entry.decided.filter(F.col("reason").isNotNull())
    return BatchChange(result, {
        "pos_orders": entry.orders.drop("request_id"),
        "pos_order_lines": entry.lines.drop("request_id"),
        "dining_tables": changed_rows(db.dining_tables, occupied),
        "quarantine": refused.select("request_id", "at", F.col("reason").alias("reject_reason")),
    })


__all__ = ["accepted_creates", "assign_order_numbers", "assign_payment_numbers", "decide_orders", "enter_orders",
           "merge_cart_lines", "place_orders", "price_orders"]
