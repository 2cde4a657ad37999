"""Order lifecycle changes: patches, cancellations, kitchen steps, line status, payments.

Requests on one key apply in (at, request_id) order. Instead of replaying
them one by one, each change is reduced per key with ordered aggregates
(last non-null value, first request, latest closing request) that have a
map-side partial step, and the reduced change is joined once to the table.
The output tables hold only the rows that change, whole, so a batch writes
in proportion to what it changes, not to the size of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dapur import schemas
from dapur.functions.expr import dedupe_lines, norm_enum, norm_status
from dapur.operators.batch import (BatchChange, changed_rows, first_per_key, last_at, last_value, next_ids, requested,
                                   with_values)
from dapur.operators.ordering import assign_payment_numbers
from dapur.runtime import cut_lineage
from dapur.sources.requests import actions_of
from dapur.sources.tables import PosTables

PATCH_FIELDS = ("status", "customer_name", "customer_phone", "notes")


def _with_order_check(requests: DataFrame, db: PosTables) -> DataFrame:
    known = requested(db.pos_orders.select("id"), requests, "order_id").select(
        F.col("id").alias("order_id"), F.lit(True).alias("_known"))
    return requests.join(known, "order_id", "left").withColumn(
        "reject_reason", F.when(F.col("_known").isNull(), F.lit("unknown_order"))
    )


def _free_tables(db: PosTables, freed: DataFrame) -> DataFrame:
    """Changed dining-table rows, whole: each freed table becomes available (last change wins)."""
    changed = (
        freed.filter(F.col("table_id").isNotNull())
        .groupBy("table_id").agg(F.max("at").alias("updated_at"))
        .select(F.col("table_id").alias("id"), F.lit("available").alias("status"), "updated_at")
    )
    return changed_rows(db.dining_tables, changed)


def update_orders(db: PosTables) -> BatchChange:
    """Apply order patches; a null field leaves the stored value.

    Closing statuses (completed, cancelled) stamp ``completed_at`` and free
    the order's table.
    """
    reqs = _with_order_check(actions_of(db, "update"), db)
    ok = reqs.filter(F.col("reject_reason").isNull())
    closes = norm_enum("status").isin(*schemas.CLOSED)
    patch = ok.groupBy("order_id").agg(
        *[last_value(c).alias(f"new_{c}") for c in PATCH_FIELDS],
        last_at(closes).alias("closed_at"),
    )
    orders = db.pos_orders.select(
        F.col("id").alias("order_id"), "table_id", *PATCH_FIELDS, "completed_at"
    )
    j = patch.join(orders, "order_id", "inner")
    result = j.select(
        "order_id",
        norm_enum(F.coalesce("new_status", "status")).alias("status"),
        *[F.coalesce(f"new_{c}", c).alias(c) for c in PATCH_FIELDS[1:]],
        F.coalesce("closed_at", "completed_at").alias("completed_at"),
        F.when(F.col("closed_at").isNotNull(), F.col("table_id")).alias("freed_table"),
    )
    changed = result.select(F.col("order_id").alias("id"), *PATCH_FIELDS, "completed_at")
    freed = j.filter(F.col("closed_at").isNotNull()).select("table_id", F.col("closed_at").alias("at"))
    return BatchChange(result, {
        "pos_orders": changed_rows(db.pos_orders, changed),
        "dining_tables": _free_tables(db, freed),
        "quarantine": reqs.filter(F.col("reject_reason").isNotNull()).select("request_id", "at", "reject_reason"),
        "requests": reqs.select("request_id", "order_id", "reject_reason"),
    })


def cancel_orders(db: PosTables) -> BatchChange:
    """Cancel orders from any state; the last cancel of an order sets ``completed_at``."""
    reqs = _with_order_check(actions_of(db, "cancel"), db)
    tables = requested(db.pos_orders.select("id", "table_id"), reqs, "order_id").withColumnRenamed("id", "order_id")
    result = reqs.join(tables, "order_id", "left").select(
        "request_id", "order_id", "reject_reason",
        F.when(F.col("reject_reason").isNull(), F.col("table_id")).alias("freed_table"), "at",
    )
    ok = result.filter(F.col("reject_reason").isNull())
    last = ok.groupBy("order_id").agg(F.max("at").alias("completed_at"))
    changed = last.select(F.col("order_id").alias("id"), F.lit("cancelled").alias("status"), "completed_at")
    return BatchChange(result.drop("at"), {
        "pos_orders": changed_rows(db.pos_orders, changed),
        "dining_tables": _free_tables(db, ok.select(F.col("freed_table").alias("table_id"), "at")),
        "quarantine": result.filter(F.col("reject_reason").isNotNull()).select("request_id", "at", "reject_reason"),
    })


def _kitchen_step(db: PosTables, action: str, before: str, after: str, stamp: bool) -> BatchChange:
    """Move an order and, independently, its lines from ``before`` to ``after``.

    Only the first request on an order can change anything: later ones see
    the state the first left behind.
    """
    reqs = _with_order_check(actions_of(db, action), db)
    ok = reqs.filter(F.col("reject_reason").isNull())
    first = first_per_key(ok, "order_id")
    status = requested(db.pos_orders.select("id", "status"), reqs, "order_id").select(
        F.col("id").alias("order_id"), norm_status("status").alias("_st"))
    lines = dedupe_lines(db.pos_order_lines.select("id", "order_id", "status")
                         .join(first.select("order_id"), "order_id", "left_semi"))
    movable = (
        lines.filter(norm_status("status") == before)
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("_movable"))
    )
    is_first = F.col("request_id") == F.col("_first_request")
    result = (
        reqs.join(first, "order_id", "left").join(status, "order_id", "left").join(movable, "order_id", "left")
        .select(
            "request_id", "order_id", "reject_reason",
            F.coalesce(F.col("reject_reason").isNull() & is_first & (F.col("_st") == before),
                       F.lit(False)).alias("order_changed"),
            F.when(F.col("reject_reason").isNull() & is_first, F.coalesce("_movable", F.lit(0)))
            .otherwise(F.lit(0)).cast("bigint").alias("lines_changed"),
            "at",
        )
    )
    result = cut_lineage(result)  # every table below reads the same decisions
    started = result.filter(F.col("order_changed")).select(
        F.col("order_id").alias("id"), F.lit(after).alias("status"), F.col("at").alias("updated_at")
    )
    firsts = result.filter(F.col("reject_reason").isNull() & (F.col("lines_changed") > 0)).select(
        "order_id", F.col("at").alias("_at")
    )
    moved = db.pos_order_lines.join(firsts, "order_id", "inner").filter(norm_status("status") == before)
    changes = {"status": F.lit(after), "updated_at": F.col("_at")}
    if stamp:
        changes["prepared_at"] = F.col("_at")
    new_lines = with_values(moved, db.pos_order_lines.columns, changes)
    return BatchChange(result.drop("at"), {
        "pos_orders": changed_rows(db.pos_orders, started),
        "pos_order_lines": new_lines,
        "quarantine": result.filter(F.col("reject_reason").isNotNull()).select("request_id", "at", "reject_reason"),
    })


def start_cooking(db: PosTables) -> BatchChange:
    """Pending orders become preparing; their pending lines become preparing."""
    return _kitchen_step(db, "start_cooking", "pending", "preparing", stamp=False)


def mark_ready(db: PosTables) -> BatchChange:
    """Preparing orders become ready; their preparing lines become ready with ``prepared_at``."""
    return _kitchen_step(db, "mark_ready", "preparing", "ready", stamp=True)


def set_item_status(db: PosTables) -> BatchChange:
    """Set single lines to pending, preparing or ready; ready stamps ``prepared_at``."""
    reqs = actions_of(db, "item_status")
    line_ids = requested(db.pos_order_lines.select("id"), reqs, "item_id").distinct().select(
        F.col("id").alias("item_id"), F.lit(True).alias("_line"))
    status = norm_status("status")
    decided = reqs.join(line_ids, "item_id", "left").select(
        "request_id", "item_id", status.alias("status"), "at",
        F.when(F.col("_line").isNull(), F.lit("unknown_line"))
        .when(~F.coalesce(status.isin("pending", "preparing", "ready"), F.lit(False)), F.lit("bad_status"))
        .alias("reject_reason"),
    )
    decided = cut_lineage(decided)
    ok = decided.filter(F.col("reject_reason").isNull())
    final = ok.groupBy("item_id").agg(
        last_value("status").alias("_new_status"),
        last_at(F.col("status") == "ready").alias("_ready_at"),
        F.max("at").alias("_at"),
    )
    lines = db.pos_order_lines.join(final.withColumnRenamed("item_id", "id"), "id", "inner")
    new_lines = with_values(lines, db.pos_order_lines.columns, {
        "status": F.col("_new_status"),
        "prepared_at": F.coalesce(F.col("_ready_at"), F.col("prepared_at")),
        "updated_at": F.col("_at"),
    })
    return BatchChange(decided.drop("at").select("request_id", "item_id", "status", "reject_reason"), {
        "pos_order_lines": new_lines,
        "quarantine": decided.filter(F.col("reject_reason").isNotNull()).select("request_id", "at", "reject_reason"),
    })


def settle_payments(db: PosTables) -> BatchChange:
    """Check payments against order totals; append payments, complete orders, free dine-in tables.

    A second payment, or payment of a cancelled order, is accepted; amounts
    are compared as exact decimals with a one-cent tolerance.
    """
    reqs = actions_of(db, "pay")
    orders = requested(db.pos_orders.select("id", "total", "table_id", "order_type"), reqs, "order_id").select(
        F.col("id").alias("order_id"), F.col("total").alias("_total"), "table_id",
        norm_enum("order_type").alias("_type"), F.lit(True).alias("_known"),
    )
    method = norm_status("payment_method")
    missing = (
        F.col("order_id").isNull() | F.col("amount").isNull() | F.col("payment_method").isNull()
        | (F.trim(F.col("payment_method")) == "")
    )
    decided = reqs.join(orders, "order_id", "left").select(
        "request_id", "order_id", "at", "amount", method.alias("payment_method"), "transaction_id",
        "table_id", "_type",
        F.when(missing, F.lit("missing_fields"))
        .when(F.col("_known").isNull(), F.lit("unknown_order"))
        .when(~method.isin(*schemas.PAYMENT_METHODS), F.lit("bad_method"))
        .when(F.abs(F.col("amount") - F.col("_total")) > F.lit("0.01").cast("decimal(3,2)"), F.lit("amount_mismatch"))
        .alias("reject_reason"),
    )
    decided = cut_lineage(decided)  # every table below reads the same decisions
    ok = decided.filter(F.col("reject_reason").isNull())
    numbers = assign_payment_numbers(db, ok)
    result = decided.join(numbers, "request_id", "left").select(
        "request_id", "order_id", "reject_reason", "payment_number"
    )
    paid = next_ids(ok.join(numbers, "request_id"), db.pos_payments)
    new_payments = paid.select(
        F.col("new_id").alias("id"), "payment_number", "order_id", "amount", "payment_method",
        F.lit("completed").alias("payment_status"), "transaction_id",
        F.col("at").alias("paid_at"), F.col("at").alias("created_at"),
    )
    last = ok.groupBy("order_id").agg(F.max("at").alias("completed_at"))
    completed = last.select(F.col("order_id").alias("id"), F.lit("completed").alias("status"), "completed_at")
    freed = ok.filter(F.col("_type") == "dine_in").select("table_id", "at")
    return BatchChange(result, {
        "pos_payments": new_payments,
        "pos_orders": changed_rows(db.pos_orders, completed),
        "dining_tables": _free_tables(db, freed),
        "quarantine": decided.filter(F.col("reject_reason").isNotNull()).select("request_id", "at", "reject_reason"),
    })


def assign_payment_numbers_for_requests(db: PosTables) -> DataFrame:
    """Payment numbers of the pay requests that settlement accepts."""
    return settle_payments(db).result.filter(F.col("reject_reason").isNull()).select(
        "request_id", "payment_number"
    )
