"""Carry out a service day: every order, kitchen and payment request, each seeing what earlier ones left.

Whether a request is accepted depends on whether its order or line exists at
that time, and otherwise only on values that no request changes (an order's
total, type and table). So all requests are decided in one pass: new orders get
their ids first, and a request knows an order from its creation on.

What the accepted requests leave behind is a small state machine per order and
per line. Some requests set the status outright; the kitchen steps only move
pending to preparing and preparing to ready. Running values over an order's
requests in time order cut them into runs that begin with an outright status,
and two grouped minimums per run tell how far the kitchen steps moved it. The
result equals applying every request one after another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dapur import schemas
from dapur.functions.expr import dedupe_lines, norm_enum, norm_status
from dapur.functions.ranking import bucketed_rank
from dapur.operators.batch import requested, with_values
from dapur.operators.ordering import OrderEntry, assign_payment_numbers, enter_orders
from dapur.runtime import cut_lineage
from dapur.sources.tables import PosTables

KITCHEN_STEPS = ("start_cooking", "mark_ready")
ORDER_CHANGES = ("update", "cancel", "pay", *KITCHEN_STEPS)
PATCHED = ("customer_name", "customer_phone", "notes")


@dataclass
class ServiceDay:
    """``requests`` has each request's action and reason of refusal; ``db`` holds the tables after the day."""

    requests: DataFrame
    db: PosTables


def _moment() -> Column:
    return F.struct("at", "request_id")


def decide_requests(db: PosTables, entry: OrderEntry) -> DataFrame:
    """All requests on orders and lines with ``reject_reason`` and what they set.

    ``value`` is the status that a request sets outright, ``closes`` whether it
    ends the order, and ``freed_table`` the table that it frees.
    """
    asked = db.order_actions.withColumn("action", norm_status("action")).filter(
        F.coalesce(F.col("action") != "create", F.lit(True))).drop("body")
    stored = requested(db.pos_orders.select("id", "total", "table_id", "order_type"), asked, "order_id")
    since = F.struct(F.col("created_at").alias("at"), "request_id").alias("_since")
    never = F.lit(None).cast("struct<at:timestamp_ntz,request_id:bigint>").alias("_since")
    orders = stored.select("*", never).unionByName(entry.orders.select("id", "total", "table_id", "order_type", since)).select(
        F.col("id").alias("order_id"), F.col("total").alias("_total"), "table_id", norm_enum("order_type").alias("_type"),
        "_since", F.lit(True).alias("_order"))
    lines = requested(db.pos_order_lines.select("id"), asked, "item_id").distinct().select("id", never).unionByName(
        entry.lines.select("id", since)).select(F.col("id").alias("item_id"), F.col("_since").alias("_line_since"), F.lit(True).alias("_line"))
    known = lambda flag, created: F.col(flag).isNotNull() & (F.col(created).isNull() | (F.col(created) < _moment()))
    method, status = norm_status("payment_method"), norm_enum("status")
    missing = F.col("order_id").isNull() | F.col("amount").isNull() | (F.coalesce(method, F.lit("")) == "")
    is_pay, is_item = F.col("action") == "pay", F.col("action") == "item_status"
    reason = (
        F.when(~F.coalesce(F.col("action").isin("item_status", *ORDER_CHANGES), F.lit(False)), "unknown_action")
        .when(is_pay & missing, "missing_fields")
        .when(~is_item & ~known("_order", "_since"), "unknown_order")
        .when(is_pay & ~method.isin(*schemas.PAYMENT_METHODS), "bad_method")
        .when(is_pay & (F.abs(F.col("amount") - F.col("_total")) > F.lit("0.01").cast("decimal(3,2)")), "amount_mismatch")
        .when(is_item & ~known("_line", "_line_since"), "unknown_line")
        .when(is_item & ~F.coalesce(norm_status("status").isin("pending", "preparing", "ready"), F.lit(False)), "bad_status")
    )
    value = F.when(F.col("action") == "cancel", "cancelled").when(is_pay, "completed").when(
        F.col("action").isin("update", "item_status"), F.when(is_item, norm_status("status")).otherwise(status))
    closes = ~is_item & F.coalesce(F.col("value").isin(*schemas.CLOSED), F.lit(False))
    decided = asked.join(orders, "order_id", "left").join(lines, "item_id", "left").withColumn("reject_reason", reason)
    return decided.withColumn("value", value).withColumn("closes", closes).select(
        "request_id", "at", "action", "order_id", "item_id", "reject_reason", "value", "closes",
        F.when(F.col("closes") & (~is_pay | (F.col("_type") == "dine_in")), F.col("table_id")).alias("freed_table"),
        *PATCHED, "amount", method.alias("payment_method"), "transaction_id")


def last_states(steps: DataFrame) -> DataFrame:
    """Status of each ``(kind, id)`` after its steps, and when kitchen steps last moved it and made it ready.

    ``steps`` has ``moment`` (null for the status at the start), and either
    ``value``, a status set outright, or ``step``, a kitchen step.
    """
    own = ["kind", "id"]
    until_now = Window.partitionBy(*own).orderBy(F.col("moment").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = F.last(F.when(F.col("value").isNotNull(), F.struct("moment", "value")), ignorenulls=True).over(until_now)
    in_runs = steps.withColumn("_run", run).select("*", F.col("_run.moment").alias("began"), F.col("_run.value").alias("status"))
    in_run = Window.partitionBy(*own, "began").orderBy(F.col("moment").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = F.min(F.when(F.col("step") == "start_cooking", F.col("moment"))).over(in_run)
    cooking = (F.col("status") == "preparing") | ((F.col("status") == "pending") & F.col("_started").isNotNull())
    runs = in_runs.withColumn("_started", started).groupBy(*own, "began").agg(
        F.max("status").alias("status"), F.max("_started").alias("started"),
        F.min(F.when(cooking & (F.col("step") == "mark_ready"), F.col("moment"))).alias("ready"))
    status = F.when(F.col("ready").isNotNull(), "ready").when(
        (F.col("status") == "pending") & F.col("started").isNotNull(), "preparing").otherwise(F.col("status"))
    moved = F.greatest("ready.at", F.when(F.col("status") == "pending", F.col("started.at")))
    return runs.groupBy(*own).agg(F.max(F.struct("began", status.alias("status")))["status"].alias("new_status"),
                                  F.max("ready.at").alias("ready_at"), F.max(moved).alias("moved_at"))


def _steps(db: PosTables, accepted: DataFrame) -> DataFrame:
    """The steps of every order and line that a request reaches; kitchen steps reach all lines of their order."""
    none = F.lit(None).cast("string")
    on_orders = accepted.filter(F.col("action").isin(*ORDER_CHANGES))
    kitchen = on_orders.filter(F.col("action").isin(*KITCHEN_STEPS)).select("order_id", _moment().alias("moment"), F.col("action").alias("step"))
    outright = lambda rows, kind, key: rows.filter(F.col("value").isNotNull()).select(
        F.lit(kind).alias("kind"), F.col(key).alias("id"), _moment().alias("moment"), "value", none.alias("step"))
    items = outright(accepted.filter(F.col("action") == "item_status"), "line", "item_id")
    cooked = dedupe_lines(db.pos_order_lines.select("id", "order_id", "status").join(
        kitchen.select("order_id").distinct(), "order_id", "left_semi"))
    line_kitchen = cooked.select("id", "order_id").join(kitchen, "order_id").select(
        F.lit("line").alias("kind"), "id", "moment", none.alias("value"), "step")
    start = lambda rows, kind: rows.select(F.lit(kind).alias("kind"), "id", F.lit(None).cast("struct<at:timestamp_ntz,request_id:bigint>").alias("moment"),
                                           F.coalesce(norm_status("status"), F.lit("")).alias("value"), none.alias("step"))
    touched = requested(db.pos_order_lines.select("id", "status"), items, "id").union(cooked.select("id", "status")).dropDuplicates(["id"])
    return (start(requested(db.pos_orders.select("id", "status"), on_orders, "order_id"), "order")
            .union(outright(on_orders, "order", "order_id"))
            .union(kitchen.select(F.lit("order"), "order_id", "moment", none, "step"))
            .union(start(touched, "line")).union(items).union(line_kitchen))


def _changed(table: DataFrame, changes: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``table`` with some columns replaced in the rows that ``changes`` names by ``_id``."""
    joined = table.join(changes, F.col("id") == F.col("_id"), "left")
    return with_values(joined, table.columns, {name: F.coalesce(value, F.col(name)) for name, value in values.items()})


def carry_out(db: PosTables, catalog_events: DataFrame | None = None, entry: OrderEntry | None = None) -> ServiceDay:
    """Apply all of ``order_actions`` by (at, request_id) to the orders, lines, payments and tables in ``db``.

    New orders check dishes and tables in ``db``, or as they stood at each
    request's time if ``catalog_events`` are given (see ``place_orders``).
    ``entry`` holds the new orders if they are decided already.
    """
    entry = entry or enter_orders(db, catalog_events=catalog_events)
    decided = cut_lineage(decide_requests(db, entry))
    accepted = decided.filter(F.col("reject_reason").isNull())
    on_orders = accepted.filter(F.col("action").isin(*ORDER_CHANGES))
    orders = db.pos_orders.unionByName(entry.orders.drop("request_id"))
    lines = db.pos_order_lines.unionByName(entry.lines.drop("request_id"))
    states = cut_lineage(last_states(_steps(db.replace(pos_orders=orders, pos_order_lines=lines), accepted)))

    last = lambda name: F.max(F.when(F.col(name).isNotNull(), F.struct("at", "request_id", F.col(name).alias("v"))))["v"].alias(f"_{name}")
    per_order = on_orders.groupBy(F.col("order_id").alias("_id")).agg(
        *[last(name) for name in PATCHED], F.max(F.when(F.col("closes"), F.col("at"))).alias("_closed_at"), F.max("at").alias("_at"))
    order_states = states.filter(F.col("kind") == "order").select(F.col("id").alias("_id"), "new_status")
    new_orders = _changed(orders, per_order.join(order_states, "_id", "left"), {
        "status": F.col("new_status"), "completed_at": F.col("_closed_at"), "updated_at": F.col("_at"),
        **{name: F.col(f"_{name}") for name in PATCHED}})

    items = accepted.filter(F.col("action") == "item_status").groupBy(F.col("item_id").alias("_id")).agg(
        F.max(F.when(F.col("value") == "ready", F.col("at"))).alias("_set_ready"), F.max("at").alias("_at"))
    line_states = states.filter(F.col("kind") == "line").select(F.col("id").alias("_id"), "new_status", "ready_at", "moved_at")
    new_lines = _changed(lines, line_states.join(items, "_id", "left"), {
        "status": F.col("new_status"), "prepared_at": F.greatest("ready_at", "_set_ready"), "updated_at": F.greatest("moved_at", "_at")})

    paid = accepted.filter(F.col("action") == "pay")
    top = db.pos_payments.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    ranked = bucketed_rank(paid, ["at"], ["request_id"], name="_nth")
    payments = db.pos_payments.unionByName(ranked.join(assign_payment_numbers(db, paid), "request_id").crossJoin(top).select(
        (F.col("_top") + F.col("_nth")).alias("id"), "payment_number", "order_id", "amount", "payment_method",
        F.lit("completed").alias("payment_status"), "transaction_id", F.col("at").alias("paid_at"), F.col("at").alias("created_at")))

    seated = entry.orders.select("table_id", F.struct(F.col("created_at").alias("at"), "request_id", F.lit("occupied").alias("v")).alias("_last"))
    freed = accepted.select(F.col("freed_table").alias("table_id"), F.struct("at", "request_id", F.lit("available").alias("v")).alias("_last"))
    per_table = seated.union(freed).filter(F.col("table_id").isNotNull()).groupBy(F.col("table_id").alias("_id")).agg(F.max("_last").alias("_last"))
    tables = _changed(db.dining_tables, per_table, {"status": F.col("_last.v"), "updated_at": F.col("_last.at")})

    requests = entry.decided.select("request_id", "at", F.lit("create").alias("action"), F.col("reason").alias("reject_reason")).union(
        decided.select("request_id", "at", "action", "reject_reason"))
    return ServiceDay(requests, db.replace(pos_orders=new_orders, pos_order_lines=new_lines, pos_payments=payments, dining_tables=tables))


WRITTEN = ("pos_orders", "pos_order_lines", "pos_payments", "dining_tables")


def updated_orders(db: PosTables, out: str) -> DataFrame:
    """The order table after the day, with each order's lines and open lines counted.

    Writes the full updated ``pos_orders``, ``pos_order_lines``,
    ``pos_payments`` and ``dining_tables`` under ``out`` as ``<table>.parquet``,
    so later jobs can load that folder, and the refused requests to
    ``quarantine``. ``out`` must not exist yet, and the stored tables stay as
    they are, so running it again applies nothing twice.
    """
    day = carry_out(db)
    for name in WRITTEN:
        day.db[name].write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
    refused = day.requests.filter(F.col("reject_reason").isNotNull())
    refused.write.mode("errorifexists").parquet(f"{out}/quarantine")
    read = lambda name: db.spark.read.schema(db[name].schema).parquet(f"{out}/{name}.parquet")
    lines = dedupe_lines(read("pos_order_lines").select("order_id", "id", "status")).groupBy(F.col("order_id").alias("_order")).agg(
        F.count(F.lit(1)).alias("line_count"), F.count_if(norm_status("status").isin(*schemas.OPEN_FOR_KITCHEN)).alias("open_lines"))
    return read("pos_orders").join(lines, F.col("id") == F.col("_order"), "left").select(
        "id", "order_number", norm_enum("status").alias("status"), "table_id", *PATCHED, F.col("total").cast(schemas.MONEY_SUM).alias("total"),
        "created_at", "completed_at", F.coalesce("line_count", F.lit(0)).alias("line_count"), F.coalesce("open_lines", F.lit(0)).alias("open_lines"))
