"""Order state rebuilt from the change log.

Each change row is the full state of an order after one change. The
state at any moment is the row with the highest version among those that
had happened by then; arrival order and exact repeats do not matter. A
max over a struct led by ``version`` is an ordinary aggregate with a
map-side partial step, so no order's history is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dapur.functions.expr import norm_status, parse_ts, ts_lit
from dapur.sources.tables import PosTables

STATE_FIELDS = ["version", "status", "total", "created_at", "changed_at"]


def latest_versions(changes: DataFrame, fields: list[str] = STATE_FIELDS) -> DataFrame:
    """Per order, the values of its highest version."""
    return changes.groupBy("order_id").agg(F.max(F.struct(*fields)).alias("s")).select(
        "order_id", *[F.col(f"s.{f}").alias(f) for f in fields]
    )


def current_order_status(db: PosTables) -> DataFrame:
    """The latest version of every order in the change log."""
    return latest_versions(db.order_changes)


def order_status_as_of(db: PosTables, at=None) -> DataFrame:
    """Each order's status and total as they stood at ``at``."""
    moment = ts_lit(parse_ts(at, "2026-06-30 20:00:00"))
    changes = db.order_changes.filter(F.col("changed_at") <= moment)
    return latest_versions(changes, ["version", "status", "total", "changed_at"])


def _minutes(seconds: Column, orders: Column) -> Column:
    """Seconds shared among orders as minutes, rounded half-up to cents in whole numbers."""
    cents = F.floor((seconds * 200 + orders * 60).cast("decimal(20,0)") / (orders * 120))
    return (cents.cast("decimal(20,0)") / 100).cast("decimal(12,2)")


def kitchen_times(db: PosTables) -> DataFrame:
    """Per day: how long its orders waited for the kitchen, and how long cooking took.

    An order starts with its first change to preparing and finishes with its
    first change to ready from then on; an earlier ready doesn't count.
    ``slow_cooking`` is the shortest time that 90 percent of the finished
    orders don't exceed, read from the number of orders per cooking time, so a
    busy day is never sorted in one task.
    """
    at = lambda status: F.when(norm_status("status") == status, F.col("changed_at"))
    # Repeated changes collapse in the set; an order has only a few.
    orders = db.order_changes.groupBy("order_id").agg(
        F.max_by("created_at", "version").alias("created_at"), F.min(at("preparing")).alias("started"), F.collect_set(at("ready")).alias("readies"),
    ).filter(F.col("started").isNotNull()).select(
        F.to_date("created_at").alias("date"), F.timestamp_diff("SECOND", F.col("created_at"), F.col("started")).alias("waited"),
        F.timestamp_diff("SECOND", F.col("started"), F.array_min(F.filter("readies", lambda x: x >= F.col("started")))).alias("cooked"))
    per_time = orders.groupBy("date", "cooked").agg(F.count(F.lit(1)).alias("n"), F.sum("waited").alias("waited"))
    so_far = F.sum(F.when(F.col("cooked").isNotNull(), F.col("n"))).over(
        Window.partitionBy("date").orderBy("cooked").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    finished = F.sum(F.when(F.col("cooked").isNotNull(), F.col("n"))).over(Window.partitionBy("date"))
    slow = F.min(F.when(F.col("so_far") * 10 >= F.col("finished") * 9, F.col("cooked")))
    days = per_time.withColumns({"so_far": so_far, "finished": finished}).groupBy("date").agg(
        F.sum("n").alias("started_orders"), F.sum("waited").alias("waited"), F.coalesce(F.max("finished"), F.lit(0)).alias("finished_orders"),
        F.sum(F.col("cooked") * F.col("n")).alias("cooked"), slow.alias("slow"))
    some = F.when(F.col("finished_orders") > 0, F.col("finished_orders"))
    return days.select("date", "started_orders", _minutes(F.col("waited"), F.col("started_orders")).alias("average_wait"), "finished_orders",
                       _minutes(F.col("cooked"), some).alias("average_cooking"), _minutes(F.col("slow"), F.lit(1)).alias("slow_cooking"))
