"""Replay a day's request log against a snapshot, producing the next snapshot.

Catalog requests take effect in time order (``catalog_log``), settings by the
last update of each key. New orders see the catalog as it stood at their own
time: dish and table existence is resolved with an as-of join on the
catalog's additions and deletions, and a dish or table deleted later still
cascades to the new orders' lines and table references. The other order
actions take effect in time order on the resulting snapshot (``service_day``).
Decisions and small tables are materialised in the shared checkpoint folder before the next step reads
them, so the plan stays short and a lost executor only repeats one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dapur import schemas
from dapur.operators import ordering
from dapur.operators.batch import with_values
from dapur.operators.catalog import merge_settings
from dapur.operators.catalog_log import apply_catalog_requests
from dapur.plans.service_day import carry_out
from dapur.runtime import cut_lineage
from dapur.sources.tables import PosTables

CATALOG_STEPS = {"add": "add_dimension_rows", "import": "import_menu_csv", "patch": "patch_dimension"}
DISH_STEPS = {"add": "add_menu_items"}
DELETE_STEPS = {"categories": "delete_categories", "menu_items": "delete_menu_items", "tables": "delete_tables"}
ORDER_STEPS = {"create": "place_orders", "update": "update_orders", "cancel": "cancel_orders", "item_status": "set_item_status",
               "pay": "settle_payments"}


def _named(steps: dict[str, str], key: str) -> Column:
    """The job that carries out a kind of request; null for other kinds."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in steps.items() for x in pair]), F.col(key))


def _catalog_events(log: DataFrame) -> DataFrame:
    """Additions and deletions of dishes and tables with the time of their request."""
    kind = F.when(F.col("target") == "menu_items", "dish").when(F.col("target") == "tables", "table")
    return log.filter(F.col("accepted") & kind.isNotNull() & (F.col("op") != "patch")).select(
        kind.alias("kind"), F.col("id").alias("key"), "at", (F.col("op") != "delete").alias("exists"))


def _without_deleted(db: PosTables, events: DataFrame) -> PosTables:
    """Stored order lines lose deleted dishes, and stored orders lose deleted tables."""
    gone = lambda kind: events.filter((F.col("kind") == kind) & ~F.col("exists")).select(F.col("key").alias("_gone"))
    lines = db.pos_order_lines.join(gone("dish"), F.col("menu_item_id") == F.col("_gone"), "left_anti")
    orders = db.pos_orders.join(gone("table"), F.col("table_id") == F.col("_gone"), "left")
    return db.replace(pos_order_lines=lines, pos_orders=with_values(
        orders, db.pos_orders.columns, {"table_id": F.when(F.col("_gone").isNull(), F.col("table_id"))}))


def _enter(db: PosTables, before: PosTables, events: DataFrame) -> ordering.OrderEntry:
    """New orders checked against the catalog as of their time, with later deletions cascaded."""
    placing = db.replace(menu_dishes=before.menu_dishes, dining_tables=before.dining_tables)
    entry = ordering.enter_orders(placing, catalog_events=events)
    entry.lines = entry.lines.join(db.menu_dishes.select(F.col("id").alias("menu_item_id")), "menu_item_id", "left_semi")
    tables = db.dining_tables.select(F.col("id").alias("_table"))
    entry.orders = entry.orders.join(tables, F.col("table_id") == F.col("_table"), "left").withColumn("table_id", F.col("_table")).drop("_table")
    return entry


def apply_request_log(db: PosTables) -> tuple[DataFrame, PosTables]:
    """Apply every request of the logs; returns the per-request outcomes and the next snapshot.

    Catalog requests apply first, in time order. New orders are then
    checked against the dishes and tables as they stood at each request's
    time (an as-of join on the catalog's additions and deletions), with
    later deletions cascaded to them. All order actions then take effect in
    time order on that snapshot (``service_day``). Whether a table may be
    deleted depends on the orders stored before the day.
    """
    before = db
    catalog = apply_catalog_requests(db)
    settings = merge_settings(db)
    events = cut_lineage(_catalog_events(catalog.log))
    small = {name: cut_lineage(catalog.db[name]) for name in ("menu_categories", "menu_dishes", "dining_tables", "staff")}
    db = _without_deleted(db.replace(**small, pos_settings=settings.tables["pos_settings"]), events)
    day = carry_out(db, entry=_enter(db, before, events))
    dish_step = F.when(F.col("target") == "menu_items", _named(DISH_STEPS, "op"))
    delete_step = F.when(F.col("op") == "delete", _named(DELETE_STEPS, "target"))
    result = day.requests.select(
        F.lit("order").alias("source"), F.coalesce(_named(ORDER_STEPS, "action"), "action").alias("step"), "request_id", "reject_reason")
    result = result.union(catalog.requests.select(
        F.lit("catalog"), F.coalesce(dish_step, delete_step, _named(CATALOG_STEPS, "op"), "op"), "request_id", "reject_reason"))
    return result.union(settings.tables["requests"].select(F.lit("catalog"), F.lit("merge_settings"), "request_id", "reject_reason")), day.db


def write_snapshot(db: PosTables, out: str) -> None:
    """Write the nine snapshot tables under ``out``, which must not exist yet."""
    for table in schemas.SNAPSHOT_TABLES:
        db[table].write.mode("errorifexists").parquet(f"{out.rstrip('/')}/{table}")
