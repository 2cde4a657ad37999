"""What guests do: regulars, how often they come back, dishes ordered together, and how full the tables were.

Customers are told apart by their name as typed at the till, ignoring case and
outer spaces. Every group is summed before it is shuffled, so a name, dish or
day that very many rows share is no burden to any task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dapur import schemas
from dapur.functions.expr import dedupe_lines, in_period, is_sold, parse_date
from dapur.sources.tables import PosTables

DEFAULT_START, DEFAULT_END = "2025-07-01", "2026-06-30"


def _period(start, end):
    return in_period("created_at", parse_date(start, DEFAULT_START), parse_date(end, DEFAULT_END))


def _named_orders(db: PosTables, *columns: str) -> DataFrame:
    """Sold orders with a customer name, as ``customer``."""
    name = F.lower(F.trim("customer_name"))
    return db.pos_orders.filter(is_sold() & (name != "")).select(name.alias("customer"), "total", "created_at", *columns)


def _menu_lines(db: PosTables, orders: DataFrame) -> DataFrame:
    """Distinct lines of the given orders (by ``order_id``) whose dish is on the menu."""
    dishes = db.menu_dishes.select(F.col("id").alias("menu_item_id"))
    lines = db.pos_order_lines.select("id", "order_id", "menu_item_id", "quantity").join(dishes, "menu_item_id", "left_semi")
    return dedupe_lines(lines.join(orders.select("order_id"), "order_id", "left_semi"))


def customer_profiles(db: PosTables, start=None, end=None) -> DataFrame:
    """One row per customer with a sold order in the period: visits, spending, first and last order, favourite dish.

    The favourite is the menu dish with the most units, the lowest id among
    equals, and null when no line has a dish on the menu.
    """
    orders = _named_orders(db, F.col("id").alias("order_id")).filter(_period(start, end))
    visits = orders.groupBy("customer").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").cast(schemas.MONEY_SUM).alias("total_spent"),
        F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"))
    # Units per order and dish are summed before the name joins them, then per customer and dish.
    per_order = _menu_lines(db, orders).groupBy("order_id", "menu_item_id").agg(F.sum("quantity").alias("units"))
    units = per_order.join(orders.select("order_id", "customer"), "order_id").groupBy("customer", "menu_item_id").agg(F.sum("units").alias("units"))
    favourite = units.groupBy("customer").agg(F.max(F.struct("units", (-F.col("menu_item_id")).alias("order")))["order"].alias("_dish"))
    return visits.join(favourite, "customer", "left").select(
        "customer", "orders", "total_spent", F.round(F.col("total_spent") / F.col("orders"), 2).cast(schemas.MONEY_SUM).alias("average_order"),
        "first_order_at", "last_order_at", (-F.col("_dish")).alias("favourite_dish_id"))


def customer_retention(db: PosTables) -> DataFrame:
    """Per month of first visit and month since: how many of its customers came back, and what they spent.

    Months without returning customers are listed too, up to the month of the
    latest sold order of any named customer.
    """
    month = F.trunc("created_at", "month")
    visits = _named_orders(db).groupBy("customer", month.alias("month")).agg(F.sum("total").alias("revenue"))
    first = visits.groupBy("customer").agg(F.min("month").alias("first_month"))
    seen = visits.join(first, "customer").groupBy("first_month", "month").agg(
        F.count(F.lit(1)).alias("returned"), F.sum("revenue").alias("revenue"))
    # From here on there is one row per pair of months.
    sizes = seen.filter("month = first_month").select("first_month", F.col("returned").alias("customers"))
    last = seen.agg(F.max("month").alias("_last"))
    every = sizes.crossJoin(last).select("first_month", "customers", F.explode(F.sequence("first_month", "_last", F.expr("interval 1 month"))).alias("month"))
    returned = F.coalesce("returned", F.lit(0))
    return every.join(seen, ["first_month", "month"], "left").select(
        "first_month", "month", "customers", returned.alias("returned"),
        F.round(100 * returned.cast("decimal(18,0)") / F.col("customers"), 2).cast("decimal(5,2)").alias("share"),
        F.coalesce("revenue", F.lit(0)).cast(schemas.MONEY_SUM).alias("revenue"))


def dish_pairs(db: PosTables, start=None, end=None) -> DataFrame:
    """Every two menu dishes that an order holds together, with how often, and the lift over chance.

    Pairs are formed inside each order, whose different dishes are at most
    those of the menu, and counted before they are shuffled; lines are never
    joined with lines. Cancelled orders don't count.
    """
    orders = db.pos_orders.filter(_period(start, end) & is_sold()).select(F.col("id").alias("order_id"))
    carts = _menu_lines(db, orders).groupBy("order_id").agg(F.array_sort(F.collect_set("menu_item_id")).alias("dishes"))
    pairs_of = F.flatten(F.transform("dishes", lambda a, i: F.transform(
        F.slice("dishes", i + 1, F.size("dishes")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    # A dish with itself counts the orders that hold it, and a pair of nothing counts all orders: one pass gives all three.
    all_orders = F.array(F.struct(F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b")))
    counts = carts.select(F.explode(F.concat(all_orders, pairs_of)).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).select("pair.*", "n")
    held = counts.filter("a = b").select("a", "n")
    total = counts.filter("a is null").select(F.col("n").alias("_all"))
    return (counts.filter("a < b").select(F.col("a").alias("dish_a"), F.col("b").alias("dish_b"), F.col("n").alias("orders_together"))
            .join(held.select(F.col("a").alias("dish_a"), F.col("n").alias("orders_a")), "dish_a")
            .join(held.select(F.col("a").alias("dish_b"), F.col("n").alias("orders_b")), "dish_b")
            .crossJoin(total)
            .select("dish_a", "dish_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def table_usage(db: PosTables) -> DataFrame:
    """Per day: tables used, minutes in use, and the most tables in use at once, with the first moment of it.

    An order holds its table from its creation until its completion; orders
    that overlap on one table hold it once. Use past midnight counts on each day for its part.
    """
    held = db.pos_orders.filter("table_id is not null and completed_at > created_at").select("table_id", "created_at", "completed_at")
    # An order's stay is cut at midnight; stays within a day and table are then merged.
    day = F.explode(F.sequence(F.to_date("created_at"), F.to_date("completed_at"))).alias("date")
    midnight = F.col("date").cast("timestamp_ntz")
    stays = held.select("*", day).select(
        "date", "table_id", F.greatest("created_at", midnight).alias("from"), F.least("completed_at", midnight + F.expr("interval 1 day")).alias("to")).filter("from < to")
    # Changes in how many orders hold a table at each moment; a table is taken when the count leaves 0.
    moves = stays.select("date", "table_id", F.explode(F.array(
        F.struct(F.col("from").alias("at"), F.lit(1).alias("n")), F.struct(F.col("to").alias("at"), F.lit(-1).alias("n")))).alias("m")).select("date", "table_id", "m.*")
    moves = moves.groupBy("date", "table_id", "at").agg(F.sum("n").alias("n"))
    own = Window.partitionBy("date", "table_id").orderBy("at")
    now = F.sum("n").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    orders = moves.withColumn("now", now).withColumn("before", F.col("now") - F.col("n"))
    edges = orders.select("date", "table_id", "at", F.when((F.col("before") == 0) & (F.col("now") > 0), 1).when(
        (F.col("before") > 0) & (F.col("now") == 0), -1).otherwise(0).alias("n")).filter("n != 0")
    since_midnight = F.timestamp_diff("MICROSECOND", F.col("date").cast("timestamp_ntz"), F.col("at")).cast("decimal(20,0)")
    # One row per moment of a day is left: at most one for each of its seconds.
    per_moment = edges.groupBy("date", "at").agg(F.sum("n").alias("n"), F.sum(-F.col("n") * since_midnight).alias("busy"))
    taken = F.sum("n").over(Window.partitionBy("date").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    peak = per_moment.withColumn("taken", taken).groupBy("date").agg(
        F.sum("busy").alias("busy"), F.min(F.struct((-F.col("taken")).alias("free"), "at")).alias("peak"))
    used = stays.select("date", "table_id").distinct().groupBy("date").agg(F.count(F.lit(1)).alias("tables_used"))
    return used.join(peak, "date").select(
        "date", "tables_used", F.round(F.col("busy") / 60_000_000, 2).cast(schemas.MONEY_SUM).alias("busy_minutes"),
        (-F.col("peak.free")).alias("peak_tables"), F.col("peak.at").alias("peak_at"))
