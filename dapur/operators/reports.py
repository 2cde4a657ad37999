"""Sales reports: summaries, trends, best sellers and menu performance.

Every report reads one snapshot of the tables, filters orders with a
range on ``created_at`` (pushed to the Parquet scan), aggregates the large
line table before it meets a dimension, and only joins dimensions to
results that are already small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dapur.functions.expr import (
    dedupe_lines,
    in_period,
    is_sold,
    norm_enum,
    norm_status,
    on_day,
    on_or_after,
    parse_date,
    parse_ts,
    percent,
    sum_money,
)
from dapur.sources.tables import PosTables

DEFAULT_START = "2026-06-01"
DEFAULT_END = "2026-06-30"
DEFAULT_AS_OF = "2026-06-30 21:00:00"


def _period(start, end) -> tuple[dt.date, dt.date]:
    s, e = parse_date(start, DEFAULT_START), parse_date(end, DEFAULT_END)
    if e < s:
        raise ValueError(f"end {e} is before start {s}")
    return s, e


def sold_lines(db: PosTables, order_filter) -> DataFrame:
    """Distinct lines of sold orders that pass ``order_filter``.

    The order side is reduced to ids first; the semi join keeps lines
    unwidened, and runtime filters let the line scan skip what cannot match.
    """
    orders = db.pos_orders.filter(order_filter & is_sold()).select(F.col("id").alias("order_id"))
    lines = db.pos_order_lines.select("id", "order_id", "menu_item_id", "quantity", "subtotal")
    return dedupe_lines(lines.join(orders, "order_id", "left_semi"))


def _dish_totals(lines: DataFrame, qty_name: str, rev_name: str) -> DataFrame:
    return lines.groupBy("menu_item_id").agg(
        F.sum("quantity").cast("bigint").alias(qty_name),
        sum_money("subtotal").alias(rev_name),
    )


def sales_summary(db: PosTables, start=None, end=None) -> DataFrame:
    """One row over sold orders of the period; zeros when none qualify."""
    s, e = _period(start, end)
    orders = db.pos_orders.filter(in_period("created_at", s, e) & is_sold())
    return orders.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        sum_money("total").alias("total_sales"),
        sum_money("subtotal").alias("subtotal"),
        sum_money("tax").alias("total_tax"),
        sum_money("service_charge").alias("total_service"),
    )


def orders_by_status(db: PosTables, start=None, end=None) -> DataFrame:
    """Orders of the period per normalised status, cancelled included."""
    s, e = _period(start, end)
    return (
        db.pos_orders.filter(in_period("created_at", s, e))
        .groupBy(norm_enum("status").alias("status"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .orderBy("status")
    )


def _daily(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy(F.to_date("created_at").alias("date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), sum_money("total").alias("revenue"))
        .orderBy("date")
    )


def sales_trend(db: PosTables, start=None, end=None) -> DataFrame:
    """Sold orders and revenue per day of the period; days without sales are absent."""
    s, e = _period(start, end)
    return _daily(db.pos_orders.filter(in_period("created_at", s, e) & is_sold()))


def recent_sales(db: PosTables, as_of=None, days: int = 7) -> DataFrame:
    """Daily sales from ``as_of``'s date minus ``days`` onwards, with no upper bound."""
    since = parse_ts(as_of, DEFAULT_AS_OF).date() - dt.timedelta(days=int(days))
    return _daily(db.pos_orders.filter(on_or_after("created_at", since) & is_sold()))


def table_occupancy(db: PosTables) -> DataFrame:
    """Occupied tables, all tables and the occupancy as a whole percent."""
    t = db.dining_tables.agg(
        F.count_if(norm_status("status") == "occupied").cast("bigint").alias("occupied_tables"),
        F.count(F.lit(1)).cast("bigint").alias("total_tables"),
    )
    ratio = F.try_divide(
        F.col("occupied_tables").cast("decimal(20,0)") * F.lit(100), F.col("total_tables")
    )
    return t.select(
        "occupied_tables",
        "total_tables",
        F.coalesce(F.round(ratio, 0), F.lit(0)).cast("int").alias("table_occupancy"),
    )


def dashboard_stats(db: PosTables, as_of=None) -> DataFrame:
    """Today's orders and revenue, open orders of any day, and table occupancy.

    One scan of the orders computes all three order figures.
    """
    today = parse_ts(as_of, DEFAULT_AS_OF).date()
    is_today = on_day("created_at", today)
    st = norm_status("status")
    figures = db.pos_orders.agg(
        F.count_if(is_today).cast("bigint").alias("total_orders"),
        sum_money(F.when(is_today & (st != "cancelled"), F.col("total"))).alias("revenue"),
        F.count_if(~st.isin("completed", "cancelled")).cast("bigint").alias("active_orders"),
    )
    return figures.crossJoin(table_occupancy(db))


def _with_position(df: DataFrame, *order) -> DataFrame:
    """Number rows of a small, bounded result (a dimension or a top-k) from 1."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _menu_frame(db: PosTables, totals: DataFrame) -> DataFrame:
    dishes = db.menu_dishes.select("id", "name", "category_id", "price")
    cats = db.menu_categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    joined = (
        dishes.join(cats, "category_id", "left")
        .join(totals.withColumnRenamed("menu_item_id", "id"), "id", "left")
        .select(
            "id",
            "name",
            "category",
            F.coalesce("total_sold", F.lit(0)).cast("bigint").alias("total_sold"),
            F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
            "price",
        )
    )
    return _with_position(joined, F.desc("total_sold"), F.asc("id")).orderBy("position")


def menu_performance(db: PosTables, start=None, end=None) -> DataFrame:
    """Every dish with units and revenue from sold orders of the period, best first."""
    s, e = _period(start, end)
    totals = _dish_totals(sold_lines(db, in_period("created_at", s, e)), "total_sold", "revenue")
    return _menu_frame(db, totals)


def menu_performance_all_time(db: PosTables) -> DataFrame:
    """Menu performance over every distinct line, whatever its order's date or status."""
    lines = dedupe_lines(db.pos_order_lines.select("id", "order_id", "menu_item_id", "quantity", "subtotal"))
    return _menu_frame(db, _dish_totals(lines, "total_sold", "revenue"))


def menu_ranking(db: PosTables, start=None, end=None, k: int = 5) -> DataFrame:
    """Top ``k`` dishes of the period with units as a percent of the leader's."""
    top = menu_performance(db, start, end).filter(F.col("position") <= int(k))
    leader = F.max(F.when(F.col("position") == 1, F.col("total_sold"))).over(Window.partitionBy())
    pct = percent(F.col("total_sold").cast("decimal(20,0)"), leader)
    return top.select(
        "position", "id", "name", "total_sold", pct.cast("decimal(7,2)").alias("percent_of_leader")
    ).orderBy("position")


def category_counts(db: PosTables) -> DataFrame:
    """Each category with its number of dishes and of available dishes."""
    per_cat = db.menu_dishes.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_if(F.coalesce("is_available", F.lit(True))).alias("available_count"),
    )
    return (
        db.menu_categories.select("id", "name")
        .join(per_cat.withColumnRenamed("category_id", "id"), "id", "left")
        .select(
            "id",
            "name",
            F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
            F.coalesce("available_count", F.lit(0)).cast("bigint").alias("available_count"),
        )
        .orderBy(F.lower("name"), "id")
    )


def menu_stats(db: PosTables) -> DataFrame:
    """Dish count, available dishes, category count and average price in one row."""
    dishes = db.menu_dishes.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_items"),
        F.count_if(F.coalesce("is_available", F.lit(True))).cast("bigint").alias("available_items"),
        F.coalesce(F.round(F.avg("price"), 2), F.lit(0)).cast("decimal(12,2)").alias("average_price"),
    )
    cats = db.menu_categories.agg(F.count(F.lit(1)).cast("bigint").alias("total_categories"))
    return dishes.crossJoin(cats).select(
        "total_items", "available_items", "total_categories", "average_price"
    )


def _customer_key(c: str = "customer_name"):
    name = F.lower(F.trim(F.col(c)))
    return F.when(name != "", name)


def _kpis(db: PosTables, start, end, distinct_customers) -> DataFrame:
    s, e = _period(start, end)
    days = (e - s).days + 1
    prev_start, prev_end = s - dt.timedelta(days=days), s - dt.timedelta(days=1)
    current = in_period("created_at", s, e)
    previous = in_period("created_at", prev_start, prev_end)
    orders = db.pos_orders.filter((current | previous) & is_sold()).select(
        "created_at", "total", "customer_name", current.alias("cur")
    )
    agg = orders.agg(
        F.count_if("cur").cast("bigint").alias("total_transactions"),
        sum_money(F.when(F.col("cur"), F.col("total"))).alias("total_revenue"),
        sum_money(F.when(~F.col("cur"), F.col("total"))).alias("previous_revenue"),
        distinct_customers(F.when(F.col("cur"), _customer_key())).alias("unique_customers"),
    )
    avg = F.coalesce(
        F.round(F.try_divide(F.col("total_revenue"), F.col("total_transactions")), 2), F.lit(0)
    )
    change = percent(F.col("total_revenue") - F.col("previous_revenue"), F.col("previous_revenue"))
    return agg.select(
        "total_transactions",
        "total_revenue",
        avg.cast("decimal(20,2)").alias("average_transaction"),
        F.col("unique_customers").cast("bigint"),
        change.cast("decimal(20,2)").alias("revenue_change"),
    )


def sales_kpis(db: PosTables, start=None, end=None) -> DataFrame:
    """Transactions, revenue, average ticket, distinct customers and change vs the prior period."""
    return _kpis(db, start, end, F.count_distinct)


def approx_sales_kpis(db: PosTables, start="2025-07-01", end="2026-06-30", lg_k: int = 14) -> DataFrame:
    """``sales_kpis`` for long periods: distinct customers from an HLL sketch.

    The sketch keeps exact coupons while the count is small and switches to
    HLL registers (about 1% relative error at ``lg_k=14``) beyond that, so
    no shuffle of the distinct names is needed.
    """
    def sketch(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))

    return _kpis(db, start, end, sketch)


def category_breakdown(db: PosTables, start=None, end=None) -> DataFrame:
    """Units, revenue and revenue share per category over sold orders of the period."""
    s, e = _period(start, end)
    per_dish = _dish_totals(sold_lines(db, in_period("created_at", s, e)), "quantity", "revenue")
    dishes = db.menu_dishes.select(F.col("id").alias("menu_item_id"), "category_id")
    per_cat = (
        per_dish.join(dishes, "menu_item_id", "inner")
        .groupBy("category_id")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"), sum_money("revenue").alias("revenue"))
    )
    cats = db.menu_categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    all_revenue = F.sum("revenue").over(Window.partitionBy())
    return (
        per_cat.join(cats, "category_id", "left")
        .select(
            "category_id",
            "category",
            "quantity",
            "revenue",
            percent(F.col("revenue"), all_revenue).cast("decimal(7,2)").alias("share"),
        )
        .orderBy(F.desc("revenue"), "category_id")
    )


def _top_dishes(db: PosTables, order_filter, k: int, qty: str, rev: str, with_price: bool) -> DataFrame:
    totals = _dish_totals(sold_lines(db, order_filter), qty, rev)
    cols = ["id", "name"] + (["price"] if with_price else [])
    dishes = db.menu_dishes.select(*cols)
    ranked = (
        totals.withColumnRenamed("menu_item_id", "id")
        .join(dishes, "id", "inner")
        .orderBy(F.desc(qty), F.asc("id"))
        .limit(int(k))
    )
    ranked = _with_position(ranked, F.desc(qty), F.asc("id"))
    return ranked.select("position", "id", *cols[1:], qty, rev).orderBy("position")


def top_items(db: PosTables, start=None, end=None, k: int = 10) -> DataFrame:
    """Best-selling dishes of the period by units, grouped by dish id."""
    s, e = _period(start, end)
    return _top_dishes(db, in_period("created_at", s, e), k, "total_quantity", "total_revenue", False)


def top_menu(db: PosTables, as_of=None, days: int = 30, k: int = 10) -> DataFrame:
    """Dashboard best sellers from ``as_of``'s date minus ``days`` onwards."""
    since = parse_ts(as_of, DEFAULT_AS_OF).date() - dt.timedelta(days=int(days))
    return _top_dishes(db, on_or_after("created_at", since), k, "total_sold", "revenue", True)


__all__ = [
    "approx_sales_kpis", "category_breakdown", "category_counts", "dashboard_stats",
    "menu_performance", "menu_performance_all_time", "menu_ranking", "menu_stats",
    "orders_by_status", "recent_sales", "sales_kpis", "sales_summary", "sales_trend",
    "sold_lines", "table_occupancy", "top_items", "top_menu",
]


def payment_mix(db: PosTables, start=None, end=None) -> DataFrame:
    """Completed payments per day and payment method: count and amount taken."""
    s, e = _period(start, end)
    pays = db.pos_payments.filter(in_period("created_at", s, e) & (norm_status("payment_status") == "completed"))
    return (
        pays.groupBy(F.to_date("created_at").alias("date"), norm_enum("payment_method").alias("payment_method"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("payments"), sum_money("amount").alias("amount"))
        .orderBy("date", "payment_method")
    )


def hourly_sales(db: PosTables, start=None, end=None) -> DataFrame:
    """Sold orders, revenue and average ticket per hour of the day over the period (the peaks)."""
    s, e = _period(start, end)
    orders = db.pos_orders.filter(in_period("created_at", s, e) & is_sold())
    per_hour = orders.groupBy(F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), sum_money("total").alias("revenue"),
    )
    return per_hour.select(
        "hour", "orders", "revenue",
        F.round(F.col("revenue") / F.col("orders"), 2).cast("decimal(20,2)").alias("average_ticket"),
    ).orderBy("hour")


def cashier_performance(db: PosTables, start=None, end=None) -> DataFrame:
    """Sold orders, revenue and average ticket per staff member who took them; unknown creators kept."""
    s, e = _period(start, end)
    orders = db.pos_orders.filter(in_period("created_at", s, e) & is_sold())
    per_staff = orders.groupBy("created_by").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), sum_money("total").alias("revenue"),
    )
    staff = db.staff.select(F.col("id").alias("created_by"), "full_name", "role")
    return (
        per_staff.join(staff, "created_by", "left")
        .select(
            F.col("created_by").alias("staff_id"), "full_name", "role", "orders", "revenue",
            F.round(F.col("revenue") / F.col("orders"), 2).cast("decimal(20,2)").alias("average_ticket"),
        )
        .orderBy(F.desc("revenue"), "staff_id")
    )
