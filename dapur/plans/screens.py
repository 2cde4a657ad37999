"""Whole screen requests answered in one result row.

The report page, the dashboard and the kitchen screen each need several
figures at once. Each part is its own lazy plan over one bundle of tables
(one snapshot); the parts are bounded (a one-row aggregate, a top-k, a
day's open orders) and are nested into arrays and cross-joined into a
single row, so nothing large reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dapur.operators import kitchen, reports, views
from dapur.sources.tables import PosTables


def _nest(df: DataFrame, name: str, fields: list[str]) -> DataFrame:
    """All rows of a small result as one sorted array column (sorted by the first field)."""
    return df.agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def sales_report(db: PosTables, start=None, end=None) -> DataFrame:
    """Sales summary, the ten best sellers and orders per status of one period."""
    summary = reports.sales_summary(db, start, end)
    top = _nest(reports.top_items(db, start, end, 10), "top_items",
                ["position", "id", "name", "total_quantity", "total_revenue"])
    by_status = _nest(reports.orders_by_status(db, start, end), "by_status", ["status", "count"])
    return summary.crossJoin(top).crossJoin(by_status)


def dashboard_refresh(db: PosTables, as_of=None) -> DataFrame:
    """Today's figures, the recent sales chart, trailing best sellers and newest orders."""
    stats = reports.dashboard_stats(db, as_of)
    recent = _nest(reports.recent_sales(db, as_of, 7), "recent_sales", ["date", "orders", "revenue"])
    top = _nest(reports.top_menu(db, as_of, 30, 10), "top_menu",
                ["position", "id", "name", "price", "total_sold", "revenue"])
    newest = _nest(views.recent_orders(db, 10), "recent_orders",
                   ["position", "id", "order_number", "status", "total", "created_at"])
    return stats.crossJoin(recent).crossJoin(top).crossJoin(newest)


def kitchen_board_refresh(db: PosTables, as_of=None) -> DataFrame:
    """Today's kitchen counters and the open order cards in display order."""
    stats = kitchen.kitchen_stats(db, as_of)
    cards = kitchen.kitchen_orders(db, as_of).select(
        "position", "id", "order_number", "status", "elapsed_time", "is_late",
        F.size("items").cast("int").alias("line_count"),
    )
    return stats.crossJoin(
        _nest(cards, "orders", ["position", "id", "order_number", "status", "elapsed_time", "is_late", "line_count"])
    )
