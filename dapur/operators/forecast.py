"""How many units of each dish will sell on the days to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dapur.functions.expr import date_lit, dedupe_lines, in_period, is_sold, parse_date
from dapur.sources.tables import PosTables

LEVEL_DAYS, WEEKDAY_DAYS, SHARE_DAYS = 28, 84, 182


def demand_forecast(db: PosTables, as_of=None, days: int = 7) -> DataFrame:
    """Expected units of every menu dish on each of the ``days`` after the date ``as_of``.

    A single dish sells too few units a day to show a weekly rhythm of its own. So the forecast is the restaurant's
    recent daily units (28 days), times how its weekdays differ (12 weeks), times the dish's share of all units (26 weeks).
    Orders after ``as_of`` have no influence, and dishes never sold get 0.
    """
    today = parse_date(as_of, "2026-06-30")
    first = today - dt.timedelta(days=SHARE_DAYS - 1)
    orders = db.pos_orders.filter(in_period("created_at", first, today) & is_sold()).select(
        F.col("id").alias("order_id"), F.to_date("created_at").alias("date"))
    lines = dedupe_lines(db.pos_order_lines.select("id", "order_id", "menu_item_id", "quantity").join(orders, "order_id"))
    sold = lines.groupBy("menu_item_id", "date").agg(F.sum("quantity").alias("units"))
    recent = lambda n: F.when(F.col("date") > date_lit(today - dt.timedelta(days=n)), F.col("units"))
    # At most one row per day of the period is summed here.
    per_day = sold.groupBy("date").agg(F.sum("units").alias("units"))
    level = per_day.agg(F.coalesce(F.sum(recent(LEVEL_DAYS)) / LEVEL_DAYS, F.lit(0.0)).alias("level"), F.sum(recent(WEEKDAY_DAYS)).alias("in_weeks"),
                        F.sum("units").alias("all_units"))
    weekdays = per_day.groupBy(F.dayofweek("date").alias("weekday")).agg(F.sum(recent(WEEKDAY_DAYS)).alias("on_weekday"))
    shares = sold.groupBy(F.col("menu_item_id").alias("dish_id")).agg(F.sum("units").alias("dish_units"))
    ahead = F.explode(F.sequence(date_lit(today + dt.timedelta(days=1)), date_lit(today + dt.timedelta(days=days)))).alias("date")
    expected = F.col("level") * F.try_divide(7 * F.col("on_weekday"), F.col("in_weeks")) * F.try_divide(F.col("dish_units"), F.col("all_units"))
    return (db.menu_dishes.select(F.col("id").alias("dish_id"), ahead).withColumn("weekday", F.dayofweek("date"))
            .join(shares, "dish_id", "left").join(weekdays, "weekday", "left").crossJoin(level)
            .select("date", "dish_id", F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("expected_units")))
