"""Report exports: JSON lines with nested order lines, and CSV reports.

Files are written by the executors, one part per task; nothing is gathered
on the driver. JSON text is written as UTF-8 characters (Spark does not
escape non-ASCII), money keeps its two decimals, and times use the
``yyyy-MM-dd HH:mm:ss`` wall-clock format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dapur import schemas
from dapur.functions.expr import dedupe_lines, in_period, parse_date
from dapur.functions.text import local_text
from dapur.operators.views import empty_like, nested_lines
from dapur.sources.tables import PosTables

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

EXPORT_ITEM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("menu_item_id", T.LongType()),
    T.StructField("menu_name", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", schemas.MONEY),
    T.StructField("subtotal", schemas.MONEY),
    T.StructField("status", T.StringType()),
])
EXPORT_ORDER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_number", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("order_type", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("total", schemas.MONEY),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("created_by_name", T.StringType()),
    T.StructField("table_number", T.StringType()),
    T.StructField("items", T.ArrayType(EXPORT_ITEM)),
])


def orders_for_export(db: PosTables, start=None, end=None) -> DataFrame:
    """Orders of the period in any status, with names and their distinct lines nested by id."""
    s, e = parse_date(start, "2026-06-30"), parse_date(end, "2026-06-30")
    orders = db.pos_orders.filter(in_period("created_at", s, e))
    ids = orders.select(F.col("id").alias("order_id"))
    dishes = db.menu_dishes.select(F.col("id").alias("menu_item_id"), F.col("name").alias("menu_name"))
    lines = dedupe_lines(
        db.pos_order_lines.select("id", "order_id", "menu_item_id", "quantity", "price", "subtotal", "status")
        .join(ids, "order_id", "left_semi")
    ).join(dishes, "menu_item_id", "left")
    items = nested_lines(lines, [f.name for f in EXPORT_ITEM.fields])
    staff = db.staff.select(F.col("id").alias("created_by"), F.col("full_name").alias("created_by_name"))
    tables = db.dining_tables.select(F.col("id").alias("table_id"), "table_number")
    joined = (
        orders.join(items.withColumnRenamed("order_id", "id"), "id", "left")
        .join(staff, "created_by", "left").join(tables, "table_id", "left")
    )
    return joined.select(
        *[f.name for f in EXPORT_ORDER.fields if f.name != "items"],
        empty_like("items", joined).alias("items"),
    )


def export_report_json(db: PosTables, path: str, start=None, end=None) -> str:
    """Write the period's orders as JSON lines into the new folder ``path``; returns the path."""
    (orders_for_export(db, start, end).write.mode("errorifexists")
     .option("timestampNTZFormat", TIME_FORMAT).option("encoding", "UTF-8").json(path))
    return path


def export_json(report: DataFrame, path: str) -> str:
    """Write any report as JSON lines into the new folder ``path``; nested columns stay nested."""
    report.write.mode("errorifexists").option("timestampNTZFormat", TIME_FORMAT).json(path)
    return path


def read_report_json(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report back with its declared schema."""
    return spark.read.schema(EXPORT_ORDER).option("timestampNTZFormat", TIME_FORMAT).json(path)


def export_transactions_csv(db: PosTables, path: str, start=None, end=None) -> str:
    """The period's orders in every status as CSV with a header, newest first."""
    s, e = parse_date(start, "2026-06-01"), parse_date(end, "2026-06-30")
    staff = db.staff.select(F.col("id").alias("created_by"), F.col("full_name").alias("Cashier"))
    tables = db.dining_tables.select(F.col("id").alias("table_id"), F.col("table_number").alias("Table"))
    rows = (
        db.pos_orders.filter(in_period("created_at", s, e))
        .join(staff, "created_by", "left").join(tables, "table_id", "left")
        .orderBy(F.desc("created_at"), F.desc("id"))
        .select(
            F.col("order_number").alias("Order Number"),
            local_text("created_at").alias("Date Time"),
            F.col("customer_name").alias("Customer"), F.col("order_type").alias("Type"),
            F.col("status").alias("Status"), F.col("subtotal").alias("Subtotal"), F.col("tax").alias("Tax"),
            F.col("service_charge").alias("Service"), F.col("total").alias("Total"), "Table", "Cashier",
        )
    )
    _write_csv(rows, path)
    return path


TRANSACTIONS_CSV = T.StructType([
    T.StructField(n, t) for n, t in [
        ("Order Number", T.StringType()), ("Date Time", T.StringType()), ("Customer", T.StringType()),
        ("Type", T.StringType()), ("Status", T.StringType()), ("Subtotal", schemas.MONEY), ("Tax", schemas.MONEY),
        ("Service", schemas.MONEY), ("Total", schemas.MONEY), ("Table", T.StringType()), ("Cashier", T.StringType()),
    ]
])

MENU_PERFORMANCE_CSV = T.StructType([
    T.StructField("Menu Item", T.StringType()), T.StructField("Category", T.StringType()),
    T.StructField("Price", schemas.MONEY), T.StructField("Total Sold", T.LongType()),
    T.StructField("Revenue", schemas.MONEY_SUM),
])


def export_menu_performance_csv(db: PosTables, path: str, start=None, end=None) -> str:
    """Menu performance of the period as CSV with a header, best sellers first."""
    from dapur.operators.reports import menu_performance

    rows = menu_performance(db, start, end).orderBy("position").select(
        F.col("name").alias("Menu Item"), F.col("category").alias("Category"), F.col("price").alias("Price"),
        F.col("total_sold").alias("Total Sold"), F.col("revenue").alias("Revenue"),
    )
    _write_csv(rows, path)
    return path


# Text is written exactly: every field quoted, doubled quotes inside fields, no trimming of
# spaces either way. A missing value is written as an empty unquoted field; Spark reads both it and
# an empty text back as null.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _write_csv(rows: DataFrame, path: str) -> None:
    rows.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with its declared schema, text exactly as written."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)
