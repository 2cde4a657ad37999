"""The load job: raw point-of-sale tables to curated, partitioned tables.

Every table is read with its declared schema (a stored type that disagrees
is an error), conformed (renamed columns, defaults, normalised enums) and
written under ``out``. Exact repeated order lines and change-log rows
collapse; nothing else is dropped. Fact tables are partitioned by the day
of their event time; a rebalance before each write lets adaptive execution
split a busy day into several files instead of one oversized task. The
constraint audit is written beside the tables. Each run writes a new version
below ``out`` and, once all its tables are complete, names it the current one,
so a re-run replaces what readers see, a failed run changes nothing, and
readers of the version before are not disturbed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dapur import schemas
from dapur.operators.audit import check_constraints
from dapur.sources.conform import conform
from dapur.sources.tables import PosTables, load_tables

# Fact tables and the time column that names their day partition (lines and payments take their order's day).
DAY_COLUMN = {
    "pos_orders": "created_at",
    "pos_order_lines": "created_at",
    "pos_payments": "created_at",
    "order_changes": "created_at",
}

# One row for each complete run; the latest names the current version.
RUNS_SCHEMA = "version string, finished_at timestamp"

# Keys whose exact repeats collapse; other tables keep every row.
DEDUPE_KEYS = {
    "pos_order_lines": ["order_id", "id"],
    "order_changes": ["order_id", "version"],
}


def curated(db: PosTables, table: str) -> DataFrame:
    """One table conformed and de-duplicated, as it will be written."""
    df = db[table]
    if table in schemas.SNAPSHOT_TABLES:
        df = conform(df, table)
    elif table == "order_changes":
        df = df.withColumn("status", F.translate(F.lower(F.trim("status")), " ", "_"))
    if table in DEDUPE_KEYS:
        df = df.dropDuplicates(DEDUPE_KEYS[table])
    return df


def order_days(db: PosTables) -> DataFrame:
    """Each order id with the day it was created (one row per id, whatever the stored repeats)."""
    return db.pos_orders.groupBy(F.col("id").alias("order_id")).agg(F.to_date(F.min("created_at")).alias("day"))


def write_curated(df: DataFrame, path: str, table: str, days: DataFrame | None = None) -> DataFrame:
    """Write one curated table; returns the written rows read back with their schema.

    Lines and payments are partitioned by their order's day (joined from
    ``days``), so a day's orders, lines and payments sit in matching partitions.
    """
    if table in ("pos_order_lines", "pos_payments") and days is not None:
        df = df.join(days, "order_id", "left").select(*df.columns, "day")
        df.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(path)
    elif table in DAY_COLUMN:
        df = df.withColumn("day", F.to_date(DAY_COLUMN[table]))
        df.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def current_version(spark: SparkSession, out: str) -> str:
    """The folder with the tables of the last complete run below ``out``."""
    runs = spark.read.schema(RUNS_SCHEMA).parquet(f"{out.rstrip('/')}/runs")
    return f"{out.rstrip('/')}/versions/{runs.agg(F.max(F.struct('finished_at', 'version'))['version']).first()[0]}"


def ingest_pos_snapshot(spark: SparkSession, location: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Load, conform, de-duplicate, audit and write every table; one count row per table."""
    db = load_tables(spark, location, fmt, strict=True)
    version = uuid.uuid4().hex
    folder = f"{out.rstrip('/')}/versions/{version}"
    counts = []
    for table in schemas.ALL_TABLES:
        path = f"{folder}/{table}"
        rows_out = write_curated(curated(db, table), path, table, order_days(db)).count()
        rows_in = db[table].count()
        counts.append((table, rows_in, rows_out, rows_in - rows_out))
    check_constraints(db).write.mode("errorifexists").parquet(f"{folder}/_constraint_audit")
    spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("finished_at")).write.mode(
        "append").parquet(f"{out.rstrip('/')}/runs")
    return spark.createDataFrame(
        counts, "table_name string, rows_in bigint, rows_out bigint, duplicates_removed bigint"
    )
