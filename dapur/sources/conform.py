"""Bring stored tables to the current schema.

Older deployments stored the creator as ``user_id`` and the dish picture as
``image``; enum values arrive with stray case and spaces; newer columns may
be missing. Conforming is one projection per table, idempotent, and keeps
unknown enum values so that the constraint audit can report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dapur import schemas
from dapur.functions.expr import norm_enum
from dapur.sources.tables import table_path

# Old column name -> current column name, per table.
RENAMED = {
    "pos_orders": {"user_id": "created_by"},
    "menu_dishes": {"image": "image_url"},
}

# Columns whose nulls take the default too; in other columns a null is a value and passes unchanged.
FILLED = {
    "pos_orders": {"order_type", "status", "discount", "service_charge"},
    "menu_dishes": {"is_available", "spicy_level"},
}

# Defaults of columns that a stored table lacks, per table (column -> SQL literal).
DEFAULTS = {
    "pos_orders": {"order_type": "dine_in", "status": "pending", "discount": 0, "service_charge": 0,
                   "subtotal": 0, "tax": 0, "total": 0},
    "menu_dishes": {"is_available": True, "is_featured": False, "preparation_time": 15, "spicy_level": "none"},
    "pos_order_lines": {"quantity": 1, "status": "pending"},
    "dining_tables": {"status": "available"},
    "staff": {"role": "cashier", "is_active": True},
    "menu_categories": {"sort_order": 0, "is_active": True},
    "pos_payments": {"payment_status": "pending"},
    "pos_settings": {"setting_type": "string"},
    "stock_levels": {"current_stock": 0, "minimum_stock": 0},
}

# Enum columns normalised on entry (trim, lower case, spaces to underscores).
ENUMS = {
    "pos_orders": ["order_type", "status"],
    "menu_dishes": ["spicy_level"],
    "pos_order_lines": ["status"],
    "dining_tables": ["status"],
    "staff": ["role"],
    "pos_payments": ["payment_method", "payment_status"],
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the declared columns of ``table``: renamed, defaulted, enums normalised."""
    declared: T.StructType = schemas.ALL_TABLES[table]
    present = set(df.columns)
    for old, new in RENAMED.get(table, {}).items():
        if old in present and new not in present:
            df = df.withColumnRenamed(old, new)
        elif old in present:
            dtype = declared[new].dataType
            df = df.withColumn(new, F.coalesce(F.col(new).cast(dtype), F.col(old).cast(dtype)))
    present = set(df.columns)
    defaults = DEFAULTS.get(table, {})
    enums = set(ENUMS.get(table, []))
    cols = []
    for field in declared.fields:
        name, dtype = field.name, field.dataType
        c = F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)
        if name in enums:
            c = norm_enum(c)
        if name in defaults and (name not in present or name in FILLED.get(table, ())):
            c = F.coalesce(c, F.lit(defaults[name]).cast(dtype))
        if name == "updated_at" and "created_at" in {f.name for f in declared.fields}:
            created = F.col("created_at").cast(dtype) if "created_at" in present else F.lit(None).cast(dtype)
            c = F.coalesce(c, created)
        cols.append(c.alias(name))
    return df.select(*cols)


def conform_orders(df: DataFrame) -> DataFrame:
    return conform(df, "pos_orders")


def conform_dishes(df: DataFrame) -> DataFrame:
    return conform(df, "menu_dishes")


def read_with_old_names(spark: SparkSession, location: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read ``table`` with its declared schema plus the old names of renamed columns.

    Old columns absent from the files read as null, so one reader serves
    both old and current layouts.
    """
    declared: T.StructType = schemas.ALL_TABLES[table]
    extra = [T.StructField(old, declared[new].dataType, True) for old, new in RENAMED.get(table, {}).items()]
    schema = T.StructType(declared.fields + extra)
    return spark.read.schema(schema).format(fmt).load(table_path(location, table, fmt))
