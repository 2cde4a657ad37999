"""Data-quality audits: stored constraints, money reconciliation and field checks.

Parquet enforces none of the rules the source database enforced on write,
so they are measured here. Per-table rules that need no shuffle (not-null,
enum domains) are counted in one scan per table; uniqueness and foreign
keys are grouped or anti-joined per column, each with a map-side partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dapur import schemas
from dapur.functions.expr import dedupe_lines, norm_status, parse_ts, sum_money, ts_lit
from dapur.functions.text import (
    age_text,
    clean_display_text,
    day_text,
    email_ok,
    phone_ok,
    rupiah,
    timestamp_round_trips,
)
from dapur.sources.tables import PosTables

# Columns that must be unique besides each table's id.
UNIQUE_COLUMNS = {
    "pos_orders": ["order_number"],
    "pos_payments": ["payment_number"],
    "dining_tables": ["table_number"],
    "staff": ["username", "email"],
    "pos_settings": ["setting_key"],
}

# Columns that are never null (NOT NULL in the source schema).
NOT_NULL_COLUMNS = {
    "menu_categories": ["id", "name"],
    "menu_dishes": ["category_id", "id", "name", "price"],
    "dining_tables": ["capacity", "id", "table_number"],
    "staff": ["email", "full_name", "id", "role", "username"],
    "pos_settings": ["id", "setting_key"],
    "stock_levels": ["current_stock", "id", "item_name", "minimum_stock", "unit"],
    "pos_orders": ["created_at", "id", "order_number", "status", "subtotal", "tax", "total"],
    "pos_order_lines": ["created_at", "id", "menu_item_id", "order_id", "price", "quantity", "subtotal"],
    "pos_payments": ["amount", "created_at", "id", "order_id", "payment_method", "payment_number"],
}

# Foreign keys: (table, column) -> referenced table (by its id).
FOREIGN_KEYS = [
    ("menu_dishes", "category_id", "menu_categories"),
    ("pos_order_lines", "order_id", "pos_orders"),
    ("pos_order_lines", "menu_item_id", "menu_dishes"),
    ("pos_order_lines", "prepared_by", "staff"),
    ("pos_orders", "table_id", "dining_tables"),
    ("pos_orders", "created_by", "staff"),
    ("pos_payments", "order_id", "pos_orders"),
]

# Enum columns and their lower-case domains.
ENUM_COLUMNS = {
    "pos_orders": {"status": schemas.ORDER_STATUSES, "order_type": schemas.ORDER_TYPES},
    "pos_order_lines": {"status": schemas.LINE_STATUSES},
    "pos_payments": {"payment_method": schemas.PAYMENT_METHODS, "payment_status": schemas.PAYMENT_STATUSES},
    "staff": {"role": schemas.STAFF_ROLES},
    "dining_tables": {"status": schemas.TABLE_STATUSES},
    "menu_dishes": {"spicy_level": schemas.SPICY_LEVELS},
}


def _rule_rows(table: str, agg_row: DataFrame, rules: list[str]) -> DataFrame:
    """Turn one wide row of counts into (table_name, rule, violations) rows."""
    return agg_row.unpivot([], rules, "rule", "violations").select(
        F.lit(table).alias("table_name"), "rule", F.col("violations").cast("bigint")
    )


def _scan_rules(db: PosTables, table: str) -> DataFrame:
    """Not-null, enum and foreign-key rules of one table in a single pass.

    Each parent's ids are reduced to distinct keys and left-joined, so a
    child row is never multiplied; dimension parents are broadcast by the
    planner, the orders parent is joined on its shuffled id.
    """
    df = db[table]
    exprs, names = [], []
    for c in NOT_NULL_COLUMNS.get(table, []):
        names.append(f"not_null:{c}")
        exprs.append(F.count_if(F.col(c).isNull()))
    for c, dom in ENUM_COLUMNS.get(table, {}).items():
        names.append(f"enum:{c}")
        exprs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*dom)))
    for child, c, parent in FOREIGN_KEYS:
        if child != table:
            continue
        keys = db[parent].select(F.col("id").alias(f"_fk_{c}")).distinct().withColumn(f"_hit_{c}", F.lit(True))
        df = df.join(keys, F.col(c) == F.col(f"_fk_{c}"), "left")
        names.append(f"orphan:{c}")
        exprs.append(F.count_if(F.col(c).isNotNull() & F.col(f"_hit_{c}").isNull()))
    return _rule_rows(table, df.agg(*[e.cast("bigint").alias(n) for e, n in zip(exprs, names)]), names)


def _unique_rules(db: PosTables, table: str) -> DataFrame:
    """Rows whose non-null value of a unique column also occurs in another row.

    All unique columns of the table are checked with one shuffle: each row
    emits (column, value) pairs that are counted together.
    """
    cols = ["id", *UNIQUE_COLUMNS.get(table, [])]
    pairs = db[table].select(F.explode(F.array(*[
        F.struct(F.lit(f"unique:{c}").alias("rule"), F.col(c).cast("string").alias("v")) for c in cols
    ])).alias("p")).select("p.rule", "p.v").filter(F.col("v").isNotNull())
    repeated = (
        pairs.groupBy("rule", "v").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        .groupBy("rule").agg(F.sum("n").alias("violations"))
    )
    rules = db.spark.createDataFrame([(f"unique:{c}",) for c in cols], "rule string")
    return rules.join(repeated, "rule", "left").select(
        F.lit(table).alias("table_name"), "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


def check_constraints(db: PosTables) -> DataFrame:
    """One row per (table, rule) with its violation count, zeros included."""
    parts: list[DataFrame] = []
    for table in schemas.SNAPSHOT_TABLES:
        parts.append(_scan_rules(db, table))
        parts.append(_unique_rules(db, table))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_order_totals(db: PosTables) -> DataFrame:
    """Orders whose subtotal disagrees with their lines or whose total with its parts.

    Repeated lines collapse map-side before the shuffle; the per-order sums
    then meet the orders in one join on the order id.
    """
    lines = db.pos_order_lines.select("id", "order_id", "subtotal")
    per_order = dedupe_lines(lines).groupBy("order_id").agg(F.sum("subtotal").alias("line_subtotal"))
    orders = db.pos_orders.select(F.col("id").alias("order_id"), "subtotal", "tax", "service_charge", "total")
    zero = F.lit(0).cast("decimal(10,2)")
    joined = orders.join(per_order, "order_id", "left")
    line_subtotal = F.coalesce("line_subtotal", F.lit(0)).cast("decimal(20,2)")
    parts = F.coalesce("subtotal", zero) + F.coalesce("tax", zero) + F.coalesce("service_charge", zero)
    out = joined.select(
        "order_id", "subtotal", line_subtotal.alias("line_subtotal"),
        (F.coalesce("subtotal", zero) - line_subtotal).cast("decimal(20,2)").alias("subtotal_diff"),
        (F.coalesce("total", zero) - parts).cast("decimal(20,2)").alias("parts_diff"),
    )
    return out.filter((F.col("subtotal_diff") != 0) | (F.col("parts_diff") != 0))


def reconcile_payments(db: PosTables) -> DataFrame:
    """Settlement issues per order: unpaid completed, paid cancelled, double paid, wrong amount,
    and payments of unknown orders."""
    done = norm_status("payment_status") == "completed"
    pays = db.pos_payments.groupBy("order_id").agg(
        F.count_if(done).cast("bigint").alias("paid"),
        sum_money(F.when(done, F.col("amount"))).alias("paid_amount"),
    )
    orders = db.pos_orders.select(
        F.col("id").alias("order_id"), norm_status("status").alias("status"), "total",
        F.lit(True).alias("known"),
    )
    j = orders.join(pays, "order_id", "full_outer")
    paid = F.coalesce("paid", F.lit(0)).cast("bigint")
    amount = F.coalesce("paid_amount", F.lit(0)).cast("decimal(20,2)")
    known = F.col("known").isNotNull()
    issues = F.array(
        F.when(known & (F.col("status") == "completed") & (paid == 0), F.lit("unpaid_completed")),
        F.when(known & (F.col("status") == "cancelled") & (paid > 0), F.lit("paid_cancelled")),
        F.when(known & (paid > 1), F.lit("multiple_payments")),
        F.when(known & (paid > 0) & (F.abs(amount - F.col("total")) > F.lit(0.01).cast("decimal(3,2)")),
               F.lit("amount_mismatch")),
        F.when(~known, F.lit("unknown_order")),
    )
    return (
        j.select("order_id", "total", paid.alias("paid"), amount.alias("paid_amount"),
                 F.explode(F.array_compact(issues)).alias("issue"))
        .select("order_id", "issue", "total", "paid", "paid_amount")
    )


def audit_fields(db: PosTables) -> DataFrame:
    """Per order: whether the customer phone and the stored creation time are valid."""
    return db.pos_orders.select(
        "id", "customer_phone", phone_ok("customer_phone").alias("phone_ok"),
        timestamp_round_trips("created_at").alias("created_at_ok"),
    )


def audit_staff_contacts(db: PosTables) -> DataFrame:
    """Per staff member: whether the phone and the email are valid."""
    return db.staff.select(
        "id", "phone", phone_ok("phone").alias("phone_ok"), "email", email_ok("email").alias("email_ok"),
    )


def clean_text(db: PosTables, columns: tuple[str, ...] = ("customer_name", "notes")) -> DataFrame:
    """Customer names and notes cleaned for display."""
    return db.pos_orders.select("id", *[clean_display_text(c).alias(c) for c in columns])


def format_report(db: PosTables, as_of=None) -> DataFrame:
    """Orders with rupiah totals, day/month/year dates and Indonesian relative ages."""
    now = ts_lit(parse_ts(as_of, "2026-06-30 21:00:00"))
    return db.pos_orders.select(
        "id",
        rupiah("total").alias("total_text"),
        day_text("created_at", with_time=True).alias("created_text"),
        day_text("completed_at").alias("completed_text"),
        age_text("created_at", now).alias("age_text"),
    )
