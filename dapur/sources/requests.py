"""Request logs: typed new-order requests and catalog request bodies.

Raw JSON bodies become typed columns with ``from_json`` and a declared
schema; nothing is inferred and nothing leaves the executors. A request
that cannot be used keeps what could be read plus a ``reject_reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dapur import schemas
from dapur.functions.expr import norm_enum, norm_status
from dapur.sources.tables import PosTables

ORDER_BODY = T.StructType([
    T.StructField("order_type", T.StringType()),
    T.StructField("table_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_phone", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("created_by", T.LongType()),
    T.StructField("discount", schemas.MONEY),
    T.StructField("items", T.ArrayType(schemas.REQUEST_ITEM)),
])


def is_json_object(body: str | Column) -> Column:
    """True when ``body`` parses as a JSON object (not an array, scalar or broken text)."""
    b = F.col(body) if isinstance(body, str) else body
    return F.coalesce(F.json_object_keys(b).isNotNull(), F.lit(False))


def json_field(body: str | Column, name: str) -> Column:
    """A top-level body field as text (numbers and booleans as their JSON text)."""
    b = F.col(body) if isinstance(body, str) else body
    return F.get_json_object(b, f"$.{name}")


def json_integer(body: str | Column, name: str) -> Column:
    """A top-level field as bigint when it holds an integer (number or digits), else null."""
    v = F.trim(json_field(body, name))
    return F.when(v.rlike(r"^-?[0-9]+$"), v.try_cast("bigint"))


def body_text(name: str) -> Column:
    """A trimmed body field, null when absent or empty."""
    v = F.trim(json_field("body", name))
    return F.when(v != "", v)


def body_money(name: str) -> Column:
    """A body field as an exact number, any numeric notation; null when absent, not numeric or beyond 28 digits."""
    v = F.trim(json_field("body", name))
    return F.when(v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), v.try_cast("decimal(38,10)"))


def folded(c: Column) -> Column:
    return F.lower(F.trim(c))


def patched_value(value: Column, field: str, kind: str) -> Column:
    """A patched value in its column's type, null if it doesn't fit.

    Availability takes any value: false, 0 and empty text mean no, all else yes.
    """
    text = F.trim(value)
    if field == "is_available":
        return F.when(value.isNotNull(), ~text.isin("false", "0", ""))
    if field == "status":
        return F.when(norm_status(value).isin(*schemas.TABLE_STATUSES), norm_status(value))
    return text if kind == "string" else text.try_cast(kind)


def actions_of(db: PosTables, action: str) -> DataFrame:
    """Order actions of one kind (action compared trimmed and lower-cased)."""
    return db.order_actions.filter(norm_status("action") == action)


def catalog_of(db: PosTables, target: str, op: str) -> DataFrame:
    """Catalog requests for one target and operation."""
    return db.catalog_requests.filter((norm_status("target") == target) & (norm_status("op") == op))


def parse_order_requests(db: PosTables) -> DataFrame:
    """Create requests as typed orders with nested items and a reject reason."""
    creates = actions_of(db, "create")
    ok_json = is_json_object("body")
    parsed = creates.select(
        "request_id", "at", ok_json.alias("_ok"),
        F.when(ok_json, F.from_json("body", ORDER_BODY)).alias("b"),
    )
    order_type = norm_enum("b.order_type")
    reason = (
        F.when(~F.col("_ok"), F.lit("malformed_json"))
        .when(F.coalesce(order_type, F.lit("")) == "", F.lit("missing_order_type"))
        .when(F.coalesce(F.size("b.items"), F.lit(0)) <= 0, F.lit("missing_items"))
    )
    return parsed.select(
        "request_id", "at", order_type.alias("order_type"),
        *[F.col(f"b.{c}").alias(c) for c in
          ("table_id", "customer_name", "customer_phone", "notes", "created_by", "discount", "items")],
        reason.alias("reject_reason"),
    )
