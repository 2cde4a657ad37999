"""Catalog changes: menu dishes, categories, dining tables, staff and settings.

Catalog requests carry JSON bodies. Fields are read with JSON path
expressions on the executors, checked against the (small, fixed-size)
dimension tables with joins, and ordered per key by (at, request_id) so
that the outcome equals applying the requests one after another.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dapur import schemas
from dapur.functions.expr import dedupe_lines, norm_status
from dapur.operators.batch import BatchChange, first_per_key, next_ids, with_values
from dapur.operators.catalog_log import apply_catalog_requests
from dapur.sources.requests import body_money, body_text, catalog_of, folded, is_json_object, json_field, json_integer
from dapur.sources.tables import PosTables

def _quarantine(decided: DataFrame) -> DataFrame:
    return decided.filter(F.col("reject_reason").isNotNull()).select("request_id", "at", "reject_reason")


def _category_keys(db: PosTables) -> tuple[DataFrame, DataFrame]:
    by_id = db.menu_categories.select(F.col("id").alias("_cid"), F.lit(True).alias("_cat_known"))
    by_name = (
        db.menu_categories.groupBy(F.lower(F.trim("name")).alias("_cname"))
        .agg(F.min("id").alias("_name_id"))
    )
    return by_id, by_name


def add_menu_items(db: PosTables) -> BatchChange:
    """Validate add requests for dishes and build the appended menu rows."""
    reqs = catalog_of(db, "menu_items", "add").withColumn("_ok", is_json_object("body"))
    by_id, by_name = _category_keys(db)
    has_id = json_field("body", "category_id").isNotNull()
    avail = json_field("body", "is_available")
    read = reqs.select(
        "request_id", "at", "_ok", has_id.alias("_has_id"),
        body_text("name").alias("name"), json_integer("body", "category_id").alias("_cid"),
        F.lower(body_text("category")).alias("_cname"), body_money("price").alias("_price"),
        F.when(avail.isNull(), F.lit(True)).otherwise(avail.try_cast("boolean")).alias("is_available"),
        body_text("description").alias("description"), body_text("image_url").alias("image_url"),
    )
    j = read.join(by_id, "_cid", "left").join(by_name, "_cname", "left")
    category_id = F.when(F.col("_has_id"), F.when(F.col("_cat_known"), F.col("_cid"))).otherwise(F.col("_name_id"))
    decided = j.select(
        "request_id", "at", "name", category_id.alias("category_id"),
        F.col("_price").try_cast(schemas.MONEY).alias("price"), "is_available", "description", "image_url",
        F.when(~F.col("_ok"), F.lit("bad_body"))
        .when(F.col("name").isNull(), F.lit("missing_name"))
        .when(category_id.isNull(), F.lit("unknown_category"))
        .when(F.col("_price").try_cast(schemas.MONEY).isNull() | (F.col("_price") < 0), F.lit("bad_price"))
        .alias("reject_reason"),
    )
    result = decided.select("request_id", "reject_reason", "name", "category_id", "price", "is_available")
    ok = next_ids(decided.filter(F.col("reject_reason").isNull()), db.menu_dishes)
    new_dishes = ok.select(
        F.col("new_id").alias("id"), "category_id", "name", "description", "price",
        F.lit(None).cast(schemas.MONEY).alias("cost_price"), "image_url",
        F.coalesce("is_available", F.lit(True)).alias("is_available"), F.lit(False).alias("is_featured"),
        F.lit(15).alias("preparation_time"), F.lit(None).cast("int").alias("stock_quantity"),
        F.lit(None).cast("int").alias("calories"), F.lit("none").alias("spicy_level"),
        F.col("at").alias("created_at"), F.col("at").alias("updated_at"),
    )
    return BatchChange(result, {"menu_dishes": new_dishes, "quarantine": _quarantine(decided)})


def _delete_requests(db: PosTables, target: str) -> DataFrame:
    reqs = catalog_of(db, target, "delete")
    return reqs.select(
        "request_id", "at",
        F.when(is_json_object("body"), json_integer("body", "id")).alias("target_id"),
    )


def _first_flag(reqs: DataFrame) -> DataFrame:
    first = first_per_key(reqs.filter(F.col("target_id").isNotNull()), "target_id")
    return reqs.join(first, "target_id", "left").withColumn(
        "_is_first", F.col("request_id") == F.col("_first_request")
    )


def delete_categories(db: PosTables) -> BatchChange:
    """Delete categories without dishes; refusals carry the dish count."""
    reqs = _first_flag(_delete_requests(db, "categories"))
    counts = db.menu_dishes.groupBy(F.col("category_id").alias("target_id")).agg(F.count(F.lit(1)).alias("_n"))
    known = db.menu_categories.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    j = reqs.join(counts, "target_id", "left").join(known, "target_id", "left")
    n = F.coalesce("_n", F.lit(0)).cast("bigint")
    decided = j.select(
        "request_id", "at", F.col("target_id").alias("category_id"), n.alias("item_count"),
        F.when(F.col("target_id").isNull(), F.lit("bad_body"))
        .when(F.col("_known").isNull(), F.lit("unknown_category"))
        .when(n > 0, F.lit("has_items"))
        .when(~F.col("_is_first"), F.lit("unknown_category"))
        .alias("reject_reason"),
    )
    deleted = decided.filter(F.col("reject_reason").isNull()).select(F.col("category_id").alias("id"))
    return BatchChange(
        decided.select("request_id", "category_id", "reject_reason", "item_count"),
        {"menu_categories": db.menu_categories.join(deleted, "id", "left_anti"), "quarantine": _quarantine(decided)},
    )


def delete_menu_items(db: PosTables) -> BatchChange:
    """Delete dishes and, by cascade, their order lines; order totals stay as they were."""
    reqs = _first_flag(_delete_requests(db, "menu_items"))
    known = db.menu_dishes.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    decided = reqs.join(known, "target_id", "left").select(
        "request_id", "at", F.col("target_id").alias("dish_id"),
        F.when(F.col("target_id").isNull(), F.lit("bad_body"))
        .when(F.col("_known").isNull() | ~F.col("_is_first"), F.lit("unknown_dish"))
        .alias("reject_reason"),
    )
    deleted = decided.filter(F.col("reject_reason").isNull()).select(F.col("dish_id").alias("menu_item_id"))
    removed = (
        dedupe_lines(db.pos_order_lines.select("id", "order_id", "menu_item_id").join(deleted, "menu_item_id", "left_semi"))
        .groupBy(F.col("menu_item_id").alias("dish_id")).agg(F.count(F.lit(1)).alias("_removed"))
    )
    result = decided.join(removed, "dish_id", "left").select(
        "request_id", "dish_id", "reject_reason",
        F.when(F.col("reject_reason").isNull(), F.coalesce("_removed", F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("lines_removed"),
    )
    return BatchChange(result, {
        "menu_dishes": db.menu_dishes.join(deleted.withColumnRenamed("menu_item_id", "id"), "id", "left_anti"),
        "pos_order_lines": db.pos_order_lines.join(deleted, "menu_item_id", "left_anti"),
        "quarantine": _quarantine(decided),
    })


def delete_tables(db: PosTables) -> BatchChange:
    """Delete tables without open orders of any day; their orders lose the table reference."""
    reqs = _first_flag(_delete_requests(db, "tables"))
    known = db.dining_tables.select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
    per_table = db.pos_orders.filter(F.col("table_id").isNotNull()).groupBy(F.col("table_id").alias("target_id")).agg(
        F.count_if(norm_status("status").isin(*schemas.OPEN_ON_TABLE)).alias("_open"),
        F.count(F.lit(1)).alias("_orders"),
    )
    decided = reqs.join(known, "target_id", "left").join(per_table, "target_id", "left").select(
        "request_id", "at", F.col("target_id").alias("table_id"), "_orders",
        F.when(F.col("target_id").isNull(), F.lit("bad_body"))
        .when(F.col("_known").isNull(), F.lit("unknown_table"))
        .when(F.coalesce("_open", F.lit(0)) > 0, F.lit("has_open_orders"))
        .when(~F.col("_is_first"), F.lit("unknown_table"))
        .alias("reject_reason"),
    )
    result = decided.select(
        "request_id", "table_id", "reject_reason",
        F.when(F.col("reject_reason").isNull(), F.coalesce("_orders", F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("orders_detached"),
    )
    deleted = decided.filter(F.col("reject_reason").isNull()).select(F.col("table_id").alias("_gone"))
    orders = db.pos_orders.join(deleted, F.col("table_id") == F.col("_gone"), "left")
    detached = with_values(orders, db.pos_orders.columns, {
        "table_id": F.when(F.col("_gone").isNotNull(), F.lit(None).cast("bigint")).otherwise(F.col("table_id")),
    })
    return BatchChange(result, {
        "dining_tables": db.dining_tables.join(deleted.withColumnRenamed("_gone", "id"), "id", "left_anti"),
        "pos_orders": detached,
        "quarantine": _quarantine(decided),
    })


def _setting_value() -> Column:
    """An update's value as stored text: JSON booleans become '1' or '0', numbers their text."""
    literal = F.regexp_extract("body", r'"setting_value"\s*:\s*(true|false)\s*[,}]', 1)
    return (
        F.when(literal == "true", F.lit("1"))
        .when(literal == "false", F.lit("0"))
        .otherwise(json_field("body", "setting_value"))
    )


def merge_settings(db: PosTables, defaults: DataFrame | Iterable[tuple[str, str, str]] | None = None) -> BatchChange:
    """Insert defaults for absent keys, then apply updates to existing keys (last one wins)."""
    spark = db.spark
    stored = db.pos_settings.select("setting_key", "setting_value", "setting_type")
    if defaults is None:
        defaults = []
    if not isinstance(defaults, DataFrame):
        defaults = spark.createDataFrame(
            list(defaults), "setting_key string, setting_value string, setting_type string"
        )
    added = defaults.dropDuplicates(["setting_key"]).join(stored, "setting_key", "left_anti")
    added = added.withColumn("setting_type", F.coalesce("setting_type", F.lit("string")))
    base = stored.withColumn("_stored", F.lit(True)).unionByName(added.withColumn("_stored", F.lit(False)))
    updates = catalog_of(db, "settings", "update").filter(is_json_object("body")).select(
        "request_id", "at", json_field("body", "setting_key").alias("setting_key"), _setting_value().alias("value"),
    )
    last = updates.groupBy("setting_key").agg(
        F.max(F.struct("at", "request_id", "value")).alias("_last")
    )
    merged = base.join(last, "setting_key", "left").select(
        "setting_key",
        F.when(F.col("_last").isNotNull(), F.col("_last.value")).otherwise(F.col("setting_value")).alias("value"),
        "setting_type", "setting_value", "_stored",
    )
    result = merged.select(
        "setting_key", F.col("value").alias("setting_value"), "setting_type",
        F.when(F.col("_stored"), ~F.col("value").eqNullSafe(F.col("setting_value")))
        .otherwise(F.col("value").isNotNull()).alias("changed"),
    )
    # Inserted defaults take the ids after the highest one; the list of defaults is short.
    top = db.pos_settings.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    new = added.crossJoin(top).select(
        "setting_key", (F.col("_top") + F.row_number().over(Window.orderBy("setting_key"))).alias("_new_id"))
    written = result.select("setting_key", F.col("setting_value").alias("_v"), F.col("setting_type").alias("_type"))
    settings = db.pos_settings.join(written, "setting_key", "right").join(new, "setting_key", "left")
    keys = base.select("setting_key", F.lit(True).alias("_known"))
    asked = catalog_of(db, "settings", "update").select(
        "request_id", is_json_object("body").alias("_ok"), json_field("body", "setting_key").alias("setting_key"))
    requests = asked.join(keys, "setting_key", "left").select("request_id", F.when(~F.col("_ok"), F.lit("bad_body")).when(
        F.col("_known").isNull(), F.lit("unknown_setting")).alias("reject_reason"))
    return BatchChange(result, {
        "requests": requests,
        "pos_settings": with_values(settings, db.pos_settings.columns, {
            "id": F.coalesce("id", "_new_id"), "setting_value": F.col("_v"), "setting_type": F.col("_type")}),
    })


def _with_first(df: DataFrame, key: str, flag: str, eligible: Column) -> DataFrame:
    """Add ``flag``: 1 for the first eligible request (by at, request_id) of its key, 2 for others.

    Requests refused for another reason reserve nothing.

    The first request per key is a grouped minimum, so many requests on one
    key never gather in one task.
    """
    first = first_per_key(df.filter(F.col(key).isNotNull() & F.coalesce(eligible, F.lit(False))), key)
    return df.join(first, key, "left").withColumn(
        flag, F.when(F.col("request_id") == F.col("_first_request"), 1).otherwise(2)
    ).drop("_first_request")


def add_dimension_rows(db: PosTables) -> BatchChange:
    """Append categories, dining tables and staff from add requests.

    Categories need a name. Tables need a capacity and an unused table
    number (default status available). Staff need an unused username and
    email (compared trimmed and case-folded; default role cashier). Within
    the batch, the first request for a number, username or email wins.
    """
    parts = []
    tables_out = {}
    # Categories.
    cats = catalog_of(db, "categories", "add").withColumn("_ok", is_json_object("body")).select(
        "request_id", "at", "_ok", body_text("name").alias("name"), body_text("description").alias("description"),
        body_text("icon").alias("icon"),
    )
    cats = cats.withColumn(
        "reject_reason",
        F.when(~F.col("_ok"), F.lit("bad_body")).when(F.col("name").isNull(), F.lit("missing_name")),
    )
    new_cats = next_ids(cats.filter(F.col("reject_reason").isNull()), db.menu_categories)
    tables_out["menu_categories"] = new_cats.select(
        F.col("new_id").alias("id"), "name", "description", "icon", F.lit(0).alias("sort_order"),
        F.lit(True).alias("is_active"), F.col("at").alias("created_at"), F.col("at").alias("updated_at"),
    )
    parts.append(cats.join(new_cats.select("request_id", "new_id"), "request_id", "left")
                 .select("request_id", F.lit("categories").alias("target"), "reject_reason", "new_id", "at"))
    # Dining tables.
    tabs = catalog_of(db, "tables", "add").withColumn("_ok", is_json_object("body")).select(
        "request_id", "at", "_ok", body_text("table_number").alias("table_number"),
        json_integer("body", "capacity").cast("int").alias("capacity"), body_text("location").alias("location"),
        F.coalesce(norm_status(body_text("status")), F.lit("available")).alias("status"), body_text("qr_code").alias("qr_code"),
    )
    used = db.dining_tables.select(folded(F.col("table_number")).alias("_key"), F.lit(True).alias("_used")).distinct()
    tabs = tabs.withColumn("_key", folded(F.col("table_number"))).join(used, "_key", "left")
    tabs = _with_first(tabs, "_key", "_rank", F.col("_ok") & (F.col("capacity") > 0) & F.col("status").isin(*schemas.TABLE_STATUSES)
                       & F.col("_used").isNull())
    tabs = tabs.withColumn(
        "reject_reason",
        F.when(~F.col("_ok"), F.lit("bad_body"))
        .when(F.col("table_number").isNull(), F.lit("missing_table_number"))
        .when(F.col("capacity").isNull() | (F.col("capacity") <= 0), F.lit("missing_capacity"))
        .when(~F.col("status").isin(*schemas.TABLE_STATUSES), F.lit("bad_status"))
        .when(F.col("_used").isNotNull() | (F.col("_rank") > 1), F.lit("duplicate_table_number")),
    )
    new_tabs = next_ids(tabs.filter(F.col("reject_reason").isNull()), db.dining_tables)
    tables_out["dining_tables"] = new_tabs.select(
        F.col("new_id").alias("id"), "table_number", "capacity", "location", "status", "qr_code",
        F.col("at").alias("created_at"), F.col("at").alias("updated_at"),
    )
    parts.append(tabs.join(new_tabs.select("request_id", "new_id"), "request_id", "left")
                 .select("request_id", F.lit("tables").alias("target"), "reject_reason", "new_id", "at"))
    # Staff.
    users = catalog_of(db, "users", "add").withColumn("_ok", is_json_object("body")).select(
        "request_id", "at", "_ok", body_text("username").alias("username"), body_text("email").alias("email"),
        body_text("full_name").alias("full_name"), F.coalesce(norm_status(body_text("role")), F.lit("cashier")).alias("role"),
        body_text("phone").alias("phone"),
    )
    for key in ("username", "email"):
        taken = db.staff.select(folded(F.col(key)).alias(f"_{key}"), F.lit(True).alias(f"_{key}_used")).distinct()
        users = users.withColumn(f"_{key}", folded(F.col(key))).join(taken, f"_{key}", "left")
    valid = (F.col("_ok") & F.col("username").isNotNull() & F.col("email").isNotNull() & F.col("role").isin(*schemas.STAFF_ROLES)
             & F.col("_username_used").isNull() & F.col("_email_used").isNull())
    users = _with_first(users, "_username", "_username_rank", valid)
    users = _with_first(users, "_email", "_email_rank", valid & (F.col("_username_rank") == 1))
    users = users.withColumn(
        "reject_reason",
        F.when(~F.col("_ok"), F.lit("bad_body"))
        .when(F.col("username").isNull(), F.lit("missing_username"))
        .when(F.col("email").isNull(), F.lit("missing_email"))
        .when(~F.col("role").isin(*schemas.STAFF_ROLES), F.lit("bad_role"))
        .when(F.col("_username_used").isNotNull() | (F.col("_username_rank") > 1), F.lit("duplicate_username"))
        .when(F.col("_email_used").isNotNull() | (F.col("_email_rank") > 1), F.lit("duplicate_email")),
    )
    new_users = next_ids(users.filter(F.col("reject_reason").isNull()), db.staff)
    tables_out["staff"] = new_users.select(
        F.col("new_id").alias("id"), "username", "email", F.coalesce("full_name", "username").alias("full_name"),
        "role", "phone", F.lit(None).cast("string").alias("avatar"), F.lit(True).alias("is_active"),
        F.lit(None).cast(schemas.TS).alias("last_login"), F.col("at").alias("created_at"),
        F.col("at").alias("updated_at"),
    )
    parts.append(users.join(new_users.select("request_id", "new_id"), "request_id", "left")
                 .select("request_id", F.lit("users").alias("target"), "reject_reason", "new_id", "at"))
    decided = parts[0].unionByName(parts[1]).unionByName(parts[2])
    tables_out["quarantine"] = _quarantine(decided)
    return BatchChange(decided.drop("at"), tables_out)


def patch_dimension(db: PosTables) -> BatchChange:
    """Partial updates of categories, dishes and tables.

    Only the target's allowed fields count; a null or absent field leaves
    the stored value. A patch with no allowed field, an unknown id, or a
    value of the wrong type is refused. Patches apply in (at, request_id)
    order, so the last non-null value of each field wins. A dish can't move to
    an unknown category, nor a table take a number that another table has at that time.
    """
    patches = db.catalog_requests.filter((norm_status("op") == "patch") & norm_status("target").isin(*schemas.PATCHABLE))
    day = apply_catalog_requests(db.replace(catalog_requests=patches))
    tables = {schemas.TARGET_TABLE[target]: day.db[schemas.TARGET_TABLE[target]] for target in schemas.PATCHABLE}
    return BatchChange(day.requests.select("request_id", "target", "id", "reject_reason", "fields"),
                       {**tables, "quarantine": _quarantine(day.requests)})


__all__ = ["add_dimension_rows", "add_menu_items", "delete_categories", "delete_menu_items", "delete_tables",
           "merge_settings", "patch_dimension"]
