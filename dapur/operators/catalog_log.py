"""Catalog requests in time order: each sees the menu, tables and staff as earlier ones left them.

Whether a request is accepted depends on rows that earlier requests added,
changed or deleted. The catalog is therefore kept as a history: every value
that a decision looks up has a period in which it held. All requests are
decided against the history at once, which changes the history, and so on
until no decision changes. A decision only depends on earlier requests, so each
pass settles at least the next one, and usually all: the number of passes is
the length of the longest chain of requests that depend on one another. The
result equals applying the requests one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dapur import schemas
from dapur.functions.expr import norm_status
from dapur.functions.ranking import bucketed_rank
from dapur.runtime import cut_lineage
from dapur.schemas import PATCHABLE, TARGET_TABLE
from dapur.sources.menu_csv import import_menu_csv
from dapur.sources.requests import body_money, body_text, folded, is_json_object, json_field, json_integer, patched_value
from dapur.sources.tables import PosTables

_ROW = ["request_id", "line_no"]
_FACT = "array<struct<kind:string,value:string>>"
_VALUES = "map<string,string>"
_MOMENT = "struct<at:timestamp_ntz,request_id:bigint>"
# The values that no two rows may share, and why a request that repeats one is refused.
_UNIQUE = {"table_number": "duplicate_table_number", "username": "duplicate_username", "email": "duplicate_email"}
_UNKNOWN = {"categories": "unknown_category", "menu_items": "unknown_dish", "tables": "unknown_table"}


@dataclass
class CatalogDay:
    """``requests`` has one decision per request; ``log`` also splits uploads into their lines; ``db`` is the catalog afterwards."""

    requests: DataFrame
    log: DataFrame
    db: PosTables


def _facts(**values: Column) -> Column:
    return F.filter(F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items()]),
                    lambda fact: fact["value"].isNotNull())


def _values(**values: Column | str | int | bool) -> Column:
    """A map from column to new value as text, without nulls."""
    pairs = [F.struct(F.lit(name), (value if isinstance(value, Column) else F.lit(value)).cast("string").alias("v")) for name, value in values.items()]
    return F.map_from_entries(F.filter(F.array(*pairs), lambda pair: pair["v"].isNotNull()))


def _requests(db: PosTables) -> DataFrame:
    """Every request with what it asks for and the reasons against it that don't depend on other requests.

    ``first``, ``middle`` and ``last`` are such reasons by their place among those that do.
    """
    target, op = F.col("target"), F.col("op")
    on = lambda t, o: (target == t) & (op == o)
    number, price = body_text("table_number"), body_money("price").try_cast(schemas.MONEY)
    username, email = body_text("username"), body_text("email")
    table_status = F.coalesce(norm_status(body_text("status")), F.lit("available"))
    role = F.coalesce(norm_status(body_text("role")), F.lit("cashier"))
    capacity = json_integer("body", "capacity").try_cast("int")
    available = json_field("body", "is_available")
    patch, fields, bad = {}, F.lit(None).cast("array<string>"), F.lit(False)
    for name, kinds in PATCHABLE.items():
        raw = {f: json_field("body", f) for f in kinds}
        patch[name] = {f: patched_value(raw[f], f, kind) for f, kind in kinds.items()}
        fields = F.when(on(name, "patch"), F.array_compact(F.array(*[F.when(raw[f].isNotNull(), F.lit(f)) for f in kinds]))).otherwise(fields)
        wrong = [raw[f].isNotNull() & patch[name][f].isNull() for f in kinds]
        bad = F.when(on(name, "patch"), F.exists(F.array(*wrong), lambda x: x)).otherwise(bad)
    handled = F.lit(False)
    for name in PATCHABLE:
        handled = handled | ((target == name) & op.isin("add", "patch", "delete"))
    handled = F.coalesce(handled | on("users", "add") | on("menu_items", "import"), F.lit(False))
    first = (
        F.when(~handled, "unknown_action").when(~is_json_object("body"), "bad_body")
        .when(op.isin("patch", "delete") & json_integer("body", "id").isNull(), "bad_body")
        .when((on("categories", "add") | on("menu_items", "add")) & body_text("name").isNull(), "missing_name")
        .when(on("tables", "add"), F.when(number.isNull(), "missing_table_number").when(F.coalesce(capacity, F.lit(0)) <= 0, "missing_capacity")
              .when(~table_status.isin(*schemas.TABLE_STATUSES), "bad_status"))
        .when(on("users", "add"), F.when(username.isNull(), "missing_username").when(email.isNull(), "missing_email")
              .when(~role.isin(*schemas.STAFF_ROLES), "bad_role"))
    )
    values = F.when(on("categories", "add"), _values(name=body_text("name"), description=body_text("description"), icon=body_text("icon"),
                                                     sort_order=0, is_active=True))
    values = values.when(on("menu_items", "add"), _values(
        name=body_text("name"), description=body_text("description"), price=price, image_url=body_text("image_url"), is_featured=False,
        is_available=F.coalesce(available.try_cast("boolean"), F.lit(True)), preparation_time=15, spicy_level="none"))
    values = values.when(on("tables", "add"), _values(table_number=number, capacity=capacity, location=body_text("location"), status=table_status,
                                                      qr_code=body_text("qr_code")))
    values = values.when(on("users", "add"), _values(username=username, email=email, full_name=F.coalesce(body_text("full_name"), username),
                                                     role=role, phone=body_text("phone"), is_active=True))
    for name, own in patch.items():
        values = values.when(on(name, "patch"), _values(**{f: v for f, v in own.items() if f != "category_id"}))
    by_id = json_field("body", "category_id").isNotNull()
    is_dish = on("menu_items", "add") | on("menu_items", "patch")
    return db.catalog_requests.withColumn("target", norm_status("target")).withColumn("op", norm_status("op")).filter(
        F.coalesce(~on("settings", "update"), F.lit(True))).select(
        "request_id", F.lit(0).alias("line_no"), "at", "target", "op", json_integer("body", "id").alias("id"), first.alias("first"),
        F.when(op == "patch", F.when(F.size(fields) == 0, "no_fields").when(bad, "bad_value")).alias("middle"),
        F.when(on("menu_items", "add") & (price.isNull() | (price < 0)), "bad_price").alias("last"),
        fields.alias("fields"), values.cast(_VALUES).alias("values"),
        (on("menu_items", "add") | (is_dish & by_id)).alias("needs_category"),
        F.when(is_dish & by_id, json_integer("body", "category_id")).alias("category_id"),
        F.when(on("menu_items", "add") & ~by_id, folded(body_text("category"))).alias("category_name"))


def _uploaded_lines(db: PosTables, requests: DataFrame) -> DataFrame:
    """The lines of uploaded menu files as requests of their own; their categories are looked up later."""
    lines = import_menu_csv(db)
    static = F.when(F.col("reject_reason") != "unknown_category", F.col("reject_reason"))
    return lines.join(requests.filter(F.col("op") == "import").select("request_id", "at"), "request_id").select(
        "request_id", "line_no", "at", F.lit("menu_items").alias("target"), F.lit("import").alias("op"), F.lit(None).cast("bigint").alias("id"),
        static.alias("first"), F.lit(None).cast("string").alias("middle"), F.lit(None).cast("string").alias("last"),
        F.lit(None).cast("array<string>").alias("fields"),
        _values(name=F.col("name"), description=F.col("description"), price=F.col("price"), is_featured=False, is_available=True,
                preparation_time=15, spicy_level="none").alias("values"),
        F.lit(True).alias("needs_category"), F.lit(None).cast("bigint").alias("category_id"), F.lower("category").alias("category_name"))


def _with_new_ids(db: PosTables, log: DataFrame) -> DataFrame:
    """Reserve an id for every row that the log asks to add, in time order, whether it is accepted or not."""
    adds = log.filter(F.col("op").isin("add", "import") & F.col("target").isin(*TARGET_TABLE)).select("target", "at", *_ROW)
    tops = [db[TARGET_TABLE[t]].agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top")).select(F.lit(t).alias("target"), "_top")
            for t in (*PATCHABLE, "users")]
    top = tops[0].union(tops[1]).union(tops[2]).union(tops[3])
    new = bucketed_rank(adds, ["at"], _ROW, partition=["target"], name="_nth").join(top, "target").select(
        *_ROW, (F.col("_top") + F.col("_nth")).alias("_new_id"))
    return log.join(new, _ROW, "left").withColumn("id", F.coalesce("_new_id", "id")).drop("_new_id")


def _stored_facts(db: PosTables) -> DataFrame:
    """What the stored catalog says before any request: one row per fact, with no moment of its own."""
    rows = [
        db.menu_categories.select(F.lit("categories").alias("target"), "id", _facts(category_name=F.coalesce(folded(F.col("name")), F.lit(""))).alias("sets")),
        db.menu_dishes.select(F.lit("menu_items"), "id", _facts(dish_category=F.coalesce(F.col("category_id"), F.lit(-1)).cast("string"))),
        db.dining_tables.select(F.lit("tables"), "id", _facts(table_number=F.coalesce(folded(F.col("table_number")), F.lit("")))),
        db.staff.select(F.lit("users"), "id", _facts(username=folded(F.col("username")), email=folded(F.col("email")))),
    ]
    facts = rows[0].union(rows[1]).union(rows[2]).union(rows[3])
    return facts.select("target", "id", F.lit(None).cast(_MOMENT).alias("moment"), F.explode("sets").alias("fact")).select(
        "target", "id", "moment", "fact.*").distinct()


def _sets(log: DataFrame) -> Column:
    """The facts that a request sets if it is accepted; a dish's category is known only once it is looked up."""
    value = lambda name: folded(F.col("values")[name])
    return (F.when(F.col("target") == "categories", _facts(category_name=value("name")))
            .when(F.col("target") == "menu_items", _facts(dish_category=F.col("category").cast("string")))
            .when(F.col("target") == "tables", _facts(table_number=value("table_number")))
            .otherwise(_facts(username=value("username"), email=value("email")))).cast(_FACT)


def _history(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Every fact with the requests since and until which it holds, given which requests were accepted."""
    ok = log.filter("accepted")
    set_now = ok.filter(F.col("op") != "delete").select("target", "id", "moment", F.explode(_sets(log)).alias("fact")).select(
        "target", "id", "moment", "fact.*")
    ended = ok.filter(F.col("op") == "delete").groupBy("target", "id").agg(F.min("moment").alias("_ended"))
    following = F.lead("moment").over(Window.partitionBy("target", "id", "kind").orderBy(F.col("moment").asc_nulls_first()))
    return stored.union(set_now).withColumn("_next", following).join(ended, ["target", "id"], "left").select(
        "target", F.col("id").alias("holder"), "kind", "value", F.col("moment").alias("since"), F.least("_next", "_ended").alias("until"))


def _holds() -> Column:
    return F.coalesce(F.col("since") < F.col("moment"), F.lit(True)) & F.coalesce(F.col("until") >= F.col("moment"), F.lit(True))


def _dishes_left(history: DataFrame, log: DataFrame) -> DataFrame:
    """How many dishes a category has when a request wants to delete it: a running sum of arrivals and departures."""
    asked = log.filter((F.col("op") == "delete") & (F.col("target") == "categories") & F.col("id").isNotNull()).select(
        *_ROW, F.col("id").cast("string").alias("value"), "moment")
    dishes = history.filter((F.col("kind") == "dish_category") & F.coalesce(F.col("since") < F.col("until"), F.lit(True))).join(
        asked.select("value").distinct(), "value", "left_semi")
    moves = dishes.select("value", F.col("since").alias("moment"), F.lit(1).alias("n")).union(
        dishes.filter(F.col("until").isNotNull()).select("value", "until", F.lit(-1))).groupBy("value", "moment").agg(F.sum("n").alias("n"))
    none = F.lit(None)
    both = moves.select(none.cast("bigint").alias("request_id"), none.cast("int").alias("line_no"), "value", "moment", "n").union(
        asked.select(*_ROW, "value", "moment", F.lit(0)))
    so_far = F.sum("n").over(Window.partitionBy("value").orderBy(F.col("moment").asc_nulls_first()))
    return both.withColumn("item_count", so_far).filter(F.col("request_id").isNotNull()).select(*_ROW, "item_count")


def _decide(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Decide every request against the history that the last decisions make."""
    log = log.drop("reject_reason", "item_count", "changed")
    history = _history(stored, log)
    known = log.filter(F.col("op").isin("patch", "delete")).select(*_ROW, "target", F.col("id").alias("holder"), "moment").join(
        history, ["target", "holder"]).filter(_holds()).select(*_ROW, F.lit(True).alias("_known")).distinct()
    categories = history.filter(F.col("kind") == "category_name").select("holder", "value", "since", "until")
    wanted = log.filter("needs_category").select(*_ROW, "moment", "category_id", "category_name")
    by_id = wanted.join(categories, F.col("category_id") == F.col("holder")).filter(_holds()).select(*_ROW, "holder")
    by_name = wanted.join(categories, F.col("category_name") == F.col("value")).filter(_holds()).select(*_ROW, "holder")
    category = by_id.union(by_name).groupBy(*_ROW).agg(F.min("holder").alias("_category"))
    taken = log.filter(F.col("op").isin("add", "patch")).select(*_ROW, "id", "moment", F.explode(_sets(log)).alias("fact")).select(
        *_ROW, "id", "moment", "fact.*").filter(F.col("kind").isin(*_UNIQUE)).join(history, ["kind", "value"]).filter(
        _holds() & (F.col("holder") != F.col("id"))).groupBy(*_ROW).agg(*[F.max(F.col("kind") == kind).alias(f"_{kind}") for kind in _UNIQUE])
    joined = log
    for found in (known, category, taken, _dishes_left(history, log)):
        joined = joined.join(found, _ROW, "left")
    unknown = F.when(F.col("op") == "patch", "unknown_id")
    for target, reason in _UNKNOWN.items():
        unknown = unknown.when(F.col("target") == target, reason)
    reasons = [
        F.col("first"), F.when(F.col("op").isin("patch", "delete") & F.col("_known").isNull(), unknown), F.col("middle"),
        F.when(F.col("needs_category") & F.col("_category").isNull(), "unknown_category"), F.col("last"),
        *[F.when(F.col(f"_{kind}"), reason) for kind, reason in _UNIQUE.items()],
        F.when(F.col("item_count") > 0, "has_items"),
    ]
    now = joined.withColumn("reject_reason", F.coalesce(*reasons))
    accepted = F.col("reject_reason").isNull()
    changed = (accepted != F.col("accepted")) | ~F.col("_category").eqNullSafe(F.col("category"))
    return now.withColumn("changed", changed).select(
        *[c for c in log.columns if c not in ("accepted", "category")],
        accepted.alias("accepted"), F.col("_category").alias("category"), "reject_reason", "item_count", "changed")


def _after(db: PosTables, target: str, log: DataFrame) -> DataFrame:
    """The target's table after all accepted requests: added rows, the last value of each changed field, no deleted rows."""
    table = db[TARGET_TABLE[target]]
    ok = log.filter(F.col("accepted") & (F.col("target") == target))
    moved = F.map_concat("values", F.create_map(F.lit("category_id"), F.col("category").cast("string")))
    rows = ok.filter(F.col("op") != "delete").withColumn("values", F.when(F.col("category").isNotNull(), moved).otherwise(F.col("values")))
    names = [f.name for f in table.schema.fields if f.name not in ("id", "created_at", "updated_at")]
    last = lambda name: F.max(F.when(F.col("values")[name].isNotNull(), F.struct("moment", F.col("values")[name].alias("v"))))["v"]
    changes = rows.groupBy(F.col("id").alias("_id")).agg(
        *[last(name).alias(f"_{name}") for name in names], F.min("at").alias("_created_at"), F.max("at").alias("_updated_at"))
    gone = ok.filter(F.col("op") == "delete").select(F.col("id").alias("_gone"))
    joined = table.join(changes, F.col("id") == F.col("_id"), "full")
    own = {"id": F.coalesce("id", "_id"), "created_at": F.coalesce("created_at", "_created_at"), "updated_at": F.coalesce("_updated_at", "updated_at")}
    kinds = {f.name: f.dataType for f in table.schema.fields}
    result = joined.select(*[(own[name] if name in own else F.coalesce(F.col(f"_{name}").cast(kind), F.col(name))).alias(name)
                                         for name, kind in kinds.items()])
    return result.join(gone, F.col("id") == F.col("_gone"), "left_anti")


def apply_catalog_requests(db: PosTables) -> CatalogDay:
    """Apply all catalog requests but settings by (at, request_id).

    ``requests`` has request_id, at, target, op, id, reject_reason (null:
    accepted), ``fields`` that a patch sets, ``item_count`` of a category to
    delete and ``dishes_added`` by an upload, which is refused if it adds none.
    A table can't be deleted while a stored order on it is open.
    """
    requests = cut_lineage(_requests(db))
    log = _with_new_ids(db, requests.filter(F.coalesce(F.col("op") != "import", F.lit(True)) | F.col("first").isNotNull())
                        .unionByName(_uploaded_lines(db, requests)))
    asked = requests.filter((F.col("target") == "tables") & (F.col("op") == "delete")).select(F.col("id").alias("_table")).distinct()
    in_use = db.pos_orders.filter(norm_status("status").isin(*schemas.OPEN_ON_TABLE)).select(F.col("table_id").alias("_table")).join(
        asked, "_table", "left_semi").distinct().withColumn("_open", F.lit("has_open_orders"))
    deletes_table = (F.col("target") == "tables") & (F.col("op") == "delete")
    log = log.join(in_use, deletes_table & (F.col("id") == F.col("_table")), "left").withColumn("middle", F.coalesce("middle", "_open")).drop("_table", "_open")
    stored = cut_lineage(_stored_facts(db))
    log = cut_lineage(log.select(
        "*", F.struct("at", "request_id").alias("moment"), F.coalesce("first", "middle", "last").isNull().alias("accepted"),
        F.lit(None).cast("bigint").alias("category")))
    while True:
        log = cut_lineage(_decide(stored, log))
        if log.filter("changed").isEmpty():
            break
    added = log.filter((F.col("op") == "import") & F.col("accepted")).groupBy("request_id").agg(F.count(F.lit(1)).alias("dishes_added"))
    decided = log.filter("line_no = 0").select("request_id", "reject_reason", "item_count", F.col("id").alias("_id"))
    is_upload = F.col("op") == "import"
    outcome = requests.select("request_id", "at", "target", "op", "fields").join(decided, "request_id", "left").join(added, "request_id", "left").select(
        "request_id", "at", "target", "op", F.when(~is_upload, F.col("_id")).alias("id"),
        F.coalesce("reject_reason", F.when(is_upload & F.col("dishes_added").isNull(), "no_valid_line")).alias("reject_reason"),
        F.when(F.col("reject_reason").isNull(), F.col("fields")).alias("fields"), "item_count", "dishes_added")
    return CatalogDay(outcome, log, db.replace(**{TARGET_TABLE[t]: _after(db, t, log) for t in (*PATCHABLE, "users")}))
