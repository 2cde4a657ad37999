"""Jobs that take a session and a table location and return a result.

Each job loads the tables it needs from ``location`` with their declared
schemas and runs one operator with its default parameters. They are the
units the command line, the scheduler or a notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dapur.operators import audit, catalog, changelog, forecast, guests, kitchen, lifecycle, ordering, reports, views
from dapur.operators.batch import BatchChange
from dapur.runtime import checkpoint_root, configure, work_path
from dapur.plans import ingest, replay, screens, service_day
from dapur.sources import conform, export, menu_csv, requests
from dapur.sources.tables import PosTables, load_tables, table_inventory
from dapur.streaming import changes


def _db(spark: SparkSession, location: str) -> PosTables:
    configure(spark)
    return load_tables(spark, location)


# --- reports -----------------------------------------------------------------

def sales_summary(spark: SparkSession, location: str) -> DataFrame:
    return reports.sales_summary(_db(spark, location))


def orders_by_status(spark: SparkSession, location: str) -> DataFrame:
    return reports.orders_by_status(_db(spark, location))


def sales_trend(spark: SparkSession, location: str) -> DataFrame:
    return reports.sales_trend(_db(spark, location))


def recent_sales(spark: SparkSession, location: str) -> DataFrame:
    return reports.recent_sales(_db(spark, location))


def dashboard_stats(spark: SparkSession, location: str) -> DataFrame:
    return reports.dashboard_stats(_db(spark, location))


def table_occupancy(spark: SparkSession, location: str) -> DataFrame:
    return reports.table_occupancy(_db(spark, location))


def menu_performance(spark: SparkSession, location: str) -> DataFrame:
    return reports.menu_performance(_db(spark, location))


def menu_performance_all_time(spark: SparkSession, location: str) -> DataFrame:
    return reports.menu_performance_all_time(_db(spark, location))


def menu_ranking(spark: SparkSession, location: str) -> DataFrame:
    return reports.menu_ranking(_db(spark, location))


def category_counts(spark: SparkSession, location: str) -> DataFrame:
    return reports.category_counts(_db(spark, location))


def menu_stats(spark: SparkSession, location: str) -> DataFrame:
    return reports.menu_stats(_db(spark, location))


def sales_kpis(spark: SparkSession, location: str) -> DataFrame:
    return reports.sales_kpis(_db(spark, location))


def approx_sales_kpis(spark: SparkSession, location: str) -> DataFrame:
    return reports.approx_sales_kpis(_db(spark, location))


def category_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return reports.category_breakdown(_db(spark, location))


def top_items(spark: SparkSession, location: str) -> DataFrame:
    return reports.top_items(_db(spark, location))


def top_menu(spark: SparkSession, location: str) -> DataFrame:
    return reports.top_menu(_db(spark, location))


# --- views ---------------------------------------------------------------------

def list_menu(spark: SparkSession, location: str) -> DataFrame:
    return views.list_menu(_db(spark, location))


def search_menu(spark: SparkSession, location: str) -> DataFrame:
    return views.search_menu(_db(spark, location))


def search_orders(spark: SparkSession, location: str) -> DataFrame:
    return views.search_orders(_db(spark, location))


def group_settings(spark: SparkSession, location: str) -> DataFrame:
    return views.group_settings(_db(spark, location))


def low_stock(spark: SparkSession, location: str) -> DataFrame:
    return views.low_stock(_db(spark, location))


def order_details(spark: SparkSession, location: str) -> DataFrame:
    return views.order_details(_db(spark, location))


def payment_history(spark: SparkSession, location: str) -> DataFrame:
    return views.payment_history(_db(spark, location))


def payment_for_order(spark: SparkSession, location: str) -> DataFrame:
    return views.payment_for_order(_db(spark, location))


def list_orders(spark: SparkSession, location: str) -> DataFrame:
    return views.list_orders(_db(spark, location))


def list_transactions(spark: SparkSession, location: str) -> DataFrame:
    return views.list_transactions(_db(spark, location))


def recent_orders(spark: SparkSession, location: str) -> DataFrame:
    return views.recent_orders(_db(spark, location))


# --- kitchen and floor -----------------------------------------------------------

def kitchen_stats(spark: SparkSession, location: str) -> DataFrame:
    return kitchen.kitchen_stats(_db(spark, location))


def kitchen_orders(spark: SparkSession, location: str) -> DataFrame:
    return kitchen.kitchen_orders(_db(spark, location))


def kitchen_queue(spark: SparkSession, location: str) -> DataFrame:
    return kitchen.kitchen_queue(_db(spark, location))


def table_board(spark: SparkSession, location: str) -> DataFrame:
    return kitchen.table_board(_db(spark, location))


def table_current_order(spark: SparkSession, location: str) -> DataFrame:
    return kitchen.table_current_order(_db(spark, location))


# --- change log, audits and text ---------------------------------------------------

def current_order_status(spark: SparkSession, location: str) -> DataFrame:
    return changelog.current_order_status(_db(spark, location))


def order_status_as_of(spark: SparkSession, location: str) -> DataFrame:
    return changelog.order_status_as_of(_db(spark, location))


def reconcile_order_totals(spark: SparkSession, location: str) -> DataFrame:
    return audit.reconcile_order_totals(_db(spark, location))


def reconcile_payments(spark: SparkSession, location: str) -> DataFrame:
    return audit.reconcile_payments(_db(spark, location))


def check_constraints(spark: SparkSession, location: str) -> DataFrame:
    return audit.check_constraints(_db(spark, location))


def audit_fields(spark: SparkSession, location: str) -> DataFrame:
    """Order phone and time flags; the staff contact flags are written beside them."""
    db = _db(spark, location)
    audit.audit_staff_contacts(db).write.mode("errorifexists").parquet(work_path(spark, "audit", "staff_contacts"))
    return audit.audit_fields(db)


def clean_text(spark: SparkSession, location: str) -> DataFrame:
    return audit.clean_text(_db(spark, location))


def format_report(spark: SparkSession, location: str) -> DataFrame:
    return audit.format_report(_db(spark, location))


def conform_schema(spark: SparkSession, location: str) -> DataFrame:
    """Write orders and menu conformed to the current schema, old column names accepted; returns the orders."""
    configure(spark)
    out = work_path(spark, "conform_schema")
    for table in ("menu_dishes", "pos_orders"):
        written = conform.conform(conform.read_with_old_names(spark, location, table), table)
        written.write.mode("errorifexists").parquet(f"{out}/{table}")
    return spark.read.schema(written.schema).parquet(f"{out}/pos_orders")


def load_pos_tables(spark: SparkSession, location: str) -> DataFrame:
    configure(spark)
    return table_inventory(load_tables(spark, location, strict=True))


# --- order entry and lifecycle -------------------------------------------------------

def _run_batch(spark: SparkSession, name: str, change: BatchChange) -> DataFrame:
    """Write a batch change's tables to a fresh shared folder and return its per-request result."""
    paths = change.write(work_path(spark, name))
    return spark.read.parquet(paths["result"])


def parse_order_requests(spark: SparkSession, location: str) -> DataFrame:
    return requests.parse_order_requests(_db(spark, location))


def merge_cart_lines(spark: SparkSession, location: str) -> DataFrame:
    return ordering.merge_cart_lines(ordering.accepted_creates(_db(spark, location)))


def price_orders(spark: SparkSession, location: str) -> DataFrame:
    ok = ordering.accepted_creates(_db(spark, location))
    return ordering.price_orders(ok, ordering.merge_cart_lines(ok))


def assign_order_numbers(spark: SparkSession, location: str) -> DataFrame:
    return ordering.assign_order_numbers(_db(spark, location))


def assign_payment_numbers(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.assign_payment_numbers_for_requests(_db(spark, location))


def place_orders(spark: SparkSession, location: str) -> DataFrame:
    return _run_batch(spark, "place_orders", ordering.place_orders(_db(spark, location)))


def update_orders(spark: SparkSession, location: str) -> DataFrame:
    return _run_batch(spark, "update_orders", lifecycle.update_orders(_db(spark, location)))


def cancel_orders(spark: SparkSession, location: str) -> DataFrame:
    return _run_batch(spark, "cancel_orders", lifecycle.cancel_orders(_db(spark, location)))


def start_cooking(spark: SparkSession, location: str) -> DataFrame:
    return _run_batch(spark, "start_cooking", lifecycle.start_cooking(_db(spark, location)))


def mark_ready(spark: SparkSession, location: str) -> DataFrame:
    return _run_batch(spark, "mark_ready", lifecycle.mark_ready(_db(spark, location)))


def set_item_status(spark: SparkSession, location: str) -> DataFrame:
    return _run_batch(spark, "set_item_status", lifecycle.set_item_status(_db(spark, location)))


def settle_payments(spark: SparkSession, location: str) -> DataFrame:
    return _run_batch(spark, "settle_payments", lifecycle.settle_payments(_db(spark, location)))


def updated_orders(spark: SparkSession, location: str) -> DataFrame:
    """The order table after all order, kitchen and payment requests of the log."""
    return service_day.updated_orders(_db(spark, location), work_path(spark, "updated_orders"))


# --- catalog -----------------------------------------------------------------------

def add_menu_items(spark: SparkSession, location: str) -> DataFrame:
    return _run_batch(spark, "add_menu_items", catalog.add_menu_items(_db(spark, location)))


def add_dimension_rows(spark: SparkSession, location: str) -> DataFrame:
    return _run_batch(spark, "add_dimension_rows", catalog.add_dimension_rows(_db(spark, location)))


def patch_dimension(spark: SparkSession, location: str) -> DataFrame:
    return _run_batch(spark, "patch_dimension", catalog.patch_dimension(_db(spark, location)))


def delete_categories(spark: SparkSession, location: str) -> DataFrame:
    return _run_batch(spark, "delete_categories", catalog.delete_categories(_db(spark, location)))


def delete_menu_items(spark: SparkSession, location: str) -> DataFrame:
    return _run_batch(spark, "delete_menu_items", catalog.delete_menu_items(_db(spark, location)))


def delete_tables(spark: SparkSession, location: str) -> DataFrame:
    return _run_batch(spark, "delete_tables", catalog.delete_tables(_db(spark, location)))


def merge_settings(spark: SparkSession, location: str) -> DataFrame:
    return _run_batch(spark, "merge_settings", catalog.merge_settings(_db(spark, location)))


def import_menu_csv(spark: SparkSession, location: str) -> DataFrame:
    """Parsed upload lines; rejected lines are also written to a quarantine table."""
    rows = menu_csv.import_menu_csv(_db(spark, location))
    out = work_path(spark, "import_menu_csv")
    rows.write.mode("errorifexists").parquet(f"{out}/lines")
    rows.filter(rows.reject_reason.isNotNull()).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/lines")


# --- streams over the change log --------------------------------------------------------

def stream_daily_sales(spark: SparkSession, location: str) -> DataFrame:
    configure(spark)
    out = work_path(spark, "stream_daily_sales")
    daily = changes.run_daily_sales(spark, changes.log_source(location), out)
    return changes.daily_sales_table(spark, daily)


def stream_kitchen_board(spark: SparkSession, location: str) -> DataFrame:
    configure(spark)
    out = work_path(spark, "stream_kitchen_board")
    state = changes.run_kitchen_board(spark, changes.log_source(location), out)
    return changes.kitchen_board_table(spark, state)


def stream_late_orders(spark: SparkSession, location: str) -> DataFrame:
    configure(spark)
    out = work_path(spark, "stream_late_orders")
    state = changes.run_late_orders(spark, changes.log_source(location), out)
    return changes.late_orders_table(spark, state)


# --- whole requests, exports and loads --------------------------------------------------

def sales_report(spark: SparkSession, location: str) -> DataFrame:
    return screens.sales_report(_db(spark, location))


def dashboard_refresh(spark: SparkSession, location: str) -> DataFrame:
    return screens.dashboard_refresh(_db(spark, location))


def kitchen_board_refresh(spark: SparkSession, location: str) -> DataFrame:
    return screens.kitchen_board_refresh(_db(spark, location))


def export_report_json(spark: SparkSession, location: str) -> DataFrame:
    path = export.export_report_json(_db(spark, location), work_path(spark, "export_report_json"))
    return export.read_report_json(spark, path)


def ingest_pos_snapshot(spark: SparkSession, location: str) -> DataFrame:
    configure(spark)
    return ingest.ingest_pos_snapshot(spark, location, f"{checkpoint_root(spark).rstrip('/')}/dapur/pos_snapshot")


def apply_request_log(spark: SparkSession, location: str) -> DataFrame:
    """Per-request outcomes of replaying both request logs; the next snapshot is written beside them."""
    configure(spark)
    outcomes, snapshot = replay.apply_request_log(_db(spark, location))
    out = work_path(spark, "apply_request_log")
    replay.write_snapshot(snapshot, f"{out}/snapshot")
    outcomes.write.mode("errorifexists").parquet(f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes")


def export_transactions(spark: SparkSession, location: str) -> DataFrame:
    """June's transactions written as CSV and read back."""
    path = export.export_transactions_csv(_db(spark, location), work_path(spark, "export_transactions"))
    return export.read_csv_export(spark, path, export.TRANSACTIONS_CSV)


def export_menu_performance(spark: SparkSession, location: str) -> DataFrame:
    """June's menu performance written as CSV and read back."""
    path = export.export_menu_performance_csv(_db(spark, location), work_path(spark, "export_menu_performance"))
    return export.read_csv_export(spark, path, export.MENU_PERFORMANCE_CSV)


def payment_mix(spark: SparkSession, location: str) -> DataFrame:
    return reports.payment_mix(_db(spark, location))


def hourly_sales(spark: SparkSession, location: str) -> DataFrame:
    return reports.hourly_sales(_db(spark, location))


def cashier_performance(spark: SparkSession, location: str) -> DataFrame:
    return reports.cashier_performance(_db(spark, location))


# --- guests and planning ----------------------------------------------------------------

def customer_profiles(spark: SparkSession, location: str) -> DataFrame:
    return guests.customer_profiles(_db(spark, location))


def customer_retention(spark: SparkSession, location: str) -> DataFrame:
    return guests.customer_retention(_db(spark, location))


def dish_pairs(spark: SparkSession, location: str) -> DataFrame:
    return guests.dish_pairs(_db(spark, location))


def table_usage(spark: SparkSession, location: str) -> DataFrame:
    return guests.table_usage(_db(spark, location))


def kitchen_times(spark: SparkSession, location: str) -> DataFrame:
    return changelog.kitchen_times(_db(spark, location))


def demand_forecast(spark: SparkSession, location: str) -> DataFrame:
    return forecast.demand_forecast(_db(spark, location))
