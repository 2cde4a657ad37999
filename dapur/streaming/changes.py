"""Structured Streaming jobs over the order change log.

The change log arrives as Parquet files, out of order and with repeats.
Each job keeps a log-structured state table: every micro-batch appends, for
each order it touched, that batch's highest version, partitioned by the
order's creation day. The current state of an order is its highest version
over all appended rows, so:

- a version arriving after a higher one never wins,
- a batch replayed after a failure appends rows equal to those already
  there, which changes no result (nothing is ever double counted),
- nothing is ever overwritten or deleted.

Every so many batches the rows so far are merged into one per order. Readers
use the last complete merge and the batches after it, so reading the state
costs the same however many batches there were.

Derived tables (the daily sales) are recomputed per touched day from the
state rows of that day and appended with the batch id; readers take each
day's row from its latest batch. Progress lives in the query checkpoint and
a restarted query resumes from it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dapur import schemas
from dapur.functions.expr import date_lit, ts_lit
from dapur.runtime import checkpoint_root, cut_lineage

STATE_FIELDS = ["version", "status", "total", "created_at", "changed_at"]


def log_source(location: str, name: str = "order_changes") -> str:
    """A stream source for a log stored as ``name.parquet``: a single file or a folder of files.

    The glob lets the file source accept both, and picks up files added later.
    """
    return f"{location.rstrip('/')}/{name}*.parquet"


def read_change_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log as a file stream with its declared schema."""
    reader = spark.readStream.schema(schemas.ORDER_CHANGES).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.load(source)


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def latest_per_order(df: DataFrame) -> DataFrame:
    """The highest version per order (exact repeats and older versions fall away)."""
    return df.groupBy("order_id").agg(F.max(F.struct(*STATE_FIELDS)).alias("s")).select(
        "order_id", *[F.col(f"s.{c}").alias(c) for c in STATE_FIELDS]
    )


@dataclass
class StateLog:
    """Appends each micro-batch's highest version per touched order below ``state_path``.

    ``keep`` optionally restricts which change rows count (e.g. only those
    that happened by an order's lateness deadline); ``after_append`` is
    called with the touched days and the batch id. After every
    ``merge_every`` batches the state is merged.
    """

    state_path: str
    keep: Callable[[DataFrame], Column] | None = None
    after_append: Callable[[DataFrame, int], None] | None = None
    merge_every: int = 50

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.keep is not None:
            batch = batch.filter(self.keep(batch))
        latest = cut_lineage(latest_per_order(batch).withColumn("day", F.to_date("created_at")))
        # The rebalance gives each day to one task, or to several if it is busy, so few files are written.
        latest.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(
            f"{self.state_path}/{_batches(_last_merge(spark, self.state_path))}")
        if self.after_append is not None:
            self.after_append(latest.select("day").distinct(), batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            merge_state(spark, self.state_path)


def _last_merge(spark: SparkSession, state_path: str) -> str | None:
    """Name of the last complete merge."""
    merges = _read_if_exists(spark, f"{state_path}/merges")
    return None if merges is None else merges.agg(F.max_by("name", "merged_at")).first()[0]


def _batches(merge: str | None) -> str:
    """Folder of the batches that came after a merge."""
    return f"batches-after-{merge or 'start'}"


def state_rows(spark: SparkSession, state_path: str) -> DataFrame | None:
    """Rows that hold the state: those of the last merge and of all batches after it."""
    merge = _last_merge(spark, state_path)
    later = _read_if_exists(spark, f"{state_path}/{_batches(merge)}")
    if merge is None:
        return later
    merged = spark.read.parquet(f"{state_path}/merged-{merge}")
    return merged if later is None else merged.unionByName(later)


def merge_state(spark: SparkSession, state_path: str) -> None:
    """Write one row per order and name the result the state to read from now on.

    Readers switch when the name is written, after all rows. If the merge
    fails before that, nothing has changed; what it wrote is never read.
    """
    rows = state_rows(spark, state_path)
    if rows is None:
        return
    name = uuid.uuid4().hex
    latest_per_order(rows).withColumn("day", F.to_date("created_at")).hint("rebalance", "day").write.partitionBy("day").parquet(
        f"{state_path}/merged-{name}")
    spark.range(1).select(F.lit(name).alias("name"), F.current_timestamp().alias("merged_at")).write.mode("append").parquet(
        f"{state_path}/merges")


def current_state(spark: SparkSession, state_path: str) -> DataFrame:
    """One row per order: its highest version over the last merge and every batch after it."""
    rows = state_rows(spark, state_path)
    if rows is None:
        return spark.createDataFrame([], schemas.ORDER_CHANGES).drop("received_at")
    return latest_per_order(rows)


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _stream_paths(spark: SparkSession, out: str) -> tuple[str, str]:
    checkpoint_root(spark)
    return f"{out.rstrip('/')}/state", f"{out.rstrip('/')}/_checkpoint"


def run_kitchen_board(spark: SparkSession, source: str, out: str,
                      max_files_per_trigger: int | None = None) -> str:
    """Keep ``out/state`` current for every order; returns the state path."""
    state, ckpt = _stream_paths(spark, out)
    _run(read_change_stream(spark, source, max_files_per_trigger), StateLog(state), ckpt)
    return state


def kitchen_board_table(spark: SparkSession, state: str) -> DataFrame:
    """The board: one row per order with the values of its highest version."""
    return current_state(spark, state).select("order_id", "version", "status", "total", "created_at", "changed_at")


def run_daily_sales(spark: SparkSession, source: str, out: str,
                    max_files_per_trigger: int | None = None) -> str:
    """Keep ``out/daily`` current: per creation day, orders not cancelled and their revenue.

    After each batch the touched days are recomputed from the state rows of
    those days (all batches so far) and appended under the batch id; a day
    whose orders were all cancelled gets a zero row, so it drops out.
    """
    state, ckpt = _stream_paths(spark, out)
    daily = f"{out.rstrip('/')}/daily"

    def refresh(days: DataFrame, batch_id: int) -> None:
        rows = state_rows(spark, state).join(days, "day", "left_semi")
        sold = F.lower(F.trim("status")) != "cancelled"
        per_day = latest_per_order(rows).groupBy(F.to_date("created_at").alias("day")).agg(
            F.count_if(sold).cast("bigint").alias("orders"),
            F.coalesce(F.sum(F.when(sold, F.col("total"))), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        )
        per_day.withColumn("batch", F.lit(int(batch_id))).write.mode("append").parquet(daily)

    _run(read_change_stream(spark, source, max_files_per_trigger), StateLog(state, after_append=refresh), ckpt)
    return daily


def daily_sales_table(spark: SparkSession, daily: str) -> DataFrame:
    """Each day's row from its latest batch, days without sold orders left out."""
    rows = spark.read.parquet(daily)
    latest = rows.groupBy("day").agg(F.max(F.struct("batch", "orders", "revenue")).alias("r"))
    return (latest.select(F.col("day").alias("date"), "r.orders", "r.revenue")
            .filter(F.col("orders") > 0).orderBy("date"))


def late_deadline(minutes: int) -> Column:
    """An order is late once more than ``minutes`` whole minutes have passed since creation."""
    return F.col("created_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(minutes) + 1))


_ALERTS = "order_id long, created_at timestamp_ntz, late_at timestamp_ntz, status_at_late string, day date"


def sent_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts written below ``out`` so far, partitioned by the day their order was created."""
    alerts = f"{out.rstrip('/')}/alerts"
    return spark.createDataFrame([], _ALERTS) if _read_if_exists(spark, alerts) is None else spark.read.schema(_ALERTS).parquet(alerts)


def run_late_orders(spark: SparkSession, source: str, out: str, minutes: int = 30,
                    max_files_per_trigger: int | None = None, patience: int = 0) -> str:
    """Keep ``out/state`` as each order's state at its lateness deadline, and write alerts to ``out/alerts``.

    Only changes that happened by the deadline count, so a change arriving
    late can still correct an order's state. The clock is the latest
    ``changed_at`` seen so far, kept in ``out/clock``. An order gets its alert in the batch in which the
    clock has passed its deadline by ``patience`` minutes, if it is still open then;
    a longer patience waits for changes that arrive late. Each order gets at
    most one alert, ever: a restart or a replayed batch adds none.
    """
    state, ckpt = _stream_paths(spark, out)
    clock = f"{out.rstrip('/')}/clock"

    def alert(touched: DataFrame, batch_id: int) -> None:
        seen = spark.read.parquet(clock)
        now, before = seen.agg(F.max("seen"), F.max(F.when(F.col("batch") < batch_id, F.col("seen")))).first()
        if now is None:
            return
        # Deadlines pass on the days since the last batch's clock; other orders only matter if this batch changed them.
        waited = dt.timedelta(minutes=minutes + 1 + patience)
        since = min(now, before or now) - waited
        passed = spark.range(1).select(F.explode(F.sequence(date_lit(since.date()), date_lit(now.date()))).alias("day"))
        days = touched.union(passed).distinct()
        late = _late(latest_per_order(state_rows(spark, state).join(days, "day", "left_semi")), minutes).filter(
            F.col("late_at") <= ts_lit(now - dt.timedelta(minutes=patience))).withColumn("day", F.to_date("created_at"))
        sent = sent_alerts(spark, out).join(days, "day", "left_semi")
        late.join(sent.select("order_id"), "order_id", "left_anti").write.mode("append").partitionBy("day").parquet(
            f"{out.rstrip('/')}/alerts")

    log = StateLog(state, keep=lambda df: df["changed_at"] <= late_deadline(minutes), after_append=alert)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.max("changed_at").alias("seen")).withColumn("batch", F.lit(int(batch_id))).write.mode("append").parquet(clock)
        log(batch, batch_id)

    _run(read_change_stream(spark, source, max_files_per_trigger), sink, ckpt)
    return state


def late_orders_table(spark: SparkSession, state: str, minutes: int = 30) -> DataFrame:
    """One alert per order whose state at its deadline is pending or preparing."""
    return _late(current_state(spark, state), minutes)


def _late(rows: DataFrame, minutes: int) -> DataFrame:
    return rows.filter(F.lower(F.trim("status")).isin(*schemas.OPEN_FOR_KITCHEN)).select(
        "order_id", "created_at", late_deadline(minutes).alias("late_at"), F.col("status").alias("status_at_late")
    )
