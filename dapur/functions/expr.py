"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from dapur import schemas


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_enum(c: str | Column) -> Column:
    """Enum value as stored after normalising: trim, lower case, spaces to underscores."""
    return F.translate(F.lower(F.trim(col(c))), " ", "_")


def norm_status(c: str | Column) -> Column:
    """Status compared the way the reports do: trimmed and lower-cased."""
    return F.lower(F.trim(col(c)))


def is_sold(status: str | Column = "status") -> Column:
    """An order counts as a sale unless it is cancelled."""
    return norm_status(status) != "cancelled"


def money_zero(precision: int = 20) -> Column:
    return F.lit(0).cast(f"decimal({precision},2)")


def sum_money(c: str | Column, precision: int = 20) -> Column:
    """Sum of a money column, 0.00 when there are no rows."""
    return F.coalesce(F.sum(col(c)), money_zero(precision)).cast(f"decimal({precision},2)")


def parse_date(value: str | dt.date | None, default: str) -> dt.date:
    """A report date parameter; an unparseable value is an error, never a silent zero."""
    if value is None:
        value = default
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value).strip())
    except ValueError as exc:
        raise ValueError(f"invalid date: {value!r}") from exc


def parse_ts(value: str | dt.datetime | None, default: str) -> dt.datetime:
    """A wall-clock instant parameter such as ``as_of``."""
    if value is None:
        value = default
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    try:
        return dt.datetime.fromisoformat(str(value).strip())
    except ValueError as exc:
        raise ValueError(f"invalid timestamp: {value!r}") from exc


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A timestamp-without-zone literal (constant-folded, so it reaches the scan)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def in_period(ts: str | Column, start: dt.date, end: dt.date) -> Column:
    """``DATE(ts) BETWEEN start AND end`` written as a range on the raw column.

    A range on the stored timestamp lets Parquet statistics skip row groups,
    which a function of the column would hide.
    """
    c = col(ts)
    return (c >= ts_lit(start)) & (c < ts_lit(end + dt.timedelta(days=1)))


def on_or_after(ts: str | Column, day: dt.date) -> Column:
    return col(ts) >= ts_lit(day)


def on_day(ts: str | Column, day: dt.date) -> Column:
    return in_period(ts, day, day)


def whole_minutes(start: str | Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down."""
    secs = F.timestamp_diff("SECOND", col(start), end)
    return F.floor(secs / F.lit(60)).cast("bigint")


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 x part / whole rounded half-up; 0 when whole is 0 or null."""
    ratio = F.try_divide(part * F.lit(100), whole)
    return F.coalesce(F.round(ratio, scale), F.lit(0))


def dedupe_lines(lines):
    """One row per order line: exact repeated rows (same id) collapse.

    Keyed on (order_id, id) so that, after a shuffle on order_id, the
    de-duplication needs no exchange of its own.
    """
    return lines.dropDuplicates(["order_id", "id"])


def domain(name: str) -> tuple[str, ...]:
    return getattr(schemas, name)
