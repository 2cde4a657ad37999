"""Text expressions: display cleaning, report formatting and field validators.

They mirror the point-of-sale application's helpers as built-in Spark
expressions, so they run inside generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dapur.functions.expr import col

# HTML characters escaped for display, ampersand first so nothing is escaped twice.
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;")]

# Indonesian phone numbers: +62, 62 or 0, then 9 to 12 digits.
PHONE_PATTERN = r"^(\+62|62|0)[0-9]{9,12}$"

# A local@domain.tld address: dot-atom local part, dotted host labels, alphabetic top-level domain.
EMAIL_PATTERN = (
    r"^[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+(\.[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+)*"
    r"@[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?(\.[A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?)*"
    r"\.[A-Za-z]{2,}$"
)

# Relative ages: (upper bound in seconds, unit seconds, Indonesian unit word).
AGE_UNITS = [(60, 1, "detik"), (3600, 60, "menit"), (86400, 3600, "jam"), (604800, 86400, "hari")]


def trim_space(c: str | Column) -> Column:
    """Trim leading and trailing white space of any kind."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def strip_slashes(c: str | Column) -> Column:
    """Remove backslash escapes: a backslash followed by a character becomes that character."""
    return F.regexp_replace(col(c), r"(?s)\\(.)", "$1")


def html_escape(c: str | Column) -> Column:
    out = col(c)
    for raw, escaped in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def clean_display_text(c: str | Column) -> Column:
    """Trim, drop backslash escapes, then HTML-escape; nulls stay null."""
    return html_escape(strip_slashes(trim_space(c)))


def phone_ok(c: str | Column) -> Column:
    """Null for a null phone; otherwise whether it is a valid Indonesian number."""
    compact = F.regexp_replace(col(c), r"[\s-]", "")
    return F.when(col(c).isNotNull(), compact.rlike(PHONE_PATTERN))


def email_ok(c: str | Column) -> Column:
    return F.when(col(c).isNotNull(), col(c).rlike(EMAIL_PATTERN))


def local_text(c: str | Column) -> Column:
    """A local time as yyyy-MM-dd HH:mm:ss, whatever the session's time zone."""
    return F.substring(col(c).cast("timestamp_ntz").cast("string"), 1, 19)


def timestamp_round_trips(c: str | Column) -> Column:
    """True when the value written to the second parses back to the same value."""
    back = local_text(c).try_cast("timestamp_ntz")
    return F.coalesce(col(c).isNotNull() & (back == col(c)), F.lit(False))


def rupiah(c: str | Column) -> Column:
    """'Rp ' and the amount rounded half-up to whole rupiah, dots between thousands."""
    whole = F.round(col(c), 0)
    return F.concat(F.lit("Rp "), F.translate(F.format_number(whole, 0), ",", "."))


def day_text(c: str | Column, with_time: bool = False) -> Column:
    return F.coalesce(_day_first(c, with_time), F.lit("-"))


def _day_first(c: str | Column, with_time: bool) -> Column:
    text = local_text(c)
    day = F.concat(F.substring(text, 9, 2), F.lit("/"), F.substring(text, 6, 2), F.lit("/"), F.substring(text, 1, 4))
    return F.concat(day, F.lit(" "), F.substring(text, 12, 5)) if with_time else day


def _second_of_day(c: Column) -> Column:
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def age_text(c: str | Column, now: Column) -> Column:
    """Relative age in Indonesian, or the date and time once a week has passed."""
    then, now = col(c).cast("timestamp_ntz"), now.cast("timestamp_ntz")
    secs = F.datediff(now, then) * 86400 + _second_of_day(now) - _second_of_day(then)
    out = None
    for bound, unit, word in AGE_UNITS:
        text = F.concat(F.floor(secs / F.lit(unit)).cast("string"), F.lit(f" {word} yang lalu"))
        out = F.when(secs < bound, text) if out is None else out.when(secs < bound, text)
    return out.otherwise(_day_first(c, with_time=True))
