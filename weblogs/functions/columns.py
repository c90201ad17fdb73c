"""Column expressions shared by the reports, the text features and the jobs.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and can be pushed into scans where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A timestamp is usable only when it is exactly `yyyy-MM-dd HH:mm:ss`; `\z`
# rejects a trailing newline that `$` would let through.
_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_error(status: Column | str = "status_code") -> Column:
    """True for client or server errors: the raw status text starts with 4 or 5.

    It is a prefix test on the text, so `4xx` counts while ` 404` and NULL do not.
    NULL status gives NULL, which a filter drops.
    """
    s = col_or_name(status)
    return s.startswith("4") | s.startswith("5")


def event_time(ts: Column | str = "timestamp") -> Column:
    """Naive event time from log text, or NULL unless it is a real time of the exact shape.

    The shape check runs first, so malformed text never reaches the cast and
    a value such as `2026-02-30 10:00:00` becomes NULL rather than failing.
    """
    t = col_or_name(ts)
    return F.when(t.rlike(_TS_SHAPE), t.try_cast("timestamp_ntz"))


def event_hour(ts: Column | str = "timestamp") -> Column:
    """Start of the clock hour, date included, of a log timestamp; NULL for missing or malformed text."""
    hour = F.to_timestamp_ntz(F.concat(F.substring(ts, 1, 13), F.lit(":00:00")))
    return F.when(event_time(ts).isNotNull(), hour)


def hour_of_day(ts: Column | str = "timestamp") -> Column:
    """Hour 0-23 of a log timestamp; NULL for missing or malformed text."""
    return F.hour(event_time(ts)).cast("int")


def log_date(ts: Column | str = "timestamp") -> Column:
    """Calendar date of a log timestamp; NULL for missing or malformed text."""
    return F.to_date(event_time(ts))


def route(endpoint: Column | str = "endpoint") -> Column:
    """The path before any `?`, with `{id}` for each part after a slash that is only ASCII digits."""
    return F.regexp_replace(F.substring_index(endpoint, "?", 1), r"(?<=/)[0-9]+(?=/|\z)", "{id}")


def label_value(label: Column | str = "label") -> Column:
    """Training class: 1 when the label is 1, else 0 (a missing label is normal)."""
    return F.when(col_or_name(label) == 1, F.lit(1)).otherwise(F.lit(0)).cast("int")


def with_label(df: DataFrame, label: str = "label") -> DataFrame:
    """`df` with a label column: logs fresh from production have none, and a missing label is normal."""
    return df if label in df.columns else df.withColumn(label, F.lit(None).cast("bigint"))


def class_name(value: Column | str) -> Column:
    """`SUSPICIOUS` for class 1, `NORMAL` for anything else, NULL included."""
    return F.when(col_or_name(value) == 1, F.lit("SUSPICIOUS")).otherwise(F.lit("NORMAL"))


def clean_text(text: Column | str, strip_single_quote: bool = True) -> Column:
    """Normalize free text before tokenizing.

    Pipes, `=`, braces, brackets, colons, commas and double quotes (and single
    quotes unless told otherwise) become spaces; each run of Unicode white
    space becomes one space; the result is lowercased and trimmed.
    """
    chars = r"[|={}\[\]:,\"']" if strip_single_quote else r"[|={}\[\]:,\"]"
    t = F.regexp_replace(col_or_name(text), chars, " ")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return F.trim(F.lower(t))


def seeded_md5(key: Column | str, seed: int = 42) -> Column:
    """Lowercase hex MD5 of `<seed>:<key>`: a layout-independent random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col_or_name(key).cast("string")))
