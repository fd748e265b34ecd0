"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Time buckets are computed from epoch microseconds, which
makes them UTC buckets whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round2(col) -> Column:
    """Round to 2 decimals, halves away from zero, as ``round(x * 100) / 100``.

    Scaling first rounds the value as it prints in decimal, so 1.005 gives
    1.01 rather than the 1.0 that rounding the binary double would give.
    """
    return F.round(_c(col) * 100) / 100


def to_ms(seconds) -> Column:
    """Seconds to milliseconds, rounded to 2 decimals."""
    return round2(_c(seconds) * 1000)


def is_error(status) -> Column:
    return _c(status) >= 400


def status_category(status) -> Column:
    """success below 300, redirect below 400, client_error below 500, else server_error."""
    s = _c(status)
    return (
        F.when(s < 300, "success")
        .when(s < 400, "redirect")
        .when(s < 500, "client_error")
        .otherwise("server_error")
    )


# Case-sensitive substring tests for user agents, first match winning.
USER_AGENT_RULES = [
    ("Chrome", ["Chrome"]),
    ("Firefox", ["Firefox"]),
    ("Safari", ["Safari"]),
    ("Edge", ["Edge"]),
    ("Mobile", ["Mobile", "Android", "iPhone"]),
    ("Crawler", ["bot", "crawler", "spider"]),
]


def user_agent_category(agent) -> Column:
    a = _c(agent)
    expr = None
    for label, needles in USER_AGENT_RULES:
        cond = None
        for needle in needles:
            hit = a.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Other")


def target_path(target) -> Column:
    """The request target up to its first '?'."""
    return F.substring_index(_c(target), "?", 1)


def target_query(target) -> Column:
    """The text between the first and second '?' of a target, '' when there is none."""
    t = _c(target)
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(
        F.split_part(t, F.lit("?"), F.lit(2))
    )


def split_request(request) -> dict[str, Column]:
    """Split a request line at every single space, as the log collector does.

    With three or more parts the first is the method, the second the target
    and the third the protocol (later parts are dropped).  With fewer, all
    four outputs are NULL.
    """
    parts = F.split(_c(request), " ")
    ok = F.size(parts) >= 3
    target = F.when(ok, F.get(parts, 1))
    return {
        "method": F.when(ok, F.get(parts, 0)),
        "path": target_path(target),
        "query_string": target_query(target),
        "protocol": F.when(ok, F.get(parts, 2)),
    }


def utc_hour_start(ts) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(_c(ts)) / MICROS_PER_HOUR).cast("long") * MICROS_PER_HOUR
    )


def utc_hour_of_day(ts) -> Column:
    """Hour of day (0-23) of the timestamp in UTC."""
    return F.pmod(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_HOUR), 24).cast("int")


def utc_date(ts) -> Column:
    """Calendar date of the timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def with_time_partitions(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add integer year, month, day and hour columns: the UTC parts of ``ts``."""
    d = utc_date(ts)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "day": F.dayofmonth(d),
            "hour": utc_hour_of_day(ts),
        }
    )
