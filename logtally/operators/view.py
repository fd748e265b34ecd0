"""The analysis view and the row filters every report starts from."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.schema import STORED_COLUMNS, VIEW_COLUMNS
from logtally.session import instant, to_utc_datetime, window_start


def analysis_view(stored: DataFrame) -> DataFrame:
    """Stored rows under the analysis names, with the defaults reports rely on.

    ``ip`` keeps NULL and ''; text fields default to ''; status, bytes and
    request time default to 0; a NULL country becomes 'Unknown' while ''
    (stored without geo data) stays ''.  ``query_string`` is dropped.
    """
    s = F.col
    return stored.select(
        s("remote_addr").alias("ip"),
        F.coalesce(s("method"), F.lit("")).alias("method"),
        F.coalesce(s("path"), F.lit("")).alias("path"),
        F.coalesce(s("protocol"), F.lit("")).alias("protocol"),
        F.coalesce(s("status").cast("int"), F.lit(0)).alias("status"),
        F.coalesce(s("body_bytes_sent").cast("bigint"), F.lit(0).cast("bigint")).alias("bytes_sent"),
        F.coalesce(s("http_user_agent"), F.lit("")).alias("user_agent"),
        F.coalesce(s("http_referer"), F.lit("")).alias("referer"),
        F.coalesce(s("request_time").cast("double"), F.lit(0.0)).alias("request_time"),
        F.coalesce(s("country"), F.lit("Unknown")).alias("country"),
        F.coalesce(s("city"), F.lit("")).alias("city"),
        s("timestamp"),
        s("year").cast("int").alias("year"),
        s("month").cast("int").alias("month"),
        s("day").cast("int").alias("day"),
        s("hour").cast("int").alias("hour"),
    )


def hour_key(year, month, day, hour):
    """A sortable integer for an hour partition: yyyyMMddHH."""
    return (
        F.col(year).cast("bigint") * 1_000_000
        + F.col(month).cast("bigint") * 10_000
        + F.col(day).cast("bigint") * 100
        + F.col(hour).cast("bigint")
    )


def trailing_window(
    view: DataFrame,
    now=None,
    hours: int | None = 24,
    days: int | None = None,
    prune_partitions: bool = True,
) -> DataFrame:
    """Rows with ``timestamp >= now - hours`` (or ``days``), bound included, no upper bound.

    With ``prune_partitions`` (the default) a bound a day earlier is also stated on
    the year/month/day/hour columns when the rows have them, so that a
    Hive-partitioned store skips older hour folders while listing instead of
    opening their files.  The day covers stores whose writer took those columns
    from ``timestamp`` in another time zone; rows where
    any of them is NULL are kept and judged by ``timestamp`` alone.
    """
    if days is not None:
        hours = days * 24
    start = window_start(now, hours)
    out = view.where(F.col("timestamp") >= start)
    parts = ["year", "month", "day", "hour"]
    if prune_partitions and all(c in view.columns for c in parts):
        first = to_utc_datetime(now) - timedelta(hours=hours + 24)
        key = first.year * 1_000_000 + first.month * 10_000 + first.day * 100 + first.hour
        unknown = F.col("year").isNull() | F.col("month").isNull() | F.col("day").isNull() | F.col("hour").isNull()
        out = out.where(unknown | (hour_key("year", "month", "day", "hour") >= F.lit(key)))
    return out


_LOCAL = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
_RFC3339 = re.compile(
    r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([Zz]|[+-]\d{2}:\d{2})$"
)


def parse_start_time(start: str) -> datetime:
    """Read a start time given as RFC 3339 with an offset or ``yyyy-MM-dd HH:mm:ss`` (UTC).

    Raises ``ValueError`` for any other text.
    """
    text = start.strip()
    if _LOCAL.match(text):
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    if _RFC3339.match(text):
        frac = re.search(r"\.(\d+)", text)
        if frac and len(frac.group(1)) > 6:
            text = text.replace(frac.group(0), "." + frac.group(1)[:6])
        return datetime.fromisoformat(text.replace("Z", "+00:00").replace("z", "+00:00")).astimezone(
            timezone.utc
        )
    raise ValueError(f"start time {start!r} is neither RFC 3339 nor 'yyyy-MM-dd HH:mm:ss'")


def default_start(now=None, days: int = 30) -> datetime:
    return to_utc_datetime(now) - timedelta(days=days)


def since_start_time(stored: DataFrame, start: str | datetime | None = None, now=None) -> DataFrame:
    """Stored rows with ``timestamp >= start``; the default start is 30 days before ``now``."""
    if start is None:
        moment = default_start(now)
    elif isinstance(start, str):
        moment = parse_start_time(start)
    else:
        moment = to_utc_datetime(start)
    return stored.where(F.col("timestamp") >= instant(moment)).select(*STORED_COLUMNS)


__all__ = [
    "analysis_view",
    "trailing_window",
    "since_start_time",
    "parse_start_time",
    "default_start",
    "VIEW_COLUMNS",
]
