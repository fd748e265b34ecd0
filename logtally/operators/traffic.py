"""Site-wide traffic reports: realtime figures, top paths and clients, hourly
traffic, statuses, countries, suspicious clients and error groups.

All are plain grouped or global aggregates, which Spark runs as a partial
aggregate on each input partition followed by a final merge, so a hot path
or client is pre-aggregated before anything is shuffled.  Distinct counts
are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.expressions import is_error, status_category, utc_hour_start
from logtally.operators.view import trailing_window


def _positive(name: str, value: int) -> int:
    if value is None or value <= 0:
        raise ValueError(f"{name} must be positive, got {value!r}")
    return value


def _rate(num, den):
    """num / den as a double, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def realtime_stats(view: DataFrame, now=None, hours: int = 1) -> DataFrame:
    """One row summarising the last ``hours``: requests, visitors, bytes, errors and rates.

    All zeros when the window is empty.  ``success_count + client_errors +
    server_errors = total_requests``.
    """
    _positive("hours", hours)
    w = trailing_window(view, now, hours=hours)
    s = F.col("status")
    agg = w.agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_distinct("ip").alias("unique_visitors"),
        F.coalesce(F.sum("bytes_sent"), F.lit(0).cast("bigint")).alias("total_bytes"),
        F.coalesce(F.avg("bytes_sent"), F.lit(0.0)).alias("avg_response_size"),
        F.count_if(is_error(s)).alias("error_count"),
        F.count_if(s >= 500).alias("server_errors"),
        F.count_if((s >= 400) & (s < 500)).alias("client_errors"),
        F.count_if(s < 400).alias("success_count"),
    )
    n = F.col("total_requests")
    return agg.select(
        "total_requests",
        "unique_visitors",
        "total_bytes",
        "avg_response_size",
        "error_count",
        _rate(F.col("error_count"), n).alias("error_rate"),
        (n / F.lit(float(hours * 3600))).alias("request_rate"),
        "server_errors",
        "client_errors",
        "success_count",
        _rate(F.col("success_count"), n).alias("success_rate"),
    )


def _ranked(df: DataFrame, key: str, limit: int) -> DataFrame:
    return df.orderBy(F.col("request_count").desc(), F.col(key).asc_nulls_first()).limit(limit)


def top_paths(view: DataFrame, now=None, hours: int = 24, limit: int = 10) -> DataFrame:
    """The ``limit`` most requested non-empty paths of the window, ties by path."""
    _positive("hours", hours)
    _positive("limit", limit)
    w = trailing_window(view, now, hours=hours).where(F.col("path") != "")
    agg = w.groupBy("path").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_distinct("ip").alias("unique_ips"),
        F.avg("bytes_sent").alias("avg_bytes"),
        F.count_if(is_error(F.col("status"))).alias("errors"),
        F.sum("bytes_sent").alias("_bytes"),
    )
    out = agg.select(
        "path",
        "request_count",
        "unique_ips",
        "avg_bytes",
        "errors",
        _rate(F.col("errors"), F.col("request_count")).alias("error_rate"),
        (F.col("_bytes") / F.lit(float(hours * 3600))).alias("bytes_rate"),
    )
    return _ranked(out, "path", limit)


def top_ips(view: DataFrame, now=None, hours: int = 24, limit: int = 10) -> DataFrame:
    """The ``limit`` busiest client addresses (neither NULL nor '') of the window."""
    _positive("hours", hours)
    _positive("limit", limit)
    w = trailing_window(view, now, hours=hours).where(F.col("ip").isNotNull() & (F.col("ip") != ""))
    agg = w.groupBy("ip").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_distinct("path").alias("unique_paths"),
        F.avg("bytes_sent").alias("avg_bytes"),
        F.count_if(is_error(F.col("status"))).alias("errors"),
        F.sum("bytes_sent").alias("_bytes"),
    )
    out = agg.select(
        "ip",
        "request_count",
        "unique_paths",
        "avg_bytes",
        "errors",
        _rate(F.col("errors"), F.col("request_count")).alias("error_rate"),
        (F.col("_bytes") / F.lit(float(hours * 3600))).alias("bytes_rate"),
    )
    return _ranked(out, "ip", limit)


def hourly_stats(view: DataFrame, now=None, days: int = 7, approximate: bool = False) -> DataFrame:
    """Per UTC hour with rows in the last ``days``: requests, visitors, bytes, errors, mean rate.

    With ``approximate`` the visitor count is a HyperLogLog++ estimate
    (``approx_count_distinct``, 2 % relative standard deviation), which
    keeps a fixed-size sketch per hour instead of every address.
    """
    _positive("days", days)
    w = trailing_window(view, now, days=days)
    visitors = (
        F.approx_count_distinct("ip", 0.02) if approximate else F.count_distinct("ip")
    ).alias("unique_ips")
    agg = w.groupBy(utc_hour_start("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("request_count"),
        visitors,
        F.coalesce(F.sum("bytes_sent"), F.lit(0).cast("bigint")).alias("total_bytes"),
        F.count_if(is_error(F.col("status"))).alias("error_count"),
    )
    return agg.withColumn("peak_rps", F.col("request_count") / F.lit(3600.0)).orderBy("hour")


def status_distribution(view: DataFrame, now=None) -> DataFrame:
    """Requests of the last 24 hours per status, with their share and category."""
    w = trailing_window(view, now, hours=24)
    counts = w.groupBy(F.col("status").alias("status_code")).agg(F.count(F.lit(1)).alias("count"))
    # One row per distinct status, so the grand total window is small.
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "status_code",
        "count",
        (F.col("count") * 100.0 / total).alias("percentage"),
        status_category("status_code").alias("category"),
    ).orderBy(F.col("count").desc(), "status_code")


def top_countries(view: DataFrame, now=None, hours: int = 24, limit: int = 20) -> DataFrame:
    """Countries of the window by requests, with visitors, share of traffic and error rate."""
    _positive("hours", hours)
    _positive("limit", limit)
    w = trailing_window(view, now, hours=hours)
    agg = w.groupBy("country").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_distinct("ip").alias("unique_ips"),
        F.count_if(is_error(F.col("status"))).alias("_errors"),
    )
    # One row per country, so the grand total window is small.
    total = F.sum("request_count").over(Window.partitionBy())
    out = agg.select(
        "country",
        "request_count",
        "unique_ips",
        (F.col("request_count") * 100.0 / total).alias("percentage"),
        _rate(F.col("_errors"), F.col("request_count")).alias("error_rate"),
    )
    return _ranked(out, "country", limit)


SUSPICIOUS_RATE = 100.0
SUSPICIOUS_ERROR_RATE = 0.5
SUSPICIOUS_LIMIT = 100


def client_activity(rows: DataFrame) -> DataFrame:
    """Per client (NULL and '' included): the figures suspicious_ips judges by."""
    agg = rows.groupBy("ip").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_distinct("path").alias("unique_paths"),
        F.avg("bytes_sent").alias("avg_bytes"),
        F.max("timestamp").alias("last_seen"),
        F.min("timestamp").alias("_first_seen"),
        F.count_if(is_error(F.col("status"))).alias("_errors"),
        F.max("user_agent").alias("user_agent"),
    )
    span = (F.unix_micros("last_seen") - F.unix_micros("_first_seen")) / F.lit(1e6)
    rate = F.col("request_count") / (span + F.lit(1.0))
    error_rate = _rate(F.col("_errors"), F.col("request_count"))
    return agg.select(
        "ip",
        "request_count",
        "unique_paths",
        "avg_bytes",
        "last_seen",
        rate.alias("request_rate"),
        error_rate.alias("error_rate"),
        "user_agent",
        ((rate > SUSPICIOUS_RATE) | (error_rate > SUSPICIOUS_ERROR_RATE)).alias("is_suspicious"),
    )


def rank_suspicious(activity: DataFrame, threshold: int = 100) -> DataFrame:
    return (
        activity.where(F.col("request_count") > threshold)
        .orderBy(F.col("request_count").desc(), F.col("ip").asc_nulls_first())
        .limit(SUSPICIOUS_LIMIT)
    )


def suspicious_ips(view: DataFrame, now=None, threshold: int = 100) -> DataFrame:
    """Clients with more than ``threshold`` requests in the last hour.

    Flags those above 100 requests a second or with more than half errors;
    unflagged heavy clients are listed too.  At most 100 rows.
    """
    w = trailing_window(view, now, hours=1)
    return rank_suspicious(client_activity(w), threshold)


def newest_timestamp(stored: DataFrame) -> DataFrame:
    """The latest request time in the whole store; NULL when it is empty."""
    return stored.agg(F.max("timestamp").alias("newest"))


def error_groups(stored: DataFrame, limit: int = 10) -> DataFrame:
    """Most frequent failing (client, status, method, path) combinations, over stored values."""
    _positive("limit", limit)
    keys = ["remote_addr", "status", "method", "path"]
    agg = (
        stored.where(F.col("status") >= 400)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    order = [F.col("cnt").desc()] + [F.col(k).asc_nulls_first() for k in keys]
    return agg.orderBy(*order).limit(limit).select(
        "remote_addr", F.col("status").cast("int").alias("status"), "method", "path", "cnt"
    )


def status_categories(view: DataFrame) -> DataFrame:
    """Each distinct status of the view with its category."""
    return view.select("status").distinct().select("status", status_category("status").alias("category"))


def user_agent_categories(view: DataFrame) -> DataFrame:
    """Each distinct user agent of the view with its category."""
    from logtally.functions.expressions import user_agent_category

    return view.select("user_agent").distinct().select(
        "user_agent", user_agent_category("user_agent").alias("category")
    )


def browser_stats(view: DataFrame, now=None, hours: int = 24) -> DataFrame:
    """Requests of the window per user-agent category, with visitors and share of traffic.

    Categories are those of :func:`user_agent_category` (Chrome, Firefox,
    Safari, Edge, Mobile, Crawler, Other); there are seven at most, so the
    grand-total window is small.
    """
    from logtally.functions.expressions import user_agent_category

    _positive("hours", hours)
    w = trailing_window(view, now, hours=hours)
    agg = w.groupBy(user_agent_category("user_agent").alias("browser_type")).agg(
        F.count(F.lit(1)).alias("count"), F.count_distinct("ip").alias("unique_ips")
    )
    total = F.sum("count").over(Window.partitionBy())
    return agg.select(
        "browser_type", "count", "unique_ips", (F.col("count") * 100.0 / total).alias("percentage")
    ).orderBy(F.col("count").desc(), "browser_type")
