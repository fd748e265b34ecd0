"""Latency reports: slow paths, a path's detail, its slowest requests.

Percentiles are exact and continuous (linear interpolation at position
``q * (n - 1)``), computed by Spark's ``percentile`` aggregate, which keeps a
count per distinct value.  Request times have millisecond steps, so that
buffer stays small even for a path holding a large share of all rows, and
partial aggregation merges it before the shuffle.  ``approximate=True``
switches to ``percentile_approx`` for inputs where even that is too much.

Means of request time are computed from whole microseconds summed as
integers and divided once, so they do not depend on how rows are
partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.expressions import round2, to_ms, utc_hour_of_day
from logtally.operators.view import trailing_window
from logtally.session import to_utc_datetime, window_start

SLOW_SECONDS = 1.0
APPROX_ACCURACY = 10_000
# Percentages at which the approximate sketch is read: the midpoints of 2,000
# equal steps, fine enough to pick out each order statistic of up to 1,000 rows.
APPROX_GRID = 2_000


def sum_micros(col: str = "request_time") -> Column:
    """Sum of a seconds column in microseconds, as a double, exact for real request times.

    Each value is rounded to whole microseconds and summed as an integer, so
    the sum does not depend on how rows are partitioned.  If a value does
    not fit in 64 bits, or the total would overflow, the sum falls back to
    adding doubles rather than failing the job.
    """
    rt = F.col(col)
    micros = F.round(rt * 1_000_000).try_cast("bigint")
    exact = F.try_sum(micros)
    unfit = F.count_if(rt.isNotNull() & micros.isNull())
    return F.when((unfit == 0) & exact.isNotNull(), exact.cast("double")).otherwise(F.sum(rt * 1_000_000.0))


def mean_ms_from_micros(sum_us: Column, n: Column) -> Column:
    """Mean in milliseconds, rounded to 2 decimals, from a microsecond sum and a count."""
    return round2(F.try_divide(sum_us.cast("double"), n.cast("double")) / 1000)


def approx_continuous_percentile(sketch: Column, n: Column, q: float) -> Column:
    """The continuous percentile ``q`` read from a grid sketch of ``n`` values.

    ``sketch`` is ``percentile_approx(x, grid)`` over :data:`APPROX_GRID`
    midpoints.  The order statistics around position ``q * (n - 1)`` are
    looked up at the grid point inside their rank interval and interpolated
    linearly, as the exact percentile does.  With up to 1,000 values the
    sketch holds every value and the result is exact; beyond, the rank is
    off by at most about 1/2,000 plus the sketch's 1/10,000.
    """
    pos = F.lit(q) * (n - 1)
    lo = F.floor(pos)
    hi = F.ceil(pos)

    def element(i: Column) -> Column:
        j = F.least(
            F.greatest(F.floor((i + 0.5) / n * APPROX_GRID), F.lit(0)), F.lit(APPROX_GRID - 1)
        ).cast("int")
        return F.get(sketch, j)

    return element(lo) + (pos - lo) * (element(hi) - element(lo))


def _latency_aggs(approximate: bool = False) -> list[Column]:
    rt = F.col("request_time")
    if approximate:
        grid = [(j + 0.5) / APPROX_GRID for j in range(APPROX_GRID)]
        pct = F.percentile_approx(rt, grid, APPROX_ACCURACY)
    else:
        pct = F.percentile(rt, F.array(F.lit(0.95), F.lit(0.99)))
    return [
        F.count(F.lit(1)).alias("request_count"),
        sum_micros().alias("_sum_us"),
        pct.alias("_pct"),
        F.max(rt).alias("_max"),
        F.count_if(rt > SLOW_SECONDS).alias("slow_request_count"),
        F.avg("bytes_sent").alias("_avg_bytes"),
        F.count_if(F.col("status") < 400).alias("_ok"),
    ]


def _latency_columns(approximate: bool = False) -> list[Column]:
    n = F.col("request_count")
    if approximate:
        p95 = approx_continuous_percentile(F.col("_pct"), n, 0.95)
        p99 = approx_continuous_percentile(F.col("_pct"), n, 0.99)
    else:
        p95, p99 = F.get(F.col("_pct"), 0), F.get(F.col("_pct"), 1)
    return [
        "path",
        "request_count",
        mean_ms_from_micros(F.col("_sum_us"), n).alias("avg_response_time"),
        to_ms(p95).alias("p95_response_time"),
        to_ms(p99).alias("p99_response_time"),
        to_ms(F.col("_max")).alias("max_response_time"),
        "slow_request_count",
        round2(F.col("slow_request_count") * 100.0 / n).alias("slow_request_rate"),
        round2(F.col("_avg_bytes") / 1024).alias("avg_response_size"),
        round2(F.col("_ok") * 100.0 / n).alias("success_rate"),
    ]


def _timed_rows(view: DataFrame, now, hours: int) -> DataFrame:
    """Window rows with a path and a positive request time."""
    return trailing_window(view, now, hours=hours).where(
        (F.col("path") != "") & (F.col("request_time") > 0)
    )


def slow_paths(
    view: DataFrame,
    now=None,
    hours: int = 24,
    limit: int | None = 20,
    min_requests: int = 10,
    approximate: bool = False,
) -> DataFrame:
    """Paths with at least ``min_requests`` timed requests, slowest 95th percentile first.

    Rows with no recorded time (0) are left out.  ``limit=None`` keeps every
    qualifying path; ``approximate`` reads the tail percentiles from a
    fixed-size sketch per path (see :func:`approx_continuous_percentile`).
    """
    agg = (
        _timed_rows(view, now, hours)
        .groupBy("path")
        .agg(*_latency_aggs(approximate))
        .where(F.col("request_count") >= min_requests)
        .select(*_latency_columns(approximate))
    )
    ordered = agg.orderBy(F.col("p95_response_time").desc(), F.col("path").asc())
    return ordered.limit(limit) if limit is not None else ordered


def _path_rows(view: DataFrame, now, hours: int, path: str | None = None) -> DataFrame:
    rows = trailing_window(view, now, hours=hours).where(F.col("path") != "")
    if path is not None:
        rows = rows.where(F.col("path") == F.lit(path))
    return rows


def peak_hours(rows: DataFrame) -> DataFrame:
    """Per path: the UTC hour of day holding most rows, ties to the lowest hour."""
    by_hour = rows.groupBy("path", utc_hour_of_day("timestamp").alias("_hod")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    # The greatest (count, -hour) picks the busiest hour and, among equals, the lowest.
    return by_hour.groupBy("path").agg(
        F.max_by("_hod", F.struct(F.col("_n"), -F.col("_hod"))).alias("_peak")
    )


def top_status_codes(rows: DataFrame, k: int = 3) -> DataFrame:
    """Per path: its ``k`` most frequent statuses, joined by ', ' (count desc, status asc)."""
    counts = rows.groupBy("path", "status").agg(F.count(F.lit(1)).alias("_n"))
    rank = F.row_number().over(
        Window.partitionBy("path").orderBy(F.col("_n").desc(), F.col("status").asc())
    )
    top = counts.withColumn("_rank", rank).where(F.col("_rank") <= k)
    return top.groupBy("path").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("_rank", "status"))),
                lambda x: x["status"].cast("string"),
            ),
            ", ",
        ).alias("top_status_codes")
    )


def path_peak_hour(view: DataFrame, now=None, hours: int = 24) -> DataFrame:
    """Each path's busiest hour of day, pooled across days, as unpadded text."""
    return peak_hours(_path_rows(view, now, hours)).select(
        "path", F.col("_peak").cast("string").alias("peak_hour")
    )


def path_top_status_codes(view: DataFrame, now=None, hours: int = 24) -> DataFrame:
    """Each path's three most frequent statuses as one text."""
    return top_status_codes(_path_rows(view, now, hours))


def path_detail(view: DataFrame, now=None, hours: int = 24, path: str | None = None) -> DataFrame:
    """Latency, slow share, size and success figures per path over every request.

    Unlike :func:`slow_paths` this counts rows with no recorded time and has
    no minimum; it adds the top status codes and the peak hour as ``HH:00``.
    """
    rows = _path_rows(view, now, hours, path)
    base = rows.groupBy("path").agg(*_latency_aggs()).select(*_latency_columns())
    return (
        base.join(top_status_codes(rows), "path", "left")
        .join(peak_hours(rows), "path", "left")
        .select(
            *[c for c in base.columns],
            "top_status_codes",
            F.format_string("%02d:00", F.col("_peak")).alias("peak_hour"),
        )
    )


def slow_requests(
    view: DataFrame,
    path: str,
    now=None,
    hours: int = 24,
    threshold: float = 0.5,
    limit: int = 50,
) -> DataFrame:
    """The slowest requests of one path above ``threshold`` seconds, slowest first."""
    if path is None:
        raise ValueError("slow_requests needs a path")
    rows = trailing_window(view, now, hours=hours).where(
        (F.col("path") == F.lit(path)) & (F.col("request_time") > threshold)
    )
    out = rows.select(
        "timestamp",
        "path",
        to_ms("request_time").alias("response_ms"),
        "status",
        round2(F.col("bytes_sent") / 1024).alias("size_kb"),
        "ip",
        "user_agent",
        F.col("request_time").alias("_rt"),
    )
    order = [F.col("_rt").desc()] + [
        F.col(c).asc_nulls_first() for c in ("timestamp", "ip", "user_agent", "status", "size_kb")
    ]
    return out.orderBy(*order).limit(limit).drop("_rt")


def slow_paths_with_context(
    view: DataFrame, now=None, hours: int = 24, limit: int = 20, min_requests: int = 10
) -> DataFrame:
    """:func:`slow_paths` plus each path's peak hour and top statuses over all its rows.

    The context is computed only for the winning paths: their rows are
    picked with a semi join before the two extra aggregates.
    """
    ranked = slow_paths(view, now, hours, limit, min_requests)
    rows = _path_rows(view, now, hours).join(ranked.select("path"), "path", "left_semi")
    return (
        ranked.join(peak_hours(rows), "path", "left")
        .join(top_status_codes(rows), "path", "left")
        .select(
            *ranked.columns,
            F.col("_peak").cast("string").alias("peak_hour"),
            "top_status_codes",
        )
        .orderBy(F.col("p95_response_time").desc(), F.col("path").asc())
    )


def latency_changes(view: DataFrame, now=None, hours: int = 24, baseline_days: int = 7, min_requests: int = 10) -> DataFrame:
    """Each path's 95th percentile in the last ``hours`` against the ``baseline_days`` before them.

    Paths need ``min_requests`` timed requests in both periods.  Both
    percentiles come from one pass over the rows, in milliseconds; a negative
    change means that the path became faster.
    """
    now = to_utc_datetime(now)
    recent = F.col("timestamp") >= window_start(now, hours)

    def p95_ms(period: Column) -> Column:
        return F.percentile(F.when(period, F.col("request_time")), F.lit(0.95)) * 1000

    per_path = _timed_rows(view, now, hours + 24 * baseline_days).groupBy("path").agg(
        F.count_if(recent).alias("request_count"),
        F.count_if(~recent).alias("baseline_count"),
        p95_ms(recent).alias("p95_time"),
        p95_ms(~recent).alias("baseline_p95_time"),
    )
    enough = (F.col("request_count") >= min_requests) & (F.col("baseline_count") >= min_requests)
    return per_path.where(enough).withColumn("change_percent", 100 * (F.col("p95_time") / F.col("baseline_p95_time") - 1))
