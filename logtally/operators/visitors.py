"""Visitor reports: daily new and returning visitors, a summary, hourly visitors.

A visitor is a client address.  Rows are first reduced to one row per
(day, address) or per address, so later steps handle at most a few rows per
visitor however many requests a heavy client sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.expressions import round2, utc_date, utc_hour_start
from logtally.operators.view import trailing_window
from logtally.session import to_utc_datetime


def _ratio(num, den, scale: float = 1.0):
    return F.coalesce(F.try_divide(num.cast("double") * scale, den.cast("double")), F.lit(0.0))


def visitor_trend(view: DataFrame, now=None, days: int = 7) -> DataFrame:
    """Per UTC date of the last ``days``: new and returning visitors and page views.

    A visitor's first day is its earliest date inside the window; a NULL
    address adds to page views only, while '' is one visitor.
    """
    w = trailing_window(view, now, days=days)
    daily = w.groupBy(utc_date("timestamp").alias("_date"), "ip").agg(F.count(F.lit(1)).alias("_pv"))
    # At most `days` rows per address, so the per-address window stays small.
    first = F.min("_date").over(Window.partitionBy("ip"))
    marked = daily.withColumn("_first", first)
    visitor = F.col("ip").isNotNull()
    agg = marked.groupBy("_date").agg(
        F.count_if(visitor & (F.col("_first") == F.col("_date"))).alias("new_uv"),
        F.count_if(visitor & (F.col("_first") < F.col("_date"))).alias("returning_uv"),
        F.sum("_pv").alias("pv"),
    )
    total = F.col("new_uv") + F.col("returning_uv")
    return agg.select(
        F.col("_date").cast("string").alias("date"),
        "new_uv",
        "returning_uv",
        total.alias("total_uv"),
        "pv",
        F.when(total > 0, round2(F.col("pv") / total)).otherwise(F.lit(0.0)).alias("avg_pv_per_uv"),
    ).orderBy("date")


def _known_visitors(view: DataFrame, now, days: int) -> DataFrame:
    return trailing_window(view, now, days=days).where(F.col("ip").isNotNull() & (F.col("ip") != ""))


def _per_visitor(view: DataFrame, now, days: int) -> DataFrame:
    return _known_visitors(view, now, days).groupBy("ip").agg(
        F.count(F.lit(1)).alias("_pv"), F.min("timestamp").alias("_first")
    )


def _summary_aggs(now) -> list:
    now_date = F.lit(to_utc_datetime(now).date())
    is_new = F.date_diff(now_date, utc_date("_first")) <= 1
    return [
        F.count("ip").alias("total_uv"),
        F.coalesce(F.sum("_pv"), F.lit(0).cast("bigint")).alias("total_pv"),
        F.count_if(F.col("ip").isNotNull() & is_new).alias("new_uv"),
        F.count_if(F.col("ip").isNotNull() & (F.col("_pv") == 1)).alias("_single"),
    ]


def _summary_columns() -> list:
    uv = F.col("total_uv")
    return [
        "total_uv",
        "total_pv",
        "new_uv",
        (uv - F.col("new_uv")).alias("returning_uv"),
        _ratio(F.col("new_uv"), uv, 100.0).alias("new_uv_ratio"),
        F.when(uv > 0, round2(F.col("total_pv") / uv)).otherwise(F.lit(0.0)).alias("avg_pv_per_user"),
        _ratio(F.col("_single"), uv, 100.0).alias("bounce_rate"),
    ]


def visitor_summary(view: DataFrame, now=None, days: int = 7) -> DataFrame:
    """One row over known addresses of the last ``days``: totals, new share, bounce rate.

    New visitors are those first seen in the window at most one calendar
    day before ``now``'s date.  All zeros when the window is empty.
    """
    return _per_visitor(view, now, days).agg(*_summary_aggs(now)).select(*_summary_columns())


def hourly_visitors(view: DataFrame, now=None) -> DataFrame:
    """Distinct known visitors and page views per UTC hour of the last 24 hours."""
    return (
        _known_visitors(view, now, 1)
        .groupBy(utc_hour_start("timestamp").alias("hour"))
        .agg(F.count_distinct("ip").alias("uv"), F.count(F.lit(1)).alias("pv"))
        .orderBy("hour")
    )


def visitor_distribution(view: DataFrame, now=None, days: int = 7) -> DataFrame:
    """The visitor summary with the hourly visitors of the last day as one record.

    The per-visitor rows and the per-hour rows are unioned and reduced by a
    single global aggregate, so the two parts meet without a join.
    """
    visitors = _per_visitor(view, now, days).select(
        "ip", "_pv", "_first", F.lit(None).cast("struct<hour:timestamp,uv:bigint,pv:bigint>").alias("_h")
    )
    hours = hourly_visitors(view, now).select(
        F.lit(None).cast("string").alias("ip"),
        F.lit(None).cast("bigint").alias("_pv"),
        F.lit(None).cast("timestamp").alias("_first"),
        F.struct("hour", "uv", "pv").alias("_h"),
    )
    agg = visitors.unionByName(hours).agg(
        *_summary_aggs(now), F.array_sort(F.collect_list("_h")).alias("hour_uvs")
    )
    return agg.select(*_summary_columns(), "hour_uvs")
