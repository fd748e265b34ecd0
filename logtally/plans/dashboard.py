"""The dashboard: the site reports of one moment together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators import traffic
from logtally.session import to_utc_datetime

DASHBOARD_REPORTS = ["realtime", "top_paths", "hourly", "status_distribution", "top_countries", "suspicious_ips"]


def site_dashboard(view: DataFrame, now=None, threshold: int = 100) -> DataFrame:
    """The dashboard's reports for one moment as one long table.

    One row per report row: ``report`` names the report, ``row_no`` keeps its
    order and ``data`` holds the row as JSON text.  Every report is small
    (one row, a top-k list or at most a week of hours), so they are unioned
    rather than joined.
    """
    now = to_utc_datetime(now)
    parts = {
        "realtime": traffic.realtime_stats(view, now, hours=1),
        "top_paths": traffic.top_paths(view, now, hours=24, limit=10),
        "hourly": traffic.hourly_stats(view, now, days=7),
        "status_distribution": traffic.status_distribution(view, now),
        "top_countries": traffic.top_countries(view, now, hours=24, limit=20),
        "suspicious_ips": traffic.suspicious_ips(view, now, threshold=threshold),
    }
    order_keys = {
        "realtime": [F.lit(1)],
        "top_paths": [F.col("request_count").desc(), F.col("path")],
        "hourly": [F.col("hour")],
        "status_distribution": [F.col("count").desc(), F.col("status_code")],
        "top_countries": [F.col("request_count").desc(), F.col("country")],
        "suspicious_ips": [F.col("request_count").desc(), F.col("ip").asc_nulls_first()],
    }
    frames = []
    for name in DASHBOARD_REPORTS:
        df = parts[name]
        # Each report is already small; a global row number over it is cheap.
        numbered = df.withColumn("row_no", F.row_number().over(Window.orderBy(*order_keys[name])))
        frames.append(
            numbered.select(
                F.lit(name).alias("report"),
                "row_no",
                F.to_json(F.struct(*[c for c in df.columns])).alias("data"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
