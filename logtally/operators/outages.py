"""Stretches in which an endpoint answered with nothing but server errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def path_outages(view: DataFrame, min_failures: int = 2) -> DataFrame:
    """``path, first_failure, last_failure, recovered_at, failed_requests, unique_ips`` of every outage.

    An outage is an unbroken run of at least ``min_failures`` requests to one
    path with status 500 or more, in order of time and then status;
    ``recovered_at`` is the path's next request, null if there is none.

    Failures between the same two successes are one run.  These are looked up
    within the minute of a failure, and beyond it among the first and last
    successes of the path's minutes, so no task sorts all requests of a path.
    """
    if min_failures < 1:
        raise ValueError(f"min_failures must be positive, got {min_failures!r}")
    minute = F.floor(F.unix_micros("timestamp") / MICROS_PER_MINUTE).alias("minute")
    rows = view.where(F.col("path") != "").select("path", "timestamp", minute, (F.col("status") >= 500).alias("failed"), "ip")
    rows = rows.withColumn("ip", F.when(F.col("failed"), F.col("ip")))
    success = F.when(~F.col("failed"), F.col("timestamp"))

    # What follows is looked up in descending order: frames that begin at the first row grow, while those that end at the last are summed anew for each row.
    minutes = rows.groupBy("path", "minute").agg(F.min(success).alias("first"), F.max(success).alias("last"), F.max("failed").alias("any"))
    others, passed = Window.partitionBy("path"), (Window.unboundedPreceding, -1)
    minutes = minutes.withColumns(
        {
            "_before": F.max("last").over(others.orderBy("minute").rowsBetween(*passed)),
            "_after": F.min("first").over(others.orderBy(F.desc("minute")).rowsBetween(*passed)),
        }
    ).where("any")

    # Only minutes with failures are put in order. At one moment successes come first, as their status is lower.
    moments = rows.join(minutes.select("path", "minute", "_before", "_after"), ["path", "minute"])
    moments = moments.groupBy("path", "minute", "_before", "_after", "timestamp", "failed", "ip").agg(F.count(F.lit(1)).alias("n"))
    within, so_far = Window.partitionBy("path", "minute"), (Window.unboundedPreceding, Window.currentRow)
    failures = moments.withColumns(
        {
            "before": F.max(success).over(within.orderBy("timestamp", "failed").rangeBetween(*so_far)),
            "after": F.min(success).over(within.orderBy(F.desc("timestamp"), F.desc("failed")).rangeBetween(*so_far)),
        }
    ).where("failed")
    runs = failures.groupBy("path", F.coalesce("before", "_before").alias("_since")).agg(
        F.min("timestamp").alias("first_failure"),
        F.max("timestamp").alias("last_failure"),
        F.max(F.coalesce("after", "_after")).alias("recovered_at"),
        F.sum("n").alias("failed_requests"),
        F.count_distinct("ip").alias("unique_ips"),
    )
    return runs.where(F.col("failed_requests") >= min_failures).drop("_since")
