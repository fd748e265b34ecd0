"""How much a server had to do at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE, HOUR = 60_000_000, 3_600_000_000


def _in_progress(view: DataFrame, hours: DataFrame) -> DataFrame:
    """``hour, max_in_progress`` for ``hours``, both in microseconds.

    Starts and ends are summed up by moment.  How many requests a minute
    begins with comes from the sums of the minutes before it, so no task sorts
    more than one minute's moments or one row for each minute.
    """
    end = F.unix_micros("timestamp")
    millis = F.when(F.abs("request_time") < 1e12, F.round(F.col("request_time") * 1000)).cast("long")
    requests = view.select(end.alias("end"), (end - 1000 * millis).alias("start")).where("start < end")
    both = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    # An hour may begin with requests in progress and see none begin or end.
    changes = requests.select(F.inline(both)).union(hours.select("hour", F.lit(0)))
    moments = changes.groupBy("at").agg(F.sum("change").alias("change")).withColumn("minute", F.floor(F.col("at") / MINUTE))
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("minute").agg(F.sum("change").alias("change")).select("minute", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    within = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    peaks = moments.withColumn("open", within).groupBy("minute").agg(F.max("open").alias("open")).join(minutes, "minute")
    return peaks.groupBy((F.floor(F.col("minute") / 60) * HOUR).alias("hour")).agg(F.max(F.col("open") + F.col("carried")).alias("max_in_progress"))


def peak_load(view: DataFrame) -> DataFrame:
    """Each hour's ``request_count``, busiest second and greatest number of requests in progress at one instant.

    A request is logged when it ends: it is in progress from ``timestamp``
    minus ``request_time`` (to the millisecond) up to but not at
    ``timestamp``, and counts in every hour that it lasts through.  Of several
    busiest seconds the first is named.  Hours without logged requests have no row.
    """
    second = F.floor(F.unix_micros("timestamp") / 1_000_000)
    seconds = view.where("timestamp IS NOT NULL").groupBy(second.alias("second")).agg(F.count(F.lit(1)).alias("n"))
    busiest = F.max(F.struct("n", -F.col("second")))
    hours = seconds.groupBy((F.floor(F.col("second") / 3600) * HOUR).alias("hour")).agg(F.sum("n").alias("request_count"), busiest.alias("busiest"))
    found = hours.join(_in_progress(view, hours), "hour")
    return found.select(
        F.timestamp_micros("hour").alias("hour"),
        "request_count",
        F.col("busiest.n").alias("max_per_second"),
        F.timestamp_seconds(-F.col("busiest.col2")).alias("busiest_second"),
        "max_in_progress",
    )
