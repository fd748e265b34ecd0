"""Visits: each client's requests, split where the client paused."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def client_visits(view: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit of every client, with its entry and exit page.

    A visit ends when the client's next request comes more than
    ``gap_minutes`` later.  Requests without an address or a time belong to
    no visit.  Of several pages at the first or last moment the least counts.

    Time is cut into slots as long as the pause: requests of one slot are
    always of one visit, so only slots have to be put in order, and a client
    with a third of all requests has no more of them than any other.  A visit is
    named after its first slot, so only slots that continue one are looked up.
    """
    if gap_minutes <= 0:
        raise ValueError(f"gap_minutes must be positive, got {gap_minutes!r}")
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("timestamp")
    rows = view.where((F.col("ip") != "") & F.col("timestamp").isNotNull()).withColumn("_at", at).withColumn("_slot", at - F.pmod(at, F.lit(gap)))

    in_order = Window.partitionBy("_ip").orderBy("_of")
    slots = rows.groupBy(F.col("ip").alias("_ip"), F.col("_slot").alias("_of")).agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    before = F.lag("_last").over(in_order)
    slots = slots.withColumn("_new", F.when(before.isNull() | (F.col("_first") - before > gap), F.col("_of")))
    slots = slots.select("_ip", "_of", F.last("_new", ignorenulls=True).over(in_order).alias("_begun"))
    continued = slots.where(F.col("_begun") < F.col("_of"))

    pages = rows.groupBy("ip", "_slot", "path").agg(
        F.min("_at").alias("_first"),
        F.max("_at").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("bytes_sent").alias("_bytes"),
        F.count_if(F.col("status") >= 400).alias("_errors"),
    )
    placed = pages.join(continued, (F.col("ip") == F.col("_ip")) & (F.col("_slot") == F.col("_of")), "left").withColumn("_visit", F.coalesce("_begun", "_slot"))
    by_page = placed.groupBy("ip", "_visit", "path").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("_n"), F.sum("_bytes").alias("_bytes"), F.sum("_errors").alias("_errors")
    )
    return by_page.groupBy("ip", "_visit").agg(
        F.min(F.struct("_first", "path")).alias("_entry"),
        F.min(F.struct((-F.col("_last")).alias("_before"), "path")).alias("_exit"),
        F.sum("_n").alias("requests"),
        F.count(F.lit(1)).alias("unique_paths"),
        F.sum("_bytes").alias("total_bytes"),
        F.sum("_errors").alias("errors"),
    ).select(
        "ip",
        F.timestamp_micros("_entry._first").alias("visit_start"),
        F.timestamp_micros(-F.col("_exit._before")).alias("visit_end"),
        "requests",
        "unique_paths",
        F.col("_entry.path").alias("entry_path"),
        F.col("_exit.path").alias("exit_path"),
        "total_bytes",
        "errors",
    )
