"""Checking a store against the raw logs it was made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.schema import STORED_COLUMNS


def reconcile(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Per UTC hour: raw and stored requests, those missing from the store and those it has too many of.

    Requests match when all stored columns but country and city are equal,
    nulls included, and each matches one other at most.  Equal requests are
    counted before they are sent on, so repeats cost nothing.
    """
    same = [c for c in STORED_COLUMNS if c not in ("country", "city")]
    both = raw.select(*same, F.lit(1).alias("_raw"), F.lit(0).alias("_stored")).unionByName(
        stored.select(*same, F.lit(0).alias("_raw"), F.lit(1).alias("_stored"))
    )
    counts = both.groupBy(*same).agg(F.sum("_raw").alias("_raw"), F.sum("_stored").alias("_stored"))
    hour_micros = F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(3_600_000_000))
    return counts.groupBy(F.timestamp_micros(hour_micros).alias("hour")).agg(
        F.sum("_raw").alias("raw_count"),
        F.sum("_stored").alias("stored_count"),
        F.sum(F.greatest(F.col("_raw") - F.col("_stored"), F.lit(0))).alias("missing_count"),
        F.sum(F.greatest(F.col("_stored") - F.col("_raw"), F.lit(0))).alias("surplus_count"),
    )
