"""Whom a request limit per client would refuse, tried out on stored requests."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def _unlimited(calls: DataFrame, one: int, drained: int) -> DataFrame:
    """Add each request's ``excess`` if none were refused, and the ``stretch`` it belongs to.

    The excess is how far the client's level (requests so far, less what the
    rate allows until then) lies above its lowest point yet.  That point names
    the stretch.  Each hour of a client is ordered on its own, and the hours'
    counts and lowest points are carried on, so no task orders a whole client.
    """
    in_hour = Window.partitionBy("ip", "hour").orderBy("at", "status")
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, 0)
    rows = calls.withColumn("hour", F.floor(F.col("at") / HOUR))
    rows = rows.withColumn("level", F.row_number().over(in_hour).cast("long") * one - F.col("at") * drained).withColumn("lowest", F.min("level").over(so_far))
    earlier = Window.partitionBy("ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("ip", "hour").agg(F.count(F.lit(1)).alias("n"), F.min("level").alias("low"))
    hours = hours.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)) * one)
    hours = hours.select("ip", "hour", "before", F.min(F.col("low") + F.col("before")).over(earlier).alias("low_before"))
    stretch = F.least(F.col("lowest") + F.col("before"), "low_before")
    return rows.join(hours, ["ip", "hour"]).select("ip", "at", "status", stretch.alias("stretch"), (F.col("level") + F.col("before") - stretch).alias("excess"))


def _refused(calls: DataFrame, one: int, drained: int, most: int) -> DataFrame:
    """``ip, refused_count, refused_successes`` of stretches of requests, each replayed in order from an excess of 0."""

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, excess, last = None, 0, 0
        for batch in batches:
            refused = []
            for ip, name, at, status in zip(*(c.to_pylist() for c in batch.columns)):
                level = max(0, excess - drained * (at - last) + one) if stretch == (ip, name) else 0
                if level > most:
                    refused.append((ip, int(status < 400)))
                else:
                    stretch, excess, last = (ip, name), level, at
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in refused], pa.string()), pa.array([r[1] for r in refused], pa.int64())], names=["ip", "success"])

    in_order = calls.select("ip", "stretch", "at", "status").repartition("ip", "stretch").sortWithinPartitions("ip", "stretch", "at", "status")
    found = in_order.mapInArrow(replay, "ip string, success long")
    return found.groupBy("ip").agg(F.count(F.lit(1)).alias("refused_count"), F.sum("success").alias("refused_successes"))


def rate_limit_trial(view: DataFrame, rate: float = 1, burst: int = 5) -> DataFrame:
    """``ip, request_count, refused_count, refused_successes, needed_burst`` for every client under a limit.

    Each request that passes adds 1 to the client's excess, which falls by
    ``rate`` a second and not below 0; the first one adds nothing.  One that
    would raise it above ``burst`` is refused and changes nothing.
    ``needed_burst`` is the smallest ``burst`` that refuses none of the
    client's requests.  Times count in whole microseconds, so a request that
    just reaches the limit passes.  Rows without a client or time are left out.

    Only stretches that exceed the limit are replayed request by request; all
    others follow from running sums.  One stretch is replayed by one task,
    which holds no more of it than a batch.
    """
    exact = Fraction(str(rate))
    if exact <= 0 or burst < 0 or burst != int(burst):
        raise ValueError(f"a limit needs a rate above 0 and a whole burst from 0, got {rate!r} and {burst!r}")
    one, drained = 1_000_000 * exact.denominator, exact.numerator
    calls = view.where("ip <> '' AND timestamp IS NOT NULL").select("ip", F.unix_micros("timestamp").alias("at"), "status")
    calls = _unlimited(calls, one, drained)
    stretches = calls.groupBy("ip", "stretch").agg(F.count(F.lit(1)).alias("n"), F.max("excess").alias("worst"))
    over = stretches.where(F.col("worst") > burst * one).select("ip", "stretch")
    refused = _refused(calls.join(over, ["ip", "stretch"], "left_semi"), one, drained, burst * one)
    clients = stretches.groupBy("ip").agg(F.sum("n").alias("request_count"), F.max("worst").alias("worst"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    needed = F.expr(f"(worst + {one - 1}) DIV {one}").alias("needed_burst")
    return clients.join(refused, "ip", "left").select("ip", "request_count", count("refused_count"), count("refused_successes"), needed)
