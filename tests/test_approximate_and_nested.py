"""Approximate reports stay within their stated error; the nested path report
agrees with the flat diagnostics it gathers."""

from pyspark.sql import functions as F

from logtally.functions.expressions import to_ms
from logtally.operators.view import trailing_window
from logtally.plans import jobs
from logtally.plans.tables import DEFAULT_NOW, access_view


def test_approximate_visitors_within_bounds(spark, sf01):
    exact = {r.hour: r for r in jobs.hourly_stats(spark, sf01).collect()}
    approx = {r.hour: r for r in jobs.hourly_stats_approx(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for hour, e in exact.items():
        a = approx[hour]
        assert (a.request_count, a.total_bytes, a.error_count, a.peak_rps) == (
            e.request_count, e.total_bytes, e.error_count, e.peak_rps)
        allowed = 2 if e.unique_ips < 20 else 0.15 * e.unique_ips
        assert a.unique_ips >= 0 and abs(a.unique_ips - e.unique_ips) <= allowed


def test_approximate_percentiles_within_rank_error(spark, sf01):
    approx = {r.path: r for r in jobs.slow_paths_approx(spark, sf01).collect()}
    exact = {r.path: r for r in jobs.slow_paths(spark, sf01, limit=10_000).collect()}
    assert approx.keys() == exact.keys()
    rows = trailing_window(access_view(spark, sf01), DEFAULT_NOW, hours=24).where(
        (F.col("path") != "") & (F.col("request_time") > 0)
    )
    qs = [0.94, 0.96, 0.98, 1.0]
    bounds = rows.groupBy("path").agg(
        F.percentile("request_time", F.array(*[F.lit(q) for q in qs])).alias("b")
    ).select("path", *[to_ms(F.get("b", i)).alias(f"q{i}") for i in range(len(qs))])
    for b in bounds.collect():
        if b.path not in approx:
            continue
        a = approx[b.path]
        assert b.q0 - 0.01 <= a.p95_response_time <= b.q1 + 0.01
        assert b.q2 - 0.01 <= a.p99_response_time <= b.q3 + 0.01
        e = exact[b.path]
        assert (a.request_count, a.avg_response_time, a.max_response_time, a.success_rate) == (
            e.request_count, e.avg_response_time, e.max_response_time, e.success_rate)
