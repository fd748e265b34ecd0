"""Laws the reports keep on the sample tables, whatever the rows are."""

from pyspark.sql import functions as F

from logtally.plans import jobs
from logtally.plans.tables import table
from tests.conftest import rows_of


def test_longer_window_contains_shorter(spark, odd):
    short = jobs.trailing_window(spark, odd, hours=6)
    long = jobs.trailing_window(spark, odd, hours=48)
    assert short.exceptAll(long).count() == 0


def test_status_shares_sum_to_100(spark, odd):
    rows = jobs.status_distribution(spark, odd).collect()
    assert abs(sum(r.percentage for r in rows) - 100.0) < 1e-9
    assert sum(r["count"] for r in rows) == jobs.trailing_window(spark, odd, hours=24).count()


def test_request_classes_add_up(spark, odd):
    for hours in (1, 24):
        (r,) = jobs.realtime_stats(spark, odd, hours=hours).collect()
        assert r.success_count + r.client_errors + r.server_errors == r.total_requests


def test_percentiles_are_ordered(spark, odd):
    for r in jobs.path_latency_stats(spark, odd).collect():
        assert r.min_time <= r.p50_time <= r.p90_time <= r.p95_time <= r.p99_time <= r.max_time


def test_correlations_in_range(spark, odd):
    for r in jobs.path_correlations(spark, odd).collect():
        assert all(-1.0 <= v <= 1.0 for v in tuple(r)[1:])


def test_visitor_totals(spark, odd):
    for r in jobs.visitor_trend(spark, odd).collect():
        assert r.total_uv == r.new_uv + r.returning_uv
    (s,) = jobs.visitor_summary(spark, odd).collect()
    assert s.total_uv == s.new_uv + s.returning_uv
    (d,) = jobs.visitor_distribution(spark, odd).collect()
    assert tuple(d)[:7] == tuple(s)
    assert [tuple(h) for h in d.hour_uvs] == [tuple(h) for h in jobs.hourly_visitors(spark, odd).collect()]


def test_stored_view_and_since_keep_every_row(spark, odd):
    logs = table(spark, odd, "access_log")
    assert jobs.analysis_view(spark, odd).count() == logs.count()
    assert jobs.since_start_time(spark, odd, start="2000-01-01 00:00:00").count() == logs.count()


def test_diagnostic_shares(spark, odd):
    status = jobs.path_status_distribution(spark, odd)
    per_path = status.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 20").count()
    assert per_path == 0
    stats = {r.path: r.request_count for r in jobs.path_latency_stats(spark, odd).collect()}
    for r in jobs.path_top_clients(spark, odd).groupBy("path").agg(F.sum("request_count").alias("s")).collect():
        assert r.s <= stats[r.path]


def test_abuse_report_is_suspicious_ips_plus_place(spark, sf01):
    abuse = jobs.abuse_report(spark, sf01, threshold=10)
    plain = jobs.suspicious_ips(spark, sf01, threshold=10)
    assert rows_of(abuse.drop("country", "city")) == rows_of(plain)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf01):
    names = ["hourly_stats", "visitor_trend", "path_peak_hour", "path_detail", "hourly_visitors", "visitor_summary"]
    before = {n: rows_of(getattr(jobs, n)(spark, sf01)) for n in names}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        after = {n: rows_of(getattr(jobs, n)(spark, sf01)) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
