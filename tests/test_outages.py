"""Outages of endpoints: runs of failures across minutes, and no frame that is summed anew for each row."""

from logtally.operators.outages import path_outages


def test_runs_across_minutes_and_ties(spark):
    # Requests made up for this test.
    data = [
        ("/a", "10:00:10", 200, "x"), ("/a", "10:00:20", 500, "x"), ("/a", "10:05:00", 503, "y"), ("/a", "10:09:00", 500, None), ("/a", "10:09:30", 404, "x"),
        ("/a", "10:09:40", 500, "x"), ("/a", "10:09:40", 200, "x"), ("/a", "10:09:50", 500, ""), ("/b", "10:00:00", 500, "x"), ("/b", "10:00:00", 200, "x"),
    ]
    view = spark.createDataFrame(data, "path string, at string, status int, ip string").selectExpr("*", "CAST('2026-03-02 ' || at AS timestamp) AS timestamp")
    found = path_outages(view, min_failures=1)
    got = [(r.path, str(r.first_failure)[11:], str(r.last_failure)[11:], r.recovered_at and str(r.recovered_at)[11:], r.failed_requests, r.unique_ips) for r in found.orderBy("path", "first_failure").collect()]
    assert got == [("/a", "10:00:20", "10:09:00", "10:09:30", 3, 2), ("/a", "10:09:40", "10:09:50", None, 2, 2), ("/b", "10:00:00", "10:00:00", None, 1, 1)]
    assert "unboundedfollowing" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
