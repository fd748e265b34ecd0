"""Visits at their boundaries."""

from logtally.operators.visits import client_visits

ROWS = "ip string, at string, path string, status int, bytes_sent long"


def test_pause_of_exactly_the_gap_continues(spark):
    # Requests made up for this test.
    data = [
        ("a", "10:00:00", "/b", 200, 1), ("a", "10:00:00", "/a", 404, 2), ("a", "10:30:00", "/z", 200, 4), ("a", "10:30:00", "/y", 500, 8),
        ("a", "11:00:01", "/b", 200, 16), ("b", "10:10:00", "", 200, 0), (None, "10:00:00", "/", 200, 1), ("", "10:00:00", "/", 200, 1), ("a", None, "/", 200, 1),
    ]
    view = spark.createDataFrame(data, ROWS).selectExpr("*", "CAST('2026-03-02 ' || at AS timestamp) AS timestamp")
    got = [(r.ip, r.visit_start.minute, r.requests, r.unique_paths, r.entry_path, r.exit_path, r.total_bytes, r.errors) for r in client_visits(view).orderBy("ip", "visit_start").collect()]
    assert got == [("a", 0, 4, 4, "/a", "/y", 15, 2), ("a", 0, 1, 1, "/b", "/b", 16, 0), ("b", 10, 1, 1, "", "", 0, 0)]
    assert client_visits(view.limit(0)).count() == 0


def test_only_slots_that_continue_a_visit_are_looked_up(spark):
    # Requests made up for this test: one visit over four half hours that returns to a page, before and after 1970, and one short visit.
    data = [(ip, start + 60 * m, p, 200, 1) for ip, start in (("a", 1772445600), ("a", -7200)) for m, p in ((5, "/x"), (25, "/y"), (40, "/x"), (69, "/z"), (95, "/y"), (95, "/y"))]
    data.append(("b", 1772445600, "/x", 500, None))
    view = spark.createDataFrame(data, "ip string, s long, path string, status int, bytes_sent long").selectExpr("*", "timestamp_seconds(s) AS timestamp")
    visits = client_visits(view)
    got = visits.selectExpr("ip", "unix_seconds(visit_start)", "unix_seconds(visit_end)", "requests", "unique_paths", "entry_path", "exit_path", "total_bytes", "errors")
    long = lambda start: ("a", start + 300, start + 5700, 6, 3, "/x", "/y", 6, 0)
    assert sorted(map(tuple, got.collect())) == [long(-7200), long(1772445600), ("b", 1772445600, 1772445600, 1, 1, "/x", "/x", None, 1)]
    assert "Join LeftOuter" in visits._jdf.queryExecution().optimizedPlan().toString()  # an inner join would need a row for every slot
