"""Requests at once, at the edges of instants and hours."""

from logtally.operators.load import peak_load


def test_requests_in_progress(spark):
    # Requests made up for this test: when they ended and how long they took.
    data = [
        ("10:00:05", 5.0), ("10:00:05", 1.0), ("10:00:06", 1.0), ("10:00:09", 0.0), ("10:00:09", -3.0), ("10:00:09", float("nan")),
        ("12:00:00", 3 * 3600.0), ("12:00:00", 0.0004), ("12:30:00", None), (None, 5.0),
    ]
    view = spark.createDataFrame(data, "at string, request_time double").selectExpr("CAST('2026-03-02 ' || at AS timestamp) AS timestamp", "request_time")
    got = [(r.hour.hour, r.request_count, r.max_per_second, str(r.busiest_second.time()), r.max_in_progress) for r in peak_load(view).orderBy("hour").collect()]
    # One lasts from 09:00 up to 12:00, so it is over when the last hour begins.
    assert got == [(10, 6, 3, "10:00:09", 3), (12, 3, 2, "12:00:00", 0)]
    assert peak_load(view.limit(0)).count() == 0


def test_long_request_counts_in_later_hours(spark):
    view = spark.sql("SELECT timestamp'2026-03-02 12:10:00' AS timestamp, 7200D AS request_time UNION ALL SELECT timestamp'2026-03-02 11:20:00', 0D")
    assert [r.max_in_progress for r in peak_load(view).orderBy("hour").collect()] == [1, 1]
