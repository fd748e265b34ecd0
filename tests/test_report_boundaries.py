"""Reports on small hand-built rows: thresholds at equality, empty input,
percentile interpolation, constant columns, partition independence."""

from datetime import datetime, timedelta, timezone

import pytest

from logtally.operators import latency, traffic, visitors
from logtally.operators.view import analysis_view, since_start_time, trailing_window
from logtally.schema import STORED_SCHEMA

# Requests in this file are made up for the test.
NOW = datetime(2026, 3, 3, tzinfo=timezone.utc)


def stored(spark, rows):
    """Stored rows from dicts; unspecified columns are NULL."""
    names = [f.name for f in STORED_SCHEMA.fields]
    full = []
    for r in rows:
        d = dict.fromkeys(names)
        d.update(r)
        full.append(tuple(d[n] for n in names))
    return spark.createDataFrame(full, STORED_SCHEMA)


def req(ip="10.0.0.1", path="/a", seconds_before=60, status=200, rt=0.1, size=100, agent="curl/8", **kw):
    ts = NOW - timedelta(seconds=seconds_before)
    return dict(remote_addr=ip, path=path, timestamp=ts, status=status, request_time=rt, body_bytes_sent=size,
                http_user_agent=agent, country="X", city="Y", year=ts.year, month=ts.month, day=ts.day,
                hour=ts.hour, **kw)


def test_view_defaults(spark):
    v = analysis_view(stored(spark, [dict(timestamp=NOW, country=None), dict(timestamp=NOW, country="")]))
    rows = v.collect()
    assert [r.country for r in rows] == ["Unknown", ""]
    r = rows[0]
    assert (r.ip, r.method, r.path, r.status, r.bytes_sent, r.request_time, r.city) == (None, "", "", 0, 0, 0.0, "")


def test_window_bound_is_inclusive_and_open_ended(spark):
    rows = [req(seconds_before=3600), req(seconds_before=3601), req(seconds_before=-600)]
    v = analysis_view(stored(spark, rows))
    assert trailing_window(v, NOW, hours=1).count() == 2
    with pytest.raises(ValueError):
        trailing_window(v, NOW, hours=0)


def test_empty_window_gives_zero_rows(spark):
    v = analysis_view(stored(spark, [req(seconds_before=10 * 86400)]))
    (r,) = traffic.realtime_stats(v, NOW).collect()
    assert tuple(r) == (0, 0, 0, 0.0, 0, 0.0, 0.0, 0, 0, 0, 0.0)
    (s,) = visitors.visitor_summary(v, NOW).collect()
    assert tuple(s) == (0, 0, 0, 0, 0.0, 0.0, 0.0)
    (d,) = visitors.visitor_distribution(v, NOW).collect()
    assert d.hour_uvs == []
    assert traffic.top_paths(v, NOW).count() == 0


def test_realtime_classes_add_up(spark):
    rows = [req(status=s) for s in (200, 304, 400, 404, 499, 500, 503)] + [req(status=None)]
    (r,) = traffic.realtime_stats(analysis_view(stored(spark, rows)), NOW).collect()
    assert r.success_count + r.client_errors + r.server_errors == r.total_requests == 8
    assert (r.success_count, r.client_errors, r.server_errors) == (3, 3, 2)


def test_zero_times_left_out_of_slow_paths_only(spark):
    rows = [req(rt=None), req(rt=0.0), req(rt=2.0)]
    v = analysis_view(stored(spark, rows))
    (s,) = latency.slow_paths(v, NOW, min_requests=1).collect()
    assert s.request_count == 1
    (d,) = latency.path_detail(v, NOW).collect()
    assert d.request_count == 3 and d.peak_hour == "23:00" and d.top_status_codes == "200"


def test_threshold_equality(spark):
    rows = [req(ip="1.1.1.1") for _ in range(10)] + [req(ip="2.2.2.2") for _ in range(11)]
    v = analysis_view(stored(spark, rows))
    assert [r.ip for r in traffic.suspicious_ips(v, NOW, threshold=10).collect()] == ["2.2.2.2"]
    assert latency.slow_paths(v, NOW, min_requests=21).count() == 1


def test_visitors_new_then_returning(spark):
    rows = [req(ip="9.9.9.9", seconds_before=36 * 3600), req(ip="9.9.9.9", seconds_before=60), req(ip=None),
            req(ip="", seconds_before=60)]
    v = analysis_view(stored(spark, rows))
    trend = {r.date: r for r in visitors.visitor_trend(v, NOW).collect()}
    assert (trend["2026-03-01"].new_uv, trend["2026-03-02"].returning_uv, trend["2026-03-02"].new_uv) == (1, 1, 1)
    assert trend["2026-03-02"].pv == 3
    (s,) = visitors.visitor_summary(v, NOW).collect()
    assert (s.total_uv, s.new_uv, s.returning_uv, s.bounce_rate) == (1, 0, 1, 0.0)


def test_results_do_not_depend_on_partitioning(spark, sf01):
    from logtally.plans.tables import access_view

    v = access_view(spark, sf01)
    a = sorted(map(tuple, latency.slow_paths(v, NOW, limit=None, min_requests=1).collect()))
    b = sorted(map(tuple, latency.slow_paths(v.repartition(13, "ip"), NOW, limit=None, min_requests=1).collect()))
    assert a == b


def test_since_start_time_forms(spark):
    rows = [req(seconds_before=3600 * h) for h in (1, 10, 20)]
    s = stored(spark, rows)
    assert since_start_time(s, "2026-03-02T14:00:00+08:00").count() == 2
    assert since_start_time(s, "2026-03-02T10:00:00+08:00").count() == 3
    assert since_start_time(s, "2026-03-02 14:00:00").count() == 2
    with pytest.raises(ValueError):
        since_start_time(s, "yesterday")
