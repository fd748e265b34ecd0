"""Collector JSON lines: hand-made lines and a json.loads brute force."""

import json
from datetime import datetime, timezone

from logtally.plans import jobs
from logtally.plans.tables import table
from logtally.sources.json_logs import json_quarantine, read_json_log, split_request_lines

# The collector lines in this file are made up for the test.
GOOD = {
    "remote_addr": "192.0.2.1", "time_local": "31/Jan/2024:07:15:00 +0800", "request": "GET /a?x=1 HTTP/1.1",
    "status": 200, "body_bytes_sent": 512, "http_user_agent": "curl/8.5.0", "http_referer": "", "request_time": 1.25,
}


def _lines(spark, messages):
    return spark.createDataFrame([(i, m) for i, m in enumerate(messages)], "line_id long, message string")


def test_hand_made_lines(spark):
    quoted = dict(GOOD, status="200")
    no_agent = {k: v for k, v in GOOD.items() if k not in ("http_user_agent", "http_referer")}
    spaced = dict(GOOD, request="GET /a b HTTP/1.1", remote_addr="")
    short = dict(GOOD, request="GET /")
    bad_status = dict(GOOD, status="20x")
    msgs = [json.dumps(GOOD), json.dumps(quoted), json.dumps(no_agent), json.dumps(spaced), json.dumps(short),
            json.dumps(bad_status), '{"remote_addr":"1.2.3.4","time_local":', "[1, 2]",
            json.dumps(dict(GOOD, time_local="31/Feb/2024:07:15:00 +0800"))]
    rows = {r.line_id: r for r in read_json_log(_lines(spark, msgs), keep=["line_id"]).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5]
    r = rows[0]
    assert r.timestamp.replace(tzinfo=None) == datetime(2024, 1, 30, 23, 15)
    assert (r.method, r.path, r.query_string, r.protocol, r.status) == ("GET", "/a", "x=1", "HTTP/1.1", 200)
    assert (r.request_time, r.body_bytes_sent, r.country, r.city, r.day, r.hour) == (1.25, 512, "", "", 30, 23)
    assert rows[1].status == 200
    assert (rows[2].http_user_agent, rows[2].http_referer) == ("", "")
    assert (rows[3].path, rows[3].protocol, rows[3].remote_addr) == ("/a", "b", "")
    assert rows[4].method is None and rows[4].path is None and rows[4].query_string is None
    assert rows[5].status is None
    bad = {r.line_id: r.reason for r in json_quarantine(_lines(spark, msgs), keep=["line_id"]).collect()}
    assert set(bad) == {6, 7, 8}


def test_matches_json_loads(spark, sf01):
    lines = table(spark, sf01, "json_lines")
    expected = {}
    for r in lines.collect():
        try:
            o = json.loads(r.message)
        except ValueError:
            continue
        if not isinstance(o, dict):
            continue
        try:
            ts = datetime.strptime(o.get("time_local") or "", "%d/%b/%Y:%H:%M:%S %z")
        except ValueError:
            continue
        st = o.get("status")
        status = st if isinstance(st, int) else (int(st) if isinstance(st, str) and st.isdigit() else None)
        parts = (o.get("request") or "").split(" ")
        target = parts[1] if len(parts) >= 3 else None
        expected[r.line_id] = (
            o.get("remote_addr"), ts.astimezone(timezone.utc).replace(tzinfo=None), status,
            target.split("?")[0] if target is not None else None,
            o.get("http_user_agent", ""), o.get("http_referer", ""),
        )
    got = {
        r.line_id: (r.remote_addr, r.timestamp.replace(tzinfo=None), r.status, r.path, r.http_user_agent, r.http_referer)
        for r in jobs.read_json_log(spark, sf01).collect()
    }
    assert got == expected


def test_split_request_keeps_lines_with_a_string_request(spark):
    msgs = [json.dumps({"request": "GET /x?a=1?b=2 HTTP/2.0"}), json.dumps({"request": ""}), json.dumps({"x": 1})]
    rows = {r.line_id: r for r in split_request_lines(_lines(spark, msgs)).collect()}
    assert sorted(rows) == [0, 1]
    assert (rows[0].method, rows[0].path, rows[0].query_string, rows[0].protocol) == ("GET", "/x", "a=1", "HTTP/2.0")
    assert rows[1].method is None


def test_only_whole_objects_and_their_own_keys_count(spark):
    good = json.dumps(GOOD)
    after = ["] garbage", ", {}", ', "x": 5', '], "x": [5', ', "end": 1} x', "}", " x", ', "m": {}', '}], "end": 1} x', "[]"]
    own = [dict(GOOD, meta={"request": 5}), dict(GOOD, meta=[{"status": "-5"}]), dict(GOOD, http_user_agent='a}], "b": [')]
    typed = [dict(GOOD, request=5), dict(GOOD, request={"a": "GET /x HTTP/1.1"}), dict(GOOD, status="-5"), dict(GOOD, status=-5), dict(GOOD, request="{a b c")]
    msgs = [good + a for a in after] + [f" {good}\n"] + [json.dumps(m) for m in own + typed]
    lines = _lines(spark, msgs)
    rows = [(r.path, r.status) for r in read_json_log(lines, keep=["line_id"]).orderBy("line_id").collect()]
    assert rows == [("/a", 200)] * 4 + [(None, 200), (None, 200), ("/a", None), ("/a", -5), ("b", 200)]
    assert sorted(r.line_id for r in json_quarantine(lines, keep=["line_id"]).collect()) == list(range(len(after)))
    requests = [r.request for r in split_request_lines(lines).orderBy("line_id").collect()]
    assert requests == [GOOD["request"]] * 6 + ["{a b c"]


def test_each_line_is_parsed_once(spark, sf001):
    plan = read_json_log(table(spark, sf001, "json_lines"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 12
