"""Text layouts: hand-written lines, then every line of the sample tables
against an independent line-by-line Python parser."""

import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from logtally.plans import ingest, jobs
from logtally.plans.tables import table
from logtally.sources.text_logs import compile_layout, expand_layout, parse_by_file_layout, parse_line, parsed_only

# The log lines in this file are made up for the test.
LINES = {
    "common": '192.0.2.1 - - [31/Jan/2024:07:15:00 +0800] "GET /a?x=1 HTTP/1.1" 200 512',
    "combined": '192.0.2.1 - - [31/Jan/2024:07:15:00 +0800] "GET /a?x=1 HTTP/1.1" 200 512 "https://example.com/" "curl/8.5.0"',
    "combinedD": '192.0.2.1 - - [31/Jan/2024:07:15:00 +0800] "GET /a?x=1 HTTP/1.1" 200 512 "https://example.com/" "curl/8.5.0" 1250',
    "combinedCHD": '192.0.2.1 - - [31/Jan/2024:07:15:00 +0800] "GET https example.com /a?x=1 HTTP/1.1" 200 512 "https://example.com/" "curl/8.5.0" 1250',
    "{common} %D": '192.0.2.1 - - [31/Jan/2024:07:15:00 +0800] "GET /a?x=1 HTTP/1.1" 200 512 1250',
}


def _parse(spark, layout, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no int, line string")
    return [r.p for r in parse_line(df, layout).orderBy("line_no").collect()]


@pytest.mark.parametrize("layout", sorted(LINES))
def test_each_layout_reads_the_sample_line(spark, layout):
    (p,) = _parse(spark, layout, [LINES[layout]])
    assert p.ok
    assert p.remote_addr == "192.0.2.1"
    assert p.timestamp.replace(tzinfo=None) == datetime(2024, 1, 30, 23, 15)
    assert (p.method, p.target, p.protocol, p.status, p.body_bytes_sent) == ("GET", "/a?x=1", "HTTP/1.1", 200, 512)
    assert p.duration == (1250 if layout in ("combinedD", "combinedCHD", "{common} %D") else None)
    if layout in ("combined", "combinedD", "combinedCHD"):
        assert (p.http_referer, p.http_user_agent) == ("https://example.com/", "curl/8.5.0")
    else:
        assert p.http_referer is None and p.http_user_agent is None
    if layout == "combinedCHD":
        assert (p.scheme, p.server_host) == ("https", "example.com")


def test_dashes_escapes_and_odd_requests(spark):
    lines = [
        '- - - [01/Feb/2026:00:00:00 +0000] "-" 400 - "-" "-"',  # request "-" keeps its row
        '10.0.0.1 - - [01/Feb/2026:00:00:00 +0000] "GET /a?b?c HTTP/1.1" 200 1 "" "say \\"hi\\" \\\\ ok"',
        '10.0.0.1 - - [01/Feb/2026:00:00:00 +0000] "GET /search results HTTP/1.1" 200 1 "-" " lead"',
        "",
        '10.0.0.1 - - [31/Feb/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "-"',
        '10.0.0.1 - - [01/Feb/2026:00:00:00 +0000] "GET /trunc',
        '10.0.0.1 - - [01/Feb/2026:00:00:00 +0000] "GET" 200 1 "-" "-"',
    ]
    got = _parse(spark, "combined", lines)
    assert got[0].ok and got[0].method is None and got[0].target is None and got[0].remote_addr is None
    assert got[0].body_bytes_sent is None and got[0].http_referer is None and got[0].status == 400
    assert got[1].ok and got[1].target == "/a?b?c" and got[1].http_referer == ""
    assert got[1].http_user_agent == 'say "hi" \\ ok'
    assert got[2].ok and got[2].target == "/search results" and got[2].http_user_agent == " lead"
    assert [g.ok for g in got[3:]] == [False, False, False, False]


def test_host_layout_needs_five_request_parts(spark):
    base = '10.0.0.1 - - [01/Feb/2026:00:00:00 +0800] "{}" 200 10 "-" "-" 7'
    got = _parse(
        spark,
        "combinedCHD",
        [base.format("GET https h /p?q=1 HTTP/1.1"), base.format("GET https h /a b HTTP/1.1"), base.format("-")],
    )
    assert got[0].ok and got[0].target == "/p?q=1" and got[0].duration == 7
    assert not got[1].ok
    assert got[2].ok and got[2].method is None and got[2].scheme is None


def test_layout_expansion_and_rejection():
    assert expand_layout("{common} %D") == '%h %l %u %t "%r" %>s %b %D'
    assert expand_layout("{combined}   %D  ") == expand_layout("combined") + " %D"
    with pytest.raises(ValueError, match="%X"):
        compile_layout("%h %X")


# ---------------------------------------------------------------- brute force

_Q = r'"((?:[^"\\]|\\.)*)"'
_HEAD = r'^(\S+) \S+ \S+ \[([^\]]+)\] '
_PLAIN = {
    "common": _HEAD + _Q + r" (\d+) (-|\d+)$",
    "combined": _HEAD + _Q + r" (\d+) (-|\d+) " + _Q + " " + _Q + "$",
    "combinedD": _HEAD + _Q + r" (\d+) (-|\d+) " + _Q + " " + _Q + r" (\d+)$",
    "combinedCHD": _HEAD + _Q + r" (\d+) (-|\d+) " + _Q + " " + _Q + r" (\d+)$",
    "{common} %D": _HEAD + _Q + r" (\d+) (-|\d+) (\d+)$",
}


def _unesc(s):
    return None if s == "-" else re.sub(r'\\(["\\])', r"\1", s)


def brute_parse(layout, line):
    m = re.match(_PLAIN[layout], line)
    if not m:
        return None
    g = list(m.groups())
    try:
        ts = datetime.strptime(g[1], "%d/%b/%Y:%H:%M:%S %z").astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None
    req = g[2]
    if layout == "combinedCHD":
        if req == "-":
            method = target = protocol = None
        else:
            parts = req.split(" ")
            if len(parts) != 5 or any(p == "" or '"' in p for p in parts):
                return None
            method, target, protocol = parts[0], parts[3], parts[4]
    elif req == "-":
        method = target = protocol = None
    else:
        m2 = re.match(r"^([^ ]+) (.*) ([^ ]+)$", req)
        if not m2:
            return None
        method, target, protocol = m2.group(1), _unesc(m2.group(2)), m2.group(3)
    rest = g[3:]
    status, size = int(rest[0]), (None if rest[1] == "-" else int(rest[1]))
    referer = agent = duration = None
    if layout in ("combined", "combinedD", "combinedCHD"):
        referer, agent = _unesc(rest[2]), _unesc(rest[3])
    if layout in ("combinedD", "combinedCHD"):
        duration = int(rest[4])
    if layout == "{common} %D":
        duration = int(rest[2])
    addr = None if g[0] == "-" else g[0]
    return (addr, ts, method, target, protocol, status, size, referer, agent, duration)


def test_every_sample_line_matches_a_line_by_line_parser(spark, sf01):
    lines = table(spark, sf01, "access_lines")
    files = table(spark, sf01, "log_files")
    layout_of = {r.file_id: r.layout for r in files.collect()}
    expected = {}
    for r in lines.collect():
        layout = layout_of.get(r.file_id)
        if layout in _PLAIN:
            p = brute_parse(layout, r.line)
            if p is not None:
                expected[(r.file_id, r.line_no)] = p
    got = {}
    for layout in _PLAIN:
        for r in ingest.read_layout(lines, files, layout).collect():
            ts = r.timestamp.replace(tzinfo=None)
            got[(r.file_id, r.line_no)] = (
                r.remote_addr, ts, r.method, r.target, r.protocol, r.status,
                r.body_bytes_sent, r.http_referer, r.http_user_agent, r.duration,
            )
    assert set(got) == set(expected)
    wrong = [k for k in expected if expected[k] != got[k]]
    assert not wrong, wrong[:3]


def test_diagnostics_flag_exactly_the_unparsed_lines(spark, sf01):
    diag = jobs.read_with_diagnostics(spark, sf01)
    lines = table(spark, sf01, "access_lines").count()
    assert diag.count() == lines
    parsed = jobs.to_stored_schema(spark, sf01)
    assert diag.where(~F.col("parse_error")).count() == parsed.count()
    bad = diag.where("parse_error").where("remote_addr is not null or status is not null").count()
    assert bad == 0


def test_stored_schema_splits_targets_and_scales_durations(spark):
    df = spark.createDataFrame(
        [(1, 1, "combinedD", '1.2.3.4 - - [01/Feb/2026:10:00:00 +0000] "GET /p?a=1?b=2 HTTP/1.1" 200 5 "-" "-" 1250'),
         (1, 2, "combinedD", '1.2.3.4 - - [01/Feb/2026:10:00:00 +0000] "-" 400 0 "-" "-" 0')],
        "file_id long, line_no int, layout string, line string",
    )
    parsed = parsed_only(parse_by_file_layout(df, ["combinedD"]), ["file_id", "line_no"])
    rows = ingest.to_stored_schema(parsed).orderBy("line_no").collect()
    assert (rows[0].path, rows[0].query_string, rows[0].request_time) == ("/p", "a=1", 1.25)
    assert (rows[0].year, rows[0].month, rows[0].day, rows[0].hour) == (2026, 2, 1, 10)
    assert rows[1].path is None and rows[1].query_string is None and rows[1].request_time == 0.0


def test_raw_text_files_read_like_the_lines_table(spark, sf001, tmp_path):
    lines = table(spark, sf001, "access_lines")
    files = table(spark, sf001, "log_files")
    common = files.where("layout = 'common'").select("file_id")
    raw = [r.line for r in lines.join(common, "file_id").orderBy("line_no").collect()]
    (tmp_path / "access.log").write_text("\n".join(raw) + "\n")
    from logtally.sources.text_logs import read_text_log_files

    want = ingest.read_layout(lines, files, "common").drop("file_id", "line_no")
    got = read_text_log_files(spark, str(tmp_path / "access.log"), "common").select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
