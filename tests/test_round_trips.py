"""Bulk round trips with random made-up inputs: requests split like the collector,
escaped text fields rendered into log lines and read back exactly."""

import random

from pyspark.sql import functions as F

from logtally.functions.expressions import split_request
from logtally.sources.text_logs import parse_line

ALPHABET = "abcXYZ09/?=&. -_%\"\\é東"


def _rand_text(rng, n):
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, n)))


def python_split(request):
    parts = request.split(" ")
    if len(parts) < 3:
        return (None, None, None, None)
    target = parts[1]
    pieces = target.split("?")
    return (parts[0], pieces[0], pieces[1] if len(pieces) > 1 else "", parts[2])


def test_split_request_matches_python(spark):
    rng = random.Random(11)
    requests = [_rand_text(rng, 30) for _ in range(2000)] + ["GET /a?b?c HTTP/1.1", "", "  ", "GET  HTTP/1.1"]
    df = spark.createDataFrame([(r,) for r in requests], "request string")
    cols = split_request(F.col("request"))
    got = df.select("request", cols["method"], cols["path"], cols["query_string"], cols["protocol"]).collect()
    for r in got:
        assert tuple(r)[1:] == python_split(r.request), r.request


def _escape(text):
    return text.replace("\\", "\\\\").replace('"', '\\"')


def test_escaped_fields_read_back_exactly(spark):
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        referer = _rand_text(rng, 40)
        agent = _rand_text(rng, 60)
        target = "/" + "".join(rng.choice("ab?=é东 ") for _ in range(rng.randint(0, 20)))
        line = (f'10.0.{i % 250}.1 - - [02/Mar/2026:10:{i % 60:02d}:00 +0000] "GET {_escape(target)} HTTP/1.1" '
                f'200 {i} "{_escape(referer)}" "{_escape(agent)}"')
        rows.append((i, line, target, referer, agent))
    df = spark.createDataFrame(rows, "i int, line string, target string, referer string, agent string")
    got = parse_line(df, "combined").select("i", "target", "referer", "agent", "p").collect()
    for r in got:
        assert r.p.ok, r.i
        assert r.p.http_referer == (None if r.referer == "-" else r.referer)
        assert r.p.http_user_agent == (None if r.agent == "-" else r.agent)
        assert r.p.target == r.target
