"""A trial of request limits against replaying every client request by request."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from logtally.operators.rate_limits import rate_limit_trial


def refusals(calls, rate, burst):
    excess, last, refused, successes = Fraction(0), None, 0, 0
    for at, status in sorted(calls):
        level = Fraction(0) if last is None else max(Fraction(0), excess - rate * Fraction(at - last, 10**6) + 1)
        if level > burst:
            refused, successes = refused + 1, successes + (status < 400)
        else:
            excess, last = level, at
    return refused, successes


def expected(rows, rate, burst):
    clients = defaultdict(list)
    for ip, at, status in rows:
        if ip:
            clients[ip].append((at, status))
    need = lambda calls: next(b for b in range(len(calls) + 1) if not refusals(calls, rate, b)[0])
    return {(ip, len(calls), *refusals(calls, rate, burst), need(calls)) for ip, calls in clients.items()}


def view(spark, rows):
    return spark.createDataFrame(rows, "ip string, at long, status int").selectExpr("ip", "timestamp_micros(at) AS timestamp", "status")


def test_equals_a_replay_of_every_request(spark):
    rng = random.Random(4)
    start = 1_772_400_000_000_000 - 20_000_000  # 20 seconds before a full hour
    rows = [(None, start, 200), ("", start, 200), ("one", start, 200)]
    for client in range(12):
        at = start
        for _ in range(60):
            at += rng.choice([0, 0, 100_000, 500_000, 1_000_000, 1_000_001, 4_000_000, 3_600_000_000 if client % 3 == 0 else 0])
            rows.append((f"client {client}", at, rng.choice([200, 304, 404, 503])))
    for rate, exact, burst in ((1, Fraction(1), 5), (0.3, Fraction(3, 10), 2), (2.5, Fraction(5, 2), 0)):
        assert {tuple(r) for r in rate_limit_trial(view(spark, rows), rate, burst).collect()} == expected(rows, exact, burst)


def test_a_request_that_just_reaches_the_limit_passes(spark):
    rows = [("a", 0, 200)] * 6 + [("b", 0, 200)] * 7 + [("c", 0, 200)] * 6 + [("c", 999_999, 200), ("d", 1_000_000, 200)]
    got = {tuple(r) for r in rate_limit_trial(view(spark, rows)).collect()}
    assert got == {("a", 6, 0, 0, 5), ("b", 7, 1, 1, 6), ("c", 7, 1, 1, 6), ("d", 1, 0, 0, 0)}
    assert rate_limit_trial(view(spark, [("a", 0, 200)]).limit(0)).count() == 0
    with pytest.raises(ValueError):
        rate_limit_trial(view(spark, rows), rate=0)
