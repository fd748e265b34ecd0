"""Repeated passages against a table of all word windows."""

import random
from collections import defaultdict

from logtally.llm import repeated_passages as rp


def windows(rows, n=50):
    seen = defaultdict(set)
    for i, text in rows:
        w = (text or "").split()
        for k in range(len(w) - n + 1):
            seen[tuple(w[k : k + n])].add(i)
    covered = defaultdict(set)
    for i, text in rows:
        w = (text or "").split()
        for k in range(len(w) - n + 1):
            if len(seen[tuple(w[k : k + n])]) > 1:
                covered[i] |= set(range(k, k + n))
    return covered


def assert_covers_all_windows(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, start string")
    got = defaultdict(set)
    for r in rp.repeated_passages(docs).collect():
        assert r.other_id != r.doc_id and r.end - r.start >= 50
        got[r.doc_id] |= set(range(r.start, r.end))
    want = windows(rows)
    assert {i: (min(got[i] ^ want[i]), max(got[i] ^ want[i])) for i in {*got, *want} if got[i] != want[i]} == {}
    assert rp.repeated_passages(docs.limit(0)).count() == 0


def test_equals_all_windows(spark):
    rng = random.Random(12)
    words = lambda n: [f"wörd{rng.randrange(4000)}" for _ in range(n)]
    passages = [words(n) for n in (30, 45, 49, 50, 51, 60, 75, 120, 400)]
    rows = []
    for i in range(220):
        text = words(rng.randint(0, 150))
        if i % 3:
            text += passages[i % len(passages)] + words(rng.randint(0, 80))
        rows.append((i * 7, " ".join(text)))
    rows += [(5000, None), (5001, ""), (5002, "same " * 300), (5003, rows[4][1]), (5004, " ".join(words(70) * 2))]
    assert_covers_all_windows(spark, rows)


def test_rare_passages_that_end_in_a_common_notice(spark):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    notice = words(40)
    leads = [words(n) for n in (10, 11, 12)]
    rows = [(i, " ".join(words(30) + (leads[i % 3] if i < 20 else words(12)) + notice + words(30))) for i in range(600)]
    assert_covers_all_windows(spark, rows)


def test_passages_that_a_document_holds_many_times(spark):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    passage = words(55)
    rows = [(1, " ".join(w for _ in range(12) for w in passage + words(20))), (2, " ".join(words(20) + passage)), (3, " ".join(passage * 9))]
    assert_covers_all_windows(spark, rows)
