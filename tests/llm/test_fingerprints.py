"""Fingerprints and their edits against a plain recomputation, and against true shingle sets."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from logtally.llm import fingerprints as fp


def shingles(text):
    w = text.split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_edits_and_likeness(spark):
    rng = random.Random(2)
    words = [f"wörd{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 900))) for _ in range(60)] + [None, "", "one", "two words", " "]
    texts[7] = texts[8]
    ids = rng.sample(range(-50, 10**12), len(texts))
    docs = spark.createDataFrame([(i, t, 5, "clash") for i, t in zip(ids, texts)], "doc_id long, text string, n_chars int, next_id string")
    got = {r.doc_id: r for r in fp.edited_fingerprints(docs.union(docs.limit(3))).collect()}
    order = sorted(zip(ids, [t or "" for t in texts]))
    assert len(got) == len(texts)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text), shingles(edited)
        if len(a) > 300:
            assert got[i].near_edited == pytest.approx(len(a & b) / min(len(a), len(b)), abs=0.3)
        assert 0 <= got[i].near_next <= 1
    assert got[ids[7]].fingerprint == got[ids[8]].fingerprint


def test_merging_and_parts(spark):
    text = " ".join(f"w{i * i % 9973}" for i in range(8000))
    row = spark.createDataFrame([(text, " ".join(text.split()[2000:2600]), None)], "whole string, part string, nothing string")
    whole, part, nothing = (fp.fingerprint(F.col(c)) for c in row.columns)
    got = row.select(fp.containment(whole, part), F.size(whole), F.size(nothing), fp.merged(whole, part) == F.array_sort(F.array_union(whole, part)), fp.containment(nothing, nothing)).first()
    assert got[0] == 1 and 1600 < got[1] < 2400 and list(got[2:]) == [0, True, 1]


def test_single_and_empty(spark):
    one = spark.createDataFrame([(5, "a b c")], "doc_id long, text string")
    assert fp.edited_fingerprints(one).first().near_next == 1
    assert fp.edited_fingerprints(one.limit(0)).count() == 0


def test_short_texts_are_found_in_longer_ones(spark):
    rng = random.Random(7)
    words = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    shorts = [words(24) for _ in range(200)]
    rows = spark.createDataFrame([(s, f"{words(100)} {s} {words(100)}") for s in shorts], "short string, long string")
    assert rows.where(fp.containment(fp.fingerprint(F.col("short")), fp.fingerprint(F.col("long"))) == 1).count() >= 195
