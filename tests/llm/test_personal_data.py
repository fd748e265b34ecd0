"""Personal data against the plain patterns, on made-up addresses and numbers."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from logtally.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return True


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if passes(k, m[0])]


def test_certain_spans_equal_plain_patterns():
    rng = random.Random(4)
    pieces = ["a", "@", ".", "b-c", "+1", " ", "(555)", "4111 1111 1111 1111", "4111111111111112", "10.0.0.255", "1.2.3.456", "é", "-", "%", "x@y.z", "7", "\n", "0"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 25)))
        assert [(pd_.KINDS[k], s, e) for k, s, e in pd_.certain_spans(text)] == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "+" * 300_000, "1." * 150_000, "a@" * 150_000):
        pd_.certain_spans(text)


def test_redaction_and_loose_candidates(spark):
    texts = [f"please call ({n}55) 123-4567 today" for n in range(2, 10)] * 5 + ["ünï mail jo@example.org from 10.1.2.3", None, "", "clean text of 12 words"]
    docs = spark.createDataFrame([(i, t, len(t or ""), "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_chars int, pattern string")
    got = {r.doc_id: r for r in pd_.redacted(docs).collect()}
    assert got[0].text == "please call <PHONE> today" and got[0].n_chars == 25
    assert got[40].text == "ünï mail <EMAIL> from <IP>" and got[41].text is None and got[42].text == "" and got[43].text == texts[43]
    assert pd_.redacted(docs.limit(0)).count() == 0 and pd_.redacted(docs).columns == docs.columns


def test_context_decides_on_loose_candidates(spark, tmp_path):
    # Numbers made up for this test.
    false = ["part 212-555-1234 in stock", "order 123-45-6789 shipped"] * 500
    true = ["call 212-555-1234 now", "her social security number 123-45-6789", "write to jo (at) example.org"] * 5
    docs = spark.createDataFrame(list(enumerate(false + true + ["or +1 212 555 1234"])), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spans = {r.doc_id: r.spans for r in pd_.personal_data(spark, str(tmp_path)).collect()}
    assert {spans[i] for i in range(1000)} == {""}
    assert [spans[i].split(":")[0] for i in range(1000, 1006)] == ["phone", "ssn", "email"] * 2
    cleaned = {r.doc_id: r.text for r in pd_.redacted(docs).collect()}
    assert cleaned[0] == false[0] and cleaned[1000] == "call <PHONE> now"
    assert [i for i, s in spans.items() if s] == [i for i, t in cleaned.items() if "<" in t]


def test_time_grows_with_the_length_of_a_text():
    # Many spans in one text: each candidate is held against its neighbours alone.
    text = "+1 212 555 1234, 212-555-1234; " * 20_000
    assert len(pd_.candidates(text)) == 40_000


def test_documents_query(spark, sf001):
    rows = {r.doc_id: r for r in pd_.personal_data(spark, sf001).collect()}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.col("text")).collect():
        want = plain_spans(r.text)
        joined = ",".join(f"{k}:{s}:{e}" for k, s, e in want)
        got = rows[r.doc_id]
        assert got.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert got.n_email == sum(k == "email" for k, _, _ in want) and set(filter(None, joined.split(","))) <= set(got.spans.split(","))


def test_patterns_are_counted_in_one_search(spark, capsys):
    docs = spark.createDataFrame([(1, "mail a.b@example.org or call +1 555 010 9999"), (2, None), (3, "nothing")], "doc_id long, text string")
    counts = pd_.pattern_counts(docs.select(pd_.candidate_spans(F.col("text")).alias("candidates")))
    counts.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    found = [s["pattern"] for r in docs.select(pd_.candidate_spans(F.col("text")).alias("c")).collect() for s in r.c]
    assert {r.pattern: r["count"] for r in counts.collect()} == {p: found.count(p) for p in found} and found
