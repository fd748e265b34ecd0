"""Secret scans against the plain patterns; every credential here is made up for the tests."""

import hashlib
import random
import re
import string

from logtally.llm import secrets

PLAIN = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
]


def plain_spans(text):
    found = [(m.start(), k, m.end()) for k, (_, p, good) in enumerate(PLAIN) for m in re.finditer(p, text or "") if good(m)]
    return [f"{PLAIN[k][0]}:{s}:{e}" for s, k, e in sorted(found)]


def test_certain_spans_equal_plain_patterns(spark, tmp_path):
    rng = random.Random(6)
    pieces = ["token", "=", " ", ":", '"', "API_KEY", "Secret", "abcdef0123456789", "AKIA", "ABCDEF123456", "é", "😀", "x", "\n", "-", "passwd='", "z9"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(1500)] + [None, "", "a" * 200_000, "AKIA" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = plain_spans(text)
        assert rows[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), text
        assert set(want) <= set(filter(None, rows[i].spans.split(",")))
        assert rows[i].n_hex == sum(w.startswith("hex") for w in want)


def test_random_runs_are_told_from_names(spark):
    rng = random.Random(8)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(100)]
    names = [f"the-{w}-and-the-other-{w}-of-page-{i}-again" for i, w in enumerate(["station", "message", "entrance", "nation"] * 25)]
    docs = spark.createDataFrame([(i, f"see {t} here", "clash") for i, t in enumerate(keys + names)], "doc_id long, text string, certain string")
    found = {r.doc_id for r in secrets.scan(docs).collect() if r.found}
    assert len([i for i in found if i < 100]) >= 90 and not [i for i in found if i >= 100]
    assert secrets.scan(docs.limit(0)).count() == 0


def test_random_runs_of_every_encoding(spark):
    rng = random.Random(5)
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    codes = [lower + digits, lower + "234567", upper + digits, upper + "234567", lower + upper + digits, lower + upper + digits + "+/"]
    keys = [(k, "".join(rng.choices(code, k=n)) + pad) for k, code in enumerate(codes) for n in (40, 64) for pad in ("", "==") for _ in range(50)]
    names = [f"the-{w}-and-the-other-{w}-of-page-{i}-again" for i, w in enumerate(["station", "message", "entrance", "nation"] * 25)]
    docs = spark.createDataFrame([(k, f"see {key} here") for k, key in keys] + [(-1, f"see {n} here") for n in names], "doc_id long, text string")
    found = [r.doc_id for r in secrets.scan(docs).collect() if r.found]
    assert found.count(-1) == 0 and min(found.count(k) for k in range(len(codes))) >= 180
