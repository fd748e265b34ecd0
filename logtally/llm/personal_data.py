"""Finding and redacting personal data by weak supervision.

Values that pass their kind's strict rule are always taken: e-mail and IP
addresses, payment cards with a valid check digit, and international phone
numbers.  Looser candidates (national phone numbers, spelled-out e-mail
addresses, social-security numbers) are judged.  Labelers vote on every
candidate, by its shape, by lists of known values, by the words before it and
by what touches it; expectation-maximisation over all votes of the corpus
estimates how reliable each labeler is for each kind, with the strict finds as
known cases.  A logistic span classifier, trained on the resulting chances with
the votes and the word before each candidate, decides which loose ones count.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm.common import documents, stored

KINDS = ["email", "ip", "card", "phone", "ssn"]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE = [
    ("phone", re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")),
    ("ssn", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")),
    ("email", re.compile(r"\b[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63} ?(?:\.|[\[(]dot[\])]) ?[A-Za-z]{2,10}\b")),
]

# Endings of host names, and words that speak for or against a value that follows them.
TOP_LEVEL = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "it", "nl", "ch", "at", "us", "ca"}
SPEAKS_FOR = re.compile(r"(?i)\b(?:e-?mail|mail|contact|write|phone|tel|call|mobile|fax|card|visa|credit|ssn|social|security|address|from)\b")
SPEAKS_AGAINST = re.compile(r"(?i)\b(?:version|release|order|invoice|isbn|serial|build|total|page|figure|section|part)\b")


def _luhn(digits: str) -> bool:
    doubled = (int(c) * 2 for c in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of the values that pass a strict rule, leftmost first and without overlap in a kind."""
    found = []
    taken = 0
    at = text.find("@")
    while at >= 0:  # the part before an @ reaches back to the last sign that cannot belong to it
        local = text[taken:at]
        start = taken + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
        taken = domain.end() if domain else at + 1
        at = text.find("@", taken)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def votes(text: str, kind: int, start: int, end: int, strict: bool) -> list[int]:
    """Each labeler's vote on a candidate: 1 for personal data, -1 against, 0 without an opinion.

    That a value could be valid is no opinion; only what other numbers and names seldom have is.
    """
    value, before = text[start:end], text[max(0, start - 40) : start]
    digits = re.sub("[^0-9]", "", value)
    if kind == 0:
        known = 1 if re.split(r"[^A-Za-z]+", value)[-1].lower() in TOP_LEVEL else 0
    elif kind == 1:
        known = -1 if digits.strip("0") == "" or value.startswith(("0.", "127.")) else 0
    elif kind == 2:
        known = 1 if digits[0] in "3456" else -1
    elif kind == 3:
        known = 1 if strict else -1 if digits[0] in "01" else 0
    else:
        known = -1 if digits[:3] in ("000", "666") or digits[0] == "9" else 0
    shape = 1 if strict or value[0] == "(" else 0
    context = 1 if SPEAKS_FOR.search(before) else -1 if SPEAKS_AGAINST.search(before) else 0
    touches = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    return [shape, known, context, -1 if touches else 0]


WORDS = 256  # groups into which the words before candidates are hashed; group 0 has none
_LAST_WORD = re.compile(r"([^\W\d_]+)[\W_]*\Z")


def candidates(text: str | None) -> list[tuple[int, int, int, int, bool]]:
    """``kind, start, end, pattern, certain`` of a text's candidates, by kind and start; null counts as empty.

    ``pattern`` is a number for what the classifier sees: the kind (5 more for
    a loose candidate) and the four votes as digits, times ``WORDS``, and for a
    loose one the group of the word before it.
    """
    text = text or ""
    certain = certain_spans(text)
    spans = [(*s, True) for s in certain]
    taken = sorted((s, e) for _, s, e in certain)
    starts, reach = [s for s, _ in taken], list(accumulate((e for _, e in taken), max))
    for name, rule in _LOOSE if len(text) >= 9 else []:
        for m in rule.finditer(text) if name != "email" or "at" in text and ("(at)" in text or "[at]" in text) else []:
            before = bisect_left(starts, m.end())  # of the spans that begin before its end, does one reach its start?
            if not before or reach[before - 1] <= m.start():
                spans.append((KINDS.index(name), *m.span(), False))
    out = []
    for kind, start, end, strict in sorted(spans):
        pattern = kind if strict else kind + len(KINDS)
        for v in votes(text, kind, start, end, strict):
            pattern = 10 * pattern + v + 1
        word = None if strict else _LAST_WORD.search(text[max(0, start - 40) : start])
        out.append((kind, start, end, WORDS * pattern + (1 + crc32(word[1].lower().encode()) % (WORDS - 1) if word else 0), strict))
    return out


def labeler_chances(votes: np.ndarray, counts: np.ndarray, certain: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance of each vote pattern of one kind to be personal data, by expectation-maximisation.

    A labeler's vote is worth as much as it is likelier among true than among
    false candidates.  Each is held to be right more often than wrong, but never
    sure, so a common false value cannot turn the votes around; to have no
    opinion says nothing.  ``certain`` patterns are true throughout, and those
    without any vote stay below one half.
    """
    worth = np.ones((votes.shape[1], 2))  # of votes for and against, as logarithms of a ratio
    for _ in range(rounds):
        odds = -0.2 + (votes > 0) @ worth[:, 0] - (votes < 0) @ worth[:, 1]
        chance = np.where(certain, 1.0, 1 / (1 + np.exp(-odds)))
        true, false = chance * counts, (1 - chance) * counts
        share = lambda mass, cast: (mass @ cast + 1) / (mass.sum() + 2)
        ratios = [np.log(share(true, votes == v) / share(false, votes == v)) * v for v in (1, -1)]
        worth = np.clip(np.stack(ratios, axis=1), 0.5, 4.0)
    return chance


def span_classifier(counts: dict[int, int], steps: int = 500) -> tuple[dict[int, float], list[float]]:
    """What speaks for each loose kind with its votes, and for each group of words before; together 0 or more counts.

    A logistic model over the corpus's ``counts`` of patterns, trained towards
    the chances that the labelers' estimated reliabilities give.
    """
    patterns = np.array(sorted(counts), dtype=np.int64)
    weight = np.array([counts[p] for p in patterns.tolist()], dtype=float)
    digits = patterns[:, None] // WORDS // 10 ** np.arange(4, -1, -1) % 10
    kind, loose, cast = digits[:, 0] % len(KINDS), digits[:, 0] >= len(KINDS), digits[:, 1:] - 1
    goal = np.ones(len(patterns))
    for k in np.unique(kind[loose]):
        goal[kind == k] = labeler_chances(cast[kind == k], weight[kind == k], ~loose[kind == k])
    if not loose.any():
        return {}, [0.0] * WORDS
    kind, cast, goal, weight, patterns = (x[loose] for x in (kind, cast, goal, weight, patterns))
    own = np.eye(len(KINDS))[kind]
    x = np.hstack([own, (own[:, :, None] * cast[:, None, :]).reshape(len(own), -1), np.eye(WORDS)[patterns % WORDS]])
    share, w = np.log1p(weight) / np.log1p(weight).sum(), np.zeros(x.shape[1])
    for _ in range(steps):
        w += (share * (goal - 1 / (1 + np.exp(-x @ w)))) @ x - 1e-4 * w
    by_votes = x[:, :-WORDS] @ w[:-WORDS]
    return dict(zip((patterns // WORDS).tolist(), by_votes.tolist())), w[-WORDS:].tolist()


_SPANS = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in ("kind", "start", "end", "pattern")] + [T.StructField("certain", T.BooleanType())]))
_ARROW = pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "start", "end", "pattern")] + [("certain", pa.bool_())]))


def candidate_spans(text: Column) -> Column:
    """The candidates of each whole text as an array of structs."""
    names = ("kind", "start", "end", "pattern", "certain")
    return F.arrow_udf(lambda t: pa.array([[dict(zip(names, c)) for c in candidates(x.as_py())] for x in t], _ARROW), _SPANS)(text)


def pattern_counts(found: DataFrame) -> DataFrame:
    """``pattern, count`` over the ``candidates`` column of all rows.

    A plain explode also filters on the column; where that is computed from
    texts, each would be searched twice, by two Python workers at once.
    """
    return found.select(F.explode_outer("candidates.pattern").alias("pattern")).where("pattern is not null").groupBy("pattern").count()


def trained_classifier(found: DataFrame) -> tuple[dict[int, float], list[float]]:
    """Train on the ``candidates`` column of all rows; only a count per pattern reaches the driver."""
    return span_classifier({r.pattern: r["count"] for r in pattern_counts(found).collect()})


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind, as in ``<EMAIL>``.

    Null texts stay null and ``n_chars``, where there is one, follows the text.
    """
    by_votes, by_word = trained_classifier(docs.select(candidate_spans(F.col("text")).alias("candidates")))

    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for start, end, kind in sorted((s, e, k) for k, s, e, p, certain in candidates(text) if certain or by_votes[p // WORDS] + by_word[p % WORDS] >= 0):
            if start >= at:
                parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    out = docs.withColumn("text", F.arrow_udf(lambda t: pa.array([clean(x.as_py()) for x in t], pa.string()), T.StringType())("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def _joined(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All personal data of all documents, as ``kind:start:end`` in code points, with counts of the certain ones."""
    found = stored(documents(spark, tables_dir).select("doc_id", candidate_spans(F.col("text")).alias("candidates")), "candidates")
    by_votes, by_word = trained_classifier(found)
    of_votes = F.create_map(*(F.lit(x) for item in by_votes.items() for x in item)).cast("map<int,double>")
    of_word = F.array(*map(F.lit, by_word))
    counts_too = lambda s: F.element_at(of_votes, F.floor(s["pattern"] / WORDS).cast("int")) + F.element_at(of_word, s["pattern"] % WORDS + 1) >= 0
    certain = F.filter("candidates", lambda s: s["certain"])
    kinds = F.transform(certain, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, -1)) - F.size(F.array_remove(kinds, k)) for k in range(4)]
    counts = [n.cast("long").alias(f"n_{name}") for n, name in zip(counts, KINDS)]
    spans = F.filter("candidates", lambda s: s["certain"] | counts_too(s))
    return found.select("doc_id", *counts, F.sha2(_joined(certain), 256).alias("base_sha256"), _joined(spans).alias("spans"))
