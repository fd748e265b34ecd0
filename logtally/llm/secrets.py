"""Scanning texts for credentials, by rule and by tests of randomness.

Assignments to secret-sounding names, access keys and long hexadecimal runs
are always taken.  Other long runs of letters and digits are put to a battery
of tests that a generated key passes and written language fails: even use of
the alphabet of the encoding it seems to be in, the number of runs, and serial
correlation.  Runs are compared with others of like length over the whole
corpus, and those for which randomness cannot be rejected, at a fixed false
discovery rate, are reported.  All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.common import documents, stored

KINDS = ["assign", "access", "hex", "random"]

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
# Long runs that mix letters and digits; a run is looked at from its first sign only.
MIXED = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"

_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# The signs of the encodings that keys come in, fewest first.
CODES = [
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _LOWER + "234567",
    _UPPER + "234567",
    _LOWER + _DIGITS,
    _UPPER + _DIGITS,
    _UPPER + _LOWER + _DIGITS,
    _UPPER + _LOWER + _DIGITS + "+/",
    _UPPER + _LOWER + _DIGITS + "-_",
    _UPPER + _LOWER + _DIGITS + "+/-_",
]


def matches(text: Column, pattern: str, kind: int) -> Column:
    """``start, end, kind, value`` of a pattern's leftmost matches, in code points from 0.

    What lies between the matches gives their places.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern)

    def placed(values: Column) -> Column:
        gaps = F.transform(F.array(between), lambda g: F.transform(g, F.char_length))
        sizes = F.transform(values, F.char_length)
        start = lambda g, i: F.aggregate(F.slice(g, 1, i + 1), F.lit(0), lambda a, x: a + x) + F.aggregate(F.slice(sizes, 1, i), F.lit(0), lambda a, x: a + x)
        found = lambda g: F.transform(values, lambda v, i: F.struct(start(g, i).alias("start"), (start(g, i) + F.char_length(v)).alias("end"), F.lit(kind).alias("kind"), v.alias("value")))
        return F.element_at(F.transform(gaps, found), 1)

    return F.element_at(F.transform(F.array(values), lambda v: F.when(F.size(v) > 0, placed(v))), 1)


def _upper_tail(z: Column) -> Column:
    """The normal distribution's chance of ``z`` or more, to about a hundredth of itself; 0.5 below zero."""
    z = F.greatest(z, F.lit(0.0))
    return 0.5 * F.exp(-0.717 * z - 0.416 * z * z)


def randomness(value: Column) -> Column:
    """How likely a run at least this uneven is under pure chance, from three tests joined by Bonferroni's rule.

    The run is held against the encoding of fewest signs that has all of its
    own; ``=`` only pads and is left out.
    """
    code = F.coalesce(*(F.when(F.translate(value, f"{signs}=", "") == "", signs) for signs in CODES))

    def tests(run: Column) -> Column:
        code, places = run["code"], run["places"]
        n, k = F.size(places).cast("double"), F.char_length(code).cast("double")
        squares = F.aggregate(F.sequence(F.lit(1), F.char_length(code)), F.lit(0.0), lambda a, i: a + F.pow(n - F.size(F.array_remove(places, i)), F.lit(2.0)))
        uneven = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        pairs = F.sequence(F.lit(1), F.size(places) - 1)
        high = lambda i: F.element_at(places, i) * 2 > k
        turns = F.aggregate(pairs, F.lit(0.0), lambda a, i: a + F.when(high(i) != high(i + 1), 1.0).otherwise(0.0))
        runs = F.abs(turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        off = lambda i: F.element_at(places, i) - (k + 1) / 2
        serial = F.abs(F.aggregate(pairs, F.lit(0.0), lambda a, i: a + off(i) * off(i + 1))) / ((k * k - 1) / 12) / F.sqrt(n - 1)
        return F.least(F.lit(1.0), 3 * F.least(_upper_tail(uneven), 2 * _upper_tail(runs), 2 * _upper_tail(serial)))

    places = F.filter(F.transform(F.split(value, ""), lambda c: F.when(c != "", F.instr(code, c))), lambda p: p > 0)
    return F.element_at(F.transform(F.array(F.struct(code.alias("code"), places.alias("places"))), tests), 1)


def candidates(text: Column) -> tuple[Column, Column]:
    """The certain secrets of a whole text by start and kind, and its other long runs with their ``chance`` and ``band``."""
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,kind:int,value:string>>")
    assign = F.filter(F.coalesce(matches(text, ASSIGN, 0), none), lambda m: F.char_length(F.regexp_extract(m["value"], ASSIGN, 1)) >= 8)
    certain = F.concat(assign, F.coalesce(matches(text, ACCESS, 1), none), F.coalesce(matches(text, HEX, 2), none))
    spans = F.array_sort(F.transform(certain, lambda m: F.struct(m["start"], m["kind"], m["end"])))
    judged = F.transform(
        F.coalesce(matches(text, MIXED, 3), none),
        lambda m: F.struct(m["start"], m["kind"], m["end"], randomness(m["value"]).alias("chance"), F.floor(F.log2(m["end"] - m["start"])).cast("int").alias("band")),
    )
    return spans, judged


def rejection_limits(judged: DataFrame, rate: float = 0.01) -> dict[int, float]:
    """For each length band, the chance up to which randomness is rejected at false discovery ``rate``.

    The step-up rule of Benjamini and Hochberg over counts per hundredth of a
    decade of ``chance``: the largest step whose chance is at most ``rate``
    times the share of runs at or below it.  Steps and bands are few, whatever
    the number of runs.
    """
    step = F.greatest(F.floor(F.log10(F.greatest("chance", F.lit(1e-30))) * 100), F.lit(-3000))
    counts = judged.groupBy("band", step.alias("step")).agg(F.count(F.lit(1)).alias("n"), F.max("chance").alias("chance"))
    below = F.sum("n").over(Window.partitionBy("band").orderBy("step"))
    share = below / F.sum("n").over(Window.partitionBy("band"))
    ranked = counts.withColumn("share", share).where(F.col("chance") <= rate * F.col("share"))
    return {r.band: r.limit for r in ranked.groupBy("band").agg(F.max("chance").alias("limit")).collect()}


def scan(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """``doc_id, certain, found`` for every row: certain secrets, and those with the random runs that touch none of them.

    Both are arrays of ``start, kind, end``, by start and kind; null texts are empty.
    """
    certain, judged = candidates(F.col("text"))
    held = stored(docs.select("doc_id", certain.alias("certain"), judged.alias("judged")), "secrets")
    limits = rejection_limits(held.select(F.inline("judged")), rate)
    by_band = F.create_map(*(F.lit(x) for band, most in sorted(limits.items()) for x in (band, most))) if limits else None
    rejected = (lambda r: r["chance"] <= F.coalesce(F.element_at(by_band, r["band"]), F.lit(-1.0))) if limits else (lambda r: F.lit(False))
    apart = lambda r: ~F.exists("certain", lambda c: (c["start"] < r["end"]) & (r["start"] < c["end"]))
    random_runs = F.transform(F.filter("judged", lambda r: ~rejected(r) & apart(r)), lambda r: F.struct(r["start"], r["kind"], r["end"]))
    return held.select("doc_id", "certain", F.array_sort(F.concat("certain", random_runs)).alias("found"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of all documents as ``kind:start:end`` in code points, with counts of the certain ones."""
    kinds = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")
    found = scan(documents(spark, tables_dir))
    of_kind = F.transform("certain", lambda s: s["kind"])
    counts = [(F.size("certain") - F.size(F.array_remove(of_kind, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("certain")), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
