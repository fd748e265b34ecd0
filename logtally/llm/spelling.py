"""Grouping the spellings of a word: near words are found through a reduced alphabet.

Letters are hashed to a few symbols.  Words one edit apart have reduced words
that are equal or one edit apart, so every reduced word's one-edit
neighbourhood is joined with the reduced vocabulary, and the words themselves
then decide.  Of two neighbours only one has to list the other: the longer one
lists what a deletion gives, and of equally long ones the one with the smaller
symbol lists the larger.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import stored, text_slices
from logtally.llm.shingles import mixed

LETTERS = "a-zÀ-ÿ"  # after A-Z are lower-cased
_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n`` of runs of letters with at least that length and that many occurrences; only A-Z are lower-cased."""
    words = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 32 << 20):
            counts = Counter()
            for text in pc.ascii_lower(part.column("text")):
                counts.update(words.findall(text.as_py() or ""))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def reduced_codes(words: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of equally long words' reduced forms, and one row for each word with those of the neighbours it lists.

    ``words`` holds code points, a word in each row.  A neighbour that a word
    does not have is given as the word's own hash.
    """
    rows, n = words.shape
    s = (words % symbols).astype(np.uint64)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]), dtype=np.uint64)
    value = (s + np.uint64(1)) * powers[n - 1 :: -1][:n]  # of each symbol in its place
    begun = np.cumsum(value, axis=1, dtype=np.uint64)
    whole = begun[:, -1:]
    named = lambda x, length: mixed(x + mixed(np.array([length], np.uint64)))
    own = named(whole, n)
    # Leaving out a place moves what stands before it one place on; within a run all places give the same.
    before = (begun - value) * _inverse(_BASE)
    shorter = named(before + whole - begun, n - 1)
    shorter[:, 1:][s[:, 1:] == s[:, :-1]] = np.repeat(own, n - 1, axis=1)[s[:, 1:] == s[:, :-1]]
    near = [own, shorter]
    for more in range(1, symbols):
        changed = named(whole + np.uint64(more) * powers[n - 1 :: -1][:n], n)
        near.append(np.where(s + np.uint64(more) < symbols, changed, own))
    return own[:, 0], np.concatenate(near, axis=1)


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


def near_words(words: DataFrame, symbols: int = 8) -> DataFrame:
    """``a, b, a_n, b_n`` for each two of ``word, n`` that differ by one inserted, deleted or replaced code point, with a < b."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "word", 1 << 17):
            lengths = pc.utf8_length(part.column("word")).to_numpy()
            for n in np.unique(lengths):
                same = part.filter(pa.array(lengths == n))
                points = np.frombuffer("".join(same.column("word").to_pylist()).encode("utf-32-le"), "<u4").reshape(-1, n)
                own, near = reduced_codes(points, symbols)
                near = [np.unique(row).view(np.int64) for row in near]
                yield pa.RecordBatch.from_arrays([same.column("word"), same.column("n"), pa.array(own.view(np.int64)), pa.array(near, pa.list_(pa.int64()))], names=["word", "n", "code", "near"])

    coded = words.mapInArrow(run, "word string, n long, code long, near array<long>")
    listed = coded.select(F.explode("near").alias("code"), F.struct("word", "n").alias("x"))
    pairs = listed.join(coded.select("code", F.struct("word", "n").alias("y")), "code")
    pairs = pairs.where((F.col("x.word") != F.col("y.word")) & (F.levenshtein("x.word", "y.word", 1) == 1))
    low, high = F.least("x", "y"), F.greatest("x", "y")  # by word
    return pairs.select(low["word"].alias("a"), high["word"].alias("b"), low["n"].alias("a_n"), high["n"].alias("b_n")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``word, form`` from each word ends.

    Each round doubles the steps taken.  A form is several times as frequent
    as its word, so paths are short and never closed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if not roots.join(further, "root", "left_semi").take(1):
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, symbols: int = 8) -> DataFrame:
    """Each frequent word of the texts with the spelling it is likely meant to be.

    Returns ``word, form, root, n, n_near, form_n``.  A word's form is the most
    frequent of its near words (ties: the smallest) if that is at least
    ``ratio`` times as frequent, else null; its root is where forms lead.
    More ``symbols`` give longer neighbourhoods and fewer words to compare.
    """
    words = stored(word_counts(docs, min_length, min_count), "words")
    pairs = near_words(words, symbols)
    best = F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))
    sides = pairs.select("a", F.col("b").alias("other"), F.col("b_n").alias("other_n")).union(pairs.select("b", "a", "a_n"))
    near = stored(sides.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), F.min(best).alias("best")), "near")
    found = words.join(near, "word", "left").withColumn("form_n", F.when(-F.col("best.n") >= ratio * F.col("n"), -F.col("best.n")))
    found = found.withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("best.word")))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
