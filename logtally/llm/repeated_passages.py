"""Finding passages that several documents share, by hashes of word windows.

Every window of the least length is named by one run of words inside it: the
one that begins where the next few words hash lowest.  The window's own text
selects that run, so equal windows have equal runs in every document.  Windows
meet by their runs; where only one document has a run, its windows are dropped
before they are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.common import documents, text_slices
from logtally.llm.shingles import mixed, word_hashes

# Words of the run by which windows meet, and of those that select it; both are powers of two.
RUN, SELECTING = 32, 4


def _doubled(x: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` (a power of two) hashes in a row."""
    step = 1
    while step < length:
        x = mixed(x[:-step] * np.uint64(3) + x[step:]) if len(x) > step else x[:0]
        step *= 2
    return x


def windows(docs: DataFrame, least_words: int) -> DataFrame:
    """``run, doc_id, at, hashes``: every text's windows of ``least_words`` words, those in a row with the same run together.

    ``at`` is the place of the first of them, in words from 0.
    """
    spare = least_words - RUN

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words, bounds = word_hashes(part.column("text"), lower=False)
            if len(words) < least_words:
                continue
            runs = _doubled(words, RUN)
            hashes = mixed(runs[: len(runs) - spare] * np.uint64(3) + runs[spare:])
            text = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            at = np.flatnonzero(text[: len(hashes)] == text[least_words - 1 :])
            if not len(at):
                continue
            low = np.lib.stride_tricks.sliding_window_view(_doubled(words, SELECTING), spare + 1)
            chosen = at + low[: len(hashes)].argmin(axis=1)[at]
            first = np.flatnonzero(np.diff(chosen, prepend=-1))
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(at)), pa.int32()), pa.array(hashes[at].view(np.int64)))
            owner = text[at[first]]
            columns = [pa.array(runs[chosen[first]].view(np.int64)), part.column("doc_id").take(pa.array(owner)), pa.array(at[first] - bounds[owner], pa.int64()), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["run", "doc_id", "at", "hashes"])

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return known.mapInArrow(run, "run long, doc_id long, at long, hashes array<long>")


def shared_spans(found: DataFrame, least_words: int) -> DataFrame:
    """``doc_id, start, end, other_id``: from the first to the last of the windows in a row that another document has too.

    Such windows begin so close together that they overlap.  Everything after
    the runs have met happens where they are.
    """
    of_run = Window.partitionBy("run")
    met = found.withColumn("least", F.min("doc_id").over(of_run)).withColumn("most", F.max("doc_id").over(of_run)).where("least < most")
    each = met.select("run", "doc_id", "at", F.posexplode("hashes").alias("nth", "hash"))
    same = Window.partitionBy("run", "hash")
    larger = F.min("doc_id").over(same.orderBy(F.desc("doc_id")).rangeBetween(Window.unboundedPreceding, -1))
    each = each.withColumn("larger", larger).withColumn("least", F.min("doc_id").over(same))
    each = each.withColumn("other_id", F.when(F.col("least") < F.col("doc_id"), F.col("least")).otherwise(F.col("larger"))).where("other_id is not null")
    spans = each.groupBy("run", "doc_id", "at").agg(F.min("nth").alias("first"), F.max("nth").alias("last"), F.min("other_id").alias("other_id"))
    return spans.select("doc_id", (F.col("at") + F.col("first")).alias("start"), (F.col("at") + F.col("last") + least_words).alias("end"), "other_id")


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``doc_id, start, end, other_id``: each document's passages of ``least_words`` words or more that another has too.

    Places count words from 0, ``end`` exclusive, and matches that overlap are
    one passage; ``other_id`` is the smallest id it was matched with.  Case
    counts, white space does not.  Repeats inside one document, rows that
    repeat an id, and null or shorter texts give no passage.
    """
    if not RUN < least_words <= 2 * RUN:
        raise ValueError(f"least_words must be {RUN + 1} to {2 * RUN}")
    spans = shared_spans(windows(docs, least_words), least_words)
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    fresh = spans.withColumn("fresh", F.when(F.col("start") < reached, 0).otherwise(1))
    passages = fresh.withColumn("passage", F.sum("fresh").over(by_start)).groupBy("doc_id", "passage")
    return passages.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_id").alias("other_id")).drop("passage")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages of 50 words or more that documents share."""
    return repeated_passages(documents(spark, tables_dir))
