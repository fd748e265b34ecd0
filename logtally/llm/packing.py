"""Packing tokenized documents into training sequences of a fixed window.

A document is cut into whole windows and one rest.  How often each way of
filling a window with two, three or four rests is used comes from a
non-negative least-squares fit to the histogram of rest lengths; what the
rounded solution leaves over is packed greedily.  Both work on the histogram,
which has one row per length, so the driver's part is the same at any size;
pieces find their place by their rank among those of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.common import documents, ordered_rank, stored, text_slices
from logtally.llm.word_tokens import word_ids

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut it into windows and a rest.

    One row per piece with the checksum of its ids.  A null or empty text is
    a single piece that holds the end id alone.
    """
    end = np.asarray([end_id], dtype="<u4").tobytes()
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer_path)
        for part in text_slices(batches, "text", 4 << 20):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), table.text_ids(part.column("text"))):
                ids += end
                n = len(ids) // 4
                for start in range(0, n, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), n))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)
        table.clear()  # the worker process may serve other jobs next

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def fills(counts: np.ndarray, window: int, tries: int = 4000, seed: int = 11) -> np.ndarray:
    """Ways to fill ``window`` exactly with up to four lengths that occur, zero-padded, longest first.

    ``counts[l]`` is how many pieces have length ``l``.  All fills by one or
    two pieces are listed, and ``tries`` draws each of three and four, drawn
    as often as their lengths occur.
    """
    have = np.flatnonzero(counts)
    found = [np.array([[window, 0, 0, 0]])] if counts[window] else []
    pairs = have[(window - have >= have) & (window - have > 0)]
    pairs = pairs[counts[window - pairs] > 0]
    found.append(np.stack([window - pairs, pairs, 0 * pairs, 0 * pairs], axis=1))
    short = have[have < window]
    if len(short):
        rng = np.random.default_rng(seed)
        weight = counts[short] / counts[short].sum()
        for depth in (3, 4):
            drawn = rng.choice(short, size=(tries, depth - 1), p=weight)
            rest = window - drawn.sum(axis=1)
            fit = (rest > 0) & (counts[np.clip(rest, 0, window)] > 0)
            found.append(np.column_stack([drawn[fit], rest[fit], *([0 * rest[fit]] * (4 - depth))]))
    return np.unique(-np.sort(-np.concatenate(found), axis=1), axis=0).astype(np.int64)


def fitted_repeats(ways: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to use each way: minimise ``|uses of each length - counts|^2`` over repeats of zero or more.

    Projected gradient steps with momentum; the step length bounds the
    largest eigenvalue by the product of the largest row and column sums.
    """
    if not len(ways):
        return np.zeros(0)
    used = ways > 0
    goal = counts.astype(float) * (np.arange(len(counts)) > 0)
    uses = lambda x: np.bincount(ways.ravel(), (x[:, None] * used).ravel(), len(counts))
    step = 1.0 / (4 * uses(np.ones(len(ways))).max())
    x = ahead = np.zeros(len(ways))
    for k in range(steps):
        off = uses(ahead) - goal
        new = np.maximum(0, ahead - step * (off[ways] * used).sum(axis=1))
        ahead, x = new + k / (k + 3) * (new - x), new
    return x


def window_plan(counts: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths of a sequence's pieces, sequences)`` that place every counted piece exactly once."""
    left = counts.copy()
    plan = []

    def use(way: tuple[int, ...], most: float = np.inf) -> None:
        lengths, times = np.unique(way, return_counts=True)
        if n := int(min(most, (left[lengths] // times).min())):
            left[lengths] -= n * times
            plan.append((way, n))

    ways = fills(counts, window)
    repeats = np.rint(fitted_repeats(ways, counts))
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] > 0:
            use(tuple(int(n) for n in ways[i] if n), repeats[i])
    while left.any():  # longest piece first, then always the longest that still fits
        way, room, spare = [], window, left.copy()
        while room and (fit := np.flatnonzero(spare[: room + 1])).size:
            way.append(int(fit[-1]))
            spare[fit[-1]] -= 1
            room -= way[-1]
        use(tuple(way))
    return plan


def places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: ``length, first rank, last rank, first sequence, pieces each, offset``."""
    rows, taken, sequence = [], {}, 0
    for way, n in plan:
        offset = 0
        for length in sorted(set(way), reverse=True):
            each, first = way.count(length), taken.get(length, 0)
            rows.append((length, first, first + n * each - 1, sequence, each, offset))
            taken[length] = first + n * each
            offset += each * length
        sequence += n
    return rows


def pack_pieces(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``window``."""
    spark = pieces.sparkSession
    counts = np.zeros(window + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row per length
        counts[length] = n
    rows = np.array(places(window_plan(counts, window)), dtype=np.int64).reshape(-1, 6)
    # As an Arrow table, since rows would start more Python workers beside those that hold the tokenizer.
    slots = spark.createDataFrame(pa.table(list(rows.T.copy()), names=["_length", "first", "last", "sequence", "each", "at"]))
    ranked = ordered_rank(pieces, ["length"], [], ["doc_id", "start"], "_rank").withColumn("_rank", F.col("_rank") - 1)
    found = ranked.join(F.broadcast(slots), (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("first"), F.col("last")))
    nth = F.col("_rank") - F.col("first")
    return found.select(
        *pieces.columns,
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer_path: str, window: int = 2048) -> DataFrame:
    """Tokenize and pack ``docs``: one row per piece with its sequence and offset there."""
    return pack_pieces(stored(token_pieces(docs, tokenizer_path, window), "pieces"), window)


def tokenizer_file(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 2,048 tokens."""
    return packed_documents(documents(spark, tables_dir), tokenizer_file())
