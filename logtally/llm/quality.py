"""Quality scores from gradient-boosted trees over document statistics.

Trees are grown on histograms of binned statistics, to a fixed depth, and kept
as arrays, so a batch of documents walks all trees together in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm.common import documents, labelled_sample, remainder

# Byte classes whose share of a text is a statistic: letters in each case, digits, white space, line
# ends, sentence marks, brackets and quotes, other ASCII signs, control characters, and non-ASCII bytes.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:?", b"!", b"()[]{}<>\"'", b"#$%&*+=@^_`~", b"|/\\-", bytes(range(9)) + b"\x7f", bytes(range(128, 256))]
_SHARE = np.array([[b in c for c in CLASSES] for b in range(256)], dtype=float)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; a null text counts as empty.

    Shares of the byte classes, then: log of the length, words per byte,
    distinct words and distinct lines as shares, words in a line, the share of
    the commonest byte, and how often a byte repeats its predecessor.
    """
    out = np.zeros((len(texts), len(CLASSES) + 7))
    for i, text in enumerate(texts):
        data = (text.as_py() or "").encode()
        if not data:
            continue
        codes = np.frombuffer(data, np.uint8)
        counts = np.bincount(codes, minlength=256)
        words, lines = data.split(), data.split(b"\n")
        n, m = len(data), max(1, len(words))
        out[i, : len(CLASSES)] = counts @ _SHARE / n
        out[i, len(CLASSES) :] = (np.log1p(n), m / n, len(set(words)) / m, len(set(lines)) / len(lines), np.log1p(m / len(lines)), counts.max() / n, np.count_nonzero(codes[1:] == codes[:-1]) / n)
    return out


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: inner nodes by level, then leaves, one row per tree."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        total = np.full(len(x), self.base)
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and node[0] < inner:  # all rows are on one level
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def grow_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 5.0) -> BoostedTrees:
    """Fit trees to 0/1 labels by Newton steps on the log loss, splitting on histograms of ``bins`` quantiles."""
    rows, width = x.shape
    if not rows:
        return BoostedTrees(np.zeros((0, 0), int), np.zeros((0, 0)), np.zeros((0, 1)), 0.0)
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, j], x[:, j]) for j in range(width)], axis=1)
    share = np.clip(y.mean(), 0.01, 0.99)
    model = BoostedTrees(np.zeros((trees, 2**depth - 1), int), np.full((trees, 2**depth - 1), np.inf), np.zeros((trees, 2**depth)), float(np.log(share / (1 - share))))
    total = np.full(rows, model.base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = y - chance, chance * (1 - chance)
        node = np.zeros(rows, dtype=np.int64)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            g, h = (np.bincount(cell.ravel(), np.repeat(v, width), n * width * bins).reshape(n, width, bins).cumsum(axis=2) for v in (slope, bend))
            gain = g**2 / (h + ridge) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + ridge)
            gain = gain[..., :-1].reshape(n, -1)
            best = gain.argmax(axis=1)
            feature, cut = best // (bins - 1), best % (bins - 1)
            model.feature[t, first : first + n], model.threshold[t, first : first + n] = feature, edges[cut, feature]
            node = 2 * node + 1 + (binned[np.arange(rows), feature[node - first]] > cut[node - first])
        node -= 2**depth - 1
        model.leaf[t] = rate * np.bincount(node, slope, 2**depth) / (np.bincount(node, bend, 2**depth) + ridge)
        total += model.leaf[t][node]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> BoostedTrees:
    """Fit a model to ``labels`` (``doc_id, quality``) of ``docs``, on ``most_rows`` labelled rows at most.

    Rows without a label take no part; without any labelled row every score is 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", most_rows)
    statistics = F.arrow_udf(lambda t: pa.array(list(text_statistics(t)), pa.list_(pa.float64())), T.ArrayType(T.DoubleType()))
    rows = sample.select(statistics("text").alias("x"), F.col("label")).toPandas()
    x, y = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), len(CLASSES) + 7), rows["label"].to_numpy(dtype=float)
    order = np.lexsort(x.T)  # sums then do not depend on the order in which rows arrive
    return grow_trees(x[order], y[order])


def quality_score(model: BoostedTrees, text: Column) -> Column:
    """Each text's chance of good quality under ``model``."""
    return F.arrow_udf(lambda t: pa.array(model.score(text_statistics(t)) if len(t) else [], pa.float64()), T.DoubleType())(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, with a model that saw no label of the held-out quarter.

    ``doc_id, held_out, score, predicted``; texts are predicted good from a score of 0.7.
    """
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(remainder("doc_id", 4) != 2)
    score = quality_score(train_quality(docs, labels), F.col("text"))
    scored = docs.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
