"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

No document is ever taken as clean.  The model is linear in the presence of
words and minimises the non-negative positive-unlabelled risk: the loss of
unlabelled text read as clean, less the share of it that the toxic part of
that text must cause by its prior, and never below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm.common import documents, labelled_sample, remainder

_LETTERS = bytes(b if chr(b).isalpha() and b < 128 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text in lower case; signs and digits separate them."""
    return set((text or "").lower().encode().translate(_LETTERS).decode().split())


@dataclass
class WordModel:
    """A weight for each known word; a text's score is the logistic of their sum."""

    weights: dict[str, float]
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        known = self.weights
        sums = [self.bias + sum(known[w] for w in sorted(known.keys() & words_of(t.as_py()))) for t in texts]
        return pa.array(1 / (1 + np.exp(-np.array(sums, dtype=float))), pa.float64())


def telling_words(sample: DataFrame, most_words: int = 1024, least_z: float = 5.0) -> list[str]:
    """The words whose share of documents differs most surely between rows of ``label`` 1 and 0.

    ``sample`` has ``words, label``; the measure is the two-proportion z score.
    Words below ``least_z`` may differ by chance, as there are so many, and are left out.
    """
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, rest = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    counts = sample.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.sum("label").alias("p"), F.sum(1 - F.col("label")).alias("u"))
    share = (F.col("p") + F.col("u") + 1) / (toxic + rest + 2)
    z = F.abs(F.col("p") / toxic - F.col("u") / rest) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / rest))
    return [r.word for r in counts.withColumn("z", z).where(F.col("z") >= least_z).orderBy(F.desc("z"), "word").limit(most_words).select("word").collect()]


def fit_positive_unlabelled(toxic: np.ndarray, rest: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk, by Adam steps on the logistic loss.

    Where the clean part of the risk falls below zero the model has begun to
    learn the sample by heart, and the step undoes that part instead.
    """
    x = np.hstack([np.vstack([toxic, rest]), np.ones((len(toxic) + len(rest), 1))]).astype(np.float32)
    p, u = slice(0, len(toxic)), slice(len(toxic), None)
    w = np.zeros(x.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for k in range(1, steps + 1):
        z = x @ w.astype(np.float32)
        chance = 1 / (1 + np.exp(-z.astype(float)))
        clean_loss = np.logaddexp(0, z)
        clean_risk = clean_loss[u].mean() - prior * clean_loss[p].mean()
        pull = np.zeros(len(x))
        pull[u] = chance[u] / len(rest)
        pull[p] = -prior * chance[p] / len(toxic)
        if clean_risk < 0:
            pull = -pull
        else:
            pull[p] += prior * (chance[p] - 1) / len(toxic)
        slope = (pull.astype(np.float32) @ x).astype(float)
        slope[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.999**k)) + 1e-8)
    return w[:-1], float(w[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, most_toxic: int = 4000, most_unlabelled: int = 12_000) -> WordModel:
    """Fit a model from the toxic rows of ``labels`` (``doc_id, toxic``) and from text without regard to labels.

    Both are samples of bounded size, chosen by a hash of the id.  The prior
    is the toxic share of the labelled rows.  Without a toxic row every text
    scores near zero.
    """
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < prior < 1:
        return WordModel({}, -20.0 if prior == 0 else 20.0)
    split = F.arrow_udf(lambda t: pa.array([sorted(words_of(x.as_py())) for x in t], pa.list_(pa.string())), T.ArrayType(T.StringType()))
    positive = labelled_sample(docs, labels.where("toxic = 1"), "toxic", most_toxic)
    anything = labelled_sample(docs, docs.select("doc_id", F.lit(0).alias("any")), "any", most_unlabelled)
    sample = positive.union(anything).select(split("text").alias("words"), "label").persist()
    words = telling_words(sample)
    known = F.array_intersect("words", F.array(*map(F.lit, words))) if words else F.array().cast("array<string>")
    rows = sample.select("label", known.alias("words")).toPandas()
    sample.unpersist()
    place = {w: i for i, w in enumerate(words)}
    x = np.zeros((len(rows), len(words)), dtype=np.float32)
    for i, found in enumerate(rows["words"]):
        x[i, [place[w] for w in found]] = 1
    is_toxic = rows["label"].to_numpy() == 1
    if not is_toxic.any() or is_toxic.all():
        return WordModel({}, float(np.log(prior / (1 - prior))))
    weights, bias = fit_positive_unlabelled(x[is_toxic], x[~is_toxic], prior)
    return WordModel(dict(zip(words, weights.tolist())), bias)


def toxicity_score(model: WordModel, text: Column) -> Column:
    """Each text's chance of being toxic under ``model``; a null text counts as empty."""
    return F.arrow_udf(lambda t: model.score(t), T.DoubleType())(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, with a model that saw no label of the held-out fifth.

    ``doc_id, held_out, score, predicted``.
    """
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(remainder("doc_id", 5) != 0)
    score = toxicity_score(train_toxicity(docs, labels), F.col("text"))
    scored = docs.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
