"""Quality and toxicity classifiers: held-out accuracy, odd rows and missing labels."""

import numpy as np
import pyarrow as pa

from logtally.llm import quality, toxicity


def held_out(spark, folder, query, label):
    scored = query(spark, folder).where("held_out")
    return scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where(f"{label} is not null").select("score", "predicted", label).toPandas()


def test_quality_on_held_out_rows(spark, sf01):
    rows = held_out(spark, sf01, quality.document_quality, "quality")
    assert (rows["predicted"] == rows["quality"]).mean() > 0.93


def test_toxicity_on_held_out_rows(spark, sf01):
    rows = held_out(spark, sf01, toxicity.document_toxicity, "toxic")
    assert (rows["predicted"] == rows["toxic"]).mean() > 0.93


def test_scores_of_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").count()
    for query in (quality.document_quality, toxicity.document_toxicity):
        rows = query(spark, odd).toPandas()
        assert len(rows) == docs and rows["score"].between(0, 1).all()


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", "x"), (2, None, "y")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = quality.train_quality(docs, labels)
    assert [r.s for r in docs.select(quality.quality_score(model, docs.text).alias("s")).collect()] == [0.5, 0.5]
    assert toxicity.train_toxicity(docs, labels).score(pa.array(["a", None, ""])).to_pylist() == [toxicity.WordModel({}, -20.0).score(pa.array([""]))[0].as_py()] * 3


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 5))
    y = ((x[:, 1] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    model = quality.grow_trees(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_unlabelled_text_may_hold_toxic_rows():
    rng = np.random.default_rng(5)
    toxic = rng.random((300, 30)) < np.r_[np.full(5, 0.5), np.full(25, 0.2)]
    clean = rng.random((2000, 30)) < np.r_[np.zeros(5), np.full(25, 0.2)]
    rest = np.vstack([clean[:1800], toxic[:200]])
    w, b = toxicity.fit_positive_unlabelled(toxic[200:].astype(float), rest.astype(float), 0.1)
    assert (clean[1800:] @ w + b < 0).mean() > 0.95 and (toxic[:200] @ w + b > 0).mean() > 0.8
