"""From raw documents to packed training sequences, stage by stage.

Low-quality texts go, one document of each near-duplicate group stays,
personal data is redacted, sources are mixed to their target weights, and the
result is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm import mixing, near_duplicates, packing, personal_data, quality
from logtally.llm.common import documents, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the texts that a classifier trained on the folder's quality labels rejects; without labels all stay."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality is not null")
    if not labels.join(docs.select("doc_id"), "doc_id", "left_semi").take(1):
        return docs
    model = quality.train_quality(docs, labels)
    return docs.where(quality.quality_score(model, F.col("text")) >= 0.7)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs, words=5, percent=80)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redacted(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and place them in sequences of 2,048 tokens."""
    return packing.packed_documents(docs, packing.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("personal data", redact),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to what the one before has written."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
