"""Mixing sources to target weights by systematic sampling.

Sources share the corpus by weight, none beyond a fixed number of passes over
itself.  Within a source every document is expected the same number of times;
the running sum of expected copies, shifted by one random offset, emits a
document once per whole number it crosses.  Documents are summed in order of
size, so the words taken miss the target by at most one document's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.common import documents, ordered_rank, stored, word_count


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_passes: float = 3.0) -> DataFrame:
    """``source, source_size, target`` for rows of ``source, size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total of all sizes by weight.  A target stops at ``most_passes`` times
    its source's size and the excess is shared again until none is above:
    with sources sorted by the share rate at which they fill up, the rate is
    the one left once all that fill up below it are full.  Windows here run
    over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    per_source = per_source.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int")))
    per_source = per_source.withColumn("cap", F.col("source_size") * F.lit(float(most_passes))).withColumn("full_at", F.col("cap") / F.col("weight"))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    per_source = per_source.withColumn("rate", (F.sum("source_size").over(everything) - full) / open_weight)
    rate = F.max(F.when(F.col("rate") <= F.col("full_at"), F.col("rate"))).over(everything)
    return per_source.select("source", "source_size", F.least("cap", rate * F.col("weight")).alias("target"))


def with_copies(docs: DataFrame, sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_passes: float = 3.0, seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to ``docs`` (``doc_id, source, size``, any more columns).

    ``sizes`` holds the ``source, size`` of the same rows, without the columns
    that need not be read to find the targets.  Documents without words are
    never taken.  The same rows and ``seed`` always give the same copies.
    """
    targets = source_targets(sizes, weights, most_passes).withColumnRenamed("source", "_source")
    ranked = ordered_rank(docs, ["source"], ["size"], ["doc_id"], "_rank")
    joined = ranked.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    per_doc = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor(offset + per_doc * F.col("_rank")) - F.floor(offset + per_doc * (F.col("_rank") - 1))
    copies = F.when(F.col("size") > 0, crossed).otherwise(F.lit(0)).cast("long")
    return joined.select(*docs.columns, "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_passes: float = 3.0, seed: int = 7) -> DataFrame:
    """The mix itself: each document's row as often as it is taken, with the columns of ``docs``.

    A null text or source is allowed: null texts are empty, and rows without
    a source form one source.
    """
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    taken = with_copies(sized, sizes, weights, most_passes, seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document: ``doc_id, size, source_size, target, taken``."""
    sized = stored(documents(spark, tables_dir).select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mix = with_copies(sized, sized)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
