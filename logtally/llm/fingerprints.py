"""Document fingerprints that scale with the document.

A fingerprint keeps every word-shingle hash below a fixed fraction of the hash
range, so its size follows the text's, fingerprints of parts merge by union,
and the share of a small document inside a large one can be read off.  All of
it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.common import documents, stored


def fingerprint(text: Column, one_in: int = 4, words: int = 5) -> Column:
    """The sorted distinct hashes of a text's shingles that fall into the lowest ``1 / one_in`` of the range.

    A shingle is ``words`` words in a row, or all words of a shorter text.
    The fraction is large enough for texts of a few dozen words to hold several.
    Where no hash is low enough the smallest one stands in, which longer texts
    may not hold; a null text or one without words has an empty array.
    """
    hashes = F.transform(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        last = F.greatest(F.size(h) - (words - 1), F.lit(1))
        each = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(*(F.get(h, i + (k - 1)) for k in range(words))))
        return F.when(F.size(h) > 0, each).otherwise(F.array().cast("array<bigint>"))

    most = -(2**63) + 2**64 // one_in
    low = lambda all_hashes: F.filter(all_hashes, lambda h: h < most)
    kept = lambda s: F.when((F.size(low(s)) > 0) | (F.size(s) == 0), F.array_sort(F.array_distinct(low(s)))).otherwise(F.array(F.array_min(s)))
    # One-element arrays bind the intermediate results, so that none is computed twice.
    bound = F.transform(F.transform(F.array(F.coalesce(hashes, F.array().cast("array<bigint>"))), shingles), kept)
    return F.element_at(bound, 1)


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the smaller text's shingles that the other text has too, from 0 to 1.

    Two empty fingerprints are alike; an empty one is unlike any other.
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' shingles together (exact but for stand-ins of very short texts)."""
    return F.array_sort(F.array_union(a, b))


def as_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal numbers of 16 digits, one after another."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def following(ids: DataFrame) -> DataFrame:
    """``doc_id, next_id`` for distinct ids: the next larger one, and the smallest after the largest.

    Ids are dealt in ranges and followed within each; only the first id of
    every range is looked at together.
    """
    ranged = stored(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ids")
    firsts = ranged.groupBy("part").agg(F.min("doc_id").alias("_first"))
    after = firsts.select(
        F.col("part").alias("_part"),
        F.coalesce(F.lead("_first").over(Window.orderBy("part")), F.min("_first").over(Window.partitionBy())).alias("_after"),
    )
    own = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    linked = ranged.withColumn("next_id", own).join(after, F.col("part") == F.col("_part"))
    return linked.select("doc_id", F.coalesce("next_id", "_after").alias("next_id"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edit of it whose last half gives way to the start of the next text.

    One row per ``doc_id``; of rows that repeat an id the smallest text
    counts, and a null text is empty.  Texts cross the network once whole and
    once by half.
    """
    # Texts are fingerprinted after they are dealt by id, so that the hashes are not dealt with them.
    texts = docs.groupBy("doc_id").agg(F.coalesce(F.min("text"), F.lit("")).alias("text")).withColumn("_own", fingerprint(F.col("text")))
    after = texts.select(F.col("doc_id").alias("_next"), F.col("text").alias("_text"), F.col("_own").alias("_other"))
    length = F.char_length("text")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    own = texts.join(following(docs.select("doc_id").distinct()), "doc_id").select(
        "doc_id", "next_id", length.cast("long").alias("n_chars"), F.substring("text", F.lit(1), length - F.floor(length / 2).cast("int")).alias("_head"), "_own"
    )
    both = own.join(after, F.col("next_id") == F.col("_next")).select(
        "doc_id", "n_chars", "_own", "_other", F.concat("_head", F.substring("_text", F.lit(1), half)).alias("_edited")
    )
    done = both.select("doc_id", "n_chars", "_own", "_other", F.sha2("_edited", 256).alias("edited_sha256"), fingerprint(F.col("_edited")).alias("_edit"))
    return done.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("_own")).alias("fingerprint"),
        as_text(F.col("_edit")).alias("edited_fingerprint"),
        containment(F.col("_own"), F.col("_edit")).alias("near_edited"),
        containment(F.col("_own"), F.col("_other")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edit and to the next document."""
    return edited_fingerprints(documents(spark, tables_dir))
