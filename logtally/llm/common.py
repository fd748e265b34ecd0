"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.session import shared_dir, staged as stored

__all__ = ["WORD", "bucketed", "documents", "labelled_sample", "ordered_rank", "remainder", "stored", "text_slices", "word_count"]

# ASCII white space separates words; everything else belongs to one.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text as a long; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ordered_rank(df: DataFrame, keys: list[str], order: list[str], tie: list[str], name: str, salts: int = 64) -> DataFrame:
    """Add ``name``: each row's 1-based rank within ``keys``, ordered by ``order``.

    Rows equal in ``order`` are dealt over ``salts`` sub-groups by a hash of
    ``tie`` and ranked there, and counts of the sub-groups give each one's
    first rank.  No task sorts a whole group, however many rows share a key.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*tie), F.lit(salts)))
    parts = [*keys, *order, "_salt"]
    before = Window.partitionBy(*keys).orderBy(*order, "_salt").rowsBetween(Window.unboundedPreceding, -1)
    counts = salted.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"))
    firsts = counts.select(*(F.col(c).alias(f"_k{i}") for i, c in enumerate(parts)), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    ranked = salted.withColumn("_row", F.row_number().over(Window.partitionBy(*parts).orderBy(*tie)))
    same = [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(parts)]
    joined = ranked.join(firsts, same)
    return joined.select(*df.columns, (F.col("_first") + F.col("_row")).alias(name))


def bucketed(df: DataFrame, key: str, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder in buckets of ``key`` and read it back.

    Joins on ``key`` then leave these rows where they lie and send only the
    other side.  The catalog entry that buckets need goes at once; the files stay.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", shared_dir(spark, name)).saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices whose ``column`` texts total about ``most_bytes``.

    A single longer text is a slice of its own, so memory follows the
    longest text and not the number of rows in a batch.  What a slice has used
    is given back before the next one.
    """
    pool = pa.default_memory_pool()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, n in enumerate(sizes):
            if held and held + n > most_bytes:
                yield batch.slice(start, i - start)
                pool.release_unused()
                start, held = i, 0
            held += n
        if start < len(sizes):
            yield batch.slice(start)
            pool.release_unused()


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def remainder(column: str, folds: int) -> Column:
    """A fold number from 0 for each row: the CRC-32 of the column as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """``text, label`` of at most ``most_rows`` labelled documents, chosen by a hash of their id.

    The chosen labels are few by that bound and are sent to the documents.
    """
    chosen = labels.where(F.col(label).isNotNull()).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "label").limit(most_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "label")
