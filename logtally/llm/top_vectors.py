"""Exact nearest vectors by inner product, with MaxScore pruning.

Each signed dimension of a query is a term, and each block of vectors an index
shard.  A shard knows the most that a term can add to any of its vectors.  The
terms with the largest bounds are essential: only they are summed for every
vector.  The others are added, in order of their bounds, for those vectors
that could still enter the query's best; the shards' lists are merged last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HITS = "query_id long, vec_id long, score long"


def whole_vector(embedding: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component; null where a component is null or not finite."""
    x = F.transform(embedding, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * scale).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one width; missing last components are zero."""
    lengths = np.asarray(pc.list_value_length(column))
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def best_in_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, step: int = 8) -> list[tuple[int, int, int]]:
    """``query, vector, score`` of each query's ``k`` best vectors of one shard, equal scores by smaller id.

    ``ids`` are ascending.  A query is not matched with the vector of its own id.
    """
    highest, lowest = vectors.max(axis=0), vectors.min(axis=0)
    largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    if largest < 2**53:  # floating point is exact then, and faster to multiply
        queries, vectors = (x.astype(np.float32 if largest < 2**24 else np.float64) for x in (queries, vectors))
    columns = np.ascontiguousarray(vectors.T)
    hits = []
    for q, own in zip(queries, query_ids):
        most, fewest = np.maximum(q * highest, q * lowest), np.minimum(q * highest, q * lowest)  # that a term adds in this shard
        order = np.argsort(fewest - most, kind="stable")
        rest, least = (np.concatenate([np.cumsum(b[order][::-1])[::-1], [0]]) for b in (most, fewest))  # of all later terms
        essential = min(len(q), 2 * step)
        open_rows = np.flatnonzero(ids != own)
        score = q[order[:essential]] @ columns[order[:essential]]
        score = score[open_rows]
        done = essential
        while len(open_rows) > k:
            floor = np.partition(score, len(score) - k)[len(score) - k] + least[done]  # k vectors reach this
            keep = score + rest[done] >= floor
            open_rows, score = open_rows[keep], score[keep]
            if done == len(q):
                break
            terms = order[done : done + step]
            score = score + q[terms] @ columns[np.ix_(terms, open_rows)]
            done += len(terms)
        if done < len(q):
            score = score + q[order[done:]] @ columns[np.ix_(order[done:], open_rows)]
        first = np.lexsort([ids[open_rows], -score])[:k]
        hits += [(int(own), int(ids[open_rows[i]]), int(score[i])) for i in first]
    return hits


def top_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, shard_rows: int = 16_384, query_rows: int = 4096) -> DataFrame:
    """The ``k`` best of ``vectors`` for each of ``queries``: ``query_id, rank, vec_id, score``.

    Both have ``vec_id, vector`` (arrays of whole numbers; null takes no
    part; shorter ones end in zeros).  Every block of queries meets every shard once, both of bounded
    size.  Ids that repeat count once per row, and no query finds its own id.
    """
    vectors, queries = (t.where("vector is not null and vec_id is not null").select("vec_id", "vector") for t in (vectors, queries))
    n, m = vectors.count(), queries.count()
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-m // query_rows))
    part = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    everywhere = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = queries.select("*", part(blocks).alias("block"), everywhere(shards).alias("shard"))
    right = vectors.select("*", part(shards).alias("shard"), everywhere(blocks).alias("block"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        hits = []
        if asked.num_rows and held.num_rows:
            held = held.sort_by("vec_id").combine_chunks()
            asked = asked.combine_chunks()
            a, h = (t.column("vector").combine_chunks() for t in (asked, held))
            width = max(pc.max(pc.list_value_length(x)).as_py() for x in (a, h))
            hits = best_in_shard(_matrix(a, width), asked.column("vec_id").to_numpy(), _matrix(h, width), held.column("vec_id").to_numpy(), k)
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*hits) if hits else ([], [], []))], names=["query_id", "vec_id", "score"])

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, HITS)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by exact integer inner product."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").cast("long").alias("vec_id"), whole_vector(F.col("embedding")).alias("vector"))
    return top_vectors(vectors.where("vec_id % 20 = 0"), vectors)
