"""Nearest vectors against a full product."""

import numpy as np

from logtally.llm import top_vectors as tv


def expected(ids, matrix, asked, k=20):
    out = set()
    for q in asked:
        scores = matrix @ matrix[ids.index(q)]
        order = sorted((i for i in range(len(ids)) if ids[i] != q), key=lambda i: (-scores[i], ids[i]))[:k]
        out |= {(q, r + 1, ids[i], int(scores[i])) for r, i in enumerate(order)}
    return out


def test_equals_full_product(spark, tmp_path):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(700, 24)) * rng.gamma(0.5, size=24)
    x[100:400] = x[100]  # a third of the rows alike
    ids = rng.permutation(3000)[:700].tolist()
    rows = [(int(i), [float(c) for c in v], "clash") for i, v in zip(ids, x)]
    odd = [(3001, None, "a"), (3020, [1.0, None], "a"), (3040, [float("nan")] * 24, "a"), (3060, [float("inf")] * 24, "a")]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = tv.nearest_embeddings(spark, str(tmp_path))
    assert set(map(tuple, got.collect())) == expected(ids, np.floor(x * 64).astype(int), [i for i in ids if i % 20 == 0])
    table = spark.read.parquet(f"{tmp_path}/embeddings.parquet").select("vec_id", tv.whole_vector(tv.F.col("embedding")).alias("vector"))
    parts = tv.top_vectors(table.where("vec_id % 20 = 0"), table, shard_rows=90, query_rows=10)
    assert sorted(parts.collect()) == sorted(got.collect())


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3]), (20, [-5, 0])], "vec_id long, vector array<long>")
    got = tv.top_vectors(table.where("vec_id % 20 = 0"), table).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 3), (0, 2, 20, -5), (20, 1, 0, -5), (20, 2, 1, -15)]
    assert tv.top_vectors(table.limit(0), table.limit(0)).count() == 0
