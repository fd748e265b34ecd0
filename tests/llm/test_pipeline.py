"""The whole pipeline over odd rows: every stage takes effect and keeps the documents' columns."""

import corpus_pipeline as cp


def test_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts = [docs.count()]
    for name, stage in cp.STAGES[:-1]:
        out = cp.stored(stage(spark, docs, odd), "stage")
        assert out.columns == docs.columns, name
        docs = out
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] != counts[4]
    assert docs.where("text like '%@mail_.example.com%'").count() == 0
    packed = cp.run(spark, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_copies_with_a_rewritten_stretch_go(spark, odd):
    words = [f"w{i}" for i in range(200)]
    rewritten = words[:90] + [f"new{i}" for i in range(16)] + words[106:]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(rewritten)), (3, " ".join(words[:100]))], "doc_id long, text string")
    assert sorted(r.doc_id for r in cp.keep_one_of_each(spark, docs, odd).collect()) == [1, 3]


def test_all_documents_stay_without_labels(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    spark.createDataFrame([(1, None), (7, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert cp.keep_good(spark, docs, str(tmp_path)).count() == 2
