import os

from pyspark.sql import functions as F

import corpus_pipeline
from squall.llm.simhash import near_duplicates


def test_each_stage_takes_effect(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("score", F.lit(1))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, root)
        assert found.columns == docs.columns, name
        kept[name] = found.count()
        if name == "near duplicates":
            groups = near_duplicates(docs)
            assert kept[name] == groups.select("component").distinct().count() < docs.count()
            docs = found
        if name == "secrets":
            assert found.where(F.col("text").contains("token =")).count() == 0
    assert kept["language"] >= 0.98 * spark.read.parquet(f"{root}/documents.parquet").count()


def test_odd_documents(spark):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (None, "Some words here", "en", None, 15),
            (4, "Some other words here", "en", "a", 21), (4, "Some other words here", "en", "a", 21)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
        assert stage(spark, docs, "").count() >= 1
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(unique.toPandas()["doc_id"].fillna(-1)) == [-1, 1, 4]


def test_runs_as_a_whole(spark):
    out = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert out.columns == ["doc_id", "pieces", "n_pieces"]
    assert out.count() > 100 and out.where("n_pieces <> size(pieces)").count() == 0


def test_rows_that_share_an_id_both_stay(spark, tmp_path):
    rows = [(1, "the first text tells about ships and the sea"), (1, "another one is about trees in a wood"),
            (2, "The first text  tells about ships and the sea"), (None, "a third text"), (None, "a third text")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    made.coalesce(1).write.parquet(f"{tmp_path}/docs")
    for docs in made, spark.read.parquet(f"{tmp_path}/docs"):
        found = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
        assert sorted((r.doc_id or 0, r.text[:9]) for r in found) == [(0, "a third t"), (1, "another o"), (1, "the first")]
