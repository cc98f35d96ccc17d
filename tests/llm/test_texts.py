from pyspark.sql import functions as F

from squall.llm.texts import map_texts


def test_a_text_inside_a_kept_column_is_sent_once(spark):
    text = F.when(F.col("id") % 7 != 0, F.repeat(F.lit("a"), (F.col("id") % 50).cast("int")))
    docs = spark.range(0, 2500, 1, 1).select(F.struct("id", text.alias("text")).alias("doc"))
    found = map_texts(docs, "doc.text", ["doc"], "size int", lambda: lambda value: (-1 if value is None else len(value),))
    assert found.columns == ["doc", "size"]
    assert "doc_text" not in found._jdf.queryExecution().analyzed().toString()
    assert [(r.doc.id, r.size) for r in found.collect()] == [(i, i % 50 if i % 7 else -1) for i in range(2500)]
