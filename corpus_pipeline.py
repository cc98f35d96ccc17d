"""Turn raw documents into encoded training data in five stages, each written before the next reads it.

A stage takes (spark, docs, root) and works on all documents that the one before it kept.  All but the last
return the columns of ``docs``.  Documents keep their ids throughout, so a run can be traced back.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm import credentials, language, mix, pieces, simhash
from squall.llm.texts import Scratch
from squall.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str, least_score: float = 0.5) -> DataFrame:
    """Drop documents in no recognisable language: null texts, texts without letters, and unsure cases."""
    model = language.fit_language_model(docs)
    told = language.predict_language(docs.select(F.struct("*").alias("doc")), model, text="doc.text", kept=("doc",))
    return told.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= least_score)).select("doc.*")


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """``docs`` as column ``doc``, with a number for each row, from its file and its place there.

    Rows that do not come from files as they are get staged first.
    """
    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")
    try:
        rows = docs.select(F.struct(*docs.columns).alias("doc"), *place)
    except AnalysisException:
        staged = Scratch(docs.sparkSession, "corpus").save(docs.select(F.struct("*").alias("doc")), "rows")
        rows = staged.select("doc", *place)
    files = sorted(r.file for r in rows.select("file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "number long, file string")
    return rows.join(F.broadcast(numbers), "file").select("doc", (F.shiftleft("number", 40) + F.col("place")).alias("row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first row of each near-duplicate group.  Rows are told apart by their place, not by their ids.

    Which rows go is stored first: as long as they are few, they are sent to the texts, which stay where they are.
    """
    rows = with_row_numbers(docs)
    found = simhash.near_duplicates(rows.select("row", "doc.text"), key="row")
    removed = Scratch(spark, "corpus").save(found.where("row <> component").select("row"), "removed")
    return rows.join(removed, "row", "left_anti").select("doc.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts by a mark; the documents themselves stay."""
    clean = credentials.redact_secrets(docs)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.coalesce(length, F.col("n_chars")))
    return clean


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives its target of words."""
    chosen, _, _ = mix.choose_copies(docs.select(F.struct("*").alias("doc"), "doc_id", "text", "source"),
                                     mix.words_in(), F.array("source"))
    return chosen.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The ids of each document's pieces, ready for training; the model is in the folder TOKENIZER_DIR."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_texts(docs, model).withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mix", mix_sources),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    scratch, docs = Scratch(spark, "corpus"), read_table(spark, root, "documents")
    for name, stage in STAGES:
        before, docs = docs, scratch.save(stage(spark, docs, root), name.replace(" ", "-"))
        if name != STAGES[0][0]:
            scratch.drop(before)
    return docs
