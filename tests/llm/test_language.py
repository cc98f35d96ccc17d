import random

import numpy as np

from squall.llm.language import BUCKETS, UNKNOWN, fit_language_model, held_out, ngram_counts, predict_language

SYLLABLES = {"aa": "the ing tion and er ou", "bb": "der ung sch ein ich ü", "cc": "que eau ment les é oi"}


def make_docs(spark, seed, n=300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        name = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[name].split(), k=rng.randrange(1, 4))) for _ in range(rng.randrange(3, 40))]
        rows.append((i, " ".join(words), name, 0.5))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def test_held_out_accuracy_and_repeatability(spark):
    docs = make_docs(spark, 7, 600)
    model = fit_language_model(docs.where(~held_out()))
    rows = predict_language(docs.where(held_out()), model, kept=("doc_id", "lang")).collect()
    assert len(rows) > 80
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    assert (model.weights == 0).mean() > 0.9
    again = fit_language_model(docs.repartition(5).where(~held_out()))
    assert (again.weights == model.weights).all() and again.temperature == model.temperature


def test_odd_rows(spark):
    docs = make_docs(spark, 8)
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 % !", "aa"), (None, "the tion", None), (5, "the tion " * 200_000, "aa")],
                                "doc_id long, text string, lang string")
    model = fit_language_model(docs.select("doc_id", "text", "lang").union(odd))
    found = {r.doc_id: r.lang_pred for r in predict_language(odd, model).collect()}
    assert found == {1: UNKNOWN, 2: UNKNOWN, 3: UNKNOWN, None: "aa", 5: "aa"}
    nothing = fit_language_model(odd.limit(0))
    assert {r.lang_pred for r in predict_language(odd, nothing).collect()} == {UNKNOWN}


def test_document_frequencies_are_those_of_all_texts(spark):
    docs = make_docs(spark, 9)
    seen = np.zeros(BUCKETS)
    for row in docs.collect():
        seen[ngram_counts(row.text)[0]] += 1
    model = fit_language_model(docs, per_language=10)
    assert np.allclose(model.idf, np.log((1 + docs.count()) / (1 + seen)) + 1)


def test_long_texts_are_counted_whole():
    text = "abc äß\U0001F600" * 100
    whole, pieces = ngram_counts(text), ngram_counts(text, piece=7)
    assert (whole[0] == pieces[0]).all() and (whole[1] == pieces[1]).all()
    assert whole[1].sum() == 3 * len(text) - 3


def test_numbers_and_signs_are_no_letters(spark):
    model = fit_language_model(spark.createDataFrame([(i, "some words", "aa") for i in range(9)], "doc_id long, text string, lang string"))
    assert [model.predict(text)[0] for text in ("12 ½ %", "²", "_", "½ a", "ß", "文")] == [UNKNOWN] * 3 + ["aa"] * 3
