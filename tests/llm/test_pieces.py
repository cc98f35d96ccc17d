import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from squall.llm.pieces import Encoder, decode_pieces, decoder, encode_texts, read_model

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return read_model(MODEL)


def test_encoding_equals_that_of_the_merging_algorithm(model):
    rng, pieces = random.Random(4), list(model.ids)
    texts = ["", " ", "  a  ", "▁", "\n\n", "m²." * 5, "a" * 500, "é" * 100, "\U0001F600 x"]
    texts += ["".join(rng.choices("aaabbe tth▁  \n\tингчt的ハ\U0001F600é.", k=rng.randrange(60))) for _ in range(3000)]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(3000)]
    expected = sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(texts, num_threads=1)
    for text, ids in zip(texts, expected):
        assert model.encoder.encode(text).tolist() == ids, text
        assert decoder(model)(ids) == text.replace("▁", " ")


def test_texts_encoded_together_share_the_work_on_their_words(model):
    rng = random.Random(5)
    syllables = ["an", "der", "ou", "th", "ê", "sch", "ing", "ción", "ハ", "\U0001F600"]
    words = ["".join(rng.choices(syllables, k=rng.randrange(1, 9))) for _ in range(3000)]  # made up for the test
    words += ["".join(rng.choices("abeinrst", k=n)) for n in (62, 63, 64, 65, 500)]
    texts = [None, "", *(" ".join(rng.choices(words, k=80)) for _ in range(400)), " ".join(words)]
    encoder = Encoder(model, remembered=1000, together=20_000)
    merged, merge_all = [], encoder.merges.merge_all
    encoder.merges.merge_all = lambda stretches: merged.append(len(stretches)) or merge_all(stretches)
    found = list(encoder.encode_all(texts))
    expected = sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(texts[1:], num_threads=1)
    assert [text for text, _ in found] == texts and found[0][1] is None
    assert [ids.tolist() for _, ids in found[1:]] == expected
    assert len(merged) < 20


def test_round_trip_in_tables(spark, model):
    rows = [(1, None), (2, ""), (3, "Die größte Öffnung\n 12,5 %"), (3, "Die größte Öffnung\n 12,5 %"), (4, "long text " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("pieces", F.lit(1))
    back = decode_pieces(encode_texts(docs, model), model).collect()
    assert sorted(back, key=str) == sorted(rows, key=str)
    assert encode_texts(docs.limit(0), model).count() == 0
