"""Tell the language of texts with a linear model on character n-grams.

The features are TF-IDF weights of hashed runs of one to three characters, whose document frequencies are counted
on all texts given.  A multinomial logistic regression
is trained on them online, by following the regularised leader: the L1 part of its elastic-net penalty leaves
most weights at exactly zero, the L2 part keeps the others small.  A temperature fitted on rows the training
did not see turns its scores into probabilities that mean what they say.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.llm.texts import map_texts
from squall.sources.tables import read_table

BUCKETS = 1 << 15
UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def _ngrams(text: str, piece: int = 1 << 20) -> Iterator[np.ndarray]:
    """The bucket of each n-gram of a whole text, in parts; letter case does not matter."""
    text = text.lower()
    for start in range(0, len(text), piece):
        own = min(piece, len(text) - start)
        codes = np.frombuffer(text[start:start + piece + 2].encode("utf-32-le", "replace"), np.uint32)
        key = np.zeros(len(codes), np.uint32)
        for n, factor in enumerate(_FACTORS):
            key = key[:len(codes) - n] * np.uint32(31) + (codes[n:] + np.uint32(1)) * factor
            yield key[:own] >> np.uint32(17)
            if len(key) == 1:
                break


def ngram_counts(text: str, piece: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a whole text's n-grams fall into and how often."""
    total = np.zeros(BUCKETS, np.int64)
    for buckets in _ngrams(text, piece):
        total += np.bincount(buckets, minlength=BUCKETS)
    found = np.flatnonzero(total)
    return found, total[found]


def inverse_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The IDF weight of each bucket, from all texts that are not null or empty.

    Each task sends one number for each bucket it met, and the driver gets one for each bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)  # the last is the number of texts
        for batch in batches:
            for value in batch.column(0):
                if whole := value.as_py():
                    met = np.zeros(BUCKETS + 1, bool)
                    met[BUCKETS] = True
                    for buckets in _ngrams(whole):
                        met[buckets] = True
                    seen += met
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(seen[found])], names=["bucket", "n"])

    seen = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in docs.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        seen[bucket] = n
    return np.log((1 + seen[BUCKETS]) / (1 + seen[:BUCKETS])) + 1


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[found]
        return weights / (np.linalg.norm(weights) or 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; unknown, with 0, for null and for no letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found, counts = ngram_counts(text)
        chance = _softmax(self.features(found, counts) @ self.weights[found] / self.temperature)
        best = int(np.argmax(chance))
        return self.languages[best], float(chance[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], idf: np.ndarray, epochs: int = 4, alpha: float = 1.0,
          beta: float = 1.0, l1: float = 0.01, l2: float = 0.01) -> LanguageModel:
    """Fit a model to rows of (language, buckets, counts); every fifth row only calibrates it.

    Without rows it knows no language.
    """
    languages = sorted({language for language, *_ in rows})
    fitted = [row for i, row in enumerate(rows) if i % 5] or rows
    shape = BUCKETS, len(languages)
    model = LanguageModel(languages, idf, np.zeros(shape))
    place, lead, squares = {name: i for i, name in enumerate(languages)}, np.zeros(shape), np.zeros(shape)
    for _ in range(epochs if len(languages) > 1 else 0):
        for language, found, counts in fitted:
            x, z, n = model.features(found, counts), lead[found], squares[found]
            w = -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)
            error = _softmax(x @ w)
            error[place[language]] -= 1
            slope = np.outer(x, error)
            more = n + slope**2
            lead[found] = z + slope - (np.sqrt(more) - np.sqrt(n)) / alpha * w
            squares[found] = more
    model.weights = -np.sign(lead) * np.maximum(np.abs(lead) - l1, 0) / ((beta + np.sqrt(squares)) / alpha + l2)
    held = [(model.features(found, counts) @ model.weights[found], place[language]) for language, found, counts in rows[::5]]
    if held and len(languages) > 1:
        # One imagined mistake among the held rows keeps a faultless model from claiming certainty.
        doubt = 1 / (len(held) + 2)
        target = np.full((len(held), len(languages)), doubt / (len(languages) - 1))
        target[np.arange(len(held)), [true for _, true in held]] = 1 - doubt
        scores = np.array([s for s, _ in held])
        losses = {t: -(target * np.log(_softmax(scores / t) + 1e-300)).sum() for t in np.geomspace(0.02, 5, 60)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def fit_language_model(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                       per_language: int = 300) -> LanguageModel:
    """Train on a random sample of at most ``per_language`` texts of each language; rows without one are left out.

    The n-grams' document frequencies are those of all texts with a language.  There must be few enough languages
    to broadcast a number for each.

    The sample is drawn by key before any text is read, and reaches the driver as n-gram counts, of which a text
    has at most one per bucket, however long it is.
    """
    labelled = labelled.where(F.col(language).isNotNull()).select(key, language, text)
    named = labelled.where(F.col(key).isNotNull()).select(
        key, language, F.xxhash64(key).alias("_draw"))
    # Few more than needed get as far as the window, so a frequent language does not fill one task.
    share = F.pmod("_draw", F.lit(1 << 32)) / (1 << 32) * F.col("_n") < 3 * per_language + 100
    sizes = named.groupBy(language).agg(F.count("*").alias("_n"))
    order = Window.partitionBy(language).orderBy("_draw", key)
    sample = (named.join(F.broadcast(sizes), language).where(share)
              .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_language)
              .select(F.col(key).alias("_key")).distinct())
    texts = labelled.join(F.broadcast(sample), F.col(key) == F.col("_key")).where(F.col(text).isNotNull())

    def prepare():
        return lambda value: ngram_counts(value)

    rows = map_texts(texts, text, [key, language], "_found array<int>, _counts array<int>", prepare).collect()
    rows.sort(key=lambda r: (hash_order(r[0]), r[0]))
    return train([(r[1], np.array(r[2]), np.array(r[3])) for r in rows if r[2]],
                 inverse_frequencies(labelled, text))


def hash_order(key: int) -> int:
    """A fixed order that has nothing to do with that of the keys."""
    return int(key) * 0x9E3779B97F4A7C15 % 2**64


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", kept: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``kept`` columns, ``lang_pred`` and ``score``, from each whole text and nothing else."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text, list(kept), "lang_pred string, score double", lambda: shared.value.predict)


def held_out(key: str = "doc_id", folds: int = 5):
    """Whether a document is set aside for testing: one in ``folds``, by the checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that has never seen the held-out ones."""
    docs = read_table(spark, root, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return predict_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
