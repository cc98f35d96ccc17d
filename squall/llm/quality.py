"""Judge the quality of texts line by line with a linear-chain conditional random field.

Each line of a text is content or boilerplate.  A line's own looks speak for one or the other, and so do its
neighbours' labels; Viterbi decoding finds the likeliest labels of all lines together.  A text is kept if
content lines hold enough of its words and it passes two plain rules on length and repetition.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.texts import map_texts
from squall.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 5


def line_features(line: str, repeated: bool) -> tuple[float, ...]:
    """How a line looks: length, word length, signs, digits, capitals, an end like a sentence's, repetition."""
    words = line.split()
    n = len(words) or 1
    signs = sum(map(line.count, SYMBOLS))
    return (1.0, min(n, 40) / 40, min(len(line) / n, 20) / 20, min(signs / n, 2.0), min(line.count("!") / n, 2.0),
            sum(map(str.isupper, words)) / n, float(line.rstrip().endswith((".", "!", "?", '"'))),
            min(sum(map(line.count, "0123456789")) / n, 2.0), len(set(words)) / n, float(repeated))


N_FEATURES = len(line_features("", False))
WORDS, SIGNS, REPEATED = 1, 3, N_FEATURES - 1


@dataclass
class LineModel:
    """Weights of a line's features for content, and of each step from one label to the next."""

    weights: np.ndarray
    steps: np.ndarray

    def content_lines(self, features: np.ndarray) -> np.ndarray:
        """The likeliest labels of a text's lines, true for content, by Viterbi decoding."""
        scores = (features @ self.weights).tolist()
        (bb, bc), (cb, cc) = self.steps.tolist()  # from boilerplate or content to either
        boiler, content, came = 0.0, scores[0], []
        for score in scores[1:]:
            came.append((content + cb > boiler + bb, content + cc >= boiler + bc))
            boiler, content = max(boiler + bb, content + cb), max(boiler + bc, content + cc) + score
        labels = [content >= boiler]
        for back in reversed(came):
            labels.append(back[labels[-1]])
        return np.array(labels[::-1])


def train(texts: list[tuple[np.ndarray, np.ndarray | bool]], steps: int = 120, rate: float = 0.2, penalty: float = 1e-3,
          length: int = 20) -> LineModel | None:
    """Fit a model to (line features, which lines are content) by gradient ascent on the likelihood.

    Texts are cut into stretches of up to ``length`` lines, all of which take each step at once.  None
    without lines of both kinds.
    """
    parts = [(f[i:i + length], np.broadcast_to(y, len(f))[i:i + length]) for f, y in texts for i in range(0, len(f), length)]
    x = np.zeros((len(parts), length, N_FEATURES))
    there, good = np.zeros((2, len(parts), length), bool)
    for i, (features, labels) in enumerate(parts):
        x[i, :len(features)], there[i, :len(features)], good[i, :len(features)] = features, True, labels
    if not good.any() or good.sum() == there.sum():
        return None
    share = np.where(good, 0.5 / good.sum(), 0.5 / (there & ~good).sum())  # both kinds weigh the same
    weights, moves = np.zeros(N_FEATURES), np.zeros((2, 2))
    size = np.zeros(N_FEATURES + 4)
    follows = there[:, 1:]
    for _ in range(steps):
        local = np.stack([np.zeros(there.shape), x @ weights], axis=2)
        ahead, behind = np.zeros_like(local), np.zeros_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(1, length):
            ahead[:, t] = np.logaddexp(*(ahead[:, t - 1, k, None] + moves[k] for k in (0, 1))) + local[:, t]
        for t in range(length - 2, -1, -1):
            after = np.logaddexp(*((moves[:, k] + (local[:, t + 1, k] + behind[:, t + 1, k])[:, None]) for k in (0, 1)))
            behind[:, t] = np.where(follows[:, t, None], after, 0)
        total = np.logaddexp(*(ahead[:, 0] + behind[:, 0]).T)[:, None]
        content = np.exp(ahead[..., 1] + behind[..., 1] - total)
        slope = np.einsum("il,ilf->f", np.where(there, good - content, 0) * share, x)
        pair = ahead[:, :-1, :, None] + moves + (local + behind)[:, 1:, None, :] - total[..., None, None]
        pairs = np.where(follows[..., None, None], np.exp(np.minimum(pair, 0)), 0) * share[:, 1:, None, None]
        true = np.array([[(share[:, 1:] * (follows & (good[:, :-1] == k) & (good[:, 1:] == n))).sum() for n in (0, 1)] for k in (0, 1)])
        gradient = np.concatenate([slope - penalty * weights, (true - pairs.sum(axis=(0, 1)) - penalty * moves).ravel()])
        size += gradient**2
        change = rate * gradient / (np.sqrt(size) + 1e-9)
        weights, moves = weights + change[:-4], moves + change[-4:].reshape(2, 2)
    return LineModel(weights, moves)


def learn_lines(texts: list[tuple[np.ndarray, bool]], rounds: int = 2) -> LineModel | None:
    """Fit a model to (line features, whether the text is a good one), where the lines' own labels are not known.

    Lines of good texts are content, but for repeated ones and those full of signs.  Those of bad texts count as
    boilerplate at first.  Then fitting and labelling take turns: a line of a bad text that looks like content gets
    that label.  Bad texts that are mostly content by their looks are bad for other reasons and left out of the fit.
    """
    known = [(f, (f[:, REPEATED] == 0) & (f[:, SIGNS] < 0.3)) for f, good in texts if good]
    bad = [f for f, good in texts if not good]
    model = train(known + [(f, False) for f in bad])
    for _ in range(rounds if model else 0):
        looks = [(f, f @ model.weights > 0) for f in bad]
        model = train(known + [(f, c) for f, c in looks if 2 * f[c, WORDS].sum() < f[:, WORDS].sum()]) or model
    return model


def _lines(text: str) -> tuple[list[str], np.ndarray, int]:
    """Lines that hold a word, their features, and how many equal an earlier one."""
    seen, lines, features = set(), [], []
    for line in text.split("\n"):
        if line.strip(WHITE_SPACE):
            lines.append(line)
            features.append(line_features(line, line in seen))
            seen.add(line)
    return lines, np.array(features).reshape(-1, N_FEATURES), len(lines) - len(seen)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of five that the text holds at least twice, the first one included."""
    first: dict[tuple[bytes, ...], int] = {}
    marked = bytearray(len(words))
    for at, window in enumerate(zip(*(islice(words, i, None) for i in range(WINDOW)))):
        before = first.setdefault(window, at)
        if before != at:
            marked[at:at + WINDOW] = marked[before:before + WINDOW] = b"\1" * WINDOW
    return marked.count(1)


def judge(text: str | None, model: LineModel | None, content_share: float = 0.5) -> tuple:
    """(words, their characters, symbols, repeated lines, words in repeated windows, base_failed, content, kept)."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines, features, repeated = _lines(text)
    again = repeated_words(words)
    failed = len(words) < 10 or 100 * again > 20 * len(words)
    content = 1.0 if lines else 0.0
    if lines and model:
        sizes = np.array([len(line.split()) or 1 for line in lines])
        content = float(sizes[model.content_lines(features)].sum() / sizes.sum())
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), repeated, again,
            failed, content, not failed and content >= content_share)


def fit_line_model(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
                   sample: int = 2_000, most_lines: int = 2_000) -> LineModel | None:
    """Learn what content looks like from a random sample of at most ``sample`` labelled texts.

    Texts of over ``most_lines`` lines are not learnt from, which bounds what reaches the driver.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key).alias("_key"), (F.col(label) > 0).alias("_good"))
              .orderBy(F.xxhash64("_key"), "_key").limit(sample))
    texts = docs.select(key, text).join(F.broadcast(chosen), F.col(key) == F.col("_key"))

    def prepare():
        def features(value):
            found = _lines(value or "")[1]
            return (found.ravel() if len(found) <= most_lines else [],)
        return features

    rows = map_texts(texts, text, ["_key", "_good"], "_features array<double>", prepare).collect()
    return learn_lines([(np.array(r[2]).reshape(-1, N_FEATURES), r[1]) for r in sorted(rows, key=lambda r: r[0]) if r[2]])


def judge_texts(docs: DataFrame, model: LineModel | None, text: str = "text", key: str = "doc_id",
                content_share: float = 0.5) -> DataFrame:
    """``key``, the counts of each whole text, ``content`` (share of its words in content lines) and ``kept``.

    Null and empty texts have no words and are not kept.  Without a model every line is content.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs, text, [key], "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, content double, kept boolean",
        lambda: lambda value: judge(value, shared.value, content_share))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep, with the counts behind the verdict."""
    docs = read_table(spark, root, "documents")
    return judge_texts(docs, fit_line_model(docs, read_table(spark, root, "labels")))
