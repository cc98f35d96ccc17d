import random
from itertools import product

import numpy as np

from squall.llm.quality import N_FEATURES, LineModel, _lines, fit_line_model, judge, judge_texts, learn_lines, train


def plain_counts(text):
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    again = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(again), len(words) < 10 or len(again) * 100 > 20 * len(words))


def test_counts_match_their_definitions():
    rng = random.Random(9)
    for _ in range(400):
        text = "".join(rng.choices(["a", "b", "é ", " ", "\n", "a b a b a ", "#x ", " ", "\x1c", "|"], k=rng.randrange(60)))
        assert judge(text, None)[:6] == plain_counts(text), repr(text)
    assert judge(None, None) == judge("", None) == (0, 0, 0, 0, 0, True, 0.0, False)


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(10)
    for n in (1, 2, 7):
        model = LineModel(rng.normal(size=N_FEATURES), rng.normal(size=(2, 2)))
        x = rng.normal(size=(n, N_FEATURES))
        score = lambda y: sum(x[i] @ model.weights for i in range(n) if y[i]) + sum(model.steps[a, b] for a, b in zip(y, y[1:]))
        assert tuple(model.content_lines(x)) == max(product((0, 1), repeat=n), key=score)


def test_training_parts_the_two_kinds():
    rng = np.random.default_rng(11)
    texts = [(rng.normal(loc=1 if good else -1, size=(rng.integers(1, 30), N_FEATURES)), good) for good in [True, False] * 60]
    model = train(texts)
    right = [model.content_lines(x).mean() > 0.5 for x, _ in texts]
    assert np.mean(np.array(right) == [good for _, good in texts]) > 0.97
    assert train(texts[:1]) is None


def test_learns_to_keep_prose(spark):
    rng = random.Random(12)
    def text(good):
        words = lambda n: ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n)]
        lines = [" ".join(words(12)) + "." if good else " | ".join(words(8)) for _ in range(rng.randrange(2, 9))]
        return "\n".join(lines)
    rows = [(i, text(i % 2 > 0), i % 2) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:200]] + [(None, 1), (5, None)], "doc_id long, quality int")
    found = judge_texts(docs, fit_line_model(docs, labels)).collect()
    assert len(found) == 302
    kept = {r.doc_id: r.kept for r in found}
    assert not kept.pop(900)
    assert sum(kept[i] == bool(q) for i, _, q in rows[200:]) >= 98
    assert fit_line_model(docs, labels.limit(0)) is None


def test_lines_of_one_text_can_differ():
    """Boilerplate around prose is told apart, though only whole texts are labelled."""
    rng = random.Random(13)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n)]
    prose, signs = lambda: " ".join(words(12)) + ".", lambda: " ".join(w + "$$$" for w in words(8))
    texts = [("\n".join(prose() for _ in range(rng.randrange(1, 9))), True) for _ in range(150)]
    texts += [("\n".join([prose() for _ in range(rng.randrange(3))] + [signs() for _ in range(4)]), False) for _ in range(150)]
    model = learn_lines([(_lines(text)[1], good) for text, good in texts])
    assert np.mean([judge(text, model)[-1] == good for text, good in texts]) > 0.97
    mixed = judge("\n".join([prose() for _ in range(6)] + [signs() for _ in range(4)]), model)
    assert 0.5 < mixed[6] < 0.9 and mixed[7]
