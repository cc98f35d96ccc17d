import random

import numpy as np
import pytest

from squall.llm.tandems import collapse_repeats, find_runs


def by_comparison(words):
    """All runs of two periods or more, by comparing the words for every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start >= period:
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end, period) for (start, end), period in found.items())


@pytest.mark.parametrize("kinds", [1, 2, 3, 5])
def test_finds_every_run(kinds):
    rng = random.Random(kinds)
    for _ in range(300):
        words = [rng.randrange(kinds) for _ in range(rng.randrange(45))]
        if words and rng.random() < 0.4:
            start, period = rng.randrange(len(words)), rng.randint(1, 6)
            words = [w if i < start else words[min(len(words) - 1, start + (i - start) % period)] for i, w in enumerate(words)]
        assert [tuple(run) for run in find_runs(np.array(words, np.int64), block=9).tolist()] == by_comparison(words)


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def test_texts_of_a_batch_stay_apart(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(30))) for _ in range(400)]
    texts += ["a a a", "a a a", "x " * 20_000, "one two " * 3, "one two " * 4 + "one", " a  a\t\n" * 8]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for batch_bytes in (100, 1 << 20):
        for row in collapse_repeats(docs, batch_bytes=batch_bytes).collect():
            words = texts[row.doc_id].split(" ") if row.doc_id < 400 and texts[row.doc_id] else texts[row.doc_id].encode().split()
            words = [w if isinstance(w, str) else w.decode() for w in words]
            runs = [tuple(run) for run in row.runs]
            if len(words) < 100:
                assert runs == [(s, e - s, p) for s, e, p in by_comparison(words) if e - s >= max(6, 4 * p)]
            else:
                assert runs == [(0, len(words), 1)]
            assert (row.n_words, row.collapsed) == (len(words), collapsed(words, runs) if len(words) < 100 else "x")


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (2, ""), (None, " \t"), (3, "a " * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_words, len(r.runs), r.collapsed) for r in collapse_repeats(docs).collect())
    assert found == [(0, 0, 0, ""), (1, 0, 0, ""), (1, 0, 0, ""), (2, 0, 0, ""), (3, 6, 1, "a")]
    assert collapse_repeats(docs.limit(0)).count() == 0
