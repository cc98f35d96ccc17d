from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from squall.llm import shards
from squall.llm.shards import matrix_line, received_sizes, shuffle_into_shards


def test_matrix_has_the_given_sums():
    counts, sizes = np.array([5, 0, 17, 8, 30]), np.array([20, 1, 0, 39])
    matrix = np.array([matrix_line(counts, sizes, i, seed=7) for i in range(len(counts))])
    assert (matrix >= 0).all()
    assert matrix.sum(axis=1).tolist() == counts.tolist()
    assert matrix.sum(axis=0).tolist() == sizes.tolist()


def test_large_hypergeometric_numbers_have_the_right_moments():
    rng = np.random.default_rng(1)
    good, bad, drawn = 3 * 10**9, 5 * 10**9, 10**6
    got = np.array([shards._hypergeometric(rng, good, bad, drawn) for _ in range(3000)])
    mean, deviation = drawn * 3 / 8, (drawn * 3 / 8 * 5 / 8) ** 0.5
    assert abs(got.mean() - mean) < 4 * deviation / 3000**0.5
    assert 0.93 < got.std() / deviation < 1.07


def test_every_row_gets_a_place_of_its_own(spark):
    rows = [(i % 900, None if i % 7 == 0 else "same", 1) for i in range(1001)]
    table = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(5)
    for part_rows in (20_000, 13):
        out = shuffle_into_shards(table, shards=4, part_rows=part_rows).collect()
        assert Counter((r.doc_id, r.text) for r in out) == Counter(r[:2] for r in rows)
        places = {s: sorted(r.slot for r in out if r.shard == s) for s in range(4)}
        assert sorted(map(len, places.values())) == [250, 250, 250, 251]
        assert all(slots == list(range(len(slots))) for slots in places.values())


def test_neighbours_are_spread_evenly(spark):
    seen = Counter()
    for seed in range(6):
        out = shuffle_into_shards(spark.range(400).coalesce(1), shards=2, seed=seed, part_rows=100).collect()
        seen.update((r.id // 100, r.shard, r.slot // 100) for r in out)
    assert len(seen) == 16
    assert all(100 < n < 200 for n in seen.values())  # 150 expected


def test_few_or_no_rows(spark):
    assert shuffle_into_shards(spark.range(0), shards=3).count() == 0
    assert sorted(r.shard for r in shuffle_into_shards(spark.range(2), shards=3).collect()) == [0, 1]


def test_many_rows_come_in_few_parts():
    for total in (0, 5, 10**6, 10**9, 5 * 10**10):
        part_rows = max(20_000, -(-total // 10_000))
        sizes, parts = received_sizes(total, 16, part_rows, 8)
        assert sizes.sum() == total and sizes.max() <= part_rows and sizes.size == 16 * parts <= 10_016
        assert sizes.sum(axis=1).max() - sizes.sum(axis=1).min() <= 1


def test_clashing_names_and_caller_columns_stay(spark):
    rows = spark.range(50).select("id", *(F.lit(i).alias(c) for i, c in enumerate(["_row", "_file", "file", "part", "lot", "slot"])))
    dealt = shuffle_into_shards(rows, 3)
    assert dealt.columns == ["id", "_row", "_file", "file", "part", "lot", "shard", "slot"]
    assert {tuple(r)[1:6] for r in dealt.collect()} == {(0, 1, 2, 3, 4)}
