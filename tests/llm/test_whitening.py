import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.llm.whitening import Whitener, cross_products, whiten, whitened_embeddings


@pytest.mark.parametrize("reach", [1, 1000, 1 << 40])
def test_cross_products_are_exact(reach):
    x = np.random.default_rng(reach).integers(-reach, reach + 1, (131, 5))
    whole = np.column_stack([x, np.ones(131, np.int64)])
    assert (cross_products(whole) == np.triu(whole.astype(object).T @ whole.astype(object))).all()


def test_components_equal_a_plain_calculation(spark):
    rng = np.random.default_rng(3)
    x = 100_000 + (rng.normal(size=(900, 6)) @ rng.normal(size=(6, 6)) * 200).astype(np.int64)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "id long, vector array<long>").repartition(5)
    found = whiten(table, most=4).toPandas().sort_values(["id", "component"])
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    made = found["whitened"].to_numpy().reshape(900, 4)
    assert np.allclose(made * np.sign((made * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum())
    n, sums = 900, x.sum(axis=0)
    assert list(map(int, found["deviation"][::4])) == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9


def test_odd_vectors(spark):
    rows = [(1, [5, 7]), (1, [5, 7]), (2, [9, 7]), (3, [4]), (4, [])]
    table = spark.createDataFrame(rows, "id long, vector array<long>").withColumn("length", F.lit("x")).withColumn("n", F.lit(0))
    found = {(r.id, r.component): (r.n, float(r.deviation), r.whitened) for r in whiten(table).collect()}
    assert found.keys() == {(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)}
    assert found[1, 2] == (3, 16.0, None) and found[3, 1] == (1, 0.0, None)
    assert found[2, 1][0] == 3 and found[2, 1][2] == pytest.approx(2**0.5)
    assert [r.length for r in whiten(table, kept=("length",)).collect()].count("x") == 7
    assert whiten(table.limit(0)).count() == 0


def test_deviations_stay_exact_for_very_many_rows():
    n = 10**12
    sums, x = [7 * n + 5, 3 * n - 1], np.array([[100_000, -4]])
    squares, _ = Whitener(n, sums, np.eye(2), []).apply(x)
    assert int(squares[0]) == sum((n * int(v) - s) ** 2 for v, s in zip(x[0], sums))


def test_unusable_embeddings_take_no_part(spark, tmp_path):
    rows = [(0, [0.5, 0.1]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("-inf"), 1.0]), (5, [-0.5, 0.2])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    assert {(r.vec_id, r.component, r.n) for r in found} == {(0, 1, 2), (0, 2, 2), (5, 1, 2), (5, 2, 2)}
    # floor(1024 x) is 512 and 102 or -512 and 204, so entries are 1024 and 102 apart.
    assert {r.deviation for r in found} == {1024**2 + 102**2}
