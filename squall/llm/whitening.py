"""Whiten vectors of whole numbers with an exact covariance from bit-sliced cross-products.

The bits of each dimension are sliced: one bit of 64 rows makes one word.  The AND of two such words has a bit set
for each row in which both bits are, so counting these bits, weighted by what they are worth, gives the exact
cross-product of two dimensions.  Each block of rows is shifted by its smallest entries first, which leaves few
bits.  The sums are centred as whole numbers too, and only the finished covariance becomes floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squall.llm.texts import Scratch
from squall.sources.tables import read_table

BLOCK = 8192


def by_length(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in the column, matrix of the vectors there) for each length of vectors."""
    ends = np.cumsum(np.asarray(column.value_lengths()), dtype=np.int64)
    lengths, values = np.diff(ends, prepend=0), column.flatten().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[(ends[rows] - length)[:, None] + np.arange(length)]


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact upper triangle of x' x for whole numbers x with a last column of ones."""
    rows, columns = x.shape
    shift = x.min(axis=0)
    bits = max(1, int((x.max(axis=0) - shift).max()).bit_length())
    sliced = np.zeros((columns, bits, -(-rows // 64) * 64), bool)
    for bit in range(bits):
        sliced[:, bit, :rows] = (((x - shift) >> bit) & 1).T
    planes = np.packbits(sliced, axis=-1).view(np.uint64)
    worth = np.array([1 << bit for bit in range(bits)], object if 2 * bits + rows.bit_length() > 62 else np.int64)
    made = np.zeros((columns, columns), worth.dtype)
    for one in range(columns):
        for bit in range(bits):
            both = np.bitwise_count(planes[one, bit] & planes[one:]).sum(axis=-1, dtype=np.int64)
            made[one, one:] += worth[bit] * (both @ worth)
    sums, shift = (x - shift).sum(axis=0).astype(object), shift.astype(object)
    return np.triu(made.astype(object) + np.outer(shift, sums) + np.outer(sums, shift) + rows * np.outer(shift, shift))


@dataclass
class Whitener:
    """What turns vectors of one length into whitened components."""

    n: int
    sums: list[int]
    components: np.ndarray  #: a column for each, over the square root of its eigenvalue; NaN without variance
    explained: list[float]

    @classmethod
    def fit(cls, products: np.ndarray, most: int) -> Whitener:
        """From the cross-products of all vectors, each with a last entry of 1."""
        n, sums = products[-1, -1], products[:-1, -1]
        upper = n * products[:-1, :-1] - np.triu(np.outer(sums, sums))
        covariance = ((upper + np.triu(upper, 1).T) / (n * n)).astype(float)
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
        vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), range(len(values))])
        total = covariance.trace()
        flat = values <= total * len(covariance) * np.finfo(float).eps
        scale = np.sqrt(np.where(flat, np.nan, values))
        return cls(n, sums.tolist(), vectors / scale, np.where(flat, 0.0, values / (total or 1.0)).tolist())

    def apply(self, x: np.ndarray) -> tuple[list[Decimal], np.ndarray]:
        """Each vector's exact squared distance from the mean, times n squared, and its whitened components."""
        whole = np.array([total // self.n for total in self.sums], np.int64)
        rest = np.array([total % self.n for total in self.sums], np.int64)
        near = x - whole
        reach = int(np.abs(near).max())
        if reach * max(reach, self.n) * x.shape[1] >= 1 << 62:
            near, rest = near.astype(object), rest.astype(object)
        over = sum(int(r) ** 2 for r in rest)
        squares = [Decimal(self.n * self.n * a - 2 * self.n * b + over)
                   for a, b in zip((near * near).sum(axis=1).tolist(), (near @ rest).tolist())]
        return squares, (near - rest / self.n).astype(float) @ self.components


def fit_whiteners(vectors: DataFrame, vector: str = "vector", most: int = 8) -> dict[int, Whitener]:
    """A whitener for each length of vectors, with up to ``most`` components.

    Cross-products are summed before and after the shuffle; what reaches the driver are those of each pair of
    dimensions, however many vectors there are.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                for _, x in by_length(batch.column(0).slice(at, BLOCK)):
                    made = cross_products(np.column_stack([x, np.ones(len(x), np.int64)]).astype(np.int64))
                    found[x.shape[1]] = found.get(x.shape[1], 0) + made
        for length, made in found.items():
            i, j = np.triu_indices(length + 1)
            yield pa.RecordBatch.from_pydict({
                "length": pa.array(np.full(len(i), length, np.int32)), "i": pa.array(i.astype(np.int32)),
                "j": pa.array(j.astype(np.int32)), "product": pa.array(map(Decimal, made[i, j]), pa.decimal128(38, 0))})

    parts = vectors.select(vector).mapInArrow(sums, "length int, i int, j int, product decimal(38,0)")
    products: dict[int, np.ndarray] = {}
    for length, i, j, product in parts.groupBy("length", "i", "j").agg(F.sum("product")).collect():
        products.setdefault(length, np.zeros((length + 1, length + 1), object))[i, j] = int(product)
    return {length: Whitener.fit(made, most) for length, made in products.items() if length}


def whiten(vectors: DataFrame, vector: str = "vector", kept: tuple[str, ...] = ("id",), most: int = 8) -> DataFrame:
    """The ``kept`` columns with a row for each of the ``most`` components with the largest variance.

    ``vector`` is an array of whole numbers of up to 52 bits without nulls.  The mean and the covariance are those of
    all rows, repeated ones too; vectors of different lengths are whitened apart.  ``n`` is the number of rows,
    ``deviation`` the exact sum over dimensions of (n x - S)^2 with S the dimension's sum, ``whitened`` the centred
    vector along the ``component`` (from 1) over its standard deviation, ``explained`` the component's share of all
    variance.  ``identity_error`` is measured on the result: how far the covariance of the whitened components is
    from the identity at most.  A component without variance, as with a single row, has no whitened values: they
    are null.  Empty vectors have no components and give no rows, nor does an empty table.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    shared = vectors.sparkSession.sparkContext.broadcast(fit_whiteners(vectors, vector, most))
    source = vectors.select(F.struct(*kept).alias("row"), F.col(vector).alias("vector"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in by_length(batch.column(1)):
                if x.shape[1]:
                    model = shared.value[x.shape[1]]
                    deviation, whitened = model.apply(x.astype(np.int64))
                    count, size = whitened.shape
                    flat = pa.array(whitened.ravel(), from_pandas=True)  # NaN becomes null
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(places)), pa.array(np.full(count, x.shape[1], np.int32)),
                        pa.array(np.full(count, model.n, np.int64)), pa.array(deviation, pa.decimal128(38, 0)),
                        pa.ListArray.from_arrays(np.arange(0, count * size + 1, size, dtype=np.int32), flat),
                        pa.array([model.explained] * count, pa.list_(pa.float64()))], names=names)

    made = StructType.fromDDL("length int, n bigint, deviation decimal(38,0), whitened array<double>, explained array<double>")
    schema = StructType([source.schema["row"], *made.fields])
    names = schema.names
    made = scratch.save(source.mapInArrow(apply, schema), "whitened")
    off = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - int(i == j))
           for i, j in combinations_with_replacement(range(most), 2)]
    errors = made.groupBy("length").agg(F.array_max(F.array(*off)).alias("identity_error"))
    rows = made.join(errors, "length").select("*", F.posexplode("whitened").alias("at", "value"))
    return rows.select("row.*", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                       F.get("explained", F.col("at")).alias("explained"), "identity_error")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding along the eight directions in which all of them vary most.

    Entries c count as floor(1024 c) + 100000.  Vectors that are null or hold a null, NaN or infinity take no part.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    vectors = read_table(spark, root, "embeddings").where(usable).select("vec_id", steps.alias("vector"))
    return whiten(vectors, kept=("vec_id",)).withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))
