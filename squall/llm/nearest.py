"""Exact top-k search by inner product with a KD-tree in each shard of the vectors.

Median splits of a sample cut the space into cells, and all vectors are put into them; a cell of many vectors
has several shards.  The tree of a shard splits it at medians again, down to small leaves.  It is made once and
stored.  Cells and leaves have tight boxes around their vectors, and the largest inner product that a box
allows bounds what it can give.  A query is first answered in one shard of its own cell.  The k-th score found
there goes with it to the shards of those cells whose box can reach it, and there to the leaves, best first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.llm.texts import Scratch
from squall.sources.tables import read_table

LEAF = 256
#: The score of what was not found; its negative is a long, too.
NOTHING = -(2**63 - 1)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, through doubles where these hold every sum exactly."""
    largest = [max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (left, right)]
    if largest[0] * largest[1] * left.shape[1] < 2**53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def bounds_of(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The largest inner product of each query with any point in each box."""
    return products(np.maximum(queries, 0), high) + products(np.minimum(queries, 0), low)


class Cells:
    """Median splits of sampled vectors, which cut any number of vectors into cells of about equal size."""

    def __init__(self, sample: np.ndarray, rows: int):
        self.count = 0
        self.root = self._split(sample, rows)

    def _split(self, sample: np.ndarray, rows: int):
        low, high = sample.min(axis=0), sample.max(axis=0)
        if len(sample) <= rows or (low == high).all():
            self.count += 1
            return self.count - 1
        widest = np.argmax(high.astype(float) - low)
        column = np.sort(sample[:, widest])
        value = column[(len(column) - 1) // 2]
        if value == column[-1]:
            value = column[np.searchsorted(column, value) - 1]
        above = sample[:, widest] > value
        return widest, value, self._split(sample[~above], rows), self._split(sample[above], rows)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        cells, todo = np.zeros(len(vectors), np.int32), [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                cells[rows] = node
                continue
            dimension, value, below, beyond = node
            above = vectors[rows, dimension] > value
            todo += [(below, rows[~above]), (beyond, rows[above])]
        return cells


def leaf_numbers(vectors: np.ndarray, most: int = LEAF) -> np.ndarray:
    """The leaf of each vector in a KD-tree that splits the widest dimension at its median."""
    leaves, count, todo = np.zeros(len(vectors), np.int32), 0, [np.arange(len(vectors))]
    while todo:
        own = todo.pop()
        low, high = vectors[own].min(axis=0), vectors[own].max(axis=0)
        if len(own) <= most or (low == high).all():
            leaves[own], count = count, count + 1
            continue
        middle = len(own) // 2
        order = np.argpartition(vectors[own, np.argmax(high.astype(float) - low)], middle)
        todo += [own[order[:middle]], own[order[middle:]]]
    return leaves


class Tree:
    """The leaves of a stored KD-tree, each with its tight bounding box."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaves: np.ndarray):
        order = np.lexsort((ids, leaves))
        starts = np.flatnonzero(np.diff(leaves[order], prepend=-1))
        self.leaves = [(ids[own], vectors[own]) for own in np.split(order, starts[1:])]
        self.low = np.array([own.min(axis=0) for _, own in self.leaves])
        self.high = np.array([own.max(axis=0) for _, own in self.leaves])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int):
        """(scores, ids) of each query's best k vectors but its own id, best first; scores under its floor may lack.

        All queries take a step at a time: each visits its next best leaf, and those that meet in a leaf are
        scored with one matrix product.
        """
        count = len(query_ids)
        scores, found = np.full((count, k), NOTHING), np.full((count, k), np.iinfo(np.int64).max)
        bounds = bounds_of(queries, self.low, self.high)
        order, active = np.argsort(-bounds, axis=1), np.arange(count)
        for step in range(len(self.leaves)):
            following = order[active, step]
            # A bound equal to the k-th score matters: the tie may have a smaller id.
            going = bounds[active, following] >= np.maximum(floors[active], scores[active, -1])
            active, following = active[going], following[going]
            if not len(active):
                break
            for leaf in np.unique(following):
                who = active[following == leaf]
                ids, vectors = self.leaves[leaf]
                made = products(queries[who], vectors)
                made[query_ids[who][:, None] == ids] = NOTHING
                gaining = made.max(axis=1) >= scores[who, -1]
                who, made = who[gaining], made[gaining]
                all_scores = np.hstack([scores[who], made])
                all_ids = np.hstack([found[who], np.broadcast_to(ids, made.shape)])
                best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                scores[who] = np.take_along_axis(all_scores, best, 1)
                found[who] = np.take_along_axis(all_ids, best, 1)
        return scores, found


def learn_cells(vectors: DataFrame, shard_rows: int, sample_rows: int, most_cells: int) -> dict[int, Cells]:
    """The cells of each vector length that needs more than one; at most about ``most_cells`` in all."""
    total = vectors.count()
    sample = vectors.sample(min(1.0, sample_rows / max(total, 1)), seed=1).select("length", "vector").toArrow().to_pandas()
    rows = -(-len(sample) // min(most_cells, -(-total // shard_rows) or 1))
    return {int(length): Cells(np.stack(own), rows) for length, own in sample.groupby("length")["vector"] if length and len(own) > rows}


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 16_384,
            sample_rows: int = 32_768, most_cells: int = 1_024) -> DataFrame:
    """``query``, ``rank`` (from 1), ``id`` and ``score``: each query's ``k`` largest inner products, ties to smaller ids.

    Both tables have ``id`` (long) and ``vector`` (array of whole numbers, no nulls); scores must fit a long.  A
    query never finds its own id.  Where an id repeats, each of its rows is found, and each of its queries has a
    ranking of its own.  Vectors are compared with queries of their length only.  Fewer than ``k`` others give
    fewer rows; empty tables give none.

    A task holds one shard of about ``shard_rows`` vectors, while any number of queries passes by.  The sample
    only decides how well the cells divide the vectors: every vector is in one, and results do not depend on it.
    """
    scratch = Scratch(vectors.sparkSession, "nearest")
    plain = F.col("id").cast("long").alias("id"), F.col("vector").cast("array<bigint>").alias("vector"), F.size("vector").alias("length")
    numbered = F.monotonically_increasing_id().alias("row")
    vectors, queries = vectors.select(*plain, numbered), queries.select(*plain, numbered)
    cells = learn_cells(vectors, shard_rows, sample_rows, most_cells)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = np.zeros(len(batch), np.int32)
            for length, rows in batch.groupby("length").indices.items():
                if length in cells:
                    own[rows] = cells[length].of(np.stack(batch["vector"].to_numpy()[rows]))
            yield batch.assign(cell=own)

    placed = "id bigint, vector array<bigint>, length int, row bigint, cell int"
    vectors = scratch.save(vectors.mapInPandas(place, placed), "placed")
    queries = scratch.save(queries.mapInPandas(place, placed), "queries")
    cell, shard = ["length", "cell"], ["length", "cell", "part"]
    parts = scratch.save(vectors.groupBy(*cell).agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("parts")), "parts")
    spread = F.pmod(F.xxhash64("row"), F.coalesce("parts", F.lit(1))).cast("int").alias("part")

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.assign(leaf=leaf_numbers(np.stack(rows["vector"])))

    stored = "length int, cell int, part int, id bigint, vector array<bigint>"
    trees = scratch.save(vectors.join(parts, cell).select(*cell, spread, "id", "vector")
                         .groupBy(*shard).applyInPandas(grow, stored + ", leaf int"), "trees")
    tasks = min(2 * (parts.agg(F.sum("parts")).first()[0] or 1), 4_096)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each shard's vectors come first, then the queries sent to it."""
        current, held, tree = None, [], None
        for batch in batches:
            for key, rows in batch.groupby(shard, sort=False):
                if key != current:
                    current, held, tree = key, [], None
                asked = rows[rows["leaf"] < 0]
                if len(asked) < len(rows):
                    held.append(rows[rows["leaf"] >= 0])
                if asked.empty or not (held or tree):
                    continue
                if tree is None:
                    whole = pd.concat(held)
                    tree, held = Tree(whole["id"].to_numpy(), np.stack(whole["vector"]), whole["leaf"].to_numpy()), []
                ids, floors = asked["id"].to_numpy(), asked["floor"].to_numpy()
                scores, found = tree.search(ids, np.stack(asked["vector"]), floors, k)
                kept = (scores >= floors[:, None]) & (scores > NOTHING)
                yield pd.DataFrame({"row": np.repeat(asked["row"].to_numpy(), k)[kept.ravel()], "query": np.repeat(ids, k)[kept.ravel()],
                                    "id": found[kept], "score": scores[kept]})

    def searched(asked: DataFrame) -> DataFrame:
        waiting = trees.withColumns({"row": F.lit(-1).cast("long"), "floor": F.lit(NOTHING)})
        together = waiting.unionByName(asked.withColumn("leaf", F.lit(-1)).select(*waiting.columns))
        together = together.repartition(tasks, *shard).sortWithinPartitions(*shard, F.col("leaf") < 0)
        return together.mapInPandas(search, "row bigint, query bigint, id bigint, score bigint")

    at_home = queries.join(parts, cell, "left").select("row", "id", "vector", *cell, spread)
    first = scratch.save(searched(at_home.withColumn("floor", F.lit(NOTHING))), "first")
    kth = first.groupBy("row").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    boxes = boxes_of(trees, list(cells))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Adds the cells whose box can reach a query's floor; a length that was not cut has cell 0 only."""
        for batch in batches:
            reached = [[0]] * len(batch)
            for length, rows in batch.groupby("length").indices.items():
                if length in boxes:
                    numbers, low, high = boxes[length]
                    bounds = bounds_of(np.stack(batch["vector"].to_numpy()[rows]), low, high)
                    for at, able in zip(rows, bounds >= batch["floor"].to_numpy()[rows][:, None]):
                        reached[at] = numbers[able]
            yield batch.assign(reached=reached)

    away = at_home.join(kth, "row", "left").select(
        "row", "id", "vector", "length", F.struct("cell", "part").alias("home"), F.coalesce("kth", F.lit(NOTHING)).alias("floor"))
    away = away.mapInPandas(route, "row bigint, id bigint, vector array<bigint>, length int, home struct<cell: int, part: int>, "
                                   "floor bigint, reached array<int>")
    away = (away.withColumn("cell", F.explode("reached")).join(parts, cell)
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .where(F.struct("cell", "part") != F.col("home")))
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "id"))
    found = first.union(searched(away)).select("query", rank.alias("rank"), "id", "score")
    return found.where(F.col("rank") <= k)


def boxes_of(trees: DataFrame, lengths: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of these lengths: its cells that hold vectors, and the low and high corners of their tight boxes."""
    if not lengths:
        return {}

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (length, cell), own in batch.groupby(["length", "cell"])["vector"]:
                own = np.stack(own)
                yield pd.DataFrame({"length": length, "cell": cell, "at": range(length), "low": own.min(axis=0), "high": own.max(axis=0)})

    corners = (trees.where(F.col("length").isin(lengths)).select("length", "cell", "vector")
               .mapInPandas(bound, "length int, cell int, at int, low bigint, high bigint")
               .groupBy("length", "cell", "at").agg(F.min("low").alias("low"), F.max("high").alias("high"))
               .toArrow().to_pandas().sort_values(["length", "cell", "at"]))
    return {int(length): (own["cell"].to_numpy()[::length], own["low"].to_numpy().reshape(-1, length), own["high"].to_numpy().reshape(-1, length))
            for length, own in corners.groupby("length")}


def embedding_neighbours(spark: SparkSession, root: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` nearest other embeddings of each one whose vec_id is divisible by ``every``.

    Components count as floor(64 x).  Vectors that are null or hold a null, NaN or infinity take no part.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = read_table(spark, root, "embeddings").where(usable).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    found = nearest(vectors, vectors.where(F.col("id") % every == 0), k)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
