"""Deal rows into shards of exact size in uniformly random order, with one exchange.

For a random order of all rows, the numbers of rows that each input partition sends to each shard follow a
multivariate hypergeometric law.  So this communication matrix is drawn first.  Each partition permutes its
rows, cuts them as its line of the matrix says and sends them; each receiver permutes what it got.  The
outcome is a uniform shuffle, yet no row is sorted against all others and shard sizes are exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.llm.texts import Scratch
from squall.sources.tables import read_table

#: The most rows for which numpy draws hypergeometric numbers.
_NUMPY_LIMIT = 10**9


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows are good ones; exact for any size, by inversion around the mean."""
    if good + bad < _NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, drawn))
    total, share = good + bad, good / (good + bad)
    spread = int(12 * np.sqrt(drawn * share * (1 - share) * (total - drawn) / total)) + 10
    centre = int(drawn * share)
    k = np.arange(max(0, drawn - bad, centre - spread), min(good, drawn, centre + spread) + 1, dtype=np.float64)
    rise = np.log((good - k[:-1]) * (drawn - k[:-1])) - np.log(k[1:] * (bad - drawn + k[1:]))
    chance = np.concatenate([[0.0], np.cumsum(rise)])
    chance = np.cumsum(np.exp(chance - chance.max()))
    return int(k[np.searchsorted(chance, rng.random() * chance[-1])])


def _draw(rng: np.random.Generator, sizes: np.ndarray, drawn: int) -> np.ndarray:
    """How many of ``drawn`` rows come from each part of the given sizes."""
    if len(sizes) == 1:
        return np.array([drawn])
    if sizes.sum() < _NUMPY_LIMIT:
        return rng.multivariate_hypergeometric(sizes, drawn, method="marginals")
    half = len(sizes) // 2
    first = _hypergeometric(rng, int(sizes[:half].sum()), int(sizes[half:].sum()), drawn)
    return np.concatenate([_draw(rng, sizes[:half], first), _draw(rng, sizes[half:], drawn - first)])


def matrix_line(counts: np.ndarray, sizes: np.ndarray, line: int, seed: int) -> np.ndarray:
    """Line ``line`` of the communication matrix: what a partition sends to each receiver.

    ``counts`` are the partitions' rows, ``sizes`` the receivers'.  The partitions are halved again and again,
    and each half's share of every receiver is drawn with a seed of its own.  Every task thus finds its line
    alone, and finds the same one when it runs again after a loss.
    """
    low, high = 0, len(counts)
    while high - low > 1:
        middle = (low + high) // 2
        first = _draw(np.random.default_rng([seed, low, high]), sizes, int(counts[low:middle].sum()))
        low, high, sizes = (low, middle, first) if line < middle else (middle, high, sizes - first)
    return sizes


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 42, part_rows: int = 20_000,
                        most_parts: int = 10_000) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, its place there (from 0, without gaps).

    Shard sizes differ by one at most.  Each row, repeated ones too, takes a place of its own, and every
    order of all rows is equally likely.  Columns called shard or slot are replaced.  The rows are staged once
    in the shared folder, which fixes their partitions: files of up to ``part_rows`` rows.  A shard is received
    in parts of at most that many, so no task has to hold a shard.  Of very many rows both take more, so that
    there are about ``most_parts`` of each, and what is exchanged comes in blocks worth their while.
    """
    scratch = Scratch(rows.sparkSession, "shards")
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    part_rows = max(part_rows, -(-rows.count() // most_parts))
    staged = scratch.save(rows.select(F.struct(*columns).alias("row")), "rows", maxRecordsPerFile=part_rows)
    at = staged.select("row", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
    files = sorted(at.groupBy("file").count().collect())
    counts = np.array([n for _, n in files], np.int64)
    sizes, parts = received_sizes(int(counts.sum()), shards, part_rows, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    first_slots = (np.cumsum(sizes, axis=1) - sizes).ravel()
    shared = rows.sparkSession.sparkContext.broadcast(
        ({name: i for i, (name, _) in enumerate(files)}, counts, sizes.ravel(), first_slots))
    dealt: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    @F.pandas_udf("part int, lot bigint, first bigint")
    def deal(files: pd.Series, places: pd.Series) -> pd.DataFrame:
        lines, counts, sizes, first_slots = shared.value
        out = np.empty((len(files), 2), np.int64)
        for name, own in files.groupby(files).groups.items():
            if name not in dealt:
                dealt.clear()
                rng, line = np.random.default_rng([seed, 1, lines[name]]), lines[name]
                parts = np.repeat(np.arange(len(sizes)), matrix_line(counts, sizes, line, seed))
                dealt[name] = rng.permutation(parts), rng.integers(0, 2**63, len(parts))
            at = places[own].to_numpy()
            out[own] = np.column_stack([kind[at] for kind in dealt[name]])
        return pd.DataFrame({"part": out[:, 0].astype(np.int32), "lot": out[:, 1], "first": first_slots[out[:, 0]]})

    within = F.row_number().over(Window.partitionBy("part").orderBy("lot", "file", "place"))
    sent = at.select("row", "file", "place", deal("file", "place").alias("to")).select("row", "file", "place", "to.*")
    received = sent.repartitionById(sizes.size, "part")
    return received.select("row.*", F.floor(F.col("part") / parts).cast("int").alias("shard"),
                           (F.col("first") + within - 1).cast("long").alias("slot"))


def received_sizes(total: int, shards: int, part_rows: int, least_parts: int) -> tuple[np.ndarray, int]:
    """Rows of each part of each shard, and the number of parts in a shard.

    There are ``least_parts`` in all at least, and none has more than ``part_rows`` rows.
    """
    per_shard = total // shards + (np.arange(shards) < total % shards)
    parts = max(1, -(-int(per_shard[0]) // part_rows), -(-least_parts // shards))
    return (per_shard[:, None] // parts + (np.arange(parts) < per_shard[:, None] % parts)).astype(np.int64), parts


def document_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """All documents in shuffled shards of equal row counts, told by size and checksum of their texts.

    A null text has no bytes.
    """
    dealt = shuffle_into_shards(read_table(spark, root, "documents"), shards)
    content = F.coalesce("text", F.lit("")).cast("binary")
    return dealt.select(
        "doc_id", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
