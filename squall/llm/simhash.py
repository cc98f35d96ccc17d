"""Near-duplicate texts by SimHash fingerprints, found with covering locality-sensitive hashing.

A fingerprint has 64 bits; texts are linked when theirs differ in at most ``radius`` bits.  Bit i gets a
nonzero vector m(i) of radius + 1 bits, and every nonzero vector v makes a table whose mask holds the bits
with an odd inner product <m(i), v>.  The vectors of up to ``radius`` differing bits cannot span the whole
space, so some v is orthogonal to all of them: in that table the masked fingerprints are equal.  Thus no
linked pair is missed, by proof and not by chance.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.components import connected_components
from squall.llm.texts import Scratch, map_texts
from squall.sources.tables import read_table

BITS = 64
#: The bits of each byte, highest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def text_fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of all shingles of ``words`` words, repeats counted; 0 for a text without words.

    Words are runs without ASCII white space, A-Z in lower case.  Each bit is the majority of that bit
    in the shingles' XXH64 (seed 42); a tie gives 0.  A text of fewer words is one shingle.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size))))
    ones, digest = np.zeros((8, 8), np.int64), xxhash.xxh64_digest
    for some in batched(shingles, 1 << 16):
        hashes = np.frombuffer(b"".join([digest(s, 42) for s in some]), np.uint8).reshape(-1, 8)
        seen = np.bincount((hashes + np.arange(0, 2048, 256)).ravel(), minlength=2048)
        ones += seen.reshape(8, 256) @ _BYTE_BITS
    majority = 2 * ones.ravel() > len(tokens) - size + 1
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3) -> DataFrame:
    """``key`` and ``print``, the fingerprint as a signed long; one row per row."""
    def prepare():
        return lambda value: (int(np.uint64(text_fingerprint(value, words)).astype(np.int64)),)

    return map_texts(docs, text, [key], "print bigint", prepare)


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 masks; two fingerprints within ``radius`` bits agree on at least one of them."""
    vectors = range(1, 2 ** (radius + 1))
    spread = [1 + i % len(vectors) for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(spread) if (m & v).bit_count() % 2) for v in vectors]


def _near_links(prints: np.ndarray, nodes: np.ndarray, radius: int):
    """Links that join all nodes connected by steps of up to ``radius`` bits, one per node at most."""
    order = np.argsort(nodes)
    prints, nodes = prints[order], nodes[order]
    left = np.arange(len(nodes))
    while left.size > 1:
        first, left = left[0], left[1:]
        reached = [first]
        while reached and left.size:
            near = np.bitwise_count(prints[left] ^ prints[reached.pop()]) <= radius
            found, left = left[near], left[~near]
            reached.extend(found)
            yield from ((nodes[i], nodes[first]) for i in found)


def near_links(prints: DataFrame, radius: int = 3, block: int = 1024) -> DataFrame:
    """Links (src, dst) between the nodes of ``prints`` (distinct print, node), src > dst.

    They connect exactly what pairs within ``radius`` bits connect.  A bucket gives no more links than it
    has members, not all its pairs.  One of over ``block`` fingerprints is split into blocks, and each pair
    of blocks is compared in a group of its own, so a hot bucket spreads over many tasks and stays exact.
    """
    tables = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("bits"))
                       for i, m in enumerate(covering_masks(radius))))
    hashed = prints.select("print", "node", F.inline(tables))
    large = (hashed.groupBy("mask", "bits").count().where(F.col("count") > block)
             .select("mask", "bits", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    grouped = (hashed.join(large, ["mask", "bits"], "left")
               .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
               .select("*", own.alias("own"), other.alias("other"))
               .groupBy("mask", "bits", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
               .agg(F.collect_list("print").alias("prints"), F.collect_list("node").alias("nodes"))
               .where(F.size("nodes") > 1).select("prints", "nodes"))

    def link(batches):
        for batch in batches:
            pairs = [pair for prints, nodes in zip(*batch.columns)
                     for pair in _near_links(prints.values.to_numpy().view(np.uint64), nodes.values.to_numpy(), radius)]
            src, dst = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    return grouped.mapInArrow(link, "src bigint, dst bigint").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3,
                    radius: int = 3) -> DataFrame:
    """``key``, ``print`` and ``component``: the smallest key that a chain of near texts leads to.

    ``key`` is a whole number.  Equal fingerprints are one node from the start, so thousands of copies cost
    no more links than one.  Texts without words share fingerprint 0 and so one component.  Rows with a null
    key are kept and belong to the component of their fingerprint, null if all its keys are null.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    marked = scratch.save(fingerprints(docs, text, key, words), "prints")
    nodes = scratch.save(marked.groupBy("print").agg(F.min(key).cast("long").alias("node")), "nodes")
    links = near_links(nodes.where(F.col("node").isNotNull()), radius)
    roots = connected_components(links, scratch)
    named = (nodes.join(roots, "node", "left")
             .select("print", F.coalesce("component", "node").alias("component")))
    return marked.join(named, "print").select(key, "print", "component")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest doc_id."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
