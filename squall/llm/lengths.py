"""How long documents are in tokens, for every context limit at once."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cached_property

import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.llm.texts import Scratch, map_texts
from squall.sources.tables import read_table

#: How the vocabulary's texts are split before merging: contractions, letters, digits, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks in a vocabulary file of lines ``<base64 token> <rank>``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@dataclass
class Vocabulary:
    ranks: dict[bytes, int]

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """Built once on each executor."""
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``n_tokens`` of each whole text; null and empty texts have 0."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    def prepare():
        encoding = shared.value.encoding
        return lambda value: (len(encoding.encode_ordinary(value)) if value else 0,)

    return map_texts(docs, text, [key], "n_tokens bigint", prepare)


def length_histogram(counted: DataFrame, length: str = "n_tokens", block: int = 1024) -> DataFrame:
    """One row per length that occurs, with the totals that a context limit of that length gives.

    ``documents`` have exactly ``n_tokens`` tokens.  Sums over the histogram's ends answer the rest exactly:
    ``documents_within`` and ``tokens_within`` are those no longer than the limit, ``documents_beyond`` are
    longer, ``truncated_tokens`` is what all documents hold when each is cut at the limit, and
    ``share_within`` places quantiles: a quantile q is the smallest length whose share reaches q.
    For a limit between two rows, take the row below and add ``documents_beyond`` for each further token.

    Null lengths are left out; no rows give no rows.  Documents are counted before any shuffle, and the
    running sums work on blocks of ``block`` lengths, so no task holds more lengths than that, however
    long the longest document is, besides one row per block.
    """
    counts = (counted.where(F.col(length).isNotNull()).groupBy(F.col(length).cast("long").alias("n_tokens"))
              .agg(F.count("*").alias("documents"))
              .withColumn("_block", F.floor(F.col("n_tokens") / block)))
    counts = Scratch(counted.sparkSession, "lengths").save(counts, "counts")  # else read and encoded twice below
    tokens = F.col("n_tokens") * F.col("documents")
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (counts.groupBy("_block").agg(F.sum("documents").alias("_d"), F.sum(tokens).alias("_t"))
              .select("_block", F.coalesce(F.sum("_d").over(before), F.lit(0)).alias("_docs_before"),
                      F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_tokens_before"),
                      F.sum("_d").over(whole).alias("_docs")))
    upto = Window.partitionBy("_block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    summed = counts.join(blocks, "_block").select(
        "n_tokens", "documents", "_docs",
        (F.col("_docs_before") + F.sum("documents").over(upto)).alias("documents_within"),
        (F.col("_tokens_before") + F.sum(tokens).over(upto)).alias("tokens_within"))
    beyond = F.col("_docs") - F.col("documents_within")
    return summed.select(
        "n_tokens", "documents", "documents_within", "tokens_within", beyond.alias("documents_beyond"),
        (F.col("tokens_within") + beyond * F.col("n_tokens")).alias("truncated_tokens"),
        (F.col("documents_within") / F.col("_docs")).alias("share_within"))


def document_lengths(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """The histogram of token counts over all documents, to choose a context length.

    ``vocabulary`` is a file of merge ranks; by default one of the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return length_histogram(count_tokens(read_table(spark, root, "documents"), ranks))
