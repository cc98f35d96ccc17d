"""Pack documents into as few token sequences of fixed length as possible, by best-two-fit.

A sequence is filled greedily with the longest pieces that fit.  Then its smallest piece makes way for two others
if they fill the gap that this leaves more tightly.  Only lengths matter for this, and there are no more lengths
than a sequence has tokens.  So the plan is drawn up on the number of pieces of each length, and a filling is
repeated until one of its lengths runs out, which is what filling one sequence after the other gives.  Each piece
then finds its place by its rank among those of its length.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from squall.llm.texts import Scratch, map_texts
from squall.sources.tables import read_table

Filling = dict[int, int]  #: how many pieces of each length a sequence takes


def _two_for_one(left: np.ndarray, room: int) -> tuple[int, int]:
    """The two lengths with the largest sum of at most ``room`` among ``left`` pieces of each length; 0, 0 if none."""
    lengths = np.flatnonzero(left[:room])
    if not len(lengths):
        return 0, 0
    partner = np.searchsorted(lengths, room - lengths, "right") - 1
    alone = (partner >= 0) & (lengths[partner] == lengths) & (left[lengths] < 2)
    partner = partner - alone
    total = np.where(partner >= 0, lengths + lengths[partner], 0)
    best = int(total.argmax())
    return (int(lengths[best]), int(lengths[partner[best]])) if total[best] else (0, 0)


def fill_sequences(counts: np.ndarray) -> list[tuple[int, Filling]]:
    """(number of sequences, what each of them takes), until no piece is left.

    ``counts[n]`` is the number of pieces of length n, up to the length of a sequence.
    """
    left, capacity, plan = counts.astype(np.int64), len(counts) - 1, []
    left[0] = 0
    while left.any():
        taken, gap = {}, capacity
        for length in np.flatnonzero(left)[::-1].tolist():
            if number := min(gap // length, int(left[length])):
                taken[length], gap = number, gap - number * length
            if not gap:
                break
        rest = left.copy()
        rest[list(taken)] -= list(taken.values())
        while gap:
            smallest = min(taken)
            pair = _two_for_one(rest, gap + smallest)
            if sum(pair) <= smallest:
                break
            gap -= sum(pair) - smallest
            for length, change in ((smallest, -1), (pair[0], 1), (pair[1], 1)):
                taken[length] = taken.get(length, 0) + change
                rest[length] -= change
            taken = {length: number for length, number in taken.items() if number}
        times = min(int(left[length]) // number for length, number in taken.items())
        for length, number in taken.items():
            left[length] -= times * number
        plan.append((times, taken))
    return plan


def _places(plan: list[tuple[int, Filling]], capacity: int) -> np.ndarray:
    """Per length, as (length, first rank) goes up: pieces of it in a sequence, first sequence, offset there."""
    rows, used, first = [], [0] * (capacity + 1), 0
    for times, taken in plan:
        offset = 0
        for length, number in sorted(taken.items(), reverse=True):
            rows.append((length, used[length], number, first, offset))
            used[length] += times * number
            offset += number * length
        first += times
    rows = np.array(rows, np.int64).reshape(-1, 5)
    return rows[np.lexsort((rows[:, 1], rows[:, 0]))]


def pack_sequences(pieces: DataFrame, length: str = "length", capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in a sequence of at most ``capacity`` tokens.

    Offsets leave no gaps.  Every row, repeated ones too, has a place of its own; rows whose length is null, below
    1 or above ``capacity`` fit nowhere and get nulls.  Columns called sequence_id or offset are replaced.  The
    rows are staged once in the shared folder and keep their order there, so a lost task finds the same places
    again.  Only the number of pieces of each length, at most ``capacity`` rows, reaches the driver.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    columns = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    size = F.when(F.col(length).between(1, capacity), F.col(length).cast("long")).alias("size")
    staged = scratch.save(pieces.select(F.struct(*columns).alias("piece"), size), "pieces")
    at = staged.select("piece", "size", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    # Ranks are counted in each file first, so that a length with very many pieces is spread over the files.
    per_file = at.where("size is not null").groupBy("size", "file").agg(F.count("*").alias("number"))
    per_file = scratch.save(per_file, "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for found, number in per_file.groupBy("size").agg(F.sum("number")).collect():
        counts[found] = number
    plan = _places(fill_sequences(counts), capacity)
    before = Window.partitionBy("size").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_file.select("size", "file", F.coalesce(F.sum("number").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("size", "file").orderBy("row"))
    # Ranking needs the pieces sorted by length and file anyway, so the join sends nothing to all tasks.
    ranked = at.join(starts.hint("merge"), ["size", "file"], "left").withColumn("rank", F.col("first") + within - 1)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        plan, there = shared.value, ranks.notna().to_numpy()
        sizes, ranks = sizes[there].to_numpy(np.int64), ranks[there].to_numpy(np.int64)
        # Ranks stay below 2^44, lengths below 2^19.
        _, start, number, first, offset = plan[np.searchsorted((plan[:, 0] << 44) + plan[:, 1], (sizes << 44) + ranks, "right") - 1].T
        copy, nth = np.divmod(ranks - start, number)
        found = pd.DataFrame({"sequence_id": first + copy, "offset": offset + nth * sizes}, index=np.flatnonzero(there))
        return found.reindex(range(len(there))).astype("Int64")

    return ranked.select("piece.*", place("size", "rank").alias("at")).select(*columns, "at.*")


#: The characters that stand for bytes 0 to 255 in the vocabulary: visible ones for themselves, then the next free ones.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {byte: chr(byte) for byte in _VISIBLE} | {
    byte: chr(256 + i) for i, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}
_LETTERS_THEN_SIGNS = re.compile(r"([^\W\d_]+)([^\w\s']*)")


def _as_bytes(ids: list[int]) -> bytes:
    """4 bytes an id, lowest first."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordIds(dict):
    """The ids of each lower-case word as bytes.  Words are parted by white space, over which no token reaches.

    What has been encoded is remembered up to a bound, since most words of a text are common ones.
    """

    def __init__(self, tokenizer: Tokenizer, most: int = 500_000):
        self.tokenizer, self.model, self.most = tokenizer, tokenizer.model, most

    def _letters(self, text: str) -> bytes:
        return _as_bytes([token.id for token in self.model.tokenize(text)])

    def _encode(self, word: bytes) -> bytes:
        # A row of letters is what the model takes as it is; anything else has to be split and normalised.
        if word.isalpha():
            return self._letters(word.decode())
        text = "".join(map(str.lower, word.decode()))
        match = _LETTERS_THEN_SIGNS.fullmatch(text)
        if match and match[1].isalpha() and unicodedata.is_normalized("NFC", text):
            if match[2]:
                return self[match[1].encode()] + self[match[2].encode()]
            return self._letters(text.encode().decode("latin-1").translate(_BYTE_LETTERS))
        return _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        found = self._encode(word)
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = found
        return found


@dataclass
class Encoder:
    """Token ids of whole texts, by a tokenizer (as JSON) that lowers letters and leaves out white space."""

    model: str

    @cached_property
    def known(self) -> _WordIds:
        """Built once in each Python process."""
        return _WordIds(Tokenizer.from_str(self.model))

    def ids(self, text: str) -> bytes:
        if "<|" in text:  # names of special tokens count as written
            return _as_bytes(self.known.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.known.__getitem__, text.encode("utf-8", "replace").lower().split()))


def cut_documents(docs: DataFrame, model: str, text: str = "text", kept: tuple[str, ...] = ("doc_id",),
                  capacity: int = 2048, end: int = 0) -> DataFrame:
    """Each document's tokens and the id ``end``, in pieces of ``capacity`` tokens of which the last may be shorter.

    ``model`` is a tokenizer as JSON that lowers letters and leaves out white space.  A row has the ``kept`` columns, ``piece`` (from
    0), ``start`` (tokens of the document before it), ``length`` and ``ids``, 4 bytes each, lowest first.  Null
    and empty texts give one piece with ``end`` alone.
    """
    shared, last = docs.sparkSession.sparkContext.broadcast(Encoder(model)), int(end).to_bytes(4, "little")

    def prepare():
        encoder = shared.value

        def encode(value):
            ids = encoder.ids(value or "") + last
            return ([ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)],)
        return encode

    cut = map_texts(docs, text, list(kept), "_pieces array<binary>", prepare)
    return cut.select(*kept, F.posexplode("_pieces").alias("piece", "ids")).select(
        *kept, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        F.floor(F.octet_length("ids") / 4).alias("length"), "ids")


def document_sequences(spark: SparkSession, root: str, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where the pieces of every document stand in training sequences, told by checksums of their ids.

    ``tokenizer`` is a file; by default one of the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = cut_documents(read_table(spark, root, "documents"), file.read(), capacity=capacity)
    return pack_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=capacity)
