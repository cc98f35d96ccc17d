"""Encode texts with a SentencePiece BPE model, and decode them.

Spaces are written as the mark U+2581, with one put in front.  Characters that are no piece become their UTF-8
bytes.  The different words of many texts are merged side by side, in columns of one table.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.texts import map_texts
from squall.sources.tables import read_table

SPACE = "▁"


@dataclass
class PieceModel:
    """What encoding and decoding need of a model file; small enough to send to every executor."""

    pieces: list[str]
    ids: dict[str, int]
    byte_ids: list[int]
    prefixed: bool

    @cached_property
    def encoder(self) -> Encoder:
        """Kept with the model, so that an executor's tasks go on with what earlier ones remembered."""
        return Encoder(self)


def read_model(path: str) -> PieceModel:
    """Read a BPE model with byte fallback whose normaliser changes nothing but spaces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    everything = range(model.vocab_size())
    special = [i for i in everything if model.is_control(i) or model.is_unknown(i)]
    as_bytes = [i for i in everything if model.is_byte(i)]
    if len(as_bytes) != 256 or any(model.is_unused(i) for i in everything):
        raise ValueError(f"{path}: a model with byte fallback and no unused pieces is needed")
    if model.normalize("a  ﬁ ").lstrip(SPACE) != f"a{SPACE * 2}ﬁ{SPACE}":
        raise ValueError(f"{path}: its normaliser changes more than spaces")
    plain = set(everything).difference(special, as_bytes)
    ids = {model.id_to_piece(i): i for i in sorted(plain, key=lambda i: -model.get_score(i))}
    return PieceModel([model.id_to_piece(i) if i in plain else "" for i in everything], ids, as_bytes,
                      model.normalize("a").startswith(SPACE))


class Merges:
    """Joins adjacent pieces of a text, the best-ranked pair first and of equals the leftmost, until none is left.

    A piece's symbol is its rank, so a pair is told by two ranks and gives a third.
    """

    #: Longer texts are merged on their own.
    WIDTH = 64
    _NEVER = np.int32(2**31 - 1)

    def __init__(self, pieces: Iterable[str]):
        self.rank = {piece: rank for rank, piece in enumerate(pieces)}
        if len(self.rank) * self.WIDTH >= self._NEVER:
            raise ValueError("the model has too many pieces")
        self.symbols = np.full(sys.maxunicode + 1, -1, np.int32)
        pairs = {}
        for piece, rank in self.rank.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = rank
            for cut in range(1, len(piece)):
                left, right = self.rank.get(piece[:cut]), self.rank.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array([*sorted(pairs), 2**63 - 1])
        self.joined = np.array([*map(pairs.get, sorted(pairs)), 0], np.int32)

    def _keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """A number for each pair that grows with its rank, then with its place."""
        pair = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[found] == pair, self.joined[found] * self.WIDTH + place, self._NEVER)

    def merge_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all ``texts`` in a row, and where each text's end; -1 is a character that is no piece.

        The texts, all shorter than WIDTH, stand in columns.  Every round makes one merge in each that has any.
        """
        n, lengths = len(texts), np.fromiter(map(len, texts), np.int64, len(texts))
        height = int(lengths.max()) + 1  # the last row keeps each text from the next
        inside = np.arange(height)[:, None] < lengths
        symbols = np.full((n, height), -1, np.int32)
        symbols[inside.T] = self.symbols[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
        symbols = symbols.T.ravel()
        starts = inside.ravel()
        keys = np.full(n * height, self._NEVER)
        at = np.flatnonzero(starts[n:])
        keys[at] = self._keys(symbols[at], symbols[at + n], at // n)
        # How far it is from a piece's start to the next piece, and back to the one before.
        after, before = np.full(n * height, n), np.full(n * height, n)
        table = keys.reshape(height, n)
        while True:
            best = table.min(axis=0)
            column = np.flatnonzero(best != self._NEVER)
            if not len(column):
                break
            rank, place = np.divmod(best[column], self.WIDTH)
            left = place * n + column
            right = left + after[left]
            following = right + after[right]
            symbols[left], starts[right], keys[right] = rank, False, self._NEVER
            after[left] = before[following] = following - left
            keys[left] = self._keys(rank, symbols[following], place)
            column = np.flatnonzero(place)
            left, rank = left[column], rank[column]
            previous = left - before[left]
            keys[previous] = self._keys(symbols[previous], rank, previous // n)
        starts = starts.reshape(height, n)
        return symbols.reshape(height, n).T[starts.T], np.cumsum(starts.sum(axis=0))

    def merge(self, text: str) -> list[str]:
        """The pieces of a text of any length, and its characters that are none."""
        parts, size, rank = list(text), len(text), self.rank
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        due = [rank.get(text[at:at + 2], -1) if at + 1 < size else -1 for at in range(size)]
        queue = [found * size + at for at, found in enumerate(due) if found >= 0]
        heapify(queue)
        while queue:
            found, at = divmod(heappop(queue), size)
            if due[at] != found:  # a neighbour has changed since
                continue
            gone = after[at]
            parts[at] += parts[gone]
            parts[gone], due[gone], after[at] = "", -1, after[gone]
            if after[at] < size:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0:
                    right = after[left]
                    due[left] = rank.get(parts[left] + parts[right], -1) if right < size else -1
                    if due[left] >= 0:
                        heappush(queue, due[left] * size + left)
        return [part for part in parts if part]


class Encoder(dict):
    """Maps a stretch of normalised text to the bytes of its piece ids (int32).

    No piece reaches from a letter to another kind of character, save space marks before it, so texts can be
    cut there.  The stretches of some texts at a time are merged together, each once; those met lately are remembered.
    """

    #: Superscript digits are no letters here.
    LETTER, OTHER = r"[^\W\d_¹²³]", rf"(?:[^\w{SPACE}\n]|[\d_¹²³])"

    def __init__(self, model: PieceModel, remembered: int = 40_000, together: int = 500_000):
        super().__init__()
        self.model, self.merges, self.remembered, self.together = model, Merges(model.ids), remembered, together
        self.ids = np.array([*model.ids.values(), -1], np.int32)
        mixed = re.compile(f"{self.LETTER}{self.OTHER}|{self.OTHER}{self.LETTER}|[^{SPACE}]{SPACE}|\n")
        if piece := next(filter(mixed.search, model.ids), None):
            raise ValueError(f"the piece {piece!r} reaches across words, which is not supported")
        self.stretches = re.compile(f"{SPACE}*{self.LETTER}+|{SPACE}*{self.OTHER}+|{SPACE}+|\n").findall

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))[1]

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[tuple[str | None, np.ndarray | None]]:
        """Each text with its piece ids; null for null.  Texts are taken until they have ``together`` characters."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text or "")
            if size >= self.together:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str | None]) -> Iterator[tuple[str | None, np.ndarray | None]]:
        front = SPACE if self.model.prefixed else ""
        cut = [self.stretches(front + text.replace(" ", SPACE)) if text else [] for text in texts]
        met = set().union(*cut)
        if len(self) > self.remembered:
            known = {stretch: self[stretch] for stretch in met if stretch in self}
            self.clear()
            self.update(known)
        self._learn([stretch for stretch in met if stretch not in self and len(stretch) < Merges.WIDTH])
        for text, stretches in zip(texts, cut):
            yield text, None if text is None else np.frombuffer(b"".join(map(self.__getitem__, stretches)), np.int32)

    def _learn(self, stretches: list[str]) -> None:
        if not stretches:
            return
        symbols, ends = self.merges.merge_all(stretches)
        found, start = self.ids[symbols].tobytes(), 0
        for stretch, end in zip(stretches, (ends * 4).tolist()):
            self[stretch] = found[start:end]
            start = end
        for i in np.unique(np.searchsorted(ends, np.flatnonzero(symbols < 0), "right")):
            self[stretches[i]] = self._merged_alone(stretches[i])

    def __missing__(self, stretch: str) -> bytes:
        return self._merged_alone(stretch)  # long ones are not remembered

    def _merged_alone(self, stretch: str) -> bytes:
        """The ids of one stretch; characters that are no piece become bytes."""
        ids, found = self.model.ids, array("i")
        for part in self.merges.merge(stretch):
            found.extend([ids[part]] if part in ids else [self.model.byte_ids[b] for b in part.encode("utf-8", "replace")])
        return found.tobytes()


def decoder(model: PieceModel):
    """A function from piece ids to the text; bytes that are no valid UTF-8 become U+FFFD."""
    table = [piece.replace(SPACE, " ").encode() for piece in model.pieces]
    for value, i in enumerate(model.byte_ids):
        table[i] = bytes([value])

    def decode(ids) -> str:
        text = b"".join([table[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if model.prefixed and text.startswith(" ") else text

    return decode


def encode_texts(docs: DataFrame, model: PieceModel, text: str = "text", kept: tuple[str, ...] = ("doc_id",),
                 checked: bool = False) -> DataFrame:
    """The ``kept`` columns and ``pieces``, the ids of each whole text; null for null, empty for empty.

    With ``checked``, each text is decoded again in the same pass, and ``decodes_back`` tells whether that gave
    the text (with spaces for space marks).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        encode_all, decode = shared.value.encoder.encode_all, decoder(shared.value)

        def encoded(values):
            for value, ids in encode_all(values):
                if checked:
                    yield ids, value is None or decode(ids.tolist()) == value.replace(SPACE, " ")
                else:
                    yield (ids,)
        return encoded

    result = "pieces array<int>" + ", decodes_back boolean" * checked
    return map_texts(docs, text, list(kept), result, prepare, together=True)


def decode_pieces(encoded: DataFrame, model: PieceModel, kept: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``kept`` columns and ``decoded``, the text of each row's ``pieces``.

    It equals the encoded text, except that the space mark itself comes back as a space.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def prepare():
        decode = decoder(shared.value)
        return lambda value: (None if value is None else decode(value.to_numpy().tolist()),)

    return map_texts(encoded, "pieces", list(kept), "decoded string", prepare)


def document_pieces(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Every document as piece ids, with proof that they decode to its text.

    ``model_path`` is a model file; by default one of the folder that TOKENIZER_DIR names.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_texts(read_table(spark, root, "documents"), model, checked=True)
    return encoded.select("doc_id", "pieces", F.coalesce(F.size("pieces"), F.lit(0)).cast("long").alias("n_pieces"), "decodes_back")
