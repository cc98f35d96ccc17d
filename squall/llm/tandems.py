"""Find stretches of texts that repeat with a period, and collapse them to their first period.

All words of a batch of texts are sorted by what follows them, which gives a suffix array with its inverse and
the lengths of common prefixes.  Two neighbours of a word sequence that repeats (a square) share a prefix as long
as they are apart, so they lie in one interval of common prefixes, in different parts of it.  For each interval
the suffixes of its smaller part look at the places one prefix length before and after them; the inverse array
tells whether these lie in the other part.  Each square found ends its run, and rotating it to the left finds
where the run begins.  Squares of one run are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RESULT = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


class SuffixArray:
    """Sorted suffixes of several sequences at once; values must differ between sequences.

    ``levels[k][i]`` is equal for two places exactly if 2^k values from there on are equal.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.order = np.argsort(values, kind="stable")
        ordered = values[self.order]
        starts = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        rank = np.full(n + 1, -1)  # one more place than there are values, equal to none
        rank[self.order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
        self.levels, reach = [rank], 1
        active = self.order[~(starts & np.append(starts[1:], True))]
        while len(active):
            group, following = rank[active], rank[np.minimum(active + reach, n)]
            by = np.argsort(group * (n + 1) + following, kind="stable")
            active, group, following = active[by], group[by], following[by]
            fresh = np.concatenate([[True], group[1:] != group[:-1]])
            place = np.arange(len(active))
            slots = group + place - np.maximum.accumulate(np.where(fresh, place, 0))
            fresh[1:] |= following[1:] != following[:-1]
            rank = rank.copy()
            rank[active] = np.maximum.accumulate(np.where(fresh, slots, 0))
            self.order[slots] = active
            self.levels.append(rank)
            active, reach = active[~(fresh & np.append(fresh[1:], True))], 2 * reach
        self.place = rank[:n]

    def common(self, one: np.ndarray, other: np.ndarray, back: bool = False) -> np.ndarray:
        """How many values are equal from two places on, or before them."""
        length = np.zeros(len(one), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            level, step = self.levels[k], 1 << k
            if back:
                a, b = one - length - step, other - length - step
                equal = (np.minimum(a, b) >= 0) & (level[np.maximum(a, 0)] == level[np.maximum(b, 0)])
            else:
                equal = level[one + length] == level[other + length]
            length += equal * step
        return length


def _intervals(common: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: the last smaller one before it, and the first one after it that is not greater."""
    before, after, open_ = [0] * len(common), [len(common)] * len(common), [0]
    for at in range(1, len(common)):
        value = common[at]
        while common[open_[-1]] >= value:
            after[open_.pop()] = at
        before[at] = open_[-1]
        open_.append(at)
    return np.array(before), np.array(after)


def find_runs(values: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """Rows (start, end, smallest period), by start, of all runs that hold their period at least twice."""
    n = len(values)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    suffixes = SuffixArray(values)
    order, place = suffixes.order, suffixes.place
    common = np.concatenate([[-1], suffixes.common(order[:-1], order[1:])])
    low, high = _intervals(common.tolist())
    nodes = np.flatnonzero(common > 0)
    left, right, depth = nodes - low[nodes], high[nodes] - nodes, common[nodes]
    smaller = np.minimum(left, right)
    first = np.where(left <= right, low[nodes], nodes)
    # The other part of the interval, which is on the other side of the node.
    other, other_end = np.where(left <= right, nodes, low[nodes]), np.where(left <= right, high[nodes], nodes)
    squares, upto = [], np.cumsum(smaller)
    cuts = np.searchsorted(upto, np.arange(0, upto[-1] if len(upto) else 0, block), "right")
    for begin, end in zip(cuts, [*cuts[1:], len(nodes)]):
        size = smaller[begin:end]
        node = np.repeat(np.arange(begin, end), size)
        suffix = order[first[node] + np.arange(len(node)) - np.repeat(np.cumsum(size) - size, size)]
        for sign in (1, -1):
            partner = suffix + sign * depth[node]
            there = (partner >= 0) & (partner < n)
            slot = place[np.where(there, partner, 0)]
            hit = there & (slot >= other[node]) & (slot < other_end[node])
            squares.append(np.column_stack([np.minimum(suffix, partner)[hit], depth[node[hit]]]))
    if not squares:
        return np.zeros((0, 3), np.int64)
    start, period = np.concatenate(squares).T
    end = start + 2 * period
    start = start - suffixes.common(start, start + period, back=True)
    by = np.lexsort((period, end, start))
    runs = np.column_stack([start, end, period])[by]
    return runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[:len(runs)]]


def runs_of(texts: list[str | None], least: int, times: int) -> list[tuple]:
    """(number of words, runs, text without the repeats) of each text."""
    words = [(text or "").encode("utf-8", "replace").split() for text in texts]
    sizes = np.array([len(own) for own in words])
    starts, codes = np.cumsum(sizes) - sizes, {}
    values = np.fromiter((codes.setdefault(word, len(codes)) for own in words for word in own), np.int64, sizes.sum())
    runs = find_runs(values + np.repeat(np.arange(len(texts)), sizes) * len(codes))
    length = runs[:, 1] - runs[:, 0]
    runs = runs[(length >= least) & (length >= times * runs[:, 2])]
    text_of = np.searchsorted(starts, runs[:, 0], "right") - 1  # the last of those that start there has words
    found = [(len(own), [], own) for own in words]
    for index in np.unique(text_of).tolist():
        own, kept = runs[text_of == index] - [starts[index], starts[index], 0], np.zeros(sizes[index] + 1, np.int64)
        np.add.at(kept, own[:, 0] + own[:, 2], 1)
        np.add.at(kept, own[:, 1], -1)
        stays = np.cumsum(kept)[:-1] == 0
        found[index] = (len(words[index]), [(s, e - s, p) for s, e, p in own.tolist()],
                        [word for word, stay in zip(words[index], stays.tolist()) if stay])
    return [(n, own, b" ".join(kept).decode()) for n, own, kept in found]


def collapse_repeats(docs: DataFrame, text: str = "text", kept: tuple[str, ...] = ("doc_id",), least: int = 6,
                     times: int = 4, batch_bytes: int = 1 << 20) -> DataFrame:
    """The ``kept`` columns, ``n_words``, the ``runs`` of each whole text, and the text ``collapsed``.

    Words are parted by ASCII white space and numbered from 0.  A run is a stretch of consecutive words in which
    words one period apart are equal and which no neighbouring word extends.  It has ``least`` words or more and
    holds its smallest period at least ``times`` times (2 or more).  Runs come by start and period.  A word that
    some run holds after that run's first period is left out of ``collapsed``, whose words are joined by a space.

    Null and empty texts have no words, no runs and an empty collapsed text.  Every row, repeated ones too, gives
    one row.  Texts are worked on together up to ``batch_bytes``; a longer one by itself, in memory that grows
    with its length times the logarithm of its longest repeat.
    """
    source = docs.select(*kept, docs[text].alias(max(kept, key=len, default="") + "_text"))
    schema = StructType([*source.schema.fields[:-1], *StructType.fromDDL(RESULT).fields])
    types = to_arrow_schema(schema).types[len(kept):]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(kept))
            upto = np.cumsum([value.as_buffer().size if value.is_valid else 0 for value in column])
            cuts = np.unique(np.searchsorted(upto, np.arange(0, upto[-1] if len(upto) else 0, batch_bytes), "left"))
            for begin, end in zip([0, *cuts[1:]], [*cuts[1:], batch.num_rows]):
                made = runs_of(column.slice(begin, end - begin).to_pylist(), least, times)
                arrays = [pa.array(values, kind) for values, kind in zip(zip(*made), types)]
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrays], names=schema.names)

    return source.mapInArrow(run, schema)
