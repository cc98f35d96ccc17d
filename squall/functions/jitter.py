"""Repeatable uniform jitter for synthetic rows.

``rand(seed)`` changes with the partitioning, so each draw is instead a hash
of (seed, row key, copy number, column name): the same inputs give the same
synthetic rows on any cluster layout, and every column of every copy gets its
own independent value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from squall.functions.scoring import clamp

_UNIT = float(1 << 53)


def keyed_uniform(seed: int, key, copy, name: str) -> Column:
    """A uniform double in [0, 1) determined by its arguments."""
    h = F.xxhash64(F.lit(int(seed)), F.col(key) if isinstance(key, str) else key,
                   F.col(copy) if isinstance(copy, str) else copy, F.lit(name))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_UNIT)


def jitter_real(c, width: float, u: Column, low=None) -> Column:
    """Add a uniform real in [-width, width); optionally floor at ``low`` (NULL -> low)."""
    value = (F.col(c) if isinstance(c, str) else c) + (u * F.lit(2.0 * width) - F.lit(float(width)))
    return value if low is None else F.greatest(F.lit(float(low)), value)


def jitter_int(c, width: int, u: Column, low: int, high: int) -> Column:
    """Add a uniform integer in -width..width, then clamp to [low, high] (NULL -> low)."""
    step = F.floor(u * F.lit(2 * width + 1)) - F.lit(width)
    value = (F.col(c) if isinstance(c, str) else c) + step
    return clamp(value.cast("int"), low, high).cast("int")
