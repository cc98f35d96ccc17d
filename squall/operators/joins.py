"""Join helpers that broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension with at most this many rows is shipped to every task.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the
    frame is returned unhinted, and Spark plans a shuffle join (or AQE
    converts it at run time from measured sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
