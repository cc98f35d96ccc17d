"""Column builders for payload fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def primary_condition(weather) -> tuple[Column, Column]:
    """(main, description) of the first element of a ``weather`` array; NULLs when it is empty."""
    first = F.get(F.col(weather) if isinstance(weather, str) else weather, 0)
    return first.getField("main"), first.getField("description")


def epoch_to_timestamp(seconds) -> Column:
    """Epoch seconds as a UTC instant, without passing through local-time text."""
    return F.timestamp_seconds(F.col(seconds) if isinstance(seconds, str) else seconds)
