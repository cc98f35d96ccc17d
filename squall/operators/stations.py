"""Match payload coordinates to airport stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.operators.joins import bounded_broadcast
from squall.rules import UNMATCHED_AIRPORT


def station_keys(stations: DataFrame) -> DataFrame:
    """The (lat, lon) -> airport_code lookup, with coordinates renamed for the join."""
    return stations.select(
        F.col("lat").alias("_st_lat"), F.col("lon").alias("_st_lon"),
        F.col("airport_code").alias("_st_code"),
    )


def assign_airport(df: DataFrame, stations: DataFrame, default: str = UNMATCHED_AIRPORT) -> DataFrame:
    """Add ``airport_code``: the station whose lat and lon equal the row's exactly.

    A left equi-join on the two doubles, so rows that match nothing (or have
    a NULL coordinate) are kept with ``default``.  Station coordinate pairs
    are unique, so a row matches at most one station and the join never
    multiplies rows.  The station list is broadcast when it is proven small,
    so the large side is never shuffled for this lookup.
    """
    keys = bounded_broadcast(station_keys(stations))
    joined = df.join(keys, (df["lat"] == keys["_st_lat"]) & (df["lon"] == keys["_st_lon"]), "left")
    return (joined.withColumn("airport_code", F.coalesce(F.col("_st_code"), F.lit(default)))
            .drop("_st_lat", "_st_lon", "_st_code"))
