"""Give snapshot rows without an airport to the station they narrowly missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall import schemas
from squall.operators.joins import bounded_broadcast
from squall.operators.score import score_delays
from squall.rules import DEFAULT_RULES, UNMATCHED_AIRPORT, ScoringRules

EARTH_RADIUS_KM = 6371.0
SCORED_COLUMNS = ["severity_score", "delay_minutes", "is_delayed", "delay_bucket"]


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance (haversine)."""
    half = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2) + (
        F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def reassign_unmatched(rows: DataFrame, stations: DataFrame, within_km: float = 1.0,
                       rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """All rows, with ``moved`` telling which unmatched ones got the nearest station and new scores.

    Stations are grouped into bands of latitude as high as the search distance, each listed in its own
    band and both neighbours.  A row looks at the few stations of its band, and is never multiplied.
    """
    degrees = within_km / EARTH_RADIUS_KM * 57.29578 * 1.001

    def band(lat):
        return F.floor(F.col(lat) / F.lit(degrees))
    nearby = (stations.select(F.explode(F.array(*[band("lat") + step for step in (-1, 0, 1)])).alias("_band"),
                              F.struct("airport_code", "lat", "lon").alias("_station"))
              .groupBy("_band").agg(F.collect_list("_station").alias("_stations")))
    placed = ((F.col("airport_code") == UNMATCHED_AIRPORT)
              & (F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf")))
    by_distance = F.array_min(F.transform("_stations", lambda s: F.struct(
        distance_km(F.col("lat"), F.col("lon"), s["lat"], s["lon"]).alias("km"), s["airport_code"].alias("code"))))
    found = (rows.withColumn("_band", F.when(placed, band("lat")))
             .join(bounded_broadcast(nearby), "_band", "left").withColumn("_nearest", by_distance)
             .withColumn("moved", F.coalesce(F.col("_nearest.km") <= within_km, F.lit(False)))
             .withColumn("airport_code", F.when(F.col("moved"), F.col("_nearest.code")).otherwise(F.col("airport_code")))
             .withColumn("_stored", F.struct(*SCORED_COLUMNS)))
    return score_delays(found, rules).select(
        *[(F.when(F.col("moved"), F.col(c)).otherwise(F.col(f"_stored.{c}")) if c in SCORED_COLUMNS else F.col(c)).alias(c)
          for c in schemas.SNAPSHOT_COLUMNS], "moved")
