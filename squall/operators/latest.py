"""One reading per key, chosen by a deterministic winner rule.

The winner is taken with ``max_by`` over an ordering struct: an ordinary
aggregate with map-side partial aggregation, so a key that holds a large
share of the rows is combined from one partial winner per task rather than
sorted in a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.naming import fetch_stamp

READING_COLUMNS = ["temp_c", "feels_like_c", "humidity", "wind_speed", "clouds", "weather_main",
                   "weather_description", "severity_score", "delay_minutes", "is_delayed", "delay_bucket"]
LATEST_COLUMNS = ["airport_code", "obs_time_utc", "fetched_at"] + READING_COLUMNS


def fetch_order() -> Column:
    """Winner order: latest fetch stamp (NULL loses), then last write, then path, then position."""
    return F.struct(F.col("fetched_at").isNotNull(), F.col("fetched_at"), F.col("last_modified"),
                    F.col("object_path"), F.col("position"))


def keep_winners(df: DataFrame, keys: list[str], order: Column, columns: list[str]) -> DataFrame:
    """One row per key: the row whose ``order`` is largest, with ``columns``."""
    value_cols = [c for c in columns if c not in keys]
    won = df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), order).alias("_w"))
    return won.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in value_cols])


def with_fetch_stamp(curated_with_lineage: DataFrame) -> DataFrame:
    """Tag curated rows with the fetch second that ends their object's file name."""
    return curated_with_lineage.withColumn("fetched_at", fetch_stamp("object_path"))


def latest_reading_per_station_hour(curated_with_lineage: DataFrame) -> DataFrame:
    """One reading per (airport, hour), from the most recent fetch among overlapping payloads."""
    rows = with_fetch_stamp(curated_with_lineage).where(F.col("obs_time_utc").isNotNull())
    return keep_winners(rows, ["airport_code", "obs_time_utc"], fetch_order(), LATEST_COLUMNS)


def forecast_revisions(curated_with_lineage: DataFrame) -> DataFrame:
    """How often, and by how much, later fetches revise an airport-hour's reading, by lead time.

    Every reading is compared with the final reading of its (airport, hour)
    (the latest fetch, as in ``latest_reading_per_station_hour``).
    ``lead_hours`` is the whole hours between the fetch stamp and the
    observed hour; readings without a fetch stamp or an hour are left out.

    Identical readings (same hour, fetch stamp and values, such as copied
    objects) are first collapsed map-side into one weighted row that keeps
    the best fetch order among them.  The final reading then reaches each
    row through a window over its (airport, hour), which therefore holds
    only distinct readings, never all copies; the payloads are parsed once.
    """
    measures = ["temp_c", "feels_like_c", "humidity", "wind_speed", "clouds", "weather_main", "weather_description"]
    rows = (with_fetch_stamp(curated_with_lineage).where(F.col("obs_time_utc").isNotNull())
            .withColumn("_order", fetch_order()))
    distinct = (rows.groupBy("airport_code", "obs_time_utc", "fetched_at", *measures)
                .agg(F.count(F.lit(1)).alias("_n"), F.max("_order").alias("_order")))
    per_hour = Window.partitionBy("airport_code", "obs_time_utc")
    final = F.max_by(F.struct(*measures), F.col("_order")).over(per_hour)
    compared = (distinct.withColumn("_final", final).where(F.col("fetched_at").isNotNull())
                .select("airport_code", "obs_time_utc", "fetched_at", "_n", *measures,
                        *[F.col(f"_final.{c}").alias(f"final_{c}") for c in measures]))
    revised = None
    for c in measures:
        differs = ~F.col(c).eqNullSafe(F.col(f"final_{c}"))
        revised = differs if revised is None else (revised | differs)
    lead = F.floor((F.unix_micros("obs_time_utc") - F.unix_micros("fetched_at")) / F.lit(3_600_000_000)).cast("int")
    n = F.col("_n")
    temp_change = F.abs(F.col("temp_c") - F.col("final_temp_c"))
    wind_change = F.abs(F.col("wind_speed") - F.col("final_wind_speed"))
    condition_changed = ~F.col("weather_main").eqNullSafe(F.col("final_weather_main"))
    return (compared.withColumn("lead_hours", lead)
            .groupBy("airport_code", "lead_hours")
            .agg(F.sum(n).cast("bigint").alias("readings"),
                 F.sum(F.when(revised, n).otherwise(F.lit(0))).cast("bigint").alias("revised_readings"),
                 (F.sum(temp_change * n) / F.sum(F.when(temp_change.isNotNull(), n))).alias("avg_temp_change"),
                 F.max(temp_change).alias("max_temp_change"),
                 (F.sum(wind_change * n) / F.sum(F.when(wind_change.isNotNull(), n))).alias("avg_wind_change"),
                 F.sum(F.when(condition_changed, n).otherwise(F.lit(0))).cast("bigint").alias("condition_changes")))
