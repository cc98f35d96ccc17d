"""Unnest payload documents into one flat row per hourly element."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions.payload import epoch_to_timestamp, primary_condition


def explode_hourly(payloads: DataFrame, keep=("object_path", "size_bytes", "last_modified")) -> DataFrame:
    """One row per element of ``doc.hourly``, with its 0-based ``position``.

    A NULL or empty ``hourly`` emits no rows (the non-outer generator).  The
    document's lat, lon and timezone are carried to every element.
    """
    keep = [c for c in keep if c in payloads.columns]
    # The outer generator plus a filter on its output keeps the optimizer
    # from inferring a size(hourly) > 0 filter and pushing it below the
    # parse, which would parse every body a second time.
    docs = payloads.select(
        *keep,
        F.col("doc.lat").alias("lat"), F.col("doc.lon").alias("lon"),
        F.col("doc.timezone").alias("timezone"), F.col("doc.hourly").alias("_hourly"),
    )
    return docs.select(
        *keep, "lat", "lon", "timezone",
        F.posexplode_outer(F.col("_hourly")).alias("position", "h"),
    ).where(F.col("position").isNotNull())


def flatten_hourly(exploded: DataFrame) -> DataFrame:
    """Lift the hourly fields, rename the measures and keep the first condition.

    ``temp`` becomes ``temp_c`` and ``feels_like`` becomes ``feels_like_c``;
    ``get(weather, 0)`` yields NULL for an empty or missing array; ``dt``
    epoch seconds become a UTC instant.
    """
    main, description = primary_condition("h.weather")
    carried = [c for c in exploded.columns if c not in ("h",)]
    return exploded.select(
        *carried,
        epoch_to_timestamp("h.dt").alias("obs_time_utc"),
        F.col("h.temp").alias("temp_c"),
        F.col("h.feels_like").alias("feels_like_c"),
        F.col("h.humidity").alias("humidity"),
        F.col("h.wind_speed").alias("wind_speed"),
        F.col("h.clouds").alias("clouds"),
        main.alias("weather_main"),
        description.alias("weather_description"),
    )
