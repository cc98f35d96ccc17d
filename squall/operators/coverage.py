"""Calendar coverage of each station: covered hours and the longest gap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.naming import code_and_stamp
from squall.operators.joins import bounded_broadcast
from squall.rules import UNMATCHED_AIRPORT
from squall.sources.landing import accepted_objects

YEAR_2024 = (dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))


def station_coverage_gaps(curated: DataFrame, stations: DataFrame,
                          calendar: tuple = YEAR_2024) -> DataFrame:
    """Per station: covered and missing calendar hours, the longest gap and where it starts.

    Covered hours are reduced to one row per (station, hour index) first, so
    the gap window only ever sorts at most one calendar's worth of hours per
    station.  Two sentinel hours (just before and just after the calendar)
    are added for every station, which makes leading, trailing and total
    gaps ordinary gaps between consecutive covered hours.
    """
    start, end = calendar
    start_s = int(start.timestamp())
    total = int((end - start).total_seconds() // 3600)
    idx = F.floor((F.unix_micros("obs_time_utc") / F.lit(1_000_000) - F.lit(start_s)) / F.lit(3600)).cast("bigint")
    covered = (curated.where(F.col("airport_code") != UNMATCHED_AIRPORT)
               .select("airport_code", idx.alias("h"))
               .where((F.col("h") >= 0) & (F.col("h") < total))
               .distinct())
    codes = stations.select("airport_code").distinct()
    sentinels = codes.select("airport_code", F.explode(F.array(F.lit(-1).cast("bigint"), F.lit(total).cast("bigint"))).alias("h"))
    marks = covered.unionByName(sentinels)
    nxt = F.lead("h").over(Window.partitionBy("airport_code").orderBy("h"))
    gaps = (marks.withColumn("_next", nxt).where(F.col("_next").isNotNull())
            .select("airport_code", (F.col("_next") - F.col("h") - 1).alias("gap"),
                    (F.col("h") + 1).alias("gap_h")))
    summary = gaps.groupBy("airport_code").agg(
        F.max("gap").alias("longest_gap_hours"),
        F.min_by("gap_h", F.struct(-F.col("gap"), F.col("gap_h"))).alias("_gap_h"),
        F.sum("gap").alias("missing_hours"))
    gap_start = F.when(F.col("longest_gap_hours") > 0,
                       F.timestamp_seconds(F.lit(start_s) + F.col("_gap_h") * F.lit(3600)))
    return summary.select(
        "airport_code",
        (F.lit(total) - F.col("missing_hours")).cast("bigint").alias("covered_hours"),
        F.col("missing_hours").cast("bigint").alias("missing_hours"),
        F.col("longest_gap_hours").cast("bigint").alias("longest_gap_hours"),
        gap_start.alias("gap_start"))


def fetch_cadence_gaps(landed: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station, its fetches, the longest stretch between two of them and the silence since the last.

    Fetches are read from object names only; copies of an object are one fetch.  A station without
    fetches has a count of 0 and nulls.
    """
    code, at = code_and_stamp()
    known = stations.select("airport_code").distinct()
    fetches = (accepted_objects(landed).select(code.alias("airport_code"), at.alias("at"))
               .where(F.col("at").isNotNull()).join(bounded_broadcast(known), "airport_code", "left_semi").distinct())
    before = F.lag("at").over(Window.partitionBy("airport_code").orderBy("at"))
    gap = F.unix_seconds("at") - F.unix_seconds("before")
    gaps = fetches.withColumn("before", before).withColumn("gap", gap)
    longest_first = F.when(F.col("gap").isNotNull(), F.struct(-F.col("gap"), F.col("before")))
    per_station = gaps.groupBy("airport_code").agg(
        F.count(F.lit(1)).alias("fetches"), F.max("at").alias("last_fetch"), F.max("gap").alias("longest_gap_seconds"),
        F.min_by("before", longest_first).alias("gap_start"))
    latest = F.max("last_fetch").over(Window.partitionBy())  # over one row per station
    return known.join(per_station, "airport_code", "left").select(
        "airport_code", F.coalesce("fetches", F.lit(0)).alias("fetches"), "last_fetch", "longest_gap_seconds", "gap_start",
        (F.unix_seconds(latest) - F.unix_seconds("last_fetch")).alias("silent_seconds"))
