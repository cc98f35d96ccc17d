"""Small summaries that can be merged: delay percentiles of any period, and what snapshot runs share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions.utc import utc_date
from squall.operators.flights import minutes_late
from squall.rules import UNMATCHED_AIRPORT
from squall.sources import versions

SUMMARY_SCHEMA = "airport_code string, flights bigint, delays binary, day date"
#: Size of a quantile sketch: a merged one ranks delays to about 0.1% of all flights, a small one exactly.
SKETCH_SIZE = 4096
#: Binary logarithm of the entries that a set sketch keeps: estimates are off by about 0.8% of both sets together.
SET_SKETCH_BITS = 14


def store_delay_summaries(flights: DataFrame, root: str) -> None:
    """Store a summary of departure delays for each airport and UTC day of scheduled departure in ``flights``.

    Days that are stored already are replaced, others stay as they are and are not read.  So ``flights`` must hold
    all flights of its days.  Repeated flights count once; those that have not left do not count.
    """
    flown = flights.where(F.col("actual_departure").isNotNull()).dropDuplicates(["flight_id"])
    summaries = (flown.groupBy(F.col("origin").alias("airport_code"), utc_date("scheduled_departure").alias("day"))
                 .agg(F.count("*").alias("flights"),
                      F.kll_sketch_agg_bigint(minutes_late("actual_departure", "scheduled_departure"), SKETCH_SIZE).alias("delays")))
    version = versions.new_version(root)
    summaries.hint("rebalance", "day").write.partitionBy("day").parquet(version)
    versions.publish(flights.sparkSession, root, version)


def delay_percentiles(spark: SparkSession, root: str, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Departure delay percentiles per airport for each period (first and last day), from the stored summaries.

    Each percentile is a delay that occurred.  Only summaries of days in some period are read.
    """
    days = spark.createDataFrame(periods, "first_day date, last_day date").distinct().select(
        "*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    wanted = [folder for day, folder in versions.partitions(spark, root).items()
              if any(first <= dt.date.fromisoformat(day) <= last for first, last in periods)]
    stored = versions.read(spark, root, wanted, SUMMARY_SCHEMA) if wanted else spark.createDataFrame([], SUMMARY_SCHEMA)
    merged = stored.join(days, "day").groupBy("airport_code", "first_day", "last_day").agg(
        F.sum("flights").alias("flights"), F.kll_merge_agg_bigint("delays", SKETCH_SIZE).alias("delays"))
    return merged.select("airport_code", "first_day", "last_day", "flights",
                         *[F.kll_sketch_get_quantile_bigint("delays", F.lit(q)).alias(f"p{q * 100:.0f}") for q in (0.5, 0.9, 0.99)])


def snapshot_run_overlap(runs: DataFrame) -> DataFrame:
    """For each two runs, an estimate of the airport-hours that both have, or only one of them.

    Each run is read once into a sketch of bounded size; runs are compared by their sketches.
    """
    hour = F.when((F.col("airport_code") != UNMATCHED_AIRPORT) & F.col("obs_time_utc").isNotNull(),
                  F.xxhash64("airport_code", "obs_time_utc"))
    sketches = runs.groupBy("run_ts").agg(F.theta_sketch_agg(hour, SET_SKETCH_BITS).alias("hours"))
    other = sketches.select(F.col("run_ts").alias("other_run_ts"), F.col("hours").alias("other_hours"))
    pairs = sketches.join(other, F.col("run_ts") < F.col("other_run_ts"))

    def size(sketch):
        return F.theta_sketch_estimate(sketch).cast("bigint")
    return pairs.select("run_ts", "other_run_ts", size(F.theta_intersection("hours", "other_hours")).alias("shared_hours"),
                        size(F.theta_difference("hours", "other_hours")).alias("only_run"),
                        size(F.theta_difference("other_hours", "hours")).alias("only_other"))
