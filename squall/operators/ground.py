"""How many aircraft are on the ground at once, by a sweep over arrivals and departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.utc import utc_date
from squall.operators.flights import hour_start


def ground_stays(flights: DataFrame) -> DataFrame:
    """``airport_code``, ``arrived`` and ``left`` of each time between two flights of an aircraft.

    Its next flight has to start where it has landed, and later.  Repeated flights count once.
    """
    flown = flights.where(F.col("actual_departure").isNotNull()).dropDuplicates(["flight_id"])
    following = F.lead(F.struct("origin", "actual_departure")).over(
        Window.partitionBy("aircraft_id").orderBy("actual_departure", "flight_id"))
    return (flown.withColumn("_next", following)
            .where((F.col("_next.origin") == F.col("destination")) & (F.col("actual_arrival") < F.col("_next.actual_departure")))
            .select(F.col("destination").alias("airport_code"), F.col("actual_arrival").alias("arrived"),
                    F.col("_next.actual_departure").alias("left")))


def aircraft_on_ground_peaks(flights: DataFrame, readings: DataFrame) -> DataFrame:
    """Per airport and UTC day: the most stays at once, when that was first reached, and the weather in that hour.

    A stay counts +1 when it begins and on each midnight it lasts over, and -1 when it ends, so each day is swept
    by itself.  What happens at one airport in one moment is summed first, which bounds a day's sweep by the
    number of its moments.  ``readings`` have one row per airport and hour.
    """
    stays = ground_stays(flights).withColumn("last_day", utc_date(F.col("left") - F.expr("INTERVAL 0.000001 SECOND")))
    days = stays.select("*", F.explode(F.sequence(utc_date("arrived"), F.col("last_day"))).alias("day"))
    midnight = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86_400)
    begins = F.struct(F.greatest("arrived", midnight).alias("at"), F.lit(1).alias("change"))
    ends = F.when(F.col("day") == utc_date("left"), F.struct(F.col("left").alias("at"), F.lit(-1).alias("change")))
    moments = (days.select("airport_code", "day", F.explode(F.array_compact(F.array(begins, ends))).alias("event"))
               .groupBy("airport_code", "day", F.col("event.at").alias("at")).agg(F.sum("event.change").alias("change")))
    sweep = Window.partitionBy("airport_code", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peaks = (moments.withColumn("there", F.sum("change").over(sweep)).groupBy("airport_code", "day")
             .agg(F.max("there").alias("peak"), F.min_by("at", F.struct(-F.col("there"), "at")).alias("peak_at")))
    weather = readings.select("airport_code", F.col("obs_time_utc").alias("_hour"), "weather_main", "wind_speed")
    return (peaks.withColumn("_hour", hour_start("peak_at")).join(weather, ["airport_code", "_hour"], "left")
            .select("airport_code", "day", "peak", "peak_at", "weather_main", "wind_speed"))
