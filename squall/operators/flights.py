"""Measured flights beside the weather forecast known at their scheduled departure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.scoring import delay_bucket, is_delayed
from squall.operators.latest import with_fetch_stamp
from squall.rules import DEFAULT_RULES, UNMATCHED_AIRPORT, ScoringRules

FORECAST_COLUMNS = ["fetched_at", "temp_c", "wind_speed", "clouds", "weather_main", "severity_score", "simulated_delay"]
DEPARTURE_COLUMNS = ["flight_id", "airport_code", "scheduled_departure", "departure_delay"] + FORECAST_COLUMNS


def minutes_late(actual, scheduled) -> Column:
    """Whole minutes from the scheduled to the actual time, rounded down; negative when early."""
    return F.floor((F.unix_micros(actual) - F.unix_micros(scheduled)) / F.lit(60_000_000)).cast("bigint")


def hour_start(ts) -> Column:
    """The start of the UTC hour an instant falls into."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def with_departure_weather(flights: DataFrame, curated_with_lineage: DataFrame) -> DataFrame:
    """Each flight once, with ``departure_delay`` and the ``forecast`` for its departure hour (NULL if none).

    The forecast is the latest one fetched by the scheduled departure.  Flights and forecasts of an
    airport-hour are put in one timeline, where every flight takes the last forecast before it, so the
    work grows with their sum and no flight is paired with every fetch.
    """
    fetched = (with_fetch_stamp(curated_with_lineage)
               .where(F.col("fetched_at").isNotNull() & F.col("obs_time_utc").isNotNull()
                      & (F.col("airport_code") != UNMATCHED_AIRPORT))
               .withColumnRenamed("delay_minutes", "simulated_delay"))
    forecasts = (fetched.groupBy("airport_code", "obs_time_utc", F.col("fetched_at").alias("_at"))
                 .agg(F.max_by(F.struct(*FORECAST_COLUMNS), F.struct("last_modified", "object_path", "position"))
                      .alias("_fetched")))
    once = flights.dropDuplicates(["flight_id"])
    departures = once.select(
        F.col("origin").alias("airport_code"), hour_start("scheduled_departure").alias("obs_time_utc"),
        F.col("scheduled_departure").alias("_at"), F.struct(*once.columns).alias("_flight"))
    # A forecast fetched in the very second of departure sorts before the flight.
    timeline = (Window.partitionBy("airport_code", "obs_time_utc").orderBy("_at", F.col("_flight").isNotNull())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (forecasts.unionByName(departures, allowMissingColumns=True)
            .withColumn("forecast", F.last("_fetched", ignorenulls=True).over(timeline))
            .where(F.col("_flight").isNotNull())
            .select("_flight.*", "forecast")
            .withColumn("departure_delay", minutes_late("actual_departure", "scheduled_departure")))


def flight_departure_weather(flights: DataFrame, curated_with_lineage: DataFrame) -> DataFrame:
    """One row per flight: its measured delay and the forecast known at scheduled departure."""
    return (with_departure_weather(flights, curated_with_lineage)
            .select("flight_id", F.col("origin").alias("airport_code"), "scheduled_departure", "departure_delay",
                    *[F.col(f"forecast.{c}").alias(c) for c in FORECAST_COLUMNS]))


def measured_vs_simulated_delay(departures: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Measured beside simulated departure delays, per airport and weather condition."""
    both = departures.where(F.col("departure_delay").isNotNull() & F.col("fetched_at").isNotNull())
    return both.groupBy("airport_code", "weather_main").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("departure_delay").alias("avg_measured"),
        F.avg("simulated_delay").alias("avg_simulated"),
        F.count_if(is_delayed("departure_delay", rules)).alias("measured_delayed"),
        F.count_if(is_delayed("simulated_delay", rules)).alias("simulated_delayed"),
        F.count_if(delay_bucket("departure_delay", rules) == delay_bucket("simulated_delay", rules)).alias("same_bucket"))


def knock_on_delays(flights_with_weather: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Each late flight with the flight where its delay began, and the weather there.

    A delay is handed on only between flights that follow each other in an aircraft's schedule, so a
    chain is an unbroken run of late flights.  Its root is the last flight so far that was late by itself.
    """
    schedule = Window.partitionBy("aircraft_id").orderBy("scheduled_departure", "flight_id")
    so_far = schedule.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flown = (flights_with_weather.where(F.col("actual_departure").isNotNull())
             .withColumn("_late", is_delayed("departure_delay", rules))
             .withColumn("_inbound", F.lag(F.struct("_late", "destination", "actual_arrival")).over(schedule))
             .withColumn("_place", F.row_number().over(schedule)))
    handed_on = F.coalesce(F.col("_inbound._late") & (F.col("_inbound.destination") == F.col("origin"))
                           & (F.col("_inbound.actual_arrival") > F.col("scheduled_departure")), F.lit(False))
    start = F.struct("flight_id", "origin", "_place", F.col("forecast.weather_main").alias("weather_main"))
    return (flown.withColumn("_root", F.last(F.when(F.col("_late") & ~handed_on, start), ignorenulls=True).over(so_far))
            .where("_late")
            .select("flight_id", "departure_delay", F.col("_root.flight_id").alias("root_flight_id"),
                    (F.col("_place") - F.col("_root._place")).alias("links"),
                    F.col("_root.origin").alias("root_airport"), F.col("_root.weather_main").alias("root_condition")))
