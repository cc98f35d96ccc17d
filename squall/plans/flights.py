"""Jobs over measured flights: the weather they left in, delays handed on, and a delay model."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import circumstances, ground, summaries
from squall.operators import flights as ops
from squall.operators.curate import curate_landed
from squall.operators.delay_model import fit_delay_model, predict_delays, root_mean_squared_errors
from squall.operators.latest import latest_reading_per_station_hour
from squall.plans.workspace import Staged, job_folder
from squall.sources import tables

LOG = logging.getLogger("squall.flights")


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return curate_landed(tables.landed_objects(spark, root), tables.stations(spark, root), lineage=True)


def flight_departure_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each flight's measured delay beside the forecast known at its scheduled departure."""
    return ops.flight_departure_weather(tables.flight_movements(spark, root), _readings(spark, root))


def measured_vs_simulated_delay(spark: SparkSession, root: str) -> DataFrame:
    """How far simulated delays are from measured ones, per airport and weather condition."""
    return ops.measured_vs_simulated_delay(flight_departure_weather(spark, root))


def knock_on_delays(spark: SparkSession, root: str) -> DataFrame:
    """Each late departure traced back to the airport and weather where the delay began."""
    return ops.knock_on_delays(ops.with_departure_weather(tables.flight_movements(spark, root), _readings(spark, root)))


def departure_delay_model(spark: SparkSession, root: str, first_scored: str = "2024-10-01T00:00:00Z",
                          model_path: str | None = None) -> DataFrame:
    """Learn how weather delays departures before ``first_scored``, and predict the delays from then on.

    The model is saved to ``model_path`` (default: a fresh folder in the shared work folder), where
    ``PipelineModel.load`` finds it.  Its error is logged beside that of predicting the mean.
    """
    scored = F.col("scheduled_departure") >= F.lit(first_scored).cast("timestamp")
    departures = Staged(flight_departure_weather(spark, root).where("fetched_at is not null"), "departures").rows
    known = departures.where(~scored & F.col("departure_delay").isNotNull())
    mean = known.agg(F.avg("departure_delay")).first()[0]
    columns = ["flight_id", "airport_code", "scheduled_departure", "departure_delay"]
    if mean is None:
        return departures.limit(0).select(*columns, F.lit(0.0).alias("predicted_delay"))
    model = fit_delay_model(known)
    model.save(model_path or job_folder(spark, "delay_model"))
    predicted = predict_delays(model, departures.where(scored)).select(*columns, "predicted_delay")
    LOG.info("departure delays, root mean squared errors: %s", root_mean_squared_errors(predicted, mean).first())
    return predicted


def late_departure_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Which circumstances together go with late departures."""
    return circumstances.late_departure_patterns(flight_departure_weather(spark, root))


def weather_delay_effect(spark: SparkSession, root: str) -> DataFrame:
    """How many minutes each kind of bad weather adds to departures."""
    return circumstances.weather_delay_effect(flight_departure_weather(spark, root))


def measured_wind_curve(spark: SparkSession, root: str) -> DataFrame:
    """Departure delay against wind, as measured and as a curve that never falls."""
    return circumstances.measured_wind_curve(Staged(flight_departure_weather(spark, root), "departures").rows)


def aircraft_on_ground_peaks(spark: SparkSession, root: str) -> DataFrame:
    """The most aircraft on the ground at once, per airport and day, with the weather then."""
    return ground.aircraft_on_ground_peaks(tables.flight_movements(spark, root), latest_reading_per_station_hour(_readings(spark, root)))


def year_and_months(year: int) -> list[tuple[dt.date, dt.date]]:
    """First and last day of a year and of each of its months."""
    months = [dt.date(year, month, 1) for month in range(1, 13)] + [dt.date(year + 1, 1, 1)]
    one = dt.timedelta(days=1)
    return [(months[0], months[-1] - one)] + [(first, after - one) for first, after in zip(months, months[1:])]


def delay_percentiles_by_period(spark: SparkSession, root: str, periods: list[tuple[dt.date, dt.date]] | None = None,
                                summary_root: str | None = None) -> DataFrame:
    """Departure delay percentiles per airport for the given periods (default: 2024 and its months)."""
    summary_root = summary_root or job_folder(spark, "delay_summaries")
    summaries.store_delay_summaries(tables.flight_movements(spark, root), summary_root)
    return summaries.delay_percentiles(spark, summary_root, periods or year_and_months(2024))
