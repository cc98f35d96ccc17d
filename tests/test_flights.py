"""Flights beside forecasts, delays handed on, and the delay model, against plain Python and worked values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from squall import schemas
from squall.operators import flights as ops
from squall.operators.curate import curate_landed
from squall.operators.delay_model import fit_delay_model, predict_delays
from squall.operators.latest import with_fetch_stamp
from squall.plans import flights
from squall.sources import tables
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_forecasts_match_a_plain_search(spark, name):
    root = data_dir(name)
    readings = with_fetch_stamp(curate_landed(tables.landed_objects(spark, root), tables.stations(spark, root), lineage=True))
    by_hour = {}
    for r in readings.where("fetched_at is not null and obs_time_utc is not null and airport_code <> 'UNK'").collect():
        by_hour.setdefault((r.airport_code, r.obs_time_utc), []).append(r)
    found = {r.flight_id: r for r in flights.flight_departure_weather(spark, root).collect()}
    movements = {r.flight_id: r for r in tables.flight_movements(spark, root).collect()}
    assert found.keys() == movements.keys()
    for flight, r in movements.items():
        hour = r.scheduled_departure.replace(minute=0, second=0, microsecond=0)
        known = [x for x in by_hour.get((r.origin, hour), []) if x.fetched_at <= r.scheduled_departure]
        best = max(known, key=lambda x: (x.fetched_at, x.last_modified, x.object_path, x.position), default=None)
        late = r.actual_departure and (r.actual_departure - r.scheduled_departure) // dt.timedelta(minutes=1)
        expected = (late, *((best.fetched_at, best.temp_c, best.weather_main, best.delay_minutes) if best else (None,) * 4))
        got = found[flight]
        assert (got.departure_delay, got.fetched_at, got.temp_c, got.weather_main, got.simulated_delay) == expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_delays_are_traced_link_by_link(spark, name):
    root = data_dir(name)
    aircraft = {}
    for r in {r.flight_id: r for r in tables.flight_movements(spark, root).collect()}.values():
        if r.actual_departure:
            aircraft.setdefault(r.aircraft_id, []).append(r)
    limit, expected = dt.timedelta(minutes=15), {}
    for flown in aircraft.values():
        before = None
        for r in sorted(flown, key=lambda r: (r.scheduled_departure, r.flight_id)):
            if r.actual_departure - r.scheduled_departure >= limit:
                linked = (before and before.flight_id in expected and before.destination == r.origin
                          and before.actual_arrival and before.actual_arrival > r.scheduled_departure)
                root_id, links = expected[before.flight_id] if linked else (r.flight_id, -1)
                expected[r.flight_id] = (root_id, links + 1)
            before = r
    found = flights.knock_on_delays(spark, root).collect()
    assert {r.flight_id: (r.root_flight_id, r.links) for r in found} == expected and len(found) == len(expected)
    assert max(r.links for r in found) > 0


def test_measured_and_simulated_delays_are_counted_per_condition(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("AAA", 14, at, "Rain", 15), ("AAA", -4, at, "Rain", 3), ("AAA", 90, at, None, 61),
            ("AAA", None, at, "Rain", 50), ("AAA", 50, None, None, None)]
    frame = spark.createDataFrame(rows, "airport_code string, departure_delay long, fetched_at timestamp, "
                                        "weather_main string, simulated_delay int")
    assert {tuple(r) for r in ops.measured_vs_simulated_delay(frame).collect()} == {
        ("AAA", "Rain", 2, 5.0, 9.0, 0, 1, 1), ("AAA", None, 1, 90.0, 61.0, 1, 1, 1)}


def test_model_beats_the_mean_and_ignores_what_came_later(spark):
    departures = flights.flight_departure_weather(spark, data_dir("sf0.01")).where("fetched_at is not null").cache()
    known = departures.where("departure_delay is not null and scheduled_departure < '2024-10-01'")
    later = departures.where("scheduled_departure >= '2024-10-01'")
    model = fit_delay_model(known)
    predicted = {r.flight_id: r for r in predict_delays(model, later).collect()}
    mean = known.agg(F.avg("departure_delay")).first()[0]
    measured = [r for r in predicted.values() if r.departure_delay is not None]
    errors = [sum((r.departure_delay - guess(r)) ** 2 for r in measured) for guess in (lambda r: r.predicted_delay, lambda r: mean)]
    assert len(measured) >= 200 and errors[0] <= 0.81 * errors[1]
    changed = predict_delays(model, later.withColumn("departure_delay", F.lit(None).cast("long"))).collect()
    assert {r.flight_id: r.predicted_delay for r in changed} == {f: r.predicted_delay for f, r in predicted.items()}
    odd = later.limit(1).withColumns({"temp_c": F.lit(float("nan")), "wind_speed": F.lit(float("inf")),
                                      "clouds": F.lit(None).cast("int"), "weather_main": F.lit("Sandstorm")})
    assert abs(predict_delays(model, odd).first().predicted_delay) < 1000


def test_no_measured_flight_gives_no_prediction(spark, tmp_path):
    root = data_dir("sf0.001")
    for name in ("stations", "landed_objects"):
        tables.read_table(spark, root, name).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], schemas.FLIGHT_MOVEMENT).write.parquet(f"{tmp_path}/flight_movements.parquet")
    assert flights.departure_delay_model(spark, str(tmp_path)).count() == 0
