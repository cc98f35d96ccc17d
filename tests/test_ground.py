import datetime as dt
from collections import defaultdict

import pytest

from squall import schemas
from squall.operators.ground import aircraft_on_ground_peaks
from squall.plans import flights, landing
from squall.sources import tables
from tests.conftest import data_dir

DAY = dt.timedelta(days=1)


def by_counting(rows):
    """Count the stays under way at each arrival and each midnight."""
    aircraft, stays = defaultdict(list), defaultdict(list)
    for r in {r.flight_id: r for r in rows if r.actual_departure}.values():
        aircraft[r.aircraft_id].append(r)
    for own in aircraft.values():
        own.sort(key=lambda r: (r.actual_departure, r.flight_id))
        for one, after in zip(own, own[1:]):
            if one.actual_arrival and one.actual_arrival < after.actual_departure and after.origin == one.destination:
                stays[one.destination].append((one.actual_arrival, after.actual_departure))
    found = {}
    for airport, spans in stays.items():
        moments = {start for start, _ in spans}
        for start, end in spans:
            midnight = start.replace(hour=0, minute=0, second=0, microsecond=0) + DAY
            while midnight < end:
                moments.add(midnight)
                midnight += DAY
        for at in sorted(moments):
            there = sum(start <= at < end for start, end in spans)
            if there > found.get((airport, at.date()), (0,))[0]:
                found[airport, at.date()] = (there, at)
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_peaks_equal_a_plain_count(spark, name):
    root = data_dir(name)
    found = flights.aircraft_on_ground_peaks(spark, root).collect()
    expected = by_counting(tables.flight_movements(spark, root).collect())
    assert {(r.airport_code, r.day): (r.peak, r.peak_at) for r in found} == expected and len(found) == len(expected) > 50
    weather = {(r.airport_code, r.obs_time_utc): (r.weather_main, r.wind_speed)
               for r in landing.latest_reading_per_station_hour(spark, root).collect()}
    for r in found:
        hour = r.peak_at.replace(minute=0, second=0, microsecond=0)
        assert (r.weather_main, r.wind_speed) == weather.get((r.airport_code, hour), (None, None))


def test_long_stays_and_moments_that_meet(spark):
    at = lambda day, hour: dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)

    def flight(number, aircraft, origin, destination, left, landed):
        return number, aircraft, origin, destination, left, left, left, landed, "operated"
    rows = [flight(1, 1, "X", "A", at(1, 8), at(1, 10)), flight(2, 1, "A", "X", at(4, 0), at(4, 2)),  # leaves at midnight
            flight(3, 2, "X", "A", at(2, 8), at(2, 10)), flight(4, 2, "A", "X", at(2, 12), at(2, 13)),
            flight(5, 3, "X", "A", at(2, 11), at(2, 12)), flight(6, 3, "A", "X", at(2, 15), None),  # lands as one leaves
            flight(7, 4, "X", "A", at(1, 1), at(1, 2)), flight(8, 4, "B", "X", at(1, 5), at(1, 6))]  # starts elsewhere
    frame = spark.createDataFrame(rows + rows[:3], schemas.FLIGHT_MOVEMENT)
    readings = spark.createDataFrame([("A", at(2, 10), "Fog", 3.0)], "airport_code string, obs_time_utc timestamp, weather_main string, wind_speed double")
    found = sorted(tuple(r) for r in aircraft_on_ground_peaks(frame, readings).collect())
    local = lambda t: t.astimezone().replace(tzinfo=None)
    assert found == [("A", dt.date(2024, 5, 1), 1, local(at(1, 10)), None, None), ("A", dt.date(2024, 5, 2), 2, local(at(2, 10)), "Fog", 3.0),
                     ("A", dt.date(2024, 5, 3), 1, local(at(3, 0)), None, None)]
