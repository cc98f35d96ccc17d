import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from squall.sources import tables
from squall.streaming.sources import flight_stream
from squall.streaming.watch import read_alarms, read_running_delays, start_departure_watch
from tests.conftest import data_dir

DAY = dt.timedelta(days=1)


def by_looking_back(flights):
    """Alarms and running delays, from all flights at once."""
    flown = sorted({(r.actual_departure, r.flight_id, r.origin, max(0, (r.actual_departure - r.scheduled_departure) // dt.timedelta(minutes=1)))
                    for r in flights if r.actual_departure})
    airports, alarms = defaultdict(list), set()
    for at, _, origin, late in flown:
        airports[origin].append((at, late))
    for origin, own in airports.items():
        for i, (at, _) in enumerate(own):
            following = own[i + 1][0] if i + 1 < len(own) else None
            if flown[-1][0] - at > DAY and (following is None or following - at > DAY):
                alarms.add((origin, at, i + 1, sum(late for _, late in own[:i + 1])))
    return alarms, {(origin, own[-1][0], len(own), sum(late for _, late in own)) for origin, own in airports.items()}


@pytest.mark.parametrize("name, cuts", [("sf0.001", [0.2, 0.5, 0.51]), ("odd", [])])
def test_any_arrival_and_restart_gives_the_same_alarms(spark, tmp_path, name, cuts):
    flights = tables.flight_movements(spark, data_dir(name)).where("actual_departure is not null").orderBy("actual_departure")
    rows = flights.collect()
    expected, totals = by_looking_back(rows)
    edges = [0, *(int(cut * len(rows)) for cut in cuts), len(rows)]
    for number, (begin, end) in enumerate(zip(edges, edges[1:])):
        part = spark.createDataFrame(rows[begin:end], flights.schema).coalesce(1)
        part.write.mode("append").parquet(f"{tmp_path}/in")
        if number != 1:  # two parts wait for one start
            start_departure_watch(flight_stream(spark, f"{tmp_path}/in", 1), f"{tmp_path}/out", f"{tmp_path}/cp").awaitTermination()
    found = read_alarms(spark, f"{tmp_path}/out").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 10
    assert {tuple(r) for r in read_running_delays(spark, f"{tmp_path}/out").collect()} == totals


def test_exactly_a_day_is_no_silence(spark, tmp_path):
    at = lambda hours: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)
    rows = [(1, "A", at(0)), (2, "B", at(0)), (2, "B", at(0)), (3, "A", at(24)), (4, "C", at(24) + dt.timedelta(minutes=1))]
    frame = spark.createDataFrame(rows, "flight_id long, origin string, actual_departure timestamp").withColumn("scheduled_departure", F.col("actual_departure"))
    for number, until in enumerate((4, 5)):
        folder = os.path.join(tmp_path, "in")
        part = spark.createDataFrame(frame.collect()[4 if number else 0:until], frame.schema)
        part.coalesce(1).write.mode("append").parquet(folder)
        start_departure_watch(flight_stream(spark, folder, 1), f"{tmp_path}/out", f"{tmp_path}/cp").awaitTermination()
        assert [tuple(r) for r in read_alarms(spark, f"{tmp_path}/out").collect()] == ([("B", at(0), 1, 0)] if number else [])
