import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from squall import schemas
from squall.operators.curate import curate_landed
from squall.sources import incremental
from tests.conftest import assert_same_rows, rows_of_spark

AT = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def payload(hours, lat=53.4213, wind=14.0):
    return json.dumps({"lat": lat, "lon": -6.2701, "hourly": [
        {"dt": 1709294400 + 3600 * h, "wind_speed": wind, "weather": [{"main": "Rain"}]} for h in hours]})


def landing(spark, objects):
    rows = [(path, len(body.encode()), AT + dt.timedelta(minutes=minute), "application/json", body) for path, body, minute in objects]
    return spark.createDataFrame(rows, schemas.LANDED_OBJECT)


@pytest.fixture(scope="module")
def stations(spark):
    return spark.createDataFrame([("DUB", "Dublin", 53.4213, -6.2701, "UTC")], schemas.STATIONS)


def check(spark, root, landed, stations):
    rebuilt = curate_landed(landed, stations, lineage=True)
    expected = rebuilt.select(*incremental.ROW_COLUMNS)
    assert_same_rows(rows_of_spark(incremental.read_rows(spark, root)), rows_of_spark(expected), expected.columns)
    totals = rebuilt.groupBy("airport_code").agg(F.count("*"), F.sum("delay_minutes"))
    assert_same_rows(rows_of_spark(incremental.read_totals(spark, root)), rows_of_spark(totals), totals.columns)


NAME = "raw/{}_202403{:02d}_120000.json".format
STATES = [
    [(NAME("DUB", 1), payload([0, 1]), 0), (NAME("DUB", 2), payload([2]), 0), (NAME("DUB", 3), payload([3, 4], lat=1.0), 0), ("x.json", "{", 0)],
    # One rewritten at the same size, one that gives nothing any more, one gone with its day, one new, one readable at last.
    [(NAME("DUB", 1), payload([5, 6]), 7), (NAME("DUB", 2), "{}", 0), (NAME("ORK", 1), payload([0], wind=0.0), 0), ("x.json", payload([1]), 0)],
    [],
    [(NAME("DUB", 2), payload([2]), 0)],
]


def test_parses_only_changed_objects(spark, tmp_path):
    seen = []

    def curate(landed):
        seen.append(sorted(r.object_path for r in landed.select("object_path").collect()))
        return spark.createDataFrame([], incremental.STORED)
    for state in STATES[:2]:
        incremental.refresh(landing(spark, state), str(tmp_path), curate)
    assert seen[1] == sorted(path for path, *_ in STATES[1])  # all four differ from before
    more = [*STATES[1], (NAME("SNN", 9), payload([1]), 0)]
    incremental.refresh(landing(spark, more), str(tmp_path), curate)
    assert seen[2] == [NAME("SNN", 9)]
