"""Reports on API responses and late objects against values worked out by hand; all rows are made up for the test."""

import datetime as dt

from squall import schemas
from squall.plans import landing
from tests.conftest import assert_same_rows, rows_of_spark


def at(*time):
    return dt.datetime(2024, 1, 1, *time, tzinfo=dt.timezone.utc)


RESPONSES = [
    (1, "AAA", at(0), at(0, 0, 1, 100_000), 200, 100, "{}"),
    (2, "AAA", at(0), at(0, 0, 1, 900_000), 200, 200, "{}"),
    (2, "AAA", at(0), at(0, 0, 1, 900_000), 200, 200, "{}"),  # shipped twice
    (3, "AAA", at(0), at(0, 0, 1, 900_000), 200, 600, "{}"),  # a tie: the larger id stays
    (4, "AAA", at(0), at(0, 0, 1, 950_000), 200, 300, None),  # nothing to land
    (5, "AAA", at(0), at(0, 0, 1), 502, 50, None),
    (6, "aaa", at(0), at(0, 0, 1), 200, 70, "{}"),
    (7, "BBB", at(0), at(0, 0, 1), 200, 80, "{}"),
    (8, "BBB", at(0), at(0, 0, 2), 200, 90, "{}"),
]


def test_late_objects(spark, tmp_path):
    objects = [("raw/AAA_20240101_000000.json", 1, at(1)),  # an hour to the second is not late
               ("raw/AAA_20240101_000001.json", 1, at(1, 0, 2, 999_999)),
               ("raw/x/bbb_20240101_000000.JSON", 2, at(3)),
               ("raw/AAA_20240101_000002.json", 0, at(5)),
               ("raw/AAA_20240101_000003.txt", 5, at(5)),
               ("raw/A1_20240101_000000.json", 5, at(5)),
               ("raw/AAA_20240230_000000.json", 5, at(5)),
               ("raw/notes.json", 5, at(5))]
    rows = [(path, size, time, "application/json", "{}"[:size]) for path, size, time in objects]
    spark.createDataFrame(rows, schemas.LANDED_OBJECT).write.parquet(f"{tmp_path}/landed_objects.parquet")
    found = landing.late_landed_objects(spark, str(tmp_path)).select("object_path", "airport_code", "lateness_seconds")
    assert_same_rows(rows_of_spark(found), [("raw/AAA_20240101_000001.json", "AAA", 3601), ("raw/x/bbb_20240101_000000.JSON", "bbb", 10_800)],
                     found.columns)
