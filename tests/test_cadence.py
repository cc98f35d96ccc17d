import datetime as dt

from squall import schemas
from squall.operators.coverage import fetch_cadence_gaps


def test_gaps_from_object_names(spark):
    names = ["a/AAA_20240101_000000.json", "b/AAA_20240101_000000.JSON", "AAA_20240101_020000.json", "AAA_20240101_040000.json",
             "BBB_20240101_050000.json", "AAA_20240199_000000.json", "aaa_20240102_000000.json", "XXX_20240103_000000.json", "AAA.json"]
    then = dt.datetime(2024, 1, 1)
    landed = spark.createDataFrame([(n, 1, then, "", "x") for n in names] + [("AAA_20240105_000000.json", 0, then, "", "")], schemas.LANDED_OBJECT)
    stations = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "airport_code string")
    hour = lambda h: dt.datetime(2024, 1, 1, h)
    assert sorted(tuple(r) for r in fetch_cadence_gaps(landed, stations).collect()) == [
        ("AAA", 3, hour(4), 7200, hour(0), 3600), ("BBB", 1, hour(5), None, None, 0), ("CCC", 0, None, None, None, None)]
