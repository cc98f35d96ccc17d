"""Streaming jobs on small made-up arrivals, with a stop, a restart and a late object.

All payload bodies here are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from squall import schemas
from squall.operators.curate import curate_landed
from squall.streaming import curate as stream_curate
from squall.streaming import hourly
from squall.streaming.sources import landing_stream
from tests.conftest import assert_same_rows, rows_of_spark


def payload(lat, lon, hours, main="Rain"):
    elems = ",".join(
        f'{{"dt":{h},"temp":5,"humidity":80,"clouds":75,"wind_speed":11,"weather":[{{"main":"{main}"}}]}}'
        for h in hours)
    return f'{{"lat":{lat},"lon":{lon},"timezone":"UTC","hourly":[{elems}]}}'


H0 = 1704067200


def arrivals():
    t = dt.datetime(2024, 1, 1, 1, 0, 0)
    first = [("raw/onecall/DUB_20240101_010000.json", payload(53.4213, -6.2701, [H0, H0 + 3600])),
             ("raw/onecall/DUB_20240101_020000.json", "{truncated")]
    second = [("raw/onecall/DUB_20240101_030000.json", payload(53.4213, -6.2701, [H0 + 3600, H0 + 7200], "Snow")),
              ("raw/onecall/XXX_20240101_040000.json", payload(1.0, 2.0, [H0]))]
    # Arrives last but is about the oldest hour.
    late = [("raw/onecall/DUB_20231231_230000.json", payload(53.4213, -6.2701, [H0 - 3600, H0]))]
    out = []
    for i, batch in enumerate((first, second, late)):
        out.append([(p, len(b.encode()), t + dt.timedelta(days=i), "application/json", b) for p, b in batch])
    return out


def stations(spark):
    return spark.createDataFrame([("DUB", "Dublin", 53.4213, -6.2701, "Europe/Dublin")], schemas.STATIONS)


def all_objects(spark):
    return spark.createDataFrame([r for batch in arrivals() for r in batch], schemas.LANDED_OBJECT)


def test_stream_curation_resumes_and_matches_batch(spark, tmp_path):
    incoming, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    st = stations(spark)
    for i, batch in enumerate(arrivals()):
        spark.createDataFrame(batch, schemas.LANDED_OBJECT).write.mode("append").parquet(incoming)
        if i in (0, 2):
            q = stream_curate.start_curation(landing_stream(spark, incoming, 1), st, out, cp)
            q.awaitTermination()
            if i == 0:
                assert sum(m["unreadable_objects"] for m in stream_curate.unreadable_counts(q)) == 1
    got = spark.read.schema(schemas.CURATED).parquet(out)
    expected = curate_landed(all_objects(spark), st)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected), got.columns)


def test_stream_hourly_counts_include_late_objects(spark, tmp_path):
    incoming, table, cp = str(tmp_path / "in"), str(tmp_path / "hours"), str(tmp_path / "cp")
    st = stations(spark)
    for i, batch in enumerate(arrivals()):
        spark.createDataFrame(batch, schemas.LANDED_OBJECT).write.mode("append").parquet(incoming)
        q = hourly.start_hourly_delays(stream_curate.curate_stream(landing_stream(spark, incoming, 1), st), table, cp)
        q.awaitTermination()
    got = hourly.read_hourly_delays(spark, table)
    expected = hourly.hourly_delay_counts(curate_landed(all_objects(spark), st))
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected), got.columns)
    dub_h0 = got.where((F.col("airport_code") == "DUB") & (F.col("obs_time_utc") == F.timestamp_seconds(F.lit(H0))))
    assert dub_h0.first().rows == 2
