"""Landing-area edge cases on small hand-built objects.

Every body below is made up for the test: clean, truncated, doubled,
mistyped or empty payloads.
"""

import datetime as dt

from pyspark.sql import functions as F

from squall import schemas
from squall.operators.curate import curate_landed
from squall.sources import landing

T0 = dt.datetime(2024, 1, 1, 0, 0, 5)


def doc(lat=53.4213, lon=-6.2701, hourly='[{"dt":1704067200,"temp":7,"humidity":88,"clouds":69,"wind_speed":6.99,'
        '"weather":[{"main":"Rain","description":"light rain"},{"main":"Fog","description":"fog"}]}]'):
    parts = []
    if lat is not None:
        parts.append(f'"lat":{lat}')
    if lon is not None:
        parts.append(f'"lon":{lon}')
    parts.append('"timezone":"Europe/Dublin"')
    if hourly is not None:
        parts.append(f'"hourly":{hourly}')
    return "{" + ",".join(parts) + "}"


OBJECTS = [
    ("raw/onecall/DUB_20240101_000000.json", doc()),
    ("raw/onecall/DUB_20240101_010000.JSON", doc()),
    ("raw/onecall/sub/DUB_20240101_020000.json", doc()),
    ("raw/onecall/_DUB_20240101_030000.json", '{"cod":429,"message":"rate limit exceeded"}'),
    ("raw/onecall/DUB_20240101_040000.txt", "fetch ok DUB\n"),
    ("raw/onecall/DUB_20240101_050000.json.tmp", '{"lat":'),
    ("raw/onecall/DUB_20240101_060000.json", ""),
    ("raw/onecall/DUB_20240101_070000.json", doc()[:40]),
    ("raw/onecall/DUB_20240101_080000.json", doc() + "\n" + doc(lat=1.0)),
    ("raw/onecall/DUB_20240101_090000.json", doc(hourly="null")),
    ("raw/onecall/DUB_20240101_100000.json", doc(hourly="[]")),
    ("raw/onecall/DUB_20240101_110000.json", doc(lat=53.4214)),
    ("raw/onecall/DUB_20240101_120000.json", doc(lat=None)),
    ("raw/onecall/DUB_20240101_130000.json",
     doc(hourly='[{"dt":1704067200,"humidity":87.5,"clouds":88.0,"wind_speed":3,"weather":[]},'
                '{"dt":1704070800,"humidity":50,"clouds":20,"weather":[{"main":"Snow"}]}]')),
]


def landed(spark):
    rows = [(p, len(b.encode("utf-8")), T0, "application/json", b) for p, b in OBJECTS]
    return spark.createDataFrame(rows, schemas.LANDED_OBJECT)


def stations(spark):
    return spark.createDataFrame([("DUB", "Dublin", 53.4213, -6.2701, "Europe/Dublin")], schemas.STATIONS)


def test_acceptance_rule(spark):
    got = {r.object_path for r in landing.list_raw_files(landed(spark)).collect()}
    assert "raw/onecall/DUB_20240101_010000.JSON" in got
    assert "raw/onecall/sub/DUB_20240101_020000.json" in got
    assert "raw/onecall/_DUB_20240101_030000.json" in got
    assert not any(p.endswith((".txt", ".tmp")) for p in got)
    assert "raw/onecall/DUB_20240101_060000.json" not in got
    counts = landing.count_raw_files(landed(spark)).first()
    assert (counts.total_objects, counts.accepted_files, counts.wrong_name, counts.empty_files) == (14, 11, 2, 1)
    assert counts.has_input


def test_readability(spark):
    got = {r.object_path: r for r in landing.read_payloads(landed(spark)).collect()}
    assert got["raw/onecall/DUB_20240101_070000.json"].readable is False
    assert got["raw/onecall/DUB_20240101_070000.json"].lat is None
    doubled = got["raw/onecall/DUB_20240101_080000.json"]
    assert doubled.readable and doubled.lat == 53.4213
    assert got["raw/onecall/DUB_20240101_090000.json"].hourly_count is None
    assert got["raw/onecall/DUB_20240101_100000.json"].hourly_count == 0
    assert got["raw/onecall/_DUB_20240101_030000.json"].readable
    assert got["raw/onecall/DUB_20240101_130000.json"].readable
    q = [r.object_path for r in landing.quarantine_unparseable(landed(spark)).collect()]
    assert q == ["raw/onecall/DUB_20240101_070000.json"]


def test_curated_rows(spark):
    cur = curate_landed(landed(spark), stations(spark), lineage=True)
    rows = {(r.object_path, r.position): r for r in cur.collect()}
    # Five readable objects with one element each, one with two; null/empty hourly give none.
    assert len(rows) == 1 + 1 + 1 + 1 + 1 + 1 + 2
    first = rows[("raw/onecall/DUB_20240101_000000.json", 0)]
    assert (first.airport_code, first.weather_main, first.temp_c, first.humidity) == ("DUB", "Rain", 7.0, 88)
    assert (first.severity_score, first.delay_minutes, first.delay_bucket) == (30, 15, "15–29")
    assert first.obs_time_utc == dt.datetime(2024, 1, 1, 0, 0)
    assert rows[("raw/onecall/DUB_20240101_110000.json", 0)].airport_code == "UNK"
    assert rows[("raw/onecall/DUB_20240101_120000.json", 0)].airport_code == "UNK"
    odd = rows[("raw/onecall/DUB_20240101_130000.json", 0)]
    assert odd.humidity is None and odd.clouds is None and odd.wind_speed == 3.0 and odd.weather_main is None
    second = rows[("raw/onecall/DUB_20240101_130000.json", 1)]
    assert (second.humidity, second.clouds, second.weather_main) == (50, 20, "Snow")
    assert {r.data_source for r in rows.values()} == {"real_api"}
    assert {r.delay_source for r in rows.values()} == {"simulated"}


def test_curation_plan_has_no_shuffle_and_no_python(spark):
    cur = curate_landed(landed(spark), stations(spark))
    plan = cur._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("from_json") == 1
    assert cur.where(F.col("airport_code") == "DUB").count() == 6


def test_quarantine_and_curate_writes_both_tables(spark, tmp_path):
    from squall.plans.landing import quarantine_and_curate
    q, cur = quarantine_and_curate(spark, landed(spark), stations(spark), str(tmp_path / "q"), str(tmp_path / "c"))
    assert [r.object_path for r in q.collect()] == ["raw/onecall/DUB_20240101_070000.json"]
    assert cur.count() == curate_landed(landed(spark), stations(spark)).count()


def test_curation_reports_unreadable_objects(spark):
    from squall.operators.curate import curate_landed_with_health
    rows, health = curate_landed_with_health(landed(spark), stations(spark))
    rows.write.format("noop").mode("overwrite").save()
    assert health.get == {"accepted_objects": 11, "unreadable_objects": 1}
