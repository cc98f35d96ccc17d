"""Scoring expressions on small hand-built rows, thresholds and NULLs included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from squall.functions.scoring import delay_bucket, stable_noise
from squall.operators.score import score_delays

UTC = dt.timezone.utc

# (airport, epoch seconds, condition, wind, clouds) -> noise, severity, delay, flag, bucket
GOLDEN = [
    ("DUB", 1704067200, "Rain", 6.99, 69, 2, 30, 15, True, "15–29"),
    ("ORK", 1704070800, "Thunderstorm", 14.0, 90, 36, 90, 49, True, "30–59"),
    ("SNN", 1704074400, "Clear", 0.0, 0, 80, 5, 12, False, "On-time"),
    ("NOC", 1704078000, "Snow", 10.0, 69, 8, 58, 30, True, "30–59"),
    ("DUB", 1704081600, "Drizzle", 7.0, 70, 61, 33, 23, True, "15–29"),
    ("ORK", 1704085200, "Fog", 13.99, 89, 20, 46, 25, True, "15–29"),
    ("SNN", 1704088800, "Mist", 9.99, 100, 13, 23, 12, False, "On-time"),
    ("NOC", 1704092400, "rain", 7.0, 70, 39, 18, 13, False, "On-time"),
    ("UNK", 1704096000, None, None, None, 93, 5, 13, False, "On-time"),
]


def test_noise_check_value(spark):
    df = spark.createDataFrame([("DUB", dt.datetime(2024, 1, 1, tzinfo=UTC), "Rain")], "a string, t timestamp, m string")
    assert df.select(stable_noise("a", "t", "m").alias("n")).first().n == 2


def test_golden_rows(spark):
    rows = [(a, s, m, w, c) for a, s, m, w, c, *_ in GOLDEN]
    df = (spark.createDataFrame(rows, "airport_code string, dt long, weather_main string, wind_speed double, clouds int")
          .withColumn("obs_time_utc", F.timestamp_seconds("dt")))
    got = score_delays(df, keep_noise=True).orderBy("dt").collect()
    for g, exp in zip(got, GOLDEN):
        assert (g.noise, g.severity_score, g.delay_minutes, g.is_delayed, g.delay_bucket) == tuple(exp[5:])


@pytest.mark.parametrize("minutes,label", [(0, "On-time"), (14, "On-time"), (15, "15–29"), (29, "15–29"),
                                           (30, "30–59"), (59, "30–59"), (60, "60+"), (500, "60+")])
def test_bucket_edges(spark, minutes, label):
    df = spark.createDataFrame([(minutes,)], "m int")
    assert df.select(delay_bucket("m").alias("b")).first().b == label


def test_nan_wind_scores_as_strongest(spark):
    df = (spark.createDataFrame([("X", 0, "Clear", float("nan"), 0)],
                                "airport_code string, dt long, weather_main string, wind_speed double, clouds int")
          .withColumn("obs_time_utc", F.timestamp_seconds("dt")))
    assert score_delays(df).first().severity_score == 35


def test_stamps_are_utc_in_any_session_zone(spark):
    from squall.functions.naming import fetch_stamp, landing_object_name, run_stamp
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Dublin", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([("DUB", "raw/onecall/DUB_20240701_123456.json", "raw/onecall/X_20241399_000000.json")],
                                       "code string, path string, bad string")
            row = df.select(
                landing_object_name("code", F.timestamp_seconds(F.lit(1719837296))).alias("name"),
                run_stamp(F.timestamp_seconds(F.lit(1719837296))).alias("stamp"),
                F.unix_seconds(fetch_stamp("path")).alias("fetched"),
                fetch_stamp("bad").alias("bad_stamp")).first()
            assert row.name == "raw/onecall/DUB_20240701_123456.json"
            assert row.stamp == "20240701_123456"
            assert row.fetched == 1719837296
            assert row.bad_stamp is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_daily_and_hourly_reports_use_utc_days(spark):
    from squall.operators.reports import daily_airport_summary, delay_by_hour_of_day
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("r", "DUB", "real_api", 10, True, 20, 1.0, 2.0)],
                                   "run_ts string, airport_code string, data_source string, delay_minutes int, "
                                   "is_delayed boolean, severity_score int, temp_c double, wind_speed double")
        df = df.withColumn("obs_time_utc", F.timestamp_seconds(F.lit(1704067200 + 2 * 3600)))
        day = daily_airport_summary(df).first().day
        hour = delay_by_hour_of_day(df).first().hour
        assert (str(day), hour) == ("2024-01-01", 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
