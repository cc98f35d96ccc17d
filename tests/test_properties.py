"""Property tests: the Spark scoring equals a plain-Python scoring on random hourly rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from squall.operators.score import score_delays
from tests import bruteforce as bf

CONDITIONS = st.sampled_from(["Thunderstorm", "Snow", "Rain", "Drizzle", "Fog", "Clear", "Clouds", "rain", "Mist", None])
WIND = st.one_of(st.none(), st.sampled_from([0.0, 6.99, 7.0, 9.99, 10.0, 13.99, 14.0, 30.0]),
                 st.floats(min_value=0, max_value=40, allow_nan=False))
CLOUDS = st.one_of(st.none(), st.integers(min_value=0, max_value=100))
ROWS = st.lists(st.tuples(st.sampled_from(["DUB", "ORK", "UNK", "Ünk"]),
                          st.integers(min_value=1_704_067_200 // 3600, max_value=1_735_689_599 // 3600),
                          CONDITIONS, WIND, CLOUDS), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_scores_match_plain_python(spark, rows):
    data = [(code, hour * 3600, main, wind, clouds) for code, hour, main, wind, clouds in rows]
    df = (spark.createDataFrame(data, "airport_code string, dt long, weather_main string, wind_speed double, clouds int")
          .withColumn("obs_time_utc", F.timestamp_seconds("dt")))
    scored = score_delays(df, keep_noise=True).collect()
    got = sorted(((r.airport_code, r.dt, r.weather_main, r.wind_speed, r.clouds, r.noise, r.severity_score,
                   r.delay_minutes, r.is_delayed, r.delay_bucket) for r in scored), key=repr)
    want = []
    for code, secs, main, wind, clouds in data:
        obs = dt.datetime.fromtimestamp(secs, dt.timezone.utc)
        want.append((code, secs, main, wind, clouds, *bf.score(code, obs, main, wind, clouds)))
    assert got == sorted(want, key=repr)
