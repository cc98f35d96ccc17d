import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from squall.operators.gap_filling import MEASURES, estimates, fill_missing_readings
from squall.plans import landing
from tests.conftest import data_dir

SCHEMA = "airport_code string, obs_time_utc timestamp, temp_c double, feels_like_c double, humidity int, wind_speed double, clouds int"


def at(hour):
    return dt.datetime(2024, 2, 1) + dt.timedelta(hours=hour)


def test_equals_solving_for_the_level_at_once():
    """The best linear estimate of each value from all others, from their covariances."""
    rng = np.random.default_rng(8)
    hours = np.cumsum(rng.choice([1.0, 2.0, 30.0], 12))
    values = rng.normal(size=(12, 1)).cumsum(axis=0)
    values[[0, 5]] = np.nan
    found, error = estimates(hours, values, np.array([0.7]), np.array([0.3]))
    seen = np.flatnonzero(np.isfinite(values[:, 0]))
    start = 1e7  # next to nothing is known of the first level
    for i in range(12):
        others = seen[seen != i]
        level = lambda a, b: start + 0.7 * np.minimum.outer(hours[a], hours[b])
        weights = np.linalg.solve(level(others, others) + 0.3 * np.eye(len(others)), level(others, [i])[:, 0])
        assert found[i, 0] == pytest.approx(weights @ values[others, 0], abs=1e-4)
        assert error[i, 0] ** 2 == pytest.approx(level([i], [i])[0, 0] - weights @ level(others, [i])[:, 0] + 0.3, abs=1e-4)


def test_a_value_has_no_say_in_its_own_estimate(spark):
    rows = [(code, at(h), 5.0 + h % 3, 4.0, 90 + h % 9, 0.1 * h, None) for code in "AB" for h in (0, 1, 2, 3, 5, 9, 10, 11, 12)]
    changed = [(*row[:2], 900.0, *row[3:]) if row[:2] == ("A", at(3)) else row for row in rows]
    one, other = ({(r.airport_code, r.obs_time_utc, r.measure): r for r in fill_missing_readings(spark.createDataFrame(x, SCHEMA)).collect()}
                  for x in (rows, changed))
    key = "A", at(3), "temp_c"
    assert other[key].value == other[key].filled == 900 and other[key].estimate == one[key].estimate
    assert other["A", at(2), "temp_c"].estimate != one["A", at(2), "temp_c"].estimate


def test_odd_stations(spark):
    rows = [("ONE", at(0), 1.0, None, 0, 0.0, 100), ("TWO", at(0), 1.0, None, 0, 0.0, 100), ("TWO", at(1), 1.0, None, 0, 0.0, 100),
            ("ALL", at(0), 1.0, 2.0, 0, 0.0, 100), ("ALL", at(1), None, 2.0, 0, 0.0, 100), ("ALL", at(5000), 3.0, float("nan"), 0, 0.0, 100), ("UNK", at(0), 1.0, 1.0, 1, 1.0, 1)]
    found = {(r.airport_code, r.obs_time_utc, r.measure): r for r in fill_missing_readings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 5 * 6 and {code for code, *_ in found} == {"ONE", "TWO", "ALL"}
    assert all(r.estimate is None and r.std_error is None for (code, *_), r in found.items() if code != "ALL")
    gap = found["ALL", at(1), "temp_c"]
    assert gap.value is None and gap.filled == gap.estimate and 1 < gap.estimate < 1.1 and gap.std_error > 0
    assert found["ALL", at(1), "humidity"].estimate == 0 and found["ALL", at(0), "temp_c"].estimate is None
    assert fill_missing_readings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_beats_carrying_the_last_value_forward(spark):
    series = defaultdict(list)
    for r in landing.fill_missing_readings(spark, data_dir("sf0.01")).collect():
        assert r.estimate is None or math.isfinite(r.estimate) and r.std_error >= 0
        if r.value is not None:
            series[r.measure, r.airport_code].append(r)
    for measure in MEASURES:
        own, last, within = [], [], []
        for (name, _), rows in series.items():
            rows.sort(key=lambda r: r.obs_time_utc)
            for before, r in zip(rows, rows[1:]) if name == measure else ():
                if r.estimate is not None:
                    own.append((r.value - r.estimate) ** 2)
                    last.append((r.value - before.value) ** 2)
                    within.append(abs(r.value - r.estimate) <= r.std_error)
        assert len(own) > 1000 and math.sqrt(sum(own)) <= 0.85 * math.sqrt(sum(last)) and 0.5 < np.mean(within) < 0.9
