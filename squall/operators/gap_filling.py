"""Estimate measures that readings lack from the station's other hours, each with its uncertainty.

A measure is taken as a level that wanders from hour to hour, seen through noise.  A Kalman filter run forwards
tells what the hours before a reading suggest, one run backwards what those after it do.  The reading itself is in
neither, so the two together estimate it without knowing it, and can be compared with it.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.rules import UNMATCHED_AIRPORT

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

#: The measures and the range in which their estimates stay.
MEASURES = {"temp_c": (None, None), "feels_like_c": (None, None), "humidity": (0, 100), "wind_speed": (0, None), "clouds": (0, 100)}
LAGS = (1, 3)
RESULT = "airport_code string, obs_time_utc timestamp, measure string, value double, estimate double, std_error double"


def squared_steps(readings: DataFrame) -> DataFrame:
    """Per airport, measure and lag in hours: how many pairs of readings are so far apart, and their squared steps."""
    order = Window.partitionBy("airport_code").orderBy("obs_time_utc")
    hours = F.unix_seconds("obs_time_utc") / 3600

    def steps(measure: str, lag: int):
        step = F.col(measure).cast("double") - F.lag(measure, lag).over(order)
        there = (hours - F.lag(hours, lag).over(order) == lag) & (F.abs(step) < float("inf")) & ~F.isnan(step)
        return F.when(there, step * step)
    pairs = [(measure, lag) for measure in MEASURES for lag in LAGS]
    found = readings.select("airport_code", *[steps(m, lag).alias(f"{m}_{lag}") for m, lag in pairs])
    return found.groupBy("airport_code").agg(
        *[f(f"{m}_{lag}").alias(f"{m}_{lag}_{name}") for m, lag in pairs for name, f in (("n", F.count), ("sum", F.sum))])


def wander_and_noise(steps: pd.DataFrame, airport: str, measure: str) -> tuple[float, float]:
    """The variance that a measure's level gains in an hour, and that of its noise, by all other airports.

    An airport's own readings have no say, so none can affect how it is estimated itself.
    """
    others = steps[steps["airport_code"] != airport]
    count, total = ([others[f"{measure}_{lag}_{name}"].sum() for lag in LAGS] for name in ("n", "sum"))
    if not all(count):
        return 1.0, 1.0
    near, far = (t / n for t, n in zip(total, count))
    wander = min(max((far - near) / (LAGS[1] - LAGS[0]), 0.001 * near), near)
    return max(wander, 1e-9), max((near - wander) / 2, 1e-9)


def _seen_so_far(values: np.ndarray, gaps: np.ndarray, wander: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The level at each time by the values before it, and the precision of that; 0 if there are none."""
    levels, precisions = np.zeros(values.shape), np.zeros(values.shape)
    level, precision = np.zeros(len(wander)), np.zeros(len(wander))
    there, known = np.isfinite(values), np.nan_to_num(values, posinf=0, neginf=0)
    for at, gap in enumerate(gaps):
        precision = precision / (1 + precision * wander * gap)
        levels[at], precisions[at] = level, precision
        gain = there[at] / (1 + noise * precision)
        level, precision = level + gain * (known[at] - level), precision + there[at] / noise
    return levels, precisions


def estimates(hours: np.ndarray, values: np.ndarray, wander: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the other rows suggest for each value, and the standard error; NaN with fewer than two others."""
    gaps = np.diff(hours, prepend=hours[:1])
    before, sure = _seen_so_far(values, gaps, wander, noise)
    after, sure_after = (x[::-1] for x in _seen_so_far(values[::-1], np.diff(hours[::-1], prepend=hours[-1:]) * -1, wander, noise))
    there = np.isfinite(values)
    precision = np.where(there.sum(axis=0) - there >= 2, sure + sure_after, np.nan)
    return (before * sure + after * sure_after) / precision, np.sqrt(1 / precision + noise)


def fill_missing_readings(readings: DataFrame) -> DataFrame:
    """One row per reading and measure: ``value`` as read, its ``estimate`` with ``std_error``, and ``filled``.

    ``readings`` have one row per airport and hour; those that match no station are left out.  A station is
    worked on as a whole, which is bounded by the hours of the calendar.
    """
    known = readings.where(F.col("airport_code") != UNMATCHED_AIRPORT).select(
        "airport_code", "obs_time_utc", *[F.col(m).cast("double").alias(m) for m in MEASURES])
    steps = squared_steps(known).toPandas()  # one row per station

    def fill(station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values("obs_time_utc")
        airport, names = station["airport_code"].iloc[0], list(MEASURES)
        wander, noise = np.array([wander_and_noise(steps, airport, m) for m in names]).T
        hours = station["obs_time_utc"].to_numpy("datetime64[s]").astype(np.int64) / 3600
        values = station[names].to_numpy(np.float64)
        expected, error = estimates(hours, values, wander, noise)
        return pd.concat([pd.DataFrame({
            "airport_code": airport, "obs_time_utc": station["obs_time_utc"], "measure": name, "value": station[name],
            "estimate": np.clip(expected[:, i], *MEASURES[name]) if any(b is not None for b in MEASURES[name]) else expected[:, i],
            "std_error": error[:, i]}) for i, name in enumerate(names)])

    filled = known.groupBy("airport_code").applyInPandas(fill, RESULT)
    return filled.select("*", F.coalesce("value", "estimate").alias("filled"))
