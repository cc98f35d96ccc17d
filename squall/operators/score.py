"""Score hourly rows: stable noise, severity, simulated delay, flag and bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame

from squall.functions.scoring import (
    delay_bucket, delay_minutes, is_delayed, severity_score, stable_noise,
)
from squall.rules import DEFAULT_RULES, ScoringRules


def score_delays(df: DataFrame, rules: ScoringRules = DEFAULT_RULES, keep_noise: bool = False) -> DataFrame:
    """Derive severity_score, delay_minutes, is_delayed and delay_bucket.

    The noise hashes (airport_code, obs_time_utc, weather_main), none of
    which is ever jittered, so a synthetic copy shares its parent's noise.
    Two projections: the first materialises noise and severity, the second
    builds the delay on them, so no expression is evaluated twice.
    """
    scored = (df.withColumn("noise", stable_noise("airport_code", "obs_time_utc", "weather_main",
                                                  modulus=rules.noise_modulus))
              .withColumn("severity_score", severity_score("weather_main", "wind_speed", "clouds", rules)))
    minutes = delay_minutes("severity_score", "noise", rules)
    scored = scored.withColumn("delay_minutes", minutes)
    scored = scored.withColumns({
        "is_delayed": is_delayed("delay_minutes", rules),
        "delay_bucket": delay_bucket("delay_minutes", rules),
    })
    return scored if keep_noise else scored.drop("noise")
