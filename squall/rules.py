"""Scoring rules for weather severity and the simulated delay.

The defaults are the published scoring model.  Every value is a parameter, so
a what-if analysis can rescore the same rows under other rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Points per weather condition, matched exactly and case-sensitively.
DEFAULT_CONDITION_POINTS = {
    "Thunderstorm": 45,
    "Snow": 35,
    "Rain": 25,
    "Drizzle": 15,
    "Fog": 18,
}
# Wind (m/s) thresholds and points, highest threshold first; >= reaches it.
DEFAULT_WIND_STEPS = ((14.0, 30), (10.0, 18), (7.0, 8))
# Cloud cover (%) thresholds and points, highest threshold first.
DEFAULT_CLOUD_STEPS = ((90, 10), (70, 5))

# Delay bucket labels; the two ranges use an en dash (U+2013).
BUCKET_ON_TIME = "On-time"
BUCKET_15_29 = "15–29"
BUCKET_30_59 = "30–59"
BUCKET_60_PLUS = "60+"
DELAY_BUCKETS = (BUCKET_ON_TIME, BUCKET_15_29, BUCKET_30_59, BUCKET_60_PLUS)

# Provenance labels.
REAL_SOURCE = "real_api"
SYNTHETIC_SOURCE = "synthetic"
DELAY_SOURCE = "simulated"
UNMATCHED_AIRPORT = "UNK"


@dataclass(frozen=True)
class ScoringRules:
    """Parameters of the severity score and the simulated delay."""

    base: int = 5
    condition_points: dict = field(default_factory=lambda: dict(DEFAULT_CONDITION_POINTS))
    wind_steps: tuple = DEFAULT_WIND_STEPS
    cloud_steps: tuple = DEFAULT_CLOUD_STEPS
    score_low: int = 0
    score_high: int = 100
    noise_modulus: int = 100
    noise_divisor: int = 8
    severity_divisor: int = 2
    delayed_threshold: int = 15
    bucket_edges: tuple = (15, 30, 60)

    def with_values(self, **changes) -> "ScoringRules":
        return replace(self, **changes)


DEFAULT_RULES = ScoringRules()


@dataclass(frozen=True)
class JitterRules:
    """Widths of the uniform jitter applied to synthetic copies."""

    temp_width: float = 2.0
    feels_like_width: float = 2.0
    humidity_width: int = 10
    wind_width: float = 3.0
    clouds_width: int = 15
    percent_low: int = 0
    percent_high: int = 100
    wind_low: float = 0.0


DEFAULT_JITTER = JitterRules()
