"""Weather severity, stable noise and the simulated delay, as Column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from squall.rules import (
    BUCKET_15_29, BUCKET_30_59, BUCKET_60_PLUS, BUCKET_ON_TIME, DEFAULT_RULES, ScoringRules,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stable_noise(*cols, modulus: int = 100) -> Column:
    """A repeatable value in 0..modulus-1 from the given columns.

    ``xxhash64`` chains XXH64 from seed 42 over the arguments, each hash
    seeding the next, and skips NULL arguments; ``pmod`` keeps the signed
    result non-negative.
    """
    return F.pmod(F.xxhash64(*[_col(c) for c in cols]), F.lit(modulus)).cast("int")


def category_points(c, points: Mapping[str, int]) -> Column:
    """Points for an exact, case-sensitive category match; 0 otherwise or for NULL."""
    c = _col(c)
    expr = None
    for name, value in points.items():
        expr = (F.when(c == F.lit(name), F.lit(int(value))) if expr is None
                else expr.when(c == F.lit(name), F.lit(int(value))))
    return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


def threshold_points(c, steps: Iterable[tuple]) -> Column:
    """Points of the highest threshold reached (``>=``); 0 below all or for NULL.

    ``steps`` holds (threshold, points) pairs and is applied from the highest
    threshold down, whatever order it is given in.
    """
    c = _col(c)
    expr = None
    for threshold, value in sorted(steps, key=lambda s: s[0], reverse=True):
        cond = c >= F.lit(threshold)
        expr = (F.when(cond, F.lit(int(value))) if expr is None
                else expr.when(cond, F.lit(int(value))))
    return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


def clamp(c, low, high=None) -> Column:
    """Bound a value to [low, high]; ``greatest`` skips NULL, so NULL becomes ``low``."""
    bounded = F.greatest(F.lit(low), _col(c))
    return bounded if high is None else F.least(F.lit(high), bounded)


def severity_score(main, wind, clouds, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """base + condition + wind + cloud points, clamped to the score range, as int."""
    raw = (F.lit(rules.base)
           + category_points(main, rules.condition_points)
           + threshold_points(wind, rules.wind_steps)
           + threshold_points(clouds, rules.cloud_steps))
    return clamp(raw, rules.score_low, rules.score_high).cast("int")


def delay_minutes(severity, noise, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """max(0, floor(noise / 8) + floor(severity / 2)); each share floored on its own."""
    minutes = (F.floor(_col(noise) / F.lit(rules.noise_divisor))
               + F.floor(_col(severity) / F.lit(rules.severity_divisor)))
    return F.greatest(F.lit(0), minutes.cast("int"))


def is_delayed(minutes, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """True at the delayed threshold (15 minutes) or more."""
    return _col(minutes) >= F.lit(rules.delayed_threshold)


def delay_bucket(minutes, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Label the half-open ranges <15, <30, <60 and the rest."""
    m = _col(minutes)
    first, second, third = rules.bucket_edges
    return (F.when(m < F.lit(first), F.lit(BUCKET_ON_TIME))
            .when(m < F.lit(second), F.lit(BUCKET_15_29))
            .when(m < F.lit(third), F.lit(BUCKET_30_59))
            .otherwise(F.lit(BUCKET_60_PLUS)))
