"""The scoring rules as SQL text, for the statements of what the scoring and audit jobs return.

The statements read Spark's ``xxhash64`` through three functions that whoever runs them provides:
``xxhash64_text``, ``xxhash64_int`` and ``xxhash64_long`` take a value and a seed, and return a signed long.
"""

from __future__ import annotations

from squall.rules import BUCKET_15_29, BUCKET_30_59, BUCKET_60_PLUS, BUCKET_ON_TIME, ScoringRules


def noise_ctes(table: str) -> tuple[list[str], str]:
    """CTEs adding ``noise`` to every row of ``table``; each hash seeds the next, and nulls are skipped."""
    return [f"hashed0 AS (SELECT *, coalesce(xxhash64_text(airport_code, 42), 42) AS _code FROM {table})",
            "hashed1 AS (SELECT *, coalesce(xxhash64_long(epoch_us(obs_time_utc), _code), _code) AS _time FROM hashed0)",
            "hashed2 AS (SELECT *, coalesce(xxhash64_text(weather_main, _time), _time) AS _hash FROM hashed1)",
            "hashed AS (SELECT *, CAST(((_hash % 100) + 100) % 100 AS INTEGER) AS noise FROM hashed2)"], "hashed"


def severity_sql(rules: ScoringRules, main: str = "weather_main", wind: str = "wind_speed",
                 clouds: str = "clouds") -> str:
    """The severity score of ``rules`` as a SQL expression."""
    cond = " ".join(f"WHEN {main} = '{k}' THEN {v}" for k, v in rules.condition_points.items())
    winds = " ".join(f"WHEN {wind} >= {t} THEN {v}" for t, v in sorted(rules.wind_steps, reverse=True))
    cloud = " ".join(f"WHEN {clouds} >= {t} THEN {v}" for t, v in sorted(rules.cloud_steps, reverse=True))
    total = (f"{rules.base} + (CASE {cond} ELSE 0 END) + (CASE {winds} ELSE 0 END) + (CASE {cloud} ELSE 0 END)")
    return f"CAST(least({rules.score_high}, greatest({rules.score_low}, {total})) AS INTEGER)"


def scored_cte(source: str, rules: ScoringRules, name: str = "scored") -> str:
    """A CTE adding new_severity_score, new_delay_minutes, new_is_delayed and new_delay_bucket."""
    first, second, third = rules.bucket_edges
    return (f"{name}0 AS (SELECT *, {severity_sql(rules)} AS new_severity_score FROM {source}), "
            f"{name}1 AS (SELECT *, CAST(greatest(0, noise // {rules.noise_divisor} + new_severity_score // "
            f"{rules.severity_divisor}) AS INTEGER) AS new_delay_minutes FROM {name}0), "
            f"{name} AS (SELECT *, new_delay_minutes >= {rules.delayed_threshold} AS new_is_delayed, "
            f"CASE WHEN new_delay_minutes < {first} THEN '{BUCKET_ON_TIME}' "
            f"WHEN new_delay_minutes < {second} THEN '{BUCKET_15_29}' "
            f"WHEN new_delay_minutes < {third} THEN '{BUCKET_30_59}' ELSE '{BUCKET_60_PLUS}' END AS new_delay_bucket "
            f"FROM {name}1)")


def scoring_ctes(source: str, rules: ScoringRules) -> list[str]:
    """CTEs after which ``scored`` holds the rows of ``source`` with noise and the ``new_*`` scores."""
    ctes, last = noise_ctes(source)
    return ctes + [scored_cte(last, rules)]


def rescored_sql(table: str, rules: ScoringRules) -> str:
    """``WITH ...`` prefix whose last CTE, ``scored``, holds the rows of ``table`` rescored by ``rules``."""
    return "WITH " + ", ".join(scoring_ctes(table, rules))


def unit_interval(h: str) -> str:
    """The top 53 bits of a signed long, over 2^53."""
    return f"(CAST(floor((({h})::HUGEINT + CASE WHEN {h} < 0 THEN 18446744073709551616 ELSE 0 END) // 2048) AS DOUBLE) / 9007199254740992.0)"
