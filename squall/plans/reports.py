"""Dashboard, audit and inventory jobs over published snapshot runs (``curated_runs``).

Each job has a SQL statement beside it that states the same result over a
``curated_runs`` view; the tests run those statements in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squall.operators import reports, summaries
from squall.operators.extract import balanced_extract
from squall.plans.workspace import job_folder
from squall.plans.scoring_sql import rescored_sql
from squall.rules import DEFAULT_RULES, ScoringRules
from squall.sources import tables

DELAY_DISTRIBUTION_SQL = """
SELECT run_ts, data_source, airport_code, count(*) AS rows,
       count(*) FILTER (WHERE is_delayed) AS delayed_rows,
       count(*) FILTER (WHERE delay_bucket = 'On-time') AS on_time,
       count(*) FILTER (WHERE delay_bucket = '15–29') AS b15_29,
       count(*) FILTER (WHERE delay_bucket = '30–59') AS b30_59,
       count(*) FILTER (WHERE delay_bucket = '60+') AS b60_plus,
       avg(delay_minutes) AS avg_delay,
       quantile_cont(delay_minutes, 0.5) AS median_delay,
       max(delay_minutes) AS max_delay
FROM curated_runs GROUP BY run_ts, data_source, airport_code
"""

DELAY_BY_CONDITION_SQL = """
WITH per AS (
  SELECT run_ts, weather_main, count(*) AS rows, CAST(sum(delay_minutes) AS BIGINT) AS total_delay,
         count(*) FILTER (WHERE is_delayed) AS delayed_rows
  FROM curated_runs GROUP BY run_ts, weather_main)
SELECT run_ts, weather_main, rows, total_delay, total_delay / rows AS avg_delay, delayed_rows,
       CASE WHEN sum(total_delay) OVER (PARTITION BY run_ts) > 0
            THEN total_delay / sum(total_delay) OVER (PARTITION BY run_ts) END AS share_of_run_delay
FROM per
"""

CUMULATIVE_DELAY_BY_CONDITION_SQL = """
WITH hourly AS (
  SELECT run_ts, weather_main, obs_time_utc, count(*) AS hour_rows,
         CAST(sum(delay_minutes) AS BIGINT) AS hour_delay
  FROM curated_runs WHERE obs_time_utc IS NOT NULL GROUP BY run_ts, weather_main, obs_time_utc)
SELECT run_ts, weather_main, obs_time_utc, hour_rows, hour_delay,
       CAST(sum(hour_delay) OVER (PARTITION BY run_ts, weather_main ORDER BY obs_time_utc
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_delay
FROM hourly
"""

WIND_VS_DELAY_SQL = """
SELECT run_ts,
       CASE WHEN wind_speed IS NULL THEN 'unknown' WHEN isnan(wind_speed) THEN '14+'
            WHEN wind_speed < 7 THEN 'calm' WHEN wind_speed < 10 THEN '7-10'
            WHEN wind_speed < 14 THEN '10-14' ELSE '14+' END AS wind_band,
       count(*) AS rows, avg(delay_minutes) AS avg_delay, avg(severity_score) AS avg_severity,
       (count(*) FILTER (WHERE is_delayed))::DOUBLE / count(*) AS delayed_share,
       avg(wind_speed) AS avg_wind
FROM curated_runs GROUP BY ALL
"""

WIND_DELAY_REGRESSION_SQL = """
WITH m AS (
  SELECT run_ts, data_source, count(*) AS n, var_pop(wind_speed) AS vx, var_pop(delay_minutes::DOUBLE) AS vy,
         covar_pop(wind_speed, delay_minutes::DOUBLE) AS cxy, avg(wind_speed) AS mx, avg(delay_minutes::DOUBLE) AS my
  FROM curated_runs WHERE wind_speed IS NOT NULL GROUP BY run_ts, data_source)
SELECT run_ts, data_source, n,
       CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM m
"""

AIRPORT_CONDITION_DELAYS_SQL = """
SELECT run_ts, airport_code, weather_main, count(*) AS rows, avg(delay_minutes) AS avg_delay,
       count(*) FILTER (WHERE is_delayed) AS delayed_rows, avg(severity_score) AS avg_severity
FROM curated_runs GROUP BY run_ts, airport_code, weather_main
"""

DAILY_AIRPORT_SUMMARY_SQL = """
SELECT run_ts, airport_code, CAST(timezone('UTC', obs_time_utc) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE data_source = 'real_api') AS real_rows,
       count(*) FILTER (WHERE is_delayed) AS delayed_rows,
       CAST(sum(delay_minutes) AS BIGINT) AS total_delay, max(severity_score) AS max_severity,
       min(temp_c) AS min_temp, max(temp_c) AS max_temp, max(wind_speed) AS max_wind
FROM curated_runs WHERE obs_time_utc IS NOT NULL GROUP BY ALL
"""

DELAY_BY_HOUR_OF_DAY_SQL = """
SELECT run_ts, airport_code, CAST(hour(timezone('UTC', obs_time_utc)) AS INTEGER) AS hour, count(*) AS rows,
       avg(delay_minutes) AS avg_delay,
       (count(*) FILTER (WHERE is_delayed))::DOUBLE / count(*) AS delayed_share
FROM curated_runs WHERE obs_time_utc IS NOT NULL GROUP BY ALL
"""

WORST_HOURS_PER_AIRPORT_SQL = """
WITH hours AS (
  SELECT run_ts, airport_code, obs_time_utc, max(delay_minutes) AS hour_delay, count(*) AS rows
  FROM curated_runs WHERE obs_time_utc IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_ts, airport_code
                               ORDER BY hour_delay DESC, obs_time_utc ASC) AS rnk FROM hours)
SELECT run_ts, airport_code, CAST(rnk AS INTEGER) AS rank, obs_time_utc, hour_delay, rows
FROM ranked WHERE rnk <= 5
"""

SEVERITY_HISTOGRAM_SQL = """
SELECT run_ts, severity_score, count(*) AS rows,
       count(*) FILTER (WHERE data_source = 'real_api') AS real_rows,
       count(*) FILTER (WHERE data_source = 'synthetic') AS synthetic_rows,
       avg(delay_minutes) AS avg_delay
FROM curated_runs GROUP BY run_ts, severity_score
"""

SNAPSHOT_RUN_INVENTORY_SQL = """
SELECT run_ts, count(*) AS rows,
       count(*) FILTER (WHERE data_source = 'real_api') AS real_rows,
       count(*) FILTER (WHERE data_source = 'synthetic') AS synthetic_rows,
       count(DISTINCT airport_code) AS airports, min(obs_time_utc) AS first_obs, max(obs_time_utc) AS last_obs
FROM curated_runs GROUP BY run_ts
"""

SNAPSHOT_RUN_DRIFT_SQL = """
WITH stats AS (
  SELECT run_ts, airport_code, count(*) AS rows, avg(delay_minutes) AS avg_delay
  FROM curated_runs GROUP BY run_ts, airport_code),
runs AS (
  SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS prev_run_ts
  FROM (SELECT DISTINCT run_ts FROM curated_runs))
SELECT s.run_ts, s.airport_code, s.rows, s.avg_delay, p.rows AS prev_rows, p.avg_delay AS prev_avg_delay,
       s.avg_delay - p.avg_delay AS delay_change
FROM stats s JOIN runs r ON s.run_ts = r.run_ts
LEFT JOIN stats p ON p.run_ts = r.prev_run_ts AND p.airport_code = s.airport_code
"""

REAL_VS_SYNTHETIC_GAP_SQL = """
SELECT run_ts, airport_code,
       count(*) FILTER (WHERE data_source = 'real_api') AS real_rows,
       count(*) FILTER (WHERE data_source = 'synthetic') AS synthetic_rows,
       avg(delay_minutes) FILTER (WHERE data_source = 'real_api') AS real_avg_delay,
       avg(delay_minutes) FILTER (WHERE data_source = 'synthetic') AS synthetic_avg_delay,
       (count(*) FILTER (WHERE data_source = 'real_api' AND is_delayed))::DOUBLE
         / nullif(count(*) FILTER (WHERE data_source = 'real_api'), 0) AS real_delayed_share,
       (count(*) FILTER (WHERE data_source = 'synthetic' AND is_delayed))::DOUBLE
         / nullif(count(*) FILTER (WHERE data_source = 'synthetic'), 0) AS synthetic_delayed_share
FROM curated_runs GROUP BY run_ts, airport_code
"""

AUDIT_SYNTHETIC_BOUNDS_SQL = """
SELECT run_ts, count(*) AS synthetic_rows,
       count(*) FILTER (WHERE humidity IS NULL OR humidity < 0 OR humidity > 100) AS bad_humidity,
       count(*) FILTER (WHERE clouds IS NULL OR clouds < 0 OR clouds > 100) AS bad_clouds,
       count(*) FILTER (WHERE wind_speed IS NULL OR isnan(wind_speed) OR wind_speed < 0) AS bad_wind,
       count(*) FILTER (WHERE delay_source IS DISTINCT FROM 'simulated') AS delay_source_errors
FROM curated_runs WHERE data_source = 'synthetic' GROUP BY run_ts
"""

# Gaps and islands over the delayed hours of each run and airport.
DELAY_STREAKS_SQL = """
WITH hours AS (
  SELECT run_ts, airport_code, obs_time_utc, bool_or(is_delayed) AS delayed
  FROM curated_runs WHERE obs_time_utc IS NOT NULL GROUP BY ALL),
present AS (
  SELECT run_ts, airport_code, count(*) FILTER (WHERE delayed) AS delayed_hours FROM hours GROUP BY ALL),
tagged AS (
  SELECT run_ts, airport_code, obs_time_utc,
         epoch_us(obs_time_utc) - 3600000000 * row_number() OVER (PARTITION BY run_ts, airport_code ORDER BY obs_time_utc) AS island
  FROM hours WHERE delayed),
runs AS (
  SELECT run_ts, airport_code, min(obs_time_utc) AS start, count(*) AS length FROM tagged GROUP BY run_ts, airport_code, island),
best AS (
  SELECT run_ts, airport_code, max(length) AS longest, arg_min(start, (-length, start)) AS streak_start
  FROM runs GROUP BY ALL)
SELECT p.run_ts, p.airport_code, CAST(coalesce(b.longest, 0) AS INTEGER) AS longest_streak, b.streak_start, p.delayed_hours
FROM present p LEFT JOIN best b USING (run_ts, airport_code)
"""

READ_LATEST_SNAPSHOT_SQL = """
SELECT * FROM curated_runs WHERE run_ts = (SELECT max(run_ts) FROM curated_runs)
"""


# Stored scores recomputed from each row's own columns (noise = xxhash64 in SQL).
_SCORE_MISMATCH = ("new_severity_score IS DISTINCT FROM severity_score OR new_delay_minutes IS DISTINCT FROM "
                   "delay_minutes OR new_is_delayed IS DISTINCT FROM is_delayed OR new_delay_bucket IS DISTINCT FROM "
                   "delay_bucket")

AUDIT_SNAPSHOT_SCORES_SQL = rescored_sql("curated_runs", DEFAULT_RULES) + f"""
SELECT run_ts, count(*) AS rows,
       count(*) FILTER (WHERE {_SCORE_MISMATCH}) AS score_mismatches,
       count(*) FILTER (WHERE NOT (coalesce(data_source IN ('real_api', 'synthetic'), false)
                                   AND coalesce(delay_source = 'simulated', false))) AS label_errors
FROM scored GROUP BY run_ts
"""

AUDIT_SNAPSHOT_SCORE_ROWS_SQL = rescored_sql("curated_runs", DEFAULT_RULES) + f"""
SELECT run_ts, lat, lon, timezone, temp_c, feels_like_c, humidity, wind_speed, clouds, weather_main,
       weather_description, obs_time_utc, data_source, airport_code, delay_source, severity_score, delay_minutes,
       is_delayed, delay_bucket, new_severity_score, new_delay_minutes, new_is_delayed, new_delay_bucket
FROM scored WHERE {_SCORE_MISMATCH}
"""


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return tables.curated_runs(spark, root)


def delay_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How simulated delays are distributed per run, data source and airport."""
    return reports.delay_distribution(_runs(spark, root))


def delay_by_condition(spark: SparkSession, root: str) -> DataFrame:
    """Total delay minutes per run and weather condition, with each share of the run."""
    return reports.delay_by_condition(_runs(spark, root))


def cumulative_delay_by_condition(spark: SparkSession, root: str) -> DataFrame:
    """Running total of delay minutes over time per run and weather condition."""
    return reports.cumulative_delay_by_condition(_runs(spark, root))


def wind_vs_delay(spark: SparkSession, root: str) -> DataFrame:
    """Delay and severity by wind band per run."""
    return reports.wind_vs_delay(_runs(spark, root))


def wind_delay_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of delay on wind per run and data source."""
    return reports.wind_delay_regression(_runs(spark, root))


def airport_condition_delays(spark: SparkSession, root: str) -> DataFrame:
    """Delay by airport and weather condition per run."""
    return reports.airport_condition_delays(_runs(spark, root))


def daily_airport_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, delays and weather extremes per run, airport and UTC day."""
    return reports.daily_airport_summary(_runs(spark, root))


def delay_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Mean delay by UTC hour of day per run and airport."""
    return reports.delay_by_hour_of_day(_runs(spark, root))


def worst_hours_per_airport(spark: SparkSession, root: str) -> DataFrame:
    """The five most delayed hours per run and airport."""
    return reports.worst_hours_per_airport(_runs(spark, root))


def severity_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Severity score frequencies per run, split by data source."""
    return reports.severity_histogram(_runs(spark, root))


def snapshot_run_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows, real and synthetic rows, airports and span per published run."""
    return reports.snapshot_run_inventory(_runs(spark, root))


def snapshot_run_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per run and airport, how rows and mean delay moved since the previous run."""
    return reports.snapshot_run_drift(_runs(spark, root))


def real_vs_synthetic_gap(spark: SparkSession, root: str) -> DataFrame:
    """How far synthetic padding moves mean delay and delayed share, per run and airport."""
    return reports.real_vs_synthetic_gap(_runs(spark, root))


def audit_snapshot_scores(spark: SparkSession, root: str, follow_up: str | None = None) -> DataFrame:
    """Per run, rows whose stored scores or labels disagree with the rules.

    The disagreeing rows themselves, with the recomputed values beside
    them, are written to ``follow_up`` (default: a fresh folder in the
    shared work folder) for follow-up.
    """
    runs = _runs(spark, root)
    reports.score_mismatches(runs).write.mode("overwrite").parquet(follow_up or job_folder(spark, "score_audit"))
    return reports.audit_snapshot_scores(runs)


def audit_snapshot_score_rows(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows whose scores disagree with the rules, for follow-up."""
    return reports.score_mismatches(_runs(spark, root))


def audit_synthetic_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per run, synthetic rows that break the jitter bounds."""
    return reports.audit_synthetic_bounds(_runs(spark, root))


def approx_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay percentiles per run and airport."""
    return reports.approx_delay_percentiles(_runs(spark, root))


def delay_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest stretch of consecutive delayed hours per run and airport."""
    return reports.delay_streaks(_runs(spark, root))


# What-if rule values: every point value doubled, the base doubled.
DOUBLED_RULES = DEFAULT_RULES.with_values(
    base=10,
    condition_points={"Thunderstorm": 90, "Snow": 70, "Rain": 50, "Drizzle": 30, "Fog": 36},
    wind_steps=((14.0, 60), (10.0, 36), (7.0, 16)),
    cloud_steps=((90, 20), (70, 10)),
)


RESCORE_SNAPSHOT_RULES_SQL = rescored_sql("curated_runs", DOUBLED_RULES) + """
SELECT run_ts, delay_bucket AS stored_bucket, new_delay_bucket AS new_bucket, count(*) AS rows
FROM scored GROUP BY ALL
"""


def rescore_snapshot_rules(spark: SparkSession, root: str, rules: ScoringRules = DOUBLED_RULES) -> DataFrame:
    """What-if: how stored delay buckets move when the runs are rescored under ``rules``."""
    return reports.rescore_bucket_changes(_runs(spark, root), rules)


def read_latest_snapshot(spark: SparkSession, root: str, run_ts: str | None = None) -> DataFrame:
    """All rows of the newest run (or of ``run_ts``), with run_ts and the 18 curated columns."""
    return reports.select_run(_runs(spark, root), run_ts)


def snapshot_run_overlap(spark: SparkSession, root: str) -> DataFrame:
    """About how many airport-hours each two runs share, and how many only one of them has."""
    return summaries.snapshot_run_overlap(_runs(spark, root))


def dashboard_extract(spark: SparkSession, root: str, size: int = 1000, seed: int = 0) -> DataFrame:
    """A random extract of the latest run in which rare airports keep enough rows."""
    return balanced_extract(reports.select_run(_runs(spark, root)), size, seed)
