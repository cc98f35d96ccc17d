"""Jobs over the raw landing area: listing, parsing, quality checks and curation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import quality
from squall import schemas
from squall.operators.curate import conform, curate_landed, curate_landed_with_health, curate_payloads
from squall.operators.flatten import explode_hourly, flatten_hourly
from squall.operators.gap_filling import fill_missing_readings as estimate_missing
from squall.operators.latest import forecast_revisions as revisions
from squall.operators.latest import latest_reading_per_station_hour as latest_readings
from squall.operators import reports
from squall.operators.coverage import fetch_cadence_gaps as cadence_gaps
from squall.operators.coverage import station_coverage_gaps as coverage_gaps
from squall.operators.score import score_delays
from squall.operators.stations import assign_airport as match_stations
from squall.plans.workspace import Staged, job_folder
from squall.plans.scoring_sql import scoring_ctes
from squall.rules import DEFAULT_RULES
from squall.sources import landing, tables

# Accepted objects, by the same rule the curation uses.
LIST_RAW_FILES_SQL = """
SELECT object_path, size_bytes, last_modified
FROM landed_objects
WHERE lower(object_path) LIKE '%.json' AND size_bytes > 0
"""

COUNT_RAW_FILES_SQL = """
SELECT count(*) AS total_objects,
       count(*) FILTER (WHERE lower(object_path) LIKE '%.json' AND size_bytes > 0) AS accepted_files,
       count(*) FILTER (WHERE lower(object_path) NOT LIKE '%.json') AS wrong_name,
       count(*) FILTER (WHERE lower(object_path) LIKE '%.json' AND size_bytes <= 0) AS empty_files,
       count(*) FILTER (WHERE lower(object_path) LIKE '%.json' AND size_bytes > 0) > 0 AS has_input
FROM landed_objects
"""

# Objects written more than an hour after the fetch second in their name.
LATE_LANDED_OBJECTS_SQL = """
WITH named AS (
  SELECT object_path, last_modified,
         regexp_extract(regexp_extract(object_path, '[^/]*$'), '^([A-Za-z]+)_([0-9]{8}_[0-9]{6})\\.[jJ][sS][oO][nN]$', 1) AS code,
         try_strptime(regexp_extract(regexp_extract(object_path, '[^/]*$'), '^([A-Za-z]+)_([0-9]{8}_[0-9]{6})\\.[jJ][sS][oO][nN]$', 2), '%Y%m%d_%H%M%S') AS stamp
  FROM landed_objects
  WHERE lower(object_path) LIKE '%.json' AND size_bytes > 0
)
SELECT object_path, code AS airport_code, timezone('UTC', stamp) AS fetched_at, last_modified,
       CAST(floor((epoch_us(last_modified) - epoch_us(timezone('UTC', stamp))) / 1000000) AS BIGINT) AS lateness_seconds
FROM named
WHERE code <> '' AND stamp IS NOT NULL
  AND epoch_us(last_modified) - epoch_us(timezone('UTC', stamp)) > 3600000000
"""


# Accepted objects sharing an exact body: one row per body.
DUPLICATE_PAYLOAD_OBJECTS_SQL = """
WITH acc AS (
  SELECT object_path, last_modified, size_bytes, body FROM landed_objects
  WHERE lower(object_path) LIKE '%.json' AND size_bytes > 0),
grouped AS (
  SELECT count(*) AS copies, arg_min(object_path, (last_modified, object_path)) AS first_path,
         list(object_path ORDER BY object_path) AS paths, any_value(size_bytes) AS size_bytes
  FROM acc GROUP BY body HAVING count(*) > 1)
SELECT first_path, copies, list_filter(paths, lambda p: p <> first_path) AS other_paths, size_bytes
FROM grouped
"""

# The same groups, one row per copy.
DUPLICATE_PAYLOAD_COPIES_SQL = """
WITH acc AS (
  SELECT object_path, last_modified, size_bytes, body FROM landed_objects
  WHERE lower(object_path) LIKE '%.json' AND size_bytes > 0),
grouped AS (
  SELECT body, count(*) AS copies, arg_min(object_path, (last_modified, object_path)) AS first_path
  FROM acc GROUP BY body HAVING count(*) > 1)
SELECT g.first_path, g.copies, a.object_path, a.size_bytes
FROM acc a JOIN grouped g ON a.body = g.body
"""


def _json_number(doc: str, path: str) -> str:
    """A JSON number read as a double; NULL for anything else (as a declared double field)."""
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string({doc}, '{path}') AS DOUBLE) END")


def _json_integer(doc: str, path: str, sql_type: str = "INTEGER") -> str:
    """A JSON integer literal that fits ``sql_type``; NULL for 87.5, 88.0, text or anything else."""
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS {sql_type}) END")


def _json_text(doc: str, path: str) -> str:
    """A JSON string's text; another non-null value as its JSON text (as a declared string field)."""
    return (f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') "
            f"WHEN json_type({doc}, '{path}') <> 'NULL' THEN CAST(json_extract({doc}, '{path}') AS VARCHAR) END")


# Accepted objects, their first JSON document (a body may hold one per line),
# and one flat row per hourly element of every readable document.
FLAT_HOURLY_CTES = f"""
acc AS (
  SELECT object_path, last_modified, body FROM landed_objects
  WHERE lower(object_path) LIKE '%.json' AND size_bytes > 0),
docs AS (
  SELECT object_path, last_modified,
         CASE WHEN json_valid(body) THEN body
              WHEN json_valid(split_part(body, chr(10), 1)) THEN split_part(body, chr(10), 1) END AS doc
  FROM acc),
readable AS (SELECT * FROM docs WHERE json_type(doc) = 'OBJECT'),
elems AS (
  SELECT object_path, last_modified, doc,
         UNNEST(range(CASE WHEN json_type(doc, '$.hourly') = 'ARRAY'
                           THEN CAST(json_array_length(doc, '$.hourly') AS BIGINT) ELSE 0 END)) AS pos
  FROM readable),
elem AS (SELECT *, json_extract(doc, '$.hourly[' || pos || ']') AS h FROM elems),
flat AS (
  SELECT object_path, last_modified, CAST(pos AS INTEGER) AS position,
         {_json_number('doc', '$.lat')} AS lat, {_json_number('doc', '$.lon')} AS lon,
         {_json_text('doc', '$.timezone')} AS timezone,
         to_timestamp({_json_integer('h', '$.dt', 'BIGINT')}) AS obs_time_utc,
         {_json_number('h', '$.temp')} AS temp_c, {_json_number('h', '$.feels_like')} AS feels_like_c,
         {_json_integer('h', '$.humidity')} AS humidity, {_json_number('h', '$.wind_speed')} AS wind_speed,
         {_json_integer('h', '$.clouds')} AS clouds,
         {_json_text('h', '$.weather[0].main')} AS weather_main,
         {_json_text('h', '$.weather[0].description')} AS weather_description
  FROM elem),
matched AS (
  SELECT f.*, coalesce(s.airport_code, 'UNK') AS airport_code
  FROM flat f LEFT JOIN stations s ON f.lat = s.lat AND f.lon = s.lon)"""

FLATTEN_HOURLY_SQL = "WITH" + FLAT_HOURLY_CTES + """
SELECT object_path, position, lat, lon, timezone, obs_time_utc, temp_c, feels_like_c, humidity, wind_speed, clouds,
       weather_main, weather_description
FROM flat
"""

SCORED_LANDING_CTES = "WITH" + FLAT_HOURLY_CTES + ", " + ", ".join(scoring_ctes("matched", DEFAULT_RULES))

SCORE_HOURLY_SQL = SCORED_LANDING_CTES + """
SELECT object_path, position, airport_code, noise, new_severity_score AS severity_score,
       new_delay_minutes AS delay_minutes, new_is_delayed AS is_delayed, new_delay_bucket AS delay_bucket
FROM scored
"""

_CURATED_SELECT = """
SELECT lat, lon, timezone, temp_c, feels_like_c, humidity, wind_speed, clouds, weather_main, weather_description,
       obs_time_utc, 'real_api' AS data_source, airport_code, new_severity_score AS severity_score,
       new_delay_minutes AS delay_minutes, new_is_delayed AS is_delayed, new_delay_bucket AS delay_bucket,
       'simulated' AS delay_source
FROM scored
"""

CURATE_LANDED_OBJECTS_SQL = SCORED_LANDING_CTES + _CURATED_SELECT

AIRPORT_DELAY_DASHBOARD_SQL = SCORED_LANDING_CTES + """, curated AS (""" + _CURATED_SELECT + """)
SELECT airport_code, count(*) AS rows, count(*) FILTER (WHERE is_delayed) AS delayed_rows,
       count(*) FILTER (WHERE delay_bucket = 'On-time') AS on_time,
       count(*) FILTER (WHERE delay_bucket = '15–29') AS b15_29,
       count(*) FILTER (WHERE delay_bucket = '30–59') AS b30_59,
       count(*) FILTER (WHERE delay_bucket = '60+') AS b60_plus,
       avg(delay_minutes) AS avg_delay, quantile_cont(delay_minutes, 0.5) AS median_delay,
       max(delay_minutes) AS max_delay
FROM curated GROUP BY airport_code
"""


READ_PAYLOADS_SQL = "WITH" + FLAT_HOURLY_CTES + """
SELECT object_path, json_type(doc) IS NOT DISTINCT FROM 'OBJECT' AS readable,
       CASE WHEN json_type(doc) = 'OBJECT' THEN """ + _json_number("doc", "$.lat") + """ END AS lat,
       CASE WHEN json_type(doc) = 'OBJECT' THEN """ + _json_number("doc", "$.lon") + """ END AS lon,
       CASE WHEN json_type(doc) = 'OBJECT' THEN """ + _json_text("doc", "$.timezone") + """ END AS timezone,
       CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.hourly') = 'ARRAY'
            THEN CAST(json_array_length(doc, '$.hourly') AS INTEGER) END AS hourly_count
FROM docs
"""

ASSIGN_AIRPORT_SQL = "WITH" + FLAT_HOURLY_CTES + """,
coords AS (SELECT object_path, """ + _json_number("doc", "$.lat") + """ AS lat, """ + _json_number("doc", "$.lon") + """ AS lon
           FROM readable)
SELECT c.object_path, c.lat, c.lon, coalesce(s.airport_code, 'UNK') AS airport_code
FROM coords c LEFT JOIN stations s ON c.lat = s.lat AND c.lon = s.lon
"""

UNMATCHED_COORDINATES_SQL = "WITH" + FLAT_HOURLY_CTES + """,
coords AS (SELECT """ + _json_number("doc", "$.lat") + """ AS lat, """ + _json_number("doc", "$.lon") + """ AS lon,
                  CASE WHEN json_type(doc, '$.hourly') = 'ARRAY' THEN json_array_length(doc, '$.hourly') ELSE 0 END AS n
           FROM readable)
SELECT c.lat, c.lon, count(*) AS objects, CAST(sum(c.n) AS BIGINT) AS hourly_rows
FROM coords c ANTI JOIN stations s ON c.lat = s.lat AND c.lon = s.lon
GROUP BY c.lat, c.lon
"""

CONDITION_VOCABULARY_SQL = "WITH" + FLAT_HOURLY_CTES + """
SELECT weather_main, weather_description, count(*) AS rows, count(DISTINCT object_path) AS objects,
       CASE weather_main WHEN 'Thunderstorm' THEN 45 WHEN 'Snow' THEN 35 WHEN 'Rain' THEN 25
                         WHEN 'Drizzle' THEN 15 WHEN 'Fog' THEN 18 ELSE 0 END AS condition_points
FROM flat GROUP BY weather_main, weather_description
"""

CURATED_ROWS_CTES = SCORED_LANDING_CTES + """, curated AS (
SELECT object_path, last_modified, position, lat, lon, timezone, temp_c, feels_like_c, humidity, wind_speed, clouds,
       weather_main, weather_description, obs_time_utc, airport_code, new_severity_score AS severity_score,
       new_delay_minutes AS delay_minutes, new_is_delayed AS is_delayed, new_delay_bucket AS delay_bucket
FROM scored)"""

# The same rows without their scores.
CURATED_READINGS_CTES = "WITH" + FLAT_HOURLY_CTES + """, curated AS (SELECT * FROM matched)"""

HOURLY_NULL_PROFILE_SQL = CURATED_READINGS_CTES + """
SELECT airport_code, count(*) AS rows, count(*) FILTER (WHERE temp_c IS NULL) AS null_temp,
       count(*) FILTER (WHERE feels_like_c IS NULL) AS null_feels_like, count(*) FILTER (WHERE humidity IS NULL) AS null_humidity,
       count(*) FILTER (WHERE wind_speed IS NULL) AS null_wind, count(*) FILTER (WHERE clouds IS NULL) AS null_clouds,
       count(*) FILTER (WHERE weather_main IS NULL) AS null_condition,
       count(*) FILTER (WHERE obs_time_utc IS NULL) AS null_obs_time
FROM curated GROUP BY airport_code
"""

STATION_HOUR_DUPLICATES_SQL = CURATED_ROWS_CTES + """
SELECT airport_code, obs_time_utc, count(*) AS rows,
       count(DISTINCT (temp_c, feels_like_c, humidity, wind_speed, clouds, weather_main, weather_description)) AS distinct_readings,
       max(delay_minutes) - min(delay_minutes) AS delay_spread
FROM curated GROUP BY airport_code, obs_time_utc HAVING count(*) > 1
"""

# One reading per airport-hour: latest fetch stamp (NULL last), then last write, path and position.
_LATEST_READINGS = CURATED_ROWS_CTES + r""", stamped AS (
  SELECT *, timezone('UTC', try_strptime(nullif(regexp_extract(regexp_extract(object_path, '[^/]*$'),
                                                                '([0-9]{8}_[0-9]{6})\.[^/.]+$', 1), ''),
                                          '%Y%m%d_%H%M%S')) AS fetched_at
  FROM curated WHERE obs_time_utc IS NOT NULL),
latest AS (
  SELECT * FROM stamped
  QUALIFY row_number() OVER (PARTITION BY airport_code, obs_time_utc
                             ORDER BY fetched_at DESC NULLS LAST, last_modified DESC, object_path DESC, position DESC) = 1)"""

LATEST_READING_PER_STATION_HOUR_SQL = _LATEST_READINGS + """
SELECT airport_code, obs_time_utc, fetched_at, temp_c, feels_like_c, humidity, wind_speed, clouds, weather_main,
       weather_description, severity_score, delay_minutes, is_delayed, delay_bucket
FROM latest
"""

DAILY_STATION_WEATHER_SQL = _LATEST_READINGS + """,
days AS (SELECT *, CAST(timezone('UTC', obs_time_utc) AS DATE) AS day FROM latest WHERE airport_code <> 'UNK'),
mains AS (
  SELECT airport_code, day, weather_main, count(*) AS n FROM days WHERE weather_main IS NOT NULL
  GROUP BY airport_code, day, weather_main
  QUALIFY row_number() OVER (PARTITION BY airport_code, day ORDER BY n DESC, weather_main) = 1)
SELECT d.airport_code, d.day, count(*) AS hours, min(d.temp_c) AS min_temp, max(d.temp_c) AS max_temp,
       max(d.wind_speed) AS max_wind,
       count(*) FILTER (WHERE d.weather_main IN ('Rain', 'Drizzle', 'Snow', 'Thunderstorm')) AS wet_hours,
       any_value(m.weather_main) AS main_condition, count(*) FILTER (WHERE d.is_delayed) AS delayed_hours
FROM days d LEFT JOIN mains m ON d.airport_code = m.airport_code AND d.day = m.day
GROUP BY d.airport_code, d.day
"""


QUARANTINE_UNPARSEABLE_OBJECTS_SQL = """
WITH acc AS (
  SELECT object_path, size_bytes, last_modified, body FROM landed_objects
  WHERE lower(object_path) LIKE '%.json' AND size_bytes > 0),
docs AS (
  SELECT *, CASE WHEN json_valid(body) THEN body
                 WHEN json_valid(split_part(body, chr(10), 1)) THEN split_part(body, chr(10), 1) END AS doc
  FROM acc)
SELECT object_path, size_bytes, last_modified, substr(body, 1, 200) AS prefix
FROM docs WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
"""

# Calendar hours 0..8783 of 2024 covered per station; gaps between covered hours,
# with sentinel hours -1 and 8784 so leading, trailing and total gaps are ordinary gaps.
STATION_COVERAGE_GAPS_SQL = CURATED_READINGS_CTES + """,
covered AS (
  SELECT DISTINCT airport_code,
         CAST(floor((epoch(obs_time_utc) - epoch(TIMESTAMPTZ '2024-01-01 00:00:00+00')) / 3600) AS BIGINT) AS h
  FROM curated WHERE airport_code <> 'UNK'),
marks AS (
  SELECT airport_code, h FROM covered WHERE h >= 0 AND h < 8784
  UNION ALL SELECT airport_code, -1 FROM stations
  UNION ALL SELECT airport_code, 8784 FROM stations),
gaps AS (
  SELECT airport_code, lead(h) OVER (PARTITION BY airport_code ORDER BY h) - h - 1 AS gap, h + 1 AS gap_h
  FROM marks QUALIFY lead(h) OVER (PARTITION BY airport_code ORDER BY h) IS NOT NULL),
summary AS (
  SELECT airport_code, max(gap) AS longest, arg_min(gap_h, (-gap, gap_h)) AS start_h, sum(gap) AS missing
  FROM gaps GROUP BY airport_code)
SELECT airport_code, CAST(8784 - missing AS BIGINT) AS covered_hours, CAST(missing AS BIGINT) AS missing_hours,
       CAST(longest AS BIGINT) AS longest_gap_hours,
       CASE WHEN longest > 0 THEN TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_hours(start_h) END AS gap_start
FROM summary
"""

# Every reading against the final (latest-fetch) reading of its airport-hour, by lead time.
FORECAST_REVISIONS_SQL = _LATEST_READINGS + """,
compared AS (
  SELECT s.airport_code, s.obs_time_utc, s.fetched_at, s.temp_c, s.wind_speed, s.weather_main,
         (s.temp_c, s.feels_like_c, s.humidity, s.wind_speed, s.clouds, s.weather_main, s.weather_description)
           IS DISTINCT FROM (l.temp_c, l.feels_like_c, l.humidity, l.wind_speed, l.clouds, l.weather_main,
                             l.weather_description) AS revised,
         abs(s.temp_c - l.temp_c) AS temp_change, abs(s.wind_speed - l.wind_speed) AS wind_change,
         s.weather_main IS DISTINCT FROM l.weather_main AS condition_changed
  FROM stamped s JOIN latest l ON s.airport_code = l.airport_code AND s.obs_time_utc = l.obs_time_utc
  WHERE s.fetched_at IS NOT NULL)
SELECT airport_code,
       CAST(floor((epoch_us(obs_time_utc) - epoch_us(fetched_at)) / 3600000000) AS INTEGER) AS lead_hours,
       count(*) AS readings, count(*) FILTER (WHERE revised) AS revised_readings,
       avg(temp_change) AS avg_temp_change, max(temp_change) AS max_temp_change,
       avg(wind_change) AS avg_wind_change, count(*) FILTER (WHERE condition_changed) AS condition_changes
FROM compared GROUP BY ALL
"""

# Hourly fields that break the schema or the percentage ranges, with their JSON text.
HOURLY_FIELD_VIOLATIONS_SQL = "WITH" + FLAT_HOURLY_CTES + """,
checks AS (
  SELECT object_path, CAST(pos AS INTEGER) AS position, f.field,
         CASE WHEN json_type(h, '$.' || f.field) IN ('NULL') OR json_type(h, '$.' || f.field) IS NULL THEN NULL
              WHEN json_type(h, '$.' || f.field) = 'VARCHAR' THEN json_extract_string(h, '$.' || f.field)
              ELSE CAST(json_extract(h, '$.' || f.field) AS VARCHAR) END AS raw_value,
         json_type(h, '$.' || f.field) AS t
  FROM elem, (VALUES ('humidity'), ('clouds'), ('wind_speed'), ('dt')) AS f(field))
SELECT object_path, position, field, raw_value FROM checks
WHERE (field IN ('humidity', 'clouds') AND raw_value IS NOT NULL
       AND (t NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(raw_value AS HUGEINT) NOT BETWEEN 0 AND 100))
   OR (field = 'wind_speed' AND raw_value IS NOT NULL AND TRY_CAST(raw_value AS DOUBLE) < 0)
   OR (field = 'dt' AND raw_value IS NULL)
"""

HOURLY_DELAY_COUNTS_SQL = CURATED_ROWS_CTES + """
SELECT airport_code, obs_time_utc, count(*) AS rows, count(*) FILTER (WHERE is_delayed) AS delayed_rows,
       CAST(sum(delay_minutes) AS BIGINT) AS total_delay
FROM curated WHERE obs_time_utc IS NOT NULL GROUP BY airport_code, obs_time_utc
"""


def _landed(spark, root):
    return tables.landed_objects(spark, root)


def list_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """The landing objects the curation accepts as payload files."""
    return landing.list_raw_files(_landed(spark, root))


def count_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Object counts by acceptance, and whether the landing area has any input."""
    return landing.count_raw_files(_landed(spark, root))


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted object read as one JSON document with the declared schema."""
    return landing.read_payloads(_landed(spark, root))


def quarantine_unparseable_objects(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Set aside accepted objects whose body is not a readable JSON object, and curate the rest.

    The quarantine table and the curated rows of the remaining objects are
    written under ``work`` (default: a fresh folder in the shared work
    folder); the quarantine table is returned.
    """
    work = work or job_folder(spark, "quarantine")
    quarantined, _ = quarantine_and_curate(spark, _landed(spark, root), tables.stations(spark, root),
                                           f"{work}/quarantine", f"{work}/curated")
    return quarantined


def late_landed_objects(spark: SparkSession, root: str) -> DataFrame:
    """Accepted objects written more than an hour after their fetch second."""
    return quality.late_landed_objects(_landed(spark, root))


def duplicate_payload_objects(spark: SparkSession, root: str) -> DataFrame:
    """Accepted objects holding byte-identical bodies, such as backfill copies."""
    return quality.duplicate_payload_objects(_landed(spark, root))


def duplicate_payload_copies(spark: SparkSession, root: str) -> DataFrame:
    """One row per accepted object whose body is repeated, with its group's first path and size."""
    return quality.duplicate_payload_copies(_landed(spark, root))


def hourly_field_violations(spark: SparkSession, root: str) -> DataFrame:
    """Hourly fields that break the declared schema or the percentage ranges."""
    return quality.hourly_field_violations(_landed(spark, root))


def _flat(spark, root) -> DataFrame:
    return flatten_hourly(explode_hourly(landing.payload_documents(_landed(spark, root))))


def flatten_hourly_rows(spark: SparkSession, root: str) -> DataFrame:
    """One flat row per hourly element of every readable payload."""
    return _flat(spark, root).select(
        "object_path", F.col("position").cast("int").alias("position"), "lat", "lon", "timezone",
        "obs_time_utc", "temp_c", "feels_like_c", "humidity", "wind_speed", "clouds",
        "weather_main", "weather_description")


def assign_airport(spark: SparkSession, root: str) -> DataFrame:
    """Each readable payload's station code from its exact coordinates (UNK otherwise)."""
    docs = landing.readable_payloads(_landed(spark, root)).select(
        "object_path", F.col("doc.lat").alias("lat"), F.col("doc.lon").alias("lon"))
    return match_stations(docs, tables.stations(spark, root)).select("object_path", "lat", "lon", "airport_code")


def score_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Noise, severity, simulated delay, flag and bucket for every hourly row."""
    rows = match_stations(_flat(spark, root), tables.stations(spark, root))
    return score_delays(rows, keep_noise=True).select(
        "object_path", F.col("position").cast("int").alias("position"), "airport_code", "noise",
        "severity_score", "delay_minutes", "is_delayed", "delay_bucket")


def unmatched_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Payload coordinates that match no station, before their rows land in UNK."""
    return quality.unmatched_coordinates(landing.parsed_payloads(_landed(spark, root)),
                                         tables.stations(spark, root))


def condition_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Every weather condition and description as written, with its points."""
    return quality.condition_vocabulary(_flat(spark, root))


def _curated(spark, root, lineage=False) -> DataFrame:
    return curate_landed(_landed(spark, root), tables.stations(spark, root), lineage=lineage)


def curate_landed_objects(spark: SparkSession, root: str) -> DataFrame:
    """The landing area as real curated hourly rows with airport, severity and delay.

    The rows carry an observation (``landing_health``) that counts accepted
    and unreadable objects once the rows are computed.
    """
    rows, _health = curate_landed_with_health(_landed(spark, root), tables.stations(spark, root))
    return rows


def hourly_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per airport, how many real curated rows miss each measure."""
    return reports.hourly_null_profile(_curated(spark, root))


def station_hour_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Airport-hours that repeat among real curated rows, and whether the repeats agree."""
    return reports.station_hour_duplicates(_curated(spark, root))


def latest_reading_per_station_hour(spark: SparkSession, root: str) -> DataFrame:
    """One curated reading per airport and hour, from the most recent fetch."""
    return latest_readings(_curated(spark, root, lineage=True))


def fill_missing_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each measure of each latest reading, with an estimate from the station's other hours in place of gaps."""
    return estimate_missing(latest_readings(_curated(spark, root, lineage=True)))


def daily_station_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather per station from the latest reading of each hour."""
    return reports.daily_station_weather(latest_readings(_curated(spark, root, lineage=True)))


def forecast_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Per airport and lead time, how often later fetches revise a reading and by how much."""
    return revisions(_curated(spark, root, lineage=True))


def station_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the 2024 hours with no reading and the longest gap."""
    return coverage_gaps(_curated(spark, root), tables.stations(spark, root))


def fetch_cadence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the longest stretch without a fetch and the silence since the last, to find stopped polling."""
    return cadence_gaps(tables.landed_objects(spark, root), tables.stations(spark, root))


def approx_distinct_station_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per airport, an estimate of the distinct observed hours across all payloads."""
    return reports.approx_distinct_hours(_curated(spark, root))


def airport_delay_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """How simulated delays are distributed at each airport, over real curated rows."""
    return reports.delay_distribution(_curated(spark, root), by=("airport_code",))


def quarantine_and_curate(spark: SparkSession, landed: DataFrame, stations: DataFrame,
                          quarantine_path: str, curated_path: str) -> tuple[DataFrame, DataFrame]:
    """Set unreadable objects aside in their own table and curate the rest.

    The quarantine table keeps path, size, last write and the first 200
    characters of each unreadable body; the curated table gets the real
    rows of every readable object.  Bodies are parsed once for both.
    """
    start = F.when(~F.col("readable"), F.substring("body", 1, landing.PREFIX_CHARS))
    parsed = Staged(landing.parsed_payloads(landed).withColumn("prefix", start).drop("body"), "parsed_payloads")
    unreadable = parsed.rows.where(~F.col("readable")).select("object_path", "size_bytes", "last_modified", "prefix")
    unreadable.write.mode("overwrite").parquet(quarantine_path)
    conform(curate_payloads(parsed.rows, stations, lineage=False)).write.mode("overwrite").parquet(curated_path)
    parsed.drop()
    return spark.read.parquet(quarantine_path), spark.read.schema(schemas.CURATED).parquet(curated_path)
