"""Declared schemas for every table the library reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

# One element of a payload's ``weather`` array; only the first is used.
WEATHER_CONDITION = T.StructType([
    T.StructField("main", T.StringType()),
    T.StructField("description", T.StringType()),
])

# One element of a payload's ``hourly`` array.  humidity and clouds are
# integers: a value not written as a JSON integer (87.5, 88.0, "88") parses
# as null while the element's other fields survive.
HOURLY_ELEMENT = T.StructType([
    T.StructField("dt", T.LongType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("feels_like", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("clouds", T.IntegerType()),
    T.StructField("weather", T.ArrayType(WEATHER_CONDITION)),
])

# The fields of a forecast payload the curation reads.  Declaring them keeps
# the parse cheap (unused blocks such as ``current`` are skipped) and makes a
# field absent from every file a NULL instead of an analysis error.
PAYLOAD = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("hourly", T.ArrayType(HOURLY_ELEMENT)),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

# The hourly elements as JSON text, for data-quality checks that must see a
# value as it was written.
PAYLOAD_TEXT = T.StructType([
    T.StructField("hourly", T.ArrayType(T.StringType())),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

# A landing area as a table: one row per stored object.
LANDED_OBJECT = T.StructType([
    T.StructField("object_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

# One HTTP response from the weather API.
API_RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("airport_code", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# One flight as flown; times are NULL where nothing was measured.
FLIGHT_MOVEMENT = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("aircraft_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("scheduled_departure", T.TimestampType()),
    T.StructField("actual_departure", T.TimestampType()),
    T.StructField("scheduled_arrival", T.TimestampType()),
    T.StructField("actual_arrival", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

# What a store's listing tells about the object that a response was landed as.
RESPONSE_OBJECT = T.StructType([
    T.StructField("object_path", T.StringType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content_md5", T.StringType()),
    T.StructField("last_modified", T.TimestampType()),
])

STATIONS = T.StructType([
    T.StructField("airport_code", T.StringType()),
    T.StructField("airport_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
])

# The curated (and serving) table: 18 columns, in serving order.
CURATED = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("feels_like_c", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("clouds", T.IntegerType()),
    T.StructField("weather_main", T.StringType()),
    T.StructField("weather_description", T.StringType()),
    T.StructField("obs_time_utc", T.TimestampType()),
    T.StructField("data_source", T.StringType()),
    T.StructField("airport_code", T.StringType()),
    T.StructField("severity_score", T.IntegerType()),
    T.StructField("delay_minutes", T.IntegerType()),
    T.StructField("is_delayed", T.BooleanType()),
    T.StructField("delay_bucket", T.StringType()),
    T.StructField("delay_source", T.StringType()),
])
CURATED_COLUMNS = [f.name for f in CURATED.fields]

# A snapshot row: the run stamp, then the curated columns.
SNAPSHOT = T.StructType([T.StructField("run_ts", T.StringType())] + list(CURATED.fields))
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]

# Serving-table DDL column list, in the serving order.
SERVING_DDL = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in CURATED.fields)
