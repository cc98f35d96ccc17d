"""Streaming sources: landing objects and API responses arriving as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squall import schemas
from squall.sources.files import BINARY_FILE_SCHEMA, as_landing_rows


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed objects (the landing-table columns) as they arrive as Parquet files in ``folder``.

    Files are taken oldest first; the stream's checkpoint records which
    files were processed, so a restart neither repeats nor skips one.
    """
    reader = spark.readStream.schema(schemas.LANDED_OBJECT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def response_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Weather-API responses as they arrive as Parquet files in ``folder``."""
    reader = spark.readStream.schema(schemas.API_RESPONSE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def flight_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flights as they arrive as Parquet files in ``folder``, oldest file first."""
    reader = spark.readStream.schema(schemas.FLIGHT_MOVEMENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landing_folder_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw landing files as they arrive anywhere under ``root``, in the landing-table shape.

    Each new file becomes one row with its exact bytes; the checkpoint of
    the query that reads this stream records the files taken.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return as_landing_rows(reader.load(root), root)
