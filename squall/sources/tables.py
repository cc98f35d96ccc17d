"""Read the named tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from squall import schemas

_DECLARED = {
    "stations": schemas.STATIONS,
    "api_responses": schemas.API_RESPONSE,
    "landed_objects": schemas.LANDED_OBJECT,
    "curated_runs": schemas.SNAPSHOT,
    "flight_movements": schemas.FLIGHT_MOVEMENT,
    "response_objects": schemas.RESPONSE_OBJECT,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``.

    Known tables are read with their declared schema, so a scan that needs
    two columns reads two columns and the types never depend on inference.
    """
    reader = spark.read
    schema = _DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stations")


def landed_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_objects")


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def curated_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "curated_runs")


def flight_movements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_movements")


def response_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "response_objects")
