"""Versioned snapshot runs of the curated table, each published whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall import schemas
from squall.operators.curate import conform
from squall.session import path_exists
from squall.sources import versions

LINEAGE_FOLDER = "lineage"


def write_snapshot(df: DataFrame, root: str, run_ts: str, lineage: DataFrame | None = None) -> None:
    """Publish the curated rows as run ``run_ts``, with the record of where they came from when given.

    Earlier runs are left untouched.  Writing a stamp again replaces that run and its lineage in one
    step, after all new rows are written; a job that fails before leaves the old run in place.
    """
    version = versions.new_version(root)
    conform(df).write.parquet(f"{version}/run_ts={run_ts}")
    if lineage is not None:
        lineage.write.parquet(f"{version}/{LINEAGE_FOLDER}/run_ts={run_ts}")
    versions.publish(df.sparkSession, root, version)


def write_snapshots(df: DataFrame, root: str) -> None:
    """Publish rows of many runs, replacing each of these runs as a whole and all in one step."""
    version = versions.new_version(root)
    df.select(*schemas.SNAPSHOT_COLUMNS).hint("rebalance", "run_ts").write.partitionBy("run_ts").parquet(version)
    versions.publish(df.sparkSession, root, version)


def latest_complete_run(spark: SparkSession, root: str) -> str | None:
    """The largest published run stamp."""
    return max(versions.partitions(spark, root), default=None)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All published runs under ``root``, with ``run_ts`` typed as a string."""
    folders = list(versions.partitions(spark, root).values())
    if not folders:
        return spark.createDataFrame([], schemas.SNAPSHOT)
    return versions.read(spark, root, folders, schemas.SNAPSHOT).select(*schemas.SNAPSHOT_COLUMNS)


def _run_folder(spark: SparkSession, root: str, run_ts: str) -> str:
    folder = versions.partitions(spark, root).get(run_ts)
    if folder is None:
        raise ValueError(f"there is no run {run_ts} under {root}")
    return folder


def read_snapshot(spark: SparkSession, root: str, run_ts: str | None = None) -> DataFrame:
    """One run: ``run_ts`` when given, else the latest published run (empty when there is none).

    A run that is asked for by name and missing is an error, not an empty run.
    """
    if run_ts is None:
        run_ts = latest_complete_run(spark, root)
    if run_ts is None:
        return spark.createDataFrame([], schemas.SNAPSHOT)
    # Only the run's own folder is listed and read, however many runs exist.
    rows = spark.read.schema(schemas.CURATED).parquet(_run_folder(spark, root, run_ts))
    return rows.select(F.lit(run_ts).alias("run_ts"), *schemas.CURATED_COLUMNS)


def read_lineage(spark: SparkSession, root: str, run_ts: str) -> DataFrame:
    """The landing objects that fed a run's real rows; an error for a run published without that record."""
    version, name = _run_folder(spark, root, run_ts).rsplit("/", 1)
    path = f"{version}/{LINEAGE_FOLDER}/{name}"
    if not path_exists(spark, path):
        raise ValueError(f"run {run_ts} under {root} was published without lineage")
    return spark.read.parquet(path).select(F.lit(run_ts).alias("run_ts"), "*")
