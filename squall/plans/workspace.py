"""Where jobs that write keep their output when the caller names no location."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from squall.session import file_system, shared_dir


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the cluster's shared work folder."""
    return f"{shared_dir(spark)}/squall/{job}/{uuid.uuid4().hex}"


def utc_run_stamp(now: dt.datetime | None = None) -> str:
    """The run stamp yyyyMMdd_HHmmss of ``now`` (default: the current UTC time)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


class Staged:
    """Rows written once to the shared work folder, for a job that reads them several times.

    A lost executor costs a reread, and each read takes only the columns it needs.  ``drop`` removes
    the rows when the job no longer reads them.
    """

    def __init__(self, df: DataFrame, job: str):
        self.spark, self.path = df.sparkSession, job_folder(df.sparkSession, job)
        df.write.parquet(self.path)
        self.rows = self.spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        files, where = file_system(self.spark, self.path)
        files.delete(where, True)
