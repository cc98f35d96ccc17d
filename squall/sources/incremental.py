"""A curated table that follows its landing area by reading only the objects that have changed.

Each object is stored with the rows it gave and with one entry that tells which state of it was read, also when it
gave no rows.  A refresh compares these entries with the listing.  Rows of new and rewritten objects come in with
weight +1, what rewritten and vanished ones gave before goes out with weight -1, and the totals per airport move by
the weighted sums.  Rows, entries and totals are published in one step, so a reader sees the old table or the new
one, and a refresh that stops midway can simply be repeated.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall import schemas
from squall.functions.naming import fetch_stamp
from squall.functions.utc import utc_period
from squall.plans.workspace import Staged
from squall.sources import versions
from squall.sources.landing import accepted_objects

LOG = logging.getLogger("squall.refresh")

STATE = ["last_modified", "size_bytes"]
ROW_COLUMNS = ["object_path", "position", *schemas.CURATED_COLUMNS]
STORED = T.StructType([
    T.StructField("object_path", T.StringType()), T.StructField("last_modified", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()), T.StructField("position", T.IntegerType()), *schemas.CURATED.fields,
    T.StructField("part", T.StringType())])
#: The partition that holds the totals; others are named after the period in which their objects were fetched.
TOTALS = "totals"
TOTAL_SCHEMA = "airport_code string, total_rows bigint, total_delay bigint"


def _stored(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows, and the entries of objects: those without a position."""
    folders = [folder for part, folder in versions.partitions(spark, root).items() if part != TOTALS]
    return versions.read(spark, root, folders, STORED) if folders else spark.createDataFrame([], STORED)


def read_rows(spark: SparkSession, root: str) -> DataFrame:
    """The curated rows, each with its object and its index in the payload's hours."""
    return _stored(spark, root).where("position is not null").select(*ROW_COLUMNS)


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and their delay minutes per airport, kept current by each refresh."""
    folder = versions.partitions(spark, root).get(TOTALS)
    return spark.read.schema(TOTAL_SCHEMA).parquet(folder) if folder else spark.createDataFrame([], TOTAL_SCHEMA)


def changed_objects(listed: DataFrame, read_before: DataFrame) -> DataFrame:
    """``object_path`` and ``state`` ('new', 'rewritten' or 'gone') of objects that differ from when they were read."""
    now = listed.select("object_path", F.struct(*STATE).alias("now"))
    before = read_before.select("object_path", F.struct(*STATE).alias("before"))
    state = (F.when(F.col("before").isNull(), "new").when(F.col("now").isNull(), "gone")
             .when(~F.col("now").eqNullSafe(F.col("before")), "rewritten"))
    return now.join(before, "object_path", "full").select("object_path", state.alias("state")).where("state is not null")


def refresh(landed: DataFrame, root: str, curate: Callable[[DataFrame], DataFrame], granularity: str = "day") -> int:
    """Bring the table at ``root`` up to date with ``landed``; returns the number of objects that had changed.

    ``curate`` turns landed objects into curated rows with ``object_path`` and ``position``; it gets the new and
    rewritten ones only.  An object has changed if its last write or its size has.  Objects are stored by the UTC
    day (or month, or hour) in their names, and only periods with changes are written again.
    """
    spark, stored = landed.sparkSession, _stored(landed.sparkSession, root)
    part = F.coalesce(utc_period(fetch_stamp("object_path"), granularity), F.lit("unnamed")).alias("part")
    # Staged, their size is known, so that few changes are sent to the data and not the data to them.
    changes = Staged(changed_objects(accepted_objects(landed), stored.where("position is null"))
                     .withColumn("part", part), "changed_objects")
    touched = [row[0] for row in changes.rows.select("part").distinct().collect()]
    if not touched:
        changes.drop()
        return 0
    affected = stored.where(F.col("part").isin(touched))
    to_read = landed if stored.isEmpty() else landed.join(changes.rows.where("state <> 'gone'"), "object_path", "left_semi")
    fresh = Staged(curate(to_read).select(*ROW_COLUMNS), "fresh_rows")
    entries = accepted_objects(to_read).select("object_path", *STATE)
    kept = affected.join(changes.rows, "object_path", "left_anti")
    rows = (kept.unionByName(fresh.rows.withColumn("part", part), allowMissingColumns=True)
            .unionByName(entries.withColumn("part", part), allowMissingColumns=True))
    version = versions.new_version(root)
    rows.select(*STORED.names).hint("rebalance", "part").write.partitionBy("part").parquet(version)

    taken_back = affected.where("position is not null").join(changes.rows, "object_path", "left_semi")
    deltas = (fresh.rows.select("airport_code", "delay_minutes", F.lit(1).alias("weight"))
              .unionByName(taken_back.select("airport_code", "delay_minutes", F.lit(-1).alias("weight")))
              .groupBy("airport_code").agg(F.sum("weight").alias("total_rows"),
                                           F.sum(F.col("weight") * F.col("delay_minutes")).alias("total_delay")))
    totals = (read_totals(spark, root).unionByName(deltas).groupBy("airport_code")
              .agg(F.sum("total_rows").alias("total_rows"), F.sum("total_delay").alias("total_delay")).where("total_rows > 0"))
    totals.coalesce(1).write.parquet(f"{version}/part={TOTALS}")
    versions.publish(spark, root, version, emptied=[f"part={name}" for name in touched])
    LOG.info("%s: %s", root, {row.state: row["count"] for row in changes.rows.groupBy("state").count().collect()})
    count = changes.rows.count()
    changes.drop()
    fresh.drop()
    return count
