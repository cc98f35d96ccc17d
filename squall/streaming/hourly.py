"""Per-airport, per-hour delay counts kept current as payloads stream in, late ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squall.functions.utc import utc_month
from squall.sources import keyed

KEYS = ["airport_code", "obs_time_utc"]
COLUMNS = KEYS + ["rows", "delayed_rows", "total_delay"]


def hourly_delay_counts(curated: DataFrame) -> DataFrame:
    """rows, delayed rows and total delay per (airport, hour); NULL hours are dropped.

    No watermark: an object arriving late, however old its hour, still
    updates that hour.  The state holds one small row per (airport, hour).
    """
    return (curated.where(F.col("obs_time_utc").isNotNull())
            .groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("is_delayed")).alias("delayed_rows"),
                 F.sum("delay_minutes").cast("bigint").alias("total_delay")))


def merge_hourly_updates(batch: DataFrame, batch_id: int, table_root: str) -> None:
    """Merge one micro-batch of updated totals; the newest batch wins per key.

    A replayed batch carries the same id and totals, so replaying it
    changes nothing.
    """
    rows = batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    keyed.merge_keyed(rows, table_root, KEYS, F.col("batch_id"), "obs_month",
                      utc_month("obs_time_utc"))


def start_hourly_delays(curated: DataFrame, table_root: str, checkpoint_path: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the keyed table at ``table_root`` current with the streaming totals."""
    writer = (hourly_delay_counts(curated).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda b, i: merge_hourly_updates(b, i, table_root)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()


def read_hourly_delays(spark: SparkSession, table_root: str) -> DataFrame:
    stored = keyed.read_keyed(spark, table_root)
    if stored is None:
        return spark.createDataFrame([], "airport_code string, obs_time_utc timestamp, rows bigint, "
                                         "delayed_rows bigint, total_delay bigint")
    return stored.select(*COLUMNS)
