"""A keyed table on any Hadoop filesystem, merged by a deterministic winner rule.

A merge unions the incoming rows with the stored rows of the partitions
they touch, keeps one winner per key (``max_by`` over an ordering struct,
with partial aggregation), and replaces only those partitions, all in one
step (see ``versions``).  The rule is deterministic, so merging the same rows
again, or the same rows in other batches and orders, gives the same table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators.latest import keep_winners
from squall.sources import versions


def read_keyed(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The stored table at ``root``, or None when nothing has been written yet."""
    folders = list(versions.partitions(spark, root).values())
    return versions.read(spark, root, folders, schema) if folders else None


def merge_keyed(incoming: DataFrame, root: str, keys: list[str], order: Column,
                partition_col: str, partition_expr: Column | None = None) -> int:
    """Merge ``incoming`` into the table at ``root``; returns the number of touched partitions.

    ``order`` must be computable from stored columns; the row with the
    largest ``order`` per key wins.  ``partition_col`` (derived from the key
    by ``partition_expr`` when given) limits the rewrite to the partitions
    the batch touches.  The output is rebalanced on the partition column,
    so adaptive execution writes few, reasonably sized files per touched
    partition (splitting a large partition, merging small ones) instead of
    one file per task and partition.  The batch is persisted because it is
    read twice (touched partitions, then the merge).
    """
    spark = incoming.sparkSession
    if partition_expr is not None:
        incoming = incoming.withColumn(partition_col, partition_expr)
    columns = incoming.columns
    incoming = incoming.persist(StorageLevel.MEMORY_AND_DISK)
    touched = [r[0] for r in incoming.select(partition_col).distinct().collect()]
    if not touched:
        incoming.unpersist()
        return 0
    # The batch's schema fixes the stored types, partition column included,
    # so partition values are never reinterpreted by type inference.
    stored = read_keyed(spark, root, schema=incoming.schema)
    rows = incoming
    if stored is not None:
        stored = stored.where(F.col(partition_col).isin(touched)).select(*columns)
        rows = stored.unionByName(incoming)
    ordered = rows.withColumn("_order", order)
    merged = keep_winners(ordered, keys, F.col("_order"), [c for c in columns] + ["_order"]).drop("_order")
    version = versions.new_version(root)
    merged.select(*columns).hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(version)
    versions.publish(spark, root, version)
    incoming.unpersist()
    return len(touched)
