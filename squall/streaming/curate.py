"""Continuous curation: landed objects in, real curated rows appended out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squall.operators.curate import curate_payloads
from squall.rules import DEFAULT_RULES, ScoringRules
from squall.sources.landing import parsed_payloads

HEALTH_METRICS = "landing_health"


def curate_stream(landing: DataFrame, stations: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Curated rows of a stream of landed objects, the same rows the batch curation gives.

    Each micro-batch reports, as observed metrics named ``landing_health``,
    how many accepted objects it saw and how many were unreadable.
    """
    parsed = parsed_payloads(landing).observe(
        HEALTH_METRICS, F.count(F.lit(1)).alias("accepted_objects"),
        F.count_if(~F.col("readable")).alias("unreadable_objects"))
    return curate_payloads(parsed, stations, rules, lineage=False)


def start_curation(landing: DataFrame, stations: DataFrame, output_path: str, checkpoint_path: str,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append curated rows to the Parquet table at ``output_path``, exactly once per object.

    The file sink commits each micro-batch through its own log and the
    checkpoint records the source files taken, so after a stop the query
    resumes where it left off.
    """
    writer = (curate_stream(landing, stations).writeStream.format("parquet")
              .option("path", output_path).option("checkpointLocation", checkpoint_path)
              .outputMode("append"))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()


def unreadable_counts(query: StreamingQuery) -> list[dict]:
    """Per recent micro-batch: accepted and unreadable object counts."""
    out = []
    for progress in query.recentProgress:
        metrics = progress.observedMetrics.get(HEALTH_METRICS) if progress.observedMetrics else None
        if metrics is not None:
            out.append({"batch": progress.batchId, **metrics.asDict()})
    return out
