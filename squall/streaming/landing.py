"""Continuous landing of API responses with the batch naming and overwrite rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from squall.plans.responses import land_responses


def start_landing(responses: DataFrame, landing_root: str, checkpoint_path: str,
                  available_now: bool = True, processing_time: str | None = None,
                  granularity: str = "hour") -> StreamingQuery:
    """Land each micro-batch of responses into the landing table at ``landing_root``.

    A clash with an object from an earlier batch resolves as in the batch
    landing (later receive time, then larger id).  The rule is
    deterministic, so a batch replayed after a failure lands the same
    objects again.  The landing table is partitioned by receive hour, so a
    micro-batch rewrites only the hours it touches.
    """
    writer = (responses.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda b, _i: land_responses(b, landing_root, granularity)))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start()
