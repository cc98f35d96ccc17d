"""Compare a landing area with the API responses it was filled from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions.naming import RAW_PREFIX
from squall.operators.responses import SUCCESS, distinct_responses, landable_responses, landing_order


def reconcile_landing(responses: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per landed object and per successful response without one, with its ``state``.

    An object is 'landed' when its size and MD5 (if known) fit the body of its response, 'altered' when
    they do not, and 'unknown' without a successful response.  A response that no object carries is
    'missing'.  Bodies are measured where they are read and never shuffled.
    """
    body = F.col("body")
    wanted = distinct_responses(
        responses.where((F.col("status_code") == SUCCESS) & body.isNotNull())
        .select("response_id", "airport_code", "received_at", F.octet_length(body).alias("_size"),
                F.md5(body.cast("binary")).alias("_md5")))
    found = objects.select("object_path", "response_id", "size_bytes", "content_md5")
    altered = ((F.col("size_bytes") != F.col("_size"))
               | F.coalesce(F.lower("content_md5") != F.col("_md5"), F.lit(False)))
    state = (F.when(F.col("object_path").isNull(), "missing").when(F.col("_size").isNull(), "unknown")
             .when(altered, "altered").otherwise("landed"))
    # Objects without an id match nothing, so they stay out of the join, where they would share one task.
    nameless = found.where(F.col("response_id").isNull())
    joined = (found.where(F.col("response_id").isNotNull()).join(wanted, "response_id", "full")
              .unionByName(nameless, allowMissingColumns=True))
    return joined.select("object_path", "response_id", state.alias("state"), "airport_code", "received_at")


def objects_to_restore(responses: DataFrame, objects: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Due objects that the listing lacks ('missing') or holds with another size or MD5 ('damaged').

    A due object is what landing the responses gives.  Which response it comes from is settled on sizes and
    checksums; only the bodies of objects to restore move.
    """
    named = landable_responses(responses, prefix)
    told = F.struct("response_id", F.octet_length("body").cast("bigint").alias("size"), F.md5(F.col("body").cast("binary")).alias("md5"))
    due = (named.select("object_path", landing_order().alias("order"), told.alias("due"))
           .groupBy("object_path").agg(F.max_by("due", "order").alias("due")))
    listed = objects.select("object_path", F.lit(True).alias("listed"), "size_bytes", F.lower("content_md5").alias("content_md5"))
    sound = F.col("size_bytes").eqNullSafe(F.col("due.size")) & F.coalesce(F.col("content_md5") == F.col("due.md5"), F.lit(True))
    state = F.when(F.col("listed").isNull(), "missing").when(~sound, "damaged")
    wanted = (due.join(listed, "object_path", "left").select("object_path", "due.response_id", state.alias("state"))
              .where("state is not null"))
    return (named.select("object_path", "response_id", "body").join(wanted, ["object_path", "response_id"])
            .dropDuplicates(["object_path"]))
