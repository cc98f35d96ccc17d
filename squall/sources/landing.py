"""The raw landing area: which objects are payload files, and reading them.

A landing area is modelled as a table with one row per stored object
(``object_path, size_bytes, last_modified, content_type, body``), whichever
store it was listed from.  Acceptance and parsing are column expressions over
that table, so listing, counting and parsing all run as ordinary scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall import schemas
from squall.functions.naming import accepted_object

# Characters of an unreadable body that are kept for a look at it.
PREFIX_CHARS = 200
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN}


def accepted_objects(landed: DataFrame) -> DataFrame:
    """Objects the curation accepts: '.json' in any letter case, more than zero bytes.

    Sub-folders and names starting with '_' are accepted like any other; the
    body is not looked at here.  ``size_bytes > 0`` reaches the Parquet scan
    as a pushed filter.
    """
    return landed.where(F.col("size_bytes") > 0).where(accepted_object())


def list_raw_files(landed: DataFrame) -> DataFrame:
    """One row per accepted object: its path, size and last write time."""
    return accepted_objects(landed).select("object_path", "size_bytes", "last_modified")


def count_raw_files(landed: DataFrame) -> DataFrame:
    """One row of object counts, and whether there is anything to curate.

    A single aggregation pass; the counts partition the table, so
    total_objects = accepted_files + wrong_name + empty_files.
    """
    is_json = F.lower(F.col("object_path")).endswith(".json")
    return landed.agg(
        F.count(F.lit(1)).alias("total_objects"),
        F.count_if(is_json & (F.col("size_bytes") > 0)).alias("accepted_files"),
        F.count_if(~is_json).alias("wrong_name"),
        F.count_if(is_json & (F.col("size_bytes") <= 0)).alias("empty_files"),
    ).withColumn("has_input", F.col("accepted_files") > 0)


def has_input(landed: DataFrame) -> bool:
    """True when at least one object is accepted (stops at the first one found)."""
    return not accepted_objects(landed).select("object_path").isEmpty()


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's parallelism when the scan yields fewer partitions.

    Parsing is the costly step and Parquet splits no finer than a row
    group, so a landing table stored in a few large row groups would be
    parsed by a few tasks.  Only then are the rows redistributed
    round-robin; a large table, already split into many scan tasks, is
    parsed where it is read, without a shuffle.
    """
    if df.isStreaming:
        return df
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def parse_document(body: Column, schema=schemas.PAYLOAD) -> Column:
    """Parse the first JSON document of a body with a declared schema."""
    return F.from_json(body, schema, PARSE_OPTIONS)


def readable_document(doc: Column, body: Column) -> Column:
    """True when a complete JSON object could be read from the body.

    A type mismatch inside a well-formed document (a fractional humidity)
    also marks the corrupt-record column, so only then is the body checked
    once more for being a JSON object; the second look is short-circuited
    for every clean document.
    """
    return (F.when(doc.isNull(), F.lit(False))
            .when(doc.getField(schemas.CORRUPT_COLUMN).isNull(), F.lit(True))
            .otherwise(F.json_object_keys(body).isNotNull()))


def parsed_payloads(landed: DataFrame) -> DataFrame:
    """Accepted objects with their parsed document ``doc`` and a ``readable`` flag.

    An unreadable body keeps its row, with ``doc`` NULL, so it can be counted
    and quarantined rather than silently lost.
    """
    # The parse is emitted by a one-element generator: the optimizer never
    # pushes a filter on generator output below the generator, so no later
    # filter (on coordinates, airports, hours) can copy the parse into the
    # scan; each body is parsed exactly once, whatever the query.
    parsed = (spread_for_parsing(accepted_objects(landed))
              .select("object_path", "size_bytes", "last_modified", "body",
                      F.explode(F.array(parse_document(F.col("body")))).alias("doc")))
    readable = readable_document(F.col("doc"), F.col("body"))
    return (parsed.withColumn("readable", readable)
            .withColumn("doc", F.when(F.col("readable"), F.col("doc"))))


def read_payloads(landed: DataFrame) -> DataFrame:
    """One row per accepted object: readable flag, coordinates and hourly element count."""
    p = parsed_payloads(landed)
    return p.select(
        "object_path", "readable",
        F.col("doc.lat").alias("lat"), F.col("doc.lon").alias("lon"),
        F.col("doc.timezone").alias("timezone"),
        F.size(F.col("doc.hourly")).alias("hourly_count"),
    ).withColumn("hourly_count", F.when(F.col("hourly_count") >= 0, F.col("hourly_count")))


def readable_payloads(landed: DataFrame) -> DataFrame:
    """Accepted objects whose body holds a readable document."""
    return parsed_payloads(landed).where(F.col("readable"))


def payload_documents(landed: DataFrame) -> DataFrame:
    """Accepted objects with ``doc`` (NULL when unreadable), unreadable ones kept.

    Downstream generators emit nothing for a NULL document, so curation
    needs no filter on ``readable`` and can still count the unreadable
    objects it passes over.
    """
    return parsed_payloads(landed)


def quarantine_unparseable(landed: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Accepted objects from which no JSON object can be read, with the start of the body."""
    return (parsed_payloads(landed).where(~F.col("readable"))
            .select("object_path", "size_bytes", "last_modified",
                    F.substring("body", 1, prefix_chars).alias("prefix")))
