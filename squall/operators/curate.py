"""Curate landed payloads into real curated hourly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from squall import schemas
from squall.operators.flatten import explode_hourly, flatten_hourly
from squall.operators.score import score_delays
from squall.operators.stations import assign_airport
from squall.rules import DEFAULT_RULES, DELAY_SOURCE, REAL_SOURCE, ScoringRules
from squall.sources.landing import payload_documents

# Columns that identify where a curated row came from; kept until conform().
LINEAGE = ("object_path", "size_bytes", "last_modified", "position")


def tag_provenance(df: DataFrame, data_source: str) -> DataFrame:
    """Constant provenance labels: where the row came from, and that delay is simulated."""
    return df.withColumns({"data_source": F.lit(data_source), "delay_source": F.lit(DELAY_SOURCE)})


def conform(df: DataFrame, schema=schemas.CURATED, keep=()) -> DataFrame:
    """Pick the curated columns by name, in serving order, with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
                     *[F.col(c) for c in keep])


def curate_payloads(payloads: DataFrame, stations: DataFrame,
                    rules: ScoringRules = DEFAULT_RULES, lineage: bool = True) -> DataFrame:
    """Parsed payloads -> curated rows (plus lineage columns when asked).

    Explode, flatten, match stations (broadcast), score and tag: all narrow
    transformations, so the whole curation is one pipelined stage with no
    shuffle of the payload side.
    """
    rows = flatten_hourly(explode_hourly(payloads))
    rows = assign_airport(rows, stations)
    rows = score_delays(rows, rules)
    rows = tag_provenance(rows, REAL_SOURCE)
    return conform(rows, keep=LINEAGE if lineage else ())


def curate_landed(landed: DataFrame, stations: DataFrame,
                  rules: ScoringRules = DEFAULT_RULES, lineage: bool = False) -> DataFrame:
    """Landing table -> real curated rows; unreadable objects give no rows."""
    return curate_payloads(payload_documents(landed), stations, rules, lineage=lineage)


def curate_landed_with_health(landed: DataFrame, stations: DataFrame, rules: ScoringRules = DEFAULT_RULES,
                              lineage: bool = False) -> tuple[DataFrame, Observation]:
    """Curated rows plus an observation of the objects behind them.

    The observation fills in when the rows are first computed: accepted
    objects, and those that gave no document (truncated or not JSON).
    """
    health = Observation("landing_health")
    parsed = payload_documents(landed).observe(
        health, F.count(F.lit(1)).alias("accepted_objects"),
        F.count_if(~F.col("readable")).alias("unreadable_objects"))
    return curate_payloads(parsed, stations, rules, lineage=lineage), health
