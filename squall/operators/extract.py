"""Random extracts of fixed size in which rare airports keep enough rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squall.operators.joins import BROADCAST_ROW_LIMIT


def airport_shares(rows: dict[str, int], size: int) -> dict[str, int]:
    """How many rows each airport keeps: as many as every other, or all it has, ``size`` together if there are as many."""
    if sum(rows.values()) <= size:
        return dict(rows)
    left, level, waiting = size, 0, sorted(rows.values())
    for at, most in enumerate(waiting):
        if (most - level) * (len(waiting) - at) > left:
            level += left // (len(waiting) - at)
            break
        left, level = left - (most - level) * (len(waiting) - at), most
    kept = {airport: min(level, most) for airport, most in rows.items()}
    larger = sorted(airport for airport, most in rows.items() if most > level)
    for airport in larger[:size - sum(kept.values())]:
        kept[airport] += 1
    return kept


def balanced_extract(rows: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """``size`` random rows (or all, if there are no more) with ``row_weight``, the rows that each stands for.

    Within an airport every row is equally likely to stay, and repeated rows each count.  The choice depends on the
    rows' values and the seed only.  Rows are drawn by hashes of their values and only those drawn are fetched, so
    what is shuffled is narrow.  Only row counts per airport reach the driver.
    """
    spark, columns = rows.sparkSession, rows.columns
    there = {r.airport_code: r["count"] for r in rows.groupBy("airport_code").count().collect()}
    kept = airport_shares(there, size)
    shares = spark.createDataFrame([(code, n, there[code] / n) for code, n in kept.items() if n],
                                   "airport_code string, _share bigint, row_weight double")
    # Hashes skip nulls, so which columns are null is hashed too.
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in columns))
    value = F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(*columns, nulls).alias("b"))
    known = rows.withColumn("_value", value)
    copies = known.groupBy("airport_code", "_value").count().select(
        "airport_code", "_value", F.explode(F.sequence(F.lit(1), "count")).alias("_copy"))
    draw = F.xxhash64(F.lit(seed), "_value", "_copy")
    place = F.row_number().over(Window.partitionBy("airport_code").orderBy(draw, "_value", "_copy"))
    # No airport keeps more than the whole extract, which lets Spark drop most rows before they are sorted.
    drawn = (copies.withColumn("_place", place).where(F.col("_place") <= size)
             .join(F.broadcast(shares), "airport_code").where(F.col("_place") <= F.col("_share"))
             .groupBy("_value", "row_weight").agg(F.count("*").alias("_times")))
    if size <= BROADCAST_ROW_LIMIT:
        drawn = F.broadcast(drawn)
    found = known.join(drawn, "_value").dropDuplicates(["_value"])
    return found.select("*", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))).select(*columns, "row_weight")
