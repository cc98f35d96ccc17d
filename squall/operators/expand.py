"""Pad real curated rows with jittered, rescored synthetic copies, or cut them, to an exact size.

Everything here is keyed by a stable row identity (by default the object
path and array position of each hourly element), never by partition layout
or arrival order, so one seed always gives the same rows:

* which rows are kept or receive an extra copy is decided by a seeded hash
  of the row key, with an exact threshold found from a bounded histogram
  of the hash (no global sort, no single-partition limit);
* each jittered value is a hash of (seed, row key, copy number, column).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions.jitter import jitter_int, jitter_real, keyed_uniform
from squall.operators.curate import conform, tag_provenance
from squall.operators.score import score_delays
from squall.rules import DEFAULT_JITTER, DEFAULT_RULES, SYNTHETIC_SOURCE, JitterRules, ScoringRules

ROW_KEY = ("object_path", "position")
# A row with more copies than this spreads them over many tasks.
COPIES_PER_TASK_ROW = 4096
# Rows per partition aimed at when copies are spread out.
ROWS_PER_PARTITION = 1_000_000


def _rank_struct(df_hash: Column, key_cols) -> Column:
    return F.struct(df_hash.alias("h"), *[F.col(c) for c in key_cols])


def histogram_bits_for(n: int, rows_per_bucket: int = 50_000, low: int = 8, high: int = 20) -> int:
    """Bits of hash histogram that leave about ``rows_per_bucket`` rows per bucket (bounded)."""
    return max(low, min(high, math.ceil(math.log2(max(n, 1) / rows_per_bucket)) if n > rows_per_bucket else low))


def smallest_rows_flag(df: DataFrame, k: int, n: int, salt: int, key_cols=ROW_KEY,
                       histogram_bits: int | None = None) -> Column:
    """A Column that is true for exactly the ``k`` rows with the smallest (hash, key).

    The hash is seeded by ``salt``.  A histogram over the top
    ``histogram_bits`` bits of the hash (at most 2^bits small rows, sized
    from ``n`` by default) locates the bucket holding the k-th row; only
    that one bucket is sorted to find the exact boundary row, which is then
    compared as a struct literal, so no join and no global ordering is
    needed.
    """
    if k <= 0:
        return F.lit(False)
    if k >= n:
        return F.lit(True)
    if histogram_bits is None:
        histogram_bits = histogram_bits_for(n)
    h = F.xxhash64(F.lit(int(salt)), *[F.col(c) for c in key_cols])
    bucket = F.shiftright(h, 64 - histogram_bits)
    hist = (df.select(bucket.alias("b")).groupBy("b").count().orderBy("b").collect())
    seen = 0
    boundary, need = None, 0
    for row in hist:
        if seen + row["count"] >= k:
            boundary, need = row["b"], k - seen
            break
        seen += row["count"]
    # Top-``need`` of one bucket (a per-task top-k and a merge), then its largest.
    edge = (df.where(bucket == F.lit(boundary))
            .select(_rank_struct(h, key_cols).alias("s"))
            .orderBy("s").limit(need).agg(F.max("s").alias("s")).first()["s"])
    literal = F.struct(F.lit(edge["h"]).alias("h"),
                       *[F.lit(edge[c]).cast(df.schema[c].dataType).alias(c) for c in key_cols])
    return _rank_struct(h, key_cols) <= literal


def jitter_copy(df: DataFrame, seed: int, key_cols=ROW_KEY, rules: JitterRules = DEFAULT_JITTER) -> DataFrame:
    """Jitter the five measures of each copy; every column draws its own uniform value."""
    key = F.struct(*[F.col(c) for c in key_cols])

    def u(name):
        return keyed_uniform(seed, key, F.col("rep_id"), name)
    return df.withColumns({
        "temp_c": jitter_real("temp_c", rules.temp_width, u("temp_c")),
        "feels_like_c": jitter_real("feels_like_c", rules.feels_like_width, u("feels_like_c")),
        "humidity": jitter_int("humidity", rules.humidity_width, u("humidity"),
                               rules.percent_low, rules.percent_high),
        "wind_speed": jitter_real("wind_speed", rules.wind_width, u("wind_speed"), low=rules.wind_low),
        "clouds": jitter_int("clouds", rules.clouds_width, u("clouds"), rules.percent_low, rules.percent_high),
    })


def replicate(df: DataFrame, copies: Column, max_copies: int, total_copies: int) -> DataFrame:
    """Emit each row ``copies`` times with ``rep_id`` = 1..copies (0 copies: no row).

    Copies come from a generator, not a cross join.  Once rows have several
    copies, they are first cut into chunks that are spread round-robin over
    enough partitions for the total, so tasks produce even and bounded
    shares; the rows moved are fewer than the copies made of them.
    """
    with_n = df.withColumn("_copies", copies).where(F.col("_copies") > 0)
    if max_copies <= 1:
        out = with_n.withColumn("rep_id", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        return out.drop("_copies")
    size = COPIES_PER_TASK_ROW
    chunks = F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / F.lit(size)).cast("int"))
    parts = max(with_n.sparkSession.sparkContext.defaultParallelism,
                -(-total_copies // ROWS_PER_PARTITION))
    spread = with_n.withColumn("_chunk", F.explode(chunks)).repartition(parts)
    lo = F.col("_chunk") * F.lit(size) + F.lit(1)
    hi = F.least(F.col("_copies"), (F.col("_chunk") + F.lit(1)) * F.lit(size))
    return spread.withColumn("rep_id", F.explode(F.sequence(lo, hi))).drop("_copies", "_chunk")


def synthesize(real: DataFrame, copies: Column, max_copies: int, total_copies: int, seed: int,
               key_cols=ROW_KEY, jitter: JitterRules = DEFAULT_JITTER,
               rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Jittered, tagged and rescored copies of real rows."""
    reps = replicate(real, copies, max_copies, total_copies)
    jittered = jitter_copy(reps, seed, key_cols, jitter)
    scored = score_delays(jittered.drop("severity_score", "delay_minutes", "is_delayed", "delay_bucket"), rules)
    return tag_provenance(scored, SYNTHETIC_SOURCE)


def expand_to_target(real: DataFrame, target: int, seed: int = 0, n: int | None = None,
                     key_cols=ROW_KEY, jitter: JitterRules = DEFAULT_JITTER,
                     rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Exactly ``target`` rows: all real rows plus synthetic copies, or ``target`` real rows.

    ``real`` must carry the unique ``key_cols``.  With n real rows and
    target T: n = 0 gives no rows; n >= T keeps the T rows with the smallest
    seeded key hash, unchanged; otherwise every real row is kept and gets
    floor((T-n)/n) copies, and the (T-n) mod n rows with the smallest hash
    one more.  Pass ``n`` when it is already known to skip a count.
    """
    if n is None:
        n = real.count()
    if n == 0:
        return conform(real.limit(0))
    if n >= target:
        keep = smallest_rows_flag(real, target, n, salt=seed, key_cols=key_cols)
        return conform(real.where(keep))
    full, rest = divmod(target - n, n)
    extra = smallest_rows_flag(real, rest, n, salt=seed + 1, key_cols=key_cols)
    copies = F.lit(full) + F.when(extra, F.lit(1)).otherwise(F.lit(0))
    synthetic = synthesize(real, copies, full + (1 if rest else 0), target - n, seed, key_cols, jitter, rules)
    return conform(real).unionByName(conform(synthetic))


def cap_rows(df: DataFrame, n: int, key_cols=ROW_KEY, seed: int = 0, total: int | None = None) -> DataFrame:
    """At most ``n`` rows, chosen repeatably by a seeded hash of the row key.

    Unlike ``limit(n)`` the survivors do not depend on partitioning or task
    timing, and no single-partition limit is planned.
    """
    total = df.count() if total is None else total
    return df.where(smallest_rows_flag(df, n, total, salt=seed, key_cols=key_cols))
