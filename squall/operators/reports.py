"""Dashboard and audit reports over curated rows or snapshot runs.

Every report is a grouped aggregation whose partial (map-side) aggregates
are combined after the shuffle, so a hot airport or condition costs one
partial row per task rather than a hot reducer.  Windows run only over
already aggregated rows (one per group and hour), whose count is bounded by
the observation calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.utc import utc_date, utc_hour
from squall.operators.score import score_delays
from squall.rules import (
    BUCKET_15_29, BUCKET_30_59, BUCKET_60_PLUS, BUCKET_ON_TIME, DEFAULT_RULES, DELAY_SOURCE,
    REAL_SOURCE, SYNTHETIC_SOURCE, ScoringRules,
)

WET_CONDITIONS = ("Rain", "Drizzle", "Snow", "Thunderstorm")


def _share(part: Column, whole: Column) -> Column:
    """part / whole, NULL when whole is 0 or NULL."""
    return F.when(whole > 0, part.cast("double") / whole)


def distribution_measures() -> list[Column]:
    """Row, flag and bucket counts, mean, exact continuous median and maximum delay."""
    bucket = F.col("delay_bucket")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_delayed")).alias("delayed_rows"),
        F.count_if(bucket == BUCKET_ON_TIME).alias("on_time"),
        F.count_if(bucket == BUCKET_15_29).alias("b15_29"),
        F.count_if(bucket == BUCKET_30_59).alias("b30_59"),
        F.count_if(bucket == BUCKET_60_PLUS).alias("b60_plus"),
        F.avg("delay_minutes").alias("avg_delay"),
        # percentile keeps a value -> count map per group, so its memory is
        # bounded by the distinct delay values, not by the rows.
        F.percentile("delay_minutes", 0.5).alias("median_delay"),
        F.max("delay_minutes").alias("max_delay"),
    ]


def delay_distribution(df: DataFrame, by=("run_ts", "data_source", "airport_code")) -> DataFrame:
    """How simulated delays are distributed per group (default: run, source, airport)."""
    return df.groupBy(*by).agg(*distribution_measures())


def delay_by_condition(df: DataFrame) -> DataFrame:
    """Total delay minutes per run and exact weather condition, with each one's share of the run."""
    per = df.groupBy("run_ts", "weather_main").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("delay_minutes").cast("bigint").alias("total_delay"),
        F.count_if(F.col("is_delayed")).alias("delayed_rows"),
    )
    run_total = F.sum("total_delay").over(Window.partitionBy("run_ts"))
    return per.select(
        "run_ts", "weather_main", "rows", "total_delay",
        (F.col("total_delay") / F.col("rows")).alias("avg_delay"),
        "delayed_rows",
        _share(F.col("total_delay"), run_total).alias("share_of_run_delay"),
    )


def cumulative_delay_by_condition(df: DataFrame) -> DataFrame:
    """Hourly delay per run and condition, with the running total over time."""
    hourly = (df.where(F.col("obs_time_utc").isNotNull())
              .groupBy("run_ts", "weather_main", "obs_time_utc")
              .agg(F.count(F.lit(1)).alias("hour_rows"),
                   F.sum("delay_minutes").cast("bigint").alias("hour_delay")))
    running = (Window.partitionBy("run_ts", "weather_main").orderBy("obs_time_utc")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return hourly.withColumn("running_delay", F.sum("hour_delay").over(running).cast("bigint"))


def wind_band(wind: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Bands at the scoring thresholds: calm, 7-10, 10-14, 14+ (NaN too), unknown for NULL."""
    low, mid, high = sorted(t for t, _ in rules.wind_steps)
    return (F.when(wind.isNull(), F.lit("unknown"))
            .when(F.isnan(wind), F.lit(f"{high:g}+"))
            .when(wind < low, F.lit("calm"))
            .when(wind < mid, F.lit(f"{low:g}-{mid:g}"))
            .when(wind < high, F.lit(f"{mid:g}-{high:g}"))
            .otherwise(F.lit(f"{high:g}+")))


def wind_vs_delay(df: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Delay and severity by wind band per run."""
    return (df.withColumn("wind_band", wind_band(F.col("wind_speed"), rules))
            .groupBy("run_ts", "wind_band")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("delay_minutes").alias("avg_delay"),
                 F.avg("severity_score").alias("avg_severity"),
                 _share(F.count_if(F.col("is_delayed")), F.count(F.lit(1))).alias("delayed_share"),
                 F.avg("wind_speed").alias("avg_wind")))


def wind_delay_regression(df: DataFrame) -> DataFrame:
    """Least-squares line of delay on wind, and r^2, per run and data source.

    Built from population moments; slope, intercept and r2 are NULL when
    wind has no variance, r2 also when delay has none.
    """
    x, y = F.col("wind_speed"), F.col("delay_minutes").cast("double")
    moments = (df.where(x.isNotNull()).groupBy("run_ts", "data_source")
               .agg(F.count(F.lit(1)).alias("n"), F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
                    F.covar_pop(x, y).alias("cxy"), F.avg(x).alias("mx"), F.avg(y).alias("my")))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    return moments.select(
        "run_ts", "data_source", "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when((F.col("vx") > 0) & (F.col("vy") > 0),
               F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def airport_condition_delays(df: DataFrame) -> DataFrame:
    """Delay by airport and exact condition together, per run."""
    return df.groupBy("run_ts", "airport_code", "weather_main").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("delay_minutes").alias("avg_delay"),
        F.count_if(F.col("is_delayed")).alias("delayed_rows"),
        F.avg("severity_score").alias("avg_severity"),
    )


def daily_airport_summary(df: DataFrame) -> DataFrame:
    """Per run, airport and UTC day: rows, delays and weather extremes."""
    return (df.where(F.col("obs_time_utc").isNotNull())
            .withColumn("day", utc_date("obs_time_utc"))
            .groupBy("run_ts", "airport_code", "day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("data_source") == REAL_SOURCE).alias("real_rows"),
                 F.count_if(F.col("is_delayed")).alias("delayed_rows"),
                 F.sum("delay_minutes").cast("bigint").alias("total_delay"),
                 F.max("severity_score").alias("max_severity"),
                 F.min("temp_c").alias("min_temp"), F.max("temp_c").alias("max_temp"),
                 F.max("wind_speed").alias("max_wind")))


def delay_by_hour_of_day(df: DataFrame) -> DataFrame:
    """Mean delay and delayed share by UTC hour of day, per run and airport."""
    return (df.where(F.col("obs_time_utc").isNotNull())
            .withColumn("hour", utc_hour("obs_time_utc"))
            .groupBy("run_ts", "airport_code", "hour")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg("delay_minutes").alias("avg_delay"),
                 _share(F.count_if(F.col("is_delayed")), F.count(F.lit(1))).alias("delayed_share")))


def worst_hours_per_airport(df: DataFrame, k: int = 5) -> DataFrame:
    """The k hours with the highest delay per run and airport (ties: earlier hour first).

    The rank filter lets Spark cut each window partition to k rows before
    and after the shuffle (window group limit).
    """
    hours = (df.where(F.col("obs_time_utc").isNotNull())
             .groupBy("run_ts", "airport_code", "obs_time_utc")
             .agg(F.max("delay_minutes").alias("hour_delay"), F.count(F.lit(1)).alias("rows")))
    order = Window.partitionBy("run_ts", "airport_code").orderBy(F.desc("hour_delay"), F.asc("obs_time_utc"))
    return (hours.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("run_ts", "airport_code", F.col("rank").cast("int").alias("rank"),
                    "obs_time_utc", "hour_delay", "rows"))


def severity_histogram(df: DataFrame) -> DataFrame:
    """How often each severity score occurs per run, split by data source."""
    return df.groupBy("run_ts", "severity_score").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("data_source") == REAL_SOURCE).alias("real_rows"),
        F.count_if(F.col("data_source") == SYNTHETIC_SOURCE).alias("synthetic_rows"),
        F.avg("delay_minutes").alias("avg_delay"),
    )


def snapshot_run_inventory(df: DataFrame) -> DataFrame:
    """Rows, real and synthetic rows, airports and observation span per run."""
    per_airport = df.groupBy("run_ts", "airport_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("data_source") == REAL_SOURCE).alias("real_rows"),
        F.count_if(F.col("data_source") == SYNTHETIC_SOURCE).alias("synthetic_rows"),
        F.min("obs_time_utc").alias("first_obs"), F.max("obs_time_utc").alias("last_obs"))
    return per_airport.groupBy("run_ts").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("real_rows").cast("bigint").alias("real_rows"),
        F.sum("synthetic_rows").cast("bigint").alias("synthetic_rows"),
        F.count("airport_code").alias("airports"),
        F.min("first_obs").alias("first_obs"), F.max("last_obs").alias("last_obs"))


def snapshot_run_drift(df: DataFrame) -> DataFrame:
    """Per run and airport, rows and mean delay against the previous run's."""
    stats = df.groupBy("run_ts", "airport_code").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("delay_minutes").alias("avg_delay"))
    # One row per run: a window over the (small) list of run stamps.
    runs = stats.select("run_ts").distinct().withColumn(
        "prev_run_ts", F.lag("run_ts").over(Window.orderBy("run_ts")))
    prev = stats.select(F.col("run_ts").alias("prev_run_ts"), "airport_code",
                        F.col("rows").alias("prev_rows"), F.col("avg_delay").alias("prev_avg_delay"))
    return (stats.join(runs, "run_ts").join(prev, ["prev_run_ts", "airport_code"], "left")
            .select("run_ts", "airport_code", "rows", "avg_delay", "prev_rows", "prev_avg_delay",
                    (F.col("avg_delay") - F.col("prev_avg_delay")).alias("delay_change")))


def real_vs_synthetic_gap(df: DataFrame) -> DataFrame:
    """Mean delay and delayed share of real against synthetic rows, per run and airport."""
    real = F.col("data_source") == REAL_SOURCE
    synth = F.col("data_source") == SYNTHETIC_SOURCE
    agg = df.groupBy("run_ts", "airport_code").agg(
        F.count_if(real).alias("real_rows"), F.count_if(synth).alias("synthetic_rows"),
        F.avg(F.when(real, F.col("delay_minutes"))).alias("real_avg_delay"),
        F.avg(F.when(synth, F.col("delay_minutes"))).alias("synthetic_avg_delay"),
        F.count_if(real & F.col("is_delayed")).alias("_real_delayed"),
        F.count_if(synth & F.col("is_delayed")).alias("_synth_delayed"))
    return agg.select(
        "run_ts", "airport_code", "real_rows", "synthetic_rows", "real_avg_delay", "synthetic_avg_delay",
        _share(F.col("_real_delayed"), F.col("real_rows")).alias("real_delayed_share"),
        _share(F.col("_synth_delayed"), F.col("synthetic_rows")).alias("synthetic_delayed_share"))


def rescored(df: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Stored rows with the scores recomputed from their own columns, as ``new_*``."""
    renamed = df.select(
        "*",
        F.col("severity_score").alias("_stored_severity"), F.col("delay_minutes").alias("_stored_delay"),
        F.col("is_delayed").alias("_stored_flag"), F.col("delay_bucket").alias("_stored_bucket"),
    ).drop("severity_score", "delay_minutes", "is_delayed", "delay_bucket")
    scored = score_delays(renamed, rules)
    return scored.select(
        *[c for c in renamed.columns if not c.startswith("_stored_")],
        F.col("_stored_severity").alias("severity_score"), F.col("_stored_delay").alias("delay_minutes"),
        F.col("_stored_flag").alias("is_delayed"), F.col("_stored_bucket").alias("delay_bucket"),
        F.col("severity_score").alias("new_severity_score"), F.col("delay_minutes").alias("new_delay_minutes"),
        F.col("is_delayed").alias("new_is_delayed"), F.col("delay_bucket").alias("new_delay_bucket"),
    )


def _score_mismatch() -> Column:
    pairs = [("severity_score", "new_severity_score"), ("delay_minutes", "new_delay_minutes"),
             ("is_delayed", "new_is_delayed"), ("delay_bucket", "new_delay_bucket")]
    mismatch = None
    for stored, new in pairs:
        differs = ~F.col(stored).eqNullSafe(F.col(new))
        mismatch = differs if mismatch is None else (mismatch | differs)
    return mismatch


def _label_error() -> Column:
    ds_ok = F.coalesce(F.col("data_source").isin(REAL_SOURCE, SYNTHETIC_SOURCE), F.lit(False))
    dl_ok = F.coalesce(F.col("delay_source") == DELAY_SOURCE, F.lit(False))
    return ~(ds_ok & dl_ok)


def score_mismatches(df: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """The stored rows whose scores disagree with the rules, with the recomputed values."""
    return rescored(df, rules).where(_score_mismatch())


def audit_snapshot_scores(df: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Per run: rows, rows whose stored scores disagree with the rules, and bad labels."""
    return rescored(df, rules).groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_score_mismatch()).alias("score_mismatches"),
        F.count_if(_label_error()).alias("label_errors"),
    )


def audit_synthetic_bounds(df: DataFrame) -> DataFrame:
    """Per run with synthetic rows: how many break the jitter bounds."""
    def outside(c):
        return F.col(c).isNull() | (F.col(c) < 0) | (F.col(c) > 100)
    wind = F.col("wind_speed")
    return (df.where(F.col("data_source") == SYNTHETIC_SOURCE).groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("synthetic_rows"),
        F.count_if(outside("humidity")).alias("bad_humidity"),
        F.count_if(outside("clouds")).alias("bad_clouds"),
        F.count_if(wind.isNull() | F.isnan(wind) | (wind < 0)).alias("bad_wind"),
        F.count_if(~F.coalesce(F.col("delay_source") == DELAY_SOURCE, F.lit(False))).alias("delay_source_errors"),
    ))


def approx_delay_percentiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of delay per run and airport (rank error <= n / accuracy)."""
    pct = F.percentile_approx("delay_minutes", [0.5, 0.9, 0.99], accuracy)
    return (df.groupBy("run_ts", "airport_code")
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
            .select("run_ts", "airport_code", "n",
                    F.col("_p")[0].cast("int").alias("p50"), F.col("_p")[1].cast("int").alias("p90"),
                    F.col("_p")[2].cast("int").alias("p99")))


def islands(hours: DataFrame, keys: list[str], time_col: str, step_seconds: int = 3600) -> DataFrame:
    """Group consecutive instants (each exactly ``step_seconds`` after the last) into runs.

    Classic gaps-and-islands: within a key, instant - step * row_number is
    constant along a run.  Returns keys, run ``start`` and ``length``.
    ``hours`` must hold each instant at most once per key.
    """
    micros = F.unix_micros(F.col(time_col))
    phase = F.pmod(micros, F.lit(step_seconds * 1_000_000))  # instants of different phases never follow each other
    order = Window.partitionBy(*keys, phase).orderBy(time_col)
    tagged = hours.withColumn("_island", micros - F.lit(step_seconds * 1_000_000) * F.row_number().over(order))
    return (tagged.groupBy(*keys, "_island")
            .agg(F.min(time_col).alias("start"), F.count(F.lit(1)).alias("length"))
            .drop("_island"))


def delay_streaks(df: DataFrame) -> DataFrame:
    """Longest run of consecutive delayed hours per run and airport."""
    keys = ["run_ts", "airport_code"]
    hours = (df.where(F.col("obs_time_utc").isNotNull())
             .groupBy(*keys, "obs_time_utc").agg(F.bool_or("is_delayed").alias("delayed")))
    present = hours.groupBy(*keys).agg(F.count_if(F.col("delayed")).alias("delayed_hours"))
    runs = islands(hours.where(F.col("delayed")).select(*keys, "obs_time_utc"), keys, "obs_time_utc")
    best = runs.groupBy(*keys).agg(
        F.max("length").alias("longest"),
        F.min_by("start", F.struct(-F.col("length"), F.col("start"))).alias("streak_start"))
    return (present.join(best, keys, "left")
            .select(*keys, F.coalesce(F.col("longest"), F.lit(0)).cast("int").alias("longest_streak"),
                    "streak_start", "delayed_hours"))


def rescore_bucket_changes(df: DataFrame, rules: ScoringRules) -> DataFrame:
    """What-if: per run, how stored delay buckets move under other rule values."""
    return (rescored(df, rules)
            .groupBy("run_ts", F.col("delay_bucket").alias("stored_bucket"),
                     F.col("new_delay_bucket").alias("new_bucket"))
            .agg(F.count(F.lit(1)).alias("rows")))


def latest_run_stamp(df: DataFrame):
    """The largest run stamp (yyyyMMdd_HHmmss sorts as time), or None for no runs."""
    return df.agg(F.max("run_ts")).first()[0]


def select_run(df: DataFrame, run_ts: str | None = None, required: bool = False) -> DataFrame:
    """Rows of one run: the given stamp, or the latest one; no such run is an error if ``required``."""
    stamp = run_ts if run_ts is not None else latest_run_stamp(df)
    if required and (stamp is None or df.where(F.col("run_ts") == F.lit(stamp)).isEmpty()):
        raise ValueError("there is no run to select" if stamp is None else f"there is no run {stamp}")
    return df.where(F.col("run_ts") == F.lit(stamp))


def hourly_null_profile(df: DataFrame) -> DataFrame:
    """Per airport: rows, and rows missing each measure."""
    def nulls(c):
        return F.count_if(F.col(c).isNull())
    return df.groupBy("airport_code").agg(
        F.count(F.lit(1)).alias("rows"),
        nulls("temp_c").alias("null_temp"), nulls("feels_like_c").alias("null_feels_like"),
        nulls("humidity").alias("null_humidity"), nulls("wind_speed").alias("null_wind"),
        nulls("clouds").alias("null_clouds"), nulls("weather_main").alias("null_condition"),
        nulls("obs_time_utc").alias("null_obs_time"))


def approx_distinct_hours(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per airport: exact rows and a HyperLogLog++ estimate of distinct observed hours."""
    return df.groupBy("airport_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("obs_time_utc", rsd).alias("approx_hours"))


def station_hour_duplicates(df: DataFrame) -> DataFrame:
    """Airport-hours seen more than once, how many distinct readings they carry and the delay spread.

    Two-level aggregation: readings are first counted per (airport, hour,
    reading), then per (airport, hour), so even a very hot hour is combined
    from partial rows instead of being collected in one place.
    """
    reading = F.struct("temp_c", "feels_like_c", "humidity", "wind_speed", "clouds",
                       "weather_main", "weather_description")
    per_reading = (df.withColumn("_reading", reading)
                   .groupBy("airport_code", "obs_time_utc", "_reading")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("delay_minutes").alias("lo"),
                        F.max("delay_minutes").alias("hi")))
    return (per_reading.groupBy("airport_code", "obs_time_utc")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_readings"),
                 (F.max("hi") - F.min("lo")).alias("delay_spread"))
            .where(F.col("rows") > 1))


def daily_station_weather(latest: DataFrame, unmatched: str = "UNK") -> DataFrame:
    """Daily weather per station from one reading per hour (the latest fetch)."""
    base = (latest.where(F.col("airport_code") != unmatched)
            .withColumn("day", utc_date("obs_time_utc")))
    per_cond = base.groupBy("airport_code", "day", "weather_main").agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("temp_c").alias("min_temp"), F.max("temp_c").alias("max_temp"),
        F.max("wind_speed").alias("max_wind"),
        F.count_if(F.col("is_delayed")).alias("delayed_hours"))
    wet = F.col("weather_main").isin(*WET_CONDITIONS)
    rank_key = F.when(F.col("weather_main").isNotNull(), F.struct(-F.col("hours"), F.col("weather_main")))
    return per_cond.groupBy("airport_code", "day").agg(
        F.sum("hours").cast("bigint").alias("hours"),
        F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp"),
        F.max("max_wind").alias("max_wind"),
        F.sum(F.when(wet, F.col("hours")).otherwise(F.lit(0))).cast("bigint").alias("wet_hours"),
        F.min_by(F.col("weather_main"), rank_key).alias("main_condition"),
        F.sum("delayed_hours").cast("bigint").alias("delayed_hours"))


def row_counts(df: DataFrame) -> DataFrame:
    """Rows per data source (real and synthetic), the counts a curation run reports."""
    return df.groupBy("data_source").agg(F.count(F.lit(1)).alias("rows"))


def preview(df: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows, for a person to look at (in no defined order)."""
    return df.limit(n)
