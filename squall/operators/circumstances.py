"""Which circumstances go with measured departure delays: patterns, the effect of bad weather, and wind."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.functions.scoring import is_delayed
from squall.functions.utc import utc_hour, utc_month
from squall.operators.reports import wind_band
from squall.rules import DEFAULT_RULES, ScoringRules

CIRCUMSTANCES = ["airport_code", "weather_main", "wind_band", "day_part"]


def _quarter_of_day(ts) -> Column:
    """0 to 3: which six hours of the UTC day an instant falls into."""
    return F.floor(utc_hour(ts) / 6)


def late_departure_patterns(departures: DataFrame, least_share: int = 100, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Combinations of circumstances that at least one in ``least_share`` late departures has.

    ``departures`` are flights beside the forecast for their departure.  A circumstance that is unknown gives no
    pattern.  Flights are counted per full combination first, and only these few sums are combined further.
    """
    start = _quarter_of_day("scheduled_departure") * 6
    known = departures.where(F.col("departure_delay").isNotNull() & F.col("fetched_at").isNotNull()).select(
        "airport_code", "weather_main", F.when(F.col("wind_speed").isNotNull(), wind_band(F.col("wind_speed"), rules)).alias("wind_band"),
        F.format_string("%02d-%02d", start, start + 6).alias("day_part"), is_delayed("departure_delay", rules).alias("late"))
    counted = known.groupBy(*CIRCUMSTANCES).agg(F.count("*").alias("flights"), F.count_if("late").alias("late_flights"))
    sums = (counted.cube(*CIRCUMSTANCES)
            .agg(F.sum("flights").alias("flights"), F.sum("late_flights").alias("late_flights"), F.grouping_id().alias("left_out"),
                 F.greatest(*((F.grouping(c) == 0) & F.col(c).isNull() for c in CIRCUMSTANCES)).alias("unknown")))
    every, late = (counted.agg(F.sum("flights"), F.sum("late_flights")).first())
    enough = (F.col("late_flights") > 0) & (F.col("late_flights") * least_share >= F.lit(late or 0))
    return (sums.where(enough & ~F.col("unknown") & (F.col("left_out") < 2 ** len(CIRCUMSTANCES) - 1))
            .select(*CIRCUMSTANCES, "flights", "late_flights", (F.col("late_flights") / F.lit(every or 1)).alias("support"),
                    ((F.col("late_flights") / F.col("flights")) / F.lit((late or 1) / (every or 1))).alias("lift")))


def weather_delay_effect(departures: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Minutes that each bad weather adds, against ordinary flights of its airport, month and part of the day.

    Bad weather is what scores points.  Flights are summed per weather and comparable group first, so what is
    compared has a few rows a group, however busy an airport is.
    """
    group = ["airport_code", "month", "part"]
    known = departures.where(F.col("departure_delay").isNotNull() & F.col("fetched_at").isNotNull() & F.col("weather_main").isNotNull())
    summed = (known.groupBy("airport_code", utc_month("scheduled_departure").alias("month"),
                            _quarter_of_day("scheduled_departure").alias("part"), "weather_main")
              .agg(F.count("*").alias("n"), F.sum("departure_delay").alias("measured"), F.sum("simulated_delay").alias("simulated")))
    bad = F.col("weather_main").isin([name for name, points in rules.condition_points.items() if points])
    ordinary = summed.where(~bad).groupBy(*group).agg(
        (F.sum("measured") / F.sum("n")).alias("usual"), (F.sum("simulated") / F.sum("n")).alias("usual_simulated"))
    compared = summed.where(bad).join(ordinary, group, "left")
    n = F.when(F.col("usual").isNotNull(), F.col("n"))

    def added(total: str, usual: str) -> Column:
        return F.try_divide(F.sum(F.col(total) - n * F.col(usual)), F.sum(n))
    return compared.groupBy("weather_main").agg(
        F.sum("n").alias("flights"), F.coalesce(F.sum(n), F.lit(0)).alias("compared_flights"),
        added("measured", "usual").alias("added_minutes"), added("simulated", "usual_simulated").alias("added_simulated"))


def measured_wind_curve(departures: DataFrame) -> DataFrame:
    """Mean departure delay at each wind speed, and the closest curve through them that never falls.

    Only one row for each distinct wind speed is fitted, weighted by its flights.
    """
    wind = F.col("wind_speed")
    known = departures.where(F.col("departure_delay").isNotNull() & (F.abs(wind) < float("inf")) & ~F.isnan(wind))
    means = (known.groupBy("wind_speed").agg(F.count("*").alias("flights"), F.avg("departure_delay").alias("mean_delay"))
             .withColumn("_weight", F.col("flights").cast("double")))
    if means.isEmpty():
        return means.select("wind_speed", "flights", "mean_delay", F.col("mean_delay").alias("fitted_delay"))
    curve = IsotonicRegression(featuresCol="wind_speed", labelCol="mean_delay", weightCol="_weight", predictionCol="fitted_delay")
    return curve.fit(means).transform(means).select("wind_speed", "flights", "mean_delay", "fitted_delay")
