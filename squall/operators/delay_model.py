"""A linear model of departure delays from the weather forecast, for flights yet to leave."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.rules import DEFAULT_RULES, ScoringRules

# Readings beyond these values are taken as these, so that a broken sensor cannot carry a prediction away.
TEMPERATURE_RANGE = (-40.0, 50.0)
WIND_RANGE = (0.0, 40.0)


def _bounded(name: str, low: float, high: float, missing: float) -> Column:
    value = F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))
    return F.coalesce(F.when(value.isNotNull(), F.least(F.lit(high), F.greatest(F.lit(low), value))), F.lit(missing))


def _flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("double")


def weather_features(rules: ScoringRules = DEFAULT_RULES) -> dict[str, Column]:
    """Numbers that are never missing: a flag per scored condition and threshold, and the bounded measures."""
    wind, freezing = _bounded("wind_speed", *WIND_RANGE, 0.0), _flag(F.col("temp_c") <= 0)
    found = {f"is_{name.lower()}": _flag(F.col("weather_main") == name) for name in rules.condition_points}
    found |= {f"wind_step_{i}": _flag(wind >= step) for i, (step, _) in enumerate(rules.wind_steps)}
    found |= {f"cloud_step_{i}": _flag(F.col("clouds") >= step) for i, (step, _) in enumerate(rules.cloud_steps)}
    return found | {"wind": wind, "wind_squared": wind * wind, "freezing": freezing,
                    "temperature": _bounded("temp_c", *TEMPERATURE_RANGE, 10.0)}


def fit_delay_model(measured: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> PipelineModel:
    """Learn ``departure_delay`` from the forecasts of measured flights."""
    features = weather_features(rules)
    rows = measured.select(F.col("departure_delay").cast("double").alias("label"), *[c.alias(n) for n, c in features.items()])
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    # The small penalty keeps the solution unique where a condition never occurs.
    regression = LinearRegression(regParam=0.01, solver="normal", predictionCol="predicted_delay")
    return PipelineModel([assembler, regression.fit(assembler.transform(rows))])


def predict_delays(model: PipelineModel, flights: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """The flights with ``predicted_delay`` in minutes; measured times are not looked at.

    Predictions are rounded to a millionth, below which the order of summation in training shows.
    """
    features = weather_features(rules)
    rows = flights.select(F.struct("*").alias("_flight"), *[c.alias(n) for n, c in features.items()])
    return model.transform(rows).select("_flight.*", F.round("predicted_delay", 6).alias("predicted_delay"))


def root_mean_squared_errors(predicted: DataFrame, mean: float) -> DataFrame:
    """One row: measured flights, the model's error, and that of always predicting ``mean``."""
    def error(guess):
        return F.sqrt(F.avg(F.pow(F.col("departure_delay") - guess, 2)))
    return predicted.where(F.col("departure_delay").isNotNull()).agg(
        F.count(F.lit(1)).alias("flights"), error(F.col("predicted_delay")).alias("model"), error(F.lit(mean)).alias("mean"))
