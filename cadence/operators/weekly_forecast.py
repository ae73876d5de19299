"""Forecasts of weekly coding time from a user's past weeks.

A linear model learns from all users how the weeks before a Monday tell the four weeks
after it.  Its input is one row per user and week, so training is small beside the
sessions it comes from.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.time import date_lit, week_start

LAGS, HORIZONS = 8, 4
FEATURES = [*(f"lag{k}" for k in range(1, LAGS + 1)), "mean", "horizon"]


def examples(daily: DataFrame, cutoff: date) -> DataFrame:
    """One row per user, Monday up to ``cutoff`` and horizon: the weeks before, and ``seconds`` of the
    week forecast, null from ``cutoff`` on.  Weeks without activity count 0."""
    weeks = daily.groupBy("user_id", week_start(F.col("summary_date")).alias("week")).agg(F.sum("total_duration").alias("seconds"))
    spine = weeks.groupBy("user_id").agg(F.min("week").alias("first")).select(
        "user_id", F.explode(F.sequence("first", date_lit(cutoff), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    full = spine.join(weeks, ["user_id", "week"], "left").withColumn(
        "seconds", F.when(F.col("week") < date_lit(cutoff), F.coalesce("seconds", F.lit(0)).cast("double")))
    w = Window.partitionBy("user_id").orderBy("week")                                   # one row a week
    lags = [F.coalesce(F.lag("seconds", k).over(w), F.lit(0.0)).alias(f"lag{k}") for k in range(1, LAGS + 1)]
    mean = F.coalesce(F.avg("seconds").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ahead = F.array(*(F.struct(F.lit(h).alias("horizon"), F.lead("seconds", h).over(w).alias("seconds")) for h in range(HORIZONS)))
    rows = full.select("user_id", "week", *lags, mean.alias("mean"), ahead.alias("ahead"))
    return rows.select("user_id", "week", *FEATURES[:-1], F.inline("ahead"))


def train(rows: DataFrame) -> PipelineModel:
    known = rows.where("seconds is not null")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LinearRegression(featuresCol="features", labelCol="seconds", predictionCol="predicted", regParam=1.0)]).fit(known)


def forecast(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``user_id, week_start, predicted_seconds, seconds`` for examples."""
    week = F.date_add("week", F.col("horizon") * 7)
    return model.transform(rows).select("user_id", week.alias("week_start"), F.greatest(F.lit(0.0), "predicted").alias("predicted_seconds"), "seconds")


def held_out_error(rows: DataFrame, cutoff: date) -> DataFrame:
    """Root mean squared error on the last four weeks before ``cutoff``, of a model trained on earlier
    weeks (``model``) and of each user's mean of the four weeks before (``recent_mean``)."""
    origin = date_lit(cutoff - timedelta(weeks=HORIZONS))
    model = train(rows.where(F.date_add("week", F.col("horizon") * 7) < origin))
    tested = rows.where(F.col("week") == origin)
    naive = sum((F.col(f"lag{k}") for k in range(1, 5)), F.lit(0.0)) / 4
    error = tested.agg(F.sqrt(F.avg((naive - F.col("seconds")) ** 2)).alias("recent_mean"))
    own = forecast(model, tested).agg(F.sqrt(F.avg((F.col("predicted_seconds") - F.col("seconds")) ** 2)).alias("model"))
    return own.select(F.lit("model").alias("forecast"), F.col("model").alias("error")).unionByName(
        error.select(F.lit("recent_mean").alias("forecast"), F.col("recent_mean").alias("error")))
