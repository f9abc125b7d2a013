"""Transit time prediction for transport legs.

The model learns the ratio of actual to planned duration as a sum of log-scale effects for the hour, the weekday,
both warehouses and the route. Feature hashing keeps the model size fixed and handles unseen values. The Huber
loss limits the influence of outliers, such as a single breakdown, while still fitting consistently slow routes.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log, when

from parcelhouse.functions.times import seconds_between
from parcelhouse.models.training import (
    ModelFolder,
    aggregate_weighted_examples,
    with_prior,
)
from parcelhouse.plans.dates import legs_with_times
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.workspace import materialize, new_work_folder

FEATURES = {
    "hour": "hour(started)",
    "weekday": "weekday(date(started))",
    "origin": "sw_id",
    "destination": "ew_id",
    "route": "route_id",
    "basis": "CASE WHEN duration > 0 THEN 'plan' WHEN promised > started THEN 'promise' ELSE 'guess' END",
}

# Fallback for a leg with neither a planned duration nor a promised arrival.
DEFAULT_TRANSIT_MINUTES = 180.0
# Huber loss threshold: larger log-scale residuals are penalized linearly. The fit uses reweighted least squares.
TYPICAL_ERROR = 0.15
REWEIGHTING_ITERATIONS = 2


def _build_leg_examples(records_df: DataFrame) -> DataFrame:
    def minutes_until(end_col: str) -> Column:
        return when(
            col(end_col) > col("started"), seconds_between("started", end_col) / 60
        )

    planned_minutes = F.expr("IF(duration > 0, double(duration), NULL)")
    return (
        legs_with_times(records_df)
        .where("started IS NOT NULL")
        .select(
            "id",
            "started",
            "arrived",
            minutes_until("arrived").alias("actual_minutes"),
            planned_minutes.alias("planned_minutes"),
            coalesce(
                planned_minutes, minutes_until("promised"), lit(DEFAULT_TRANSIT_MINUTES)
            ).alias("expected_minutes"),
            *[F.expr(f"string({expr}) AS {name}") for name, expr in FEATURES.items()],
        )
    )


def train(records_df: DataFrame, cut_off: date, folder: ModelFolder) -> None:
    """Train the model on the legs that arrived before ``cut_off``."""
    completed_df = _build_leg_examples(records_df).where(
        f"actual_minutes IS NOT NULL AND date(arrived) < DATE '{cut_off}'"
    )
    log_ratio = log(col("actual_minutes") / col("expected_minutes"))
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=2**16
    )
    regression = LinearRegression(
        weightCol="weight",
        regParam=1e-4,
        standardization=False,
        solver="l-bfgs",
        maxIter=25,
    )
    pipeline = Pipeline(stages=[hasher, regression])
    examples_df = with_prior(
        completed_df.select(log_ratio.alias("label"), *FEATURES), 0.0
    )
    examples_df = train_df = materialize(
        aggregate_weighted_examples(examples_df, *FEATURES), "overruns"
    )
    for _ in range(REWEIGHTING_ITERATIONS):
        weight = F.expr(
            f"weight / greatest(abs(label - prediction) / {TYPICAL_ERROR}, 1)"
        )
        train_df = (
            pipeline.fit(train_df)
            .transform(examples_df)
            .withColumn("weight", weight)
            .select(examples_df.columns)
        )
    folder.train(pipeline, train_df)


def score(records_df: DataFrame, start_date: date, folder: ModelFolder) -> DataFrame:
    """Score legs starting on or after ``start_date`` with the saved model, and report its MAE and the plan's."""
    legs_df = folder.model().transform(
        _build_leg_examples(records_df).where(f"date(started) >= DATE '{start_date}'")
    )
    predicted_minutes = col("expected_minutes") * exp("prediction")
    scores_df = folder.store_scores(
        legs_df.select(
            "id",
            "actual_minutes",
            "planned_minutes",
            predicted_minutes.alias("predicted_minutes"),
        )
    )
    metrics_df = scores_df.dropna().selectExpr(
        "count(1) AS rows",
        "avg(abs(predicted_minutes - actual_minutes)) AS mean_error",
        "avg(abs(planned_minutes - actual_minutes)) AS mean_error_of_plan",
    )
    folder.report(metrics_df.first().asDict())
    return scores_df.drop("planned_minutes")


def transit_time_model(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2024, 1, 1),
    target: str | None = None,
) -> DataFrame:
    """Train on the legs before the cut-off, and return actual and predicted minutes for those on or after it."""
    records_df = Snapshot(spark, data_dir).table("tbl_transport_record")
    folder = ModelFolder(spark, target or new_work_folder(spark, "transit-model"))
    train(records_df, cut_off, folder)
    return score(records_df, cut_off, folder)
