"""Predict late pickups for new bills using logistic regression on features available at order time."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from parcelhouse.functions.times import seconds_between, valid_time
from parcelhouse.models.training import (
    ModelFolder,
    aggregate_weighted_examples,
    with_prior,
)
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.workspace import new_work_folder

FEATURES = {
    "hour": "hour(ordered)",
    "weekday": "weekday(date(ordered))",
    "notice": "int(2 * log2(notice_seconds))",
    "channel": "order_channel_id",
    "service": "type",
    "courier": "eid",
}


def _build_bill_examples(bills: DataFrame) -> DataFrame:
    order_time = valid_time("order_dt")
    enriched_df = bills.withColumns(
        {
            "ordered": order_time,
            "notice_seconds": seconds_between(order_time, valid_time("reserve_dt")),
        }
    )
    return enriched_df.where("ordered IS NOT NULL").selectExpr(
        "id",
        "date(ordered) AS day",
        "IF(is_collect_package_timeout IN (0, 1), is_collect_package_timeout, NULL) AS label",
        *[f"string({expr}) AS {name}" for name, expr in FEATURES.items()],
    )


def train(bills: DataFrame, cut_off: date, folder: ModelFolder) -> None:
    """Train and save the model using bills ordered before the cut-off that have a known pickup outcome."""
    examples = (
        _build_bill_examples(bills)
        .where(f"label IS NOT NULL AND day < DATE '{cut_off}'")
        .select("label", *FEATURES)
    )
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=2**16
        ),
        LogisticRegression(
            weightCol="weight", regParam=2e-4, standardization=False, maxIter=25
        ),
    ]
    folder.train(
        Pipeline(stages=stages),
        aggregate_weighted_examples(with_prior(examples, 0, 1), "label", *FEATURES),
    )


def score(bills: DataFrame, cut_off: date, folder: ModelFolder) -> DataFrame:
    """Score bills ordered on or after the cut-off with the saved model and report evaluation metrics."""
    predictions_df = folder.model().transform(
        _build_bill_examples(bills).where(f"day >= DATE '{cut_off}'")
    )
    scores = folder.store_scores(
        predictions_df.select(
            "id",
            "label",
            vector_to_array("probability")[1].alias("timeout_probability"),
        )
    )
    folder.report_classifier("label", "timeout_probability")
    return scores


def pickup_timeout_model(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2024, 1, 1),
    target: str | None = None,
) -> DataFrame:
    """Train on bills ordered before the cut-off and return late pickup probabilities for those on or after it."""
    bills = Snapshot(spark, data_dir).table("tbl_express_bill")
    folder = ModelFolder(spark, target or new_work_folder(spark, "pickup-model"))
    train(bills, cut_off, folder)
    return score(bills, cut_off, folder)
