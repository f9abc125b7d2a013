"""Shared utilities for training, saving and evaluating models."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, explode, lit

from parcelhouse.storage.table import Table
from parcelhouse.workspace import materialize

log = logging.getLogger(__name__)


class ModelFolder:
    """Stores the artifacts of one training run: its ``model``, ``scores`` and ``quality`` metrics."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.scores = Table(spark, f"{path}/scores", keys=[])

    def train(self, pipeline: Pipeline, examples: DataFrame) -> None:
        """Fit and save the model. Each folder holds a single model, so its scores are always traceable to it."""
        pipeline.fit(materialize(examples, "examples")).save(f"{self.path}/model")

    def model(self) -> PipelineModel:
        return PipelineModel.load(f"{self.path}/model")

    def store_scores(self, df: DataFrame) -> DataFrame:
        self.scores.replace(df)
        return self.scores.read()

    def report(self, metrics: Mapping[str, float | None]) -> None:
        """Log the evaluation metrics and record them with the scores table."""
        log.info("%s: %s", self.path, metrics)
        self.scores.record({"quality": dict(metrics)})

    def quality(self) -> dict[str, float | None]:
        return self.scores.note("quality")

    def report_classifier(self, label_col: str, probability_col: str) -> None:
        """Report ROC AUC and calibration (mean probability vs. mean label) for the stored scores that have a label."""
        labelled_df = self.scores.read().dropna(subset=label_col)
        count, mean_label, mean_probability = labelled_df.agg(
            F.count("*"), avg(label_col), avg(probability_col)
        ).first()
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=probability_col, labelCol=label_col
        )
        auc = evaluator.evaluate(labelled_df) if count and 0 < mean_label < 1 else None
        self.report(
            {
                "rows": count,
                "area_under_roc": auc,
                "mean_label": mean_label,
                "mean_probability": mean_probability,
            }
        )


def with_prior(examples: DataFrame, *labels: float) -> DataFrame:
    """Add one example per label with zero or empty features, as a weak prior so that fitting works on little data."""
    default_features = [
        lit("" if dtype == "string" else 0).cast(dtype).alias(name)
        for name, dtype in examples.drop("label").dtypes
    ]
    prior_df = examples.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias("label"), *default_features
    )
    return examples.unionByName(prior_df)


def aggregate_weighted_examples(examples: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate examples by ``group_cols`` into one row per group, with its mean ``label`` and count as ``weight``.

    A linear model produces the same fit, but each iteration scans only the distinct feature combinations instead of
    every historical row.
    """
    mean_label = [] if "label" in group_cols else [avg("label").alias("label")]
    return examples.groupBy(*group_cols).agg(F.count("*").alias("weight"), *mean_label)
