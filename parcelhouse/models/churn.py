"""Predict customer churn, defined as sending no shipments in the next 90 days.

The model is trained on features as of 90 days before the cut-off, so all labels are known by the cut-off. Features
use a fixed lookback window, which keeps them comparable between training and scoring as the history grows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from parcelhouse.models.training import ModelFolder, with_prior
from parcelhouse.plans.customers import dated_shipments
from parcelhouse.plans.summaries import DORMANT_MIN_DAYS, RETAINED_MAX_DAYS
from parcelhouse.sources.snapshot import Snapshot, Sources
from parcelhouse.workspace import new_work_folder

_TENURE = f"least(known_days, {RETAINED_MAX_DAYS})"
_BASELINE_SHIPMENTS_PER_DAY = (
    f"lasting_sendings / (greatest({_TENURE} - idle_days, 0) + 30)"
)

FEATURES = {
    "idle": f"ln(least(idle_days, {RETAINED_MAX_DAYS}))",
    "tenure": f"ln({_TENURE})",
    "recent": "ln(1 + recent_sendings)",
    "lasting": "ln(1 + lasting_sendings)",
    "missed": f"ln(1 + idle_days * {_BASELINE_SHIPMENTS_PER_DAY})",
}


def build_sender_examples(sources: Sources, cut_off: date) -> DataFrame:
    """Build one example per existing sender, with features from before the cut-off and a ``label`` from then on."""
    shipments_df = dated_shipments(sources).selectExpr(
        "id", f"datediff(DATE '{cut_off}', day) AS ago"
    )
    activity_df = shipments_df.groupBy("id").agg(
        F.expr("min(IF(ago > 0, ago, NULL)) AS idle_days"),
        F.expr("max(ago) AS known_days"),
        F.expr(
            f"count_if(ago BETWEEN 1 AND {DORMANT_MIN_DAYS // 2}) AS recent_sendings"
        ),
        F.expr(f"count_if(ago BETWEEN 1 AND {RETAINED_MAX_DAYS}) AS lasting_sendings"),
        F.expr(f"int(count_if(ago BETWEEN {1 - DORMANT_MIN_DAYS} AND 0) = 0) AS label"),
    )
    senders = activity_df.where("idle_days IS NOT NULL").join(
        sources.table("tbl_customer"), "id", "left_semi"
    )
    return senders.selectExpr(
        "id", "label", *[f"{expr} AS {name}" for name, expr in FEATURES.items()]
    )


def train(sources: Sources, cut_off: date, folder: ModelFolder) -> None:
    """Train and save the churn model using shipments before the cut-off."""
    examples = build_sender_examples(
        sources, cut_off - timedelta(days=DORMANT_MIN_DAYS)
    ).drop("id")
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=1e-3, maxIter=25),
    ]
    folder.train(Pipeline(stages=stages), with_prior(examples, 0, 1))


def score(sources: Sources, cut_off: date, folder: ModelFolder) -> DataFrame:
    """Score senders as of the cut-off with the saved model and report evaluation metrics."""
    predictions_df = folder.model().transform(build_sender_examples(sources, cut_off))
    probability = vector_to_array("probability")[1].alias("churn_probability")
    scores = folder.store_scores(
        predictions_df.select("id", col("label").alias("churned"), probability)
    )
    folder.report_classifier("churned", "churn_probability")
    return scores


def customer_churn_model(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2023, 12, 15),
    target: str | None = None,
) -> DataFrame:
    """Train the model and return each sender's churn probability and actual outcome after the cut-off."""
    sources = Snapshot(spark, data_dir)
    folder = ModelFolder(spark, target or new_work_folder(spark, "churn-model"))
    train(sources, cut_off, folder)
    return score(sources, cut_off, folder)
