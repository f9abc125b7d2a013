"""Customer segmentation by recency, frequency and monetary value (RFM) using k-means."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    expm1,
    least,
    lit,
    log1p,
    stddev_pop,
)

from parcelhouse.plans.customers import with_idle_days
from parcelhouse.sources.snapshot import SNAPSHOT_DATE, Snapshot
from parcelhouse.storage.table import Table
from parcelhouse.workspace import materialize, new_work_folder

MEASURES = ("idle_days", "total_count", "spend")
NUM_SEGMENTS = 5

# Greater than the log of any finite double, so only infinite and NaN values are capped.
_MAX_LOG_VALUE = 710.0


def with_segments(senders: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each sender's scaled features (``point``) and cluster assignment (``segment``).

    The measures are log-transformed and standardized so that neither a few large accounts nor the currency unit
    dominates the distances. ``senders`` is scanned several times.
    """
    log_cols = [least(log1p(measure), lit(_MAX_LOG_VALUE)) for measure in MEASURES]
    stats = senders.agg(*[array(avg(col), stddev_pop(col)) for col in log_cols]).first()
    scaled_cols = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
    features_df = senders.withColumn("point", array(*scaled_cols))
    if not any(stddev for _, stddev in stats):
        return features_df.withColumn("segment", lit(0))
    features_df = features_df.withColumn("features", array_to_vector(F.col("point")))
    model = KMeans(
        k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=1
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size, its centroid (``centre``) and the centroid's values in the original units."""
    return segmented_df.groupBy("segment").agg(
        count("*").alias("size"),
        array(*[avg(F.col("point")[axis]) for axis in range(len(MEASURES))]).alias(
            "centre"
        ),
        *[
            expm1(avg(log1p(measure))).alias(f"typical_{measure}")
            for measure in MEASURES
        ],
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    run_date: date = SNAPSHOT_DATE,
    target: str | None = None,
) -> DataFrame:
    """Segment senders that have a dated shipment, and write segment centroids and sizes to the ``target`` table."""
    senders = with_idle_days(Snapshot(spark, data_dir), run_date).where(
        "idle_days IS NOT NULL"
    )
    senders = senders.selectExpr(
        "id",
        "greatest(idle_days, 0) AS idle_days",
        "total_count",
        "greatest(total_amount, 0) AS spend",
    )
    segmented_df = with_segments(materialize(senders, "senders"))
    Table(spark, target or new_work_folder(spark, "segments"), ["segment"]).replace(
        describe_segments(segmented_df), check_unique=False
    )
    return segmented_df.drop("point")
