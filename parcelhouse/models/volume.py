"""Forecasts of each company's daily outbound legs.

Per-company daily counts are too noisy to estimate trend or weekly seasonality, so both are fitted on network
totals. The network forecast is then allocated to companies by their recent share of volume.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, lit, posexplode

from parcelhouse.functions.times import valid_day
from parcelhouse.models.training import ModelFolder
from parcelhouse.plans.lookups import with_company
from parcelhouse.sources.snapshot import Snapshot, Sources
from parcelhouse.workspace import materialize, new_work_folder

BASELINE_DAYS = 28
# Half-life of the exponentially decaying weights applied to the full history.
HALF_LIFE_DAYS = 120
# L2 penalty on the trend and weekday coefficients. It only matters when the history is short.
SHRINKAGE = 0.25
# Approximate standard deviation of the square root of a Poisson count.
COUNTING_NOISE = 0.5


def count_daily_legs(sources: Sources) -> DataFrame:
    """Count ``legs`` by creation ``day`` and the ``company_id`` of the origin warehouse."""
    counts_df = (
        sources.table("tbl_transport_record")
        .groupBy("sw_id", valid_day("cdt").alias("day"))
        .count()
    )
    counts_df = with_company(counts_df, "sw_id", sources, "warehouse", company_id="id")
    return (
        counts_df.groupBy("company_id", "day")
        .agg(F.sum("count").alias("legs"))
        .dropna()
    )


def forecast_network_totals(totals: dict[int, int], horizon: int) -> list[float]:
    """Forecast days 0 to ``horizon`` - 1 from daily totals keyed by day offset (-1 is the latest).

    Fits a level, a trend and weekday effects to the square roots of the totals, which stabilizes the variance. The
    fit minimizes absolute residuals (by reweighted least squares), so it is robust to peak days and closures.
    """

    def build_design_matrix(offsets: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(offsets)), offsets / HALF_LIFE_DAYS, np.eye(7)[offsets % 7]]
        )

    offsets = np.array(list(totals), np.int64)
    sqrt_totals = np.sqrt(list(totals.values()))
    design = build_design_matrix(offsets)
    penalty = np.diag([0.0, *[SHRINKAGE] * 8])
    weights = recency_weights = 2 ** (offsets / HALF_LIFE_DAYS)
    for _ in range(30):
        coefficients = np.linalg.lstsq(
            design.T * weights @ design + penalty, design.T * weights @ sqrt_totals
        )[0]
        weights = recency_weights / np.maximum(
            np.abs(design @ coefficients - sqrt_totals), COUNTING_NOISE
        )
    return (
        np.maximum(build_design_matrix(np.arange(horizon)) @ coefficients, 0) ** 2
    ).tolist()


def forecast(daily_df: DataFrame, start: date, horizon: int) -> DataFrame:
    """Return a daily ``forecast_count`` from ``start`` on, and a 28-day mean ``baseline``, per company seen earlier."""
    history_df = daily_df.where(f"day < DATE '{start}'").withColumn(
        "offset", datediff("day", lit(str(start)))
    )
    # Safe to collect: one row per calendar day, regardless of network size.
    observed_totals = dict(history_df.groupBy("offset").sum("legs").collect())
    totals = {
        offset: observed_totals.get(offset, 0)
        for offset in range(min(observed_totals, default=0), 0)
    }
    weighted_total = sum(
        leg_count * 2 ** (offset / HALF_LIFE_DAYS)
        for offset, leg_count in totals.items()
    )
    companies_df = history_df.groupBy("company_id").agg(
        expr(f"sum(legs * pow(2, offset / {HALF_LIFE_DAYS})) AS weighted"),
        expr(
            f"sum(IF(offset >= -{BASELINE_DAYS}, legs, 0)) / {BASELINE_DAYS} AS baseline"
        ),
    )
    network_forecast = posexplode(lit(forecast_network_totals(totals, horizon))).alias(
        "ahead", "network"
    )
    return companies_df.select("*", network_forecast).select(
        "company_id",
        date_add(lit(str(start)), "ahead").alias("day"),
        (col("network") * col("weighted") / (weighted_total or 1.0)).alias(
            "forecast_count"
        ),
        "baseline",
    )


def company_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2024, 2, 26),
    horizon: int = 14,
    target: str | None = None,
) -> DataFrame:
    """Store and return each company's forecast and actual counts from the cut-off on."""
    daily_df = materialize(count_daily_legs(Snapshot(spark, data_dir)), "daily-legs")
    joined_df = forecast(daily_df, cut_off, horizon).join(
        daily_df, ["company_id", "day"], "left"
    )
    folder = ModelFolder(spark, target or new_work_folder(spark, "volume-forecast"))
    scores_df = folder.store_scores(
        joined_df.selectExpr(
            "company_id",
            "day",
            "coalesce(legs, 0) AS actual_count",
            "forecast_count",
            "baseline",
        )
    )
    metrics_df = scores_df.selectExpr(
        "sum(abs(forecast_count - actual_count)) AS total_error",
        "sum(abs(baseline - actual_count)) AS total_error_of_baseline",
    )
    folder.report(metrics_df.first().asDict())
    return scores_df.drop("baseline")
