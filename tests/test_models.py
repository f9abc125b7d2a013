"""Test the models for holdout accuracy, target leakage and robustness to dirty or empty input."""

import math
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from parcelhouse.functions.duckdb_sql import valid_day
from parcelhouse.models import churn, pickup, segments, transit, volume
from parcelhouse.models.training import ModelFolder
from parcelhouse.plans.customers_sql import CUSTOMER_LIFECYCLE, DATED_SHIPMENTS
from parcelhouse.plans.dates_sql import LEGS_WITH_TIMES
from parcelhouse.plans.warehouse_sql import WAREHOUSE_DETAIL
from parcelhouse.storage.table import Table
from tests.support import (
    assert_matches_sql,
    make_records,
    run_sql,
    sample_folder,
    write_data_folder,
)

# Reference SQL for each model's output, excluding the last column (the prediction).
KNOWN_COLUMNS = {
    transit.transit_time_model: f"""
        SELECT id, CASE WHEN arrived > started THEN epoch(arrived - started) / 60 END AS actual_minutes
        FROM {LEGS_WITH_TIMES} WHERE started >= '2024-01-01'""",
    pickup.pickup_timeout_model: f"""
        SELECT id, CASE WHEN is_collect_package_timeout IN (0, 1) THEN is_collect_package_timeout END AS label
        FROM tbl_express_bill WHERE {valid_day("order_dt")} >= '2024-01-01'""",
    churn.customer_churn_model: f"""
        SELECT id, (NOT bool_or(sent BETWEEN '2023-12-15' AND '2024-03-13'))::INT AS churned
        FROM tbl_customer JOIN {DATED_SHIPMENTS} ON ciid = id GROUP BY id HAVING min(sent) < '2023-12-15'""",
    segments.customer_segments: f"""
        SELECT id, greatest(idle_days, 0) AS idle_days, total_count, greatest(total_amount, 0) AS spend
        FROM ({CUSTOMER_LIFECYCLE}) c WHERE c.idle_days IS NOT NULL""",
    volume.company_volume_forecast: f"""
        WITH legs AS (SELECT company_id, strptime(day, '%Y%m%d')::DATE AS day FROM ({WAREHOUSE_DETAIL}))
        SELECT company_id, ahead AS day, count(*) FILTER (day = ahead) AS actual_count
        FROM (SELECT *, DATE '2024-02-26' + unnest(range(14))::INT AS ahead FROM legs) l
        WHERE company_id IS NOT NULL GROUP BY company_id, ahead HAVING min(l.day) < '2024-02-26'""",
}

# Outcomes that must not leak into each model, as (table, SQL expressions that overwrite the outcome columns).
OUTCOMES = {
    transit.transit_time_model: (
        "tbl_transport_record",
        "if(start_vehicle_dt >= '2024', '2030-01-01 00:00:00', actual_arrivals_dt) AS actual_arrivals_dt, 0 AS state",
    ),
    pickup.pickup_timeout_model: (
        "tbl_express_bill",
        "if(order_dt >= '2024', 1, is_collect_package_timeout) AS is_collect_package_timeout, '' AS timeout_dt",
    ),
    churn.customer_churn_model: (
        "tbl_express_package",
        "if(cdt >= '2023-12-15', NULL, cdt) AS cdt",
    ),
    volume.company_volume_forecast: (
        "tbl_transport_record",
        "if(cdt >= '2024-02-26', NULL, cdt) AS cdt",
    ),
}


def area_under_roc(labels, scores):
    num_positives = labels.sum()
    return (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * (len(labels) - num_positives))


@pytest.mark.parametrize("is_empty", [False, True])
@pytest.mark.parametrize("model", KNOWN_COLUMNS)
def test_predictions_are_finite_on_dirty_or_empty_input(
    spark, dirty_folder, tmp_path, model, is_empty
):
    data_dir = write_data_folder(tmp_path) if is_empty else dirty_folder
    scored_df = model(spark, data_dir)
    assert_matches_sql(
        scored_df.drop(scored_df.columns[-1]), data_dir, KNOWN_COLUMNS[model]
    )
    predictions = [row[-1] for row in scored_df.collect()]
    assert bool(predictions) != is_empty
    assert all(math.isfinite(value) and value >= 0 for value in predictions)


@pytest.mark.parametrize("model", OUTCOMES)
def test_predictions_have_no_target_leakage(spark, tmp_path, model):
    (table, replace_exprs), sample_dir = OUTCOMES[model], sample_folder("sf0.001")
    for path in Path(sample_dir).glob("*.parquet"):
        shutil.copyfile(path, tmp_path / path.name)
    altered = run_sql(
        sample_dir, f"SELECT * REPLACE ({replace_exprs}, '' AS udt) FROM {table}"
    )
    pq.write_table(altered.to_arrow_table(), tmp_path / f"{table}.parquet")

    def get_predictions(data_dir):
        return {row[:-2]: row[-1] for row in model(spark, data_dir).collect()}

    assert get_predictions(str(tmp_path)) == pytest.approx(
        get_predictions(sample_dir), rel=1e-6
    )


def test_transit_model_outperforms_planned_duration(spark, tmp_path):
    data_dir = sample_folder("sf0.01")
    scored_pdf = transit.transit_time_model(
        spark, data_dir, target=str(tmp_path)
    ).toPandas()
    scored_pdf = scored_pdf.merge(
        run_sql(
            data_dir, "SELECT id, duration FROM tbl_transport_record WHERE duration > 0"
        ).df()
    ).dropna()
    model_mae, baseline_mae = (
        (scored_pdf[column] - scored_pdf.actual_minutes).abs().mean()
        for column in ("predicted_minutes", "duration")
    )
    assert model_mae < 0.5 * baseline_mae
    expected_metrics = {
        "rows": len(scored_pdf),
        "mean_error": model_mae,
        "mean_error_of_plan": baseline_mae,
    }
    assert ModelFolder(spark, str(tmp_path)).quality() == pytest.approx(
        expected_metrics
    )


@pytest.mark.parametrize(
    ("model", "least_area", "largest_bias"),
    [
        (pickup.pickup_timeout_model, 0.72, 0.02),
        (churn.customer_churn_model, 0.82, 0.07),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    spark, tmp_path, model, least_area, largest_bias
):
    scored_pdf = (
        model(spark, sample_folder("sf0.1"), target=str(tmp_path)).toPandas().dropna()
    )
    labels = scored_pdf.iloc[:, 1]
    probabilities = scored_pdf.iloc[:, 2]
    auc = area_under_roc(labels, probabilities)
    assert auc > least_area
    assert abs(labels.mean() - probabilities.mean()) < largest_bias
    assert ModelFolder(spark, str(tmp_path)).quality()[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.002)


def test_segments_are_compact_and_centroids_are_saved(spark, tmp_path):
    scored_pdf = segments.customer_segments(
        spark, sample_folder("sf0.01"), target=str(tmp_path)
    ).toPandas()
    features = np.log1p(scored_pdf[list(segments.MEASURES)].to_numpy(dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[scored_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(scored_pdf)), scored_pdf.segment].sum()
        < 0.3 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == scored_pdf.segment).mean() > 0.97
    saved_segments = sorted(Table(spark, str(tmp_path)).read().collect())
    assert np.allclose([row.centre for row in saved_segments], centroids)
    assert sum(row.size for row in saved_segments) == len(scored_pdf)


def test_forecast_outperforms_recent_mean_baseline(spark, tmp_path):
    volume.company_volume_forecast(
        spark, sample_folder("sf0.1"), date(2024, 2, 26), target=str(tmp_path)
    )
    metrics = ModelFolder(spark, str(tmp_path)).quality()
    assert metrics["total_error"] < 0.92 * metrics["total_error_of_baseline"]


def test_forecast_is_robust_to_spikes_and_zero_volume_days():
    def typical_volume(day):
        return (20 + day / 50 + 3 * (day % 7 < 5)) ** 2

    totals = {
        **{day: typical_volume(day) for day in range(-200, 0)},
        -3: 0,
        -4: 0,
        -10: 5000,
    }
    assert volume.forecast_network_totals(totals, 14) == pytest.approx(
        [typical_volume(day) for day in range(14)], rel=0.01
    )


@pytest.mark.parametrize("days", [1, 5, 27, 28, 1000])
def test_forecast_handles_any_history_length(days):
    assert volume.forecast_network_totals(
        dict.fromkeys(range(-days, 0), 100), 7
    ) == pytest.approx([100] * 7)


def test_forecast_learns_weekly_seasonality_from_three_weeks_of_history():
    totals = {day: 25 if day % 7 == 6 else 100 for day in range(-21, 0)}
    assert volume.forecast_network_totals(totals, 7) == pytest.approx(
        [100] * 6 + [25], rel=0.1
    )


def test_forecast_uses_history_older_than_one_year(spark):
    start_date = date(2024, 2, 26)
    legs = [
        (1, start_date - timedelta(days=days_ago), 10) for days_ago in range(1, 500)
    ]
    legs += [
        (2, start_date - timedelta(days=days_ago), 10) for days_ago in range(400, 500)
    ]
    forecast_df = volume.forecast(
        spark.createDataFrame(legs, "company_id long, day date, legs long"),
        start_date,
        1,
    )
    counts = dict(forecast_df.select("company_id", "forecast_count").collect())
    assert 0.1 < counts[2] < 1 < counts[1]


def test_transit_model_learns_slow_route_and_ignores_single_outlier(spark, tmp_path):
    legs = []
    for leg_id in range(600):
        started = datetime(2023, 9, 1) + timedelta(hours=5 * leg_id)
        route_id = leg_id % 5
        arrived = started + timedelta(
            minutes=(
                400 if route_id == 0 else 50_000 if leg_id == 1 else 95 + leg_id % 11
            )
        )
        legs.append((leg_id, route_id, 100, str(started), str(arrived)))
    legs = make_records(
        "id route_id duration start_vehicle_dt actual_arrivals_dt", *legs
    )
    predictions = transit.transit_time_model(
        spark, write_data_folder(tmp_path, tbl_transport_record=legs)
    ).collect()
    assert len(predictions) > 10
    for leg in predictions:
        assert leg.predicted_minutes == pytest.approx(
            100 if leg.id % 5 else 400, rel=0.04
        )
