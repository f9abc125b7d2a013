"""The end-to-end nightly cycle: merge the CDC feeds into the source tables, then update all twelve warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelhouse.operators.joins import union_all
from parcelhouse.plans.nightly import ONE_DAY, run_warehouse
from parcelhouse.plans.warehouse import SUBJECTS, Warehouse
from parcelhouse.sizing import repartition_after_filter
from parcelhouse.sources.snapshot import (
    SNAPSHOT_DATE,
    SNAPSHOT_TABLES,
    Snapshot,
    Sources,
)
from parcelhouse.storage.mirror import Mirror
from parcelhouse.workspace import new_work_folder

_MERGE_WATERMARK_KEY = "merged_messages_before"


def run_nightly_cycle(
    snapshot: Sources,
    messages: DataFrame,
    folder: str,
    run_date: date,
    first_run: bool = False,
) -> Warehouse:
    """Run one nightly cycle for the warehouse in ``folder``. Repeat the same call to resume an interrupted run.

    A first run seeds the source tables from ``snapshot`` and does a full load. A later run merges the ``messages``
    that arrived since the last watermark and before ``run_date``, then incrementally loads the previous day.
    """
    mirror = Mirror(snapshot.spark, f"{folder}/sources", SNAPSHOT_TABLES)
    mirror.seed(snapshot)
    watermark_table = mirror.stored[SNAPSHOT_TABLES[0]]
    watermark = watermark_table.note(_MERGE_WATERMARK_KEY, str(date.min))
    if not first_run and watermark < str(run_date):
        start_ts, end_ts = (
            lit(str(day)).cast("timestamp_ntz") for day in (watermark, run_date)
        )
        new_messages = messages.where(
            (col("arrived_at") >= start_ts) & (col("arrived_at") < end_ts)
        )
        mirror.apply(repartition_after_filter(new_messages, "msg_id"))
        watermark_table.record({_MERGE_WATERMARK_KEY: str(run_date)})
    warehouse = Warehouse(mirror, folder)
    run_warehouse(warehouse, run_date, first_run)
    return warehouse


def unpivot_summaries(warehouse: Warehouse) -> DataFrame:
    """Unpivot the six summary tables into ``table_name``, ``id``, ``metric`` and ``value``."""
    unpivoted = []
    for subject in SUBJECTS.values():
        summary = warehouse.summary(subject).read()
        map_entries = ", ".join(
            f"'{column}', double({column})" for column in summary.columns[1:]
        )
        table_name_expr = f"'{subject.name}_summary' AS table_name"
        unpivoted.append(
            summary.selectExpr(
                table_name_expr, "id", f"explode(map({map_entries})) AS (metric, value)"
            )
        )
    return union_all(unpivoted)


def warehouse_night_cycle(
    spark: SparkSession, data_dir: str, first_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return all summary metrics after an initial load and the following nightly cycle."""
    snapshot = Snapshot(spark, data_dir)
    folder = new_work_folder(spark, "warehouse")
    run_nightly_cycle(snapshot, snapshot.messages(), folder, first_date, first_run=True)
    return unpivot_summaries(
        run_nightly_cycle(snapshot, snapshot.messages(), folder, first_date + ONE_DAY)
    )
