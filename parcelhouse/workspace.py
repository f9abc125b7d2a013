"""Work folders on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

# Folders of the active ``steps_in`` contexts, innermost last.
_step_folder_stack: ContextVar[tuple[str, ...]] = ContextVar("step_homes", default=())


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelhouse-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/parcelhouse/{label}-{uuid.uuid4().hex}"


@contextmanager
def steps_in(folder: str) -> Iterator[None]:
    """Store intermediate results under ``folder`` for the duration of the context."""
    token = _step_folder_stack.set((*_step_folder_stack.get(), folder))
    try:
        yield
    finally:
        _step_folder_stack.reset(token)


def new_step_folder(spark: SparkSession, label: str, is_result: bool = False) -> str:
    """Return a unique intermediate path in the innermost ``steps_in`` context, or in its parent if ``is_result``."""
    parent_dirs = (
        _step_folder_stack.get()[:-1] if is_result else _step_folder_stack.get()
    )
    return (
        f"{parent_dirs[-1]}/{label}-{uuid.uuid4().hex}"
        if parent_dirs
        else new_work_folder(spark, label)
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a work folder as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = new_step_folder(spark, label)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_and_count(
    rows: DataFrame, label: str, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, expr(f"count_if({condition}) AS rows")), label
    )
    return materialized_df, observation.get["rows"]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` under the shared root to truncate the lineage, preserving partitioning and row order."""
    spark = rows.sparkSession
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lineage is retained so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but eager, so that Spark plans joins using the actual size of ``rows``.

    Otherwise Spark would overestimate a small key set filtered from a large table and shuffle that table for the join.
    """
    with cached(rows):
        rows.count()
        yield rows
