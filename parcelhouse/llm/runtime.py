"""Shared Spark utilities for corpus operators: running Python on executors and materializing intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    lit,
    octet_length,
    size,
    struct,
    transform,
)

from parcelhouse.functions.text import name_sql
from parcelhouse.llm.arrays import batch_slices
from parcelhouse.sizing import get_shuffle_partitions
from parcelhouse.storage.files import Folder
from parcelhouse.workspace import new_work_folder, new_step_folder

MOST_BROADCAST_ROWS = 500_000
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_contexts: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, once per application."""
    package = Path(__file__).resolve().parents[1]
    # If the library was loaded from an archive, ``--py-files`` has already distributed it to the executors.
    if spark.sparkContext in _shipped_contexts or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, new_work_folder(spark, "library"))
    name = f"{package.name}-workers.zip"
    folder.publish_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``function`` to Arrow batches, each sliced to a few megabytes of the ``sized_by`` column."""
    ship_library(rows.sparkSession)

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_slices(batch[sized_by]):
                yield function(batch[chunk])

    return rows.mapInArrow(apply_in_slices, schema)


def batch_function(
    spark: SparkSession, function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Wrap ``function`` in an Arrow UDF that processes a few megabytes of its first argument at a time."""
    ship_library(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(*(col[chunk] for col in columns))
                for chunk in batch_slices(columns[0])
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again in a filter on its result.
    return arrow_udf(apply_in_slices, returns).asNondeterministic()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, *added: Column | str) -> DataFrame:
    """Expand the ``row`` struct and append the ``added`` columns, which replace any fields of the same name."""
    combined = rows.select("row", *added)
    added_names = combined.columns[1:]
    passthrough_names = [
        name
        for name in combined.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return combined.select(
        *[f"row.{name_sql(name)}" for name in passthrough_names], *added_names
    )


@dataclass(frozen=True)
class MaterializedRows:
    """A DataFrame materialized in the shared work folder, with a ``count`` of its rows or of its array elements."""

    rows: DataFrame
    count: int

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough. Assumes narrow, fixed-width entries."""
        return broadcast(self.rows) if self.count <= MOST_BROADCAST_ROWS else self.rows


def store(
    rows: DataFrame, label: str, listed: str | None = None, is_result: bool = False
) -> MaterializedRows:
    """Materialize ``rows`` in the shared work folder to survive executor loss, and clean up upstream shuffle files.

    If ``listed`` names an array column, its elements are counted instead of the rows.
    """
    spark = rows.sparkSession
    folder = new_step_folder(spark, label, is_result)
    count = coalesce(F.sum(size(listed)), lit(0)) if listed else F.count("*")
    observation = Observation()
    previous_setting = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        rows.observe(observation, count.alias("rows")).write.parquet(
            folder, compression="zstd"
        )
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_setting)
    return MaterializedRows(
        spark.read.schema(rows.schema).parquet(folder), observation.get["rows"]
    )


def estimate_group_count(documents: DataFrame, group_bytes: int) -> int:
    """Estimate the number of groups needed for each to hold about ``group_bytes`` of ``text``."""
    row_overhead = 64
    total_bytes = documents.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + row_overhead)
    ).first()[0]
    return (total_bytes or 0) // group_bytes + 1


def group_round_robin(rows: DataFrame, number: str, num_groups: int) -> GroupedData:
    """Group by ``number``, an int column of zero-based group ids, and assign the groups to partitions round-robin.

    Hash-partitioning a few large groups would cause skew, overloading some tasks and leaving others idle.
    """
    return rows.repartitionById(
        min(num_groups, get_shuffle_partitions(rows)), number
    ).groupBy(number)
