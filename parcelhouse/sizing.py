"""Size estimates and partitioning heuristics based on query plan statistics, without running a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Inputs up to this size fit in a single task, so skew detection costs more than it saves.
SMALL_INPUT_BYTES = 4 << 20
# Minimum input size that justifies a separate task, and Spark's minimum split size when reading files.
SMALLEST_SHARE_BYTES = 256 << 10
_SMALLEST_SPLIT_BYTES = 4 << 20
# Typical row group size. Parquet files can only be split at row group boundaries.
_ROW_GROUP_BYTES = 128 << 20
# Rows take about ten times their Parquet size in memory, and a task that joins and then sorts them holds two copies.
SORTED_SHARE_BYTES = 8 << 20


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files and other sources."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def is_small(rows: DataFrame) -> bool:
    return get_input_bytes(rows) <= SMALL_INPUT_BYTES


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast join threshold."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    return (
        int(str(plan.stats().sizeInBytes())) <= plan.conf().autoBroadcastJoinThreshold()
    )


def estimate_sort_partitions(rows: DataFrame) -> int | None:
    """Estimate the number of partitions needed to join and sort a DataFrame's entire input in memory.

    Returns None if one partition per core is enough. Spark's own sizing uses compressed sizes and never exceeds the
    configured shuffle partition count.
    """
    num_partitions = get_input_bytes(rows) // SORTED_SHARE_BYTES
    return (
        max(num_partitions, get_shuffle_partitions(rows))
        if num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else None
    )


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by a high-cardinality ``key`` if the input has too few splits to use the available cores.

    Useful before expensive per-row work such as JSON parsing, since a few megabytes of Parquet can decompress to many
    times as much text.
    """
    input_bytes = get_input_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, input_bytes // SMALLEST_SHARE_BYTES)
    num_splits = input_bytes // _ROW_GROUP_BYTES + 1
    if num_partitions > 2 * num_splits:
        num_splits = max(
            num_splits,
            min(input_bytes // _SMALLEST_SPLIT_BYTES + 1, len(rows.inputFiles())),
        )
    return (
        rows.repartition(num_partitions, key)
        if num_partitions > 2 * num_splits
        else rows
    )


def repartition_after_filter(rows: DataFrame, key: str) -> DataFrame:
    """Repartition filtered rows by a high-cardinality ``key`` before expensive per-row work.

    An archive stores each day in a few adjacent files, so filtering by day leaves all rows in a few partitions.
    """
    if is_small(rows):
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(
            num_cores,
            min(
                get_shuffle_partitions(rows), get_input_bytes(rows) // _ROW_GROUP_BYTES
            ),
        ),
        key,
    )
