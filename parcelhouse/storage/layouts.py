"""Hash and range partitioning for keyed tables, enabling partition pruning on key lookups and range scans."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from parcelhouse.storage.table import Table


@dataclass(frozen=True)
class HashBuckets:
    """Hash-partition rows by ``column`` into ``count`` buckets; ``name`` is the partition column."""

    name: str
    column: str
    count: int

    def place_of(self, value: Column) -> Column:
        return pmod(xxhash64(value), lit(self.count)).cast("int")


@dataclass(frozen=True)
class Ranges:
    """Range-partition rows by ``column``; ``name`` is the partition column.

    ``splits`` are inclusive lower bounds in ascending order.
    """

    name: str
    column: str
    splits: Sequence

    def place_of(self, value: Column) -> Column:
        return sum((value >= split).cast("int") for split in self.splits)


class PartitionedTable:
    """A keyed table with one partition column for each of its ``levels``.

    Partitions must be derived from key columns, or an update could leave a duplicate row in another partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        levels: Sequence[HashBuckets | Ranges],
    ):
        if any(level.column not in keys for level in levels):
            raise ValueError("a table can be partitioned by key columns only")
        self.keys = keys
        self.levels = levels
        partition_cols = [level.name for level in levels]
        # Include the partition columns in the key so that filters on them are pushed down to every segment.
        self.table = Table(
            spark,
            f"{path}/rows",
            [*keys, *partition_cols],
            partition_by=partition_cols,
            sort_by=keys,
        )
        self.rejects = Table(spark, f"{path}/rejects", ["row_digest"])

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows into their partitions. Rows with a null key column are deduplicated and sent to ``rejects``."""
        has_null_key = " OR ".join(f"{key} IS NULL" for key in self.keys)
        rejected_df = df.where(has_null_key).selectExpr(
            "*", "sha2(to_json(struct(*)), 256) AS row_digest"
        )
        self.rejects.upsert(rejected_df.distinct(), check_unique=False)
        partition_exprs = {
            level.name: level.place_of(col(level.column)) for level in self.levels
        }
        self.table.upsert(
            df.where(f"NOT ({has_null_key})").withColumns(partition_exprs)
        )

    def read(self) -> DataFrame:
        """Return all rows, including the partition columns."""
        return self.table.read()

    def read_equal(self, column: str, value) -> DataFrame:
        """Return the rows where ``column`` equals ``value``."""
        df = self.read()
        lookup_value = lit(value).cast(df.schema[column].dataType)
        for level in self.levels:
            if level.column == column:
                df = df.where(col(level.name) == level.place_of(lookup_value))
        return df.where(col(column) == lookup_value)

    def read_between(self, column: str, low, high) -> DataFrame:
        """Return the rows where ``column`` is between ``low`` and ``high``, inclusive."""
        df = self.read()
        for level in self.levels:
            if level.column == column and isinstance(level, Ranges):
                first_partition = bisect_right(level.splits, low)
                last_partition = bisect_right(level.splits, high)
                df = df.where(col(level.name).between(first_partition, last_partition))
        return df.where(col(column).between(low, high))

    def drop(self) -> None:
        self.table.drop()
        self.rejects.drop()
