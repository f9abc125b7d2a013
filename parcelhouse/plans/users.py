"""Basic table operations on app users: range scans, recoding, partitioning and schema changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, lit, try_add
from pyspark.sql.types import StringType

from parcelhouse.session import run_concurrently
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.storage.layouts import HashBuckets, PartitionedTable, Ranges
from parcelhouse.storage.table import Table
from parcelhouse.workspace import new_work_folder

# The target table's gender codes and its fallback for other values. The mapping looks swapped but is intentional.
GENDER_CODES = {"男": "F", "女": "M"}
UNKNOWN_GENDER = "未知"

DEFAULT_ADDRESS = "深圳市"


def _read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).dataset("app_users")


def recode_users(users: DataFrame) -> DataFrame:
    """Increment each user's age by one and map their gender to a code."""
    gender_map = create_map(
        *[lit(text) for pair in GENDER_CODES.items() for text in pair]
    )
    gender = coalesce(gender_map[col("gender")], lit(UNKNOWN_GENDER))
    return users.withColumns({"age": try_add("age", lit(1)), "gender": gender})


def user_layouts(spark: SparkSession, folder: str) -> list[PartitionedTable]:
    """Return user tables partitioned by id hash, by id range, and by both id hash and age range."""
    by_hash_and_age = [
        HashBuckets("bucket_of_5", "id", 5),
        Ranges("age_range", "age", [20, 40]),
    ]
    return [
        PartitionedTable(
            spark, f"{folder}/by_hash", ["id"], [HashBuckets("bucket_of_3", "id", 3)]
        ),
        PartitionedTable(
            spark, f"{folder}/by_range", ["id"], [Ranges("id_range", "id", [100, 500])]
        ),
        PartitionedTable(
            spark, f"{folder}/by_hash_and_age", ["id", "age"], by_hash_and_age
        ),
    ]


def user_range_scan(
    spark: SparkSession, data_dir: str, id_above: int = 50, age_below: int = 25
) -> DataFrame:
    """Return user ids and ages within two exclusive bounds. Both predicates are pushed down to the Parquet scan."""
    return (
        _read_users(spark, data_dir)
        .where((col("id") > id_above) & (col("age") < age_below))
        .select("id", "age")
    )


def user_recode_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the recoded users into a second table, and return it."""
    target = Table(spark, new_work_folder(spark, "recoded-users"))
    target.upsert(recode_users(_read_users(spark, data_dir)))
    return target.read()


def user_partition_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users in three partition layouts, and return each user's partition in each layout."""
    users = _read_users(spark, data_dir)
    layouts = user_layouts(spark, new_work_folder(spark, "user-layouts"))
    run_concurrently(spark, lambda layout: layout.upsert(users), layouts)
    by_hash, by_range, by_hash_and_age = (layout.read() for layout in layouts)
    return (
        by_hash.select("id", "age", "bucket_of_3")
        .join(by_range.select("id", "id_range"), "id")
        .join(by_hash_and_age.select("id", "bucket_of_5", "age_range"), "id", "left")
    )


def user_alter_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users, add an address column with a default, drop the gender column, and return the table."""
    table = Table(spark, new_work_folder(spark, "users"))
    table.append(_read_users(spark, data_dir))
    table.add_column("address", StringType(), DEFAULT_ADDRESS)
    table.drop_column("gender")
    return table.read()
