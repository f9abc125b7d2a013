"""Column profiles for reconciling mirrored tables with the source by content as well as by row count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from parcelhouse.functions.text import name_sql, text_sql
from parcelhouse.operators.joins import union_all
from parcelhouse.session import run_concurrently
from parcelhouse.sources.registry import FREIGHT, topic_of
from parcelhouse.sources.snapshot import SNAPSHOT_TABLES, Snapshot
from parcelhouse.storage.mirror import Mirror
from parcelhouse.storage.table import Table
from parcelhouse.workspace import new_work_folder

PROFILED_TABLES = tuple(
    table for table in SNAPSHOT_TABLES if topic_of(table) == FREIGHT
)

_COLUMN = ["table_name", "column_name", "data_type"]
# Maps each unpivoted value column to the source types it can hold losslessly. The first is the column's own type.
_CARRIERS = {"whole": ("bigint", "int"), "fraction": ("double",), "text": ("string",)}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, non-null count, exact distinct count, minimum and maximum per table and column.

    Each table is scanned once, and equal values are pre-aggregated before the single large shuffle.
    """
    unpivoted, column_structs = [], []
    for table, df in tables.items():
        stack_rows = []
        for name, dtype in df.dtypes:
            column_structs.append(
                f"struct({', '.join(map(text_sql, (table, name, dtype)))})"
            )
            values = [
                f"CAST({name_sql(name) if dtype in types else 'NULL'} AS {types[0]})"
                for types in _CARRIERS.values()
            ]
            stack_rows.append(", ".join([str(len(column_structs) - 1), *values]))
        unpivoted.append(
            df.selectExpr(
                f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (place, {', '.join(_CARRIERS)})"
            )
        )

    numeric_value = coalesce(col("whole").cast("double"), "fraction")
    is_not_null = numeric_value.isNotNull() | col("text").isNotNull()
    counts = {
        "row_count": F.sum("count"),
        "filled_rows": F.sum(when(is_not_null, col("count"))),
        "distinct_values": count_if(is_not_null),
    }
    min_max = {"min_number": F.min(numeric_value), "max_number": F.max(numeric_value)}
    min_max |= {"min_text": F.min("text"), "max_text": F.max("text")}
    values = union_all(unpivoted).groupBy("place", *_CARRIERS).count()
    stats = values.groupBy("place").agg(
        *[expr.alias(name) for name, expr in (counts | min_max).items()]
    )
    columns = values.sparkSession.sql(
        f"SELECT posexplode(array({', '.join(column_structs)}))"
    ).select("pos", "col.*")
    return (
        columns.toDF("place", *_COLUMN)
        .join(stats, "place", "left")
        .drop("place")
        .fillna(0, list(counts))
    )


def mirror_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the freight tables from the snapshot and all archived messages, then store and return their profile."""
    snapshot = Snapshot(spark, data_dir)
    folder = new_work_folder(spark, "profiled")
    mirror = Mirror(spark, folder, PROFILED_TABLES)
    mirror.seed(snapshot)
    mirror.apply(
        snapshot.messages().unionByName(snapshot.messages("migration_messages"))
    )
    tables = dict(
        zip(
            PROFILED_TABLES,
            run_concurrently(spark, mirror.source_rows, PROFILED_TABLES),
        )
    )
    report = Table(spark, f"{folder}/column_profile", _COLUMN[:2])
    report.replace(profile_columns(tables), check_unique=False)
    return report.read()
