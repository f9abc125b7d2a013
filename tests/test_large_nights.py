"""Test that nightly runs on large tables use all cores, avoid redundant reads and match small-table results."""

import random
import re
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id, udf

from parcelhouse import sizing
from parcelhouse.operators.joins import SkewedKey, lookup
from parcelhouse.operators.keys import KeyFilter, apply_row_filter
from parcelhouse.plans import warehouse_sql
from parcelhouse.plans.details import widen_waybills
from parcelhouse.plans.night_cycle import run_nightly_cycle, warehouse_night_cycle
from parcelhouse.plans.night_cycle_sql import WAREHOUSE_NIGHT_CYCLE
from parcelhouse.plans.warehouse import SUBJECTS, Warehouse
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.storage.mirror import Mirror
from parcelhouse.storage.table import Table
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    make_records,
    sample_folder,
    settings,
    treated_as_large,
    write_data_folder,
)


def test_nightly_messages_are_parsed_on_all_cores(spark, tmp_path):
    arrival_expr = (
        "TIMESTAMP_NTZ '2024-03-15 00:00:00' + id * INTERVAL 1 MINUTE AS arrived_at"
    )
    archive_df = spark.range(8 * 1440, numPartitions=8).selectExpr(
        "id AS msg_id", arrival_expr
    )
    with treated_as_large(), patch.object(Mirror, "seed"), patch.object(
        Mirror, "apply", side_effect=Stop
    ) as apply:
        with pytest.raises(Stop):
            run_nightly_cycle(
                Snapshot(spark, str(tmp_path)),
                archive_df,
                str(tmp_path),
                date(2024, 3, 16),
            )
    partition_sizes = [
        size
        for _, size in apply.call_args.args[0]
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 1440
        and len(partition_sizes) == spark.sparkContext.defaultParallelism
    )


def test_large_key_filter_is_computed_once(spark):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda value: call_count.add(1) or value, "long"
    ).asNondeterministic()
    with treated_as_large():
        key_filter = KeyFilter.of(
            spark.range(10).select(counting_udf("id").alias("id")), "id"
        )
    assert_rows(apply_row_filter(spark.range(8, 20), key_filter), [(8,), (9,)])
    assert call_count.value == 10


@pytest.mark.parametrize("order_by", [None, "at"])
def test_filtered_read_after_few_changes_avoids_window(spark, tmp_path, order_by):
    rng = random.Random(5)
    table = Table(spark, str(tmp_path), order_by=order_by)
    timestamps = iter(rng.sample(range(2000), 2000))
    for ids in (range(30, 600), *[rng.sample(range(90), 40) for _ in range(3)]):
        changes = [
            (
                n,
                rng.randrange(2),
                next(timestamps),
                rng.choice(["insert", "update", "delete"]),
            )
            for n in ids
        ]
        table.apply(
            spark.createDataFrame(changes, "id long, kind long, at long, op string")
        )
    for condition in map(expr, ("kind = 0", "kind = 1", "id > 100", "kind = 2")):
        with treated_as_large():
            filtered_df = table.read(only=condition)
        assert "Window" not in get_physical_plan(filtered_df)
        assert_rows(filtered_df, table.read().where(condition).collect())


def test_snapshot_is_stored_without_cdc_metadata_columns(spark, tmp_path):
    snapshot = Snapshot(spark, sample_folder("sf0.001"))
    mirror = Mirror(spark, str(tmp_path), ["tbl_customer"])
    mirror.seed(snapshot)
    table = mirror.stored["tbl_customer"]
    customers_df = snapshot.table("tbl_customer")
    assert spark.read.parquet(*table.folders_in_use()).columns == [
        *customers_df.columns,
        "_exists",
    ]
    assert_rows(table.read(), [(*row, None, None) for row in customers_df.collect()])


def test_only_low_cardinality_columns_are_dictionary_encoded(spark, tmp_path):
    df = spark.range(10_000, numPartitions=1)
    Table(spark, str(tmp_path)).append(
        df.selectExpr("id", "md5(string(id % 9)) few", "md5(string(id % 4000)) many")
    )
    row_group = pq.read_metadata(next(tmp_path.rglob("*.parquet"))).row_group(0)
    assert (
        row_group.column(1).has_dictionary_page
        and not row_group.column(2).has_dictionary_page
    )


def test_duplicate_keys_are_detected_across_full_long_range(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    ids = [-(2**63), -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    assert table.replace(spark.createDataFrame(zip(ids), "id long")) == len(ids)
    for duplicate_id in (ids[0], -1, ids[-1]):
        with pytest.raises(
            ValueError, match=f"{duplicate_id}}} is given more than once"
        ):
            table.replace(spark.createDataFrame(zip([*ids, duplicate_id]), "id long"))


def test_waybills_without_legs_do_not_cause_partition_skew(spark, tmp_path):
    legs = (
        (1, "W1", 5),
        (2, "W1", 7),
        (3, "W2", 5),
        (4, "W2", None),
        (5, "W3", -1),
        (6, None, 5),
        (7, "W4", 8),
    )
    vehicles = [(n, f"plate {n}") for n in (*range(50_000), 8)]
    data_dir = write_data_folder(
        tmp_path,
        tbl_waybill=make_records(
            "id waybill_number", (0, None), *[(n, f"W{n}") for n in range(1, 400)]
        ),
        tbl_transport_record=make_records(
            "id pw_waybill_number transport_tool_id", *legs
        ),
        tbl_transport_tool=make_records("id license_plate", *vehicles),
    )
    sources = Snapshot(spark, data_dir)
    # Only the vehicle table exceeds the broadcast threshold.
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "20k",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        detail_df = widen_waybills(sources.table("tbl_waybill"), sources)
        partition_sizes = [
            size
            for _, size in detail_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 401 and max(partition_sizes) < 100
    with_vehicle_df = detail_df.select("id", "tt_id", "tt_name").dropna(thresh=2)
    assert_rows(
        with_vehicle_df, [(1, 7, "plate 7"), (4, 8, "plate 8"), (4, 8, "plate 8")]
    )


@pytest.mark.parametrize("name", ["express_bill", "waybill", "warehouse"])
def test_full_load_partition_count_scales_with_fact_table_size(
    spark, tmp_path, dirty_folder, name
):
    subject = SUBJECTS[name]
    sources = Snapshot(spark, dirty_folder)
    num_partitions = 2 * max(8, spark.sparkContext.defaultParallelism)
    bytes_per_partition = (
        sizing.get_input_bytes(sources.table(subject.facts)) // num_partitions
    )
    with treated_as_large(), patch.object(
        sizing, "SORTED_SHARE_BYTES", bytes_per_partition
    ):
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), patch.object(Table, "upsert") as upsert:
            Warehouse(sources, str(tmp_path)).load_detail(subject)
            df = upsert.call_args.args[0]
            assert str(num_partitions) in re.findall(
                r"_salt#\d+, (\d+)\), REPARTITION_BY_NUM", get_physical_plan(df)
            )
            assert_matches_sql(
                df, dirty_folder, getattr(warehouse_sql, f"{name.upper()}_DETAIL")
            )


@pytest.mark.parametrize(
    ("broadcast_limit", "shuffles", "tasks"), [("-1", 2, 20), ("1m", 0, 2)]
)
def test_salted_lookup_distributes_hot_and_null_keys_without_extra_shuffle(
    spark, broadcast_limit, shuffles, tasks
):
    key_expr = "CASE id % 5 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(4000, numPartitions=2).selectExpr("id", key_expr)
    lookup_df = spark.range(3000)
    with treated_as_large(), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        joined_df = lookup(
            df, SkewedKey(df, "key", tasks=20), lookup_df, doubled="2 * id"
        )
        assert get_physical_plan(joined_df).count("hashpartitioning") == shuffles
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert len(partition_sizes) == tasks and max(partition_sizes) < 2 * 4000 / tasks
    assert_rows(
        joined_df, df.selectExpr("*", "IF(key < 3000, 2 * key, NULL)").collect()
    )


def test_nightly_cycle_matches_sql_on_large_table_code_paths(spark):
    data_dir = sample_folder("sf0.01")
    with treated_as_large():
        assert_matches_sql(
            warehouse_night_cycle(spark, data_dir), data_dir, WAREHOUSE_NIGHT_CYCLE
        )
