"""Test that processing a single day or batch does not shuffle entire tables."""

import random
import re
from contextlib import nullcontext
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from parcelhouse.operators import keys
from parcelhouse.operators.keys import KeyFilter, filter_by_any_keys
from parcelhouse.plans import details
from parcelhouse.plans.warehouse import (
    EXPRESS_BILLS,
    TRANSPORT_RECORDS,
    WAYBILLS,
    Warehouse,
)
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.storage.table import Table
from tests.support import (
    assert_rows,
    get_physical_plan,
    run_sql,
    sample_folder,
    settings,
    treated_as_large,
)

DAY = date(2024, 3, 14)


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9999",
        },
    ):
        yield


def get_file_scans(df) -> list[tuple[str, str, str]]:
    """Return the location, pushed filters and read schema of each file scan."""
    blocks = [
        block
        for block in get_physical_plan(df).split("\n\n")
        if re.match(r"\(\d+\) Scan parquet", block.strip())
    ]
    labels = ("Location", "PushedFilters", "ReadSchema")
    scans = [
        tuple("".join(re.findall(f"{label}: (.*)", block)) for label in labels)
        for block in blocks
    ]
    return [scan for scan in scans if "/keys-" not in scan[0]]


@pytest.fixture(scope="module")
def nightly_table(spark, tmp_path_factory):
    """Load a table, then apply five nightly batches that each add a day, move an old row to it and delete another."""
    table = Table(spark, str(tmp_path_factory.mktemp("nights")))
    table.upsert(
        spark.range(100).selectExpr("id", "'day 0' AS day", "'wide' AS payload")
    )
    for batch in range(1, 6):
        changes = [
            (100 + batch, "insert"),
            (batch, "update"),
            (50 + batch, "delete"),
            (200 + batch, "update"),
        ]
        changes = spark.createDataFrame(changes, "id long, op string")
        table.apply(
            changes.selectExpr("*", f"'day {batch}' AS day", "'wide' AS payload")
        )
    return table


def test_day_filter_is_pushed_down_and_only_matching_ids_are_ranked(nightly_table):
    filtered_df = nightly_table.read(only=col("day") == "day 3")
    assert_rows(filtered_df.select("id"), [(3,), (103,)])
    (_, day_filters, day_scan_schema), (_, id_filters, id_scan_schema) = get_file_scans(
        filtered_df
    )
    assert "EqualTo(day,day 3)" in day_filters and "payload" in day_scan_schema
    assert "In(id, [103,203,3,53])" in id_filters and "payload" not in id_scan_schema


def test_row_with_updated_day_is_not_duplicated(nightly_table):
    first_day_df = nightly_table.read(only=col("day") == "day 0").select("id")
    assert_rows(first_day_df, [(n,) for n in range(100) if not 1 <= n % 50 <= 5])
    assert (
        nightly_table.read(only=col("day").isin("day 0", "day 3"))
        .where("id = 3")
        .count()
        == 1
    )


def test_key_filter_is_pushed_below_shuffles_and_windows(spark, nightly_table):
    ids_df = spark.createDataFrame([(2,), (7,), (52,), (105,), (None,)], "id long")
    in_list_df = nightly_table.read(only=KeyFilter.of(ids_df, "id"))
    with treated_as_large():
        semi_join_df = nightly_table.read(only=KeyFilter.of(ids_df, "id"))
    assert [
        ("In(id, [105,2,52,7])" in filters)
        for _, filters, _ in get_file_scans(in_list_df)
    ] == [True]
    assert (
        "GreaterThanOrEqual(id,2), LessThanOrEqual(id,105)"
        in get_file_scans(semi_join_df)[0][1]
    )
    plan_below_join = (
        get_physical_plan(semi_join_df)
        .split("\n\n")[0]
        .split("BroadcastHashJoin LeftSemi")[1]
    )
    assert not re.search("- (Exchange|Window)", plan_below_join)
    for df in (in_list_df, semi_join_df):
        assert_rows(
            df.select("id", "day"), [(2, "day 2"), (7, "day 0"), (105, "day 5")]
        )


@pytest.mark.parametrize("order_by", [None, "at"])
def test_filtered_reads_match_filtered_full_scan_after_random_changes(
    spark, tmp_path, order_by
):
    rng = random.Random(3)
    table = Table(spark, str(tmp_path), order_by=order_by)
    timestamps = iter(rng.sample(range(1000), 1000))
    for _ in range(6):
        ids = rng.sample(range(40), 20)
        changes = [
            (
                n,
                rng.randrange(4),
                next(timestamps),
                rng.choice(["insert", "update", "delete"]),
            )
            for n in ids
        ]
        table.apply(
            spark.createDataFrame(changes, "id long, kind long, at long, op string")
        )
    assert_rows(
        table.read(only=col("kind") == 1), table.read().where("kind = 1").collect()
    )
    with treated_as_large(), patch.object(keys, "MOST_BROADCAST_BYTES", 0):
        for column in ("kind", "id"):
            filtered_df = table.read(
                only=KeyFilter.of(spark.range(1, 20, 2), "id", column)
            )
            assert "Broadcast" not in get_physical_plan(filtered_df)
            assert_rows(
                filtered_df,
                table.read().where(f"{column} < 20 AND {column} % 2 = 1").collect(),
            )


@pytest.mark.parametrize("size", [nullcontext, treated_as_large])
def test_filter_by_any_keys_keeps_rows_matching_any_filter(spark, size):
    df = spark.range(20).selectExpr("id", "nullif(id % 7, 0) AS other")
    with size():
        filtered_df = filter_by_any_keys(
            df,
            [
                KeyFilter.of(spark.range(3), "id"),
                KeyFilter.of(spark.range(6, 10), "id", "other"),
            ],
        )
    assert_rows(filtered_df, [(0, None), (1, 1), (2, 2), (6, 6), (13, 6)])


def assert_range_filter_pushdown(df):
    scans = [scan for scan in get_file_scans(df) if "ods_network" not in scan[0]]
    assert (
        len(scans) > 2
        and [scan for scan in scans if "GreaterThanOrEqual" not in scan[1]] == []
    )


@pytest.mark.parametrize(
    "subject",
    [EXPRESS_BILLS, WAYBILLS, TRANSPORT_RECORDS],
    ids=lambda subject: subject.name,
)
def test_nightly_detail_pushes_range_filters_to_all_growing_tables(
    spark, tmp_path, subject
):
    with treated_as_large():
        detail_df = Warehouse(
            Snapshot(spark, sample_folder("sf0.01")), str(tmp_path)
        ).widened_days(subject, [DAY])
    assert_range_filter_pushdown(detail_df)


def test_incremental_totals_read_and_write_only_affected_customers_and_packages(
    spark, tmp_path
):
    totals = Warehouse(
        Snapshot(spark, sample_folder("sf0.01")), str(tmp_path)
    ).customer_totals()
    totals.load(before=DAY)
    with treated_as_large(), patch.object(
        totals.table, "upsert", wraps=totals.table.upsert
    ) as upsert:
        totals.add_day(DAY)
    assert_range_filter_pushdown(upsert.call_args.args[0])
    senders_sql = (
        f"SELECT ciid FROM tbl_consumer_sender_info WHERE left(cdt, 10) = '{DAY}'"
    )
    expected = run_sql(
        sample_folder("sf0.01"),
        f"SELECT count(*) FROM tbl_customer WHERE id IN ({senders_sql})",
    )
    assert [(totals.table.version().segments[-1].rows,)] == expected.fetchall()


def test_skewed_transport_joins_are_salted_and_unique_key_joins_reuse_shuffle(spark):
    sources = Snapshot(spark, sample_folder("sf0.01"))
    with treated_as_large():
        plan = get_physical_plan(
            details.widen_transport_records(
                sources.table("tbl_transport_record"), sources
            )
        )
    assert len(re.findall(r"Left keys \[2\]: \[_sought#\d+L?, _salt", plan)) == 4
    assert len(re.findall(r"hashpartitioning\(ciid", plan)) == 1
    plan = get_physical_plan(
        details.with_shipment_totals(sources.table("tbl_customer"), sources)
    )
    assert plan.split("\n\n")[0].count("Exchange") == 4
