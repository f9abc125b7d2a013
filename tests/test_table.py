import random
import re
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import IntegerType, StringType

from parcelhouse.plans.users import user_layouts, user_partition_layouts
from parcelhouse.storage import segments
from parcelhouse.storage.files import Folder
from parcelhouse.storage.layouts import PartitionedTable, Ranges
from parcelhouse.storage.table import Table
from parcelhouse.storage.versions import VersionLog
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_rows,
    failing_publish,
    get_physical_plan,
    sample_folder,
)


@pytest.fixture
def rows(spark):
    return lambda *values, schema="id long, name string": spark.createDataFrame(
        list(values), schema
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows):
    people_table = Table(spark, str(tmp_path / "people"))
    people_table.upsert(rows((1, "one"), (2, "two")))
    return people_table


def test_upsert_updates_and_inserts_with_snapshot_isolation(table, rows):
    before_df = table.read()
    assert table.upsert(rows((2, None), (3, "three"))) == 2
    assert_rows(table.read(), [(1, "one"), (2, None), (3, "three")])
    assert_rows(before_df, [(1, "one"), (2, "two")])
    assert_rows(table.read(1), [(1, "one"), (2, "two")])


def test_insert_rejects_existing_keys_and_accepts_deleted_keys(table, rows):
    assert table.delete(rows((1, "x"), (1, "y"), (9, "z"))) == 1
    rejected_df = table.insert(rows((1, "again"), (2, "other")))
    assert_rows(rejected_df, [(2, "other")])
    assert_rows(table.read(), [(1, "again"), (2, "two")])


def test_update_sets_only_specified_columns_and_does_not_insert(table, rows):
    table.add_column("age", IntegerType(), 30)
    assert table.update(rows((1, None), (7, 70), schema="id long, age int")) == 1
    table.update(
        rows(
            (2, "zwei", 5, ["name"]),
            schema="id long, name string, age int, sets array<string>",
        ),
        given="sets",
    )
    assert_rows(table.read(), [(1, "one", None), (2, "zwei", 30)])


@pytest.mark.parametrize(
    ("values", "schema", "complaint"),
    [
        ([(3, "a"), (3, "b")], "id long, name string", "more than once"),
        ([(None, "a")], "id long, name string", "null key"),
        ([(3, 3)], "id long, name int", "must be string"),
        ([(3,)], "id long", "missing"),
        ([(3, "a", "b")], "id long, name string, extra string", "no columns"),
    ],
)
def test_invalid_rows_are_not_committed(table, rows, values, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        table.upsert(rows(*values, schema=schema))
    assert table.version().number == 1


@pytest.mark.parametrize("order", [None, "at"])
@pytest.mark.parametrize("op", ["merge", None])
def test_unknown_operation_fails_entire_write(table, rows, op, order):
    changes_df = rows(
        (1, "x", "delete", 1),
        (2, "y", op, 2),
        schema="id long, name string, op string, at int",
    )
    with pytest.raises(Exception, match="unknown operation"):
        table.apply(changes_df if order else changes_df.drop("at"), order=order)
    assert_rows(table.read(), [(1, "one"), (2, "two")])


def test_failure_before_commit_leaves_table_unchanged_and_allows_retry(table, rows):
    with failing_publish("people"), pytest.raises(Stop):
        table.upsert(rows((1, "lost")), {"done": True})
    assert table.note("done") is None
    assert_rows(table.read(), [(1, "one"), (2, "two")])
    table.upsert(rows((1, "kept")), {"done": True})
    assert table.note("done") is True
    assert_rows(table.read(), [(1, "kept"), (2, "two")])


def test_conflicting_concurrent_commit_fails(spark, table, rows):
    version_log = VersionLog(Folder(spark, table.path))
    stale_version = version_log.latest()
    table.upsert(rows((3, "three")))
    with pytest.raises(FileExistsError):
        version_log.publish(stale_version)


def test_finds_latest_version_across_many_commits(spark, table):
    for step in range(37):
        table.record({"step": step})
        assert Table(spark, table.path).note("step") == step


@pytest.mark.parametrize("is_ordered", [False, True])
def test_random_operations_match_dict_model_across_compactions(
    spark, tmp_path, rows, monkeypatch, is_ordered
):
    monkeypatch.setattr(segments, "MOST_SEGMENTS", 3)
    rng = random.Random(4)
    expected = {key: "start" for key in range(6, 120)}
    target = Table(spark, str(tmp_path), order_by="at" if is_ordered else None)
    initial_df = rows(
        *[(key, name, None) for key, name in expected.items()],
        schema="id long, name string, at int",
    )
    target.append(initial_df if is_ordered else initial_df.drop("at"))

    changes = [
        (
            rng.randrange(14),
            f"v{seq}",
            rng.choice(["insert", "update", "update", "delete"]),
            seq,
        )
        for seq in range(63)
    ]
    for key, name, op, _ in changes:
        if op == "delete":
            expected.pop(key, None)
        elif op == "insert" or key in expected:
            expected[key] = name
    if is_ordered:
        changes += rng.sample(changes, 9)
        rng.shuffle(changes)
    for offset in range(0, len(changes), 9):
        target.apply(
            rows(
                *changes[offset : offset + 9],
                schema="id long, name string, op string, at int",
            ),
            order="at",
        )
        assert len(target.version().segments) <= 3
        if offset == 27:
            target.compact()

    assert_rows(target.read().drop("at"), expected.items())
    target.compact()
    assert_rows(target.read().drop("at"), expected.items())
    assert "Exchange" not in get_physical_plan(target.read())
    assert len(target.folders_in_use()) == 1


def test_small_upsert_does_not_rewrite_or_shuffle_large_table(spark, tmp_path, rows):
    target = Table(spark, str(tmp_path))
    target.append(spark.range(5000).selectExpr("id", "'start' AS name"))
    target.upsert(rows((5, "new")))
    assert [segment.rows for segment in target.version().segments] == [5000, 1]
    assert "SortMergeJoin" not in get_physical_plan(target.read())
    assert_rows(target.read().groupBy("name").count(), [("start", 4999), ("new", 1)])


@pytest.mark.parametrize("order_by", [None, "at"])
def test_base_snapshot_is_scanned_once_after_inserts_and_deletes(
    spark, tmp_path, rows, order_by
):
    target = Table(spark, str(tmp_path), null_keys=True, order_by=order_by)
    initial_rows = [(key, "start", None) for key in (None, 1, 9, *range(40))]
    target.append(rows(*initial_rows, schema="id long, name string, at int"))
    changes = [
        (1, "a", 1, "insert"),
        (1, "", 2, "insert"),
        (2, None, None, "insert"),
        (3, "b", 1, "delete"),
    ]
    changes += [
        (None, "c", 1, "insert"),
        (50, "d", 1, "insert"),
        (50, "d", 1, "insert"),
        (51, "e", 1, "delete"),
    ]
    changes_df = rows(*changes, schema="id long, name string, at int, op string")
    target.apply(
        changes_df if order_by else changes_df.selectExpr("*", "at AS turn"),
        order=order_by or "turn",
    )
    assert "LeftAnti" in get_physical_plan(
        target.read()
    ) and "LeftSemi" not in get_physical_plan(target.read())
    unchanged_rows = [
        (key, "start") for key, *_ in initial_rows if key not in (None, 1, 2, 3)
    ]
    assert_rows(
        target.read().drop("at"),
        [*unchanged_rows, (1, ""), (2, None), (None, "c"), (50, "d")],
    )


def test_read_merges_base_rows_with_late_changes_updates_and_reinserts(
    spark, tmp_path, rows
):
    initial_df = spark.range(40).selectExpr("id", "'start' AS name", "5 AS at")
    schema = "id long, name string, at int"
    ordered_table = Table(spark, f"{tmp_path}/late", order_by="at")
    updated_table = Table(spark, f"{tmp_path}/updated")
    reinserted_table = Table(spark, f"{tmp_path}/returned")
    for target in (ordered_table, updated_table, reinserted_table):
        target.append(initial_df)
    ordered_table.upsert(rows((1, "stale", 4), (2, "new", 6), schema=schema))
    updated_table.apply(
        rows(
            (2, "new", 6, "update"),
            (50, "absent", 6, "update"),
            schema=f"{schema}, op string",
        )
    )
    reinserted_table.delete(spark.range(2, 3))
    reinserted_table.insert(rows((2, "new", 6), schema=schema))
    for target in (ordered_table, updated_table, reinserted_table):
        assert_rows(
            target.read(), [*initial_df.where("id != 2").collect(), (2, "new", 6)]
        )


def test_read_is_correct_when_version_file_lacks_segment_flags(spark, tmp_path, rows):
    target = Table(spark, str(tmp_path), order_by="name")
    target.append(spark.range(40).selectExpr("id", "'m' AS name"))
    target.upsert(rows((1, "a"), (2, "z")))
    read_text = Folder.read_text
    with patch.object(
        Folder,
        "read_text",
        lambda *args: re.sub(r', "has_\w+": \w+', "", read_text(*args)),
    ):
        assert_rows(Table(spark, str(tmp_path)).read().where("name != 'm'"), [(2, "z")])


def test_rows_below_changed_key_range_bypass_join(spark, tmp_path, rows):
    target = Table(spark, str(tmp_path))
    target.append(spark.range(5000).selectExpr("id", "'start' AS name"))
    target.upsert(rows((4990, "new"), (5000, "new")))
    assert "LessThan(id,4990)" in get_physical_plan(target.read())
    assert_rows(target.read().groupBy("name").count(), [("start", 4999), ("new", 2)])


def test_touched_since_includes_deleted_rows_before_and_after_compaction(table, rows):
    table.upsert(rows((3, "three")))
    table.delete(rows((1, "one")))
    assert_rows(table.touched_since(1), [(1, "one"), (3, "three")])
    table.compact()
    assert {(1, "one"), (3, "three")} <= set(
        map(tuple, table.touched_since(1).collect())
    )


def test_add_column_applies_default_and_does_not_restore_dropped_data(table, rows):
    table.add_column("city", StringType(), "it's \\ here")
    table.upsert(rows((3, "three")))
    table.upsert(rows((2, "two", None), schema="id long, name string, city string"))
    table.drop_column("name")
    table.add_column("name", IntegerType())
    assert_rows(
        table.read(),
        [(1, "it's \\ here", None), (2, None, None), (3, "it's \\ here", None)],
    )


def test_invalid_schema_changes_are_rejected(table):
    with pytest.raises(ValueError, match="key"):
        table.drop_column("id")
    with pytest.raises(ValueError, match="no column"):
        table.drop_column("age")
    with pytest.raises(ValueError, match="already"):
        table.add_column("NAME", StringType())
    with pytest.raises(PySparkException):
        table.add_column("age", IntegerType(), "old")
    assert table.read().columns == ["id", "name"]


def test_dropped_table_can_be_recreated(table, rows):
    table.drop()
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(rows((5, 1.5), schema="id long, weight double"))
    assert_rows(table.read(), [(5, 1.5)])
    assert not table.version().schema["id"].nullable


def test_partitioned_reads_use_partition_pruning(spark, tmp_path):
    users_df = spark.range(600).selectExpr("id", "int(nullif(id % 60, 59)) AS age")
    hash_layout, range_layout, composite_layout = user_layouts(spark, str(tmp_path))
    for layout in (hash_layout, range_layout, composite_layout):
        layout.upsert(users_df)
        layout.upsert(users_df.where("id = 120"))

    cases = [
        (hash_layout.read_equal("id", 120), "bucket_of_3", 1),
        (range_layout.read_equal("id", 500), "id_range", 1),
        (range_layout.read_between("id", 100, 499), "id_range", 400),
        (composite_layout.read_between("age", 19, 20), "age_range", 20),
    ]
    for result_df, partition_col, expected_count in cases:
        assert result_df.count() == expected_count
        plan = get_physical_plan(result_df)
        assert len(
            re.findall(f"PartitionFilters: .*{partition_col}", plan)
        ) == plan.count("ReadSchema")
    assert composite_layout.rejects.read().count() == 10
    composite_layout.drop()
    assert not composite_layout.table.exists()


def test_partition_columns_must_be_key_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="key columns"):
        PartitionedTable(
            spark, str(tmp_path), ["id"], [Ranges("age_range", "age", [20])]
        )


def test_users_are_assigned_to_expected_range_partitions(spark, dirty_folder):
    assignments_df = user_partition_layouts(spark, dirty_folder)
    expected_sql = """
        SELECT id, age, CASE WHEN id < 100 THEN 0 WHEN id < 500 THEN 1 ELSE 2 END AS id_range,
            CASE WHEN age < 20 THEN 0 WHEN age < 40 THEN 1 WHEN age >= 40 THEN 2 END AS age_range
        FROM app_users
    """
    assert_matches_sql(
        assignments_df.drop("bucket_of_3", "bucket_of_5"), dirty_folder, expected_sql
    )
    assert assignments_df.where("(age IS NULL) != (bucket_of_5 IS NULL)").isEmpty()


def test_hash_buckets_are_evenly_distributed(spark):
    assignments_pdf = user_partition_layouts(spark, sample_folder("sf0.01")).toPandas()
    for num_buckets in (3, 5):
        bucket_fractions = assignments_pdf[f"bucket_of_{num_buckets}"].value_counts(
            normalize=True
        )
        assert set(bucket_fractions.index) == set(range(num_buckets))
        assert bucket_fractions.max() < 1.25 / num_buckets
