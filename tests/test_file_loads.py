"""File ingestion and export tests. All files are synthetic; some lines are deliberately malformed."""

import pyarrow.parquet as pq

from parcelhouse.plans.file_loads import ExportLoader, OrderBook, insert_exports
from parcelhouse.plans.transport import export_sorted
from parcelhouse.sources.order_files import read_order_lines
from parcelhouse.sources.registry import schema_of
from parcelhouse.sources.text_files import read_lines
from parcelhouse.storage.table import Table
from tests.support import assert_rows, make_file_line_rows, settings


def write_landing_file(folder, relative_path, *lines):
    path = folder / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\r\n".join(lines).encode())


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    write_landing_file(tmp_path, "a/long.csv", *map(str, range(1, 3001)))
    write_landing_file(tmp_path, "b/short.csv", "1", "2")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_lines(spark, f"{tmp_path}/*/*.csv", depth=2)
    line_counts = {"a/long.csv": 3000, "b/short.csv": 2}
    assert_rows(
        lines_df,
        [
            (path, line_no, str(line_no))
            for path, count in line_counts.items()
            for line_no in range(1, count + 1)
        ],
    )


def test_export_loader_casts_values_tracks_line_status_and_loads_files_once(
    spark, tmp_path
):
    status_by_line = {
        " N1 ,1,,2022/6/2 9:05,red": "loaded",
        "N2,2": "loaded",
        ",3, ,,,": "loaded",
        "N4,01": "duplicate",
        " ": "blank",
        "N5,5,1,,red,more": "too_many_fields",
        "N6,,1": "bad_value",
        "N7,7,1.5": "bad_value",
        "N8,8,1,2022-02-30 00:00:00": "bad_value",
    }
    write_landing_file(
        tmp_path,
        "in/tbl_pkg/1.csv",
        '﻿"pw_bill",id,pw_dot_id,cdt,colour',
        *status_by_line,
    )
    write_landing_file(tmp_path, "in/tbl_dot/1.csv", "id,dot_name")
    loader = ExportLoader(spark, str(tmp_path / "out"))

    def run_load():
        loader.load(read_lines(spark, f"{tmp_path}/in/*/*.csv", depth=2))
        return (
            loader.table("tbl_pkg")
            .read()
            .select("id", "pw_bill", "pw_dot_id", "warehouse_id", "cdt")
        )

    expected_rows = [
        (1, "N1", 0, None, "2022-06-02 09:05:00"),
        (2, "N2", None, None, None),
        (3, None, 0, None, None),
    ]
    assert_rows(run_load(), expected_rows)
    assert_rows(
        loader.ledger.read().select("line_no", "status"),
        enumerate(status_by_line.values(), 2),
    )
    expected_rejects = [
        (line, status) for line, status in status_by_line.items() if status != "loaded"
    ]
    assert_rows(
        loader.quarantine.read().select("line_text", "reason"), expected_rejects
    )
    assert loader.table("tbl_dot").read().isEmpty()

    write_landing_file(tmp_path, "in/tbl_pkg/0.csv", "id,pw_bill", "1,late", "7,N7")
    assert_rows(run_load(), [*expected_rows, (7, "N7", None, None, None)])
    assert loader.ledger.read().count() == len(status_by_line) + 2


def test_insert_exports_rejects_rows_with_existing_ids(spark, tmp_path):
    target_table = Table(spark, str(tmp_path / "rows"))
    rejects_table = Table(spark, str(tmp_path / "rejects"))
    snapshot_df = spark.createDataFrame(
        [{"id": 1, "pw_bill": "kept"}], schema_of("tbl_pkg")
    )
    target_table.append(snapshot_df.selectExpr("*", "'snapshot' AS origin"))
    lines_df = spark.createDataFrame(
        make_file_line_rows("export/tbl_pkg/0.csv", "id,pw_bill", "1,refused", "2,new")
    )
    insert_exports(target_table, rejects_table, lines_df, "tbl_pkg")
    assert_rows(rejects_table.read().select("id", "pw_bill"), [(1, "refused")])
    insert_exports(target_table, rejects_table, lines_df, "tbl_pkg")
    assert_rows(
        target_table.read().select("id", "pw_bill", "origin"),
        [(1, "kept", "snapshot"), (2, "new", "csv")],
    )
    assert_rows(rejects_table.read().select("id", "pw_bill"), [(1, "refused")])
    changed_lines_df = spark.createDataFrame(
        make_file_line_rows(
            "export/tbl_pkg/1.csv", "id,pw_bill", "2,altered", "3,third"
        )
    )
    insert_exports(target_table, rejects_table, changed_lines_df, "tbl_pkg")
    assert_rows(
        target_table.read().select("id", "pw_bill"),
        [(1, "kept"), (2, "new"), (3, "third")],
    )
    assert_rows(
        rejects_table.read().select("id", "pw_bill"), [(1, "refused"), (2, "altered")]
    )


def test_order_store_appends_updates_deletes_and_counts(spark, tmp_path, caplog):
    orders = [
        '{"id":1,"category":"a","money":12.50}',
        '{"id":1,"category":"a","money":"1"}',
        '{"id":2,"gift":{}}',
    ]
    write_landing_file(tmp_path, "in/0.json", *orders, '{"id":"3"}', '{"id":4', " ")
    write_landing_file(tmp_path, "in/notes.txt", '{"id":5}')
    store = OrderBook(spark, str(tmp_path / "out"))
    lines_df = read_order_lines(spark, str(tmp_path / "in"))

    assert (store.load(lines_df), store.load(lines_df), store.read().count()) == (
        3,
        3,
        6,
    )
    assert "no line has the fields areaName, timestamp" in caplog.text
    assert_rows(
        store.file_schema.read().where("field = 'gift'"), [("gift", "OBJECT<>", 1)]
    )
    assert_rows(
        store.field_check.read(),
        [
            ("id", ["BIGINT", "STRING"], 3, 1, "mistyped"),
            ("category", ["STRING"], 2, 0, "ok"),
            ("money", ["DECIMAL", "STRING"], 2, 0, "ok"),
            ("areaName", [], 0, 0, "missing"),
            ("timestamp", [], 0, 0, "missing"),
        ],
    )
    assert_rows(store.count_categories(), [("a", 4), (None, 2)])

    updates_df = spark.createDataFrame([(1, "b"), (9, "c")], "id long, category string")
    assert (store.update(updates_df), store.delete(spark.range(2, 4))) == (4, 2)
    assert_rows(
        store.read().select("id", "category", "money"),
        [(1, "b", "12.50"), (1, "b", "1")] * 2,
    )
    assert_rows(store.count_categories(), [("b", 4)])

    store.load(lines_df, recreate=True)
    assert store.read().count() == 3
    assert_rows(
        store.quarantine.read().select("reason"),
        [("no_id",), ("malformed",), ("blank",)],
    )


def test_sorted_export_preserves_row_order_across_files(spark, tmp_path):
    df = spark.range(2000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, string(hash(id) % 50)) AS cdt"
    )
    export_sorted(df, str(tmp_path / "export"))
    files = sorted((tmp_path / "export").glob("*.parquet"))
    assert len(files) > 1
    assert [
        row_no for file in files for row_no in pq.read_table(file)["row_no"].to_pylist()
    ] == list(range(1, 2001))
