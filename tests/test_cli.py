from unittest.mock import Mock

import pytest

from parcelhouse.cli import main
from parcelhouse.storage.table import Table
from parcelhouse.workspace import new_work_folder, shared_root
from tests.support import (
    assert_rows,
    make_crm_message,
    make_freight_message,
    write_message_file,
    make_message_rows,
    write_data_folder,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temp directory containing a snapshot and a CDC feed."""
    bill = {"id": 1, "express_number": "E1", "cid": 1, "cdt": "2024-03-14 10:00:00"}
    write_data_folder(
        tmp_path / "snapshot",
        tbl_express_bill=[bill],
        tbl_customer=[{"id": 1, "name": "old"}],
    )
    messages = [
        make_freight_message("tbl_express_bill", "I", 1, {**bill, "id": 2}),
        make_crm_message("crm_customer", "UPDATE", 1, [{"id": "1", "name": "new"}]),
    ]
    write_message_file(tmp_path / "feed", make_message_rows(messages))
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda path: Table(spark, str(tmp_path / path)).read()


def test_builds_warehouse_from_cdc_mirror(run, stored):
    run(
        "mirror both --source @feed --snapshot @snapshot --target @mirror --progress @progress --once"
    )
    first_run_args = "--run-date 2024-03-15 --first-run --subjects express_bill"
    run(f"warehouse --source @mirror --from-mirror --target @out {first_run_args}")
    assert_rows(
        stored("out/express_bill_detail").select("id", "cname"),
        [(1, "new"), (2, "new")],
    )
    assert_rows(
        stored("out/express_bill_summary").select("id", "total"), [("2024-03-14", 2)]
    )


@pytest.mark.parametrize(
    ("line", "table", "count"),
    [
        ("detail customer --source @snapshot", "customer_detail", 1),
        (
            "nightly customer --source @snapshot --run-date 2024-03-15 --first-run",
            "customer_summary",
            1,
        ),
        (
            "catch-up express_bill --source @snapshot --since 2024-03-13 --run-date 2024-03-15",
            "express_bill_summary",
            1,
        ),
        (
            "backfill --source @snapshot --since 2024-03-13 --run-date 2024-03-15",
            "customer_summary",
            3,
        ),
        ("refresh-bills --source @feed --snapshot @snapshot", "express_bill_detail", 2),
        (
            "merge tbl_express_bill --source @feed --snapshot @snapshot --rule in-order",
            "",
            2,
        ),
        (
            "mirror search --source @feed --progress @progress --once",
            "tbl_express_bill",
            1,
        ),
        ("live matches --source @feed --progress @progress --once", "bill_matches", 1),
        (
            "live-bills --source @feed --snapshot @snapshot --progress @progress --once",
            "live_bills",
            1,
        ),
        ("model volume --source @snapshot --run-date 2024-03-15", "scores", 0),
    ],
)
def test_commands_populate_target_tables(run, stored, line, table, count):
    run(f"{line} --target @out")
    assert stored(f"out/{table}").count() == count


def test_loads_landing_files_and_compacts_table(run, stored, tmp_path, capsys):
    (tmp_path / "files" / "tbl_job").mkdir(parents=True)
    (tmp_path / "files" / "tbl_job" / "0.csv").write_text("id,job_name\n1,sorter\n")
    (tmp_path / "files" / "0.json").write_text('{"id":1,"category":"tools"}\n')
    run("load-exports --source @files --target @out")
    assert_rows(stored("out/tbl_job").select("id", "job_name"), [(1, "sorter")])
    for _ in range(2):
        run("load-orders --source @files --target @out")
    assert_rows(stored("out/category_counts"), [("tools", 2)])
    run("compact --target @out/orders")
    assert len(capsys.readouterr().out.split()) == 1


def test_writes_report_for_run_date(spark, run, tmp_path):
    run(
        "report period_bill_counts --source @snapshot --target @report --set run_date=2024-03-14"
    )
    assert (
        spark.read.parquet(str(tmp_path / "report"))
        .where("period = 'today'")
        .first()
        .bill_count
        == 1
    )


def test_parses_and_validates_report_parameters(spark, run, tmp_path):
    run(
        'report query_by_example --source @snapshot --target @found --set examples=[{"cid":2},{"cid":1}]'
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "found")).select("example_no", "id"), [(2, 1)]
    )
    with pytest.raises(SystemExit, match="examples"):
        run(
            "report query_by_example --source @snapshot --target @other --set colour=red"
        )


def test_alters_and_drops_table(run, stored):
    run("merge tbl_customer --source @feed --snapshot @snapshot --target @customers")
    run("add-column visits int --default 3 --target @customers")
    run("drop-column email --target @customers")
    assert "email" not in stored("customers").columns
    assert_rows(stored("customers").select("name", "visits"), [("new", 3)])
    run("drop --target @customers")
    with pytest.raises(FileNotFoundError):
        stored("customers")


def test_cluster_work_folders_require_configured_shared_root():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert new_work_folder(mock_spark, "work").startswith(
        "hdfs:///shared/parcelhouse/work-"
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(mock_spark)
