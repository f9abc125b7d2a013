"""Test that materialized steps are cleaned up when their enclosing block, micro-batch or CLI command ends."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from parcelhouse.cli import main
from parcelhouse.session import run_concurrently
from parcelhouse.storage.files import temporary_steps
from parcelhouse.streaming.runner import TRIGGER_AVAILABLE_NOW, start
from parcelhouse.workspace import materialize, new_step_folder
from tests.support import sample_folder


def stored_step(rows) -> Path:
    return Path(urlsplit(materialize(rows, "step").inputFiles()[0]).path)


def test_concurrent_steps_are_cleaned_up_when_block_raises(spark):
    existing_path = stored_step(spark.range(1))
    with pytest.raises(ZeroDivisionError), temporary_steps(spark):
        step_paths = run_concurrently(
            spark, stored_step, [spark.range(1), spark.range(2)]
        )
        assert all(path.exists() for path in step_paths)
        raise ZeroDivisionError
    assert existing_path.exists() and not any(path.exists() for path in step_paths)


def test_nested_block_result_is_retained_until_outer_block_exits(spark):
    with temporary_steps(spark):
        with temporary_steps(spark):
            result_folder = new_step_folder(spark, "result", is_result=True)
            spark.range(1).write.parquet(result_folder)
        assert spark.read.parquet(result_folder).count() == 1
    assert not Path(urlsplit(result_folder).path).exists()


def test_stream_cleans_up_steps_after_each_micro_batch(spark, tmp_path):
    spark.range(3, numPartitions=3).write.parquet(str(tmp_path / "rows"))
    step_paths, retained_counts = [], []

    def process_batch(batch):
        step_paths.append(stored_step(batch.rows))
        retained_counts.append(sum(path.exists() for path in step_paths))

    stream_df = (
        spark.readStream.schema("id long")
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "rows"))
    )
    start(
        stream_df, process_batch, str(tmp_path / "progress"), TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    assert retained_counts == [1, 1, 1] and not step_paths[-1].exists()


def test_cli_command_writes_output_and_cleans_up_steps(spark, tmp_path, monkeypatch):
    # Use an isolated work folder because other applications may be writing to the session's default one.
    work_root = tmp_path / "work"
    target = str(tmp_path / "report")
    monkeypatch.setattr("parcelhouse.workspace.shared_root", lambda _: str(work_root))
    main(
        [
            "report",
            "route_punctuality",
            "--source",
            sample_folder("sf0.001"),
            "--target",
            target,
        ]
    )
    assert (
        work_root.exists()
        and not list(work_root.rglob("*.parquet"))
        and not spark.read.parquet(target).isEmpty()
    )
