import os
from unittest.mock import patch
from urllib.parse import urlsplit

import pyarrow as pa
import pytest

from parcelhouse.llm import runtime
from parcelhouse.llm.arrays import batch_slices
from parcelhouse.storage.files import temporary_steps
from tests.support import get_physical_plan, settings


def is_on_disk(materialized):
    return all(
        os.path.exists(urlsplit(uri).path) for uri in materialized.rows.inputFiles()
    )


def test_intermediate_files_are_deleted_on_failure_and_results_are_retained(spark):
    with pytest.raises(ZeroDivisionError), temporary_steps(spark):
        intermediate = runtime.store(spark.range(5), "step")
        result = runtime.store(
            intermediate.rows.where("id > 2"), "result", is_result=True
        )
        assert is_on_disk(intermediate)
        raise ZeroDivisionError
    unscoped = runtime.store(spark.range(1), "later")
    assert not is_on_disk(intermediate) and is_on_disk(result) and is_on_disk(unscoped)
    assert result.count == result.rows.count() == 2


def test_broadcast_threshold_accounts_for_array_elements(spark):
    arrays_df = spark.range(3).selectExpr("id", "sequence(1, 10) AS entries")
    no_auto_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_auto_broadcast_conf), patch.object(
        runtime, "MOST_BROADCAST_ROWS", 9
    ):
        for array_column in (None, "entries"):
            joined_df = spark.range(9).join(
                runtime.store(arrays_df, "lists", array_column).for_join(), "id"
            )
            assert ("Broadcast" in get_physical_plan(joined_df)) == (
                array_column is None
            )


def test_groups_are_partitioned_round_robin(spark):
    grouped = runtime.group_round_robin(
        spark.range(160).selectExpr("int(id % 16) AS number"), "number", 16
    )
    assert grouped.count().rdd.glom().map(len).collect() == [2] * 8


def test_batches_are_split_by_size_at_row_boundaries():
    texts = pa.array(["ab", None, "cd", "x" * 20, "", "e"])
    assert batch_slices(texts, 4) == [slice(0, 3), slice(3, 4), slice(4, 6)]
