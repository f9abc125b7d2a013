"""Compare approximate reports with exact results."""

import math

import pytest

from parcelhouse.functions.duckdb_sql import valid_day
from parcelhouse.plans.business import approx_distinct_senders
from parcelhouse.plans.dates_sql import LEGS_WITH_TIMES
from parcelhouse.plans.transport import approx_transit_percentiles
from tests.support import run_sql, sample_folder


@pytest.fixture(params=["sample", "dirty"])
def folder(request, dirty_folder):
    return dirty_folder if request.param == "dirty" else sample_folder("sf0.1")


def test_sender_estimates_are_within_three_percent(spark, folder):
    exact_sql = f"""
        WITH bills AS (SELECT {valid_day("cdt")} AS day, cid FROM tbl_express_bill WHERE cid IS NOT NULL)
        SELECT w.day, span, count(*), count(DISTINCT cid)
        FROM (SELECT DISTINCT day, unnest([1, 10, 180]) AS span FROM bills) w
        JOIN bills b ON b.day BETWEEN w.day - span + 1 AND w.day
        GROUP BY ALL ORDER BY ALL
    """
    actual = sorted(approx_distinct_senders(spark, folder).collect())
    expected = run_sql(folder, exact_sql).fetchall()
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.03
    )


def test_transit_percentiles_are_within_rank_tolerance(spark, folder):
    exact_sql = f"""
        SELECT if(grouping(sw_id) = 1, 'all', 'warehouse'), sw_id, list_sort(list(epoch(arrived) - epoch(started)))
        FROM {LEGS_WITH_TIMES} WHERE arrived >= started GROUP BY ROLLUP (sw_id)
    """
    durations = {
        (scope, sw_id): seconds
        for scope, sw_id, seconds in run_sql(folder, exact_sql).fetchall()
    }
    actual = approx_transit_percentiles(spark, folder).collect()
    assert len(actual) == len(durations)
    for scope, sw_id, count, *estimates in actual:
        assert count == len(durations[scope, sw_id])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.001) * count)
            max_rank = math.ceil((quantile + 0.001) * count)
            assert estimate in durations[scope, sw_id][max(min_rank - 1, 0) : max_rank]
