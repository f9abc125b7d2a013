import pyarrow.parquet as pq
import pytest

from parcelhouse.plans.details import widen_express_bills
from parcelhouse.plans.feed_refresh import BILL_SOURCES, refresh_bills
from parcelhouse.plans.feed_refresh_sql import CHANGES_TO_BILL_SUMMARY
from parcelhouse.sources.registry import CRM, topic_of
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.sources.streams import MESSAGE_SCHEMA
from parcelhouse.storage.mirror import Mirror
from parcelhouse.storage.table import Table
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_rows,
    make_crm_message,
    failing_publish,
    make_freight_message,
    make_message_df,
    write_data_folder,
)


def make_bill_with_lookups(bill_id: int) -> dict[str, dict]:
    """Return a bill and a dedicated matching row for each lookup table, keyed by table name."""
    rows_by_table = {
        "tbl_express_bill": {
            "express_number": f"E{bill_id}",
            "cdt": f"2024-03-{bill_id:02d} 10:00:00",
            **dict.fromkeys(("cid", "eid", "order_channel_id"), bill_id),
        },
        "tbl_company": {"company_name": "company"},
        "tbl_company_dot_map": {"company_id": bill_id, "dot_id": bill_id},
        "tbl_dot": {"dot_name": "dot"},
        "tbl_pkg": {"pw_bill": f"E{bill_id}", "pw_dot_id": bill_id},
        "tbl_address": {"detail_addr": "street"},
        "tbl_consumer_address_map": {"consumer_id": bill_id, "address_id": bill_id},
        "tbl_customer": {"name": "customer"},
        "tbl_courier": {"name": "courier"},
        "tbl_codes": {"type": 18, "code": str(bill_id), "code_desc": "channel"},
    }
    return {table: {"id": bill_id, **row} for table, row in rows_by_table.items()}


def test_incremental_refresh_recomputes_only_affected_bills(spark, tmp_path):
    bill_datasets = [make_bill_with_lookups(bill_id) for bill_id in range(1, 21)]
    folder = write_data_folder(
        tmp_path / "in",
        **{
            table: [dataset[table] for dataset in bill_datasets]
            for table in BILL_SOURCES
        },
    )
    snapshot = Snapshot(spark, folder)
    target = str(tmp_path / "out")
    assert (
        refresh_bills(snapshot, make_message_df(spark, []), target).read().count() == 20
    )

    deletes = [
        (
            make_crm_message(table, "DELETE", 1, [{"id": row_id}])
            if topic_of(table) == CRM
            else make_freight_message(table, "D", 1, {"id": row_id})
        )
        for row_id, table in enumerate(BILL_SOURCES, 1)
    ]
    with failing_publish("express_bill_summary"), pytest.raises(Stop):
        refresh_bills(snapshot, make_message_df(spark, deletes), target)
    summary_table = refresh_bills(snapshot, make_message_df(spark, []), target)

    detail_table = Table(spark, f"{target}/express_bill_detail")
    mirror = Mirror(spark, f"{target}/sources", BILL_SOURCES)
    assert [segment.rows for segment in detail_table.version().segments] == [20, 10]
    assert_rows(
        detail_table.read(),
        widen_express_bills(mirror.table("tbl_express_bill"), mirror).collect(),
    )
    assert_rows(
        summary_table.read().select("id"),
        [(f"2024-03-{day:02d}",) for day in range(2, 21)],
    )


def test_incremental_refreshes_match_full_refresh(spark, tmp_path, dirty_folder):
    messages = pq.read_table(f"{dirty_folder}/cdc_messages.parquet").to_pylist()
    for batch in (messages[1::2], messages[::2]):
        batch_df = spark.createDataFrame(batch, MESSAGE_SCHEMA)
        summary_table = refresh_bills(
            Snapshot(spark, dirty_folder), batch_df, str(tmp_path)
        )
    assert_matches_sql(summary_table.read(), dirty_folder, CHANGES_TO_BILL_SUMMARY)
