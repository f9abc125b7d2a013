"""The customer detail table, with shipment totals updated incrementally each night instead of recomputed."""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col

from parcelhouse.operators.keys import KeyFilter, apply_row_filter
from parcelhouse.plans.details import (
    CUSTOMER_COLUMNS,
    TOTALS_COLUMNS,
    with_customer_type_name,
    compute_shipment_totals,
    widen_customers,
)
from parcelhouse.plans.lookups import PrunedSources, LookupStep
from parcelhouse.sources.snapshot import Sources, created_before, created_on
from parcelhouse.storage.table import Notes, Table
from parcelhouse.workspace import materialize

log = logging.getLogger(__name__)

SENDER_TABLE = "tbl_consumer_sender_info"
_COUNTED_SHIPMENTS = "counted_sendings"
# Change detection first compares one checksum per range of this many customer ids.
_IDS_PER_CHECKSUM = 256


class CustomerTotals:
    """Maintains the customer detail ``table`` and a ledger of the shipments included in its totals.

    Incrementing totals is not idempotent, so the ledger labels each shipment id with the load or day that counted it.
    The ledger is written first; a label is committed when the table records it, in the same write as the totals.
    """

    def __init__(self, sources: Sources, table: Table):
        self.sources = sources
        self.table = table
        self.ledger = Table(sources.spark, f"{table.path}_sendings", sort_by=["id"])

    def load(self, before: date | None = None, notes: Notes = None) -> int:
        """Recompute totals from all shipments, or those created ``before`` a date. Return the written row count."""
        shipments = self.sources.table(SENDER_TABLE)
        load_id = uuid.uuid4().hex
        shipments = shipments.where(created_before(before)) if before else shipments
        self.ledger.replace(
            shipments.selectExpr("id", f"'{load_id}' AS label"),
            {_COUNTED_SHIPMENTS: load_id},
            check_unique=False,
        )
        totals = compute_shipment_totals(shipments, self.sources)
        load_state = {"load": load_id, "before": str(before or ""), "days": []}
        details = widen_customers(
            self.sources.table("tbl_customer"), self.sources, totals
        )
        return self.table.upsert_changed(
            details, {**(notes or {}), _COUNTED_SHIPMENTS: load_state}
        )

    def add_day(self, day: date, notes: Notes = None) -> bool:
        """Add the day's uncounted shipments and upsert changed customers. Return False if already processed.

        Only customers who changed or have new shipments are written. Source deletes are not propagated.
        """
        load_state = self.table.note(_COUNTED_SHIPMENTS)
        if load_state is None or load_state.get("load") != self.ledger.note(
            _COUNTED_SHIPMENTS, ""
        ):
            raise ValueError(
                f"{self.table.path} has no finished load to add to; start with a first run"
            )
        if str(day) < load_state["before"] or str(day) in load_state["days"]:
            log.info("customer: the sendings of %s are already counted", day)
            self.table.record(notes)
            return False

        shipments = self.sources.table(SENDER_TABLE, created_on([day]))
        already_counted = self.ledger.read(only=KeyFilter.of(shipments, "id")).where(
            col("label").isin(load_state["load"], *load_state["days"])
        )
        shipments = materialize(
            shipments.join(already_counted, "id", "left_anti"), "sendings"
        )
        self.ledger.upsert(
            shipments.selectExpr("id", f"'{day}' AS label"), check_unique=False
        )

        affected_keys = KeyFilter.of(
            self._changed_ids().union(shipments.select("ciid")), "id"
        )
        delta_totals = compute_shipment_totals(
            shipments,
            PrunedSources(
                self.sources, shipments, [LookupStep("pkg_id", "tbl_express_package")]
            ),
        )
        partial_totals = (
            self.table.read(only=affected_keys)
            .selectExpr("id AS ciid", *TOTALS_COLUMNS)
            .unionByName(delta_totals)
        )
        agg_funcs = (F.min, F.max, F.min, F.max, F.sum, F.sum)
        totals = partial_totals.groupBy("ciid").agg(
            *[
                agg_func(name).alias(name)
                for agg_func, name in zip(agg_funcs, TOTALS_COLUMNS)
            ]
        )
        details = widen_customers(
            self.sources.table("tbl_customer", affected_keys), self.sources, totals
        )
        self.table.upsert(
            details,
            {
                **(notes or {}),
                _COUNTED_SHIPMENTS: {
                    **load_state,
                    "days": [*load_state["days"], str(day)],
                },
            },
        )
        return True

    def _changed_ids(self) -> DataFrame:
        """Return the ids of new or changed customers. Only id ranges with mismatched checksums are shuffled."""
        columns = ["id", f"id div {_IDS_PER_CHECKSUM} AS run"]
        columns.append(
            f"xxhash64(to_json(struct({', '.join(CUSTOMER_COLUMNS)}))) AS digest"
        )
        current = with_customer_type_name(
            self.sources.table("tbl_customer"), self.sources
        ).selectExpr(*columns)
        stored = self.table.read().selectExpr(*columns)
        checksums = (
            current.union(stored)
            .groupBy("run")
            .agg(bit_xor("digest").alias("difference"))
        )
        changed_ranges = KeyFilter.of(checksums.where("difference != 0"), "run")
        return (
            apply_row_filter(current, changed_ranges)
            .join(
                apply_row_filter(stored, changed_ranges), ["id", "digest"], "left_anti"
            )
            .select("id")
        )
