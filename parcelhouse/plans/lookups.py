"""Lookup joins shared by several jobs. When multiple rows match, the one with the highest id is used."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from parcelhouse.operators.joins import SkewedKey, lookup, deduplicate_by_key
from parcelhouse.operators.keys import KeyFilter, RowFilter, apply_row_filter
from parcelhouse.sizing import is_small
from parcelhouse.sources.registry import CodeList
from parcelhouse.sources.snapshot import Sources


class LookupStep(NamedTuple):
    """A join from ``key`` to ``table.column``. The key is in the facts, or in the earlier step's table named by ``of``."""

    key: str
    table: str
    column: str = "id"
    of: str | None = None


class PrunedSources:
    """Source tables with the large lookup tables in ``trail`` pruned at scan time to the rows ``facts`` reference."""

    def __init__(self, sources: Sources, facts: DataFrame, trail: Sequence[LookupStep]):
        self.spark = sources.spark
        self._sources = sources
        self._narrowed: dict[str, DataFrame] = {}
        join_keys = {step.table: step.column for step in trail}
        for step in trail:
            if not is_small(sources.table(step.table)):
                referencing_rows = (
                    deduplicate_by_key(
                        self.table(step.of), join_keys[step.of], step.key
                    )
                    if step.of
                    else facts
                )
                self._narrowed[step.table] = sources.table(
                    step.table, KeyFilter.of(referencing_rows, step.key, step.column)
                )

    def table(self, name: str, row_filter: RowFilter = None) -> DataFrame:
        return (
            apply_row_filter(self._narrowed[name], row_filter)
            if name in self._narrowed
            else self._sources.table(name, row_filter)
        )


def identity_mapping(*columns: str) -> dict[str, str]:
    """Map each column name to itself, for lookup columns that are not renamed."""
    return {column: column for column in columns}


def codes(sources: Sources, code_list: CodeList) -> DataFrame:
    """Return ``code`` and ``code_desc`` for one code list, deduplicated by code."""
    return deduplicate_by_key(
        sources.table("tbl_codes").where(f"type = {code_list.value}"),
        "code",
        "code_desc",
    )


def with_code(
    rows: DataFrame,
    column: str,
    sources: Sources,
    code_list: CodeList,
    /,
    **columns: str,
) -> DataFrame:
    """Look up a column in a code list. Codes may be non-numeric, so they are compared as strings."""
    return lookup(
        rows, f"CAST({column} AS string)", codes(sources, code_list), "code", **columns
    )


def with_company(
    rows: DataFrame, key: str, sources: Sources, site_type: str, /, **columns: str
) -> DataFrame:
    """Add columns from the company that operates a site of ``site_type`` (``dot`` or ``warehouse``).

    The company mapping tables are the source of truth, because a site's own ``company_id`` may be stale.
    """
    company_map = deduplicate_by_key(
        sources.table(f"tbl_company_{site_type}_map"), f"{site_type}_id", "company_id"
    )
    rows = lookup(rows, key, company_map, f"{site_type}_id", _owner="company_id")
    return lookup(rows, "_owner", sources.table("tbl_company"), **columns).drop(
        "_owner"
    )


def with_courier_dot(rows: DataFrame, sources: Sources) -> DataFrame:
    """Join on ``eid`` to add the courier's ``ename`` and their dot's ``dot_id``, ``dot_name`` and ``manage_area_id``."""
    rows = lookup(
        rows, "eid", sources.table("tbl_courier"), ename="name", _dot="dot_id"
    )
    dot_columns = {"dot_id": "id", **identity_mapping("dot_name", "manage_area_id")}
    return lookup(rows, "_dot", sources.table("tbl_dot"), **dot_columns).drop("_dot")


def with_latest_leg(
    waybills: DataFrame,
    sources: Sources,
    *columns: str,
    vehicle: Mapping[str, str] | None = None,
    key: SkewedKey | None = None,
) -> DataFrame:
    """Add ``columns`` from the most recently entered transport record for each ``waybill_number``.

    Any ``vehicle`` columns are joined to the narrow leg rows first. Joining them to the waybills would add a shuffle
    and send all waybills without a leg to one task. Pass an explicit ``key`` if ``waybills`` is not a plain scan.
    """
    records = sources.table("tbl_transport_record")
    if vehicle:
        legs = deduplicate_by_key(
            records, "pw_waybill_number", *columns, "transport_tool_id"
        )
        legs = lookup(
            legs, "transport_tool_id", sources.table("tbl_transport_tool"), **vehicle
        )
    else:
        legs = deduplicate_by_key(records, "pw_waybill_number", *columns)
    leg_columns = identity_mapping(*columns, *vehicle or ())
    return lookup(
        waybills,
        key or SkewedKey(waybills, "waybill_number"),
        legs,
        "pw_waybill_number",
        **leg_columns,
    )


def with_warehouse(rows: DataFrame, prefix: str, sources: Sources) -> DataFrame:
    """Look up a leg's start (``sw``) or end (``ew``) warehouse.

    Adds ``<prefix>_name``, ``<prefix>_company_id`` and ``<prefix>_company_name``.
    """
    rows = lookup(
        rows,
        f"{prefix}_id",
        sources.table("tbl_warehouse"),
        **{"_site": "id", f"{prefix}_name": "name"},
    )
    company_columns = {
        f"{prefix}_company_id": "id",
        f"{prefix}_company_name": "company_name",
    }
    return with_company(rows, "_site", sources, "warehouse", **company_columns).drop(
        "_site"
    )


def with_route_name(rows: DataFrame, sources: Sources) -> DataFrame:
    """Join on ``route_id`` to add ``route_name``, the start and end stations concatenated without a separator."""
    return lookup(
        rows,
        "route_id",
        sources.table("tbl_route"),
        route_name="concat(start_station, end_station)",
    )
