"""DuckDB SQL for the snapshot's source tables."""

from __future__ import annotations

from parcelhouse.sources.registry import schema_of
from parcelhouse.sources.snapshot import DATASET_BY_TABLE


def source(table: str) -> str:
    """Return a subquery that selects a source table from its standalone or combined dataset."""
    where_clause = (
        "" if DATASET_BY_TABLE[table] == table else f" WHERE table_name = '{table}'"
    )
    return f"(SELECT {', '.join(schema_of(table).names)} FROM {DATASET_BY_TABLE[table]}{where_clause})"
