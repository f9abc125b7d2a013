"""Search indexes for express bills and waybills."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelhouse.operators.changes import INSERT
from parcelhouse.operators.finding import faceted_search, find_hits
from parcelhouse.storage.mirror import Mirror
from parcelhouse.workspace import materialize_and_count

log = logging.getLogger(__name__)

# Maps each indexed table to the column that users look its documents up by.
DOCUMENT_NUMBER_COLUMNS = {
    "tbl_express_bill": "express_number",
    "tbl_waybill": "waybill_number",
}


class PatchResult(NamedTuple):
    """Counts of partial documents that were merged, and that were skipped because their id is not in the index."""

    updated: int
    missing: int


class SearchIndexes(Mirror):
    """One index per table, with one document per id.

    Every change from the feed, including a delete, is applied as an upsert so that cancelled bills stay searchable.
    Use ``remove`` to delete documents from an index.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[str] = tuple(DOCUMENT_NUMBER_COLUMNS),
    ):
        super().__init__(spark, folder, tables, quarantine=False)

    def rows_for(self, name: str, changes: DataFrame) -> DataFrame:
        return super().rows_for(name, changes.withColumn("op", lit(INSERT)))

    def search(
        self,
        name: str,
        fields: Sequence[str],
        query: str,
        facet_fields: Sequence[str] = (),
    ) -> DataFrame:
        """Return ranked hits, the total hit count and the top values of ``facet_fields`` from one index snapshot."""
        return faceted_search(self.stored[name].read(), fields, query, facet_fields)

    def count(self, name: str, fields: Sequence[str], query: str) -> int:
        """Return the total hit count for a query."""
        return find_hits(self.stored[name].read(), fields, query).total

    def patch(self, name: str, partial_documents: DataFrame) -> PatchResult:
        """Apply partial updates by id, adding any new fields to the index schema. Never inserts documents."""
        index = self.stored[name]
        for field in partial_documents.schema:
            if field.name not in index.version().schema.names:
                index.add_column(field.name, field.dataType)
        updates_df, total = materialize_and_count(
            partial_documents, "partial-documents"
        )
        updated = index.update(updates_df)
        log.info(
            "%s: %d documents patched, %d ids have no document",
            name,
            updated,
            total - updated,
        )
        return PatchResult(updated, total - updated)

    def update_where(
        self, name: str, condition: Column, values: Mapping[str, Any]
    ) -> int:
        """Set fields in all documents matching ``condition`` and return the number updated."""
        updated = self.stored[name].update_where(condition, values)
        log.info("%s: %d documents meet the condition", name, updated)
        return updated

    def remove(self, name: str, ids: DataFrame) -> int:
        """Delete documents by id and return the number deleted."""
        return self.stored[name].delete(ids)

    def drop(self, name: str) -> None:
        self.stored[name].drop()

    def documents(self, name: str) -> DataFrame:
        """Return each document in an index as a JSON object of its non-null fields, with a count of those fields."""
        df = self.table(name)
        return df.selectExpr(
            f"'{name}' AS index_name",
            "id",
            " + ".join(f"int({column} IS NOT NULL)" for column in df.columns)
            + " AS field_count",
            "to_json(struct(*), map('ignoreNullFields', 'true')) AS document",
        )
