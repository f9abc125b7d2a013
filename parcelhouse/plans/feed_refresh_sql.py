"""The bill summary over the source tables after applying the CDC feeds, in DuckDB SQL."""

from parcelhouse.plans.warehouse_sql import bill_details, bill_summaries
from parcelhouse.sources.feeds_sql import current

CHANGES_TO_BILL_SUMMARY = bill_summaries(bill_details(current))
