"""Customer analytics in DuckDB SQL."""

from __future__ import annotations

from parcelhouse.functions.duckdb_sql import trim_text, valid_day
from parcelhouse.plans.warehouse_sql import CUSTOMER_DETAIL, CUSTOMER_FIGURES
from parcelhouse.sources.snapshot_sql import source

DATED_SHIPMENTS = f"""(
    SELECT s.ciid, {valid_day("p.cdt")} AS sent, p.actual_amount
    FROM tbl_consumer_sender_info s JOIN tbl_express_package p ON p.id = s.pkg_id WHERE sent IS NOT NULL
)"""

_REGISTRATION_DATES = (
    f"(SELECT id AS customer_id, {valid_day('reg_dt')} AS registered FROM tbl_customer)"
)

CUSTOMER_SUMMARY_BACKFILL = f"""
SELECT strftime(run_date, '%Y%m%d') AS id, {CUSTOMER_FIGURES}
FROM (
    SELECT morning::DATE AS run_date, customer_id, registered, max(sent) AS last_sent,
        nullif(count(sent), 0) AS total_count, sum(actual_amount) AS total_amount
    FROM generate_series(DATE '2024-02-15', DATE '2024-03-15', INTERVAL 1 DAY) dates(morning)
    LEFT JOIN {_REGISTRATION_DATES} ON registered < morning
    LEFT JOIN {DATED_SHIPMENTS} ON ciid = customer_id AND sent < morning
    GROUP BY morning, customer_id, registered
)
GROUP BY run_date
"""

CUSTOMER_LIFECYCLE = f"""
SELECT id, (DATE '2024-03-15' - {valid_day("last_sender_cdt")})::INT AS idle_days,
    CASE WHEN first_sender_id IS NULL THEN 'never' WHEN idle_days <= 10 THEN 'active'
        WHEN idle_days BETWEEN 11 AND 89 THEN 'retained' WHEN idle_days BETWEEN 90 AND 180 THEN 'sleeping'
        WHEN idle_days BETWEEN 181 AND 269 THEN 'lapsing' WHEN idle_days >= 270 THEN 'lost'
        ELSE 'undated' END AS stage,
    total_count, total_amount
FROM ({CUSTOMER_DETAIL})
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (SELECT *, strftime(registered, '%Y-%m') AS cohort FROM {_REGISTRATION_DATES})
)
SELECT cohort, date_diff('month', registered, sent)::INT AS month_offset, cohort_size,
    count(DISTINCT ciid) AS active_customers, active_customers / cohort_size AS retention_rate
FROM cohorts JOIN {DATED_SHIPMENTS} ON ciid = customer_id
WHERE month_offset >= 0 GROUP BY cohort, month_offset, cohort_size
"""

LINKED_CUSTOMER_GROUPS = f"""
WITH RECURSIVE holders AS (
    SELECT id, 'mobile ' || {trim_text("mobile")} AS shared FROM tbl_customer WHERE shared <> 'mobile '
    UNION
    SELECT c.id, 'address ' || a.id FROM {source("tbl_consumer_address_map")} m
    JOIN tbl_customer c ON c.id = m.consumer_id JOIN {source("tbl_address")} a ON a.id = m.address_id
),
spokes AS (SELECT id, min(id) OVER (PARTITION BY shared) AS hub FROM holders),
links AS (SELECT id AS a, hub AS b FROM spokes UNION SELECT hub, id FROM spokes),
reached(id, origin) AS (
    SELECT id, id FROM tbl_customer UNION SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT id, min(origin) AS group_id FROM reached GROUP BY id)
"""
