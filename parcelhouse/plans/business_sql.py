"""DuckDB SQL equivalents of the business reports that have exact results."""

from __future__ import annotations

from parcelhouse.functions.duckdb_sql import format_time
from parcelhouse.plans.warehouse_sql import WAYBILL_DETAIL
from parcelhouse.sources.snapshot_sql import source

COMPANY_REVENUE_ROLLUP = f"""
SELECT CASE grouping(company_id, month, quarter) WHEN 1 THEN 'month' WHEN 2 THEN 'quarter' WHEN 3 THEN 'company'
        ELSE 'all' END AS grain,
    company_id, coalesce(month, quarter) AS period, count(*) AS waybill_count,
    count(DISTINCT cid) AS customer_count, coalesce(sum(weight), 0) AS total_weight,
    coalesce(sum(actual_amount), 0) AS revenue
FROM (
    SELECT w.sw_company_id AS company_id, w.cid, p.weight, p.actual_amount, left(w.cdt, 7) AS month,
        left(w.cdt, 4) || '-Q' || quarter(strptime(w.day, '%Y%m%d')) AS quarter
    FROM ({WAYBILL_DETAIL}) w LEFT JOIN tbl_express_package p ON p.id = w.pkg_id WHERE w.day IS NOT NULL
)
GROUP BY GROUPING SETS ((company_id, month), (company_id, quarter), (company_id), ())
"""

TOP_COURIERS = f"""
SELECT dot_id, month,
    (row_number() OVER (PARTITION BY dot_id, month ORDER BY bill_count DESC, timeout_count, eid))::INT AS place,
    eid, ename, bill_count, timeout_count
FROM (
    SELECT e.dot_id, {format_time("b.cdt", "%Y-%m")} AS month, b.eid, e.name AS ename, count(*) AS bill_count,
        count(*) FILTER (b.is_collect_package_timeout = 1) AS timeout_count
    FROM tbl_express_bill b JOIN {source("tbl_courier")} e ON e.id = b.eid
    WHERE e.dot_id IS NOT NULL AND month IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 3
"""

AREA_TREE_ROLLUP = f"""
WITH RECURSIVE areas AS (
    SELECT a.id, parent.id AS pid, coalesce(w.n, 0) AS own
    FROM {source("tbl_areas")} a
    LEFT JOIN {source("tbl_areas")} parent ON parent.id = a.pid
    LEFT JOIN (SELECT area_id, count(*) AS n FROM ({WAYBILL_DETAIL}) GROUP BY area_id) w ON w.area_id = a.id
),
lineage(low, high) AS (
    SELECT id, id FROM areas UNION SELECT low, pid FROM lineage JOIN areas ON id = high WHERE pid IS NOT NULL
),
upward AS (
    SELECT low AS area_id, (count(*) - 1)::INT AS depth, max(high) FILTER (pid IS NULL) AS root_id
    FROM lineage JOIN areas ON id = high GROUP BY low
),
downward AS (
    SELECT high AS area_id, count(*) - 1 AS descendant_count, max(own) FILTER (low = high) AS own_waybills,
        sum(own)::BIGINT AS total_waybills
    FROM lineage JOIN areas ON id = low GROUP BY high
)
SELECT * FROM upward JOIN downward USING (area_id)
"""
