"""DuckDB SQL for the search queries that have exact results."""

from parcelhouse.functions.duckdb_sql import latest_by_key
from parcelhouse.plans.search import FACET_FIELDS, SEARCHED_FIELDS
from parcelhouse.sources.feeds_sql import table_changes_sql, image_columns_sql

_RESULT_COLUMNS = "id, express_number, order_channel_id, order_terminal_type, is_collect_package_timeout, type, remark"

QUERY_BY_EXAMPLE = f"""
SELECT 1 AS example_no, {_RESULT_COLUMNS} FROM tbl_express_bill
WHERE order_channel_id = 1 AND order_terminal_type = 2 AND type = 1
UNION ALL SELECT 2, {_RESULT_COLUMNS} FROM tbl_express_bill WHERE remark = 'call first'
UNION ALL SELECT 3, {_RESULT_COLUMNS} FROM tbl_express_bill WHERE is_collect_package_timeout = 1 AND type = 2
"""

WAYBILL_TERMS_COUNT = """
SELECT field_name, term, count(*) AS doc_count,
    (row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, term))::INT AS term_rank,
    (SELECT count(*) FROM tbl_waybill) AS total_hits
FROM tbl_waybill UNPIVOT (term FOR field_name IN (delivery_customer_name, receive_customer_name, pkg_number, remark))
GROUP BY field_name, term
QUALIFY term_rank <= 10
"""

_LATEST_CDC_WAYBILLS = f"(SELECT {image_columns_sql('tbl_waybill')} FROM {table_changes_sql('tbl_waybill')} WHERE is_last)"
_NORMALIZED_SEARCH_TEXT = rf"regexp_replace(lower(concat_ws(' ', {', '.join(SEARCHED_FIELDS)})), '\p{{Han}}', ' \0 ', 'g')"

SEARCH_INDEX_FACETS = rf"""
WITH documents AS MATERIALIZED (SELECT *, regexp_extract_all({_NORMALIZED_SEARCH_TEXT}, '[\pL\pN]+') AS terms FROM {_LATEST_CDC_WAYBILLS}),
found AS (
    SELECT id, size, count(*) AS times, count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT id, len(terms) AS size, unnest(terms) AS term FROM documents)
    WHERE term IN ('quenby', 'tower', '北', '门', 'velora') GROUP BY id, size, term
),
hits AS MATERIALIZED (
    SELECT id, sum(
        ln(1 + ((SELECT count(*) FROM documents) - holders + 0.5) / (holders + 0.5))
        * 2.2 * times / (times + 0.3 + 0.9 * size / (SELECT avg(len(terms)) FROM documents))
    ) AS score
    FROM found GROUP BY id
)
SELECT 'hits' AS section, row_number() OVER (ORDER BY round(score, 11) DESC, id) AS place, id, score,
    NULL::VARCHAR AS term, NULL::BIGINT AS doc_count
FROM hits
UNION ALL SELECT 'total', 1, NULL, NULL, NULL, count(*) FROM hits
UNION ALL SELECT field, row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, term) AS place, NULL, NULL, term,
    count(*)
FROM (SELECT * FROM documents JOIN hits USING (id)) UNPIVOT (term FOR field IN ({", ".join(FACET_FIELDS)}))
GROUP BY field, term QUALIFY place <= 10
"""

SEARCH_INDEX_UPDATE = f"""
WITH fed AS MATERIALIZED {_LATEST_CDC_WAYBILLS},
documents AS (SELECT * FROM fed UNION ALL BY NAME SELECT * FROM tbl_waybill WHERE id NOT IN (SELECT id FROM fed)),
reached AS (
    SELECT d.*, r.ew_id AS last_warehouse_id, r.id IS NOT NULL AS patched,
        (r.ew_id = 1 OR is_collect_package_timeout = 1) IS TRUE AS matched
    FROM documents d LEFT JOIN {latest_by_key("tbl_transport_record", "pw_waybill_id")} r ON r.pw_waybill_id = d.id
)
SELECT id, waybill_number, cid, eid, is_collect_package_timeout, if(matched, 2, transform_type) AS transform_type,
    receive_addr, udt, if(matched, 'expedite', remark) AS remark, last_warehouse_id, patched, matched
FROM reached
"""
