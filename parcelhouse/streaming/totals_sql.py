"""DuckDB reference queries for the final results of the streaming aggregations."""

from __future__ import annotations

from parcelhouse.functions.duckdb_sql import format_time, trim_text
from parcelhouse.plans.file_loads_sql import ORDER_JSON_LOAD
from parcelhouse.sources.feeds_sql import table_changes_sql, image_columns_sql

WORD_COUNT = rf"""
SELECT word, count(*) AS total
FROM (SELECT unnest(regexp_split_to_array({trim_text("text")}, '[ \t\n\v\f\r]+')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""

WORD_COUNT_STREAM = WORD_COUNT

HOURLY_BILL_COUNTS_STREAM = f"""
SELECT {format_time("cdt", "%Y-%m-%d %H:00:00")} AS hour_start, order_channel_id, count(DISTINCT id) AS bill_count
FROM (SELECT {image_columns_sql("tbl_express_bill")} FROM {table_changes_sql("tbl_express_bill")} WHERE op = 'insert')
WHERE hour_start IS NOT NULL GROUP BY ALL
"""

ORDER_FILE_STREAM = rf"""
SELECT day, area_name, category, count(*) AS order_count, count(*) - count(price) AS unpriced_count,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS money_total
FROM (
    SELECT area_name, category, try_cast(regexp_extract(order_time, '^\d{{4}}-\d\d-\d\d') AS DATE) AS day,
        CASE WHEN regexp_full_match(money, '-?\d{{1,12}}(\.\d\d?)?') THEN money::DECIMAL(18, 2) END AS price
    FROM (SELECT DISTINCT * FROM ({ORDER_JSON_LOAD}))
)
GROUP BY ALL
"""
