"""Fleet utilisation in DuckDB SQL, using a range join of legs to the intervals between consecutive events."""

from parcelhouse.plans.dates_sql import LEGS_WITH_TIMES
from parcelhouse.sources.snapshot_sql import source

VEHICLE_UTILISATION = f"""
WITH legs AS (SELECT * FROM {LEGS_WITH_TIMES} WHERE transport_tool_id IS NOT NULL AND arrived > started),
instants AS (
    SELECT DISTINCT transport_tool_id,
        unnest([started, arrived] || range(date_trunc('day', started)::TIMESTAMP, arrived, INTERVAL 1 DAY)) AS since
    FROM legs
),
stretches AS (SELECT *, lead(since) OVER (PARTITION BY transport_tool_id ORDER BY since) AS until FROM instants),
occupied AS (
    SELECT transport_tool_id, since, epoch(until - since) AS seconds, list(id) AS ids,
        count(DISTINCT route_id) AS routes
    FROM stretches JOIN legs USING (transport_tool_id) WHERE started <= since AND since < arrived GROUP BY ALL
)
SELECT transport_tool_id, since::DATE AS day, license_plate, len(list_distinct(flatten(list(ids)))) AS leg_count,
    sum(seconds)::BIGINT AS busy_seconds, sum(if(routes > 1, seconds, 0))::BIGINT AS conflict_seconds,
    max(len(ids)) AS peak_legs
FROM occupied LEFT JOIN {source("tbl_transport_tool")} v ON v.id = transport_tool_id GROUP BY ALL
"""
