"""DuckDB SQL for the transport analyses."""

from __future__ import annotations

from parcelhouse.functions.duckdb_sql import format_timestamp, valid_day
from parcelhouse.plans.dates_sql import LEGS_WITH_TIMES
from parcelhouse.sources.snapshot_sql import source

WAYBILL_JOURNEYS = f"""
WITH legs AS (
    SELECT * FROM {LEGS_WITH_TIMES} WHERE pw_waybill_number IS NOT NULL AND started IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY pw_waybill_number, started, sw_id, ew_id)
),
linked AS (
    SELECT *, lead(sw_id) OVER w AS next_sw_id, lead(started) OVER w AS next_start
    FROM legs WINDOW w AS (PARTITION BY pw_waybill_number ORDER BY started, id)
)
SELECT pw_waybill_number AS waybill_number, count(*) AS leg_count, first(sw_id ORDER BY started, id) AS origin_id,
    last(ew_id ORDER BY started, id) AS destination_id, min(start_vehicle_dt) AS departed_at,
    {format_timestamp("last(arrived ORDER BY started, id)")} AS arrived_at,
    coalesce(sum(distance), 0)::BIGINT AS total_distance,
    count(next_start) FILTER (ew_id IS NULL OR next_sw_id IS NULL OR ew_id <> next_sw_id) AS break_count,
    coalesce(sum(epoch(next_start) - epoch(arrived)) FILTER (next_start > arrived), 0)::BIGINT AS waiting_seconds
FROM linked GROUP BY pw_waybill_number
"""

ROUTE_PUNCTUALITY = f"""
SELECT route_id, strftime(started, '%Y-%m') AS month, r.start_station || r.end_station AS route_name,
    count(*) AS leg_count, count(delay) AS measured_count, count(*) FILTER (delay > 0) AS late_count,
    avg(delay) AS avg_delay_seconds, median(delay) AS median_delay_seconds
FROM (SELECT *, CASE WHEN arrived >= started THEN epoch(arrived) - epoch(promised) END AS delay FROM {LEGS_WITH_TIMES})
LEFT JOIN {source("tbl_route")} r ON r.id = route_id
WHERE started IS NOT NULL GROUP BY ALL
"""

WAREHOUSE_DAILY_FLOW = f"""
WITH daily AS (
    SELECT warehouse_id, day, count(*) FILTER (side = 'in') AS inbound, count(*) FILTER (side = 'out') AS outbound
    FROM (
        SELECT sw_id AS warehouse_id, started::DATE AS day, 'out' AS side FROM {LEGS_WITH_TIMES}
        UNION ALL SELECT ew_id, arrived::DATE, 'in' FROM {LEGS_WITH_TIMES}
    )
    WHERE warehouse_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(inbound - outbound) OVER (PARTITION BY warehouse_id ORDER BY day))::BIGINT AS running_balance,
    (sum(outbound) OVER (PARTITION BY warehouse_id ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT
        AS outbound_7_days
FROM daily
"""

SHORTEST_ROUTES = f"""
WITH RECURSIVE travelled AS (
    SELECT origin_id, destination_id, count(*) AS journey_count, avg(total_distance) AS avg_driven_m
    FROM ({WAYBILL_JOURNEYS}) WHERE origin_id IS NOT NULL AND destination_id IS NOT NULL GROUP BY ALL
),
paths(origin_id, destination_id, cost) USING KEY (origin_id, destination_id) AS (
    SELECT DISTINCT origin_id, origin_id, [0, 0]::BIGINT[] FROM travelled
    UNION ALL
    SELECT p.origin_id, r.end_warehouse_id, min([p.cost[1] + r.mileage_m, p.cost[2] + 1]) AS extended
    FROM paths p
    JOIN {source("tbl_route")} r ON r.start_warehouse_id = p.destination_id
    LEFT JOIN recurring.paths known ON known.origin_id = p.origin_id AND known.destination_id = r.end_warehouse_id
    WHERE r.state = 1 AND r.mileage_m > 0 AND r.end_warehouse_id IS NOT NULL
    GROUP BY p.origin_id, r.end_warehouse_id, known.cost
    HAVING known.cost IS NULL OR extended < known.cost
)
SELECT travelled.*, cost[1] AS shortest_m, cost[2]::INT AS hop_count, avg_driven_m / nullif(cost[1], 0) AS detour_ratio
FROM travelled LEFT JOIN paths USING (origin_id, destination_id)
"""

_DIMENSION_COUNTS = " UNION ALL ".join(
    f"""SELECT {valid_day("cdt")} AS day, '{column}' AS dimension, {column} AS v, count(*) AS n
    FROM tbl_transport_record WHERE day IS NOT NULL GROUP BY ALL"""
    for column in ("sw_id", "ew_id", "route_id", "transport_tool_id")
)

DAILY_DISTRIBUTION = f"""
SELECT day, dimension, count(*) AS value_count, sum(n)::BIGINT AS sum_total, max(n) AS max_total,
    min(n) AS min_total, floor(avg(n) + 0.5) AS avg_total,
    first(v ORDER BY n DESC, v NULLS LAST) AS busiest_value, first(v ORDER BY n, v NULLS LAST) AS quietest_value
FROM ({_DIMENSION_COUNTS}) GROUP BY day, dimension
"""

TIME_ORDERED_EXPORT = """
SELECT row_number() OVER (ORDER BY cdt NULLS FIRST, id) AS row_no, id, pw_waybill_number, sw_id, ew_id, cdt
FROM tbl_transport_record
"""
