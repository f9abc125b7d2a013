"""The calendar dimension and date/time jobs in DuckDB SQL."""

from __future__ import annotations

from parcelhouse.functions.duckdb_sql import format_timestamp, valid_day, valid_time

CALENDAR_DIM = f"""
WITH years AS (SELECT min(year({valid_day("cdt")})) AS lo, max(year({valid_day("cdt")})) AS hi FROM tbl_express_bill),
days AS (
    SELECT unnest(generate_series(make_date(lo, 1, 1), make_date(hi, 12, 31), INTERVAL 1 DAY))::DATE AS day FROM years
)
SELECT day, year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month,
    isoyear(day)::INT AS iso_year, week(day)::INT AS iso_week, dayname(day) AS weekday_name,
    date_trunc('week', day)::DATE AS week_start, week_start + 6 AS week_end,
    date_trunc('month', day)::DATE AS month_start, last_day(day) AS month_end,
    date_trunc('quarter', day)::DATE AS quarter_start, last_day(quarter_start + 70) AS quarter_end,
    make_date(year(day), 1, 1) AS year_start, make_date(year(day), 12, 31) AS year_end,
    year(day) % 4 = 0 AND (year(day) % 100 <> 0 OR year(day) % 400 = 0) AS is_leap_year,
    day(day) IN (1, 8, 15, 22, 29) OR day = last_day(day) AS is_step_day
FROM days
"""

PERIOD_BILL_COUNTS = f"""
SELECT period, first_day::DATE AS first_day, last_day::DATE AS last_day, count(id) AS bill_count,
    count(*) FILTER (is_collect_package_timeout = 1) AS timeout_count
FROM (VALUES
    ('today', '2024-03-15', '2024-03-15'), ('yesterday', '2024-03-14', '2024-03-14'),
    ('tomorrow', '2024-03-16', '2024-03-16'), ('this_week', '2024-03-11', '2024-03-17'),
    ('last_week', '2024-03-04', '2024-03-10'), ('this_month', '2024-03-01', '2024-03-31'),
    ('last_month', '2024-02-01', '2024-02-29'), ('this_quarter', '2024-01-01', '2024-03-31'),
    ('this_year', '2024-01-01', '2024-12-31')
) p(period, first_day, last_day)
LEFT JOIN tbl_express_bill ON {valid_day("cdt")} BETWEEN p.first_day::DATE AND p.last_day::DATE
GROUP BY ALL
"""

LEGS_WITH_TIMES = f"""(
    SELECT *, {valid_time("start_vehicle_dt")} AS started, {valid_time("predict_arrivals_dt")} AS promised,
        {valid_time("actual_arrivals_dt")} AS arrived
    FROM tbl_transport_record
)"""

TRANSPORT_TIME_DIFFERENCES = f"""
SELECT id, epoch_ms(arrived) - epoch_ms(started) AS elapsed_ms, trunc(elapsed_ms / 86400000)::INT AS whole_days,
    (arrived::DATE - started::DATE)::INT AS calendar_days
FROM {LEGS_WITH_TIMES}
"""

_BOUNDED_DURATION_MINUTES = (
    "CASE WHEN duration BETWEEN -10000000 AND 10000000 THEN duration END"
)

TRANSPORT_TIME_SHIFTS = f"""
SELECT id, {format_timestamp(f"started + to_minutes({_BOUNDED_DURATION_MINUTES})")} AS planned_arrival,
    {format_timestamp("started - INTERVAL 1 DAY")} AS day_before, {format_timestamp("started + INTERVAL 1 DAY")} AS day_after,
    date_trunc('week', started)::DATE AS week_monday
FROM {LEGS_WITH_TIMES}
"""

TRANSPORT_INTERVAL_FLAGS = f"""
SELECT id, {format_timestamp("least(promised, arrived)")} AS earlier_arrival,
    {format_timestamp("greatest(promised, arrived)")} AS later_arrival,
    coalesce(TIMESTAMP '2024-03-14 12:00:00' BETWEEN started AND arrived, false) AS under_way,
    yearweek(started) = yearweek(arrived) AS same_week
FROM {LEGS_WITH_TIMES}
"""

_TEXTUAL_TIMESTAMP_PATTERN = r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d\d \d\d:\d\d:\d\d CST \d{4}"

LOGIN_TIME_PARSE = rf"""
WITH shaped AS (
    SELECT id, last_login_dt AS written, CASE
        WHEN {valid_time("written")} IS NOT NULL THEN 'standard'
        WHEN regexp_full_match(written, '\d{{4}}/\d\d?/\d\d? \d\d?:\d\d') THEN 'slashed'
        WHEN regexp_full_match(written, '{_TEXTUAL_TIMESTAMP_PATTERN}') THEN 'worded'
        WHEN regexp_full_match(written, '\d{{1,10}}') THEN 'epoch'
    END AS shape
    FROM tbl_customer
),
parsed AS (
    SELECT id, shape, CASE shape
        WHEN 'standard' THEN {valid_time("written")}
        WHEN 'slashed' THEN try_strptime(written, '%Y/%m/%d %H:%M')
        WHEN 'worded' THEN try_strptime(written[5:], '%b %d %H:%M:%S CST %Y')
        WHEN 'epoch' THEN TIMESTAMP '1970-01-01 08:00:00' + to_seconds(written::BIGINT)
    END AS any_time, CASE WHEN year(any_time) BETWEEN 1900 AND 2099 THEN any_time END AS login
    FROM shaped
)
SELECT id, CASE WHEN login IS NULL THEN 'unknown' ELSE shape END AS form, {format_timestamp("login")} AS login_time,
    epoch(login)::BIGINT - 8 * 3600 AS epoch_seconds
FROM parsed
"""
