"""DuckDB SQL for the user jobs."""

USER_RANGE_SCAN = "SELECT id, age FROM app_users WHERE id > 50 AND age < 25"

USER_RECODE_UPSERT = """
SELECT id, name, try_cast(age::BIGINT + 1 AS INT) AS age,
    CASE gender WHEN '男' THEN 'F' WHEN '女' THEN 'M' ELSE '未知' END AS gender
FROM app_users
"""

USER_ALTER_COLUMNS = "SELECT id, name, age, '深圳市' AS address FROM app_users"
