"""DuckDB SQL equivalents of the ``reports`` queries."""

HEALTH_SCORECARD = """
SELECT 'Bronze active records' AS metric, count(*) AS value,
    'Rows in the current-state table' AS description FROM bronze_base
UNION ALL SELECT 'Silver active records', count(*) - count(end_at),
    'History versions that are still open' FROM silver_base
UNION ALL SELECT 'Silver closed (historical)', count(end_at),
    'History versions that have ended' FROM silver_base
UNION ALL SELECT 'Total quarantine errors', count(*),
    'One per rejected row and broken rule' FROM quarantine_log
UNION ALL SELECT 'Distinct rules triggered', count(DISTINCT rule_name),
    'Rules that rejected at least one row' FROM quarantine_log"""

SCORECARD_NO_QUARANTINE = f"""
WITH quarantine_log AS (SELECT '' AS rule_name WHERE false) {HEALTH_SCORECARD}"""

ERRORS_BY_RULE = """
SELECT rule_name, faulty_column, count(*) AS error_count FROM quarantine_log GROUP BY ALL"""

ERRORS_BY_RUN = """
SELECT pipeline_name, run_id, count(*) AS total_errors,
    list_sort(list(DISTINCT rule_name)) AS rules_triggered,
    min(quarantine_timestamp) AS first_error_at
FROM quarantine_log GROUP BY ALL"""

ERROR_TREND = """
SELECT (3 - bit_count(grouping(error_day, load_type, rule_name)))::INT AS level,
    error_day, load_type, rule_name, count(*) AS error_count,
    count(DISTINCT run_id) FILTER (run_id <> 'N/A') AS run_count
FROM (SELECT *, quarantine_timestamp::DATE AS error_day FROM quarantine_log)
GROUP BY ROLLUP (error_day, load_type, rule_name) HAVING count(*) > 0"""

BRONZE_LISTING = """
SELECT row_number() OVER (ORDER BY id, batch_ts, age, name) AS line_no, id, name, age, batch_ts
FROM bronze_base"""

SILVER_LISTING = """
SELECT row_number() OVER (ORDER BY id, start_at, end_at NULLS LAST, age, name) AS line_no,
    id, name, age, start_at, end_at, if(end_at IS NULL, 'active', 'closed') AS status
FROM silver_base"""

BATCH_TRACE_BY_SQL = """
SELECT strftime(batch_ts, '%Y%m%d%H%M%S') AS source_batch,
    count(*) FILTER (place = 1) AS bronze_rows,
    count(*) FILTER (place = 2) AS versions_opened,
    count(*) FILTER (place = 3) AS versions_closed,
    count(*) FILTER (place = 4) AS error_records,
    count(*) FILTER (change_type = 'insert') AS inserts,
    count(*) FILTER (change_type = 'update_postimage') AS updates,
    count(*) FILTER (change_type = 'delete') AS deletes
FROM (
    SELECT batch_ts, 0 AS place, change_type FROM bronze_feed
    UNION ALL SELECT batch_ts, 1, NULL FROM bronze_base
    UNION ALL SELECT start_at, 2, NULL FROM silver_base
    UNION ALL SELECT end_at, 3, NULL FROM silver_base WHERE end_at IS NOT NULL
    UNION ALL SELECT quarantine_timestamp, 4, NULL FROM quarantine_log)
GROUP BY source_batch"""
