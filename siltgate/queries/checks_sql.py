"""DuckDB SQL equivalents of the ``checks`` queries."""

from siltgate.queries.inputs_sql import FOLDER_TIME, LANDING, NAME_OK

CHECK_ROWS = f"""WITH {LANDING}
SELECT load_type, folder, id, name, age, batch_ts, failed_rules, valid AS is_valid FROM checked"""

ROWS_FAILING_RULE = f"""
SELECT load_type, folder, id, name, age, batch_ts FROM landing_rows WHERE NOT {NAME_OK}"""

CUSTOM_RULES = r"""
WITH wide AS (SELECT id, name, age, batch_ts, site, email, last_seen FROM landing_wide)
SELECT 'site_not_null' AS rule_name, 'site' AS faulty_column, * FROM wide WHERE site IS NULL
UNION ALL SELECT 'age_in_range', 'age', * FROM wide WHERE age NOT BETWEEN 0 AND 120
UNION ALL SELECT 'email_format', 'email', * FROM wide
    WHERE NOT regexp_full_match(email, '[^@\s\v]+@[^@\s\v]+')
UNION ALL SELECT 'last_seen_not_future', 'last_seen', * FROM wide WHERE last_seen > batch_ts"""

SPLIT_CLEAN_ROWS = f"""WITH {LANDING}
SELECT load_type, folder, id, name, age, batch_ts
FROM landed JOIN batches USING (load_type, folder) WHERE valid AND status <> 'over_threshold'"""

# All columns of build_rule_profile except the condition text.
RULE_FAILURE_COUNTS = f"""WITH {LANDING}
SELECT load_type, folder, rule_name, faulty_column, count(*) AS element_count,
    count(*) FILTER (rule_name IN failed_rules) AS unexpected_count,
    (2000000 * unexpected_count + element_count) // (2 * element_count) / 1e4 AS unexpected_percent
FROM (SELECT *, unnest((SELECT list(rule_name) FROM rules)) AS rule_name FROM landed)
JOIN rules USING (rule_name)
GROUP BY load_type, folder, rule_name, faulty_column"""

FAILING_VALUE_COUNTS = f"""WITH {LANDING}
SELECT load_type, folder, rule_name, if(rule_name = 'name_format', name, NULL) AS bad_value,
    count(*) AS value_count
FROM errors GROUP BY ALL"""

RULE_TOP_VALUES = f"""
SELECT load_type, folder, rule_name,
    (row_number() OVER (PARTITION BY load_type, folder, rule_name
        ORDER BY value_count DESC, bad_value))::INT AS value_rank,
    bad_value, value_count
FROM ({FAILING_VALUE_COUNTS}) QUALIFY value_rank <= 5"""

RULE_COMBINATIONS = f"""WITH {LANDING}
SELECT load_type, array_to_string(list_sort(failed_rules), ',') AS rule_set, count(*) AS row_count,
    sum(length(failed_rules))::BIGINT AS error_count,
    count(*) / sum(count(*)) OVER (PARTITION BY load_type) AS share
FROM checked WHERE NOT valid GROUP BY load_type, rule_set"""

GATE_BY_BATCH = f"""WITH {LANDING},
runs AS (SELECT DISTINCT load_type, folder FROM load_runs WHERE {FOLDER_TIME} IS NOT NULL)
SELECT load_type, folder, coalesce(b.total_rows, 0) AS total_rows,
    coalesce(b.total_rows - invalid_rows, 0) AS valid_rows,
    coalesce(invalid_rows, 0) AS quarantined_rows,
    coalesce(invalid_rows / b.total_rows, 0) AS quarantine_rate,
    coalesce(status = 'over_threshold', false) AS stopped
FROM batches b FULL JOIN runs USING (load_type, folder)"""

GATE_THRESHOLD_SWEEP = f"""WITH {LANDING},
tried AS (
    SELECT *, 100 * invalid_rows > threshold_percent * total_rows AS stopped
    FROM (SELECT *, unnest([0, 2, 5, 10, 15, 25, 50]) AS threshold_percent FROM batches))
SELECT load_type, threshold_percent, count(*) AS batches,
    count(*) FILTER (stopped) AS stopped_batches,
    sum(if(stopped, total_rows - invalid_rows, 0))::BIGINT AS valid_rows_held
FROM tried GROUP BY ALL"""
