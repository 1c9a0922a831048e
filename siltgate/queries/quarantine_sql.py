"""DuckDB SQL equivalents of the ``quarantine`` queries."""

from siltgate.queries.inputs_sql import FAILED_RULES, LANDING, NAME_OK, RULES, VALID

_PAYLOAD_JSON = """'{' || concat_ws(
    ',', '"id":' || id, '"name":' || to_json(name), '"age":' || age) || '}'"""

PARSED = """parsed AS (
    SELECT * EXCLUDE (fields),
        if(json_type(fields, 'id') LIKE '%INT', try_cast(fields ->> 'id' AS BIGINT), NULL) AS id,
        fields ->> 'name' AS name,
        if(json_type(fields, 'age') LIKE '%INT', try_cast(fields ->> 'age' AS BIGINT), NULL) AS age
    FROM (SELECT *, try_cast(row_payload AS JSON) AS fields FROM quarantine_log))"""

QUARANTINE_RECORDS = f"""WITH {LANDING},
runs AS (FROM load_runs QUALIFY run_no = max(run_no) OVER (PARTITION BY load_type, folder))
SELECT rule_name, error_message, faulty_column, {_PAYLOAD_JSON} AS row_payload,
    folder_time AS quarantine_timestamp,
    coalesce(string_split(script_path, '/')[-1], 'N/A') AS pipeline_name,
    coalesce(job_id, 'N/A') AS pipeline_id, coalesce(run_id, 'N/A') AS run_id, load_type
FROM errors LEFT JOIN runs USING (load_type, folder)"""

# All columns of quarantine_without_context except the wall-clock timestamp.
UNDATED_RECORDS = f"""WITH {RULES}
SELECT rule_name, error_message, faulty_column, {_PAYLOAD_JSON} AS row_payload,
    'N/A' AS pipeline_name, 'N/A' AS pipeline_id, 'N/A' AS run_id, 'unknown' AS load_type
FROM (SELECT *, unnest({FAILED_RULES}) AS rule_name FROM landing_wide)
JOIN rules USING (rule_name)"""

QUARANTINE_REJECTED_ROWS = f"""WITH {PARSED}
SELECT quarantine_timestamp, run_id, row_payload, id, name, age,
    list_sort(list(DISTINCT rule_name)) AS failed_rules, count(*) AS error_count,
    list_max(map_values(histogram(rule_name)))::BIGINT AS copies
FROM parsed GROUP BY ALL"""

QUARANTINE_HISTORY_LOOKUP = f"""WITH {PARSED},
known AS (
    SELECT id, quarantine_timestamp, name AS known_name, age AS known_age, start_at AS known_since
    FROM (SELECT DISTINCT id, quarantine_timestamp FROM parsed) JOIN silver_base USING (id)
    WHERE start_at <= quarantine_timestamp AND coalesce(end_at > quarantine_timestamp, true)
    QUALIFY row_number() OVER (
        PARTITION BY id, quarantine_timestamp ORDER BY start_at DESC, age DESC, name DESC) = 1)
SELECT rule_name, row_payload, quarantine_timestamp, id, known_name, known_age, known_since
FROM parsed LEFT JOIN known USING (id, quarantine_timestamp)"""

QUARANTINE_REPAIR = f"""WITH {PARSED},
donors AS (
    SELECT id, name AS donor_name, age AS donor_age FROM bronze_base
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_ts DESC, age DESC, name DESC) = 1)
SELECT *, CASE WHEN id IS NULL THEN 'no_id' WHEN {VALID} THEN 'repaired' ELSE 'unrepaired' END
    AS status
FROM (
    SELECT DISTINCT quarantine_timestamp, row_payload, id,
        if({NAME_OK}, name, coalesce(donor_name, name)) AS name, coalesce(age, donor_age) AS age
    FROM parsed LEFT JOIN donors USING (id))"""

QUARANTINE_RESOLUTION_LAG = f"""WITH {PARSED},
rejected AS (
    SELECT id AS person, count(*) AS error_count, max(quarantine_timestamp) AS last_error_at
    FROM parsed WHERE id IS NOT NULL GROUP BY id)
SELECT person AS id, error_count, last_error_at, min(batch_ts) AS resolved_at,
    (epoch_us(resolved_at) - epoch_us(last_error_at)) // 1000000 AS lag_seconds
FROM rejected LEFT JOIN (FROM landing_rows WHERE {VALID}) l
    ON l.id = person AND batch_ts > last_error_at
GROUP BY person, error_count, last_error_at"""

QUARANTINE_RETRY_DEDUP = """
FROM quarantine_log SEMI JOIN (
    SELECT quarantine_timestamp, load_type, run_id FROM quarantine_log
    GROUP BY quarantine_timestamp, load_type, run_id
    QUALIFY row_number() OVER (
        PARTITION BY quarantine_timestamp, load_type ORDER BY count(*) DESC, run_id) = 1
) USING (quarantine_timestamp, load_type, run_id)"""
