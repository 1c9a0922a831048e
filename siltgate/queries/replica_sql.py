"""DuckDB SQL equivalents of the ``replica`` queries."""

from siltgate.queries.inputs_sql import (
    CONTINUED_HISTORY,
    FOLDER_TIME,
    MERGE_EVENTS,
    MERGED_STATE,
    NO_ROWS,
    OPERATIONS,
    OVERWRITE_EVENTS,
    REPLICATED,
    SENT_AT_PRIMARY,
    SENT_AT_REPLICA,
    VALID,
    final_state,
)

_LATEST_FULL_BATCH = f"""{REPLICATED},
batch AS (FROM replicated WHERE load_type = 'full' QUALIFY folder = max(folder) OVER ())"""

# Select the ``chosen`` rows, or no rows if any folder contains duplicate ids.
_BATCH_IF_UNIQUE_KEYS = """batch AS (
    FROM chosen WHERE NOT EXISTS (SELECT id FROM chosen GROUP BY folder, id HAVING count(*) > 1))"""

REPLICA_FULL_LOAD_JOB = (
    f"WITH {_LATEST_FULL_BATCH}, {OVERWRITE_EVENTS}, {CONTINUED_HISTORY} FROM continued"
)

REPLICA_PARTIAL_LOAD_JOB = f"""WITH {REPLICATED},
chosen AS (FROM replicated QUALIFY folder = max(folder) OVER ()),
{_BATCH_IF_UNIQUE_KEYS}, {MERGE_EVENTS}, {CONTINUED_HISTORY},
records AS (
    SELECT rule_name FROM quarantine_log
    UNION ALL SELECT rule_name FROM replica_errors SEMI JOIN batch USING (folder))
SELECT (SELECT count(*) FROM ({MERGED_STATE})) AS bronze_rows,
    (SELECT count(*) FROM continued WHERE end_at IS NULL) AS silver_active,
    (SELECT count(end_at) FROM continued) AS silver_closed,
    count(*) AS total_errors, count(DISTINCT rule_name) AS distinct_rules
FROM records"""

REPLICA_CATCHUP_JOB = f"""WITH {REPLICATED},
chosen AS (
    FROM replicated WHERE load_type = 'partial'
    QUALIFY dense_rank() OVER (ORDER BY folder DESC) <= 3),
{_BATCH_IF_UNIQUE_KEYS}, {MERGE_EVENTS}, {CONTINUED_HISTORY}
FROM continued"""

REPLICA_NAMED_BATCH = f"""WITH {REPLICATED},
chosen AS (
    FROM replicated ANTI JOIN replica_errors USING (folder) WHERE load_type = 'partial'
    QUALIFY folder = min(folder) OVER ()),
{_BATCH_IF_UNIQUE_KEYS}
{MERGED_STATE}"""

REPLICA_REBUILD = f"WITH {SENT_AT_REPLICA}, {final_state(NO_ROWS)} FROM final_state"

REPLICA_RESUME_AFTER_STOP = f"""WITH {SENT_AT_REPLICA}, {OPERATIONS}
SELECT load_type, folder, inserts, updates, deletes,
    (SELECT count(*) FROM replica_errors e WHERE e.folder = batches.folder) AS error_records
FROM batches JOIN operations USING (turn)"""

REPLICA_QUARANTINE_SYNC = f"""
SELECT * FROM quarantine_log
UNION ALL SELECT * EXCLUDE (folder) FROM replica_errors WHERE {FOLDER_TIME} IS NOT NULL"""

REPLICA_FOLDER_AUDIT = f"""WITH
clean AS (
    SELECT folder, count(*) AS n, count(DISTINCT id) FILTER (copies > 1) AS repeated,
        count(*) FILTER (NOT {VALID}) AS invalid, bool_or(load_type = 'full') AS is_full
    FROM (SELECT *, count(*) OVER (PARTITION BY folder, id) AS copies FROM replica_clean)
    GROUP BY folder),
errors AS (SELECT folder, count(*) AS records FROM replica_errors GROUP BY folder)
SELECT folder, coalesce(n, 0) AS clean_rows, coalesce(records, 0) AS error_records,
    coalesce(repeated, 0) AS repeated_ids, coalesce(invalid, 0) AS invalid_rows,
    CASE WHEN n IS NULL THEN 'stopped' WHEN repeated > 0 AND NOT is_full THEN 'merge_would_fail'
        ELSE 'ready' END AS status
FROM clean FULL JOIN errors USING (folder)"""

REPLICA_DRIFT = f"""WITH {_LATEST_FULL_BATCH}
SELECT id, name, age, coalesce(b.n, 0) AS bronze_copies, coalesce(r.n, 0) AS replica_copies
FROM (SELECT id, name, age, count(*) AS n FROM bronze_base GROUP BY ALL) b
FULL JOIN (SELECT id, name, age, count(*) AS n FROM batch GROUP BY ALL) r USING (id, name, age)
WHERE b.n IS DISTINCT FROM r.n"""

PRIMARY_TO_REPLICA_ROUNDTRIP = f"""WITH {SENT_AT_PRIMARY}, {final_state(NO_ROWS)}
SELECT store, n AS primary_rows, n AS replica_rows, 0::BIGINT AS differing_rows
FROM (
    SELECT 'bronze' AS store, count(*) AS n FROM final_state
    UNION ALL SELECT 'quarantine', count(*) FROM errors)"""

REPLICA_TRANSFER_AUDIT = f"""WITH files AS (FROM replica_files WHERE {FOLDER_TIME} IS NOT NULL),
loads AS (SELECT DISTINCT folder FROM files WHERE area = 'clean' AND bytes_sent IS NOT NULL),
first_gap AS (
    SELECT min(folder) FROM files SEMI JOIN loads USING (folder)
    WHERE area = 'clean' AND bytes_sent IS DISTINCT FROM bytes_arrived),
folders AS (
    SELECT folder, count(bytes_sent) AS files_sent,
        count(bytes_sent) FILTER (bytes_arrived IS NULL) AS files_missing,
        count(*) FILTER (bytes_sent <> bytes_arrived) AS files_of_wrong_size,
        count(bytes_arrived) FILTER (bytes_sent IS NULL) AS leftover_files,
        CASE WHEN files_sent = 0 THEN 'never_sent' WHEN count(bytes_arrived) = 0 THEN 'absent'
            WHEN files_missing + files_of_wrong_size + leftover_files = 0 THEN 'whole'
            ELSE 'incomplete' END AS status
    FROM files GROUP BY folder)
SELECT *, status = 'whole' AND folder IN (FROM loads) AND coalesce(folder < (FROM first_gap), true)
    AS safe_to_replay
FROM folders"""
