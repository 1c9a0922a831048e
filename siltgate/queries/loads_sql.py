"""DuckDB SQL equivalents of the ``loads`` queries."""

from siltgate.queries.inputs_sql import (
    CONTINUED_HISTORY,
    LANDING,
    MERGE_EVENTS,
    MERGED_STATE,
    NO_ROWS,
    OPERATIONS,
    OVERWRITE_EVENTS,
    SENT_AT_PRIMARY,
    VERSIONS,
    final_state,
    latest_batch_cte,
)

FULL_LOAD_JOB = f"WITH {latest_batch_cte('full')}, {OVERWRITE_EVENTS}, {CONTINUED_HISTORY} FROM continued"

PARTIAL_LOAD_JOB = f"WITH {latest_batch_cte('partial')}, {MERGE_EVENTS}, {CONTINUED_HISTORY} FROM continued"

INGEST_FULL_BATCH = f"""WITH {latest_batch_cte("full")}
SELECT id, name, age, batch_ts FROM batch
UNION ALL SELECT id, name, age, batch_ts FROM bronze_base WHERE NOT EXISTS (FROM batch)"""

INGEST_PARTIAL_BATCH = f"WITH {latest_batch_cte('partial')} {MERGED_STATE}"

INGEST_BACKLOG = (
    f"WITH {SENT_AT_PRIMARY}, {final_state('bronze_base')} FROM final_state"
)

# Each full batch deletes all ids that are missing from it.
_STACKED_VERSIONS = f"""{SENT_AT_PRIMARY},
events AS (
    SELECT * FROM (
        SELECT id, name, age, true AS upsert, folder_time AS time, turn FROM sent
        UNION ALL
        SELECT id, NULL, NULL, false, folder_time, turn
        FROM (SELECT id, min(turn) AS first_turn FROM sent GROUP BY id)
        JOIN batches ON load_type = 'full' AND status = 'loaded' AND turn > first_turn)
    QUALIFY row_number() OVER (
        PARTITION BY id, turn ORDER BY upsert DESC, age DESC, name DESC) = 1),
{VERSIONS}"""

STACKED_LOADS_HISTORY = f"WITH {_STACKED_VERSIONS} FROM versions"

SCORECARD_AFTER_EACH_LOAD = f"""WITH {_STACKED_VERSIONS},
lives AS (SELECT turn, end_turn, count(*) AS n FROM stretches WHERE upsert GROUP BY ALL),
fired AS (
    SELECT turn, rule_name, count(*) AS n FROM errors JOIN batches USING (load_type, folder)
    GROUP BY ALL)
SELECT load_type, folder,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM lives l
        WHERE l.turn <= b.turn AND coalesce(end_turn > b.turn, true)) AS silver_active,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM lives WHERE end_turn <= b.turn) AS silver_closed,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM fired f WHERE f.turn <= b.turn) AS total_errors,
    (SELECT count(DISTINCT rule_name) FROM fired f WHERE f.turn <= b.turn) AS distinct_rules
FROM batches b"""

LOAD_LEDGER = f"""WITH {SENT_AT_PRIMARY}, {OPERATIONS}
SELECT load_type, folder, status, total_rows, invalid_rows, coalesce(o.inserts, 0) AS inserts,
    coalesce(o.updates, 0) AS updates, coalesce(o.deletes, 0) AS deletes,
    ((SELECT count(*) FROM bronze_base)
        + sum(coalesce(o.inserts - o.deletes, 0)) OVER (ORDER BY turn))::BIGINT AS bronze_rows
FROM batches LEFT JOIN operations o USING (turn)"""

INGEST_GATE_ABORT = f"""WITH {LANDING}
SELECT load_type, folder, total_rows, invalid_rows, records AS quarantine_folder_rows,
    records + (SELECT count(*) FROM quarantine_log) AS quarantine_table_rows,
    0::BIGINT AS clean_rows, 0::BIGINT AS feed_rows,
    (SELECT count(*) FROM bronze_base) AS bronze_rows
FROM batches
JOIN (SELECT load_type, folder, count(*) AS records FROM errors GROUP BY ALL)
    USING (load_type, folder)
WHERE turn = (SELECT max(turn) FROM batches WHERE status = 'over_threshold')"""

INGEST_RESTART_AFTER_STOP = f"""WITH {latest_batch_cte("partial")},
newest AS (FROM batches WHERE load_type = 'partial' QUALIFY turn = max(turn) OVER ()),
added AS (SELECT count(*) FROM batch ANTI JOIN bronze_base USING (id))
SELECT 'quarantine' AS store, (SELECT count(*) FROM quarantine_log)
    + (SELECT count(*) FROM errors JOIN newest USING (load_type, folder)) AS row_count
UNION ALL SELECT 'clean', coalesce(
    (SELECT total_rows - invalid_rows FROM newest WHERE status <> 'over_threshold'), 0)
UNION ALL SELECT 'bronze', (FROM added) + (SELECT count(*) FROM bronze_base)
UNION ALL SELECT 'feed', (FROM added) + 2 * (SELECT count(*) FROM bronze_base JOIN batch USING (id))
"""

OUTAGE_RECOVERY_JOB = f"""WITH {SENT_AT_PRIMARY}, {final_state(NO_ROWS)},
fates AS (
    SELECT turn, count(*) FILTER (replaced) AS superseded, count(*) - superseded AS recovered
    FROM (
        SELECT turn, turn < greatest((FROM last_full), max(turn) OVER (PARTITION BY id)) AS replaced
        FROM sent)
    GROUP BY turn)
SELECT load_type, folder, if(status = 'loaded', 'accepted', status) AS status, invalid_rows,
    coalesce(superseded, 0) AS superseded_rows, coalesce(recovered, 0) AS recovered_rows,
    (SELECT count(*) FROM final_state) AS bronze_rows
FROM batches ANTI JOIN load_runs USING (load_type, folder) LEFT JOIN fates USING (turn)"""
