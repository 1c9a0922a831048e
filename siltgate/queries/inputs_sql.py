"""Common table expressions (CTEs) shared by the DuckDB SQL modules."""

NAME_OK = r"regexp_full_match(name, '[A-Za-z\s\v]+')"

VALID = f"coalesce(id IS NOT NULL AND age IS NOT NULL AND {NAME_OK}, false)"

FOLDER_TIME = """CASE WHEN regexp_full_match(folder, '[0-9]{14}') AND folder >= '0001'
    THEN try_strptime(folder, '%Y%m%d%H%M%S') END"""

RULES = """rules(rule_name, faulty_column, error_message) AS (VALUES
    ('id_not_null', 'id', 'id is missing'),
    ('name_not_null', 'name', 'name is missing'),
    ('age_not_null', 'age', 'age is missing'),
    ('name_format', 'name', 'name is not made of ASCII letters and white space'))"""

FAILED_RULES = f"""list_filter([
    CASE WHEN id IS NULL THEN 'id_not_null' END,
    CASE WHEN name IS NULL THEN 'name_not_null' END,
    CASE WHEN age IS NULL THEN 'age_not_null' END,
    CASE WHEN NOT {NAME_OK} THEN 'name_format' END], lambda fired: fired IS NOT NULL)"""

# checked: all landing rows; landed: rows in batch folders; errors: one row per rule violation;
# batches: each batch's row counts, status and sequence number in load order (``turn``).
LANDING = f"""{RULES},
checked AS (
    SELECT *, {VALID} AS valid, {FAILED_RULES} AS failed_rules, {FOLDER_TIME} AS folder_time
    FROM landing_rows),
landed AS (SELECT * FROM checked WHERE folder_time IS NOT NULL),
errors AS (
    SELECT * FROM (SELECT *, unnest(failed_rules) AS rule_name FROM landed)
    JOIN rules USING (rule_name)),
batches AS (
    SELECT load_type, folder, folder_time,
        count(*) AS total_rows,
        count(*) FILTER (NOT valid) AS invalid_rows,
        CASE WHEN 10 * invalid_rows > total_rows THEN 'over_threshold'
            WHEN load_type <> 'full'
                AND count(id) FILTER (valid) > count(DISTINCT id) FILTER (valid)
            THEN 'repeated_ids' ELSE 'loaded' END AS status,
        row_number() OVER (ORDER BY folder, load_type) AS turn
    FROM landed GROUP BY load_type, folder, folder_time)"""

# sent: the rows loaded into the bronze table, at the primary site or at the replica.
SENT_AT_PRIMARY = f"""{LANDING},
sent AS (
    SELECT id, name, age, batch_ts, load_type, folder, batches.folder_time, turn
    FROM landed JOIN batches USING (load_type, folder) WHERE valid AND status = 'loaded')"""

REPLICATED = f"""replicated AS (
    SELECT *, {FOLDER_TIME} AS folder_time FROM replica_clean WHERE folder_time IS NOT NULL)"""

SENT_AT_REPLICA = f"""{REPLICATED},
batches AS (
    SELECT load_type, folder, row_number() OVER (ORDER BY folder, load_type) AS turn
    FROM replicated GROUP BY load_type, folder
    HAVING load_type = 'full' OR count(*) = count(DISTINCT id)),
sent AS (SELECT * FROM replicated JOIN batches USING (load_type, folder))"""


def latest_batch_cte(load_type: str) -> str:
    """Build the ``batch`` CTE: the valid rows of a load type's latest batch (empty if rejected)."""
    return f"""{SENT_AT_PRIMARY},
batch AS (
    SELECT * FROM sent WHERE load_type = '{load_type}'
        AND folder = (SELECT max(folder) FROM batches WHERE load_type = '{load_type}'))"""


# The bronze table after ``batch`` is merged into bronze_base.
MERGED_STATE = """
SELECT id, coalesce(batch.name, b.name) AS name, coalesce(batch.age, b.age) AS age,
    coalesce(batch.batch_ts, b.batch_ts) AS batch_ts
FROM bronze_base b FULL JOIN batch USING (id)"""


def final_state(base_table: str) -> str:
    """Build the ``final_state`` CTE: ``base_table`` after all of ``sent`` is loaded."""
    return f"""
last_full AS (SELECT coalesce(max(turn), 0) AS turn FROM sent WHERE load_type = 'full'),
base AS (
    SELECT id, name, age, batch_ts FROM sent WHERE turn = (FROM last_full)
    UNION ALL SELECT id, name, age, batch_ts FROM {base_table} WHERE (FROM last_full) = 0),
merged AS (
    SELECT * FROM sent WHERE turn > (FROM last_full)
    QUALIFY turn = max(turn) OVER (PARTITION BY id)),
final_state AS (
    SELECT id, coalesce(merged.name, base.name) AS name, coalesce(merged.age, base.age) AS age,
        coalesce(merged.batch_ts, base.batch_ts) AS batch_ts
    FROM base FULL JOIN merged USING (id))"""


NO_ROWS = "(SELECT id, name, age, batch_ts FROM sent LIMIT 0)"

# operations: per-batch insert, update and delete counts from loading ``sent`` into bronze_base.
OPERATIONS = """
turns AS (
    SELECT turn, load_type, coalesce(max(turn) FILTER (load_type = 'full') OVER (
        ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS last_full
    FROM (SELECT DISTINCT turn, load_type FROM sent)),
bases AS (
    SELECT turn AS last_full, id, count(*) AS copies FROM sent WHERE load_type = 'full' GROUP BY ALL
    UNION ALL SELECT 0, id, count(*) FROM bronze_base GROUP BY id),
merges AS (
    SELECT turn, last_full, coalesce(copies, 1) AS stored,
        copies IS NULL AND turn = min(turn) OVER (PARTITION BY last_full, id) AS is_new
    FROM sent JOIN turns USING (turn, load_type) LEFT JOIN bases USING (last_full, id)
    WHERE load_type <> 'full'),
operations AS (
    SELECT turn, count(*) FILTER (is_new) AS inserts,
        coalesce(sum(stored) FILTER (NOT is_new), 0)::BIGINT AS updates, 0::BIGINT AS deletes
    FROM merges GROUP BY turn
    UNION ALL
    SELECT turn, (SELECT count(*) FROM sent WHERE sent.turn = t.turn), 0,
        ((SELECT coalesce(sum(copies), 0) FROM bases WHERE bases.last_full = t.last_full)
            + (SELECT count(*) FROM merges m WHERE m.last_full = t.last_full AND is_new))::BIGINT
    FROM turns t WHERE load_type = 'full')"""

# Expects ``events(id, name, age, upsert, time, turn)``, unique on (id, turn). Collapses consecutive
# identical events into ``stretches`` and selects the upserts among them as SCD2 ``versions``.
VERSIONS = """
stretches AS (
    SELECT *, lead(time) OVER w AS end_at, lead(turn) OVER w AS end_turn,
        lead(upsert) OVER w AS ended_by_upsert, row_number() OVER w = 1 AS is_first
    FROM (
        SELECT * FROM events WINDOW w AS (PARTITION BY id ORDER BY turn)
        QUALIFY upsert IS DISTINCT FROM lag(upsert) OVER w OR upsert AND (
            name IS DISTINCT FROM lag(name) OVER w OR age IS DISTINCT FROM lag(age) OVER w))
    WINDOW w AS (PARTITION BY id ORDER BY turn)),
versions AS (SELECT id, name, age, time AS start_at, end_at FROM stretches WHERE upsert)"""

# continued: silver_base after applying ``events``.
CONTINUED_HISTORY = f"""{VERSIONS},
continued AS (
    SELECT s.id, s.name, s.age, s.start_at,
        CASE WHEN s.end_at IS NOT NULL THEN s.end_at
            WHEN f.upsert AND f.name = s.name AND f.age = s.age THEN f.end_at
            ELSE f.time END AS end_at
    FROM silver_base s LEFT JOIN (FROM stretches WHERE is_first) f USING (id)
    UNION ALL
    SELECT id, name, age, time, end_at FROM stretches v
    WHERE upsert AND NOT (is_first AND EXISTS (
        FROM silver_base s
        WHERE s.end_at IS NULL AND s.id = v.id AND s.name = v.name AND s.age = v.age)))"""

# Change events from merging ``batch``, which may span several folders.
MERGE_EVENTS = """events AS (
    SELECT id, name, age, true AS upsert, folder_time AS time, folder_time AS turn FROM batch)"""

# Change events from overwriting bronze_base with ``batch``.
OVERWRITE_EVENTS = """events AS (
    SELECT *, time AS turn FROM (
        SELECT id, name, age, true AS upsert, folder_time AS time FROM batch
        UNION ALL
        SELECT id, name, age, false, (SELECT max(folder_time) FROM batch) FROM bronze_base)
    WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY upsert DESC, age DESC, name DESC) = 1)"""
