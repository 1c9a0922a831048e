"""DuckDB SQL equivalents of the ``history`` queries."""

from siltgate.queries.inputs_sql import CONTINUED_HISTORY, VERSIONS

_FEED_EVENTS = """events AS (
    SELECT id, name, age, change_type <> 'delete' AS upsert,
        commit_batch_ts AS time, commit_batch_ts AS turn
    FROM bronze_feed WHERE change_type IN ('insert', 'update_postimage', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id, commit_batch_ts
        ORDER BY commit_version DESC, upsert DESC, age DESC, name DESC) = 1)"""

_COUNTS = """count(*) FILTER (change_type = 'insert') AS inserts,
    count(*) FILTER (change_type = 'update_postimage') AS updates,
    count(*) FILTER (change_type = 'delete') AS deletes,
    max(commit_timestamp) AS logged_at"""

SILVER_UPDATE_JOB = f"WITH {_FEED_EVENTS}, {VERSIONS} FROM versions"

SILVER_RESUME_AFTER_STOP = f"WITH {_FEED_EVENTS}, {CONTINUED_HISTORY} FROM continued"

SILVER_FULL_REFRESH = f"""WITH events AS (
    SELECT id, name, age, true AS upsert, batch_ts AS time, batch_ts AS turn FROM bronze_base
    QUALIFY row_number() OVER (PARTITION BY id, batch_ts ORDER BY age DESC, name DESC) = 1),
{VERSIONS}
FROM versions"""

OPERATION_LOG_STREAM = f"""
SELECT strftime(batch_ts, '%Y%m%d%H%M%S') AS source_batch, {_COUNTS}
FROM bronze_feed GROUP BY commit_version, source_batch"""

OPLOG_BY_COMMIT = f"""WITH commits AS (
    SELECT commit_version, strftime(max(commit_batch_ts), '%Y%m%d%H%M%S') AS source_batch, {_COUNTS}
    FROM bronze_feed GROUP BY commit_version)
SELECT *, (sum(inserts - deletes) OVER (ORDER BY commit_version))::BIGINT AS bronze_rows,
    EXISTS (
        FROM commits e WHERE e.commit_version < c.commit_version AND e.source_batch > c.source_batch
    ) AS late
FROM commits c"""

SCD2_BACKFILL = f"""WITH {_FEED_EVENTS}, {VERSIONS}
SELECT id, name, age, time AS start_at, end_at,
    row_number() OVER (PARTITION BY id ORDER BY time) AS version_no,
    CASE ended_by_upsert WHEN true THEN 'update' WHEN false THEN 'delete' END AS closed_by
FROM stretches WHERE upsert"""

SCD2_ROW_SEQUENCED = f"""WITH events AS (
    SELECT id, name, age, change_type IN ('insert', 'update_postimage') AS upsert,
        batch_ts AS time, 2 * epoch_us(batch_ts) + (NOT upsert)::INT AS turn
    FROM bronze_feed
    WHERE change_type IN ('insert', 'update_postimage', 'delete', 'update_preimage')
    QUALIFY row_number() OVER (PARTITION BY id, turn ORDER BY age DESC, name DESC) = 1),
{VERSIONS}
FROM versions"""

SILVER_ROW_STAMP_JOB = SCD2_ROW_SEQUENCED

SCD2_UNTRACKED_COLUMN = f"""WITH {_FEED_EVENTS},
marked AS (
    SELECT *, NOT coalesce(upsert AND lag(upsert) OVER w AND name = lag(name) OVER w, false) AS new
    FROM events WINDOW w AS (PARTITION BY id ORDER BY time)),
runs AS (
    SELECT id, name, upsert, arg_max(age, time) AS age, min(time) AS start_at
    FROM (SELECT *, sum(new::INT) OVER (PARTITION BY id ORDER BY time) AS run FROM marked)
    GROUP BY id, name, upsert, run)
SELECT id, name, age, start_at, lead(start_at) OVER (PARTITION BY id ORDER BY start_at) AS end_at
FROM runs QUALIFY upsert"""

SCD2_COMPOSITE_KEY = """WITH
extracts AS (
    SELECT batch_ts, row_number() OVER w AS number, lead(batch_ts) OVER w AS next_ts
    FROM (SELECT DISTINCT batch_ts FROM landing_wide) WINDOW w AS (ORDER BY batch_ts)),
chosen AS (
    FROM landing_wide JOIN extracts USING (batch_ts) WHERE site IS NOT NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, id, batch_ts
        ORDER BY age DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST) = 1)
SELECT site, id, name, age, email, min(batch_ts) AS start_at,
    arg_max_null(next_ts, number) AS end_at
FROM (
    SELECT *, number - row_number() OVER (
        PARTITION BY site, id, name, age, email ORDER BY number) AS run
    FROM chosen)
GROUP BY site, id, name, age, email, run"""

SCD2_FROM_EVENTS = f"""WITH
chosen AS (
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, ts ORDER BY event_id DESC, event_type DESC NULLS LAST) = 1)
FROM (
    WITH events AS (
        SELECT user_id AS id, event_type AS name, 0 AS age,
            event_type IS DISTINCT FROM 'error' AS upsert, ts AS time, ts AS turn
        FROM chosen),
    {VERSIONS}
    SELECT id AS user_id, name AS event_type, start_at, end_at FROM versions)"""
