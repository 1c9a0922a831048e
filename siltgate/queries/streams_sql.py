"""DuckDB SQL equivalents of the ``streams`` queries."""

from siltgate.queries.inputs_sql import LANDING

STREAM_CHANGE_LOG = """
SELECT id, name, age, batch_ts, change_type, commit_version, commit_timestamp, commit_batch_ts,
    strftime(batch_ts, '%Y%m%d%H%M%S') AS source_batch
FROM bronze_feed"""

STREAM_BRONZE_MIRROR = """
SELECT id, name, age, batch_ts FROM bronze_feed
WHERE change_type IN ('insert', 'update_postimage', 'update_preimage', 'delete')
QUALIFY commit_version = max(commit_version) OVER (PARTITION BY id)
    AND change_type IN ('insert', 'update_postimage')"""

STREAM_UPDATE_PAIRS = """
WITH images AS (SELECT DISTINCT commit_version, id, name, age, change_type FROM bronze_feed)
SELECT commit_version, id,
    o.name AS old_name, o.age AS old_age, n.name AS new_name, n.age AS new_age
FROM images o JOIN images n USING (commit_version, id)
WHERE o.change_type = 'update_preimage' AND n.change_type = 'update_postimage'
    AND (o.name <> n.name OR o.age <> n.age)"""

STREAM_VALIDATE_LANDING = f"""WITH {LANDING}
SELECT if(valid, 'clean', 'quarantine') AS route,
    unnest(if(valid, [NULL], failed_rules)) AS rule_name, load_type, folder, id, name, age, batch_ts
FROM checked"""

STREAM_INVALID_RATE_WINDOWS = f"""WITH {LANDING}
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS total_rows,
    count(*) FILTER (NOT valid) AS invalid_rows, invalid_rows / total_rows AS invalid_rate,
    10 * invalid_rows > total_rows AS alert
FROM (
    SELECT valid,
        time_bucket(INTERVAL 6 HOUR, batch_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM checked)
GROUP BY window_start"""

STREAM_DEDUP_LANDING = "SELECT DISTINCT id, name, age, batch_ts FROM landing_rows"
