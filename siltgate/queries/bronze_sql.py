"""DuckDB SQL equivalents of the queries in ``bronze``."""

from siltgate.queries.inputs_sql import LANDING, VALID, latest_batch_cte

# The merge and overwrite change feeds, excluding the commit version and commit timestamp.
MERGE_IMAGES = f"""WITH {latest_batch_cte("partial")}
SELECT id, b.name, b.age, b.batch_ts, 'update_preimage' AS change_type,
    folder_time AS commit_batch_ts
FROM bronze_base b JOIN batch USING (id)
UNION ALL
SELECT id, batch.name, batch.age, batch.batch_ts,
    if(b.name IS NULL, 'insert', 'update_postimage'), folder_time
FROM batch LEFT JOIN bronze_base b USING (id)"""

OVERWRITE_IMAGES = f"""WITH {latest_batch_cte("full")}
SELECT id, name, age, batch_ts, 'insert' AS change_type, folder_time AS commit_batch_ts FROM batch
UNION ALL
SELECT id, name, age, batch_ts, 'delete', (SELECT max(folder_time) FROM batch) FROM bronze_base
WHERE EXISTS (FROM batch)"""

MERGE_DUPLICATE_KEYS = f"""WITH {LANDING}
SELECT load_type, folder, id, count(*) AS row_count, count(DISTINCT (name, age)) AS variants,
    (SELECT count(*) FROM bronze_base b WHERE b.id = landed.id) AS bronze_rows
FROM landed WHERE valid GROUP BY load_type, folder, id HAVING count(*) > 1"""

MERGE_LATEST_WINS = f"""WITH {LANDING}
FROM (
    SELECT id, name, age, batch_ts FROM bronze_base
    UNION ALL SELECT id, name, age, batch_ts FROM landed WHERE valid AND load_type = 'partial')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_ts DESC, age DESC, name DESC) = 1"""

BRONZE_SCHEMA_OVERWRITE = f"""WITH
newest AS (SELECT *, {VALID} AS valid FROM landing_wide QUALIFY batch_ts = max(batch_ts) OVER ()),
batch AS (FROM newest QUALIFY 10 * count(*) FILTER (NOT valid) OVER () <= count(*) OVER ())
SELECT id, name, age, batch_ts, site, email, last_seen FROM batch WHERE valid
UNION ALL
SELECT id, name, age, batch_ts, NULL, NULL, NULL FROM bronze_base WHERE NOT EXISTS (FROM batch)"""

_IMAGES = """images AS (
    SELECT *, change_type IN ('insert', 'update_postimage') AS is_new FROM bronze_feed
    WHERE change_type IN ('insert', 'update_postimage', 'delete', 'update_preimage'))"""

BRONZE_RESTORE = f"""WITH {_IMAGES}
SELECT id, name, age, batch_ts FROM images
WHERE is_new AND commit_timestamp <= TIMESTAMP '2025-03-15 09:00:00'
EXCEPT ALL
SELECT id, name, age, batch_ts FROM images
WHERE NOT is_new AND commit_timestamp <= TIMESTAMP '2025-03-15 09:00:00'"""

FEED_NET_CHANGES = f"""WITH {_IMAGES},
in_period AS (
    SELECT *, min(commit_version) OVER w AS lowest, max(commit_version) OVER w AS highest
    FROM images
    WHERE commit_timestamp > TIMESTAMP '2025-03-05' AND commit_timestamp <= TIMESTAMP '2025-03-17'
    WINDOW w AS (PARTITION BY id)),
sides AS (
    FROM in_period WHERE commit_version = if(is_new, highest, lowest)
    QUALIFY row_number() OVER (PARTITION BY id, is_new ORDER BY age DESC, name DESC) = 1)
SELECT id,
    CASE WHEN o.name IS NULL THEN 'insert' WHEN n.name IS NULL THEN 'delete' ELSE 'update' END
        AS net_change,
    o.name AS old_name, o.age AS old_age, n.name AS new_name, n.age AS new_age
FROM (FROM sides WHERE NOT is_new) o FULL JOIN (FROM sides WHERE is_new) n USING (id)
WHERE o.name IS DISTINCT FROM n.name OR o.age IS DISTINCT FROM n.age"""

FEED_REAL_CHANGES = f"""WITH {_IMAGES},
sides AS (
    FROM images QUALIFY row_number() OVER (
        PARTITION BY commit_version, id, is_new ORDER BY age DESC, name DESC, batch_ts DESC) = 1)
SELECT commit_version, count(*) FILTER (o.name IS NULL) AS added,
    count(*) FILTER (n.name IS NULL) AS removed,
    count(*) FILTER (o.name <> n.name) AS name_changed,
    count(*) FILTER (o.age <> n.age) AS age_changed,
    count(*) FILTER (o.name = n.name AND o.age = n.age) AS unchanged,
    count(*) FILTER (n.batch_ts < o.batch_ts) AS stale
FROM (FROM sides WHERE NOT is_new) o
FULL JOIN (FROM sides WHERE is_new) n USING (commit_version, id)
GROUP BY commit_version"""

# Replay each row's commits in order, clamping its running copy count at zero.
FEED_INTEGRITY_AUDIT = f"""WITH RECURSIVE {_IMAGES},
steps AS (
    SELECT commit_version, count(*) FILTER (is_new) AS entered, count(*) - entered AS removed,
        dense_rank() OVER (ORDER BY id, name, age, batch_ts) AS stored_row,
        row_number() OVER (PARTITION BY id, name, age, batch_ts ORDER BY commit_version) AS step
    FROM images GROUP BY id, name, age, batch_ts, commit_version),
replayed AS (
    SELECT stored_row, step, commit_version, entered AS held, removed AS missing
    FROM steps WHERE step = 1
    UNION ALL
    SELECT s.stored_row, s.step, s.commit_version, greatest(held - removed, 0) + entered,
        greatest(removed - held, 0)
    FROM replayed r JOIN steps s ON s.stored_row = r.stored_row AND s.step = r.step + 1),
per_id AS (
    SELECT commit_version, count(*) AS n, abs(count(*) FILTER (change_type = 'update_preimage')
        - count(*) FILTER (change_type = 'update_postimage')) AS unpaired
    FROM images GROUP BY commit_version, id)
SELECT commit_version, sum(n)::BIGINT AS images, sum(unpaired)::BIGINT AS unpaired_images,
    (SELECT sum(missing) FROM replayed r WHERE r.commit_version = per_id.commit_version)::BIGINT
        AS unknown_removals
FROM per_id GROUP BY commit_version"""

SHIPPED_FEED_AUDIT = f"""WITH bronze_feed AS (FROM shipped_feed)
FROM ({FEED_INTEGRITY_AUDIT}) WHERE unpaired_images + unknown_removals > 0"""

FULL_SNAPSHOT_DIFF = f"""WITH {LANDING},
accepted AS (
    SELECT folder, lag(folder) OVER (ORDER BY folder) AS previous_folder
    FROM batches WHERE load_type = 'full' AND status = 'loaded' QUALIFY previous_folder NOTNULL),
chosen AS (
    SELECT folder AS snapshot, id, name, age FROM landed WHERE valid AND load_type = 'full'
    QUALIFY row_number() OVER (PARTITION BY folder, id ORDER BY age DESC, name DESC) = 1)
SELECT folder, id, previous_folder,
    CASE WHEN o.name IS NULL THEN 'added' WHEN n.name IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    o.name AS old_name, o.age AS old_age, n.name AS new_name, n.age AS new_age
FROM (FROM chosen JOIN accepted ON snapshot = previous_folder) o
FULL JOIN (FROM chosen JOIN accepted ON snapshot = folder) n USING (folder, previous_folder, id)
WHERE o.name IS DISTINCT FROM n.name OR o.age IS DISTINCT FROM n.age"""

FULL_LOAD_LOSS_PREVIEW = f"""WITH {LANDING},
batch AS (FROM landed WHERE load_type = 'full' QUALIFY folder = max(folder) OVER ()),
sent AS (
    SELECT id, bool_or(valid) AS stays,
        list_sort(list_distinct(flatten(list(failed_rules)))) AS fired
    FROM batch GROUP BY id)
SELECT id, bronze_rows, if(stays IS NULL, 'absent', 'quarantined') AS reason,
    coalesce(fired, []) AS failed_rules
FROM (SELECT id, count(*) AS bronze_rows FROM bronze_base GROUP BY id) LEFT JOIN sent USING (id)
WHERE stays IS NOT TRUE AND EXISTS (FROM batch)"""
