"""DuckDB SQL equivalents of the ``landing`` queries."""

from siltgate.queries.inputs_sql import LANDING

LANDING_BATCH_CATALOG = f"""WITH {LANDING}
SELECT load_type, folder, folder_time, count(*) AS row_count,
    count(*) FILTER (batch_ts < folder_time) AS late_rows,
    coalesce(folder_time = max(folder_time) OVER (PARTITION BY load_type), false) AS is_latest
FROM checked GROUP BY load_type, folder, folder_time"""

LANDING_ARRIVAL_WATCH = f"""WITH {LANDING}
SELECT load_type, folder, total_rows AS row_count,
    greatest(round(epoch(folder_time - lag(folder_time) OVER w) / 3600
        / CASE load_type WHEN 'full' THEN 168 WHEN 'partial' THEN 6 END)::BIGINT - 1, 0)
        AS missed_before,
    median(total_rows) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS usual_rows,
    coalesce(total_rows NOT BETWEEN usual_rows / 2 AND usual_rows * 2, false) AS odd_size
FROM batches WINDOW w AS (PARTITION BY load_type ORDER BY folder)"""

READ_LATEST_BATCH = f"""WITH {LANDING}
SELECT load_type, folder, id, name, age, batch_ts FROM landed WHERE load_type = 'full'
QUALIFY folder = max(folder) OVER ()"""

PUBLISH_LANDING_BATCHES = f"""WITH {LANDING}
SELECT load_type, folder, id, name, age, folder_time AS batch_ts FROM landed"""

MISSED_BATCH_ROWS = f"""WITH {LANDING},
taken AS (
    SELECT id, max(folder) AS last_folder FROM landed SEMI JOIN load_runs USING (load_type, folder)
    WHERE valid GROUP BY id)
SELECT load_type, folder, id, name, age, batch_ts
FROM (FROM landed ANTI JOIN load_runs USING (load_type, folder)) LEFT JOIN taken USING (id)
WHERE valid AND coalesce(last_folder <= folder, true)"""

COLUMN_PROFILE = f"""WITH {LANDING}
SELECT load_type, folder, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, min(measure) AS min_value, max(measure) AS max_value
FROM (
    SELECT load_type, folder, unnest(['id', 'name', 'age']) AS column_name,
        unnest([id::VARCHAR, name, age::VARCHAR]) AS value,
        unnest([id, length(name), age]) AS measure
    FROM landed)
GROUP BY ALL"""

_AGE_BAND = (
    "CASE WHEN age IS NULL THEN -2 WHEN age < 0 THEN -1 ELSE least(age // 10, 12) END"
)

BATCH_DRIFT = f"""WITH {LANDING},
expected AS (
    SELECT {_AGE_BAND} AS band, count(*) / sum(count(*)) OVER () AS share
    FROM bronze_base GROUP BY band),
found AS (SELECT load_type, folder, {_AGE_BAND} AS band, count(*) AS n FROM landed GROUP BY ALL)
SELECT load_type, folder, total_rows AS row_count,
    if(EXISTS (FROM expected), sum(greatest(n / total_rows - coalesce(share, 0), 0)), NULL)
        AS distance
FROM found JOIN batches USING (load_type, folder) LEFT JOIN expected USING (band)
GROUP BY load_type, folder, total_rows"""

_FEATURES = (
    "unnest(['age', 'name_length']) AS feature, unnest([age, length(name)]) AS value"
)

LEARNED_RANGE_RULES = f"""WITH {LANDING},
bounds AS (
    SELECT feature, list_sort(list(value))[(count(*) + 199) // 200] AS lower_bound,
        list_sort(list(value))[-((count(*) + 199) // 200)] AS upper_bound
    FROM (SELECT {_FEATURES} FROM bronze_base) GROUP BY feature)
SELECT load_type, folder, feature, lower_bound, upper_bound, count(value) AS checked_rows,
    count(*) FILTER (value < lower_bound) AS below_rows,
    count(*) FILTER (value > upper_bound) AS above_rows
FROM (SELECT load_type, folder, {_FEATURES} FROM landed) LEFT JOIN bounds USING (feature)
GROUP BY ALL"""

_OUTCOMES = f"""{LANDING},
outcomes AS (
    SELECT id, load_type, folder, bool_or(NOT valid) AS failed FROM landed WHERE id IS NOT NULL
    GROUP BY ALL)"""

FAILURE_STREAKS = f"""WITH {_OUTCOMES}
SELECT id, batches_seen, batches_failed, length(list_max(streaks)) AS longest_streak,
    length(streaks[-1]) AS current_streak
FROM (
    SELECT id, count(*) AS batches_seen, count(*) FILTER (failed) AS batches_failed,
        string_split(string_agg(if(failed, 'x', '.'), '' ORDER BY folder, load_type), '.')
            AS streaks
    FROM outcomes GROUP BY id)
WHERE batches_failed >= 2"""

# All columns of failure_risk_model except the predicted risk.
FAILURE_RECORDS = f"""WITH {_OUTCOMES},
scored AS (
    FROM outcomes WHERE load_type = 'full'
        AND folder = (SELECT max(folder) FROM batches WHERE load_type = 'full'))
SELECT scored.id, count(e.id) AS earlier_batches, count(*) FILTER (e.failed) AS earlier_failures,
    scored.failed
FROM scored LEFT JOIN outcomes e ON e.id = scored.id AND e.folder < scored.folder
GROUP BY scored.id, scored.failed"""
