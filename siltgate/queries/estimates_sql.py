"""DuckDB SQL for the exact values that the ``estimates`` queries approximate."""

from siltgate.queries.inputs_sql import LANDING

EXACT_DISTINCT_IDS = f"""WITH {LANDING},
firsts AS (SELECT min(folder) AS first_folder FROM landed WHERE id IS NOT NULL GROUP BY id)
SELECT load_type, folder, count(*) AS row_count, count(DISTINCT id) AS batch_ids,
    (SELECT count(*) FROM firsts WHERE first_folder <= folder) AS ids_so_far
FROM landed GROUP BY load_type, folder"""

SORTED_LIFETIMES = """
SELECT date_trunc('week', start_at)::DATE AS start_week,
    list_sort(list((epoch_us(end_at) - epoch_us(start_at)) // 1000000)) AS lifetimes
FROM silver_base WHERE end_at > start_at GROUP BY ALL"""

REJECTED_VALUE_COUNTS = f"""WITH {LANDING}
SELECT column_name, value, count(*) AS row_count
FROM (
    SELECT unnest(['id', 'name']) AS column_name, unnest([id::VARCHAR, name]) AS value
    FROM checked WHERE NOT valid)
GROUP BY ALL"""

EXACT_INVALID_RATES = f"""WITH {LANDING}
SELECT load_type, folder, total_rows, invalid_rows / total_rows AS invalid_rate FROM batches"""
