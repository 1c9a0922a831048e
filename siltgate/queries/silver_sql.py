"""DuckDB SQL equivalents of the ``silver`` queries."""

from siltgate.queries.quarantine_sql import PARSED

SILVER_AS_OF = """
SELECT id, name, age, start_at FROM silver_base
WHERE start_at <= TIMESTAMP '2025-02-01' AND coalesce(end_at > TIMESTAMP '2025-02-01', true)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_at DESC, age DESC, name DESC) = 1"""

SILVER_DAILY_COUNTS = """WITH
spans AS (SELECT id, start_at::DATE AS first_day, end_at::DATE AS end_day FROM silver_base),
calendar AS (
    SELECT unnest(generate_series(
        min(least(first_day, end_day)), max(greatest(first_day, end_day)), INTERVAL 1 DAY))::DATE
        AS calendar_day
    FROM spans)
SELECT calendar_day,
    (SELECT count(*) FROM spans WHERE first_day = calendar_day) AS opened,
    (SELECT count(*) FROM spans WHERE end_day = calendar_day) AS closed,
    (SELECT count(DISTINCT id) FROM spans
        WHERE first_day <= calendar_day AND coalesce(end_day, 'infinity') > calendar_day
    ) AS active_ids
FROM calendar"""

_NON_EMPTY_VERSIONS = """lasting AS (
    SELECT *, coalesce(end_at, 'infinity') AS ends FROM silver_base WHERE ends > start_at)"""

_PRECEDING_ROWS = (
    "ORDER BY start_at, ends ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

SILVER_INTEGRITY_AUDIT = f"""WITH {_NON_EMPTY_VERSIONS},
faults AS (
    SELECT id, count(*) FILTER (start_at < reach) AS early,
        count(*) FILTER (start_at > reach) AS late
    FROM (SELECT *, max(ends) OVER (PARTITION BY id {_PRECEDING_ROWS}) AS reach FROM lasting) GROUP BY id)
SELECT id, count(*) AS versions, count(*) - count(end_at) AS open_versions,
    count(*) FILTER (end_at <= start_at) AS empty_versions,
    coalesce(max(early), 0) AS overlap_count, coalesce(max(late), 0) AS gap_count
FROM silver_base LEFT JOIN faults USING (id) GROUP BY id
HAVING open_versions > 1 OR empty_versions + overlap_count + gap_count > 0"""

# Merge overlapping or adjacent versions in ``lasting`` that have the same id and values.
_COMPACTED_VERSIONS = f"""marked AS (
    SELECT *, start_at > max(ends) OVER (PARTITION BY id, name, age {_PRECEDING_ROWS}) AS after_gap
    FROM (SELECT DISTINCT * FROM lasting)),
united AS (
    SELECT id, name, age, min(start_at) AS start_at, nullif(max(ends), 'infinity') AS end_at
    FROM (
        SELECT *, count(*) FILTER (after_gap) OVER (
            PARTITION BY id, name, age ORDER BY start_at, ends) AS gaps
        FROM marked)
    GROUP BY id, name, age, gaps)"""

SILVER_COMPACT = f"WITH {_NON_EMPTY_VERSIONS}, {_COMPACTED_VERSIONS} FROM united"

BRONZE_SILVER_RECONCILE = """
SELECT id,
    CASE WHEN s.n IS NULL THEN 'missing_in_silver' WHEN b.n IS NULL THEN 'missing_in_bronze'
        ELSE 'different' END AS status,
    coalesce(b.n, 0) AS bronze_rows, coalesce(s.n, 0) AS open_versions
FROM (
    SELECT id, count(*) AS n, list_sort(list(DISTINCT (name, age))) AS pairs
    FROM bronze_base GROUP BY id) b
FULL JOIN (
    SELECT id, count(*) AS n, list_sort(list(DISTINCT (name, age))) AS pairs
    FROM silver_base WHERE end_at IS NULL GROUP BY id) s USING (id)
WHERE b.pairs IS DISTINCT FROM s.pairs"""

SILVER_CHURN = """
SELECT id, (row_number() OVER (ORDER BY count(*) DESC, id))::INT AS churn_rank,
    count(*) AS versions, count(DISTINCT name) AS name_count, count(DISTINCT age) AS age_count,
    min(start_at) AS first_start, max(start_at) AS last_start, bool_or(end_at IS NULL) AS is_active
FROM (SELECT DISTINCT * FROM silver_base) GROUP BY id QUALIFY churn_rank <= 100"""

REKEYED_ID_GROUPS = """WITH RECURSIVE
links AS (
    SELECT DISTINCT unnest([a.id, b.id]) AS id, unnest([b.id, a.id]) AS other
    FROM silver_base a JOIN silver_base b
        ON a.end_at = b.start_at AND a.name = b.name AND a.age = b.age AND a.id <> b.id),
reached(id, origin) AS (
    SELECT id, id FROM links
    UNION SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY id"""

UNITED_PERSON_HISTORY = f"""WITH
lasting AS (
    SELECT coalesce(group_id, id) AS id, name, age, start_at, coalesce(end_at, 'infinity') AS ends
    FROM silver_base LEFT JOIN ({REKEYED_ID_GROUPS}) USING (id) WHERE ends > start_at),
{_COMPACTED_VERSIONS}
SELECT id AS group_id, name, age, start_at, end_at FROM united"""

ERASE_DEPARTED_PERSONS = f"""WITH {PARSED}
SELECT id, max(end_at) AS left_at, count(*) AS versions_erased,
    (SELECT count(*) FROM parsed WHERE parsed.id = silver_base.id) AS errors_erased
FROM silver_base ANTI JOIN bronze_base USING (id)
GROUP BY id HAVING count(*) FILTER (end_at <= TIMESTAMP '2025-02-01') = count(*)"""
