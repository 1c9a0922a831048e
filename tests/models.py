"""Pure-Python reference implementations used to verify the results of the Spark jobs."""

from collections import defaultdict
from collections.abc import Iterable, Sequence


def load(
    table: list[tuple], rows: list[tuple], is_full: bool
) -> tuple[list[tuple], list[tuple]]:
    """Apply one load and return the new table and its change rows. The first column is the key."""
    if is_full:
        return rows, [(*row, "delete") for row in table] + [
            (*row, "insert") for row in rows
        ]
    source_by_key = {row[0]: row for row in rows}
    inserts = [row for row in rows if row[0] not in {existing[0] for existing in table}]
    changes = [(*row, "insert") for row in inserts]
    for row in table:
        if row[0] in source_by_key:
            changes += [
                (*row, "update_preimage"),
                (*source_by_key[row[0]], "update_postimage"),
            ]
    return [source_by_key.get(row[0], row) for row in table] + inserts, changes


def history(
    feed: Iterable[tuple], initial: Sequence[tuple] = (), track_age=True
) -> list[tuple]:
    """Apply a change feed to ``initial``; return SCD2 rows ``(id, name, age, start_at, end_at)``."""
    candidates = defaultdict(list)
    for person_id, name, age, _, change_type, version, _, batch_ts in feed:
        if change_type in ("insert", "update_postimage", "delete"):
            candidates[batch_ts, person_id].append(
                (version, change_type != "delete", age, name)
            )

    versions = [list(version) for version in initial]
    for (batch_ts, person_id), events in sorted(candidates.items()):
        _, is_upsert, age, name = max(events)
        updated_in_place = False
        for version in versions:
            if version[0] == person_id and version[4] is None:
                if (
                    is_upsert
                    and version[1] == name
                    and (version[2] == age or not track_age)
                ):
                    version[2], updated_in_place = age, True
                else:
                    version[4] = batch_ts
        if is_upsert and not updated_in_place:
            versions.append([person_id, name, age, batch_ts, None])
    return [tuple(version) for version in versions]


def version_at(versions: Iterable[tuple], person_id: int | None, as_of) -> tuple | None:
    """Return the ``(start_at, age, name)`` in effect for a person at ``as_of``, if any."""
    effective_versions = (
        (start_at, age, name)
        for key, name, age, start_at, end_at in versions
        if key == person_id and start_at <= as_of and (end_at is None or as_of < end_at)
    )
    return max(effective_versions, default=None)


def groups(edges: Iterable[tuple]) -> list[tuple]:
    """Return each node with the minimum node id and size of its connected component."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]
