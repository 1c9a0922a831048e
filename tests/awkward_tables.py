"""Small synthetic tables for edge-case tests.

IDs, names and timestamps are sampled from small pools, so ties, duplicates and overlaps are common.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from siltgate.queries.inputs import TABLES
from tests.support import make_arrow_table

EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"

IDS = [-3, 0, *range(1, 25), 999, 2**62]
AGES = [-1, 0, 30, 30, 31, 119, 120, 2**40]
VALID_NAMES = ["Ann", "Ann", "ann", "Ann ", "Bo Li", " ", "Cy\n", "\x0b"]
INVALID_NAMES = [
    "",
    "J4n",
    "Zo\xe9",
    'a"b\\c',
    "Ann\u2028",
    "\xa0",
    "\U0001f600",
    "\uffee",
    "x\x01",
]
CHANGE_TYPES = ["insert", "delete", "update_preimage", "update_postimage", "INSERT", ""]
RULE_COLUMNS = {
    "id_not_null": "id",
    "name_not_null": "name",
    "age_not_null": "age",
    "name_format": "name",
}
MALFORMED_PAYLOADS = [
    "{}",
    "",
    "not json",
    '{"id":"7","age":3}',
    '{"id":5,"name":"A',
    "[1]",
]

# (bytes sent, bytes received)
FILE_SIZES = [(9, 9), (0, 0), (9, 4), (9, 10), (9, None), (None, 4)]

# 02:30 on 9 March 2025 falls in the DST gap of the test session's time zone.
TIMESTAMPS = [
    datetime(2025, 1, 29, 2, 30) + timedelta(days=3 * step) for step in range(17)
] + [
    datetime(2025, 2, 1),
    datetime(2025, 3, 5),
    datetime(2025, 3, 9, 2, 30, 0, 1),
    datetime(2025, 3, 15, 9),
    datetime(2025, 3, 17),
]

INVALID_BATCH_FOLDERS = [
    "",
    "backup",
    "a/b",
    "20250230000000",
    "20250301000060",
    "20250301000000\n",
    "9",
]

# (load type, folder, valid row count, invalid row count, has duplicate IDs)
BATCHES = [
    ("partial", "20240229235959", 9, 1, False),
    ("partial", "20250301000000", 6, 0, False),
    ("full", "20250302000000", 20, 2, True),
    ("partial", "20250302000000", 12, 1, False),
    ("", "20250303000000", 10, 1, False),
    ("partial", "20250304000000", 12, 1, True),
    ("full", "20250305000000", 8, 1, True),
    ("FULL", "20250309023000", 10, 0, False),
    ("full", "20250309023000", 25, 2, True),
    ("partial", "20250310000000", 0, 30, False),
    ("full", "20250311000000", 18, 2, True),
    ("re/sent *", "20250312000000", 4, 3, False),
    ("partial", "20250313000000", 14, 0, False),
    ("partial", "20250314000000", 14, 1, False),
    ("partial", "20250315000000", 18, 2, False),
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every query input table as Parquet. Those missing from ``tables`` are written empty."""
    for name, schema in {**TABLES, "events": EVENTS_SCHEMA}.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all tables, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_person(person_id: int | None = None) -> tuple:
        return (
            pick(IDS) if person_id is None else person_id,
            pick(VALID_NAMES),
            pick(AGES),
        )

    def make_invalid_person() -> tuple:
        invalid_values = [None, pick([None, *INVALID_NAMES]), None]
        invalid_index = rng.randrange(3)
        return tuple(
            invalid_values[i] if i == invalid_index or rng.random() < 0.3 else value
            for i, value in enumerate(make_person())
        )

    def make_batch(
        load_type: str, folder: str, n_valid: int, n_invalid: int, has_duplicates: bool
    ) -> list[tuple]:
        people = [make_person(person_id) for person_id in rng.sample(IDS, n_valid)]
        if has_duplicates:
            people[1:3] = [people[0], make_person(people[0][0])]
        people += [make_invalid_person() for _ in range(n_invalid)]
        return [(*row, pick(TIMESTAMPS), load_type, folder) for row in people]

    def make_error_record() -> tuple:
        rule = pick(list(RULE_COLUMNS))
        fields = {
            k: v
            for k, v in zip(("id", "name", "age"), make_invalid_person())
            if v is not None
        }
        payload = json.dumps(fields) if rng.random() < 0.9 else pick(MALFORMED_PAYLOADS)
        lineage = (
            pick(["load", "N/A"]),
            "1",
            pick(["N/A", "10", "9"]),
            pick(["full", "partial"]),
        )
        return (rule, "why", RULE_COLUMNS[rule], payload, pick(TIMESTAMPS), *lineage)

    def make_change_row() -> tuple:
        commit = rng.randrange(12)
        commit_ts = sorted(TIMESTAMPS)[10 + commit]
        batch_ts = TIMESTAMPS[commit * 5 % 9]
        metadata = (pick(CHANGE_TYPES), 2 * commit, commit_ts, batch_ts)
        return (*make_person(), pick(TIMESTAMPS[12:15] + TIMESTAMPS[19:20]), *metadata)

    def make_wide_row() -> tuple:
        row = (
            make_invalid_person()
            if rng.random() < 0.04
            else (rng.randrange(6), "Ann", pick([30, 121]))
        )
        contact = (
            pick([None, "north", "North"]),
            pick([None, "a@b", "a@b", "a b@c", ""]),
        )
        return (*row, pick(TIMESTAMPS[10:15]), *contact, pick([None, *TIMESTAMPS]))

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 5)

    invalid_batches = [
        (pick(["full", "partial"]), folder, 3, 0, False)
        for folder in INVALID_BATCH_FOLDERS
    ]
    runs = [spec[:2] for spec in BATCHES[::2] * 2 + invalid_batches[:2]] + [
        ("full", "20250401000000")
    ]
    scripts = [None, "load", "/jobs/a b/load", "/jobs/"]
    return {
        "landing_rows": [
            row for spec in BATCHES + invalid_batches for row in make_batch(*spec)
        ],
        "landing_wide": add_duplicates([make_wide_row() for _ in range(120)]),
        "load_runs": [
            (
                i,
                TIMESTAMPS[0],
                *run,
                pick(scripts),
                pick([None, "7"]),
                pick([None, str(i)]),
            )
            for i, run in enumerate(runs)
        ],
        "bronze_base": add_duplicates(
            [(*make_person(), pick(TIMESTAMPS)) for _ in range(30)]
        ),
        "silver_base": add_duplicates(
            [
                (*make_person(), pick(TIMESTAMPS), pick([None] * 8 + TIMESTAMPS))
                for _ in range(200)
            ]
        ),
        "bronze_feed": add_duplicates([make_change_row() for _ in range(600)]),
        "quarantine_log": add_duplicates([make_error_record() for _ in range(200)]),
        "replica_clean": [
            row
            for load_type, folder, n_valid, _, has_duplicates in BATCHES
            + invalid_batches
            for row in make_batch(load_type, folder, n_valid, 0, has_duplicates)
        ]
        + [(77, "Zo\u00e9", 5, TIMESTAMPS[0], "partial", "20250315000000")],
        "replica_errors": add_duplicates(
            [
                (*make_error_record(), pick(BATCHES[2:] + invalid_batches)[1])
                for _ in range(60)
            ]
        ),
        "events": [
            (
                rng.randrange(4),
                pick([None, *TIMESTAMPS]),
                pick([None, 1, 2, 3]),
                event_type,
            )
            for event_type in rng.choices(
                [None, "error", "Error", "view", "click"], k=150
            )
        ],
        "shipped_feed": add_duplicates([make_change_row() for _ in range(100)]),
        "replica_files": [
            (
                i,
                pick(["clean", "quarantine"]),
                pick(BATCHES + invalid_batches)[1],
                "part",
                *sizes,
            )
            for i, sizes in enumerate(
                rng.choices(FILE_SIZES, [30, 9, 1, 1, 2, 2], k=60)
            )
        ],
    }
