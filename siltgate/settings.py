"""Site configuration: record layout, storage locations and data quality threshold."""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from pathlib import Path

from siltgate import schemas
from siltgate.functions.changes import INSERT, POSTIMAGE
from siltgate.operators.gate import DEFAULT_THRESHOLD
from siltgate.operators.history import HistorySpec, feed_spec, row_timestamp_spec
from siltgate.operators.rules import PERSON_RULES, Rule
from siltgate.streaming.runner import STATE_PARTITIONS

_COMMIT_TIME = "commit_batch_ts"


@dataclass(frozen=True)
class Layout:
    """Schema, validation and history settings for a record type. Defaults to person records.

    Attributes:
        schema: Landing file schema, including ``batch_ts``. If None, it is inferred from the files.
        keys: Key columns that identify a record in merges and in the history.
        rules: Validation rules that every row must pass.
        payload: Columns of a rejected row to keep in its quarantine record.
        tie_break: Columns used to deduplicate a key within one full batch. The history keeps the
            row with the greatest values.
        untracked: Columns whose changes overwrite the open version in place (SCD Type 1).
        excluded: Columns omitted from the history.
        sequence_by: Column that orders and timestamps versions. Defaults to the time of the batch
            that caused the change, but can be a row-level timestamp such as ``batch_ts``.
        delete_when: SQL predicate for the change rows that close a version. If blank, it matches
            deletes, plus update preimages when sequencing by a row-level timestamp.
    """

    schema: str | None = schemas.LANDING
    keys: Sequence[str] = ("id",)
    rules: Sequence[Rule] = PERSON_RULES
    payload: Sequence[str] = ("id", "name", "age")
    tie_break: Sequence[str] = ("age", "name")
    untracked: Sequence[str] = ()
    excluded: Sequence[str] = ("batch_ts",)
    sequence_by: str = _COMMIT_TIME
    delete_when: str = ""

    def history_spec(self, columns: Sequence[str]) -> HistorySpec:
        """Build the SCD Type 2 spec for the change feed of a table with the given columns."""
        value_columns = [
            c
            for c in columns
            if c not in (*self.keys, *self.excluded, self.sequence_by)
        ]
        column_roles = {
            "tracked": [name for name in value_columns if name not in self.untracked],
            "tie_break": [name for name in self.tie_break if name in columns],
            "untracked": [name for name in value_columns if name in self.untracked],
        }
        if self.sequence_by == _COMMIT_TIME:
            spec = feed_spec(self.keys, **column_roles, every_commit=True)
        else:
            spec = row_timestamp_spec(self.keys, **column_roles, stamp=self.sequence_by)
        if not self.delete_when:
            return spec
        change_filter = (
            f"change_type IN ('{INSERT}', '{POSTIMAGE}') OR ({self.delete_when})"
        )
        return replace(spec, relevant=change_filter, removal=self.delete_when)


PERSONS = Layout()

LOCATIONS = {
    "root": "the folder that holds every location that is left blank",
    "landing_full": "where full batches arrive",
    "landing_partial": "where partial batches arrive",
    "outbox": "the clean and quarantine folders, which are replicated to the second site",
    "bronze": "the current-state table and its change feed",
    "silver": "the type 2 history",
    "quarantine": "the table of error records",
    "operation_log": "the counts of inserts, updates and deletes",
    "checkpoints": "the progress of the streams that read the change feed",
}


@dataclass(frozen=True)
class Settings:
    """Storage locations and threshold for one site. Blank locations resolve under ``root``.

    Attributes:
        trusted_outbox: Whether the replicated folders come without manifests. They are then assumed
            to be complete and sent in time order, so replay only after a copy has finished.
        state_partitions: Number of state store partitions for the operation log's counts. A
            checkpoint keeps its initial value until a full refresh.
    """

    root: str
    landing_full: str = ""
    landing_partial: str = ""
    outbox: str = ""
    bronze: str = ""
    silver: str = ""
    quarantine: str = ""
    operation_log: str = ""
    checkpoints: str = ""
    threshold: float = DEFAULT_THRESHOLD
    layout: Layout = PERSONS
    trusted_outbox: bool = False
    state_partitions: int = STATE_PARTITIONS

    def __post_init__(self) -> None:
        if not self.root.strip():
            raise ValueError("A site needs a root folder")
        if not 0 <= self.threshold <= 1:
            raise ValueError(
                f"The threshold is a share from 0 to 1, not {self.threshold}"
            )

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load a TOML file whose keys match the fields of ``Settings`` and ``Layout``."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        layout = config.pop("layout", {})
        if layout.get("schema") == "":
            layout["schema"] = None
        try:
            if "rules" in layout:
                layout["rules"] = [
                    Rule.from_dict(rule_config) for rule_config in layout["rules"]
                ]
            return cls(**config, layout=Layout(**layout))
        except (KeyError, TypeError) as exc:
            raise ValueError(f"{path} has a missing or unknown entry: {exc}") from exc

    def override(self, **overrides: str | float | None) -> "Settings":
        """Return a copy with the overrides applied, ignoring None and blank values."""
        stripped = {
            name: v.strip() if isinstance(v, str) else v
            for name, v in overrides.items()
        }
        return replace(
            self, **{name: v for name, v in stripped.items() if v not in (None, "")}
        )
