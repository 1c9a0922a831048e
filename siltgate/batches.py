"""Batch identifiers, load statuses and row counts."""

from dataclasses import dataclass
from enum import StrEnum
from typing import NamedTuple

FULL = "full"
PARTIAL = "partial"
LOAD_TYPES = (FULL, PARTIAL)

# Columns that identify the batch a row belongs to.
BATCH_COLUMNS = ("load_type", "folder")


class Batch(NamedTuple):
    """A single folder in a landing area. Batches sort in load order."""

    folder: str
    load_type: str

    @property
    def is_full(self) -> bool:
        """Whether the batch replaces the current state instead of being merged into it."""
        return self.load_type == FULL

    @property
    def label(self) -> str:
        """The batch identifier, hex-encoded so that it is always a safe folder name."""
        return "-".join(part.encode().hex().upper() for part in self)

    @classmethod
    def from_label(cls, label: str) -> "Batch":
        """Decode a batch from its hex-encoded label."""
        return cls(*(bytes.fromhex(part).decode() for part in label.split("-")))

    def __str__(self) -> str:
        return f"{self.load_type}/{self.folder}"


class Status(StrEnum):
    """Outcome of an attempt to load a batch."""

    LOADED = "loaded"
    ALREADY_LOADED = "already_loaded"
    # Rejected by data quality checks.
    OVER_THRESHOLD = "over_threshold"
    REPEATED_IDS = "repeated_ids"
    # Validated but skipped: it would overwrite a newer, already loaded full batch with stale data.
    SUPERSEDED = "superseded"
    # On the replica: rejected by the primary, still replicating, or blocked by an incomplete batch.
    STOPPED = "stopped"
    INCOMPLETE = "incomplete"
    HELD_BACK = "held_back"


@dataclass(frozen=True)
class BatchCounts:
    """Total and invalid row counts for a batch."""

    total_rows: int = 0
    invalid_rows: int = 0

    @property
    def invalid_rate(self) -> float:
        """The fraction of rows that are invalid, or 0.0 for an empty batch."""
        return self.invalid_rows / self.total_rows if self.total_rows else 0.0

    def passes(self, threshold: float) -> bool:
        """Return whether the invalid rate is at or below the threshold for loading."""
        return self.invalid_rate <= threshold

    def __str__(self) -> str:
        return f"{self.invalid_rows} of {self.total_rows} rows ({self.invalid_rate:.2%}) invalid"


def validate_load_type(load_type: str) -> None:
    """Raise ``ValueError`` unless the load type is ``full`` or ``partial``."""
    if load_type not in LOAD_TYPES:
        raise ValueError(
            f"Unknown load type {load_type!r}; expected one of {LOAD_TYPES}"
        )
