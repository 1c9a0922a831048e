"""Versioned Parquet tables with atomic commits.

A table is a directory of numbered versions. Each version contains the Parquet *parts* written for
it and a small JSON *state* file, which lists all parts in the table along with any job metadata.
A version is written to a hidden staging directory and then renamed, so a failed job leaves the
table unchanged. Committed data is never modified or deleted.

A table supports one writer at a time and requires a file system with atomic directory renames.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from siltgate.errors import ConcurrentWriteError, SchemaMismatchError
from siltgate.functions.literals import create_empty_df, schema_to_ddl
from siltgate.session import pin
from siltgate.sources.location import Location

State = dict[str, Any]

# Number of incremental updates to accumulate before writing a new snapshot.
SNAPSHOT_AFTER = 32

_STATE_FILE = "_state.json"


class StagedVersion:
    """A table's next version, staged but not yet committed."""

    def __init__(self, root: Location, staging: Location, previous: State):
        self.previous = previous
        self.version = previous.get("version", -1) + 1
        self._root = root
        self._staging = staging
        self._name = _version_name(self.version)

    def write(self, rows: DataFrame, name: str = "rows") -> str:
        """Write a part and return the relative path to record in the state."""
        rows.write.parquet((self._staging / name).uri)
        return f"{self._name}/{name}"

    def write_apart(
        self, rows: DataFrame, label: Column, name: str = "rows"
    ) -> dict[str, str]:
        """Partition rows by ``label`` into separately readable parts, and return paths by label."""
        partitions = (self._staging / name).write_apart(rows, label)
        return {
            value: f"{self._name}/{name}/{folder}"
            for value, folder in partitions.items()
        }

    def write_and_read(self, rows: DataFrame, name: str) -> tuple[str, DataFrame]:
        """Write a part and return its path and a DataFrame over it, valid only until commit."""
        return f"{self._name}/{name}", pin(rows, (self._staging / name).uri)

    def commit(self, **state_updates: Any) -> None:
        """Publish this version as the current one. Unspecified state entries are preserved."""
        state = {**self.previous, **state_updates, "version": self.version}
        (self._staging / _STATE_FILE).write_json(state)
        try:
            self._staging.move_to(self._root / self._name)
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"Another job has written {exc}") from exc


class VersionedTable:
    """Base class for stored tables. Reads their state and parts, and stages new versions."""

    def __init__(self, root: Location):
        self.root = root
        self.spark = root.spark
        self._last_seen = 0

    def state(self) -> State:
        """Return the current version's state, or an empty dict if the table does not exist."""
        # Resume from the last seen version to avoid relisting every version of a long-lived table.
        if not self._last_seen or not self._version(self._last_seen).exists():
            names = [
                name for name in self.root.names() if re.fullmatch(r"v[0-9]{10}", name)
            ]
            if not names:
                return {}
            self._last_seen = int(names[-1].removeprefix("v"))
        while self._version(self._last_seen + 1).exists():
            self._last_seen += 1
        return (self._version(self._last_seen) / _STATE_FILE).read_json()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.state())

    @contextmanager
    def draft(self, previous: State) -> Iterator[StagedVersion]:
        """Stage the version after ``previous``. It is discarded on exit unless committed."""
        with self.root.staging() as staging:
            yield StagedVersion(self.root, staging, previous)

    def remember(self, **state_updates: Any) -> None:
        """Commit a metadata-only version that updates the state."""
        with self.draft(self.state()) as staged:
            staged.commit(**state_updates)

    def scan(self, parts: Sequence[str], schema: str | StructType) -> DataFrame:
        """Read the given parts. Columns missing from a part are read as null."""
        if not parts:
            return create_empty_df(self.spark, schema)
        paths = [part if ":" in part else (self.root / part).uri for part in parts]
        return self.spark.read.schema(schema).parquet(*paths)

    def every_part(self, name: str) -> Location:
        """Return a glob matching the named part in all current and future committed versions."""
        return self.root / "v*" / name

    def outside_part(self, path: str) -> str:
        """Return the URI used to reference external Parquet files in the state."""
        return Location(self.spark, path).uri

    def outside_schema(self, path: str, required: Sequence[str]) -> str:
        """Return the DDL schema of external Parquet files, checking for ``required`` columns."""
        df = self.spark.read.parquet(path)
        if missing := [name for name in required if name not in df.columns]:
            raise SchemaMismatchError(f"The files in {path} lack the columns {missing}")
        return schema_to_ddl(df)

    def _version(self, number: int) -> Location:
        return self.root / _version_name(number)


class Table(VersionedTable):
    """Fixed-schema table that supports append and overwrite."""

    def __init__(self, root: Location, schema: str | StructType):
        super().__init__(root)
        self.schema = schema

    def parts(self) -> list[str]:
        """Return the table's parts, oldest first."""
        return self.state().get("parts", [])

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the partitions in ``labels``. A missing table reads as empty."""
        parts = [
            p for p in self.parts() if labels is None or p.rpartition("=")[2] in labels
        ]
        return self.scan(parts, self.schema)

    def append(
        self, rows: DataFrame, label: Column | None = None, **state_updates: Any
    ) -> None:
        """Append rows, partitioned by ``label`` if given, in one commit with ``state_updates``."""
        with self.draft(self.state()) as staged:
            new_parts = (
                [staged.write(rows)]
                if label is None
                else staged.write_apart(rows, label).values()
            )
            staged.commit(
                parts=[*staged.previous.get("parts", []), *new_parts], **state_updates
            )

    def overwrite(self, rows: DataFrame, **state_updates: Any) -> None:
        """Replace all rows. The new rows may be derived from the table's current contents."""
        with self.draft(self.state()) as staged:
            staged.commit(parts=[staged.write(rows)], **state_updates)


def _version_name(number: int) -> str:
    return f"v{number:010d}"
