"""The current-state (bronze) table and its change feed.

The table is merge-on-read. A load writes only its change rows, and a read applies later merges on
top of the last overwrite or snapshot, so a merge's write volume scales with the batch rather than
the table. Change rows are partitioned by their role in that read (``entered``, ``replaced`` or
``past``), so reading the current state never scans rows that are only needed for history.
"""

import uuid
from collections.abc import Mapping, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from siltgate import schemas
from siltgate.batches import BATCH_COLUMNS, Batch, Status
from siltgate.errors import SchemaMismatchError, TableNotFoundError, DuplicateKeysError
from siltgate.functions.changes import is_new_image, is_old_image
from siltgate.functions.literals import to_struct_type, create_empty_df, schema_to_ddl
from siltgate.functions.times import current_utc_literal
from siltgate.operators.feed import as_inserts
from siltgate.operators.gate import find_ambiguous_merges
from siltgate.operators.landing import is_in_batches
from siltgate.operators.merge import compute_latest_wins_changes, compute_load_changes
from siltgate.operators.skew import drop_superseded, join_per_key
from siltgate.session import small_tasks
from siltgate.sources.feed import ChangeFeed
from siltgate.sources.location import Location
from siltgate.sources.tables import SNAPSHOT_AFTER, State, VersionedTable

# Sentinel commit version for snapshot rows.
_BEFORE_ALL_COMMITS = -1


class BronzeTable(VersionedTable):
    """A keyed table that full batches overwrite and all other batches are merged into.

    Args:
        root: Table directory.
        keys: Merge key columns.
        schema: Schema to report until the table exists.
        snapshot_after: Number of merges that may accumulate before a new snapshot is written.
    """

    def __init__(
        self,
        root: Location,
        keys: Sequence[str],
        schema: str = schemas.LANDING,
        snapshot_after: int = SNAPSHOT_AFTER,
    ):
        super().__init__(root)
        self.keys = keys
        self._first_schema = schema
        self._snapshot_after = snapshot_after

    def adopt(self, path: str, schema: str | None = None) -> None:
        """Create the table over existing Parquet files without copying or modifying them."""
        parts = [self.outside_part(path)]
        schema = schema or self.outside_schema(path, required=self.keys)
        with self.draft(self._blank_state()) as txn:
            txn.commit(schema=schema, snapshot=parts, adopted=parts)

    def create(self, rows: DataFrame) -> None:
        """Create the table from rows outside any batch. The feed starts with them as inserts."""
        state = {**self._blank_state(), "schema": schema_to_ddl(rows)}
        self._append(state, as_inserts(rows, commit_version=0), overwrites=[True])

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist."""
        return self._rows(self._state())

    def totals(self) -> DataFrame:
        """Return one row with ``bronze_rows``, as written minus replaced rows to avoid a join."""
        written_df, replaced_df = self._written_and_replaced(self._state())
        signs_df = written_df.select(lit(1).alias("_sign")).union(
            replaced_df.select(lit(-1))
        )
        return signs_df.agg(zeroifnull(F.sum("_sign")).alias("bronze_rows"))

    def columns(self) -> list[str]:
        """Return the table's column names."""
        return to_struct_type(self._state()["schema"]).names

    def changes(self) -> DataFrame:
        """Read all change rows using the table's current schema."""
        state = self._state()
        if not state["next_commit"]:
            return create_empty_df(self.spark, _feed_schema(state))
        reader = self.spark.read.schema(_feed_schema(state))
        return reader.parquet(self._feed_files(state).uri, recursiveFileLookup=True)

    def feed(self) -> ChangeFeed:
        """Return the change feed for streaming reads."""
        state = self.state()
        if not state:
            raise TableNotFoundError(f"There is no current-state table at {self.root}")
        initial_df = None
        if state["adopted"]:
            initial_df = as_inserts(
                self.scan(state["adopted"], state["schema"]), _BEFORE_ALL_COMMITS
            )
        return ChangeFeed(
            self._feed_files(state), _feed_schema(state), state["table_id"], initial_df
        )

    def commits(self) -> dict[tuple[Batch, int], int]:
        """Return the latest commit version for each loaded (batch, edition) pair."""
        return {
            (Batch(*batch), edition): version
            for batch, edition, version in self._state()["loads"]
        }

    def loads(self) -> dict[Batch, int]:
        """Return the latest commit version for each loaded batch."""
        return {Batch(*batch): version for batch, _, version in self._state()["loads"]}

    def load(
        self,
        rows: DataFrame,
        batches: Sequence[Batch],
        editions: Mapping[Batch, int] | None = None,
    ) -> dict[Batch, Status]:
        """Commit each batch, skipping those whose edition (0 by default) is already loaded.

        Raises:
            DuplicateKeysError: A merge batch has duplicate keys. Earlier batches stay committed.
        """
        editions, committed = (
            dict.fromkeys(batches, 0) | dict(editions or {}),
            self.commits(),
        )
        pending = [
            b for b in dict.fromkeys(batches) if (b, editions[b]) not in committed
        ]
        merges = [batch for batch in pending if not batch.is_full]
        rejected = (
            find_ambiguous_merges(rows.filter(is_in_batches(merges)), self.keys)
            if merges
            else set()
        )
        accepted = list(takewhile(lambda batch: batch not in rejected, pending))
        self.commit(rows, accepted, editions)
        if rejected:
            raise DuplicateKeysError(pending[len(accepted)])
        return dict.fromkeys(batches, Status.ALREADY_LOADED) | dict.fromkeys(
            pending, Status.LOADED
        )

    def commit(
        self, rows: DataFrame, batches: Sequence[Batch], editions: Mapping[Batch, int]
    ) -> None:
        """Write one commit per batch, in the given order. Merge batches must have unique keys.

        A full batch also replaces the table's schema. If it changes a column's type, earlier
        change rows can no longer be read with the new ones, so the table is treated as recreated.
        """
        if not batches:
            return
        state, source_df = self._state(), rows.drop(*BATCH_COLUMNS)
        merges = list(takewhile(lambda batch: not batch.is_full, batches))
        schema_matches = (
            source_df.dtypes == create_empty_df(self.spark, state["schema"]).dtypes
        )
        # Merges that precede an overwrite can run in the same query, unless it changes the schema.
        if (
            merges
            and "version" in state
            and (len(merges) == len(batches) or not schema_matches)
        ):
            if missing := [
                c
                for c in to_struct_type(state["schema"]).names
                if c not in source_df.columns
            ]:
                raise SchemaMismatchError(
                    f"A merge into {self.root} needs the columns {missing}"
                )
            merge_df = rows.filter(is_in_batches(merges))
            target_df = self._rows(state, needed=merge_df)
            self._append_loads(
                state,
                target_df,
                _conform_to_schema(merge_df, target_df, BATCH_COLUMNS),
                merges,
                editions,
            )
            self.commit(rows, batches[len(merges) :], editions)
            return
        target_df = self._rows(state)
        if any(
            dict(target_df.dtypes).get(name, dtype) != dtype
            for name, dtype in source_df.dtypes
        ):
            state, target_df = {
                **state,
                "table_id": uuid.uuid4().hex,
                "adopted": [],
            }, source_df.limit(0)
        batches_df = rows.filter(is_in_batches(batches))
        self._append_loads(
            state,
            _conform_to_schema(target_df, source_df),
            batches_df,
            batches,
            editions,
        )

    def upsert_latest(self, source_df: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert, keeping each key's greatest row by ``order_by``, in one commit dated now."""
        state = self._state()
        now = current_utc_literal()
        changes_df = compute_latest_wins_changes(
            self._rows(state), source_df, self.keys, order_by
        )
        commit_metadata = {
            "commit_version": lit(state["next_commit"]).cast("bigint"),
            "commit_timestamp": now,
            "commit_batch_ts": now,
        }
        self._append(state, changes_df.withColumns(commit_metadata), overwrites=[False])

    def write_snapshot(self) -> None:
        """Compact the current rows into a snapshot, so reads no longer apply earlier merges."""
        with self.draft(self._state()) as txn:
            snapshot = txn.write(self._rows(txn.previous))
            txn.commit(snapshot=[snapshot], entered=[], replaced=[], merges=0)

    def _blank_state(self) -> State:
        return {
            # Distinguishes this table from one recreated at the same location.
            "table_id": uuid.uuid4().hex,
            "schema": self._first_schema,
            # Existing files the table was created over. The feed stores no inserts for their rows.
            "adopted": [],
            # Current rows = snapshot + entered - replaced.
            "snapshot": [],
            "entered": [],
            "replaced": [],
            # Number of merge commits since the last overwrite or snapshot.
            "merges": 0,
            "next_commit": 0,
            "loads": [],
        }

    def _state(self) -> State:
        return self.state() or self._blank_state()

    def _feed_files(self, state: State) -> Location:
        return self.every_part(_feed_part(state))

    def _rows(self, state: State, needed: DataFrame | None = None) -> DataFrame:
        """Return the current rows. If ``needed`` is given, rows with other keys may be omitted."""
        df, replaced_df = self._written_and_replaced(state)
        if state["replaced"]:
            if needed is not None:
                df = join_per_key(df, needed.select(*self.keys), self.keys, "left_semi")
            df = drop_superseded(df, replaced_df, self.keys, "commit_version")
        return df.drop("commit_version")

    def _written_and_replaced(self, state: State) -> tuple[DataFrame, DataFrame]:
        """Return all rows from the last overwrite or snapshot on, and those replaced by merges."""
        snapshot_df = self.scan(state["snapshot"], state["schema"])
        added_df = self.scan(state["entered"], _feed_schema(state))
        written_df = snapshot_df.withColumn(
            "commit_version", lit(_BEFORE_ALL_COMMITS)
        ).unionByName(added_df.select(*snapshot_df.columns, "commit_version"))
        return written_df, self.scan(state["replaced"], _feed_schema(state))

    def _append_loads(
        self,
        state: State,
        target_df: DataFrame,
        rows: DataFrame,
        batches: Sequence[Batch],
        editions: Mapping[Batch, int],
    ) -> None:
        first_version = state["next_commit"]
        loads = [
            (batch, editions[batch], version)
            for version, batch in enumerate(batches, first_version)
        ]
        with small_tasks(self.spark), self.root.holding() as materialize:
            changes_df = compute_load_changes(
                target_df, rows, batches, self.keys, first_version, materialize
            )
            self._append(
                {
                    **state,
                    "schema": schema_to_ddl(target_df),
                    "loads": state["loads"] + loads,
                },
                changes_df.withColumn("commit_timestamp", current_utc_literal()),
                overwrites=[batch.is_full for batch in batches],
            )

    def _append(
        self, state: State, changes_df: DataFrame, overwrites: list[bool]
    ) -> None:
        """Append the change rows of consecutive commits, with one ``overwrites`` flag for each."""
        next_commit = state["next_commit"] + len(overwrites)
        if any(overwrites):
            merge_count = overwrites[::-1].index(True)
            state = {**state, "snapshot": [], "entered": [], "replaced": []}
        else:
            merge_count = state["merges"] + len(overwrites)
        commits_since_base = col("commit_version") - (next_commit - merge_count - 1)
        role_col = (
            when(is_new_image() & (commits_since_base >= 0), "entered")
            .when(is_old_image() & (commits_since_base > 0), "replaced")
            .otherwise("past")
        )
        with self.draft(state) as txn:
            new_parts = txn.write_apart(changes_df, role_col, _feed_part(state))
            parts = {
                role: [*state[role], part]
                for role, part in new_parts.items()
                if role != "past"
            }
            txn.commit(**parts, merges=merge_count, next_commit=next_commit)
        if merge_count > self._snapshot_after:
            self.write_snapshot()


def _feed_part(state: State) -> str:
    return f"changes-{state['table_id']}"


def _feed_schema(state: State) -> str:
    return f"{state['schema']}, {schemas.CHANGE_DETAILS}"


def _conform_to_schema(
    df: DataFrame, reference_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Cast ``df`` to the schema of ``reference_df``, filling missing columns with null."""
    columns = (
        (col(name) if name in df.columns else lit(None)).cast(dtype).alias(name)
        for name, dtype in reference_df.dtypes
    )
    return df.select(*extra_columns, *columns)
