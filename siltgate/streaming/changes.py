"""Additional streaming change feed consumers: a change log, a table mirror, and an audit trail."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from siltgate import schemas
from siltgate.errors import TableNotFoundError
from siltgate.functions.changes import (
    POSTIMAGE,
    PREIMAGE,
    has_change_type,
    is_new_image,
)
from siltgate.functions.literals import to_struct_type, schema_to_ddl
from siltgate.functions.times import format_batch_name
from siltgate.operators.compare import find_new_rows, filter_to_range_of
from siltgate.operators.feed import get_latest_changes, pair_update_images
from siltgate.operators.skew import drop_superseded, join_per_key
from siltgate.sources.location import Location
from siltgate.sources.tables import SNAPSHOT_AFTER, Table, VersionedTable
from siltgate.streaming.runner import start_append_stream, start_foreach_batch


def log_changes(changes: DataFrame, log: Location, checkpoint: Location) -> None:
    """Append new change rows to a log, tagging each with its source batch."""
    tagged = changes.withColumn("source_batch", format_batch_name(col("batch_ts")))
    start_append_stream(tagged, log, checkpoint).awaitTermination()


class Mirror:
    """Mirror of a current-state table, maintained from change rows that may arrive out of order.

    Each key resolves to the rows with its highest commit version. Deletes leave a tombstone, so a
    late-arriving older commit cannot restore the key.

    Args:
        root: The mirror's root directory.
        keys: The source table's key columns.
        schema: The source table's schema.
        snapshot_after: Number of micro-batches to accumulate before compacting the mirror.
    """

    def __init__(
        self,
        root: Location,
        keys: Sequence[str],
        schema: str = schemas.LANDING,
        snapshot_after: int = SNAPSHOT_AFTER,
    ):
        self._table = Table(
            root, to_struct_type(f"{schema}, change_type string, commit_version bigint")
        )
        self._keys = keys
        self._snapshot_after = snapshot_after

    def follow(self, changes: DataFrame, checkpoint: Location) -> None:
        """Apply the upserts and deletes that have arrived since the last run."""
        projected = changes.select(*self._table.schema.names)
        start_foreach_batch(
            projected, self._table, checkpoint, self._apply
        ).awaitTermination()

    def read(self) -> DataFrame:
        """Return the current rows. Only keys written after the first part are merged on read."""
        table = self._table
        parts = table.parts()
        df = table.scan(parts, table.schema).filter(is_new_image())
        if len(parts) > 1:
            base, deltas = (
                table.scan(subset, table.schema) for subset in (parts[:1], parts[1:])
            )
            changed_keys = deltas.select(*self._keys).distinct()
            matched_base = join_per_key(base, changed_keys, self._keys, "left_semi")
            df = drop_superseded(
                df, deltas.union(matched_base), self._keys, "commit_version"
            )
        return df.drop("change_type", "commit_version")

    def _apply(self, changes: DataFrame, **progress: Any) -> None:
        if len(self._table.parts()) < self._snapshot_after:
            self._table.append(get_latest_changes(changes, self._keys), **progress)
        else:
            all_changes = changes.unionByName(self._table.read())
            self._table.overwrite(
                get_latest_changes(all_changes, self._keys), **progress
            )


class UpdateAudit(VersionedTable):
    """Audit table that records each value-changing update once, with its before and after values.

    An update's preimage and postimage may arrive arbitrarily far apart. Images are buffered in
    Parquet parts rather than a state store, and each micro-batch reads only the images in its
    commit range.
    """

    def __init__(self, root: Location, keys: Sequence[str], values: Sequence[str]):
        super().__init__(root)
        self._keys = keys
        self._values = values

    def follow(self, changes: DataFrame, checkpoint: Location) -> None:
        """Append the preimage/postimage pairs completed since the last run."""
        images = changes.filter(has_change_type(PREIMAGE, POSTIMAGE)).select(
            "commit_version", "change_type", *self._keys, *self._values
        )
        if not self.exists():
            empty_df = self.scan([], images.schema)
            pairs = pair_update_images(empty_df, empty_df, self._keys, self._values)
            self.remember(schema=schema_to_ddl(pairs), images=[], pairs=[])
        start_foreach_batch(images, self, checkpoint, self._apply).awaitTermination()

    def read(self) -> DataFrame:
        """Return all recorded update pairs."""
        state = self.state()
        if not state:
            raise TableNotFoundError(f"There is no audit table at {self.root}")
        return self.scan(state["pairs"], state["schema"])

    def _apply(self, images: DataFrame, **progress: Any) -> None:
        with self.draft(self.state()) as staged:
            state = staged.previous
            stored_df = self.scan(state["images"], images.schema)
            if state["images"]:
                stored_df = filter_to_range_of(stored_df, images, "commit_version")
            images_part, new_df = staged.write_and_read(
                find_new_rows(images, stored_df), "images"
            )
            pairs = pair_update_images(
                new_df, new_df.unionByName(stored_df), self._keys, self._values
            )
            late_pairs = pair_update_images(stored_df, new_df, self._keys, self._values)
            staged.commit(
                images=[*state["images"], images_part],
                pairs=[
                    *state["pairs"],
                    staged.write(pairs.unionByName(late_pairs), "pairs"),
                ],
                **progress,
            )
