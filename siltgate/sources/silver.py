"""Storage for the SCD Type 2 history (silver).

Each update appends a *layer* with the row versions it closed or opened, so closed versions are not
reread or rewritten. The update's events are stored too. A key with a late-arriving event is
*rebuilt* by replaying its stored events, which supersedes its versions in earlier layers. Other
keys are unaffected.
"""

from collections.abc import Callable
from typing import Any, TypedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, zeroifnull
from pyspark.sql.types import StructField, StructType

from siltgate import schemas
from siltgate.functions.literals import to_struct_type, schema_to_ddl
from siltgate.operators.history import (
    HistorySpec,
    extend_history,
    get_event_time_range,
    to_events,
    deduplicate_events,
)
from siltgate.operators.skew import drop_superseded, join_per_key
from siltgate.sources.location import Location
from siltgate.sources.tables import SNAPSHOT_AFTER, StagedVersion, State, VersionedTable


class EventBatch(TypedDict):
    """The part that stores one update's events, and their maximum event time."""

    part: str
    latest: int


class Layer(TypedDict):
    """Metadata for the row versions written by one update.

    Attributes:
        part: Path to the layer's files, or None if all of its rows were erased.
        number: The layer number, stored in each row's ``_layer`` column.
        complete: Whether the layer is a snapshot of all open versions, not just the changed ones.
        adopted: Whether the layer is the table's pre-existing history, which has no events.
        rebuilt: The part listing the keys this layer rebuilt, if any.
    """

    part: str | None
    number: int
    complete: bool
    adopted: bool
    rebuilt: str | None


class SilverTable(VersionedTable):
    """SCD Type 2 table that supports incremental updates and out-of-order changes.

    Args:
        root: The table's root directory.
        schema: The default schema, used until an update sets one.
        snapshot_after: Number of layers to accumulate before snapshotting all open versions.
    """

    def __init__(
        self,
        root: Location,
        schema: str = schemas.HISTORY,
        snapshot_after: int = SNAPSHOT_AFTER,
    ):
        super().__init__(root)
        self._blank = {"schema": schema, "layers": [], "deliveries": []}
        self._snapshot_after = snapshot_after

    def adopt(self, path: str, schema: str | None = None) -> None:
        """Create the table over an existing history without copying or modifying its files."""
        part = self.outside_part(path)
        layer = Layer(part=part, number=0, complete=True, adopted=True, rebuilt=None)
        schema = schema or self.outside_schema(path, required=["start_at", "end_at"])
        with self.draft(self._blank) as staged:
            staged.commit(schema=schema, layers=[layer])

    def read(self) -> DataFrame:
        """Return all row versions, or an empty DataFrame if the table does not exist."""
        state = self._state()
        versions = self._valid_rows(state, state["layers"]).drop("_was_open", "_layer")
        if len(state["layers"]) < 2:
            return versions
        return versions.filter("end_at IS NOT NULL").unionByName(
            self._open_versions(state)
        )

    def value_fields(self) -> list[StructField]:
        """Return all fields except the validity period, or an empty list if nothing is stored."""
        state = self._state()
        fields = to_struct_type(state["schema"]) if state["layers"] else []
        return [field for field in fields if field.name not in ("start_at", "end_at")]

    def totals(self) -> DataFrame:
        """Return one row with ``silver_active`` (opened minus replaced) and ``silver_closed``."""
        state = self._state()
        base = max(
            (layer["number"] for layer in state["layers"] if layer["complete"]),
            default=0,
        )
        opened = count_if(col("end_at").isNull() & (col("_layer") >= base))
        replaced = count_if(col("_was_open") & (col("_layer") > base))
        return self._valid_rows(state, state["layers"]).agg(
            (opened - replaced).alias("silver_active"),
            count("end_at").alias("silver_closed"),
        )

    def apply(
        self, changes: DataFrame, spec: HistorySpec, **state_updates: Any
    ) -> None:
        """Merge changes into the history and store ``state_updates`` in the same commit."""
        with self.draft(self._state()) as staged:
            staged.commit(**self._extend(staged, changes, spec), **state_updates)

    def restart(
        self, initial: DataFrame | None, spec: HistorySpec, **state_updates: Any
    ) -> None:
        """Discard all row versions, then load the ``initial`` changes if given."""
        with self.draft(self.state() | self._blank) as staged:
            initial_state = (
                {} if initial is None else self._extend(staged, initial, spec)
            )
            staged.commit(**initial_state, **state_updates)

    def erase(self, keys: DataFrame) -> None:
        """Rewrite all versions and events without ``keys``. No earlier part stays referenced."""
        state = self._state()

        def exclude_keys(df: DataFrame) -> DataFrame:
            return join_per_key(df, keys, keys.columns, "left_anti")

        with self.draft(state) as staged:
            layers = state["layers"]
            layer_col = col("_layer")
            parts = staged.write_apart(
                exclude_keys(self._stored_rows(state, layers)), layer_col
            )
            rebuilt_keys = exclude_keys(self._rebuilt_keys(keys, layers))
            rebuilt_parts = staged.write_apart(rebuilt_keys, layer_col, "rebuilt")
            for layer in layers:
                label = str(layer["number"])
                layer.update(part=parts.get(label), rebuilt=rebuilt_parts.get(label))
            if event_batches := state["deliveries"]:
                events = exclude_keys(
                    self._events(event_batches, state["event_schema"])
                )
                max_time = max(batch["latest"] for batch in event_batches)
                event_batches = [
                    EventBatch(part=staged.write(events, "events"), latest=max_time)
                ]
            staged.commit(layers=layers, deliveries=event_batches)

    def _state(self) -> State:
        return self._blank | self.state()

    def _extend(
        self, staged: StagedVersion, changes: DataFrame, spec: HistorySpec
    ) -> State:
        """Store and apply the events in ``changes``, and return the updated state entries."""
        events_part, events = staged.write_and_read(to_events(changes, spec), "events")
        min_time, max_time, simultaneous = get_event_time_range(events, spec)
        if min_time is None:
            return {}
        period_cols = dict.fromkeys(("start_at", "end_at"), col(spec.time))
        metadata = {
            "schema": schema_to_ddl(
                events.withColumns(period_cols).select(*spec.columns)
            ),
            "event_schema": schema_to_ddl(events),
            "keys": spec.keys,
            "identity": spec.identity,
        }
        state = staged.previous | metadata
        layers = state["layers"]
        is_snapshot = (
            not layers or len(_layers_from_last_snapshot(layers)) > self._snapshot_after
        )
        open_versions = self._open_versions(state) if layers else None
        rebuilt, late_keys = self._late_keys(staged, events, spec, min_time)

        with self.root.holding() as hold:
            on_time = (
                join_per_key(events, late_keys, spec.keys, "left_anti")
                if rebuilt
                else events
            )
            if rebuilt and is_snapshot:
                open_versions = join_per_key(
                    open_versions, late_keys, spec.keys, "left_anti"
                )
            versions = extend_history(
                open_versions, on_time, spec, simultaneous, is_snapshot, hold
            )
            if rebuilt:
                versions = versions.union(
                    self._rebuild(state, late_keys, events, spec, hold)
                )
            part = staged.write(versions.withColumn("_layer", lit(staged.version)))

        layer = Layer(
            part=part,
            number=staged.version,
            complete=is_snapshot,
            adopted=False,
            rebuilt=rebuilt,
        )
        batch = EventBatch(part=events_part, latest=max_time)
        return {
            **metadata,
            "layers": [*layers, layer],
            "deliveries": [*state["deliveries"], batch],
        }

    def _late_keys(
        self, staged: StagedVersion, events: DataFrame, spec: HistorySpec, min_time: int
    ) -> tuple[str, DataFrame] | tuple[None, None]:
        """Write the keys with late events and return ``(part, keys)``, or ``(None, None)``.

        A new event is late unless it sorts after every stored event for its key.
        """
        overlapping = [
            b for b in staged.previous["deliveries"] if b["latest"] >= min_time
        ]
        if not overlapping:
            return None, None
        sequence = struct(*spec.sequence)
        min_sequences = events.groupBy(*spec.keys).agg(F.min(sequence).alias("_first"))
        stored_events = self._events(overlapping, events.schema)
        is_conflict = sequence >= col("_first")
        conflicts = join_per_key(
            stored_events, min_sequences, spec.keys, "left_semi", is_conflict
        )
        keys = (
            conflicts.select(*spec.keys)
            .distinct()
            .withColumn("_layer", lit(staged.version))
        )
        part, late_keys = staged.write_and_read(keys, "rebuilt")
        return (None, None) if late_keys.isEmpty() else (part, late_keys.drop("_layer"))

    def _rebuild(
        self,
        state: State,
        keys: DataFrame,
        new_events: DataFrame,
        spec: HistorySpec,
        hold: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Rebuild ``keys`` by replaying all of their events on top of any adopted open versions."""

        def filter_to_keys(df: DataFrame) -> DataFrame:
            return join_per_key(df, keys, spec.keys, "left_semi")

        stored_events = self._events(state["deliveries"], new_events.schema)
        events = deduplicate_events(
            filter_to_keys(stored_events.unionByName(new_events)), spec
        )
        base_versions = None
        if adopted := [layer for layer in state["layers"] if layer["adopted"]]:
            base_versions = filter_to_keys(
                self._stored_rows(state, adopted).filter("end_at IS NULL")
            )
        versions = extend_history(
            base_versions, events, spec, keep_unchanged=True, hold=hold
        )
        return versions.withColumn("_was_open", lit(False))

    def _events(
        self, event_batches: list[EventBatch], schema: str | StructType
    ) -> DataFrame:
        return self.scan([batch["part"] for batch in event_batches], schema)

    def _stored_rows(self, state: State, layers: list[Layer]) -> DataFrame:
        """Read all rows in ``layers``. Rows that replace an earlier row have ``_was_open`` set."""
        parts = [layer["part"] for layer in layers if layer["part"]]
        df = self.scan(parts, f"{state['schema']}, _was_open boolean, _layer int")
        return df.withColumn("_layer", zeroifnull("_layer"))

    def _rebuilt_keys(self, keys: DataFrame, layers: list[Layer]) -> DataFrame:
        """Read the keys rebuilt by each ``_layer``. ``keys`` only supplies the schema."""
        parts = [layer["rebuilt"] for layer in layers if layer["rebuilt"]]
        return self.scan(parts, f"{schema_to_ddl(keys)}, _layer int")

    def _valid_rows(self, state: State, layers: list[Layer]) -> DataFrame:
        """Read the rows in ``layers``, excluding those whose key was rebuilt in a later layer."""
        df = self._stored_rows(state, layers)
        if not any(layer["rebuilt"] for layer in layers[1:]):
            return df
        # Versions already closed when adopted have no source events, so rebuilds never replace them.
        is_final = col("_was_open").isNull() & col("end_at").isNotNull()
        df = df.withColumn("_written", when(~is_final, col("_layer")))
        rebuilt_keys = self._rebuilt_keys(df.select(*state["keys"]), layers[1:])
        rebuilt_keys = rebuilt_keys.withColumnRenamed("_layer", "_written")
        return drop_superseded(df, rebuilt_keys, state["keys"], "_written").drop(
            "_written"
        )

    def _open_versions(self, state: State) -> DataFrame:
        """Return the open versions that no later layer has closed or overwritten."""
        layers = _layers_from_last_snapshot(state["layers"])
        df = self._valid_rows(state, layers).filter("end_at IS NULL")
        if len(layers) > 1:
            replacements = self._stored_rows(state, layers[1:]).filter("_was_open")
            df = drop_superseded(df, replacements, state["identity"], "_layer")
        return df.drop("_was_open", "_layer")


def _layers_from_last_snapshot(layers: list[Layer]) -> list[Layer]:
    """Return the latest snapshot layer and all layers after it."""
    return layers[
        max((i for i, layer in enumerate(layers) if layer["complete"]), default=0) :
    ]
