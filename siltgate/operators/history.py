"""SCD Type 2 history: one row per version of a key, valid over ``[start_at, end_at)``.

Source rows are first deduplicated to one *event* per key and sequence value, which combines
duplicates before the shuffle. Each run of consecutive upserts with equal tracked values then
becomes one version.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    lead,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from siltgate.functions.changes import DELETE, INSERT, POSTIMAGE, PREIMAGE
from siltgate.functions.times import position
from siltgate.operators.skew import join_per_key
from siltgate.operators.timeline import Timeline
from siltgate.session import pin

# Flag columns that ``sequence`` and ``precedence`` can reference alongside source columns.
UPSERT_FLAG = "_upsert"
DELETE_FLAG = "_removal"


@dataclass(frozen=True)
class HistorySpec:
    """Configuration for building SCD Type 2 history. Unlisted source columns are dropped.

    Attributes:
        keys: Columns that identify an entity. Rows with a null key are ignored.
        sequence: Columns that order a key's events. The first is temporal or numeric and supplies
            ``start_at`` and ``end_at``. Rows with a null in any of them are ignored.
        tracked: Type 2 columns. A change closes the open version and opens a new one.
        untracked: Columns whose changes overwrite the open version in place.
        precedence: Tie-breakers for rows with the same key and sequence. The highest row is kept.
        relevant: SQL predicate that selects the rows to process.
        removal: SQL predicate for deletes, which close a version without opening a new one.
        batched: Whether the sequence has one value per batch or commit. If so, no key has more
            events than there are batches, so no key needs to be split across tasks.
    """

    keys: Sequence[str]
    sequence: Sequence[str]
    tracked: Sequence[str]
    untracked: Sequence[str] = ()
    precedence: Sequence[str] = ()
    relevant: str = "true"
    removal: str = "false"
    batched: bool = False

    @property
    def time(self) -> str:
        """The sequence column that supplies ``start_at`` and ``end_at``."""
        return self.sequence[0]

    @property
    def columns(self) -> list[str]:
        """The columns of the history table."""
        return [*self.keys, *self.tracked, *self.untracked, "start_at", "end_at"]

    @property
    def identity(self) -> list[str]:
        """The columns that remain constant while a version is open."""
        return [*self.keys, *self.tracked]

    def timeline(self, events_df: DataFrame) -> Timeline:
        """Return the per-key event ordering, splitting skewed keys into slices."""
        if self.batched:
            return Timeline(self.keys, self.sequence)
        return Timeline.of(events_df, self.keys, self.sequence)


def feed_spec(
    keys: Sequence[str],
    tracked: Sequence[str],
    tie_break: Sequence[str] = (),
    untracked: Sequence[str] = (),
    every_commit: bool = False,
) -> HistorySpec:
    """Return a spec that sequences a change feed by each commit's batch timestamp.

    An overwrite emits both a delete and an insert for an unchanged row. The insert takes
    precedence, so the version stays open. When commits share a batch timestamp, the latest takes
    precedence; set ``every_commit`` to apply each of them.
    """
    return HistorySpec(
        keys=keys,
        sequence=(
            ("commit_batch_ts", "commit_version")
            if every_commit
            else ("commit_batch_ts",)
        ),
        tracked=tracked,
        untracked=untracked,
        precedence=("commit_version", UPSERT_FLAG, *tie_break),
        relevant=f"change_type IN ('{INSERT}', '{POSTIMAGE}', '{DELETE}')",
        removal=f"change_type = '{DELETE}'",
        batched=True,
    )


def row_timestamp_spec(
    keys: Sequence[str],
    tracked: Sequence[str],
    tie_break: Sequence[str] = (),
    untracked: Sequence[str] = (),
    stamp: str = "batch_ts",
) -> HistorySpec:
    """Return a spec that sequences a change feed by the row-level timestamp column ``stamp``.

    Preimages are treated as deletes. Both carry the timestamp the row was originally written
    with, so most closed versions have zero duration.
    """
    return HistorySpec(
        keys=keys,
        sequence=(stamp, DELETE_FLAG),
        tracked=tracked,
        untracked=untracked,
        precedence=tie_break,
        relevant=f"change_type IN ('{INSERT}', '{POSTIMAGE}', '{DELETE}', '{PREIMAGE}')",
        removal=f"change_type IN ('{DELETE}', '{PREIMAGE}')",
    )


def to_events(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Convert source rows to one event per key and sequence value."""
    return deduplicate_events(_flag_operations(df, spec), spec)


def deduplicate_events(events_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Keep the highest-precedence event for each key and sequence value."""
    ranking_cols = dict.fromkeys(
        [*spec.precedence, UPSERT_FLAG, *spec.tracked, *spec.untracked]
    )
    event = struct(*(name for name in ranking_cols if name not in spec.sequence))
    return (
        events_df.groupBy(*spec.keys, *spec.sequence)
        .agg(F.max(event).alias("_event"))
        .select(*spec.keys, *spec.sequence, "_event.*")
    )


def get_event_time_range(
    events_df: DataFrame, spec: HistorySpec
) -> tuple[int | None, int | None, bool | None]:
    """Return the min and max event times as integers, and whether all sequence values match."""
    time_type = events_df.schema[spec.time].dataType
    min_sequence, max_sequence = (
        struct(*(agg_fn(name).alias(name) for name in spec.sequence))
        for agg_fn in (F.min, F.max)
    )
    time_bounds = (
        position(bound[spec.time], time_type) for bound in (min_sequence, max_sequence)
    )
    return tuple(events_df.agg(*time_bounds, min_sequence == max_sequence).first())


def build_history(
    df: DataFrame, spec: HistorySpec, timeline: Timeline | None = None
) -> DataFrame:
    """Build SCD Type 2 history from source rows, regardless of their arrival order."""
    timeline = timeline or spec.timeline(_flag_operations(df, spec))
    return (
        _collapse_event_runs(to_events(df, spec), spec, timeline)
        .filter(UPSERT_FLAG)
        .select(*spec.columns)
    )


def build_annotated_history(
    df: DataFrame, spec: HistorySpec, timeline: Timeline | None = None
) -> DataFrame:
    """Build history with a per-key ``version_no`` and a ``closed_by`` reason (update or delete)."""
    timeline = timeline or spec.timeline(_flag_operations(df, spec))
    versions_df = _collapse_event_runs(to_events(df, spec), spec, timeline).filter(
        UPSERT_FLAG
    )
    next_is_upsert = col("_next")[UPSERT_FLAG]
    closed_by = when(next_is_upsert, "update").when(~next_is_upsert, "delete")
    return timeline.numbered(versions_df, "version_no").select(
        *spec.columns, "version_no", closed_by.alias("closed_by")
    )


def extend_history(
    open_versions_df: DataFrame | None,
    events_df: DataFrame,
    spec: HistorySpec,
    simultaneous: bool = False,
    keep_unchanged: bool = False,
    hold: Callable[[DataFrame], DataFrame] = pin,
) -> DataFrame:
    """Incrementally apply later events to the open versions of an existing history, if any.

    Returns the new versions plus the existing ones (``_was_open``) that an event closes or
    overwrites. With ``keep_unchanged``, all supplied versions are returned. A key may have several
    open versions; each is closed unless the key's first event is an upsert with the same tracked
    values. Open versions are read and joined once, and ``hold`` materializes reused results.

    Set ``simultaneous`` when all events share one sequence value, as in a single commit. Each key
    then has only one event, so the shuffle and sort to find the next one are skipped.
    """
    if simultaneous:
        null_end_at = lit(None).cast(events_df.schema[spec.time].dataType)
        runs_df = events_df.withColumns(
            {"_first": lit(True), "start_at": col(spec.time), "end_at": null_end_at}
        )
    else:
        runs_df = _collapse_event_runs(events_df, spec, spec.timeline(events_df))
    new_version_cols = [*spec.columns, lit(False).alias("_was_open")]
    if open_versions_df is None:
        return runs_df.filter(UPSERT_FLAG).select(*new_version_cols)
    if not simultaneous:
        runs_df = hold(runs_df.select(*spec.columns, UPSERT_FLAG, "_first"))

    tracked_values = struct(*spec.tracked)
    run_struct = struct(
        UPSERT_FLAG,
        tracked_values.alias("_tracked"),
        *spec.untracked,
        "start_at",
        "end_at",
    )
    first_runs_df = runs_df.filter("_first").select(
        *spec.keys, run_struct.alias("_opening")
    )
    first_run = col("_opening")
    is_continued = (
        first_run[UPSERT_FLAG] & (first_run["_tracked"] == tracked_values)
    ).eqNullSafe(True)
    end_at = when(is_continued, first_run["end_at"]).otherwise(first_run["start_at"])
    untracked_updates = {
        name: when(is_continued, first_run[name]).otherwise(col(name))
        for name in spec.untracked
    }
    is_changed = (
        (end_at.isNotNull() | is_continued) if spec.untracked else end_at.isNotNull()
    )
    matched_df = hold(
        join_per_key(
            open_versions_df,
            first_runs_df,
            spec.keys,
            "left" if keep_unchanged else "inner",
        )
        .withColumns({**untracked_updates, "end_at": end_at})
        .select(
            *spec.columns, is_continued.alias("_goes_on"), is_changed.alias("_changed")
        )
    )
    existing_df = matched_df if keep_unchanged else matched_df.filter("_changed")
    continued_keys_df = matched_df.filter("_goes_on").select(*spec.keys).distinct()
    upserts_df = runs_df.filter(UPSERT_FLAG)
    new_df = join_per_key(
        upserts_df, continued_keys_df, spec.keys, "left_anti", col("_first")
    )
    return existing_df.select(*spec.columns, lit(True).alias("_was_open")).union(
        new_df.select(*new_version_cols)
    )


def build_history_from_loads(
    df: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    tie_break: Sequence[str],
    loaded_at: Column,
    overwritten_at: Column,
) -> DataFrame:
    """Build history from rows valid from ``loaded_at`` to ``overwritten_at``, unless reloaded.

    This handles full extracts, where a delete is only implied by a key's absence. Each key has
    at most one event per load.
    """
    spec = HistorySpec(
        keys,
        ("_at",),
        tracked,
        precedence=(UPSERT_FLAG, *tie_break),
        removal="_ends",
        batched=True,
    )
    interval_bounds = stack(lit(2), loaded_at, lit(False), overwritten_at, lit(True))
    return build_history(
        df.select(*keys, *tracked, interval_bounds.alias("_at", "_ends")), spec
    )


def build_history_from_extracts(
    df: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    tie_break: Sequence[str],
    time: str,
) -> DataFrame:
    """Build history from successive full extracts, one per distinct ``time`` value."""
    # The unpartitioned window is safe because there is only one row per extract.
    next_extract_time = lead(time).over(Window.orderBy(time))
    extracts_df = (
        df.select(time).distinct().withColumn("_next_extract", next_extract_time)
    )
    joined_df = join_per_key(df, extracts_df, [time], "inner")
    return build_history_from_loads(
        joined_df, keys, tracked, tie_break, col(time), col("_next_extract")
    )


def _flag_operations(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Flag relevant rows as upserts or deletes, dropping those with a null key or sequence."""
    is_delete = expr(spec.removal).eqNullSafe(True)
    return (
        df.filter(spec.relevant)
        .withColumns({UPSERT_FLAG: ~is_delete, DELETE_FLAG: is_delete})
        .dropna(subset=[*spec.keys, *spec.sequence])
    )


def _collapse_event_runs(
    events_df: DataFrame, spec: HistorySpec, timeline: Timeline
) -> DataFrame:
    """Collapse consecutive deletes, or upserts with equal tracked values, into one row per run.

    Returns the history columns plus the upsert flag, ``_first`` (true for a key's first run) and
    ``_next`` (the next run's start time and upsert flag).
    """
    state = struct(
        UPSERT_FLAG, when(col(UPSERT_FLAG), struct(*spec.tracked)).alias("_tracked")
    )
    flagged_df = timeline.previous(events_df, state, "_previous").withColumns(
        {
            "_begins": ~col("_previous").eqNullSafe(state),
            "_first": col("_previous").isNull(),
        }
    )
    if spec.untracked:
        runs_df = _with_last_values(flagged_df, spec, timeline)
    else:
        runs_df = flagged_df.filter("_begins")
    start_at = col(spec.time)
    with_next_df = timeline.following(
        runs_df, struct(start_at.alias("at"), UPSERT_FLAG), "_next"
    )
    return with_next_df.withColumns({"start_at": start_at, "end_at": col("_next.at")})


def _with_last_values(
    flagged_df: DataFrame, spec: HistorySpec, timeline: Timeline
) -> DataFrame:
    """Aggregate each run to the sequence of its first event and the values of its last."""
    sequence = struct(*spec.sequence)
    values = struct(UPSERT_FLAG, *spec.tracked, *spec.untracked)
    return (
        timeline.max_so_far(flagged_df, when(col("_begins"), sequence), "_start")
        .groupBy(*spec.keys, "_start")
        .agg(max_by(values, sequence).alias("_last"), bool_or("_first").alias("_first"))
        .select(*spec.keys, "_start.*", "_last.*", "_first")
    )
