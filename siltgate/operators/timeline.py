"""Skew-resistant window functions over each key's rows in time order.

A regular key is a single window partition. A hot key is range-partitioned into slices using bounds
from sampled rows, so slices are roughly equal in size however the timestamps are distributed. Each
slice is its own window partition, and values from other slices come from a second window over one
summary row per slice. Results do not depend on which keys are treated as hot or on the bounds.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    coalesce,
    col,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from siltgate.functions.literals import typed_literal

HOT_KEY_ROWS = 100_000
_SAMPLES_PER_HOT_KEY = 50
_MAX_LISTED_KEYS = 1_000
_MAX_RANGE_BOUNDS = 16_383


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _find_range_index(bounds: Column, num_bounds: int, value: Column) -> Column:
    """Count the sorted ``bounds`` that are at most ``value``, using binary search."""
    steps = typed_literal(
        [1 << power for power in reversed(range(num_bounds.bit_length()))], "array<int>"
    )

    def advance_index(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= value, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance_index)


@dataclass(frozen=True)
class Timeline:
    """A per-key row ordering. Rows must be unique by ``keys`` and ``order``.

    ``slice_no`` is null for regular keys and non-decreasing in row order for hot keys.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_no: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        busy_rows: int = HOT_KEY_ROWS,
    ) -> "Timeline":
        """Build a timeline that slices keys with about ``busy_rows`` or more distinct timestamps.

        If there are too many hot keys to list, every key is sliced.
        """
        key_hash = xxhash64(*keys)
        row_hash = xxhash64(*keys, *order)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / busy_rows)
        sampled_df = df.filter(pmod(row_hash, lit(1 << 30)) < fraction * (1 << 30))
        hot_keys = (
            sampled_df.groupBy(key_hash.alias("key"))
            .agg(approx_count_distinct(row_hash, rsd=0.2).alias("times"))
            .filter(col("times") >= fraction * busy_rows)
            .take(_MAX_LISTED_KEYS + 1)
        )
        if not hot_keys:
            return cls(keys, order)

        is_hot = (
            key_hash.isin([r.key for r in hot_keys])
            if len(hot_keys) <= _MAX_LISTED_KEYS
            else lit(True)
        )
        hot_sample = (
            sampled_df.filter(is_hot).select(row_hash.alias("_draw"), *order).distinct()
        )
        string_sample = hot_sample.orderBy("_draw").select(
            *(col(name).cast("string") for name in order)
        )
        bound_rows = [row.asDict() for row in string_sample.take(_MAX_RANGE_BOUNDS)]
        bounds_type = ArrayType(df.select(*order).schema).simpleString()
        bounds = typed_literal(bound_rows, ArrayType(string_sample.schema)).cast(
            bounds_type
        )
        slice_no = _find_range_index(
            sort_array(bounds), len(bound_rows), struct(*order)
        )
        return cls(keys, order, when(is_hot, slice_no))

    def previous(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the ``value`` of the key's previous row (lag). ``value`` must never be null."""
        last_value = max_by(value, struct(*self.order))
        return self._add(
            df, output_col, value, lambda v, w: lag(v).over(w), last_value, coalesce
        )

    def following(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the ``value`` of the key's next row (lead). ``value`` must never be null."""
        first_value = min_by(value, struct(*self.order))
        return self._add(
            df, output_col, value, lambda v, w: lead(v).over(w), first_value, coalesce
        )

    def max_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the running maximum of ``value`` per key, excluding the current row."""
        return self._add(
            df,
            output_col,
            value,
            lambda v, w: F.max(v).over(_preceding_rows(w)),
            F.max(value),
            greatest,
        )

    def max_so_far(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the running maximum of ``value`` per key, including the current row."""
        return self.max_before(df, value, output_col).withColumn(
            output_col, greatest(output_col, value)
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        one = lit(1).cast("bigint")
        counted_df = self._add(
            df,
            output_col,
            one,
            lambda v, w: zeroifnull(F.sum(v).over(_preceding_rows(w))),
            F.sum(one),
            lambda local_count, offset: local_count + zeroifnull(offset),
        )
        return counted_df.withColumn(output_col, col(output_col) + 1)

    def _add(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        slice_agg: Column,
        combine_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Apply ``window_fn`` within slices and across slice aggregates, then combine results."""
        key_window = Window.partitionBy(*self.keys)
        if self.slice_no is None:
            return df.withColumn(
                output_col, window_fn(value, key_window.orderBy(*self.order))
            )

        if "_slice" not in df.columns:
            df = df.withColumn("_slice", struct(*self.keys, self.slice_no.alias("_no")))
        from_other_slices = (
            df.filter(col("_slice._no").isNotNull())
            .groupBy(*self.keys, "_slice")
            .agg(slice_agg.alias("_far"))
            .select(
                "_slice",
                window_fn(col("_far"), key_window.orderBy("_slice._no")).alias("_far"),
            )
        )
        within_slice = window_fn(
            value, Window.partitionBy("_slice").orderBy(*self.order)
        )
        return (
            df.withColumn(output_col, within_slice)
            .join(from_other_slices, "_slice", "left")
            .withColumn(output_col, combine_fn(col(output_col), col("_far")))
            .drop("_far")
        )
