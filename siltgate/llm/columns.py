"""Column expressions shared by the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    crc32,
    flatten,
    lit,
    lower,
    make_valid_utf8,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
ROW_KEY = ["rank", "variant"]
_MAX_RANK = 2**63 - 1


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, coalescing null to an empty string and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_key() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns used to join results back to their source rows.

    ``rank`` orders documents by id, and ``variant`` distinguishes different texts with the same id.
    """
    rank = coalesce(doc_id(), lit(_MAX_RANK))
    return [rank.alias("rank"), xxhash64("text").alias("variant")]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``ROW_KEY`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key(), struct("*").alias("row"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Match documents assigned to ``fold`` by the CRC32 of their id. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def words(value: Column) -> Column:
    """Split a string into words on ASCII whitespace, without normalizing them."""
    return array_remove(split(value, f"[{WHITESPACE_CHARS}]+"), "")


def normalized_words(value: Column) -> Column:
    """Split a string into lowercase alphanumeric words, ignoring whitespace and punctuation."""
    return array_remove(split(lower(value), r"[^a-z\p{L}\p{M}\p{N}]+"), "")


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array unless ``count`` > 0."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def remove_ranges(elements: Column, starts: Column, ends: Column) -> Column:
    """Remove the ranges ``[start, end)`` from an array. They must be sorted and non-overlapping."""
    retained_slices = zip_with(
        concat(array(lit(0)), ends),
        concat(starts, array(size(elements))),
        lambda start, end: F.slice(elements, start + 1, end - start),
    )
    return flatten(retained_slices)
