"""Change types, predicates and aggregates for the change feed."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"


def has_change_type(*change_types: str) -> Column:
    """Match change feed rows with any of the given change types."""
    return col("change_type").isin(*change_types)


def is_new_image() -> Column:
    """Match inserts and update postimages."""
    return has_change_type(INSERT, POSTIMAGE)


def is_old_image() -> Column:
    """Match deletes and update preimages."""
    return has_change_type(DELETE, PREIMAGE)


def has_known_change_type() -> Column:
    """Match change feed rows with any of the four known change types."""
    return has_change_type(INSERT, POSTIMAGE, DELETE, PREIMAGE)


def operation_counts() -> list[Column]:
    """Return the ``inserts``, ``updates`` and ``deletes`` aggregates. Each update counts once."""
    change_types = {"inserts": INSERT, "updates": POSTIMAGE, "deletes": DELETE}
    return [
        count_if(has_change_type(change_type)).alias(name)
        for name, change_type in change_types.items()
    ]
