"""Entity resolution: group the keys that refer to one entity across one or more key changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    stack,
    when,
)

from siltgate.operators.skew import join_per_key
from siltgate.session import pin, get_shared_dir
from siltgate.sources.location import Location


def find_key_change_edges(
    history_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return ``(high, low)`` edges between keys where a version ends as a matching one starts.

    Keys that share a boundary time and values belong to one component, so each is linked only to
    the smallest key instead of generating every pair.
    """
    join_keys = [*value_cols, "_at"]
    interval_bounds = stack(
        lit(2), col("start_at"), lit(True), col("end_at"), lit(False)
    )
    boundaries_df = history_df.select(
        key, *value_cols, interval_bounds.alias("_at", "_starts")
    ).filter(col("_at").isNotNull())
    min_keys_df = pin(
        boundaries_df.groupBy(*join_keys)
        .agg(
            F.min(key).alias("low"),
            F.max(key).alias("_highest"),
            (bool_or("_starts") & ~bool_and("_starts")).alias("_handed_over"),
        )
        .filter(col("_handed_over") & (col("low") < col("_highest")))
        .select(*join_keys, "low")
    )
    return (
        join_per_key(boundaries_df, min_keys_df, join_keys, "inner")
        .filter(col(key) != col("low"))
        .select(col(key).alias("high"), "low")
        .distinct()
    )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each node (``member``) with its component's smallest node (``group_id``) and size.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. Long paths halve in length with
    each iteration, and the edge count never grows.
    """
    spark = edges_df.sparkSession
    with Location(spark, get_shared_dir(spark)).holding() as materialize:
        edges_df = materialize(edges_df)
        while not _is_star_forest(edges_df):
            edges_df = materialize(_small_star(_large_star(edges_df)).distinct())
        edges_df = pin(edges_df)

    sizes_df = edges_df.groupBy("low").agg((count("*") + 1).alias("group_size"))
    leaves_df = join_per_key(edges_df, sizes_df, ["low"], "inner")
    return leaves_df.unionByName(sizes_df.withColumn("high", col("low"))).select(
        col("high").alias("member"), col("low").alias("group_id"), "group_size"
    )


def with_group_id(
    history_df: DataFrame, components_df: DataFrame, key: str
) -> DataFrame:
    """Add ``group_id`` from ``components_df``, defaulting to the row's own key if unmatched."""
    members_df = components_df.select(col("member").alias(key), "group_id")
    return join_per_key(history_df, members_df, [key]).withColumn(
        "group_id", coalesce("group_id", key)
    )


def _smallest_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("_smallest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's smallest neighbour, if smaller."""
    joined_df = join_per_key(edges_df, _smallest_neighbours(edges_df, "low"), ["low"])
    return joined_df.select("high", coalesce("_smallest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = join_per_key(
        edges_df, _smallest_neighbours(edges_df, "high"), ["high"], "inner"
    )
    node = when(col("low") == col("_smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(node.alias("high"), col("_smallest").alias("low"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child (``high``) node has exactly one edge."""
    endpoints = stack(lit(2), col("high"), lit(True), col("low"), lit(False))
    return (
        edges_df.select(endpoints.alias("node", "hangs"))
        .groupBy("node")
        .agg((bool_or("hangs") & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
