"""Connected components using union-find on bounded partitions of the edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, pmod, xxhash64

from siltgate.llm.storage import store


def find_component_roots(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, given edges ``a`` to ``b``.

    The ``root`` itself has no row. Each task runs union-find on its edges and emits an edge from
    each node to its local root. These edges are repartitioned by node to merge the roots that
    different tasks found for the same node, and pointer jumping moves each edge to its root's
    root. No single task needs all the edges of a large component.
    """
    oriented = links.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = store(oriented.filter(col("node") != col("root")))
    num_tasks = max(1, -(-edges.count() // links_per_task))
    partition_cols = ["node", "root"]
    while True:
        partitioned = edges.withColumn(
            "task", pmod(xxhash64(*partition_cols), lit(num_tasks))
        )
        forest = store(
            partitioned.groupBy("task").applyInArrow(
                _union_find, "node long, root long"
            )
        )
        if num_tasks == 1:
            return forest
        parents = store(
            forest.groupBy("node").agg(
                F.min("root").alias("root"), F.max("root").alias("other")
            )
        )
        grandparents = parents.select(
            col("node").alias("root"), col("root").alias("above")
        )
        with_grandparents = forest.join(grandparents, "root", "left")
        if (
            parents.filter("root != other").isEmpty()
            and with_grandparents.dropna().isEmpty()
        ):
            return parents.drop("other")
        edges = with_grandparents.select(
            "node", coalesce("above", "root").alias("root")
        )
        partition_cols = ["node"]


def _union_find(edges: pa.Table) -> pa.Table:
    """Run vectorized union-find with union by smaller index and full path compression."""
    endpoints = np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]})
