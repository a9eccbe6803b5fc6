"""Connected components for graphs too large for a single machine.

Tasks first contract bounded partitions of the edges. Large-star and small-star steps (Kiveris et al., 2014) then
alternate until every node points directly to the smallest node in its component.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.frames import salted_join
from weekcast.sources.workspace import Store, materialize, scratch

LINKS_PER_TASK = 500_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its component's ``root``, given materialized edges between ``a`` and ``b``."""
    spark = links.sparkSession
    n_partitions = max(1, math.ceil(links.count() / links_per_task))
    edge_groups = links.withColumn(
        "share", F.pmod(F.xxhash64("a", "b"), F.lit(n_partitions))
    ).groupBy("share")
    edges = materialize(
        edge_groups.applyInArrow(_contract_components, "node long, root long"),
        "components",
    )
    while not _is_star_forest(edges):
        with scratch(spark, "stars") as store:
            edges = materialize(
                _small_star(store(_large_star(edges, store)), store), "components"
            )
    return edges


def _contract_components(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True
    )
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes[root] != nodes
    return pa.table({"node": nodes[is_child], "root": nodes[root][is_child]})


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("n"), F.max("is_child").alias("is_child")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("n") > 1)).count() == 0


def _large_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node"))
    min_neighbours = symmetric_edges.groupBy("root").agg(
        F.min("node").alias("lowest"), F.count("*").alias("degree")
    )
    joined = salted_join(edges, store(min_neighbours), "root", "degree", F.col("node"))
    return joined.select("node", F.least("root", "lowest").alias("root")).distinct()


def _small_star(edges: DataFrame, store: Store) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(
        F.min("root").alias("lowest"), F.count("*").alias("degree")
    )
    joined = salted_join(edges, store(min_neighbours), "node", "degree", F.col("root"))
    child = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(child.alias("node"), F.col("lowest").alias("root")).distinct()
