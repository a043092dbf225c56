"""Connected components by alternating large-star and small-star (Kiveris et al., 2014), with local contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.operators.joins import look_up
from wardcast.session import materialize, ship_package

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given integer edges (`node`, `other`), return each connected `node` with `root`, the minimum ID in its component.

    Each iteration first contracts the edges within bounded-size partitions. That completes the computation once the
    graph fits in one partition; for larger graphs, the iteration count grows logarithmically with component size.
    """
    ship_package(edges_df.sparkSession)
    edges_df = materialize(edges_df.select("node", "other").filter("node <> other"))
    while True:
        n_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
        partitioned_df = (
            edges_df.repartition(n_partitions, "node", "other")
            if n_partitions > 1
            else edges_df.coalesce(1)
        )
        edges_df = materialize(
            partitioned_df.mapInArrow(_contract_edges, "node bigint, other bigint")
        )
        if n_partitions == 1 or _is_star_forest(edges_df):
            roots_df = edges_df.selectExpr("other AS node", "other AS root").distinct()
            return edges_df.selectExpr("node", "other AS root").union(roots_df)
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with edges from each node to the minimum node in its local component."""
    edge_batches = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if not edge_batches:
        return
    nodes, endpoints = np.unique(np.hstack(edge_batches), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[has_parent], "other": nodes[root[has_parent]]})


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour. Here and below, edges satisfy `node` > `other`."""
    min_neighbours_df = (
        edges_df.groupBy("node").agg(F.min("other")).toDF("other", "least")
    )
    joined_df = look_up(edges_df, min_neighbours_df, ["other"], "node", how="left")
    return joined_df.selectExpr("node", "coalesce(least, other) AS other").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = look_up(
        edges_df,
        edges_df.groupBy("node").agg(F.min("other").alias("least")),
        ["node"],
        "other",
    )
    return joined_df.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, other, false) AS (node, hangs)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(hangs) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
