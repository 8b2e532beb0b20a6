"""Graph operators that converge in few iterations, even on long paths."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from epitally.folders import materialize
from epitally.operators.skew import join_skewed
from epitally.session import register_pickle_by_value

register_pickle_by_value(__name__)


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return a (``node``, ``reached``) row for every node reachable from each start node, including itself.

    ``edges`` must have at most one ``successor`` per ``node``. Each iteration doubles the distance covered
    (pointer jumping). Pairs are deduplicated, so each appears once even if the graph has cycles.
    """
    paths = start_nodes.select(
        "node", col("node").alias("reached"), lit(0).alias("steps")
    )
    jumps = direct_edges = edges.select(col("node").alias("reached"), "successor")
    jump_length = 1
    while True:
        extended_paths = join_skewed(
            paths, jumps, ["reached"], ["node"], "inner"
        ).select(
            "node",
            col("successor").alias("reached"),
            (col("steps") + jump_length).alias("steps"),
        )
        shortest_paths = (
            paths.unionByName(extended_paths)
            .groupBy("node", "reached")
            .agg(F.min("steps").alias("steps"))
        )
        paths = materialize(shortest_paths, "paths")
        jump_length *= 2
        if (
            paths.where(col("steps") == jump_length - 1)
            .join(direct_edges, "reached", "left_semi")
            .isEmpty()
        ):
            return paths.drop("steps")
        next_jumps = jumps.toDF("successor", "end")
        doubled_jumps = join_skewed(
            jumps, next_jumps, ["successor"], ["reached"], "inner"
        )
        jumps = materialize(
            doubled_jumps.select("reached", col("end").alias("successor")), "shortcuts"
        )


def connected_components(
    edges: DataFrame, scope: str, batches_per_chunk: int = 100
) -> DataFrame:
    """Label every ``node`` in ``edges`` with its ``component``, identified by the component's minimum node id.

    ``edges`` has the integer columns ``src`` and ``dst``; each value of ``scope`` is an independent graph.
    Tasks compute local components in memory on chunks of bounded size. Nodes shared between chunks link
    those local components into a much smaller graph, which is solved recursively. The graph contracts
    faster when adjacent nodes have similar ids.
    """
    edge_list = edges.select(scope, "src", "dst")

    def label_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, batches_per_chunk)):
            yield _local_components(pd.concat(chunk), scope)

    local_labels = materialize(
        edge_list.repartitionByRange(*edge_list.columns)
        .sortWithinPartitions(*edge_list.columns)
        .mapInPandas(label_chunks, edge_list.toDF(scope, "node", "root").schema),
        "components",
    )
    min_labels = local_labels.groupBy(scope, "node").agg(
        F.min("root").alias("component")
    )
    component_edges = materialize(
        local_labels.join(min_labels, [scope, "node"])
        .where(col("root") != col("component"))
        .select(scope, col("component").alias("src"), col("root").alias("dst"))
        .distinct(),
        "ties",
    )
    if component_edges.isEmpty():
        return min_labels
    merged = connected_components(component_edges, scope, batches_per_chunk).toDF(
        scope, "component", "merged_into"
    )
    return join_skewed(
        min_labels, materialize(merged, "merged"), [scope, "component"], ["node"]
    ).select(scope, "node", coalesce("merged_into", "component").alias("component"))


def _local_components(edges: pd.DataFrame, scope: str) -> pd.DataFrame:
    """Compute connected components in memory, setting each node's ``root`` to its component's minimum node id."""
    endpoints = edges.melt(
        id_vars=scope, value_vars=["src", "dst"], value_name="node"
    ).groupby([scope, "node"])
    nodes = endpoints.size().index.to_frame(index=False)
    src, dst = endpoints.ngroup().to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return nodes.assign(root=nodes["node"].to_numpy()[root])
