"""Connected components of similar sets, comparing only sets that share a candidate group.

Groups can be arbitrarily large, so they are split into tiles of bounded size. Each task compares one tile's sets
in memory and returns a spanning forest of the edges, so no stage materializes all pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from epitally.llm.arrays import from_lists
from epitally.llm.frames import materialize, materialize_ids
from epitally.operators.graph import connected_components
from epitally.operators.skew import join_salted, join_skewed

# A set occupies one block slot per this many elements, which bounds tile memory regardless of text length.
_ELEMENTS_PER_SLOT = 2_048


def link_within_groups(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_size: int,
    folder: str,
) -> DataFrame:
    """Return the ``component`` of every ``node`` with an edge. Components are labelled by their lowest node.

    ``sets`` maps each ``node`` to a non-empty array of distinct ``elements``. Two nodes have an edge if their Jaccard
    similarity is at least ``threshold``. ``members`` assigns each ``node``, with its set ``size``, to any number of
    groups; adjacent nodes must share a ``group``. Intermediate tables are written to ``folder``.

    A group of up to ``block_size`` slots forms one tile. Members of larger groups are first assigned to two
    random tiles each, which connects a large cluster of near-duplicates in linear time. Only nodes left outside
    their group's largest component are then compared with all other members, so no connection is missed.
    """
    members = members.select(
        "group", "node", ceil(col("size") / _ELEMENTS_PER_SLOT).alias("places")
    )
    n_blocks = _block_count(col("places"), block_size).alias("n_blocks")
    groups = (
        members.groupBy("group")
        .agg(n_blocks, count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    groups = materialize_ids(groups, "groups", folder)
    members = materialize_ids(
        join_salted(members, groups, ["group"], ["node"], "inner"), "members", folder
    )
    large_group_members = members.filter("n_blocks > 1")

    blocks = (
        members.filter("n_blocks = 1")
        .select(col("group").alias("block"), "node")
        .union(_assign_blocks(large_group_members))
    )
    components = _label_components(
        materialize_ids(
            _find_edges(_build_tiles(blocks), sets, threshold), "links", folder
        ),
        folder,
    )
    if large_group_members.isEmpty():
        return components
    clusters = _unresolved_clusters(large_group_members, components, folder)
    if clusters.isEmpty():
        return components
    new_edges = materialize_ids(
        _find_edges(_build_outsider_tiles(clusters, block_size), sets, threshold),
        "links",
        folder,
    )
    return (
        components
        if new_edges.isEmpty()
        else _label_components(
            components.toDF("dst", "src").unionByName(new_edges), folder
        )
    )


def _block_count(slots: Column, block_size: int) -> Column:
    return ceil(F.sum(slots) / block_size)


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash each node to two blocks, each in one of its groups. A node in k groups uses 1/k of a group's blocks."""

    def choose_block(seed: int) -> Column:
        member_hash = xxhash64("group", "node", lit(seed))
        n_used_blocks = ceil(min_by("n_blocks", member_hash) / count("*"))
        return xxhash64(
            min_by("group", member_hash),
            lit(seed),
            pmod(xxhash64(F.min(member_hash)), n_used_blocks),
        )

    assignments = members.groupBy("node").agg(
        array(choose_block(0), choose_block(1)).alias("blocks")
    )
    return assignments.select(explode("blocks").alias("block"), "node")


def _build_tiles(blocks: DataFrame) -> DataFrame:
    """Build a tile per block of two or more nodes. Blocks with identical members are common and are deduplicated."""
    distinct_blocks = (
        blocks.groupBy("block")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .filter(size("nodes") > 1)
        .select("nodes")
        .distinct()
    )
    tiles = distinct_blocks.withColumn("tile", xxhash64("nodes")).select(
        "tile", explode("nodes").alias("node")
    )
    return tiles.withColumns({"component": col("node"), "probes": lit(True)})


def _unresolved_clusters(
    members: DataFrame, components: DataFrame, folder: str
) -> DataFrame:
    """Return members of groups that still span several components, keyed by their largest component (``crowd``)."""
    labelled = members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    labelled = materialize_ids(labelled, "placed", folder)
    unresolved = (
        labelled.groupBy("group", "component")
        .agg(F.sum("places").alias("places"))
        .groupBy("group")
        .agg(
            F.max(struct("places", "component"))["component"].alias("crowd"),
            count("*").alias("n_components"),
        )
        .filter("n_components > 1")
    )
    clusters = join_skewed(
        labelled,
        materialize_ids(unresolved, "undecided", folder),
        ["group"],
        ["node"],
        "inner",
    )
    return materialize_ids(
        clusters.select("crowd", "node", "component", "places").distinct(),
        "crowds",
        folder,
    )


def _build_outsider_tiles(clusters: DataFrame, block_size: int) -> DataFrame:
    """Build tiles pairing each block of nodes outside a cluster's largest component with every block of the cluster."""
    outside_largest = col("component") != col("crowd")
    grid_shapes = clusters.groupBy("crowd").agg(
        _block_count(when(outside_largest, col("places")), block_size).alias("n_rows"),
        _block_count(col("places"), block_size).alias("n_columns"),
    )
    members = join_skewed(clusters, grid_shapes, ["crowd"], ["node"], "inner")

    def replicate(
        df: DataFrame, hash_axis: str, replica_axis: str, is_probe: bool
    ) -> DataFrame:
        replicas = df.withColumn(
            replica_axis,
            explode(sequence(lit(0).cast("bigint"), col(f"n_{replica_axis}s") - 1)),
        )
        return replicas.withColumns(
            {
                hash_axis: pmod(xxhash64("node"), f"n_{hash_axis}s"),
                "probes": lit(is_probe),
            }
        )

    probes = replicate(members.filter(outside_largest), "row", "column", is_probe=True)
    candidates = replicate(members, "column", "row", is_probe=False)
    tile = xxhash64("crowd", "row", "column").alias("tile")
    return probes.unionByName(candidates).select(tile, "node", "component", "probes")


def _find_edges(tiles: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _spanning_edges(tile, threshold)

    # Avoid a broadcast join: Spark's size estimates ignore that a node appears in many tiles.
    tile_sets = (
        tiles.hint("shuffle_hash")
        .join(sets, "node")
        .select("tile", "component", "probes", "elements")
    )
    return tile_sets.groupBy("tile").applyInArrow(
        find_tile_edges, "src bigint, dst bigint"
    )


def _spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare a tile's probe sets with all of its sets and return edges that merge the matching components."""
    tile = tile.sort_by([("probes", "descending")])
    values, offsets = from_lists(tile["elements"])
    unique_values, elements = np.unique(values, return_inverse=True)
    sizes = np.diff(offsets)
    probe_mask = np.zeros(len(unique_values), np.int32)
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    for row in np.flatnonzero(tile["probes"].to_numpy()[:-1]):
        if (labels[row:] == labels[row]).all():
            break
        probe_elements = elements[offsets[row] : offsets[row + 1]]
        starts = offsets[row + 1 : -1]
        probe_mask[probe_elements] = 1
        overlaps = np.add.reduceat(
            probe_mask.take(elements[starts[0] :]), starts - starts[0], dtype=np.int32
        ).astype(np.int64)
        probe_mask[probe_elements] = 0
        union_sizes = sizes[row] + sizes[row + 1 :] - overlaps
        is_match = overlaps * threshold.denominator >= union_sizes * threshold.numerator
        labels_to_merge = np.append(labels[row + 1 :][is_match], labels[row])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table(
        {
            "src": labels[labels != initial_labels],
            "dst": initial_labels[labels != initial_labels],
        }
    )


def _label_components(edges: DataFrame, folder: str) -> DataFrame:
    components = connected_components(edges.withColumn("graph", lit(0)), "graph")
    return materialize(components.select("node", "component"), "components", folder)
