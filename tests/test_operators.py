"""Test skew-handling operators against brute-force references, with thresholds low enough to force splitting."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, nullif, spark_partition_id

from epitally.operators.fitting import with_least_squares_fit
from epitally.operators.graph import connected_components, find_reachable_nodes
from epitally.operators.neighbours import SearchConfig, nearest_neighbours
from epitally.operators.skew import with_sequence_columns, join_skewed
from epitally.operators.spatial import nearest_within, proximity_clusters
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_sorted_rows,
    settings,
)


def test_sequence_columns_are_continuous_across_slices(spark):
    rng = random.Random(1)
    row_ids = rng.sample(range(-(2**62), 2**62, 2**20), 1500) + list(
        range(2**62, 2**62 + 500)
    )
    rows = [
        (
            rng.choice(["hot", "hot", str(rng.randrange(60))]),
            row_id,
            rng.choice([None, 1, 2]),
        )
        for row_id in row_ids
    ]
    groups = defaultdict(list)
    for key, row_id, value in sorted(rows, key=lambda row: row[1]):
        groups[key].append((row_id, value))
    expected = []
    for key, members in groups.items():
        values = [None, *[value for _, value in members], None]
        expected += [
            (key, row_id, i, values[i], values[i + 2])
            for i, (row_id, _) in enumerate(members)
        ]

    for slice_rows in (1, 25, 10**9):
        numbered_df = with_sequence_columns(
            create_dataframe(
                spark, "key STRING, id BIGINT, value INT", [*rows, (None, 0, 1)]
            ),
            ["key"],
            "id",
            position="place",
            previous={"before": "value"},
            following={"after": "value"},
            slice_rows=slice_rows,
        )
        assert_same_rows(
            collect_sorted_rows(numbered_df, "key", "id", "place", "before", "after"),
            expected,
        )


def largest_partition_share(df):
    row_counts = Counter(
        partition_id
        for *_, partition_id in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(row_counts.values()) / sum(row_counts.values())


def test_row_numbering_spreads_hot_key_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", col("id") % 1)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            largest_partition_share(
                with_sequence_columns(
                    df, ["key"], "id", position="place", slice_rows=100
                )
            )
            < 0.3
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salts_hot_key_when_broadcast_is_disabled(spark, how):
    key = nullif(greatest(col("id") % 100, lit(70)), lit(99))
    df = spark.range(20_000).withColumn("key", key)
    lookup_df = spark.range(180).select(col("id") % 90, "id")
    lookup_df = lookup_df.toDF("key", "value")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = join_skewed(df, lookup_df, ["key"], ["id"], how, slice_rows=100)
        assert largest_partition_share(joined_df) < 0.2
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "key", how)
        )


def test_skew_join_spreads_duplicate_row_ids_across_partitions(spark):
    df = spark.range(0, 60_000, numPartitions=16).withColumn(
        "key", greatest(col("id") % 100, lit(70))
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, skew_conf):
        assert (
            largest_partition_share(
                join_skewed(df, df.groupBy("key").count(), ["key"], row_id=["key"])
            )
            < 0.2
        )


def test_reachability_handles_long_chains_and_cycles(spark):
    successor = {node: node + 1 for node in range(21)} | {21: 15, 30: 30, 40: 41}
    start_nodes = [0, 17, 30, 40, 50]
    expected = []
    for start in start_nodes:
        node = start
        while node is not None and (start, node) not in expected:
            expected.append((start, node))
            node = successor.get(node)
    actual_df = find_reachable_nodes(
        create_dataframe(spark, "node INT", zip(start_nodes)),
        create_dataframe(spark, "node INT, successor INT", successor.items()),
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


def components_by_brute_force(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_components_are_merged_across_chunks(spark):
    rng = random.Random(2)
    path = rng.sample(range(-500, 500), 200)
    graphs = {
        "path": list(zip(path, path[1:])),
        "sparse": [tuple(rng.sample(range(300), 2)) for _ in range(170)],
    }
    edges_df = create_dataframe(
        spark,
        "graph STRING, src BIGINT, dst BIGINT",
        [(name, *edge) for name in graphs for edge in graphs[name]],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "60"}):
        actual = collect_sorted_rows(
            connected_components(edges_df, "graph", batches_per_chunk=1)
        )
    assert actual == sorted(
        (name, node, min(component))
        for name, edges in graphs.items()
        for node, component in components_by_brute_force(sum(edges, ()), edges).items()
    )


def great_circle_km(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a), map(
        math.radians, point_b
    )
    lat_term = math.sin((lat_a - lat_b) / 2) ** 2
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(lat_term + lon_term))


def generate_locations(seed):
    """Generate sparse, dense and duplicate coordinates, plus points near the antimeridian and the North Pole."""
    uniform = random.Random(seed).uniform
    return [
        *[(uniform(44, 46), uniform(-94, -92)) for _ in range(70)],
        *[(uniform(45, 45.03), uniform(-93.03, -93)) for _ in range(70)],
        *[(45.2, -93.2)] * 15,
        *[(uniform(-17.5, -17), sign * uniform(179.7, 180)) for sign in (1, -1) * 8],
        *[(uniform(89.6, 90), uniform(-180, 180)) for _ in range(15)],
    ]


@pytest.mark.parametrize("cell_capacity", [24, 1000])
def test_nearest_targets_match_brute_force(spark, cell_capacity):
    origins = generate_locations(3)
    targets = generate_locations(4)
    expected = []
    for origin, origin_point in enumerate(origins):
        by_distance = sorted(
            (great_circle_km(origin_point, point), target)
            for target, point in enumerate(targets)
        )
        expected += [
            (origin, rank, target, km)
            for rank, (km, target) in enumerate(by_distance[:4], 1)
            if km <= 35
        ]

    def create_points_df(id_col, points):
        rows = [
            (i, *point)
            for i, point in enumerate(
                [*points, (None, 0.0), (math.nan, 0.0), (45.0, 267.0)]
            )
        ]
        return create_dataframe(
            spark, f"{id_col} BIGINT, latitude DOUBLE, longitude DOUBLE", rows
        )

    actual_df = nearest_within(
        create_points_df("origin", origins),
        "origin",
        create_points_df("target", targets),
        "target",
        4,
        35,
        cell_capacity,
    )
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("cell_capacity", [12, 1000])
def test_clusters_match_brute_force(spark, cell_capacity):
    points_by_week = {1: generate_locations(5), 2: generate_locations(6)}
    rows = [(999, 1, None, None)]
    expected = [(999, 1, 999, 1)]
    for week, points in points_by_week.items():
        keys = range(len(points))
        edges = [
            (src, dst)
            for src in keys
            for dst in keys
            if great_circle_km(points[src], points[dst]) <= 20
        ]
        rows += [(key, week, *points[key]) for key in keys]
        expected += [
            (key, week, min(component), len(component))
            for key, component in components_by_brute_force(keys, edges).items()
        ]
    points_df = create_dataframe(
        spark, "key BIGINT, week INT, latitude DOUBLE, longitude DOUBLE", rows
    )
    assert collect_sorted_rows(
        proximity_clusters(points_df, "key", "week", 20, cell_capacity)
    ) == sorted(expected)


def assert_neighbour_recall(spark, vectors, config):
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -np.inf)
    exact_scores = -np.sort(-similarity, axis=1)
    vectors_df = create_dataframe(
        spark, "key BIGINT, vector ARRAY<DOUBLE>", enumerate(vectors.tolist())
    )
    actual = collect_sorted_rows(nearest_neighbours(vectors_df, "key", config))
    ranks = range(1, min(config.places + 1, len(vectors)))
    assert [row[:2] for row in actual] == [
        (key, rank) for key in range(len(vectors)) for rank in ranks
    ]
    assert len({(key, neighbour) for key, _, neighbour, _ in actual}) == len(actual)
    assert all(
        score == pytest.approx(similarity[key, neighbour])
        for key, _, neighbour, score in actual
    )
    hits = [
        score >= exact_scores[key, rank - 1] - config.tolerance
        for key, rank, _, score in actual
    ]
    assert sum(hits) >= 0.95 * len(hits)


def test_neighbour_recall_with_one_third_duplicate_vectors(spark):
    rng = np.random.default_rng(7)
    centroids = rng.gamma(0.5, size=(150, 30))
    noisy_vectors = centroids[rng.integers(150, size=2000)] + rng.gamma(
        0.15, size=(2000, 30)
    )
    assert_neighbour_recall(
        spark,
        np.vstack([noisy_vectors, np.tile(centroids[0], (1000, 1))]),
        SearchConfig(block_size=200),
    )


@pytest.mark.parametrize("count", [0, 1, 4, 40])
def test_small_orthogonal_input_returns_full_neighbour_lists(spark, count):
    assert_neighbour_recall(spark, np.eye(count, 40), SearchConfig(min_cell_size=2))


def test_least_squares_fit_handles_collinear_regressors(spark):
    rng = np.random.default_rng(8)
    x, z, y = rng.normal(1000, 1, size=(3, 30))
    df = create_dataframe(
        spark,
        "series INT, n INT, x DOUBLE, z DOUBLE, y DOUBLE",
        zip([1] * 30, range(30), x, z, y),
    )
    fitted_df = with_least_squares_fit(
        df, "series", col("y"), [col("x"), col("z"), 2 * col("x")], "fit"
    )
    design = np.column_stack([np.ones(30), x, z])
    assert_same_rows(
        collect_sorted_rows(fitted_df, "n", "fit"),
        enumerate(design @ np.linalg.lstsq(design, y, rcond=None)[0]),
    )
