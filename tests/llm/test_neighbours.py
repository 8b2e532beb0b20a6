import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from epitally.llm.binary_codes import MultiIndex, Rotation, hamming
from epitally.llm.neighbours import nearest_neighbours
from tests.support import assert_same_rows, create_dataframe, collect_sorted_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 11, 25, 64])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(11)
    bits = rng.random((3_000, 64)) < rng.random((3_000, 1)) / 3
    codes = np.packbits(bits, axis=1).view(np.uint16)
    index = MultiIndex(codes, radius)
    for code in codes[:20]:
        assert (
            index.within_radius(code).tolist()
            == np.flatnonzero(hamming(codes, code) <= radius).tolist()
        )


def test_rotation_fit_preserves_orthogonality_and_reduces_quantization_loss():
    points = np.random.default_rng(12).normal(size=(500, 16))
    rotations = [Rotation.fit(points, 32, n_steps) for n_steps in (1, 20)]
    assert np.allclose(rotations[1].axes @ rotations[1].axes.T, np.eye(16))
    initial_l1, trained_l1 = (
        np.abs((points - rotation.centre) @ rotation.axes).sum()
        for rotation in rotations
    )
    assert trained_l1 > initial_l1


def test_recall_generalizes_beyond_calibration_queries_and_ties_prefer_lower_id(spark):
    points = np.random.default_rng(13).normal(size=(3_000, 32))
    points[2_000:] = points[2_000]
    vectors_df = create_dataframe(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    actual = collect_sorted_rows(
        nearest_neighbours(
            vectors_df, queries_df, 5, trial_queries=60, fit_rows=500, tile_values=6_400
        )
    )
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 3_000, 10) for rank in range(1, 6)
    ]

    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cosines = (points @ points.T).round(12) - 9 * np.eye(3_000)
    assert all(
        score == pytest.approx(cosines[query_id, neighbour_id])
        for query_id, _, neighbour_id, score in actual
    )
    in_exact_top_k = [
        neighbour_id in np.argsort(-cosines[query_id], kind="stable")[:5]
        for query_id, _, neighbour_id, _ in actual
    ]
    assert np.mean(in_exact_top_k[:1_000]) >= 0.9 and all(in_exact_top_k[1_000:])


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        *[(1, [1e300, 1e300])] * 2,
        (2, [-1e-300]),
        (3, [0.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0])]
    vectors_df = create_dataframe(spark, VECTORS_SCHEMA, rows).withColumns(
        {"code": lit(1), "shard": lit("x")}
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2, 3)"), 5, recall=0.1
    )
    assert_same_rows(
        neighbours_df.collect(),
        [(0, 1, 1, math.sqrt(0.5)), (0, 2, 3, 0.0), (0, 3, 2, -1.0)],
    )
    assert nearest_neighbours(vectors_df, vectors_df.limit(0), 5).isEmpty()
