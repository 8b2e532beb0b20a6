"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

Each vector is encoded as a binary code. Vectors are partitioned into shards and queries into blocks. Each task
handles one (shard, block) pair: it retrieves all codes within a Hamming radius of each query and reranks them by
exact cosine similarity. The radius is calibrated against a brute-force search on a sample of the queries.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from epitally.llm.arrays import from_lists
from epitally.llm.binary_codes import MultiIndex, Rotation, hamming
from epitally.llm.frames import bounded_sample, materialize
from epitally.llm.words import from_bytes, to_bytes

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double, distance int"


@dataclass(frozen=True)
class EncodedVectors:
    """A table of ``vec_id``, ``embedding`` and ``code``, with the rotation used to compute the codes."""

    rows: DataFrame
    n_rows: int
    rotation: Rotation


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.98,
    n_bits: int = 256,
    fit_rows: int = 10_000,
    trial_queries: int = 200,
    tile_values: int = 1 << 22,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, one-based ``rank``, ``vec_id`` and cosine ``score``.

    Both inputs have ``vec_id`` and ``embedding``. A query never matches its own id. Ties go to the smaller id,
    and a query gets fewer than ``k`` results only if there are too few vectors. The rotation is fitted on at most
    ``fit_rows`` vectors, but all are indexed. The search uses the smallest radius that achieves ``recall`` on a
    sample of at most ``trial_queries`` queries, and widens it for queries with fewer than ``k`` matches. Each task
    holds about ``tile_values`` vector components and the same number of query components.

    Rows with a null id are ignored, as are vectors that are null, empty or zero or have a null or non-finite
    component. Shorter vectors are zero-padded. Identical rows are deduplicated.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_dims = vectors.unionByName(queries).select(F.max(size("embedding"))).first()[0]
    sample = bounded_sample(vectors, fit_rows, "vec_id").toArrow()["embedding"]
    if not len(sample):
        return _top_k_matches(
            vectors.sparkSession.createDataFrame([], _MATCHES_SCHEMA), k
        ).drop("distance")
    rotation = Rotation.fit(np.unique(_unit_vectors(sample, n_dims), axis=0), n_bits)
    indexed = encode(vectors, rotation)
    pending_queries = encode(queries, rotation).rows
    search = partial(search_within, indexed, k=k, tile_values=tile_values)

    ground_truth = search(
        bounded_sample(pending_queries, trial_queries, "vec_id"), radius=None
    )
    distances = sorted(
        row.distance for row in ground_truth.select("distance").collect()
    ) or [0]
    radius = distances[max(math.ceil(recall * len(distances)), 1) - 1]

    completed_results = []
    while True:
        matches = materialize(search(pending_queries, radius=radius), "neighbours")
        completed_ids = matches.filter(col("rank") == k).select("query_id")
        pending_queries = pending_queries.join(
            completed_ids.toDF("vec_id"), "vec_id", "left_anti"
        )
        if radius >= n_bits or pending_queries.isEmpty():
            break
        completed_results.append(matches.join(completed_ids, "query_id", "left_semi"))
        radius = min(radius + max(radius // 4, n_bits // 16), n_bits)
    for result in completed_results:
        matches = matches.unionByName(result)
    return matches.drop("distance")


def encode(vectors: DataFrame, rotation: Rotation) -> EncodedVectors:
    """Deduplicate the vectors, add their binary codes and materialize the result."""

    def encode_batch(embeddings: pa.Array) -> pa.Array:
        codes = rotation.encode(_unit_vectors(embeddings, len(rotation.centre))).view(
            np.uint8
        )
        return from_bytes(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1])

    encoded = materialize(
        vectors.distinct().withColumn(
            "code", arrow_udf(encode_batch, "binary")("embedding")
        ),
        "codes",
    )
    return EncodedVectors(encoded, encoded.count(), rotation)


def search_within(
    indexed: EncodedVectors,
    queries: DataFrame,
    k: int,
    radius: int | None,
    tile_values: int,
) -> DataFrame:
    """Return the ``k`` nearest vectors within ``radius`` of each encoded query, with their Hamming ``distance``.

    Runs a brute-force search if ``radius`` is None.
    """
    n_dims = len(indexed.rotation.centre)
    # Each extra shard repeats the probes and each extra block replicates the vectors, so split both to use idle cores.
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(indexed.n_rows * n_dims / tile_values), math.isqrt(n_cores)
    )
    n_blocks = max(
        math.ceil(queries.count() * n_dims / tile_values), math.ceil(n_cores / n_shards)
    )

    def replicate(
        df: DataFrame,
        hash_axis: str,
        n_buckets: int,
        replica_axis: str,
        n_replicas: int,
    ) -> DataFrame:
        aliased_cols = [col(name).alias(name) for name in df.columns]
        replica_id = explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_axis)
        return df.select(
            *aliased_cols,
            pmod(F.hash("vec_id"), n_buckets).alias(hash_axis),
            replica_id,
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, n_dims, k, radius)

    shards = replicate(indexed.rows, "shard", n_shards, "block", n_blocks).groupBy(
        "shard", "block"
    )
    blocks = replicate(queries, "block", n_blocks, "shard", n_shards).groupBy(
        "shard", "block"
    )
    return _top_k_matches(
        shards.cogroup(blocks).applyInArrow(search_tile, _MATCHES_SCHEMA), k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    return (
        vectors.select(col("vec_id").cast("bigint"), "embedding")
        .dropna()
        .filter(is_valid)
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "distance"
    ).filter(col("rank") <= k)


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a scaled float64 matrix and its row norms. Scaling by powers of two is exact and prevents overflow."""
    values, offsets = from_lists(embeddings)
    matrix = np.zeros((len(embeddings), n_dims))
    matrix[np.arange(n_dims) < np.diff(offsets)[:, None]] = values
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _unit_vectors(embeddings: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix, norms = _to_scaled_matrix(embeddings, n_dims)
    return matrix / norms[:, None]


def _unpack_vectors(table: pa.Table, n_dims: int) -> tuple[np.ndarray, ...]:
    """Return the ids, codes, scaled vectors and norms as NumPy arrays."""
    codes = to_bytes(table["code"])[0].view(np.uint16).reshape(len(table), -1)
    return (
        table["vec_id"].to_numpy(),
        codes,
        *_to_scaled_matrix(table["embedding"], n_dims),
    )


def _search_tile(
    shard: pa.Table, block: pa.Table, n_dims: int, k: int, radius: int | None
) -> pa.Table:
    matches = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0, np.int32),
        )
    ]
    if len(shard) and len(block):
        ids, codes, matrix, norms = _unpack_vectors(shard.sort_by("vec_id"), n_dims)
        index = None if radius is None else MultiIndex(codes, radius)
        for query_id, code, vector, norm in zip(*_unpack_vectors(block, n_dims)):
            rows = index.within_radius(code) if index else np.arange(len(ids))
            rows = rows[ids[rows] != query_id]
            # Row-wise summation gives identical vectors identical scores, which a matrix product does not guarantee.
            scores = np.einsum("ij,j->i", matrix.take(rows, axis=0), vector) / (
                norms[rows] * norm
            )
            top_k = _top_k_indices(scores, k)
            rows = rows[top_k]
            matches.append(
                (
                    np.full(len(rows), query_id),
                    ids[rows],
                    scores[top_k],
                    hamming(codes[rows], code),
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*matches))),
        ["query_id", "vec_id", "score", "distance"],
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    candidates = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
