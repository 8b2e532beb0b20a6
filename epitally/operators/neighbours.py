"""Approximate nearest neighbour search by cosine similarity, calibrated to a target recall.

Uses an inverted-file (IVF) index to avoid comparing all pairs: each vector is assigned to the cell of its
nearest pivot, and each query probes its nearest cells. The required search budget depends on the data, so
it is calibrated by running a brute-force search for a sample and choosing the smallest budget that reaches
the target recall on that sample.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    lit,
    pandas_udf,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from epitally.folders import materialize
from epitally.session import register_pickle_by_value

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

# These limits bound all collected or broadcast data: the pivots, their cell sizes and the recall sample.
MAX_CELLS = 16_384
RECALL_SAMPLE_SIZE = 500
# Compute similarities for this many vectors at a time to bound task memory.
_CHUNK_SIZE = 1_024


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for the approximate nearest neighbour search.

    ``places`` is the number of neighbours to return (k). A neighbour counts towards recall if its similarity is
    at most ``tolerance`` below that of the exact neighbour at the same rank. ``accuracy`` is the target recall
    on the sample. Each task compares about ``block_size`` queries with as many candidates, regardless of skew
    in cell sizes or probe counts.
    """

    places: int = 5
    tolerance: float = 0.02
    accuracy: float = 0.985
    min_cell_size: int = 32
    block_size: int = 4_096


def nearest_neighbours(
    vectors: DataFrame, key_col: str, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each row's approximate top-k neighbours as ``place`` (rank), ``similar_key`` and exact ``similarity``.

    ``vectors`` must have a unique integer ``key_col`` and a unit-norm ``vector``. Self-matches are excluded.
    """
    vectors = materialize(vectors.select(col(key_col).alias("id"), "vector"), "vectors")
    n_vectors = vectors.count()
    if n_vectors == 0:
        return _rank_neighbours(
            _search_within_groups(vectors, vectors, ["id"], config), config
        ).withColumnRenamed("id", key_col)
    n_cells = min(
        math.ceil(n_vectors / max(config.min_cell_size, math.sqrt(n_vectors))),
        MAX_CELLS,
    )
    sampled_rows = vectors.orderBy(xxhash64("id"), "id").limit(
        n_cells + RECALL_SAMPLE_SIZE
    )
    sample = np.stack(sampled_rows.toArrow()["vector"].to_numpy())
    pivots = vectors.sparkSession.sparkContext.broadcast(
        np.unique(sample[:n_cells], axis=0)
    )

    nearest_cell = _cells_to_search(pivots, np.ones(len(pivots.value)), budget=1)[0]
    indexed = materialize(vectors.withColumn("cell", nearest_cell), "members")
    cell_sizes = _count_rows_per_cell(indexed, pivots)
    budget = _calibrate_search_budget(
        indexed, sample[-RECALL_SAMPLE_SIZE:], pivots, cell_sizes, config
    )
    log.info("Each of %d vectors is compared with about %d others", n_vectors, budget)

    n_blocks = _cell_split_count(cell_sizes, config)
    indexed = indexed.withColumn("block", pmod(xxhash64("id"), n_blocks))
    resolved = _resolve_within_block(indexed, config)
    unresolved = vectors.join(resolved, "id", "left_anti")

    probes = materialize(
        unresolved.withColumn("cells", _cells_to_search(pivots, cell_sizes, budget)),
        "visits",
    )
    probes = probes.select("id", "vector", explode("cells").alias("cell"))
    n_query_blocks = _cell_split_count(_count_rows_per_cell(probes, pivots), config)
    matches = _search_within_groups(
        probes.withColumns(
            {
                "lane": pmod(xxhash64("id"), n_query_blocks),
                "block": _explode_range(n_blocks),
            }
        ),
        indexed.withColumn("lane", _explode_range(n_query_blocks)),
        ["cell", "block", "lane"],
        config,
    )
    return (
        _rank_neighbours(matches, config)
        .unionByName(resolved)
        .withColumnRenamed("id", key_col)
    )


def _count_rows_per_cell(df: DataFrame, pivots: Broadcast) -> np.ndarray:
    counts = dict(df.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(len(pivots.value))])


def _cell_split_count(rows_per_cell: np.ndarray, config: SearchConfig) -> Column:
    """Return the number of blocks that each row's ``cell`` is split into."""
    n_splits = np.maximum(np.ceil(rows_per_cell / config.block_size), 1).astype(
        np.int64
    )
    return lit(n_splits)[col("cell")]


def _explode_range(stop: Column) -> Column:
    return explode(sequence(lit(0), stop - 1))


def _rank_cells(
    vectors: np.ndarray, pivots: np.ndarray, cell_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's cells, nearest first, and the number of candidates scanned before each cell."""
    cell_order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    return (
        cell_order,
        np.cumsum(cell_sizes[cell_order], axis=1) - cell_sizes[cell_order],
    )


def _cells_to_search(pivots: Broadcast, cell_sizes: np.ndarray, budget: int) -> Column:
    """Return the cells nearest to ``vector`` that together contain at least ``budget`` candidates."""

    @pandas_udf("array<int>")
    def select_cells(vectors: pd.Series) -> pd.Series:
        selected_cells = []
        for start in range(0, len(vectors), _CHUNK_SIZE):
            cell_order, n_scanned = _rank_cells(
                np.stack(vectors.iloc[start : start + _CHUNK_SIZE]),
                pivots.value,
                cell_sizes,
            )
            selected_cells += [
                cells[scanned_before < budget]
                for cells, scanned_before in zip(cell_order, n_scanned)
            ]
        return pd.Series(selected_cells)

    return select_cells("vector")


def _calibrate_search_budget(
    indexed: DataFrame,
    queries: np.ndarray,
    pivots: Broadcast,
    cell_sizes: np.ndarray,
    config: SearchConfig,
) -> int:
    """Return the smallest budget, in candidates per query, at which the sampled ``queries`` reach the target recall.

    A single pass evaluates every query on a geometric grid of budgets. The largest budget is exhaustive
    and provides the ground truth.
    """
    # Fetch one extra neighbour because each query matches itself at rank 1.
    k = config.places + 1
    budgets = np.unique(
        np.geomspace(k, max(cell_sizes.sum(), k) + 1, num=16).round().astype(np.int64)
    )

    def find_top_k_per_budget(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        cell_order, n_scanned = _rank_cells(queries, pivots.value, cell_sizes)
        scanned_before_cell = np.take_along_axis(
            n_scanned, np.argsort(cell_order, axis=1), axis=1
        )
        top_k = np.full((len(budgets), len(queries), k), -np.inf)
        for batch in batches:
            similarity = queries @ np.stack(batch["vector"]).T
            scanned_before = scanned_before_cell[:, batch["cell"].to_numpy()]
            for budget_idx, budget in enumerate(budgets):
                scores = np.hstack(
                    [
                        top_k[budget_idx],
                        np.where(scanned_before < budget, similarity, -np.inf),
                    ]
                )
                top_k[budget_idx] = np.partition(scores, -k, axis=1)[:, -k:]
        budget_idx, query_idx, k_idx = np.nonzero(np.isfinite(top_k))
        yield pd.DataFrame(
            {
                "step": budget_idx,
                "sampled": query_idx,
                "similarity": top_k[budget_idx, query_idx, k_idx],
            }
        )

    window = Window.partitionBy("step", "sampled").orderBy(desc("similarity"))
    matches = (
        indexed.mapInPandas(
            find_top_k_per_budget, "step INT, sampled INT, similarity DOUBLE"
        )
        .withColumn("place", row_number().over(window))
        .where(col("place") <= k)
        .toArrow()
        .to_pandas()
    )
    top_k = np.full((len(budgets), len(queries), k), -np.inf)
    top_k[matches["step"], matches["sampled"], matches["place"] - 1] = matches[
        "similarity"
    ]
    recall = (top_k[:, :, 1:] >= top_k[-1, :, 1:] - config.tolerance).mean(axis=(1, 2))
    return int(budgets[np.argmax(recall >= config.accuracy)])


def _resolve_within_block(indexed: DataFrame, config: SearchConfig) -> DataFrame:
    """Return the neighbours of vectors whose search can terminate early within their own block.

    Cosine similarity is at most 1, so a vector whose neighbours all score within the tolerance of 1 needs no
    further search. This avoids all-pairs comparisons within large clusters of near-duplicates.
    """
    matches = _rank_neighbours(
        _search_within_groups(indexed, indexed, ["cell", "block"], config), config
    )
    n_near_duplicates = count_if(col("similarity") >= 1 - config.tolerance).over(
        Window.partitionBy("id")
    )
    resolved = matches.withColumn("near_perfect", n_near_duplicates).where(
        col("near_perfect") == config.places
    )
    return materialize(resolved.drop("near_perfect"), "settled")


def _search_within_groups(
    queries: DataFrame,
    candidates: DataFrame,
    group_cols: list[str],
    config: SearchConfig,
) -> DataFrame:
    """Return the top-k most similar candidates for each query within each of its groups."""

    def find_top_k(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or candidate_pdf.empty:
            return pd.DataFrame()
        query_ids = query_pdf["id"].to_numpy()
        candidate_ids = candidate_pdf["id"].to_numpy()
        similarity = np.stack(query_pdf["vector"]) @ np.stack(candidate_pdf["vector"]).T
        similarity[query_ids[:, None] == candidate_ids] = -np.inf
        k = min(config.places, len(candidate_ids))
        top_k_indices = np.argpartition(similarity, -k, axis=1)[:, -k:]
        matches = pd.DataFrame(
            {
                "id": query_ids.repeat(k),
                "similar_key": candidate_ids[top_k_indices].ravel(),
                "similarity": np.take_along_axis(
                    similarity, top_k_indices, axis=1
                ).ravel(),
            }
        )
        return matches[np.isfinite(matches["similarity"])]

    # Assign new column ids to avoid ambiguous references when a DataFrame is cogrouped with itself.
    grouped_candidates = candidates.toDF(*candidates.columns).groupBy(*group_cols)
    schema = "id BIGINT, similar_key BIGINT, similarity DOUBLE"
    return (
        queries.groupBy(*group_cols)
        .cogroup(grouped_candidates)
        .applyInPandas(find_top_k, schema)
    )


def _rank_neighbours(matches: DataFrame, config: SearchConfig) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("similarity"), "similar_key")
    )
    ranked = matches.select("id", rank.alias("place"), "similar_key", "similarity")
    return ranked.where(col("place") <= config.places)
