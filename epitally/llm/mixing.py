"""Mix sources to target weights and partition the result into shuffled shards.

Each source is a stream of its documents in seeded random order, repeated until it reaches its target. The
stream is split into blocks of equal word count, so each target becomes an exact quota of blocks. A binary tree
splits the quotas among the shards, with one multivariate hypergeometric draw per node. This matches the
distribution of a global shuffle of all blocks while letting each shard compute its blocks independently.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from epitally.llm.frames import (
    hint_shuffle_hash,
    doc_id,
    materialize,
    flatten_struct,
    unique_column_name,
)

Source = str | None
Weights = Mapping[Source, float]

# Limit on per-source totals collected and broadcast. Sources are listed in a mix config, so few are expected.
MAX_SOURCES = 1_000_000
# NumPy's hypergeometric sampler needs a population below one billion; the block size grows to stay within this limit.
_MAX_BLOCKS = 900_000_000


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and the source's ``target``, in words.
    ``draws`` has one row per sampled occurrence of a document: ``doc_id``, ``source``, ``size``, the zero-based
    ``epoch``, its ``shard`` and the ``sort_key`` that shuffles that shard.
    """

    documents: DataFrame
    draws: DataFrame
    n_shards: int

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each across all epochs."""
        sampled = self.draws.select("doc_id", "source", col("size").alias("taken"))
        combined = self.documents.withColumn("taken", lit(0)).unionByName(
            sampled, allowMissingColumns=True
        )
        metadata_aggs = [
            F.max(name).alias(name) for name in ("size", "source_size", "target")
        ]
        return combined.groupBy("doc_id", "source").agg(
            *metadata_aggs, F.sum("taken").alias("taken")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return a row of ``docs`` per draw, with ``epoch``, ``shard`` and ``sort_key``, shuffled within shards."""
        struct_name = unique_column_name(docs, "draw")
        draw = col(struct_name)
        draws = self.draws.select(
            struct("doc_id", "source", "epoch", "shard", "sort_key").alias(struct_name)
        )
        join_condition = col("doc_id").eqNullSafe(draw["doc_id"]) & col("source").cast(
            "string"
        ).eqNullSafe(draw["source"])
        sampled = docs.join(hint_shuffle_hash(draws), join_condition)
        mixed = flatten_struct(
            sampled.withColumn(struct_name, draw.dropFields("doc_id", "source")),
            struct_name,
        )
        return mixed.repartition(self.n_shards, "shard").sortWithinPartitions(
            "shard", "sort_key"
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2_048,
    shard_words: int = 4_000_000,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix, weighted by ``source``, that totals ``share`` times the word count of ``docs``.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sources sorted by code
    point, null last. Omitted sources are excluded. No document is sampled more than ``max_epochs`` times; a source's
    shortfall is redistributed to the others by weight. Documents are never split, so each source meets its target
    to within half a document. Shards hold about ``shard_words``. The mix is deterministic given the input and ``seed``.

    Words are split on ASCII whitespace; null or blank text has size 0 and is never sampled. Null is a valid
    source. Rows with the same id and source (compared null-safely) are sampled together as one document.
    """
    spark = docs.sparkSession
    n_words = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0))
    doc_sizes = docs.groupBy(
        doc_id(), col("source").cast("string").alias("source")
    ).agg(F.sum(n_words).alias("size"))
    doc_sizes = materialize(doc_sizes, "sizes")
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    sources = source_totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have {MAX_SOURCES:,} sources at most; put them into groups first"
        )

    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_pylist()
    weights = weights(names) if callable(weights) else weights
    targets = capped_targets(
        sizes, [weights.get(name, 0) for name in names], share, max_epochs
    )
    block_words = max(block_words, math.ceil(sum(targets) / _MAX_BLOCKS))
    quotas = np.array([math.ceil(target / block_words) for target in targets], np.int64)
    n_shards = max(math.ceil(sum(targets) / shard_words), 1)

    sources = sources.rename_columns({"source": "name"}).append_column(
        "number", pa.array(np.arange(len(names)))
    )
    sources = spark.createDataFrame(
        sources.append_column("target", pa.array(map(float, targets), pa.float64()))
    )
    documents = doc_sizes.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    )
    blocks = _assign_blocks_to_shards(spark, quotas, n_shards, seed)
    draws = _expand_epochs(documents, block_words, seed).join(
        blocks, ["number", "block"]
    )
    sort_key = xxhash64(lit(seed), "epoch", "number", "doc_id").alias("sort_key")
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        draws.select("doc_id", "source", "size", "epoch", "shard", sort_key),
        n_shards,
    )


def capped_targets(
    sizes: list[int], weights: list[float], share: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``share * sum(sizes)`` by weight, capping each source's target at ``max_epochs`` times its size."""
    if share < 0 or any(weight < 0 for weight in weights):
        raise ValueError("Weights and shares cannot be negative")
    targets = [Fraction(0)] * len(sizes)
    active_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    words_left = Fraction(share) * sum(sizes)
    weight_left = sum(active_weights.values())
    # Visit sources in the order they hit their cap, so each shortfall is known before allocating the next target.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            words_left * active_weights[source] / weight_left,
            Fraction(max_epochs * sizes[source]),
        )
        words_left = words_left - targets[source]
        weight_left = weight_left - active_weights[source]
    return targets


def shard_quotas(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per source, the number of blocks assigned to earlier shards and the number assigned to ``shard``.

    Traverses the split tree from the root to one leaf. Each node seeds its own draw, so all shards
    under it see the same split. Shard totals differ by at most one block.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        n_left = total * middle // n_shards - total * low // n_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, n_left)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def _permute_ranks(ranks: np.ndarray, size: int, seed: list[int]) -> np.ndarray:
    """Map ``ranks`` through a seeded affine permutation of ``range(size)``."""
    factor, shift = np.random.default_rng(seed).integers(size, size=2).tolist()
    while math.gcd(factor, size) != 1:
        factor += 1
    return (ranks * factor + shift) % size


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every ``block`` of every source, identified by its index ``number``."""

    def generate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = shard_quotas(quotas, n_shards, shard, seed)
            for source in np.flatnonzero(counts).tolist():
                block_ids = _permute_ranks(
                    offsets[source] + np.arange(counts[source]),
                    int(quotas[source]),
                    [seed, source],
                )
                source_ids = np.full(len(block_ids), source)
                shard_ids = np.full(len(block_ids), shard, np.int32)
                yield pa.record_batch(
                    {"number": source_ids, "block": block_ids, "shard": shard_ids}
                )

    # Without the hint, Spark would estimate the output size from the small shard range and broadcast it.
    return (
        spark.range(n_shards)
        .mapInArrow(generate_assignments, "number bigint, block bigint, shard int")
        .hint("shuffle_hash")
    )


def _expand_epochs(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Emit a row per ``epoch`` in which a document's midpoint falls before the target, with its starting ``block``.

    The cumulative size is computed in two levels: a source of n documents is hashed into sqrt(n) slices,
    so no task sorts an entire source.
    """
    doc_hash = xxhash64(lit(seed), "doc_id")
    sliced = documents.filter("size > 0").withColumn(
        "slice", pmod(doc_hash, ceil(sqrt("n_docs")))
    )
    slice_sizes = sliced.groupBy("number", "slice").agg(F.sum("size").alias("size"))
    slice_offset = F.sum("size").over(
        Window.partitionBy("number").orderBy("slice")
    ) - col("size")
    offset_in_slice = F.sum("size").over(
        Window.partitionBy("number", "slice").orderBy(doc_hash, "doc_id")
    ) - col("size")
    last_epoch = floor(try_divide("target", "source_size")).cast("int")
    return (
        sliced.join(
            slice_sizes.select("number", "slice", slice_offset.alias("before_slice")),
            ["number", "slice"],
        )
        .withColumn("before", col("before_slice") + offset_in_slice)
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("start", col("epoch") * col("source_size") + col("before"))
        .filter(col("start") + col("size") / 2 < col("target"))
        .withColumn("block", expr(f"start div {block_words}"))
    )
