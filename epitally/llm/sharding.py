"""Sharding by fixed virtual slots.

Each document is permanently assigned to one of thousands of slots by a hash of its id. A small, versioned
map assigns each slot to a shard. Rebalancing for new data or a different shard count updates that map, and
only the documents in reassigned slots change shard.
"""

import bisect
import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from epitally.folders import list_names, publish
from epitally.llm.arrays import lengths_to_offsets, run_start_mask
from epitally.llm.frames import doc_id, freeing_shuffles, unique_column_name

N_SLOTS = 4_096


@dataclass(frozen=True)
class SlotMap:
    """A slot-to-shard mapping, with each slot's byte and row counts at the time this version was created."""

    version: int
    n_shards: int
    shards: np.ndarray
    n_bytes: np.ndarray
    n_rows: np.ndarray


def record_bytes() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text (0 if null) plus a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def virtual_slot(n_slots: int) -> Column:
    """Return a document's slot. Rows with the same id share a slot, as do all rows with a null id."""
    return pmod(xxhash64(doc_id()), n_slots).cast("int")


def read_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Read a version of the slot map from ``folder``, by default the latest. Return None if no map exists."""
    version_dirs = [
        name for name in list_names(spark, f"{folder}/slots") if name.startswith("v")
    ]
    if not version_dirs:
        return None
    version = version or max(int(name[1:]) for name in version_dirs)
    slots = (
        spark.read.parquet(f"{folder}/slots/v{version:06d}")
        .toArrow()
        .sort_by("virtual_slot")
    )
    columns = [slots[name].to_numpy() for name in ("shard", "n_bytes", "n_rows")]
    return SlotMap(version, slots["n_shards"][0].as_py(), *columns)


def rebalance(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    *,
    n_slots: int = N_SLOTS,
    tolerance: float = 0.01,
) -> SlotMap:
    """Write the next slot map version to ``folder``, balancing ``docs`` across ``n_shards`` by size in bytes.

    Slots keep their current shard as long as shard sizes differ by at most ``tolerance`` times the mean size.
    ``n_slots`` applies only to the first version, and should be a few hundred times the largest shard count
    ever needed. Only one row per slot is collected to the driver.
    """
    spark = docs.sparkSession
    previous_map = read_slot_map(spark, folder)
    shards = previous_map.shards if previous_map else np.full(n_slots, -1, np.int32)
    slot_stats = docs.groupBy(virtual_slot(len(shards)).alias("slot"))
    slot_stats = slot_stats.agg(
        F.sum(record_bytes()).alias("n_bytes"), count("*").alias("n_rows")
    ).toArrow()
    n_bytes, n_rows = np.zeros((2, len(shards)), np.int64)
    used_slots = slot_stats["slot"].to_numpy()
    n_bytes[used_slots], n_rows[used_slots] = (
        slot_stats["n_bytes"].to_numpy(),
        slot_stats["n_rows"].to_numpy(),
    )

    shards = _balance_shards(
        _assign_orphaned_slots(shards, n_bytes, n_shards), n_bytes, n_shards, tolerance
    )
    new_map = SlotMap(
        previous_map.version + 1 if previous_map else 1,
        n_shards,
        shards,
        n_bytes,
        n_rows,
    )
    slots = {"virtual_slot": np.arange(len(shards), dtype=np.int32), "shard": shards}
    slots_df = spark.createDataFrame(
        pa.table(slots | {"n_bytes": n_bytes, "n_rows": n_rows})
    )
    publish(
        slots_df.withColumn("n_shards", lit(n_shards)).coalesce(1),
        f"{folder}/slots/v{new_map.version:06d}",
    )
    return new_map


def assign_shards(
    docs: DataFrame, slot_map: SlotMap, *, part_bytes: int = 8 << 20
) -> DataFrame:
    """Return ``docs`` with ``virtual_slot``, ``shard`` and ``position`` within the shard, sorted for writing.

    Each shard is ordered by slot and id. Positions are zero-based and contiguous if ``slot_map`` was computed from
    these documents; duplicate rows get consecutive positions. Row numbers are computed over slot ranges of about
    ``part_bytes`` rather than over whole shards.
    """
    order = np.argsort(slot_map.shards, kind="stable")
    shards = slot_map.shards[order]
    is_shard_start = run_start_mask(slot_map.shards[order])
    is_part_start = is_shard_start | run_start_mask(
        lengths_to_offsets(slot_map.n_bytes[order])[:-1] // part_bytes
    )
    row_offsets = lengths_to_offsets(slot_map.n_rows[order])[:-1]
    part_offsets = np.maximum.accumulate(
        row_offsets * is_part_start
    ) - np.maximum.accumulate(row_offsets * is_shard_start)
    placements = pa.table(
        {
            "slot": order.astype(np.int32),
            "shard": shards,
            "part": np.cumsum(is_part_start),
            "first": part_offsets,
        }
    )

    placement_col = unique_column_name(docs, "place")
    part_col = unique_column_name(docs, "part")
    placement = col(placement_col)
    placements = docs.sparkSession.createDataFrame(placements).select(
        struct("*").alias(placement_col)
    )
    part_window = Window.partitionBy(part_col).orderBy(
        "virtual_slot", "doc_id", xxhash64("text")
    )
    return (
        docs.withColumn("virtual_slot", virtual_slot(len(order)))
        .join(broadcast(placements), col("virtual_slot") == placement["slot"])
        .withColumns({"shard": placement["shard"], part_col: placement["part"]})
        .withColumn("position", placement["first"] + row_number().over(part_window) - 1)
        .drop(placement_col, part_col)
    )


def write_shards(
    docs: DataFrame, folder: str, n_shards: int, *, n_slots: int = N_SLOTS
) -> DataFrame:
    """Rebalance, write ``docs`` partitioned by shard alongside the new slot map version, and read them back.

    Earlier versions are left unchanged. Empty input produces a slot map but no shard partitions.
    """
    spark = docs.sparkSession
    slot_map = rebalance(docs, folder, n_shards, n_slots=n_slots)
    assigned = assign_shards(docs, slot_map)
    path = f"{folder}/shards/v{slot_map.version:06d}"
    with freeing_shuffles(spark):
        assigned.sortWithinPartitions("shard", "position").write.parquet(
            path, partitionBy="shard", compression="zstd"
        )
    return spark.read.schema(assigned.schema).parquet(path)


def _assign_orphaned_slots(
    shards: np.ndarray, n_bytes: np.ndarray, n_shards: int
) -> np.ndarray:
    """Assign each slot with no shard, or a removed shard, to the least loaded shard, largest slot first."""
    shards, is_orphaned = shards.copy(), (shards < 0) | (shards >= n_shards)
    load_heap = sorted(
        zip(
            np.bincount(shards[~is_orphaned], n_bytes[~is_orphaned], n_shards),
            range(n_shards),
        )
    )
    for slot in sorted(
        np.flatnonzero(is_orphaned & (n_bytes > 0)), key=lambda slot: -n_bytes[slot]
    ):
        load, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + n_bytes[slot], shards[slot]))
    # Assign empty slots round-robin so that future documents are evenly distributed too.
    empty_slots = np.flatnonzero(is_orphaned & (n_bytes == 0))
    shards[empty_slots] = np.arange(len(empty_slots)) % n_shards
    return shards


def _balance_shards(
    shards: np.ndarray, n_bytes: np.ndarray, n_shards: int, tolerance: float
) -> np.ndarray:
    """Move slots to the least loaded shard while that narrows a gap larger than ``tolerance`` times the mean load."""
    shards, loads = shards.copy(), np.bincount(shards, n_bytes, n_shards)
    shard_slots = [[] for _ in range(n_shards)]
    for size, slot in sorted(
        (size, slot) for slot, size in enumerate(n_bytes.tolist()) if size
    ):
        shard_slots[shards[slot]].append((size, slot))

    def can_offload(shard: int) -> bool:
        gap = loads[shard] - loads.min()
        return gap > tolerance * loads.mean() and shard_slots[shard][0][0] < gap

    while (
        source := next(filter(can_offload, np.argsort(-loads, kind="stable")), None)
    ) is not None:
        target = loads.argmin()
        half_gap = (loads[source] - loads[target]) / 2
        size, slot = shard_slots[source].pop(
            max(bisect.bisect(shard_slots[source], (half_gap, len(shards))) - 1, 0)
        )
        bisect.insort(shard_slots[target], (size, slot))
        shards[slot] = target
        loads[[source, target]] += -size, size
    return shards
