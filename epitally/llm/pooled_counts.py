"""Exact global counts of hashed keys across blocks, returned to every block that contains the key.

Each block sends its distinct keys and their counts, packed into a few arrays, to the buckets that own them. Each
bucket sums the counts and responds in request order, so a hot key is shuffled once per block, not once per occurrence.
No task exchanges data with more than ``fan_out`` others: beyond that many blocks, relay tasks first pre-aggregate the
requests of a group of blocks (tree aggregation). This keeps arrays long and tasks small regardless of corpus size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from epitally.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    to_lists,
)

# Every key has a count for each of two models.
MODELS = ("target", "background")
_COUNT_FIELDS = ", ".join(f"{model} array<bigint>" for model in MODELS)
REQUEST_SCHEMA = f"block bigint, bucket bigint, {_COUNT_FIELDS}, entries array<bigint>"
_RESPONSE_SCHEMA = f"block bigint, bucket bigint, {_COUNT_FIELDS}, owns array<boolean>"
# Overflow sentinel: counts at or above this value do not fit in the byte packed with the key.
_COUNT_OVERFLOW = 255


def balanced_fan_out(n_blocks: int, max_fan_out: int) -> int:
    """Return the smallest fan-out that needs no more aggregation levels than ``max_fan_out`` does."""
    n_hops = next(hops for hops in range(1, 64) if max_fan_out**hops >= n_blocks)
    return math.ceil(n_blocks ** (1 / n_hops))


def make_requests(
    block: int, keys: np.ndarray, counts: list[np.ndarray], fan_out: int
) -> pa.Table:
    """Range-partition a block's distinct, ascending 64-bit ``keys`` into one request row per bucket."""
    return _pack_requests(
        block,
        ((keys >> 48) * np.uint64(fan_out) >> 16).view(np.int64),
        keys.view(np.int64),
        counts,
    )


def read_responses(responses: pa.Table, column: str) -> np.ndarray:
    """Return one column of a block's responses in key order, skipping rows where it is null."""
    return from_lists(
        responses.select(["bucket", column]).drop_null().sort_by("bucket")[column]
    )[0]


def aggregate_counts(requests: DataFrame, n_blocks: int, fan_out: int) -> DataFrame:
    """Return a response to each request with the totals across all blocks. Exactly one block ``owns`` each key."""
    if n_blocks <= fan_out:
        return requests.groupBy("bucket").applyInArrow(_sum_requests, _RESPONSE_SCHEMA)

    def forward_requests(received: pa.Table) -> pa.Table:
        keys, counts, _ = _merge_requests(received)
        buckets, order = _route_keys(received, keys, fan_out)
        group = received["block"][0].as_py() // fan_out
        return _pack_requests(
            group,
            buckets[order],
            keys[order],
            [model_counts[order] for model_counts in counts],
        )

    def distribute_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        keys, _, key_idx = _merge_requests(received)
        inverse_order = np.argsort(_route_keys(received, keys, fan_out)[1])
        *totals, owns = (
            read_responses(responses, column)[inverse_order]
            for column in (*MODELS, "owns")
        )
        return _build_responses(received, key_idx, totals, owns)

    relay_requests = requests.groupBy(expr(f"block div {fan_out}"), "bucket")
    aggregated = aggregate_counts(
        relay_requests.applyInArrow(forward_requests, REQUEST_SCHEMA),
        math.ceil(n_blocks / fan_out),
        fan_out,
    )
    relay_responses = aggregated.groupBy("block", expr(f"bucket div {fan_out} - 1"))
    return relay_requests.cogroup(relay_responses).applyInArrow(
        distribute_responses, _RESPONSE_SCHEMA
    )


def _pack_requests(
    block: int, buckets: np.ndarray, keys: np.ndarray, counts: list[np.ndarray]
) -> pa.Table:
    """Pack keys and counts into one request per run of equal ``buckets``.

    The bucket replaces the high bits of a key, so each entry holds the key's low six bytes plus one byte for each
    model's count. The few counts that overflow are stored in separate arrays.
    """
    run_starts = np.flatnonzero(run_start_mask(buckets))
    offsets = np.append(run_starts, len(keys))
    columns = {"block": np.full(len(run_starts), block), "bucket": buckets[run_starts]}
    entries = keys
    for model, model_counts in zip(MODELS, counts):
        entries = entries << 8 | np.minimum(model_counts, _COUNT_OVERFLOW)
        columns[model] = to_lists(
            model_counts[model_counts >= _COUNT_OVERFLOW],
            lengths_to_offsets(model_counts >= _COUNT_OVERFLOW)[offsets],
        )
    return pa.table(columns | {"entries": to_lists(entries, offsets)})


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the distinct keys in ``requests``, their summed counts, and each entry's index into those keys."""
    entries = from_lists(requests["entries"])[0]
    keys, key_idx = np.unique(entries >> 16, return_inverse=True)
    totals = []
    for model, counts in zip(
        MODELS, (entries >> 8 & _COUNT_OVERFLOW, entries & _COUNT_OVERFLOW)
    ):
        counts[counts == _COUNT_OVERFLOW] = from_lists(requests[model])[0]
        totals.append(np.bincount(key_idx, counts).astype(np.int64))
    return keys, totals, key_idx


def _route_keys(
    received: pa.Table, keys: np.ndarray, fan_out: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sub-bucket that a relay forwards each key to, and the indices that sort the keys by sub-bucket."""
    bucket = received["bucket"][0].as_py()
    sub_buckets = (bucket + 1) * fan_out + (
        mix64(keys.view(np.uint64) + np.uint64(bucket)) % fan_out
    ).view(np.int64)
    return sub_buckets, np.argsort(sub_buckets, kind="stable")


def _sum_requests(received: pa.Table) -> pa.Table:
    keys, totals, key_idx = _merge_requests(received)
    return _build_responses(received, key_idx, totals, np.ones(len(keys), bool))


def _build_responses(
    requests: pa.Table, key_idx: np.ndarray, totals: list[np.ndarray], owns: np.ndarray
) -> pa.Table:
    """Look up the totals for each entry, and mark one entry as the owner of each key flagged in ``owns``."""
    offsets = from_lists(requests["entries"])[1]
    owner = np.empty(len(owns), np.int64)
    owner[key_idx] = np.arange(len(key_idx))
    columns = {
        model: model_totals[key_idx] for model, model_totals in zip(MODELS, totals)
    }
    columns["owns"] = owns[key_idx] & (owner[key_idx] == np.arange(len(key_idx)))
    list_columns = {name: to_lists(values, offsets) for name, values in columns.items()}
    return pa.table(
        {"block": requests["block"], "bucket": requests["bucket"], **list_columns}
    )
