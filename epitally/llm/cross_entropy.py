"""Score documents by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010).

The target model is trained on in-domain documents and the background model on the full corpus.
Both use the same order, smoothing and vocabulary. A document with lower cross-entropy under the target model
than under the background model gets a negative score and is a good candidate for selection.

Documents are hash-partitioned into blocks. Each block counts its n-grams, fetches their corpus-wide totals via
``pooled_counts`` and uses them to score its documents. Neither model is ever collected on a single node.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, nvl2, pmod, size, transform, xxhash64

from epitally.folders import passing_folder
from epitally.llm.arrays import combine_hashes, lengths_to_offsets, run_start_mask
from epitally.llm.frames import doc_id, partition_count, materialize, text_bytes
from epitally.llm.pooled_counts import (
    REQUEST_SCHEMA,
    balanced_fan_out,
    make_requests,
    aggregate_counts,
    read_responses,
)
from epitally.llm.words import LOWER_CASE, hash_strings, shape_hashes, split_words

# Number of word-shape classes for out-of-vocabulary words. Class ids are used in place of word hashes,
# and the next id is reserved for the document boundary token.
UNKNOWN_CLASSES = 256
_BOUNDARY_TOKEN = np.uint64(UNKNOWN_CLASSES + 1)

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    *,
    order: int = 2,
    min_count: int = 2,
    prior: float = 100.0,
    block_bytes: int = 3 << 20,
    max_fan_out: int = 4_096,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` for each row of ``docs``.

    ``target_ids`` holds the ``doc_id`` of each target document. Texts are split on ASCII whitespace, A-Z are
    lower-cased, and an end-of-text token is appended. The vocabulary consists of the words that occur in at
    least ``min_count`` target documents; other words are represented by their shape, such as letters
    followed by a comma. Losses are in bits per token. ``score`` is the target loss minus the background
    loss, so lower means more similar to the target.

    Each n-gram order backs off to the next lower one with a weight of ``prior`` pseudo-counts. Background counts
    are scaled to the target size so that both models are smoothed equally. Scoring is leave-one-out: a document's
    own counts are excluded. ``block_bytes`` and ``max_fan_out`` tune execution and do not affect the result.

    A text that is null or has no words yields no tokens, adds no counts and gets null losses and score. Duplicate
    rows are counted separately and get identical results. A row with a null id is never in the target. If the
    target is empty, both models have zero counts and every score is 0.
    """
    spark = docs.sparkSession
    texts = docs.select(doc_id(), text_bytes())
    n_blocks = partition_count(
        spark, texts.select(F.sum(length("text"))).first()[0], block_bytes
    )
    block_by_id = pmod(xxhash64("doc_id"), n_blocks)
    blocks = texts.withColumn(
        "block", nvl2("doc_id", block_by_id, pmod(xxhash64("text"), n_blocks))
    )
    targets = target_ids.select(doc_id()).dropna().distinct()
    targets = targets.select(
        block_by_id.alias("block"), col("doc_id").alias("target_id")
    )

    def apply_per_block(
        func: Callable[[pa.Table, pa.Table], pa.Table], schema: str, *notes: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each block's documents, cogrouped with its side inputs (target ids and ``notes``)."""
        side_inputs = targets
        for df in notes:
            side_inputs = side_inputs.unionByName(df, allowMissingColumns=True)
        cogrouped = blocks.groupBy("block").cogroup(side_inputs.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block_docs, side_input: func(block_docs, side_input), schema
        )

    fan_out = balanced_fan_out(n_blocks, max_fan_out)
    with passing_folder(spark, "counts") as folder:
        block_counts = apply_per_block(
            partial(_count_document_frequencies, fan_out=fan_out), REQUEST_SCHEMA
        )
        doc_frequencies = materialize(
            aggregate_counts(block_counts, n_blocks, fan_out), "words", folder
        )
        in_vocabulary = transform("target", lambda count: count >= min_count).alias(
            "in_vocabulary"
        )
        vocabulary = materialize(
            doc_frequencies.select("block", "bucket", in_vocabulary), "vocabulary"
        )
        vocabulary_size = _vocabulary_size(doc_frequencies, min_count)
    block_counts = apply_per_block(
        partial(_count_ngrams, order=order, fan_out=fan_out), REQUEST_SCHEMA, vocabulary
    )
    ngram_counts = materialize(
        aggregate_counts(block_counts, n_blocks, fan_out).drop("owns"), "grams"
    )
    score_block = partial(
        _score_block,
        order=order,
        n_symbols=vocabulary_size + UNKNOWN_CLASSES + 1,
        prior=prior,
    )
    losses = apply_per_block(score_block, _SCORES_SCHEMA, vocabulary, ngram_counts)
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


def _vocabulary_size(doc_frequencies: DataFrame, min_count: int) -> int:
    owned_counts = F.filter(
        "target", lambda count, position: col("owns")[position] & (count >= min_count)
    )
    return doc_frequencies.select(F.sum(size(owned_counts))).first()[0] or 0


def _target_mask(docs: pa.Table, notes: pa.Table) -> np.ndarray:
    return pc.is_in(
        docs["doc_id"], value_set=notes["target_id"].drop_null().combine_chunks()
    ).to_numpy()


def _build_count_requests(
    docs: pa.Table, keys: np.ndarray, in_target: np.ndarray, fan_out: int
) -> pa.Table:
    unique_keys, key_idx = np.unique(keys, return_inverse=True)
    counts = [
        np.bincount(key_idx[in_target], minlength=len(unique_keys)),
        np.bincount(key_idx),
    ]
    return make_requests(
        docs["block"][0].as_py() if len(docs) else 0, unique_keys, counts, fan_out
    )


def _count_document_frequencies(
    docs: pa.Table, notes: pa.Table, fan_out: int
) -> pa.Table:
    """Compute each word's document frequency within a block."""
    words = split_words(docs["text"], LOWER_CASE)
    pair_keys = np.sort(words.text_numbers() * len(words.vocabulary) + words.codes)
    doc_idx, codes = np.divmod(
        pair_keys[run_start_mask(pair_keys)], len(words.vocabulary)
    )
    return _build_count_requests(
        docs,
        hash_strings(words.vocabulary)[codes],
        _target_mask(docs, notes)[doc_idx],
        fan_out,
    )


def _hash_tokens(docs: pa.Table, notes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and document index of each token in a block."""
    words = split_words(docs["text"], LOWER_CASE)
    hashes = hash_strings(words.vocabulary)
    in_vocabulary = read_responses(notes, "in_vocabulary")[
        np.unique(hashes, return_inverse=True)[1]
    ]
    hashes = np.where(
        in_vocabulary, hashes, shape_hashes(words.vocabulary) % UNKNOWN_CLASSES + 1
    )
    n_tokens = words.counts + (words.counts > 0)
    tokens = np.insert(
        hashes[words.codes], words.offsets[1:][n_tokens > 0], _BOUNDARY_TOKEN
    )
    return tokens, np.repeat(np.arange(len(docs)), n_tokens)


def _iter_ngram_keys(
    tokens: np.ndarray, doc_idx: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield keys of the n-grams ending at each token for n = 0 to ``order``, left-padding with boundary tokens."""
    is_doc_start = run_start_mask(doc_idx)
    keys = np.zeros_like(tokens)
    padding = np.zeros(1, np.uint64)
    yield keys
    for _ in range(order):
        keys = combine_hashes(np.where(is_doc_start, padding, np.roll(keys, 1)), tokens)
        padding = combine_hashes(padding, _BOUNDARY_TOKEN)
        yield keys


def _count_ngrams(
    docs: pa.Table, notes: pa.Table, order: int, fan_out: int
) -> pa.Table:
    tokens, doc_idx = _hash_tokens(docs, notes)
    keys = np.concatenate(list(_iter_ngram_keys(tokens, doc_idx, order)))
    return _build_count_requests(
        docs, keys, np.tile(_target_mask(docs, notes)[doc_idx], order + 1), fan_out
    )


def _leave_one_out_counts(
    docs: pa.Table, notes: pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return leave-one-out n-gram counts indexed by (model, n, last token), and each token's document index."""
    tokens, doc_idx = _hash_tokens(docs, notes)
    key_idx = np.unique(
        np.concatenate(list(_iter_ngram_keys(tokens, doc_idx, order))),
        return_inverse=True,
    )[1]
    _, pair_idx, in_doc_counts = np.unique(
        key_idx * len(docs) + np.tile(doc_idx, order + 1),
        return_inverse=True,
        return_counts=True,
    )
    in_doc_counts = in_doc_counts[pair_idx].reshape(order + 1, len(doc_idx))
    key_idx = key_idx.reshape(order + 1, len(doc_idx))
    target_counts = (
        read_responses(notes, "target")[key_idx]
        - in_doc_counts * _target_mask(docs, notes)[doc_idx]
    )
    return (
        np.stack(
            [
                target_counts,
                read_responses(notes, "background")[key_idx] - in_doc_counts,
            ]
        ),
        doc_idx,
    )


def _score_block(
    docs: pa.Table, notes: pa.Table, order: int, n_symbols: int, prior: float
) -> pa.Table:
    (target_counts, background_counts), doc_idx = _leave_one_out_counts(
        docs, notes, order
    )
    n_tokens = np.bincount(doc_idx, minlength=len(docs))
    is_doc_start = run_start_mask(doc_idx)
    end_token_idx = lengths_to_offsets(n_tokens)[doc_idx + 1] - 1

    def compute_loss(counts: np.ndarray) -> pa.Array:
        probability = (counts[1] + 1) / (counts[0] + n_symbols)
        for n in range(2, order + 1):
            # The context count is the previous token's (n-1)-gram count. Start padding occurs once per document.
            context_counts = np.where(
                is_doc_start, counts[1][end_token_idx], np.roll(counts[n - 1], 1)
            )
            probability = (counts[n] + prior * probability) / (context_counts + prior)
        bits = np.bincount(doc_idx, -np.log2(probability), len(docs))
        return pa.array(bits / np.maximum(n_tokens, 1), mask=n_tokens == 0)

    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_tokens": n_tokens,
            "target_loss": compute_loss(target_counts),
            "background_loss": compute_loss(
                background_counts
                * (target_counts[0] / np.maximum(background_counts[0], 1))
            ),
        }
    )
