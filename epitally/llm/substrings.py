"""Exact substring deduplication: remove passages that also occur in earlier documents.

Matches are found with one FM-index per shard. Querying every shard with every document would take
quadratic work, so the data is partitioned by content instead. Each window of words has an anchor: the minimum
hash of its shorter word n-grams (a minimizer; Roberts et al., 2004). Consecutive windows with the same
anchor form a passage, and passages are sharded by anchor. Identical windows have identical anchors, so
they are co-located in one shard, where the index compares their actual words.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from epitally.folders import passing_folder
from epitally.llm.arrays import interval_mask, from_lists, concat_ranges, run_start_mask
from epitally.llm.fm_index import MinOwnerIndex
from epitally.llm.frames import (
    doc_id,
    partition_count,
    map_chunks,
    materialize,
    materialize_ids,
    text_bytes,
)
from epitally.llm.words import CASE_SENSITIVE, TokenizedTexts, split_words
from epitally.operators.skew import join_skewed

_SPAN_SCHEMA = "doc_id bigint, start int, length int"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 13,
    anchor_words: int = 5,
    shard_words: int = 400_000,
    crowd: int = 1_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for each row of ``docs``.

    Words are split on ASCII whitespace and compared verbatim. A word is removed if it lies in a sequence of
    ``window`` words that also occurs in a document with a smaller id; all matching is against the original input.
    The remaining words are joined by single spaces.

    A null or empty text yields an empty string. Repeats within a document are kept. Rows with the same id are
    copies of one document and get identical results. Rows with a null id are excluded from matching.

    The other parameters affect performance only: anchors span ``anchor_words`` words, an index holds about
    ``shard_words`` words, and a hot anchor (one with more than ``crowd`` passages) is salted across shards.
    """
    spark = docs.sparkSession
    texts = docs.select(doc_id(), text_bytes())
    with passing_folder(spark, "passages") as temp_dir:
        passages = _find_candidate_passages(
            texts.dropna(), window, min(anchor_words, window), crowd, temp_dir
        )
        n_shards = partition_count(
            spark, passages.select(F.sum("length")).first()[0], shard_words
        )

        def match_shard(shard: pa.Table) -> pa.Table:
            return _find_earlier_matches(shard, window)

        duplicate_spans = (
            _shard_passages(passages, n_shards)
            .groupBy("shard")
            .applyInArrow(match_shard, _SPAN_SCHEMA)
        )
        removals = materialize(
            _group_by_document(duplicate_spans, "start", "length"), "removals"
        )
    schema = "doc_id bigint, n_words bigint, n_removed bigint, text binary"
    deduplicated = map_chunks(
        texts.join(removals, "doc_id", "left"), _remove_spans, schema
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def find_repeated_spans(
    index: MinOwnerIndex, words: TokenizedTexts, owners: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of spans of at least ``min_length`` words that also occur under a lower owner id.

    ``words`` holds indexed texts. The matching statistic of a position is the length of the longest such span
    ending there; backward search extends it until only equal or higher owner ids remain. All texts are
    searched in lockstep, right to left, skipping end positions already covered by a long match.
    """
    spans = [np.empty((2, 0), np.int64)]
    text_idx = np.flatnonzero(words.counts >= min_length)
    end = start = words.offsets[text_idx + 1]
    rows = index.all_rows(len(text_idx))
    while len(text_idx):
        rows = index.prepend(words.codes[start - 1], rows)
        can_extend = index.lowest_owner(rows) < owners[text_idx]
        start = start - can_extend
        match_done = ~can_extend | (start == words.offsets[text_idx])
        spans.append(
            np.stack([start, end])[:, match_done & (end - start >= min_length)]
        )
        end = np.where(match_done, np.minimum(end, start + min_length) - 1, end)
        start = np.where(match_done, end, start)
        rows[:, match_done] = index.all_rows(1)
        active = np.flatnonzero(end - words.offsets[text_idx] >= min_length)
        text_idx = text_idx[active]
        start = start[active]
        end = end[active]
        rows = rows.take(active, axis=1)
    return tuple(np.concatenate(spans, axis=1))


def _find_candidate_passages(
    texts: DataFrame, window: int, anchor_words: int, crowd: int, temp_dir: str
) -> DataFrame:
    """Return the passages, with ``text``, whose anchor occurs in at least two documents. No others can match."""
    find_anchors = partial(_compute_anchors, window=window, anchor_words=anchor_words)
    anchors = materialize(
        map_chunks(texts, find_anchors, f"{_SPAN_SCHEMA}, anchor bigint"),
        "anchors",
        temp_dir,
    )
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            ceil(count("*") / crowd).alias("n_salts"),
        )
        .filter("shared")
        .drop("shared")
    )
    spans = join_skewed(
        anchors,
        materialize_ids(shared_anchors, "shared", temp_dir),
        ["anchor"],
        ["doc_id", "start"],
        "inner",
    )
    candidates = materialize(
        _group_by_document(spans, "start", "length", "anchor", "n_salts"),
        "wanted",
        temp_dir,
    )
    schema = f"{_SPAN_SCHEMA}, anchor bigint, n_salts bigint, text binary"
    return materialize(
        map_chunks(
            texts.join(candidates, "doc_id"),
            partial(_extract_passages, window=window),
            schema,
        ),
        "passages",
        temp_dir,
    )


def _shard_passages(passages: DataFrame, n_shards: int) -> DataFrame:
    """Assign each passage to a shard that also holds the earliest occurrence of each of its windows.

    Passages are sharded by anchor, except that the windows of a hot anchor are salted across shards, with the
    earliest occurrence replicated to each. A replica has no earlier occurrence, so it is never reported as a match.
    """
    is_hot = col("n_salts") > 1
    salt = pmod(xxhash64("doc_id", "start"), "n_salts")
    shard = pmod(
        when(is_hot, xxhash64("text", salt)).otherwise(col("anchor")), n_shards
    ).alias("shard")
    replicas = (
        passages.filter(is_hot)
        .groupBy("text", shard)
        .agg(F.min("doc_id").alias("earliest_here"))
        .withColumn("doc_id", F.min("earliest_here").over(Window.partitionBy("text")))
        .filter(col("doc_id") < col("earliest_here"))
    )
    return passages.select(shard, "doc_id", "start", "text").union(
        replicas.select("shard", "doc_id", lit(0), "text")
    )


def _group_by_document(spans: DataFrame, *columns: str) -> DataFrame:
    """Collect ``columns`` into aligned arrays, one row per document. Array length is bounded by its word count."""
    grouped = spans.groupBy("doc_id").agg(collect_set(struct(*columns)).alias("places"))
    return grouped.select(
        "doc_id", *[col("places")[name].alias(name) for name in columns]
    )


def _compute_anchors(
    docs: pa.RecordBatch, window: int, anchor_words: int
) -> pa.RecordBatch:
    words = split_words(docs["text"], CASE_SENSITIVE)
    ngram_hashes = words.gram_hashes(anchor_words)
    ngrams_per_window = window - anchor_words + 1
    starts, windows_per_text = words.windows(window)
    text_idx = np.repeat(np.arange(len(docs)), windows_per_text)
    anchor = reduce(
        np.minimum,
        (np.roll(ngram_hashes, -shift) for shift in range(ngrams_per_window)),
    )[starts]
    # Periodic text keeps the same anchor indefinitely, so split its runs at the maximum length for non-periodic text.
    window_idx = np.arange(len(starts))
    run_offset = window_idx - np.maximum.accumulate(
        window_idx * (run_start_mask(anchor) | run_start_mask(text_idx))
    )
    first_windows = np.flatnonzero(run_offset % ngrams_per_window == 0)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(text_idx[first_windows]),
            "start": (
                starts[first_windows] - words.offsets[text_idx[first_windows]]
            ).astype(np.int32),
            "length": (np.diff(first_windows, append=len(starts)) + window - 1).astype(
                np.int32
            ),
            "anchor": anchor[first_windows].view(np.int64),
        }
    )


def _clip_spans(
    docs: pa.RecordBatch, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and length of each span in ``docs``, clipped to the end of its text."""
    (start, offsets), (length, _) = from_lists(docs["start"]), from_lists(
        docs["length"]
    )
    text_idx = np.repeat(np.arange(len(docs)), np.diff(offsets))
    start, end = np.minimum([start, start + length], words.counts[text_idx])
    return text_idx, start, end - start


def _extract_passages(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Extract the text of each candidate passage. Passages with a hot anchor are exploded into one row per window."""
    words = split_words(docs["text"], CASE_SENSITIVE)
    text_idx, start, length = _clip_spans(docs, words)
    n_salts = from_lists(docs["n_salts"])[0]
    is_hot = n_salts > 1
    rows_per_span = np.where(is_hot, np.maximum(length - window + 1, 0), 1)
    span_idx = np.repeat(np.arange(len(start)), rows_per_span)
    start = concat_ranges(start, rows_per_span)
    length = np.where(is_hot, window, length)[span_idx]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(text_idx[span_idx]),
            "start": start.astype(np.int32),
            "length": length.astype(np.int32),
            "anchor": from_lists(docs["anchor"])[0][span_idx],
            "n_salts": n_salts[span_idx],
            "text": words.joined(
                concat_ranges(words.offsets[text_idx[span_idx]] + start, length), length
            ),
        }
    )


def _find_earlier_matches(passages: pa.Table, window: int) -> pa.Table:
    """Index one shard's passages, search them against that index and return matches as document-relative spans."""
    words = split_words(passages["text"], CASE_SENSITIVE)
    owners = passages["doc_id"].to_numpy()
    start, end = find_repeated_spans(
        MinOwnerIndex(words, owners), words, owners, window
    )
    passage_idx = np.searchsorted(words.offsets, start, "right") - 1
    start_in_doc = (
        passages["start"].to_numpy()[passage_idx] + start - words.offsets[passage_idx]
    )
    return pa.table(
        {
            "doc_id": owners[passage_idx],
            "start": start_in_doc.astype(np.int32),
            "length": (end - start).astype(np.int32),
        }
    )


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(docs["text"], CASE_SENSITIVE)
    text_idx, start, length = _clip_spans(docs, words)
    start_in_batch = words.offsets[text_idx] + start
    retained_idx = np.flatnonzero(
        ~interval_mask(start_in_batch, start_in_batch + length, len(words.codes))
    )
    n_retained = np.diff(np.searchsorted(retained_idx, words.offsets))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - n_retained,
            "text": words.joined(retained_idx, n_retained),
        }
    )
