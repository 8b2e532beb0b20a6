"""Detect and remove evaluation benchmark contamination in training documents.

Each task splits its documents into shards, builds an FM-index per shard and searches it for every benchmark
window. The corpus is never shuffled, and matching compares words rather than hashes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_sort,
    array_union,
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    pmod,
    size,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from epitally.functions.binding import evaluate_once
from epitally.llm.arrays import (
    interval_mask,
    group_lists,
    concat_ranges,
    run_start_mask,
    to_struct,
    whole,
)
from epitally.llm.fm_index import PhraseIndex
from epitally.llm.frames import (
    materialize,
    text_bytes,
    flatten_struct,
    unique_column_name,
)
from epitally.llm.words import (
    CHUNK_BYTES,
    NO_PUNCTUATION,
    TokenizedTexts,
    iter_chunk_slices,
    split_words,
)

_SPANS_TYPE = "array<struct<first_word: bigint, end_word: bigint, first_byte: bigint, end_byte: bigint>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    words_per_hit: int = 20,
    shard_bytes: int = CHUNK_BYTES,
    benchmark_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate ``docs`` with their n-gram overlap with the items (``item_id``, ``text``) in ``benchmark``.

    A-Z are lower-cased, and words are split on non-alphanumeric ASCII characters. A window is
    ``window`` consecutive words of an item, or the entire item if it is shorter. Added columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching window;
    - ``spans``: contiguous runs of matched words, as zero-based, end-exclusive word and UTF-8 byte offsets;
    - ``item_ids``: the sorted, distinct ids of the items with a matching window;
    - ``contaminated``: true if at least one word matches and the match rate is at least ``1 / words_per_hit``.

    Null or empty texts have no words and are never flagged, and an empty benchmark flags nothing. Duplicate rows
    get identical results. Items with a null id still match but are omitted from ``item_ids``. The benchmark is
    broadcast in blocks of about ``benchmark_bytes``; each additional block costs another pass over the corpus.
    """
    items = (
        benchmark.select("item_id", text_bytes()).filter(length("text") > 0).distinct()
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    return_type = f"struct<n_words: bigint, n_hit: bigint, spans: {_SPANS_TYPE}, item_ids: array<{id_type}>>"
    result_col = unique_column_name(docs, "found")
    annotated = docs.withColumn(result_col, lit(None).cast(return_type))
    for block_idx, block in enumerate(_split_benchmark(items, benchmark_bytes)):
        annotated = materialize(annotated, "contamination") if block_idx else annotated
        annotated = annotated.withColumn(
            result_col,
            evaluate_once(
                _search_block(block, col(result_col), return_type, window, shard_bytes)
            ),
        )
    n_hit = col("n_hit")
    return flatten_struct(annotated, result_col).withColumn(
        "contaminated", (n_hit > 0) & (n_hit * words_per_hit >= col("n_words"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving all columns unchanged."""
    annotated = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, **options
    )
    return annotated.filter(~col("contaminated")).select("row.*")


def remove_contaminated_spans(annotated: DataFrame) -> DataFrame:
    """Remove ``spans`` from ``text`` in the output of ``find_contamination``. Null texts stay null."""
    text = col("text").cast("binary")
    spans = col("spans")
    starts = array_prepend(spans["end_byte"], lit(0).cast("bigint"))
    ends = array_append(spans["first_byte"], length(text).cast("bigint"))
    clean_segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return annotated.withColumn(
        "text",
        when(size(spans) > 0, array_join(clean_segments, "")).otherwise(col("text")),
    )


def _split_benchmark(items: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    n_blocks = math.ceil(
        (items.select(F.sum(length("text"))).first()[0] or 1) / block_bytes
    )
    return (
        items.filter(pmod(xxhash64("item_id", "text"), n_blocks) == block)
        for block in range(n_blocks)
    )


def _search_block(
    items: DataFrame,
    previous_result: Column,
    return_type: str,
    window: int,
    shard_bytes: int,
) -> Column:
    """Match each document against one benchmark block and merge with the result from previous blocks."""
    broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())

    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        item_ids = whole(broadcast_items.value["item_id"])
        item_words = split_words(broadcast_items.value["text"], NO_PUNCTUATION)

        def search_shard(texts: pa.Array, spans: pa.Array) -> pa.Array:
            words = split_words(texts, NO_PUNCTUATION)
            hit_mask, doc_idx, item_idx = _find_matches(words, item_words, window)
            n_hit, spans = _merge_spans(words, hit_mask, spans)
            matched_ids = group_lists(item_ids.take(item_idx), doc_idx, len(texts))
            return to_struct(
                n_words=words.counts, n_hit=n_hit, spans=spans, item_ids=matched_ids
            )

        for texts, spans in batches:
            yield pa.concat_arrays(
                [
                    search_shard(texts[shard], spans[shard])
                    for shard in iter_chunk_slices(texts, shard_bytes)
                ]
            )

    result = arrow_udf(search, return_type)(text_bytes(), previous_result["spans"])
    all_ids = array_union(
        result["item_ids"], coalesce(previous_result["item_ids"], array())
    )
    return result.withField("item_ids", array_sort(array_compact(all_ids)))


def _find_matches(
    words: TokenizedTexts, items: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of a shard's matched words and the distinct matching (document, item) index pairs."""
    shard_codes = (
        pc.index_in(items.vocabulary, value_set=words.vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    starts, windows_per_item = items.windows(window, keep_short=True)
    item_idx = np.repeat(np.arange(len(windows_per_item)), windows_per_item)
    lengths = np.minimum(items.counts, window)[item_idx]
    index = PhraseIndex(words)
    start_rows, end_rows = index.search(shard_codes[items.codes], starts, lengths)

    # Deduplicate windows by row range and length, so that a phrase shared by several items is located only once.
    start_rows, end_rows, lengths, item_idx = np.unique(
        np.stack([start_rows, end_rows, lengths, item_idx])[:, start_rows < end_rows],
        axis=1,
    )
    phrase_offsets = np.flatnonzero(
        run_start_mask(start_rows) | run_start_mask(lengths)
    )
    n_occurrences = (end_rows - start_rows)[phrase_offsets]
    phrase_idx = np.repeat(np.arange(len(phrase_offsets)), n_occurrences)
    positions = index.locate(concat_ranges(start_rows[phrase_offsets], n_occurrences))
    hit_mask = interval_mask(
        positions, positions + lengths[phrase_offsets][phrase_idx], len(words.codes)
    )

    doc_idx, phrase_idx = _distinct_pairs(
        np.searchsorted(words.offsets, positions, "right") - 1, phrase_idx
    )
    n_items = np.diff(np.append(phrase_offsets, len(item_idx)))[phrase_idx]
    return hit_mask, *_distinct_pairs(
        np.repeat(doc_idx, n_items),
        item_idx[concat_ranges(phrase_offsets[phrase_idx], n_items)],
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    width = right.max(initial=0) + 1
    return np.divmod(np.unique(left * width + right), width)


def _merge_spans(
    words: TokenizedTexts, hit_mask: np.ndarray, previous_spans: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Merge ``hit_mask`` with ``previous_spans`` and return each document's matched word count and spans."""
    doc_offsets = words.offsets[pc.list_parent_indices(previous_spans).to_numpy()]
    starts, ends = (
        doc_offsets + previous_spans.flatten().field(name).to_numpy()
        for name in ("first_word", "end_word")
    )
    positions = np.flatnonzero(hit_mask | interval_mask(starts, ends, len(hit_mask)))
    doc_idx = np.searchsorted(words.offsets, positions, "right") - 1
    is_span_start = run_start_mask(doc_idx) | run_start_mask(
        positions - np.arange(len(positions))
    )
    first, last, doc_offsets = (
        positions[is_span_start],
        positions[np.roll(is_span_start, -1)],
        words.offsets[doc_idx[is_span_start]],
    )
    spans = to_struct(
        first_word=first - doc_offsets,
        end_word=last + 1 - doc_offsets,
        first_byte=words.first_byte[first],
        end_byte=words.end_byte[last],
    )
    return np.bincount(doc_idx, minlength=len(previous_spans)), group_lists(
        spans, doc_idx[is_span_start], len(previous_spans)
    )
