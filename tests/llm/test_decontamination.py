import random

import pytest
from pyspark.sql.functions import lit

from epitally.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import DOCS_SCHEMA, VERY_LONG_TEXT, prose
from tests.support import create_dataframe, collect_sorted_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_overlap(text, items, window):
    words = text.split()
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        ngram_size = min(window, len(item_text.split()))
        for start in range(len(words) - ngram_size + 1):
            if f" {' '.join(words[start : start + ngram_size])} " in f" {item_text} ":
                matched_positions |= set(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 300, "benchmark_bytes": 100}],
    ids=["whole", "in pieces"],
)
def test_contamination_matches_brute_force_regardless_of_sharding(spark, sizes):
    rng = random.Random(1)
    docs = [(doc_id, prose(rng, rng.randrange(40), 5)) for doc_id in range(150)]
    items = [(i % 12, prose(rng, rng.randrange(2, 9), 6)) for i in range(15)]
    items.append((99, items[0][1]))
    result_df = find_contamination(
        create_dataframe(spark, DOCS_SCHEMA, docs),
        create_dataframe(spark, ITEMS_SCHEMA, items),
        window=4,
        **sizes,
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (doc_id, *brute_force_overlap(text, items, 4)) for doc_id, text in docs
    ]


def test_overlapping_matches_are_merged_into_spans_and_removed(spark):
    docs_df = create_dataframe(
        spark,
        DOCS_SCHEMA,
        [(1, "Né? One, TWO three-four! keep é five"), (2, "one two"), (3, None)],
    )
    items_df = create_dataframe(
        spark,
        ITEMS_SCHEMA,
        [(1, "one two three"), (2, "two three four"), (None, "five")],
    )
    cleaned_df = remove_contaminated_spans(find_contamination(docs_df, items_df))
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "spans", "item_ids") == [
        (1, "Né? ! keep é ", [(1, 5, 5, 24), (7, 8, 34, 38)], [1, 2]),
        (2, "one two", [], []),
        (3, None, [], []),
    ]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs_df = create_dataframe(
        spark,
        DOCS_SCHEMA,
        [(n_words, "x " * (n_words - 1) + "leak") for n_words in (20, 21)],
    )
    input_df = docs_df.withColumns({"spans": lit("mine"), "row": lit(1)})
    cleaned_df = drop_contaminated(
        input_df, create_dataframe(spark, ITEMS_SCHEMA, [(1, "leak")])
    )
    assert cleaned_df.schema.names == input_df.schema.names and collect_sorted_rows(
        cleaned_df, "doc_id", "spans"
    ) == [(21, "mine")]


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        (None, "a leak"),
        (1, None),
        (2, ""),
        (3, "leak"),
        (3, "leak"),
        (4, f"{VERY_LONG_TEXT} leak"),
    ]
    docs_df = create_dataframe(spark, DOCS_SCHEMA, rows).withColumns(
        {"N_HIT": lit("old"), "found": lit(7), "a.b": lit(8)}
    )
    result_df = find_contamination(
        docs_df,
        create_dataframe(
            spark, ITEMS_SCHEMA, [(1, "leak"), (1, "leak"), (2, None), (3, "...")]
        ),
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "contaminated", "found"
    ) == [
        (None, 2, 1, True, 7),
        (1, 0, 0, False, 7),
        (2, 0, 0, False, 7),
        *[(3, 1, 1, True, 7)] * 2,
        (4, 250_001, 1, False, 7),
    ]


def test_empty_tables(spark):
    docs_df = create_dataframe(spark, DOCS_SCHEMA, [(1, "a")])
    items_df = create_dataframe(spark, ITEMS_SCHEMA, [(1, "a")])
    assert find_contamination(docs_df.limit(0), items_df).isEmpty()
    assert collect_sorted_rows(
        find_contamination(docs_df, items_df.limit(0)), "n_words", "n_hit", "item_ids"
    ) == [(1, 0, [])]
