"""Test near-duplicate detection and repeated-passage removal against brute-force implementations."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, lit

from epitally.llm.linking import link_within_groups
from epitally.llm.near_duplicates import (
    drop_near_duplicates,
    match_threshold,
    near_duplicate_groups,
)
from epitally.llm.substrings import remove_repeated_passages
from epitally.operators import graph
from tests.llm.corpus import DOCS_SCHEMA, VERY_LONG_TEXT, apply_random_edits, prose
from tests.support import create_dataframe, collect_sorted_rows, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def windows(text, length):
    words = text.split()
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force_components(sets, jaccard_threshold):
    labels = {node: node for node in sets}
    for left, right in combinations(sets, 2):
        if len(sets[left] & sets[right]) >= jaccard_threshold * len(
            sets[left] | sets[right]
        ):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def test_components_are_computed_in_chunks_even_for_small_graphs(
    spark, tmp_path, monkeypatch
):
    original_local_components = graph._local_components

    def compute_with_edge_limit(edges, scope):
        if len(edges) > 100:
            raise ValueError(
                f"{len(edges)} links are more than a chunk of 100 one-row batches"
            )
        return original_local_components(edges, scope)

    monkeypatch.setattr(graph, "_local_components", compute_with_edge_limit)
    nodes_df = spark.range(180).toDF("node").withColumn("group", col("node") % 20)
    members_df = nodes_df.withColumn("size", lit(1))
    sets_df = nodes_df.select("node", array("group").alias("elements"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        actual = collect_sorted_rows(
            link_within_groups(members_df, sets_df, Fraction(4, 5), 512, str(tmp_path))
        )
    assert actual == [(node, node % 20) for node in range(180)]


@pytest.mark.parametrize("block_size", [512, 16], ids=["one tile", "many tiles"])
def test_near_duplicate_groups_match_brute_force_on_skewed_data(spark, block_size):
    rng = random.Random(2)
    base_text = prose(rng, 150)
    footer = prose(rng, 40)
    texts = [apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(90)]
    texts += [f"{prose(rng, rng.randrange(2, 60))} {footer}" for _ in range(150)] + [
        prose(rng, 100)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    docs = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with settings(spark, NO_BROADCAST):
        groups_df = near_duplicate_groups(
            create_dataframe(spark, DOCS_SCHEMA, docs.items()), block_size=block_size
        )
    expected = brute_force_components(
        {doc_id: set(windows(text, 5)) for doc_id, text in docs.items()}, Fraction(4, 5)
    )
    assert dict(collect_sorted_rows(groups_df, "doc_id", "component_id")) == expected


def test_finds_cross_block_edges_in_sparse_group(spark, tmp_path):
    rng = random.Random(3)
    sets = {node: set(rng.sample(range(13), 5)) for node in range(70)}
    sets_df = spark.createDataFrame(
        [(node, list(elements)) for node, elements in sets.items()],
        "node long, elements array<long>",
    )
    members_df = sets_df.withColumns({"group": lit(1), "size": lit(5)})
    actual = dict(
        link_within_groups(
            members_df, sets_df, Fraction(2, 3), 8, str(tmp_path)
        ).collect()
    )
    assert {node: actual.get(node, node) for node in sets} == brute_force_components(
        sets, Fraction(2, 3)
    )


def test_near_duplicate_detection_uses_inclusive_threshold_and_handles_edge_cases(
    spark,
):
    rows = [
        (1, "a b c d e"),
        (2, "A\tb c d e f"),
        (3, "a b c d e f g h"),
        (4, "É"),
        (5, "é"),
        (6, "é"),
    ]
    rows += [(7, None), (8, ""), (9, " "), (None, "a b c d e"), (2, rows[1][1])]
    rows += [(10, VERY_LONG_TEXT), (11, f"x {VERY_LONG_TEXT}")]
    docs_df = create_dataframe(spark, DOCS_SCHEMA, rows).withColumns(
        {"kept": lit(0), "node": lit(0), "copy_id": lit(1)}
    )
    assert collect_sorted_rows(near_duplicate_groups(docs_df, shingle_words=2)) == [
        (None, 4, None, True),
        (1, 4, 1, True),
        *[(2, 5, 1, False)] * 2,
        (3, 7, 3, True),
        (4, 1, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
        *[(doc_id, 0, doc_id, True) for doc_id in (7, 8, 9)],
        (10, 70_001, 10, True),
        (11, 70_002, 10, False),
    ]
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=2)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
    ]


def test_match_threshold_is_binomial_quantile():
    assert [match_threshold(3, 0.5, rate) for rate in (0.01, 1 / 8, 1 / 2, 7 / 8)] == [
        1,
        1,
        2,
        3,
    ]
    assert match_threshold(128, 1.0, 1e-6) == 128


@pytest.mark.parametrize(
    "shape",
    [{}, {"crowd": 3, "shard_words": 500, "anchor_words": 2}],
    ids=["plain", "crowded"],
)
def test_repeated_passage_removal_matches_brute_force(spark, shape):
    rng = random.Random(4)
    shared_passage = prose(rng, 60)
    texts = [
        f"{prose(rng, 9)} {apply_random_edits(rng, shared_passage, rng.randrange(4))}"
        for _ in range(50)
    ]
    texts += [prose(rng, rng.randrange(80), 2) for _ in range(100)] + [
        "ha " * 40,
        "ha " * 13,
        "ha " * 12,
    ]
    docs = sorted(zip(rng.sample(range(-500, 500), len(texts)), texts))
    seen, expected = set(), []
    for doc_id, text in docs:
        duplicate_positions = {
            start + n
            for start, ngram in enumerate(windows(text, 13))
            if ngram in seen
            for n in range(13)
        }
        remaining_words = [
            word
            for position, word in enumerate(text.split())
            if position not in duplicate_positions
        ]
        expected.append(
            (
                doc_id,
                len(text.split()),
                len(duplicate_positions),
                " ".join(remaining_words),
            )
        )
        seen.update(windows(text, 13))
    with settings(spark, NO_BROADCAST):
        assert (
            collect_sorted_rows(
                remove_repeated_passages(
                    create_dataframe(spark, DOCS_SCHEMA, docs[::-1]), **shape
                )
            )
            == expected
        )


def test_repeated_passage_removal_handles_edge_cases(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c\n a b c"),
        (1, "a b c\n a b c"),
        (2, "A b c"),
        *[(3, "é a\tb c d")] * 2,
    ]
    rows += [(4, None), (5, " "), (6, VERY_LONG_TEXT), (7, f"new {VERY_LONG_TEXT}")]
    docs_df = create_dataframe(spark, DOCS_SCHEMA, rows).withColumns(
        {"start": lit(0), "n_words": lit("old")}
    )
    assert collect_sorted_rows(remove_repeated_passages(docs_df, window=3)) == [
        (None, 3, 0, "a b c"),
        *[(1, 6, 0, "a b c a b c")] * 2,
        (2, 3, 0, "A b c"),
        *[(3, 5, 3, "é d")] * 2,
        (4, 0, 0, ""),
        (5, 0, 0, ""),
        (6, 250_000, 0, VERY_LONG_TEXT),
        (7, 250_001, 250_000, "new"),
    ]
