import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from epitally.llm.mixing import capped_targets, plan_mix, shard_quotas
from epitally.llm.sharding import assign_shards, read_slot_map, rebalance, write_shards
from tests.llm.corpus import VERY_LONG_TEXT, prose
from tests.support import create_dataframe, collect_sorted_rows

SOURCED_DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    sources = ["hot"] * 700 + ["mid"] * 250 + [None] * 40 + ["unused"] * 10
    return create_dataframe(
        spark,
        SOURCED_DOCS_SCHEMA,
        [
            (doc_id, prose(rng, rng.randrange(1, 40)), source)
            for doc_id, source in enumerate(sources)
        ],
    )


def test_excess_from_capped_sources_is_redistributed():
    assert capped_targets([10, 100, 890, 0], [5, 2, 1, 5], 1.0, 3) == [30, 300, 670, 0]
    assert capped_targets([10, 90], [1, 0], 2.0, 3) == [30, 0]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 500), min_size=1, max_size=6),
    st.integers(1, 20),
    st.integers(0, 99),
)
def test_shard_ranges_are_disjoint_and_cover_all_quotas(quotas, n_shards, seed):
    allocated = np.zeros(len(quotas), int)
    shard_totals = []
    for shard in range(n_shards):
        offsets, counts = shard_quotas(np.array(quotas), n_shards, shard, seed)
        assert (offsets == allocated).all()
        allocated += counts
        shard_totals.append(counts.sum())
    assert allocated.tolist() == quotas and max(shard_totals) - min(shard_totals) <= 1


def test_shard_quotas_follow_hypergeometric_distribution():
    counts = [
        shard_quotas(np.array([300, 700]), 5, 3, seed)[1][0] for seed in range(1_500)
    ]
    assert np.mean(counts) == pytest.approx(60, abs=0.6)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.12)


def test_mix_meets_targets_with_whole_documents_in_balanced_shards(docs):
    weights = {"hot": 1, "mid": 2, None: 5}
    size_options = {"block_words": 32, "shard_words": 4_000}
    mix = plan_mix(docs, weights, **size_options)
    usage_pdf = mix.usage().toPandas().fillna({"source": "none"})
    assert usage_pdf.groupby("source").target.max().sum() == pytest.approx(
        usage_pdf["size"].sum()
    )
    for source, group in usage_pdf.groupby("source"):
        assert abs(group.taken.sum() - group.target.max()) <= group["size"].max() / 2
        assert (
            set(group.taken / group["size"])
            == {"hot": {0, 1}, "mid": {2, 3}, "none": {3}, "unused": {0}}[source]
        )

    mixed_pdf = mix.apply(docs).toPandas()
    assert Counter(mixed_pdf.doc_id) == +Counter(
        dict(zip(usage_pdf.doc_id, usage_pdf.taken // usage_pdf["size"]))
    )
    for _, shard in mixed_pdf.groupby("shard"):
        assert (
            shard.sort_key.is_monotonic_increasing
            and shard.source.nunique(dropna=False) == 3
        )
        assert shard.text.str.split().map(len).sum() == pytest.approx(
            usage_pdf.taken.sum() / mix.n_shards, rel=0.15
        )
    assert collect_sorted_rows(
        plan_mix(docs.repartition(7), weights, **size_options).draws
    ) == collect_sorted_rows(mix.draws)
    assert collect_sorted_rows(
        plan_mix(docs, weights, seed=1, **size_options).draws
    ) != collect_sorted_rows(mix.draws)


def test_mixing_handles_edge_cases(spark):
    rows = [
        (None, "a b", None),
        (1, None, None),
        (2, "", "bare"),
        *[(3, "a", None)] * 2,
        (4, VERY_LONG_TEXT, None),
    ]
    edge_case_df = create_dataframe(spark, SOURCED_DOCS_SCHEMA, rows).withColumns(
        {"draw": lit(7), "shard": lit("old"), "size": lit(0)}
    )
    mixed_df = plan_mix(edge_case_df, {None: 1, "bare": 1}, share=2).apply(edge_case_df)
    assert collect_sorted_rows(mixed_df, "doc_id", "draw", "shard") == [
        (doc_id, 7, 0) for doc_id in (None, None, 3, 3, 3, 3, 4, 4)
    ]


def bytes_per_shard(slot_map):
    return np.bincount(slot_map.shards, slot_map.n_bytes, slot_map.n_shards)


def test_shards_are_balanced_with_contiguous_positions(docs, tmp_path):
    sharded_df = write_shards(docs, str(tmp_path), 6)
    assert collect_sorted_rows(sharded_df, *docs.columns) == collect_sorted_rows(docs)
    shards = sharded_df.toPandas().groupby("shard")
    sizes = [(shard.text.str.len() + 1).sum() for _, shard in shards]
    assert len(sizes) == 6 and max(sizes) < 1.01 * min(sizes)
    assert all(sorted(shard.position) == list(range(len(shard))) for _, shard in shards)
    small_parts_df = assign_shards(
        docs.repartition(5),
        read_slot_map(docs.sparkSession, str(tmp_path)),
        part_bytes=999,
    )
    assert collect_sorted_rows(
        small_parts_df, *sharded_df.columns
    ) == collect_sorted_rows(sharded_df)


def test_rebalance_updates_slot_map_and_retains_previous_versions(
    spark, docs, tmp_path
):
    output_dir = str(tmp_path)
    initial, unchanged, scaled_up, scaled_down = (
        rebalance(docs, output_dir, n_shards) for n_shards in (4, 4, 5, 3)
    )
    assert (unchanged.shards == initial.shards).all()
    assert set(scaled_up.shards[scaled_up.shards != initial.shards]) == {4}
    assert (scaled_down.shards == scaled_up.shards)[scaled_up.shards < 3].all()
    for version, slot_map in enumerate(
        (initial, unchanged, scaled_up, scaled_down), start=1
    ):
        assert (
            np.ptp(bytes_per_shard(slot_map)) <= 0.01 * bytes_per_shard(slot_map).mean()
        )
        assert (
            read_slot_map(spark, output_dir, version).shards == slot_map.shards
        ).all()


def test_sharding_handles_edge_cases(spark, tmp_path):
    rows = [
        (None, "a", None),
        (1, None, None),
        (2, "", None),
        *[(3, "é", None)] * 2,
        (4, VERY_LONG_TEXT, None),
    ]
    edge_case_df = create_dataframe(spark, SOURCED_DOCS_SCHEMA, rows).withColumns(
        {"place": lit(7), "part": lit(8), "Shard": lit("old")}
    )
    sharded_df = write_shards(edge_case_df, str(tmp_path), 2)
    assert collect_sorted_rows(sharded_df, "shard", "position", "place", "part") == [
        (0, 0, 7, 8),
        *[(1, n, 7, 8) for n in range(5)],
    ]
    assert bytes_per_shard(read_slot_map(spark, str(tmp_path))).tolist() == [
        len(VERY_LONG_TEXT) + 1,
        10,
    ]
