"""End-to-end tests for the built-in jobs and the corpus pipeline."""

import inspect
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from epitally.llm import jobs, jobs_sql
from epitally.llm.frames import materialize
from epitally.llm.tables import read_corpus_table
from tests.support import assert_matches_sql, create_dataframe, collect_sorted_rows

JOBS = [
    job
    for _, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
]


@pytest.mark.parametrize("tables", ["planted_dir", "sample_dir"])
@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "near_duplicates", "repeated_passages"]
)
def test_exact_job_matches_reference_sql(request, spark, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert assert_matches_sql(
        getattr(jobs, name)(spark, data_dir), getattr(jobs_sql, name.upper()), data_dir
    )


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []


def held_out(spark, job, data_dir):
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return job(spark, data_dir).where("held_out").join(labels_df, "doc_id").toPandas()


def test_detects_toxic_documents_in_held_out_set(spark, large_sample_dir):
    eval_pdf = held_out(spark, jobs.toxicity_scores, large_sample_dir)
    assert (
        eval_pdf[eval_pdf.toxic == 1].predicted.mean() > 0.9
        and eval_pdf[eval_pdf.toxic == 0].predicted.mean() < 0.01
    )


def test_rejects_low_quality_documents_in_held_out_set(spark, sample_dir):
    eval_pdf = held_out(spark, jobs.quality_grades, sample_dir)
    assert (eval_pdf.selected == (eval_pdf.quality == 1)).mean() > 0.98


def test_low_quality_documents_are_less_similar_to_target_in_held_out_set(
    spark, large_sample_dir
):
    eval_pdf = held_out(spark, jobs.likeness_to_good_text, large_sample_dir)
    clean_scores, low_quality_scores = (
        eval_pdf[eval_pdf.quality == label].score.to_numpy() for label in (1, 0)
    )
    assert (clean_scores[:, None] < low_quality_scores).mean() > 0.95


def test_revisit_records_reference_first_page_with_same_payload(spark, planted_dir):
    revisits_df = jobs.archive_pages(spark, planted_dir).where(
        "record_type = 'revisit'"
    )
    assert collect_sorted_rows(
        revisits_df, "page_id", "refers_to", col("payload_bytes") > 0
    ) == [
        (300, 0, True),
        (303, 0, True),
        (501, 500, False),
    ]


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs_df = read_corpus_table(spark, planted_dir, "documents")
    input_rows = set(collect_sorted_rows(docs_df))
    id_counts_by_stage = []
    for stage_name, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage_fn(spark, docs_df, planted_dir), stage_name)
        assert set(rows := collect_sorted_rows(docs_df)) <= input_rows
        id_counts_by_stage.append(Counter(row[0] for row in rows))
    clean_ids = list(range(200))
    assert [sorted(id_counts.elements()) for id_counts in id_counts_by_stage[:3]] == [
        [*clean_ids, 300, 301, 302, 303, 400, 401],
        [*clean_ids, 400, 401],
        clean_ids,
    ]
    source_counts = Counter(doc_id % 4 for doc_id in id_counts_by_stage[3].elements())
    assert (
        max(id_counts_by_stage[3].values()) <= 3
        and source_counts[1] > source_counts[2] > source_counts[3]
    )

    sharded = corpus_pipeline.run(spark, planted_dir).collect()
    assert Counter(row.doc_id for row in sharded) == id_counts_by_stage[3] and {
        row.shard for row in sharded
    } == set(range(16))


def test_stages_handle_edge_cases_and_preserve_conflicting_columns(
    spark, empty_corpus_dir
):
    rows = [
        (None, "a b", None),
        (1, None, "s"),
        (2, "", None),
        *[(3, "c d", None)] * 2,
        (4, "e f " * 600_000, None),
    ]
    conflicting_cols = dict.fromkeys(
        ["row", "kept", "size", "selected", "contaminated", "epoch", "shard"],
        lit("mine"),
    )
    docs_df = create_dataframe(
        spark, "doc_id BIGINT, text STRING, source STRING", rows
    ).withColumns(conflicting_cols)
    result_dfs = [
        stage_fn(spark, docs_df, empty_corpus_dir)
        for _, stage_fn in corpus_pipeline.STAGES
    ]
    assert [
        df.where("row = 'mine' AND epoch = 'mine'").count() for df in result_dfs
    ] == [4, 6, 6, 4, 6]
    assert all(df.dtypes == docs_df.dtypes for df in result_dfs[:-1])
