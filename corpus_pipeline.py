"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from epitally.folders import passing_folder, create_scratch_folder
from epitally.llm.decontamination import drop_contaminated
from epitally.llm.frames import materialize
from epitally.llm.mixing import plan_mix
from epitally.llm.near_duplicates import drop_near_duplicates
from epitally.llm.quality import fit_quality_model, select_by_quality
from epitally.llm.sharding import assign_shards, rebalance
from epitally.llm.tables import (
    GRADES,
    WELL_FORMED,
    read_corpus_table,
    source_weights,
    read_training_labels,
)

N_SHARDS = 16


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty documents and those that are more likely than not to be low quality.

    If there are no training labels, all non-empty documents are kept.
    """
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir), len(GRADES))
    return select_by_quality(docs, model, WELL_FORMED)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster.

    Empty documents and documents with a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from the benchmark.

    All other documents, including empty ones, pass through unchanged.
    """
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=13, words_per_hit=20
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to its current word count, using the standard source weights and up to three epochs.

    A null source is treated as its own source. Empty documents are never sampled.
    """
    rows = docs.select(struct("*").alias("row"), "doc_id", "source")
    return (
        plan_mix(docs, source_weights, share=1.0, max_epochs=3)
        .apply(rows)
        .select("row.*")
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a ``virtual_slot``, a ``shard`` and a ``position`` in that shard."""
    return assign_shards(
        docs, rebalance(docs, create_scratch_folder(spark, "slots"), N_SHARDS)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with passing_folder(spark, "pipeline") as folder:
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), name, folder)
        return materialize(final_stage(spark, docs, sf_dir), final_name)
