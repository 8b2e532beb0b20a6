"""Predefined corpus jobs. Each runs one operator on a full table in ``data_dir`` and returns row-level results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    substring_index,
    when,
)

from epitally.folders import create_scratch_folder
from epitally.llm.cross_entropy import cross_entropy_difference
from epitally.llm.decontamination import find_contamination
from epitally.llm.mixing import plan_mix
from epitally.llm.near_duplicates import near_duplicate_groups
from epitally.llm.neighbours import nearest_neighbours
from epitally.llm.quality import fit_quality_model, grade_quality
from epitally.llm.sharding import record_bytes, write_shards
from epitally.llm.substrings import remove_repeated_passages
from epitally.llm.tables import (
    GRADES,
    WELL_FORMED,
    WHOLESOME,
    held_out,
    read_corpus_table,
    source_weights,
    read_training_labels,
)
from epitally.llm.toxicity import fit_toxicity_model, score_toxicity
from epitally.llm.warc import read_warc, resolve_revisits, write_warc


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a grammar model fitted on the training labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    n_clauses = size("clauses").alias("n_clauses")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, n_clauses
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and flag documents with at least 5% overlap."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window=13, words_per_hit=20).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at Jaccard similarity >= 0.8 on 4-word shingles and mark each group's lowest id as kept."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, similarity=0.8
    )


def write_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 16 shards of similar byte size and return each document's location as read back."""
    sharded = write_shards(
        read_corpus_table(spark, data_dir, "documents"),
        create_scratch_folder(spark, "shards"),
        16,
    )
    return sharded.select(
        "doc_id",
        record_bytes().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, storing duplicate payloads as revisits, and read back the record metadata."""
    folder = create_scratch_folder(spark, "archive")
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder, min_revisit_bytes=0)
    records = resolve_revisits(
        read_warc(spark, folder),
        payload_bytes=length("payload").cast("bigint"),
        original_id=col("page_id"),
    )
    return records.select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("original_id")).alias("refers_to"),
        "file",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-gram that occurs in an earlier document and return a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def likeness_to_good_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between bigram models of ``WHOLESOME`` and of all documents."""
    in_domain_labels = read_training_labels(spark, data_dir).filter(
        col("grade") == WHOLESOME
    )
    scored = cross_entropy_difference(
        read_corpus_table(spark, data_dir, "documents"), in_domain_labels
    )
    return scored.withColumn("held_out", held_out())


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with the default source weights and return the word count sampled per document."""
    mix = plan_mix(
        read_corpus_table(spark, data_dir, "documents"),
        source_weights,
        share=1.0,
        max_epochs=3,
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade documents with a model fitted on the training labels and select those likely at least well-formed."""
    docs = read_corpus_table(spark, data_dir, "documents")
    graded = grade_quality(
        docs,
        fit_quality_model(docs, read_training_labels(spark, data_dir), len(GRADES)),
        WELL_FORMED,
    )
    return graded.select(
        "doc_id",
        held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        "selected",
    )


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for every embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)
