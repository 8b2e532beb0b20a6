"""Group near-duplicate documents using an inverted-index join on their MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is indexed by the (coordinate, value) pairs of its signature. Two documents that collide
   in ``m`` of ``k`` posting lists must share one of the ``k - m + 1`` shortest lists of each (prefix filtering).
3. Only prefix lists are merged. The long lists are skipped, and a candidate's collisions in them are counted
   from its own postings (the divide-and-skip merge of Li, Lu and Lu, 2008). Pairs need at least ``m`` collisions.
4. Documents connected by these candidate pairs are verified on their full shingle sets. Only verified pairs are linked.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    first,
    greatest,
    lit,
    row_number,
    size,
    transform,
    when,
)

from epitally.folders import passing_folder
from epitally.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    mix64,
    to_lists,
    to_struct,
)
from epitally.llm.frames import (
    hint_shuffle_hash,
    doc_id,
    map_texts,
    materialize,
    materialize_ids,
    text_bytes,
    with_struct_fields,
)
from epitally.llm.linking import link_within_groups
from epitally.llm.words import LOWER_CASE, split_words
from epitally.operators.skew import join_skewed


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    coordinates: int = 128,
    miss_rate: float = 1e-6,
    block_size: int = 512,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row of ``docs``.

    Text is lower-cased (A-Z only) and split on ASCII whitespace. A document's shingle set holds the 64-bit hashes
    of its n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Documents are linked if the
    Jaccard similarity of their sets is at least ``similarity``. ``component_id`` is the smallest id in the
    connected component, and ``kept`` marks that document. The signature filter's false negative rate is at most
    ``miss_rate`` for a pair exactly at the threshold, and far lower for more similar pairs.

    Null or blank text has no shingles and is never linked. Rows with a null id are not linked either, and are kept
    with a null component. Rows that share an id are treated as copies of one document and get the same result.
    """
    threshold = Fraction(str(similarity))
    texts = docs.select(doc_id(), text_bytes())
    sketch_fn = partial(
        _compute_minhash_sketches, shingle_words=shingle_words, coordinates=coordinates
    )
    schema = "n_shingles bigint, fingerprint binary, signature array<int>"
    with passing_folder(docs.sparkSession, "signatures") as folder:
        sketches = materialize(
            with_struct_fields(texts, map_texts(col("text"), sketch_fn, schema)).drop(
                "text"
            ),
            "sketches",
            folder,
        )
        representatives = sketches.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        ).groupBy("fingerprint")
        representatives = representatives.agg(
            F.min("doc_id").alias("node"), first("signature").alias("signature")
        )
        representatives = materialize(representatives, "representatives", folder)

        min_matches = match_threshold(coordinates, similarity, miss_rate)
        clusters = _find_candidate_clusters(
            representatives, coordinates, min_matches, block_size, folder
        )
        shingles = map_texts(
            col("text"),
            partial(_shingle_lists, shingle_words=shingle_words),
            "array<bigint>",
        )
        sets = texts.withColumnRenamed("doc_id", "node").join(
            hint_shuffle_hash(clusters), "node"
        )
        sets = sets.select(
            col("component").alias("group"), "node", shingles.alias("elements")
        )
        sets = materialize(
            sets.withColumn("size", size("elements")), "sets", folder
        ).filter("size > 0")
        members = _prune_candidates(sets, threshold, block_size, folder)
        components = link_within_groups(
            members, sets.select("node", "elements"), threshold, block_size, folder
        )

        min_doc_id = coalesce("component", "node").alias("lowest")
        component_lookup = materialize_ids(
            representatives.join(components, "node", "left").select(
                "fingerprint", min_doc_id
            ),
            "classes",
            folder,
        )
        labelled = join_skewed(
            sketches.drop("signature"), component_lookup, ["fingerprint"], ["doc_id"]
        )
        component = when(col("doc_id").isNotNull(), coalesce("lowest", "doc_id")).alias(
            "component_id"
        )
        groups = materialize_ids(
            labelled.select("doc_id", "n_shingles", component), "duplicates"
        )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Drop the rows of ``docs`` that ``near_duplicate_groups`` marks as duplicates, leaving all columns unchanged."""
    duplicates = (
        near_duplicate_groups(docs, **options)
        .filter(~col("kept"))
        .select(col("doc_id").alias("copy_id"))
    )
    return docs.join(
        hint_shuffle_hash(duplicates),
        docs["doc_id"] == duplicates["copy_id"],
        "left_anti",
    )


def match_threshold(coordinates: int, similarity: float, miss_rate: float) -> int:
    """Return the highest collision threshold whose false negative rate at ``similarity`` is within ``miss_rate``."""
    binomial_pmf = (
        math.comb(coordinates, hits)
        * similarity**hits
        * (1 - similarity) ** (coordinates - hits)
        for hits in range(coordinates)
    )
    return max(1, sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf)))


def _find_candidate_clusters(
    signatures: DataFrame,
    coordinates: int,
    min_matches: int,
    block_size: int,
    folder: str,
) -> DataFrame:
    """Return the connected components of nodes whose signatures agree in at least ``min_matches`` coordinates."""
    keys = transform(
        "signature",
        lambda value, coordinate: value.cast("bigint") * coordinates + coordinate,
    )
    postings = signatures.select("node", explode_outer(keys).alias("group"))
    list_lengths = (
        postings.groupBy("group").agg(count("*").alias("length")).filter("length > 1")
    )
    # Singleton posting lists are a document's shortest: they count towards its prefix but need no merging.
    longest_first = Window.partitionBy("node").orderBy(desc("length"), "group")
    prefixes = (
        join_skewed(
            postings,
            materialize_ids(list_lengths, "lengths", folder),
            ["group"],
            ["node"],
            "inner",
        )
        .withColumn("from_longest", row_number().over(longest_first))
        .filter(col("from_longest") >= min_matches)
    )
    members = materialize_ids(
        prefixes.select("group", "node", lit(coordinates).alias("size")),
        "prefixes",
        folder,
    )
    key_sets = signatures.select("node", keys.alias("elements"))
    return link_within_groups(
        members,
        key_sets,
        Fraction(min_matches, 2 * coordinates - min_matches),
        block_size,
        folder,
    )


def _prune_candidates(
    sets: DataFrame, similarity: Fraction, block_size: int, folder: str
) -> DataFrame:
    """Return cluster members, pruning those in large clusters that cannot reach the similarity threshold.

    Shingles unique to one member count towards every union but no intersection, which bounds its Jaccard similarity.
    This prunes most heavily edited copies of a text, which would otherwise each be compared with all other members.
    """
    large_clusters = sets.groupBy("group").agg(
        count("*").alias("n"), F.min("size").alias("smallest")
    )
    large_clusters = materialize_ids(
        large_clusters.filter(col("n") > block_size), "large", folder
    )
    members = sets.select("group", "node", "size")
    if large_clusters.isEmpty():
        return members
    singleton_counts = (
        join_skewed(sets, large_clusters, ["group"], ["node"], "inner")
        .select("group", "smallest", "node", explode("elements").alias("element"))
        .groupBy("group", "smallest", "element")
        .agg(count("*").alias("n"), F.min("node").alias("node"))
        .filter("n = 1")
        .groupBy("node", "smallest")
        .agg(count("*").alias("private"))
    )
    max_overlap = col("size") - col("private")
    min_union = col("private") + greatest(max_overlap, "smallest")
    below_threshold = (
        max_overlap * similarity.denominator < min_union * similarity.numerator
    )
    candidates = members.join(singleton_counts, "node", "left").filter(
        ~coalesce(below_threshold, lit(False))
    )
    return materialize_ids(candidates.select(*members.columns), "able", folder)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a ragged array of values and offsets."""
    words = split_words(texts, LOWER_CASE)
    starts, shingle_counts = words.windows(shingle_words, keep_short=True)
    shingles = words.gram_hashes(shingle_words)[starts]
    for text_shingles in np.split(shingles, np.cumsum(shingle_counts)):
        text_shingles.sort()
    text_ids = np.repeat(np.arange(len(texts)), shingle_counts)
    distinct_mask = run_start_mask(shingles) | run_start_mask(text_ids)
    return shingles[distinct_mask], lengths_to_offsets(
        np.bincount(text_ids[distinct_mask], minlength=len(texts))
    )


def _shingle_lists(texts: pa.Array, shingle_words: int) -> pa.Array:
    shingles, offsets = _shingle_sets(texts, shingle_words)
    return to_lists(shingles.view(np.int64), offsets)


def _compute_minhash_sketches(
    texts: pa.Array, shingle_words: int, coordinates: int
) -> pa.Array:
    """Compute the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
    shingles, offsets = _shingle_sets(texts, shingle_words)
    sizes = np.diff(offsets)
    minima = np.zeros((coordinates, len(texts)), np.uint64)
    permuted = np.empty_like(shingles)
    # Multiplying by an odd number permutes the 64-bit hashes.
    for minimum, factor in zip(
        minima, mix64(np.arange(1, coordinates + 1, dtype=np.uint64)) | 1
    ):
        minimum[sizes > 0] = np.minimum.reduceat(
            np.multiply(shingles, factor, out=permuted), offsets[:-1][sizes > 0]
        )
    values = mix64(minima.T.ravel()).astype(np.int32)
    fingerprints = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    return to_struct(
        n_shingles=sizes,
        fingerprint=pa.array(fingerprints, pa.binary()),
        signature=to_lists(values, np.arange(len(texts) + 1) * coordinates),
    )
