"""Document quality grading by ordinal regression with a cumulative logit link (McCullagh, 1980).

One weight vector over hashed text features gives each document a latent score, and ordered thresholds divide
that scale into grades: ``P(grade >= g) = sigmoid(score - threshold[g - 1])``. Unlike separate classifiers per
grade, these tail probabilities never cross, so a stricter selection is always a subset of a looser one.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from epitally.llm.arrays import (
    combine_hashes,
    from_lists,
    group_lists,
    mix64,
    to_struct,
)
from epitally.llm.frames import (
    labelled_sample,
    map_texts,
    text_bytes,
    with_struct_fields,
)
from epitally.llm.minimize import minimize, sigmoid
from epitally.llm.words import CASE_SENSITIVE, shape_hashes, split_words


@dataclass(frozen=True)
class QualityModel:
    """A weight per hash bucket, and the ascending thresholds between the grades ``0, 1, ...``."""

    weights: np.ndarray
    thresholds: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    *,
    max_examples: int = 10_000,
    n_buckets: int = 1 << 17,
    penalty: float = 0.3,
) -> QualityModel:
    """Fit a model to ``ratings`` (``doc_id``, ``grade``) by maximum likelihood with a ridge ``penalty``.

    Training uses a sample of at most ``max_examples`` rated documents. Ratings that are null or not among
    the ``n_grades`` grades are ignored, as are null texts. One featureless pseudo-example is added per grade, so
    unobserved grades keep finite thresholds, and all grades are equally likely if there are no ratings.
    """
    valid_ratings = ratings.withColumn("grade", col("grade").try_cast("int")).filter(
        col("grade").between(0, n_grades - 1)
    )
    sample = labelled_sample(docs, valid_ratings, "grade", max_examples)
    featurize = partial(_feature_lists, n_buckets=n_buckets)
    featurized = with_struct_fields(
        sample,
        map_texts(text_bytes(), featurize, "buckets array<int>, values array<float>"),
    )
    examples = featurized.select(
        xxhash64("text", "grade").alias("order"), "grade", "buckets", "values"
    ).toArrow()
    examples = examples.sort_by("order")

    (buckets, offsets), (values, _) = from_lists(examples["buckets"]), from_lists(
        examples["values"]
    )
    grades = np.concatenate([examples["grade"].to_numpy(), np.arange(n_grades)])
    rows = np.repeat(np.arange(len(examples)), np.diff(offsets))
    loss = partial(
        _penalized_loss,
        features=(rows, buckets.astype(np.intp), values),
        grades=grades,
        penalty=penalty,
    )
    grade_cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    fitted = minimize(
        loss,
        np.concatenate([np.zeros(n_buckets), np.log(grade_cdf / (1 - grade_cdf))]),
        tolerance=1e-5,
    )
    return QualityModel(fitted[:n_buckets], fitted[n_buckets:])


def grade_quality(
    docs: DataFrame, model: QualityModel, min_grade: int = 1, confidence: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, the ``tail_probability`` of ``min_grade`` or better, and ``selected`` to ``docs``.

    A document is selected if that probability is at least ``confidence``. Results depend only on the full text,
    so duplicate rows get identical results. A text that is null or has no words gets grade 0 with probability 1.
    """
    if not 0 <= min_grade <= len(model.thresholds):
        raise ValueError(
            f"The model's grades are 0 to {len(model.thresholds)}, not {min_grade}"
        )

    def grade_texts(texts: pa.Array) -> pa.Array:
        rows, buckets, values = _extract_features(texts, len(model.weights))
        scores = np.bincount(rows, model.weights[buckets] * values, len(texts))
        scores = np.where(np.bincount(rows, minlength=len(texts)) > 0, scores, -np.inf)
        tail_probs = np.column_stack(
            [np.ones(len(texts)), sigmoid(scores[:, None] - model.thresholds)]
        )
        return to_struct(
            expected_grade=tail_probs[:, 1:].sum(axis=1),
            tail_probability=tail_probs[:, min_grade],
        )

    graded = with_struct_fields(
        docs,
        map_texts(
            text_bytes(), grade_texts, "expected_grade double, tail_probability double"
        ),
    )
    return graded.withColumn("selected", col("tail_probability") >= confidence)


def select_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: int = 1, confidence: float = 0.5
) -> DataFrame:
    """Return the documents that ``grade_quality`` selects, with all their columns unchanged."""
    graded = grade_quality(
        docs.select(struct("*").alias("row"), "text"), model, min_grade, confidence
    )
    return graded.filter("selected").select("row.*")


def _penalized_loss(
    parameters: np.ndarray,
    features: tuple[np.ndarray, ...],
    grades: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the penalized negative log-likelihood and its gradient. The loss is infinite unless thresholds ascend."""
    rows, buckets, values = features
    n_grades = grades.max() + 1
    weights, thresholds = np.split(parameters, [len(parameters) - n_grades + 1])
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = np.bincount(rows, weights[buckets] * values, len(grades))
    p_at_least = sigmoid(scores - cutpoints[grades])
    p_above = sigmoid(scores - cutpoints[grades + 1])
    likelihood = p_at_least - p_above
    if (likelihood <= 0).any():
        return np.inf, parameters
    grad_lower = p_at_least * (1 - p_at_least) / likelihood
    grad_upper = -p_above * (1 - p_above) / likelihood
    grad_weights = penalty * weights - np.bincount(
        buckets, (grad_lower + grad_upper)[rows] * values, len(weights)
    )
    grad_thresholds = (
        np.bincount(grades, grad_lower)[1:] + np.bincount(grades, grad_upper)[:-1]
    )
    return penalty * weights @ weights / 2 - np.log(likelihood).sum(), np.concatenate(
        [grad_weights, grad_thresholds]
    )


def _extract_features(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (rows, buckets, values), where a value is sqrt(feature count / word count).

    Each word contributes four features: the word itself, its shape, the shape bigram with the previous word,
    and a bitmask of which of the previous four words equal it.
    """
    words = split_words(texts, CASE_SENSITIVE)
    text_idx = words.text_numbers()
    positions = np.arange(len(text_idx)) - words.offsets[text_idx]
    shape = ~shape_hashes(words.vocabulary)[words.codes]
    repeat_mask = sum(
        ((words.codes == np.roll(words.codes, lag)) & (positions >= lag)) << lag
        for lag in range(1, 5)
    )
    hashes = [
        words.hashes(),
        shape,
        combine_hashes(shape, np.roll(shape, 1) * (positions > 0)),
        mix64(repeat_mask.view(np.uint64)),
    ]
    flat_idx = np.concatenate(
        [
            text_idx * n_buckets + (feature_hashes % n_buckets).view(np.int64)
            for feature_hashes in hashes
        ]
    )
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    rows, buckets = np.divmod(flat_idx, n_buckets)
    return rows, buckets, np.sqrt(counts / words.counts[rows]).astype(np.float32)


def _feature_lists(texts: pa.Array, n_buckets: int) -> pa.Array:
    rows, buckets, values = _extract_features(texts, n_buckets)
    return to_struct(
        buckets=group_lists(buckets.astype(np.int32), rows, len(texts)),
        values=group_lists(values, rows, len(texts)),
    )
