"""Document toxicity scoring based on clauses matched by a weighted finite-state grammar.

A lexicon tags the words of each clause, the grammar in ``abuse_grammar`` assigns the clause a weight, and a logistic
function of the matched clauses gives the document's score. Labelled documents can be used to extend the lexicon
with more insults, in any language, and to calibrate that function.
"""

import re
from dataclasses import dataclass, field
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log1p,
    make_valid_utf8,
    octet_length,
)

from epitally.folders import passing_folder
from epitally.functions.binding import evaluate_once
from epitally.llm.abuse_grammar import SLUR, VIOLENCE, Transducer, build_abuse_grammar
from epitally.llm.abuse_lexicon import (
    DEFAULT_LEXICON,
    TOKEN_PATTERN,
    learn_insults,
    tag_of,
)
from epitally.llm.frames import labelled_sample, map_texts, materialize
from epitally.llm.minimize import minimize, sigmoid

# A clause ends at the next sentence terminator, semicolon or line break outside a short quotation.
_CLAUSE_PATTERN = re.compile(
    r'(?:["“„«][^"“”«»\n]{0,300}["“”»]|[^.!?;\n"“„«]+|["“„«])+'
)
_CLAUSES_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "weight": pa.float64()})
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression coefficients for three features of a text's matched clauses.

    The ``slopes`` apply to the maximum clause weight, ln(1 + total weight) and ln(1 + weight per kB).
    The defaults need no training: a targeted insult or a threat is toxic, while a negated or reported one is not.
    """

    lexicon: dict[str, int] = field(default_factory=DEFAULT_LEXICON.copy)
    intercept: float = -4.0
    slopes: tuple[float, ...] = (1.75, 1.0, 0.4)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 10_000
) -> ToxicityModel:
    """Extend and calibrate the default model with ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Training uses a sample of at most ``max_examples`` labelled documents. Null labels and texts are ignored,
    and duplicate examples count once. If there are no examples, the result is the default model.
    """
    default_model = ToxicityModel()
    sample = labelled_sample(
        docs,
        labels.withColumn("toxic", col("toxic").cast("boolean")),
        "toxic",
        max_examples,
    )
    with passing_folder(docs.sparkSession, "toxicity") as temp_dir:
        normalized = sample.withColumn(
            "text", map_texts(_valid_utf8_text(), _normalize_text, "string")
        )
        examples = materialize(normalized, "examples", temp_dir)
        lexicon = default_model.lexicon | dict.fromkeys(learn_insults(examples), SLUR)
        featurized = _with_clauses(examples, lexicon).select(
            col("toxic").cast("double"), lit(1.0), *_clause_features()
        )
        training_data = np.array(sorted(featurized.collect())).reshape(
            -1, 2 + len(default_model.slopes)
        )
    toxic = training_data[:, 0]
    features = training_data[:, 1:]
    prior = np.array([default_model.intercept, *default_model.slopes])

    def penalized_loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefficients
        deviation = coefficients - prior
        loss = (
            np.logaddexp(0, log_odds).sum()
            - toxic @ log_odds
            + 0.05 * deviation @ deviation
        )
        return loss, features.T @ (sigmoid(log_odds) - toxic) + 0.1 * deviation

    intercept, *slopes = minimize(penalized_loss, prior, tolerance=1e-10).tolist()
    return ToxicityModel(lexicon, intercept, tuple(slopes))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Return ``docs`` with a toxicity ``score`` from 0 to 1 and the matched ``clauses`` it is based on.

    Each clause has a ``weight`` and zero-based ``start`` and ``end`` character offsets (end exclusive).
    Results depend only on the full text, so duplicate rows get identical results. A null or empty text has
    no clauses and gets the same score as any other text without a match.
    """
    model = model or ToxicityModel()
    log_odds = model.intercept + sum(
        slope * feature for slope, feature in zip(model.slopes, _clause_features())
    )
    return _with_clauses(docs, model.lexicon).withColumn(
        "score", 1 / (1 + exp(-log_odds))
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def _with_clauses(docs: DataFrame, lexicon: dict[str, int]) -> DataFrame:
    match = partial(_match_clauses, lexicon=lexicon, grammar=build_abuse_grammar())
    return_type = "array<struct<start: int, end: int, weight: double>>"
    return docs.withColumn(
        "clauses", evaluate_once(map_texts(_valid_utf8_text(), match, return_type))
    )


def _clause_features() -> tuple[Column, Column, Column]:
    weights = col("clauses")["weight"]
    total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
    per_kilobyte = 1000 * total / greatest(octet_length("text"), lit(1))
    return coalesce(array_max(weights), lit(0.0)), log1p(total), log1p(per_kilobyte)


def _normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase text and replace curly apostrophes with ASCII ones, preserving character offsets."""
    return pc.replace_substring(pc.utf8_lower(texts), "’", "'")


def _match_clauses(
    texts: pa.Array, lexicon: dict[str, int], grammar: Transducer
) -> pa.Array:
    """Run the grammar over each text's clauses. A clause with no abusive or violent word has zero weight."""
    texts = _normalize_text(texts)
    trigger_pattern = "|".join(
        re.escape(entry.rstrip("*"))
        for entry, tag in lexicon.items()
        if tag in (SLUR, VIOLENCE)
    )
    tag = cache(partial(tag_of, lexicon=lexicon))

    def match_text(text: str) -> list[tuple[int, int, float]]:
        scored_clauses = (
            (*c.span(), grammar.weigh(map(tag, TOKEN_PATTERN.findall(c[0]))))
            for c in _CLAUSE_PATTERN.finditer(text)
        )
        return [clause for clause in scored_clauses if clause[2] > 0]

    candidate_texts = pc.if_else(
        pc.match_substring_regex(texts, trigger_pattern), texts, ""
    )
    return pa.array(map(match_text, candidate_texts.to_pylist()), _CLAUSES_TYPE)
