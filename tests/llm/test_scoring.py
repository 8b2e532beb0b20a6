"""Tests for toxicity, quality and language-model scoring. All insults and threats are synthetic test data."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from epitally.llm import quality
from epitally.llm.abuse_lexicon import DEFAULT_LEXICON
from epitally.llm.cross_entropy import UNKNOWN_CLASSES, cross_entropy_difference
from epitally.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.corpus import DOCS_SCHEMA, VERY_LONG_TEXT, junk, prose
from tests.support import assert_same_rows, create_dataframe, collect_sorted_rows

CLAUSE_WEIGHTS = {
    "What an idiot": 1.0,
    "YOU are a stupid idiot": 2.0,
    "They are clowns": 1.5,
    "You are not an idiot": 0.25,
    "You aren’t stupid": 0.25,
    'The note read "Go away. You idiot!" in red': 0.25,
    "She said you are a moron": 0.25,
    "I will kill you": 3.0,
    "Kill yourself": 3.0,
    "I would never hurt you": 0.75,
    "We must kill the process": 0.0,
    "Smoking can kill you": 0.0,
    "Thank you. A trashcan stood there": 0.0,
}


def test_clause_weights_depend_on_grammatical_context(spark):
    scored = score_toxicity(
        create_dataframe(spark, DOCS_SCHEMA, enumerate(CLAUSE_WEIGHTS))
    ).collect()
    assert {
        row.text: sum(clause.weight for clause in row.clauses) for row in scored
    } == CLAUSE_WEIGHTS
    assert all((row.score >= 0.5) == (CLAUSE_WEIGHTS[row.text] >= 1) for row in scored)


def test_toxicity_scopes_cues_to_clause_and_scans_full_text(spark):
    rows = [
        (1, "İt is not; you idiot. Bye"),
        (2, f"{VERY_LONG_TEXT}. I will shoot you"),
        (3, None),
        *[(None, "")] * 2,
    ]
    docs = create_dataframe(spark, DOCS_SCHEMA, rows).withColumns(
        {"score": lit("old"), "Clauses": lit(0)}
    )
    actual = collect_sorted_rows(
        score_toxicity(docs), "doc_id", "clauses", col("score") >= 0.5
    )
    assert actual == [
        *[(None, [], False)] * 2,
        (1, [(10, 20, 2.0)], True),
        (2, [(len(VERY_LONG_TEXT) + 1, len(rows[1][1]), 3.0)], True),
        (3, [], False),
    ]


def test_learns_new_insult_but_not_other_words_in_near_duplicates(spark):
    rng = random.Random(5)

    def add_insults(text):
        return f"{text} zorg{rng.choice('aeiou')} w1 w2 zorg{rng.choice('bcdfg')}"

    rows = [
        (doc_id, add_insults(prose(rng, 30)) if doc_id % 9 == 0 else prose(rng, 30))
        for doc_id in range(400)
    ]
    rows += [(9 * i, add_insults(f"lovely weather w{i}")) for i in range(100, 130)]
    labels = [(doc_id, int(doc_id % 9 == 0)) for doc_id, _ in rows if doc_id >= 100] + [
        (1, None),
        (None, 1),
    ]
    docs = create_dataframe(spark, DOCS_SCHEMA, [*rows, (-1, "lovely weather")])
    model = fit_toxicity_model(
        docs, create_dataframe(spark, "doc_id BIGINT, toxic INT", labels)
    )
    assert model.lexicon.keys() - DEFAULT_LEXICON.keys() == {"zorg*"}
    assert all(
        (row.score >= 0.5) == (row.doc_id % 9 == 0)
        for row in score_toxicity(docs, model).collect()
    )


def test_learns_rare_insult_despite_many_long_near_duplicates(spark):
    # All words are synthetic, including the insults "zorg..." and "blarf...".
    rng = random.Random(9)
    long_text = " ".join("".join(rng.choices("fghjkpqx", k=10)) for _ in range(1_400))
    toxic_texts = [f"{long_text} zorga zorgb w{i}" for i in range(300)]
    toxic_texts += [
        f"{prose(rng, 30)} {stem}a {stem}o"
        for stem in ("zorg", "blarf")
        for _ in range(20)
    ]
    texts = toxic_texts + [prose(rng, 30) for _ in range(700)]
    labels = create_dataframe(
        spark,
        "doc_id BIGINT, toxic INT",
        [(i, int(i < len(toxic_texts))) for i in range(len(texts))],
    )
    model = fit_toxicity_model(
        create_dataframe(spark, DOCS_SCHEMA, enumerate(texts)), labels
    )
    assert model.lexicon.keys() - DEFAULT_LEXICON.keys() == {"zorg*", "blarf*"}
    held_out_docs = create_dataframe(
        spark, DOCS_SCHEMA, enumerate([f"{prose(rng, 30)} blarfi blarfu", long_text])
    )
    assert collect_sorted_rows(
        score_toxicity(held_out_docs, model), "doc_id", col("score") >= 0.5
    ) == [(0, True), (1, False)]


def test_models_fall_back_to_defaults_without_labels(spark):
    docs = create_dataframe(spark, DOCS_SCHEMA, [(1, "a")])
    labels = create_dataframe(spark, "doc_id BIGINT, toxic INT, grade INT", [])
    assert fit_toxicity_model(docs, labels) == ToxicityModel()
    [row] = quality.grade_quality(
        docs, quality.fit_quality_model(docs, labels, 4)
    ).collect()
    assert (row.expected_grade, row.tail_probability) == pytest.approx((1.5, 0.75))


@pytest.fixture(scope="module")
def graded(spark):
    """Return three-part documents and a fitted quality model. The grade (doc_id % 4) counts the non-junk parts."""
    rng = random.Random(6)
    texts = [
        " ".join((prose if part < doc_id % 4 else junk)(rng, 40) for part in range(3))
        for doc_id in range(800)
    ]
    docs = create_dataframe(spark, DOCS_SCHEMA, enumerate(texts))
    labels = [(doc_id, doc_id % 4) for doc_id in range(600)] + [
        (600, None),
        (601, 17),
        (None, 0),
    ]
    return docs, quality.fit_quality_model(
        docs,
        create_dataframe(spark, "doc_id BIGINT, grade INT", labels),
        4,
        max_examples=500,
    )


def test_quality_model_predicts_held_out_grades(graded):
    docs, model = graded
    rows = quality.grade_quality(
        docs.filter("doc_id >= 600"), model, min_grade=2
    ).collect()
    assert (np.diff(model.thresholds) > 0).all()
    assert np.mean([round(row.expected_grade) == row.doc_id % 4 for row in rows]) > 0.9
    assert np.mean([row.selected == (row.doc_id % 4 >= 2) for row in rows]) > 0.95


def test_quality_grading_handles_edge_cases(spark, graded):
    good_text = prose(random.Random(7), 100)
    rows = [
        (None, good_text),
        (1, None),
        (2, " "),
        *[(3, good_text)] * 2,
        (4, f"{good_text} " * 5_000),
    ]
    docs = create_dataframe(spark, DOCS_SCHEMA, rows).withColumns(
        {"selected": lit("mine"), "fields": lit(1)}
    )
    assert (
        collect_sorted_rows(
            quality.grade_quality(docs.filter("doc_id < 3"), graded[1]),
            "expected_grade",
        )
        == [(0.0,)] * 2
    )
    selected_docs = quality.select_by_quality(docs, graded[1])
    assert collect_sorted_rows(selected_docs, "doc_id", "selected", "fields") == [
        (doc_id, "mine", 1) for doc_id in (None, 3, 3, 4)
    ]


def shape(word):
    return "?" + re.sub("[0-9]+", "0", re.sub("[a-z]+", "a", word))


def brute_force_losses(docs, target_ids, order, prior):
    words = {doc_id: text.lower().split() for doc_id, text in docs.items()}
    doc_freq = Counter(word for doc_id in target_ids for word in set(words[doc_id]))
    vocabulary = {word for word, count in doc_freq.items() if count >= 2}
    tokens = {
        doc_id: [word if word in vocabulary else shape(word) for word in seq]
        for doc_id, seq in words.items()
    }
    padded = {doc_id: ["<>"] * order + seq + ["<>"] for doc_id, seq in tokens.items()}
    ngrams = {
        doc_id: [seq[end - order : end] for end in range(order + 1, len(seq) + 1)]
        for doc_id, seq in padded.items()
    }

    def compute_loss(doc_id, train_ids, target_size):
        train_ngrams = [
            ngram
            for other_id in train_ids
            if other_id != doc_id
            for ngram in ngrams[other_id]
        ]
        ngram_counts = Counter(
            tuple(ngram[start:]) for ngram in train_ngrams for start in range(order)
        )
        context_counts = Counter(
            tuple(ngram[start:-1]) for ngram in train_ngrams for start in range(order)
        )
        scale, bits = target_size / len(train_ngrams), 0
        for ngram in ngrams[doc_id]:
            prob = (scale * ngram_counts[tuple(ngram[-1:])] + 1) / (
                target_size + len(vocabulary) + UNKNOWN_CLASSES + 1
            )
            for n in range(2, order + 1):
                suffix = tuple(ngram[-n:])
                prob = (scale * ngram_counts[suffix] + prior * prob) / (
                    scale * context_counts[suffix[:-1]] + prior
                )
            bits -= math.log2(prob)
        return bits / len(ngrams[doc_id])

    for doc_id in docs:
        target_size = sum(
            len(ngrams[other_id]) for other_id in target_ids if other_id != doc_id
        )
        target_loss = compute_loss(doc_id, target_ids, target_size)
        background_loss = compute_loss(doc_id, docs, target_size)
        yield doc_id, len(
            ngrams[doc_id]
        ), target_loss, background_loss, target_loss - background_loss


@pytest.mark.parametrize("order, max_fan_out", [(1, 3), (2, 2), (3, 100)])
def test_cross_entropy_matches_in_memory_reference(spark, order, max_fan_out):
    rng = random.Random(8)
    docs = {
        doc_id: prose(rng, rng.randrange(1, 25), 6 if doc_id < 20 else 30)
        for doc_id in range(50)
    }
    docs[50] = "W1 w1 odd! x9"
    targets = create_dataframe(
        spark, "doc_id BIGINT", [(doc_id,) for doc_id in (*range(12), 3, 25, 777, None)]
    )
    options = {"order": order, "prior": 5, "max_fan_out": max_fan_out}
    scored = collect_sorted_rows(
        cross_entropy_difference(
            create_dataframe(spark, DOCS_SCHEMA, docs.items()), targets, **options
        )
    )
    assert_same_rows(scored, brute_force_losses(docs, [*range(12), 25], order, 5))
    assert (
        np.mean([row[-1] for row in scored[12:20]])
        < 0
        < np.mean([row[-1] for row in scored[30:50]])
    )


def test_ngram_counts_above_255_are_exact(spark):
    docs = {
        doc_id: "a b " * repeats + "a c"
        for doc_id, repeats in enumerate([1, 254, 255, 256, 700, 3])
    }
    scored = cross_entropy_difference(
        create_dataframe(spark, DOCS_SCHEMA, docs.items()),
        spark.range(1, 5).toDF("doc_id"),
        prior=5,
    )
    assert_same_rows(
        collect_sorted_rows(scored), brute_force_losses(docs, range(1, 5), 2, 5)
    )


def test_cross_entropy_handles_edge_cases(spark):
    rows = [(None, "a b"), (1, None), (2, "\n"), *[(3, "a b")] * 2, (4, VERY_LONG_TEXT)]
    docs = create_dataframe(spark, DOCS_SCHEMA, rows).withColumns(
        {"block": lit("x"), "score": lit(1)}
    )
    assert collect_sorted_rows(
        cross_entropy_difference(docs, docs.limit(0)), "doc_id", "n_tokens", "score"
    ) == [
        (None, 3, 0.0),
        (1, 0, None),
        (2, 0, None),
        *[(3, 3, 0.0)] * 2,
        (4, 250_001, 0.0),
    ]
