"""Test tokenization and the FM-indexes against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm.arrays import interval_mask
from epitally.llm.fm_index import PhraseIndex, MinOwnerIndex, WaveletTree
from epitally.llm.substrings import find_repeated_spans
from epitally.llm.words import (
    CASE_SENSITIVE,
    NO_PUNCTUATION,
    iter_chunk_slices,
    split_words,
)

no_deadline = settings(deadline=None)
repetitive_texts = st.lists(
    st.lists(st.sampled_from("abc"), max_size=30), min_size=1, max_size=8
)


def tokenize_texts(texts):
    return split_words(pa.array([" ".join(text) for text in texts]), CASE_SENSITIVE)


@no_deadline
@given(
    st.lists(
        st.none() | st.text("aZ9É  \t\n\x0b\x00\x1c.,_`{", max_size=20), max_size=6
    )
)
def test_split_words_matches_regex(texts):
    for rule, pattern in (
        (CASE_SENSITIVE, rb"[^\x20\x09-\x0D]+"),
        (NO_PUNCTUATION, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        words = split_words(pa.array(["cut off", *texts], pa.string())[1:], rule)
        actual = list(
            zip(
                words.vocabulary.take(words.codes).to_pylist(),
                words.first_byte,
                words.end_byte,
            )
        )
        for text, start, end in zip(texts, words.offsets, words.offsets[1:]):
            data = (text or "").encode()
            matches = re.finditer(pattern, data.lower() if rule.fold_case else data)
            assert actual[start:end] == [(match[0], *match.span()) for match in matches]


@no_deadline
@given(st.lists(st.none() | st.text("ab", max_size=30), max_size=20))
def test_chunks_cover_each_text_once_with_bounded_size(texts):
    chunks = [
        texts[chunk_slice]
        for chunk_slice in iter_chunk_slices(pa.array(texts, pa.string()), 10)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[:-1]) <= 10 for chunk in chunks)


@no_deadline
@given(st.lists(st.integers(0, 300), min_size=1, max_size=200))
def test_wavelet_tree_ranks_match_stable_sort(symbols):
    ranks = WaveletTree(np.array(symbols)).sorted_rank(np.arange(len(symbols)))
    assert np.argsort(ranks).tolist() == np.argsort(symbols, kind="stable").tolist()


@no_deadline
@given(
    repetitive_texts,
    st.lists(st.sampled_from("abcd"), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_phrase_index_locates_all_matches_within_text_boundaries(
    texts, phrase, sample_interval
):
    words = tokenize_texts(texts)
    word_to_code = {
        word.decode(): code for code, word in enumerate(words.vocabulary.to_pylist())
    }
    index = PhraseIndex(words, sample_interval)
    codes = np.array([word_to_code.get(word, -1) for word in phrase])
    [range_start], [range_end] = index.search(
        codes, np.array([0]), np.array([len(phrase)])
    )
    assert sorted(index.locate(np.arange(range_start, range_end))) == [
        offset + start
        for offset, text in zip(words.offsets, texts)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@no_deadline
@given(
    repetitive_texts,
    st.lists(st.integers(-2, 3), min_size=8, max_size=8),
    st.integers(1, 6),
)
def test_repeated_spans_cover_windows_shared_with_lower_owner_ids(
    texts, owners, min_length
):
    words, owners, joined_texts = (
        tokenize_texts(texts),
        np.array(owners[: len(texts)]),
        ["".join(text) for text in texts],
    )
    expected = np.zeros(len(words.codes), bool)
    for offset, owner, text in zip(words.offsets, owners, joined_texts):
        lower_owner_text = " ".join(
            other_text
            for other_text, other_owner in zip(joined_texts, owners)
            if other_owner < owner
        )
        for start in range(len(text) - min_length + 1):
            expected[offset + start : offset + start + min_length] |= (
                text[start : start + min_length] in lower_owner_text
            )
    starts, ends = find_repeated_spans(
        MinOwnerIndex(words, owners), words, owners, min_length
    )
    assert interval_mask(starts, ends, len(expected)).tolist() == expected.tolist()
