"""Vectorized word tokenization that operates on UTF-8 bytes without creating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from epitally.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_lists,
    whole,
)

# Bytes of text a task tokenizes at once; memory use is about 50 times this. A longer text is processed in one piece.
CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenizerRule:
    """Tokenizer settings: split on ``separators``, after lowercasing A-Z if ``fold_case`` is set."""

    separators: bytes
    fold_case: bool


_WHITE_SPACE = b" \t\n\v\f\r"
CASE_SENSITIVE = TokenizerRule(_WHITE_SPACE, fold_case=False)
LOWER_CASE = TokenizerRule(_WHITE_SPACE, fold_case=True)
NO_PUNCTUATION = TokenizerRule(
    bytes(code for code in range(128) if not chr(code).isalnum()), fold_case=True
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts. Text ``i`` spans positions ``offsets[i]:offsets[i + 1]``.

    ``codes`` index into ``vocabulary``. ``first_byte`` and ``end_byte`` are each word's byte offsets within its text.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray
    first_byte: np.ndarray
    end_byte: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]

    def gram_hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each word, truncated at the end of its text."""
        ngram_hashes = word_hashes = self.hashes()
        words_remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(
            len(word_hashes)
        )
        for shift in range(1, length):
            ngram_hashes = np.where(
                words_remaining > shift,
                combine_hashes(ngram_hashes, np.roll(word_hashes, -shift)),
                ngram_hashes,
            )
        return ngram_hashes

    def windows(
        self, length: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each sliding window of ``length`` words, and the number of windows per text.

        With ``keep_short``, a non-empty text shorter than ``length`` counts as one window.
        """
        window_counts = np.maximum(
            self.counts - length + 1, np.minimum(self.counts, int(keep_short))
        )
        return concat_ranges(self.offsets[:-1], window_counts), window_counts

    def joined(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Split the words at ``positions`` into groups of ``lengths`` and join each group with single spaces."""
        word_groups = to_lists(
            self.vocabulary.take(self.codes[positions]), lengths_to_offsets(lengths)
        )
        return pc.binary_join(word_groups, pa.scalar(b" "))


def split_words(
    texts: pa.Array | pa.ChunkedArray, rule: TokenizerRule
) -> TokenizedTexts:
    """Tokenize ``texts`` into words. Null texts produce no words."""
    data, byte_offsets = to_bytes(texts)
    if rule.fold_case:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    word_byte_table = bytes(code not in rule.separators for code in range(256))
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = from_bytes(
        data.compress(in_word), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, byte_offsets)
    text_start = np.repeat(byte_offsets[:-1], np.diff(word_offsets))
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        word_offsets,
        starts - text_start,
        ends - text_start,
    )


def to_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a flat byte array and offsets, treating nulls as empty."""
    texts = whole(texts).cast(pa.binary()).fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    joined = pc.binary_join(to_lists(texts, np.array([0, len(texts)])), pa.scalar(b""))
    return np.frombuffer(joined[0].as_py(), np.uint8), offsets


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat byte array and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def shape_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape, collapsing runs of the same character class: "Hello!!" becomes "Aa!"."""
    char_classes = np.arange(256, dtype=np.uint8)
    for first, last in (b"az", b"AZ", b"09"):
        char_classes[first : last + 1] = first
    char_classes[128:] = ord("a")
    data, offsets = to_bytes(vocabulary)
    data = char_classes[data]
    is_run_start = run_start_mask(data)
    is_run_start[offsets[:-1]] = True
    shapes = from_bytes(
        data[is_run_start], lengths_to_offsets(is_run_start)[offsets]
    ).dictionary_encode()
    return hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, each holding at most ``chunk_bytes`` excluding its last text."""
    start_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    split_indices = np.flatnonzero(run_start_mask(start_offsets // chunk_bytes))[
        1:
    ].tolist()
    return map(slice, [0, *split_indices], [*split_indices, len(texts)])
