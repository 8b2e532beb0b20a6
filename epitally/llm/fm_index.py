"""Word-level FM-indexes over one shard of texts (Ferragina and Manzini, 2000).

Index rows are the shard's suffixes in sorted order, so the occurrences of a phrase form a contiguous row
range. Backward search finds that range one word at a time, last word first, using rank queries on the
Burrows-Wheeler transform. All methods are vectorized over arrays of queries.
"""

import numpy as np

from epitally.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from epitally.llm.words import TokenizedTexts

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & _LOW_BIT_MASKS[positions & 63]
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit position (Claude and Navarro, 2012).

    Levels partition on the least significant bit first, so the leaves are sorted by symbol. A traversal therefore
    yields the number of smaller symbols plus the symbol's own rank: the LF mapping used by backward search.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            is_set = symbols & (1 << level) != 0
            left = symbols.compress(~is_set)
            self._levels.append((BitVector(is_set), len(left)))
            symbols = np.concatenate([left, symbols.compress(is_set)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each query symbol, count all smaller stored symbols plus the equal ones before its position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, (bits, n_left) in enumerate(self._levels):
            goes_right = (
                bits[positions] if symbols is None else symbols & (1 << level) != 0
            )
            n_ones = bits.rank(positions)
            n_zeros = positions - n_ones
            positions = n_zeros + goes_right * (n_left + n_ones - n_zeros)
        return positions


class FMIndex:
    """An FM-index supporting backward search. Symbol 0 terminates each text; a word's symbol is its code plus one."""

    def __init__(self, symbols: np.ndarray, suffix_array: np.ndarray):
        self.n_rows = len(suffix_array)
        self._transform = WaveletTree(symbols[suffix_array - 1])

    def all_rows(self, n_phrases: int) -> np.ndarray:
        """Return the full row range for each of ``n_phrases`` empty phrases, with shape ``(2, n_phrases)``."""
        return np.repeat([[0], [self.n_rows]], n_phrases, axis=1)

    def prepend(self, codes: np.ndarray, row_ranges: np.ndarray) -> np.ndarray:
        """Run one backward search step, returning the row ranges after prepending a word to each phrase."""
        return self._transform.sorted_rank(row_ranges, codes + 1)


class PhraseIndex(FMIndex):
    """Locates phrase occurrences using a suffix array sampled at every ``sample_every``-th word of each text."""

    def __init__(self, words: TokenizedTexts, sample_every: int = 16):
        symbols, suffix_array = _build_suffix_array(words)
        super().__init__(symbols, suffix_array)
        positions_in_text = concat_ranges(np.zeros_like(words.counts), words.counts + 1)
        is_sampled = (positions_in_text % sample_every == 0)[suffix_array]
        self._sampled = BitVector(is_sampled)
        self._samples = concat_ranges(words.offsets[:-1], words.counts + 1)[
            suffix_array[is_sampled]
        ]

    def search(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open row range of each phrase ``codes[start : start + length]``. Code -1 never matches."""
        row_ranges = self.all_rows(len(starts))
        active = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > step)
                & (row_ranges[0, active] < row_ranges[1, active])
            ]
            word_codes = codes[starts[active] + lengths[active] - step - 1]
            row_ranges[:, active] = self.prepend(word_codes, row_ranges[:, active]) * (
                word_codes >= 0
            )
        return row_ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the starting word position of each row's suffix by following the LF mapping to a sampled word."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            positions[pending] += 1
        return positions


class MinOwnerIndex(FMIndex):
    """Finds the minimum owner id among the texts containing a phrase. ``owners`` holds one id per text."""

    def __init__(self, words: TokenizedTexts, owners: np.ndarray):
        symbols, suffix_array = _build_suffix_array(words)
        super().__init__(symbols, suffix_array)
        self._owners, owner_ranks = np.unique(owners, return_inverse=True)
        level = np.repeat(
            owner_ranks.astype(np.min_scalar_type(len(owners))), words.counts + 1
        )[suffix_array]
        self._minima = []
        while len(level):
            self._minima.append(level)
            level = np.minimum(level[:-1:2], level[1::2])

    def lowest_owner(self, row_ranges: np.ndarray) -> np.ndarray:
        """Return the minimum owner id in each non-empty row range, using a segment tree."""
        starts, ends = row_ranges
        min_ranks = np.full(len(starts), len(self._owners) - 1)
        active = np.arange(len(starts))
        for level in self._minima:
            min_ranks[active] = np.minimum(
                min_ranks[active], np.minimum(level[starts], level[ends - 1])
            )
            unresolved = np.flatnonzero(ends - starts > 2)
            if not len(unresolved):
                break
            active = active[unresolved]
            starts = (starts[unresolved] + 1) >> 1
            ends = ends[unresolved] >> 1
        return self._owners[min_ranks]


def _build_suffix_array(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard's symbols and its suffix array, built by prefix doubling (Larsson and Sadakane, 2007).

    Each text terminator gets a distinct sort key, so comparisons never cross text boundaries. Each pass
    sorts only the suffixes that are still tied.
    """
    n_texts = len(words.counts)
    symbols = np.insert(words.codes + 1, words.offsets[1:], 0)
    keys = symbols.astype(np.int64) + n_texts
    keys[symbols == 0] = np.arange(n_texts)
    suffix_array = np.empty_like(keys)
    rank = np.empty_like(keys)
    rows = tied = np.arange(len(keys))
    prefix_length = 1
    while len(rows):
        order = np.argsort(keys)
        suffix_array[rows] = tied = tied[order]
        is_group_start = run_start_mask(keys[order])
        rank[tied] = np.maximum.accumulate(rows * is_group_start)
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        rows, tied = rows[unresolved], tied[unresolved]
        keys = rank[tied] * len(rank) + rank[tied + prefix_length]
        prefix_length *= 2
    return symbols, suffix_array
