"""Learned binary quantization of vectors, and exact Hamming distance search within a shard."""

from dataclasses import dataclass

import numpy as np

from epitally.llm.arrays import lengths_to_offsets, concat_ranges

SUBSTRING_BITS = 16
_N_VALUES = 1 << SUBSTRING_BITS


@dataclass(frozen=True)
class Rotation:
    """Encodes unit vectors as binary codes, with one sign bit per rotated coordinate."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, n_bits: int, n_steps: int = 20
    ) -> "Rotation":
        """Fit a rotation that minimizes quantization error, using iterative quantization (Gong and Lazebnik, 2011).

        If ``n_bits`` exceeds the input dimension, vectors are projected into the higher-dimensional space.
        """
        if n_bits % SUBSTRING_BITS:
            raise ValueError(
                f"Codes consist of whole substrings of {SUBSTRING_BITS} bits"
            )
        centre = unit_vectors.mean(axis=0)
        centred = unit_vectors - centre
        axes = np.random.default_rng(0).standard_normal((len(centre), n_bits))
        for _ in range(n_steps):
            u, _, vt = np.linalg.svd(
                centred.T @ np.sign(centred @ axes), full_matrices=False
            )
            axes = u @ vt
        return cls(centre, axes)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of 16-bit substrings."""
        return np.packbits((unit_vectors - self.centre) @ self.axes > 0, axis=1).view(
            np.uint16
        )


def hamming(codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
    """Compute the Hamming distance between binary codes."""
    return np.bitwise_count(codes ^ other_codes).sum(axis=-1, dtype=np.int32)


class MultiIndex:
    """Finds all codes within ``radius`` of a query using multi-index hashing (Norouzi et al., 2012).

    Each substring has its own hash table and probe radius ``r``, chosen so that ``sum(r + 1) > radius``. By the
    pigeonhole principle, every code within ``radius`` is found in at least one table.
    """

    def __init__(self, codes: np.ndarray, radius: int):
        self._codes, self._radius = codes, radius
        n_tables = codes.shape[1]
        buckets = (codes + np.arange(n_tables) * _N_VALUES).ravel()
        self._rows = np.argsort(buckets) // n_tables
        self._sizes = np.bincount(buckets, minlength=n_tables * _N_VALUES)
        self._starts, self._occupied = lengths_to_offsets(self._sizes), self._sizes > 0

        popcounts = np.bitwise_count(np.arange(_N_VALUES)).astype(int)
        masks = [
            np.flatnonzero(popcounts <= (radius - table) // n_tables)
            for table in range(n_tables)
        ]
        self._probes = [
            table_masks + table * _N_VALUES for table, table_masks in enumerate(masks)
        ]

    def within_radius(self, code: np.ndarray) -> np.ndarray:
        """Return the row indices of all codes within the radius of ``code``, in ascending order."""
        buckets = np.concatenate(
            [
                probes ^ substring
                for probes, substring in zip(self._probes, code.tolist())
            ]
        )
        buckets = buckets.compress(self._occupied.take(buckets))
        is_candidate = np.zeros(len(self._codes), bool)
        is_candidate[
            self._rows[concat_ranges(self._starts[buckets], self._sizes[buckets])]
        ] = True
        candidate_rows = np.flatnonzero(is_candidate)
        return candidate_rows[
            hamming(self._codes[candidate_rows], code) <= self._radius
        ]
