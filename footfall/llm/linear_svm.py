"""Hashed character n-gram features and a linear support vector machine (SVM)."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    decode_code_points,
    flatten_bytes,
    offsets_to_row_indices,
    row_counts,
    row_sums,
    count_codes_per_row,
)

FEATURE_BITS = 16
N_FEATURES = 2**FEATURE_BITS
MAX_NGRAM_LENGTH = 3

# The 32-bit golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B1
_MAX_EPOCHS = 30
_TOLERANCE = 0.01


@cache
def _build_letter_lookup() -> np.ndarray:
    return np.strings.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))


@dataclass(frozen=True)
class Features:
    """L2-normalised sparse vectors, one per text. A text without letters has no entries."""

    indices: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Features":
        """Compute square-rooted relative frequencies of hashed, lowercased character n-grams.

        Each run of non-letter characters is treated as a single space after a word.
        """
        data, byte_offsets = flatten_bytes(pc.utf8_lower(texts))
        code_points, byte_positions = decode_code_points(data)
        offsets = np.searchsorted(byte_positions, byte_offsets)
        code_points = np.insert(
            code_points, np.repeat(offsets[1:], MAX_NGRAM_LENGTH - 1), ord(" ")
        )
        offsets = offsets + (MAX_NGRAM_LENGTH - 1) * np.arange(len(offsets))
        is_letter = _build_letter_lookup().take(code_points)
        code_points = np.where(is_letter, code_points, ord(" "))
        is_ngram_end = is_letter | np.roll(is_letter, 1)

        hashes, ngrams = np.zeros_like(code_points), []
        for lag in range(MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ hashes >> 15) + np.roll(code_points, lag)
            ) * _HASH_MULTIPLIER
            ngrams.append(hashes[is_ngram_end] >> (32 - FEATURE_BITS))
        n_positions = row_counts(is_ngram_end, offsets)
        row_indices = np.tile(
            np.repeat(np.arange(len(texts), dtype=np.int32), n_positions),
            MAX_NGRAM_LENGTH,
        )
        indices, counts, offsets = count_codes_per_row(
            row_indices, np.concatenate(ngrams), len(texts)
        )
        return cls(
            indices,
            np.sqrt(
                counts
                / (MAX_NGRAM_LENGTH * n_positions[offsets_to_row_indices(offsets)])
            ),
            offsets,
        )

    @property
    def filled(self) -> np.ndarray:
        return np.diff(self.bounds) > 0

    def take(self, mask: np.ndarray) -> "Features":
        """Return the vectors selected by a boolean mask."""
        lengths = np.diff(self.bounds)
        entry_mask = np.repeat(mask, lengths)
        offsets = np.concatenate([[0], np.cumsum(lengths[mask])])
        return Features(self.indices[entry_mask], self.values[entry_mask], offsets)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(self.values * weights[self.indices], self.bounds)


def fit_svm(
    vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, cost: float
) -> np.ndarray:
    """Return the weights that minimise the regularised hinge loss, with balanced class weights.

    Uses dual coordinate descent (Hsieh et al., 2008). ``vectors`` are (indices, values) pairs and
    must be L2-normalised.
    """
    weights = np.zeros(N_FEATURES)
    duals = np.zeros(len(labels))
    class_sizes = np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    upper_bounds = cost * len(labels) / (2 * class_sizes)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(labels)):
            indices, values = vectors[row]
            neg_gradient = 1 - labels[row] * (weights[indices] @ values)
            step = (
                min(max(duals[row] + neg_gradient, 0), upper_bounds[row]) - duals[row]
            )
            if step:
                duals[row] += step
                weights[indices] += step * labels[row] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
