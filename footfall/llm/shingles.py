"""Similarity sketches and exact Jaccard comparison for sets of word shingles."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from footfall.llm.arrays import (
    is_first_occurrence,
    factorize_rows,
    offsets_to_row_indices,
    splitmix64,
)
from footfall.llm.terms import split_words

_EMPTY_BIN = np.iinfo(np.uint64).max
_BIN_BITS = 20
_MATRIX_CELLS = 2**22


def _hash_sequences(hashes: np.ndarray) -> np.ndarray:
    """Combine the hashes along the last axis into an order-sensitive hash."""
    weights = splitmix64(np.arange(hashes.shape[-1], dtype=np.uint64)) | 1
    return splitmix64(hashes @ weights)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch.

    Each row of ``shingles`` holds indices into ``words``, and ``owners`` maps it to its text.
    """

    words: pa.Array
    shingles: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        words = split_words(texts)
        shingles, offsets = words.windows(width)
        set_ids = offsets_to_row_indices(offsets)
        is_first = is_first_occurrence(
            factorize_rows(np.column_stack([set_ids, shingles]))
        )
        sizes = np.bincount(set_ids[is_first], minlength=len(texts))
        return cls(words.vocabulary, shingles[is_first], set_ids[is_first], sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across tasks."""
        words = [*self.words.to_numpy(zero_copy_only=False), b""]
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        return _hash_sequences(word_hashes[self.shingles])

    def sketches(self, n_bins: int) -> np.ndarray:
        """Compute the fast similarity sketch of each set (Dahlgaard, Knudsen and Thorup, 2017).

        Each pass hashes every element to a bin, which keeps the minimum hash of the earliest pass.
        After ``n_bins`` passes, all elements are assigned to each bin in turn, so every bin fills.
        Later passes never change a filled bin, so a set is skipped once its sketch is full. Two
        sketches match in a bin with probability equal to the sets' Jaccard similarity, and the
        number of matches satisfies Chernoff bounds.
        """
        sketches = np.full((len(self.sizes), n_bins), _EMPTY_BIN)
        hashes = self.hashes()
        set_ids = self.owners.astype(np.int64)
        n_passes = 0
        while len(hashes):
            passes = np.arange(
                n_passes, min(2 * n_bins, n_passes + 1 + n_passes // 2), dtype=np.uint64
            )
            pass_hashes = splitmix64(hashes[:, None] ^ splitmix64(passes))
            hashed_bins = (pass_hashes % 2**_BIN_BITS * n_bins) >> _BIN_BITS
            bins = np.where(passes < n_bins, hashed_bins, passes % n_bins).astype(
                np.int64
            )
            values = passes << (64 - _BIN_BITS) | pass_hashes >> _BIN_BITS
            flat_indices = set_ids[:, None] * n_bins + bins
            np.minimum.at(
                sketches.reshape(-1), flat_indices.reshape(-1), values.reshape(-1)
            )
            unfilled = (sketches == _EMPTY_BIN).any(axis=1)[set_ids]
            hashes = hashes[unfilled]
            set_ids = set_ids[unfilled]
            n_passes = n_passes + len(passes)
        return sketches

    def band_keys(self, n_bands: int, band_size: int) -> np.ndarray:
        """Return one LSH bucket key per band of each set's sketch."""
        bands = self.sketches(n_bands * band_size).reshape(-1, n_bands, band_size)
        return splitmix64(
            _hash_sequences(bands) + np.arange(n_bands, dtype=np.uint64)
        ).view(np.int64)

    def leaders(self, threshold: Fraction) -> np.ndarray:
        """Return, for each set, the lowest set index in its connected component.

        Two sets are linked if their exact Jaccard similarity is at least ``threshold``. Shingles
        are compared word by word, not by their hashes.
        """
        numerator, denominator = threshold.as_integer_ratio()
        shingle_ids = factorize_rows(self.shingles)
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        n_shared = np.bincount(self.owners[is_shared], minlength=len(self.sizes))
        is_candidate = (n_shared > 0) & (
            denominator * n_shared >= numerator * self.sizes
        )
        shingle_mask = is_shared & is_candidate[self.owners]
        overlaps = _intersection_sizes(
            self.owners[shingle_mask], shingle_ids[shingle_mask]
        )

        candidates = np.flatnonzero(is_candidate)
        sizes = self.sizes[candidates]
        component_ids = np.arange(len(self.sizes))
        unvisited = np.arange(len(candidates))
        while len(unvisited):
            component = [unvisited[0]]
            unvisited = unvisited[1:]
            for node in component:
                overlap = overlaps[node, unvisited].astype(np.int64)
                is_similar = denominator * overlap >= numerator * (
                    sizes[node] + sizes[unvisited] - overlap
                )
                component.extend(unvisited[is_similar])
                unvisited = unvisited[~is_similar]
                if not len(unvisited):
                    break
            component_ids[candidates[component]] = candidates[component[0]]
        return component_ids


def _intersection_sizes(set_ids: np.ndarray, shingle_ids: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets.

    Multiplies the incidence matrix by its transpose, one block of columns at a time.
    """
    unique_sets, rows = np.unique(set_ids, return_inverse=True)
    unique_shingles, columns = np.unique(shingle_ids, return_inverse=True)
    overlaps = np.zeros((len(unique_sets), len(unique_sets)), np.int32)
    block_width = max(
        1, min(len(unique_shingles), _MATRIX_CELLS // max(1, len(unique_sets)))
    )
    for start in range(0, len(unique_shingles), block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        block = np.zeros((len(unique_sets), block_width), np.float32)
        block[rows[in_block], columns[in_block] - start] = 1
        overlaps += (block @ block.T).astype(np.int32)
    return overlaps
