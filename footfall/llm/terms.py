"""Split batches of texts into words and n-grams without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_row_indices,
    concat_ranges,
)

# Word separators. Both sets are ASCII-only, so multi-byte characters are never split.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

NO_TERM = -1


@dataclass(frozen=True)
class Terms:
    """The dictionary-encoded terms of a batch of texts.

    Attributes:
        vocabulary: The distinct terms.
        codes: All terms in text order, as indices into the vocabulary.
        bounds: The start offset of each text in ``codes``, followed by the total length.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, terms: pa.Array, offsets: np.ndarray) -> "Terms":
        encoded = terms.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return offsets_to_row_indices(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all sliding windows of ``width`` codes as matrix rows, with per-text row offsets.

        A shorter text yields one window, padded with ``NO_TERM``. An empty text yields none.
        """
        lengths = self.lengths
        padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        codes = np.insert(self.codes, np.repeat(self.bounds[1:], padding), NO_TERM)
        counts = np.maximum(lengths + padding - width + 1, 0)
        if not len(codes):
            return codes.reshape(0, width), lengths_to_offsets(counts)
        starts = concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
        return np.lib.stride_tricks.sliding_window_view(codes, width)[
            starts
        ], lengths_to_offsets(counts)


def byte_mask(content: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``content`` that are in ``byte_set``."""
    table = np.zeros(256, np.uint8)
    table[np.frombuffer(byte_set, np.uint8)] = 1
    return np.frombuffer(content.translate(table.tobytes()), bool)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> Terms:
    """Split texts on ``separators`` into UTF-8 words. ``lower`` affects ASCII letters only."""
    content, offsets = flatten_bytes(texts)
    in_word = ~byte_mask(content, separators)
    is_boundary = np.ones(len(content) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    stops = np.flatnonzero(is_boundary[1:] & in_word) + 1
    word_bytes = content.translate(None, separators)
    words = to_binary_array(
        word_bytes.lower() if lower else word_bytes, lengths_to_offsets(stops - starts)
    )
    return Terms.of(words, np.searchsorted(starts, offsets))
