"""Count-based text quality signals, computed over whole documents."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from footfall.llm.arrays import (
    flatten_bytes,
    is_first_occurrence,
    factorize_rows,
    offsets_to_row_indices,
    concat_ranges,
    row_counts,
)
from footfall.llm.tasks import prepare_workers, iter_text_chunks
from footfall.llm.terms import WHITESPACE, Terms, byte_mask, split_words

REPEAT_WINDOW = 8
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "n_echoes",
)

# Characters typical of markup, tables and spam.
_SYMBOLS = b"#*$%&|<>"
# Keep chunks small, because each word expands to a window of eight integers.
_CHUNK_BYTES = 2**19
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _count_repeated_words(words: Terms) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngrams, offsets = words.windows(REPEAT_WINDOW)
    ngram_ids = factorize_rows(
        np.column_stack([offsets_to_row_indices(offsets), ngrams])
    )
    starts = concat_ranges(words.bounds[:-1], np.diff(offsets))[
        np.bincount(ngram_ids)[ngram_ids] > 1
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[starts + shift] = True
    return row_counts(is_covered, words.bounds)


def _count_consecutive_duplicates(words: Terms) -> np.ndarray:
    """Count the words in each text that equal the previous word."""
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    return row_counts(is_repeat, words.bounds)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = split_words(texts, b"\n", lower=False)
    content, offsets = flatten_bytes(lines.vocabulary)
    has_word = (row_counts(byte_mask(content, WHITESPACE), offsets) < np.diff(offsets))[
        lines.codes
    ]
    is_first = is_first_occurrence(
        factorize_rows(np.column_stack([lines.owners, lines.codes]))
    )
    return row_counts(has_word, lines.bounds), row_counts(
        has_word & ~is_first, lines.bounds
    )


def _count(texts: pa.Array) -> pa.StructArray:
    content, offsets = flatten_bytes(texts)

    def count_bytes(byte_set: bytes) -> np.ndarray:
        return row_counts(byte_mask(content, byte_set), offsets)

    words = split_words(texts, lower=False)
    n_lines, n_dup_lines = _count_lines(texts)
    counts = (
        words.lengths,
        np.diff(offsets) - count_bytes(WHITESPACE + _CONTINUATION_BYTES),
        count_bytes(_SYMBOLS),
        n_dup_lines,
        _count_repeated_words(words),
        n_lines,
        count_bytes(string.ascii_uppercase.encode()),
        count_bytes(string.punctuation.encode()),
        _count_consecutive_duplicates(words),
    )
    return pa.StructArray.from_arrays(counts, COUNT_FIELDS)


def compute_text_counts(spark: SparkSession, text: Column) -> Column:
    """Return a struct column of the ``COUNT_FIELDS`` for ``text``, which must not be null."""
    prepare_workers(spark)

    @arrow_udf(", ".join(f"{name} bigint" for name in COUNT_FIELDS))
    def count_signals(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
        return pa.concat_arrays([_count(chunk["text"]) for chunk in chunks])

    # Mark the UDF nondeterministic so the optimizer won't re-evaluate it for a filter on its result.
    return count_signals.asNondeterministic()(text)
