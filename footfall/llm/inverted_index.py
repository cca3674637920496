"""Build a positional inverted index over a corpus and run phrase and proximity searches on it.

As in a search engine, the index is partitioned by document. Each row is a segment holding a few
megabytes of whole documents, with their terms and each term's sorted positions. Building the index
therefore needs no shuffle, and posting lists stay short even for frequent terms.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from footfall.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
    slice_by_weight,
)
from footfall.llm.tasks import (
    map_partitions,
    map_texts,
    materialize_large_values,
    sanitize_text,
)
from footfall.llm.terms import NO_TERM, NON_ALPHANUMERIC, split_words
from footfall.storage.scratch import materialize

QUERY_BLOCK_BYTES = 4 * 2**20

_INDEX_DTYPE = np.dtype("<u4")
_CANDIDATE_BATCH_SIZE = 500_000
_BYTES_PER_ITEM = 32
_MATCH_SCHEMA = (
    "segment bigint, slot int, doc_id bigint, item_id string, start bigint, stop bigint"
)


def _pack_byte_planes(values: np.ndarray) -> list[bytes]:
    """Encode integers as byte planes so that the high-order bytes compress well."""
    return [
        values.astype(_INDEX_DTYPE)
        .view(np.uint8)
        .reshape(-1, _INDEX_DTYPE.itemsize)
        .T.tobytes()
    ]


def _unpack_byte_planes(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(
        _INDEX_DTYPE.itemsize, -1
    )
    return np.stack(planes, axis=1).view(_INDEX_DTYPE).reshape(-1).astype(np.int64)


def build_index(docs_df: DataFrame) -> DataFrame:
    """Index every word in ``docs_df`` (doc_id, text) and materialize the segments as a table.

    Text is split on non-alphanumeric ASCII characters, and ASCII letters are lowercased. Each input
    row is identified by its ``segment`` and its slot (its position in ``doc_ids``). The table can
    be saved to any location and searched later.
    """

    def index_chunk(chunk):
        words = split_words(chunk["text"], NON_ALPHANUMERIC)
        postings = np.sort(
            words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
        )
        term_bytes, term_offsets = flatten_bytes(words.vocabulary)
        return (
            to_list_array(chunk["doc_id"], [0, len(chunk)]),
            to_list_array(words.lengths, [0, len(chunk)]),
            [term_bytes],
            _pack_byte_planes(np.diff(term_offsets)),
            _pack_byte_planes(np.bincount(words.codes)),
            _pack_byte_planes(postings & 0xFFFFFFFF),
        )

    segments_df = map_texts(
        docs_df.select("doc_id", sanitize_text()),
        index_chunk,
        "doc_ids array<bigint>, doc_words array<bigint>, terms binary, term_lengths binary,"
        " frequencies binary, positions binary",
    )
    return materialize_large_values(
        segments_df.withColumn("segment", monotonically_increasing_id())
    )


def get_indexed_documents(index_df: DataFrame) -> DataFrame:
    """Return the segment, slot, doc_id and n_words of every indexed document."""
    exploded_docs = posexplode(arrays_zip("doc_ids", "doc_words")).alias("slot", "doc")
    docs_df = index_df.select("segment", exploded_docs).select(
        "segment", "slot", "doc.*"
    )
    return docs_df.toDF("segment", "slot", "doc_id", "n_words")


@dataclass(frozen=True)
class _Phrases:
    """Query phrases dictionary-encoded against ``words``, each with an index into ``item_ids``."""

    words: pa.Array
    codes: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_Phrases":
        words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        codes, offsets = words.windows(window_words)
        return cls(
            words.vocabulary,
            codes,
            offsets_to_row_indices(offsets),
            items["item_id"].combine_chunks(),
        )


class _Segment:
    """One index row, decoded for searching. Positions are numbered across all of its documents."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.number = row["segment"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.doc_bounds = lengths_to_offsets(row["doc_words"][0].values.to_numpy())
        self.terms = to_binary_array(
            row["terms"][0].as_py(),
            lengths_to_offsets(_unpack_byte_planes(row["term_lengths"][0])),
        )
        self.frequencies = _unpack_byte_planes(row["frequencies"][0])
        self.list_bounds = lengths_to_offsets(self.frequencies)
        self.positions = _unpack_byte_planes(row["positions"][0])
        # Combine the posting lists into one sorted array so a single search call can probe many lists.
        postings = (
            offsets_to_row_indices(self.list_bounds).astype(np.int64) << 33
        ) + self.positions
        self.postings = np.concatenate([[-(2**62)], postings, [2**62]])

    def _next(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position >= ``min_positions``, or a sentinel past the segment."""
        postings = self.postings[
            np.searchsorted(self.postings, (terms << 33) + min_positions)
        ]
        return np.minimum(postings - (terms << 33), 2**32)

    def _previous(self, terms: np.ndarray, max_positions: np.ndarray) -> np.ndarray:
        """Return each term's last position <= ``max_positions``, or a negative sentinel."""
        postings = self.postings[
            np.searchsorted(self.postings, (terms << 33) + max_positions, "right") - 1
        ]
        return np.maximum(postings - (terms << 33), -(2**31))

    def _intersect(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Match equal-length phrases and return the phrase index, start and stop of each match."""
        length = terms.shape[1]
        frequency_order = np.argsort(self.frequencies[terms], axis=1)
        rarest_terms = terms[np.arange(len(terms)), frequency_order[:, 0]]
        phrase_indices = offsets_to_row_indices(
            lengths_to_offsets(self.frequencies[rarest_terms])
        )
        anchors = self.positions[
            concat_ranges(
                self.list_bounds[rarest_terms], self.frequencies[rarest_terms]
            )
        ]
        starts = anchors - frequency_order[phrase_indices, 0]
        for rank in range(1, length):
            offsets = frequency_order[phrase_indices, rank]
            next_positions = self._next(
                terms[phrase_indices, offsets], starts + offsets - slop
            )
            in_range = next_positions <= starts + offsets + slop
            phrase_indices = phrase_indices[in_range]
            starts = starts[in_range]
        if not slop:
            return phrase_indices, starts, starts + length

        # The terms are in range. Match them in order from each candidate start, then scan back for the shortest span.
        phrase_indices = np.repeat(phrase_indices, slop + 1)
        stops = (starts[:, None] - np.arange(slop + 1)).reshape(-1)
        for offset in range(length):
            stops = self._next(terms[phrase_indices, offset], stops) + 1
        starts = stops
        for offset in reversed(range(length)):
            starts = self._previous(terms[phrase_indices, offset], starts - 1)
        within_slop = stops - starts <= length + slop
        return phrase_indices[within_slop], starts[within_slop], stops[within_slop]

    def search(self, phrases: _Phrases, slop: int) -> Iterator[tuple]:
        """Yield the matches for all phrases in batches of bounded size."""
        term_ids = pc.index_in(phrases.words, self.terms).fill_null(NO_TERM).to_numpy()
        lengths = (phrases.codes != NO_TERM).sum(axis=1)
        for length in np.unique(lengths):
            phrase_indices = np.flatnonzero(lengths == length)
            terms = term_ids[phrases.codes[phrase_indices, :length]]
            has_all_terms = (terms != NO_TERM).all(axis=1)
            phrase_indices = phrase_indices[has_all_terms]
            terms = terms[has_all_terms].astype(np.int64)
            candidate_counts = self.frequencies[terms].min(axis=1) * (slop + 1)
            for batch_slice in slice_by_weight(candidate_counts, _CANDIDATE_BATCH_SIZE):
                matched_indices, starts, stops = self._intersect(
                    terms[batch_slice], slop
                )
                item_indices = phrases.items[
                    phrase_indices[batch_slice][matched_indices]
                ]
                yield self._passages(phrases.item_ids, item_indices, starts, stops)

    def _passages(
        self,
        item_ids: pa.Array,
        item_indices: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> tuple:
        """Drop matches that cross a document boundary and merge each item's overlapping matches."""
        slots = np.searchsorted(self.doc_bounds, starts, "right") - 1
        within_doc = stops <= self.doc_bounds[slots + 1]
        item_prefixes = item_indices[within_doc].astype(np.int64) << 32
        starts = np.sort(item_prefixes + starts[within_doc])
        stops = np.sort(item_prefixes + stops[within_doc])
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = starts[1:] >= stops[:-1]
        item_indices, starts = np.divmod(starts[is_boundary[:-1]], 2**32)
        stops = stops[is_boundary[1:]] % 2**32
        slots = np.searchsorted(self.doc_bounds, starts, "right") - 1
        doc_columns = np.full(len(slots), self.number), slots, self.doc_ids.take(slots)
        doc_starts = self.doc_bounds[slots]
        return (
            *doc_columns,
            item_ids.take(item_indices),
            starts - doc_starts,
            stops - doc_starts,
        )


def _search_block(
    index_df: DataFrame, items: pa.Table, window_words: int, slop: int
) -> DataFrame:
    broadcast_items = index_df.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches):
        phrases = _Phrases.of(broadcast_items.value, window_words)
        for batch in batches:
            for row_index in range(len(batch)):
                yield from _Segment(batch.slice(row_index, 1)).search(phrases, slop)

    matches_df = materialize(
        map_partitions(index_df, search_partition, _MATCH_SCHEMA).hint("rebalance")
    )
    broadcast_items.unpersist()
    return matches_df


def find_passages(
    index_df: DataFrame,
    items_df: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find passages in the indexed documents that match word windows from ``items_df`` (item_id, text).

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    A match is a minimal span containing the window's words in order, with at most ``slop`` other
    words between them. Returns segment, slot, doc_id, item_id as a string, and the half-open word
    range [start, stop). The ranges cover all matches and may overlap.

    Items are split by total size into blocks of about ``block_bytes``, broadcast one at a time.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be positive, and slop must not be negative")
    items_df = materialize(
        items_df.select(col("item_id").cast("string"), sanitize_text()).distinct()
    )
    total_bytes = items_df.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0]
    if total_bytes is None:
        return index_df.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    n_blocks = -(-total_bytes // block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    blocks = (items_df.filter(block_id == i).toArrow() for i in range(n_blocks))
    match_dfs = [
        _search_block(index_df, block, window_words, slop)
        for block in blocks
        if len(block)
    ]
    return reduce(DataFrame.union, match_dfs)
