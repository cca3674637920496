"""Build corpus-wide term tables and join them back to the terms of each document.

A term is any unit a splitter produces: a word, a pre-token or a byte n-gram. Values that depend
only on the term are computed once per distinct term rather than once per occurrence.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import BinaryType

from footfall.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    row_counts,
    row_sums,
    count_codes_per_row,
)
from footfall.llm.tasks import (
    map_partitions,
    map_texts,
    materialize_large_values,
    iter_text_chunks,
)
from footfall.llm.terms import Terms

Splitter = Callable[[pa.Array], Terms]

BROADCAST_BYTES = 8 * 2**20
_MAX_BUFFERED_TERMS = 600_000


@dataclass(frozen=True)
class TermTable:
    """A lookup table of values for every term in a corpus.

    Attributes:
        split: Splits texts into these terms.
        rows: A materialized table with each ``term``, its ``occurrences`` and its values.
        values: The columns to sum over the terms of a text.
    """

    split: Splitter
    rows: DataFrame
    values: Sequence[str]


def count_terms(
    texts: DataFrame, splitter: Splitter, term_type: str, is_marked: Column
) -> DataFrame:
    """Count each ``term`` in all texts (``occurrences``) and where ``is_marked`` (``marked``)."""

    def merge_counts(buffer):
        terms, *counts = zip(*buffer)
        encoded = pa.concat_arrays(terms).dictionary_encode()
        codes = encoded.indices.to_numpy()
        vocab_size = len(encoded.dictionary)
        sums = (
            np.bincount(codes, np.concatenate(arrays), vocab_size).astype(np.int64)
            for arrays in counts
        )
        return encoded.dictionary, *sums

    def count_partition(batches):
        buffer = []
        for chunk in iter_text_chunks(batches):
            terms = splitter(chunk["text"])
            vocab_size = len(terms.vocabulary)
            in_marked = np.repeat(
                chunk["marked"].to_numpy(zero_copy_only=False), terms.lengths
            )
            counts = np.bincount(terms.codes, minlength=vocab_size)
            unmarked_counts = np.bincount(terms.codes[~in_marked], minlength=vocab_size)
            buffer.append((terms.vocabulary, counts, counts - unmarked_counts))
            if sum(len(entry[0]) for entry in buffer) >= _MAX_BUFFERED_TERMS:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)

    partial_counts = map_partitions(
        texts.select("text", coalesce(is_marked, lit(False)).alias("marked")),
        count_partition,
        f"term {term_type}, occurrences bigint, marked bigint",
    )
    return partial_counts.groupBy("term").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("marked").alias("marked")
    )


def _collect_frequent_terms(table: TermTable, max_bytes: int) -> pa.Table:
    """Collect the most frequent terms and their values to the driver, up to ``max_bytes``."""
    is_binary = isinstance(table.rows.schema["term"].dataType, BinaryType)
    row_bytes = (octet_length("term") if is_binary else lit(0)) + 8 * (
        1 + len(table.values)
    )
    freq_bucket = floor(8 * log2("occurrences"))
    # Safe to collect: 64-bit counts span only about 500 log-scale buckets.
    histogram = table.rows.groupBy(freq_bucket).agg(F.sum(row_bytes)).collect()
    is_frequent, total_bytes = lit(False), 0
    for min_bucket, bucket_bytes in sorted(histogram, reverse=True):
        total_bytes += bucket_bytes
        if total_bytes > max_bytes:
            break
        is_frequent = freq_bucket >= min_bucket
    return (
        table.rows.filter(is_frequent)
        .select("term", *table.values)
        .toArrow()
        .combine_chunks()
    )


def _sum_frequent_terms(terms: Terms, frequent_terms: pa.Table) -> list:
    """Return each text's value sums over frequent terms, followed by its rare-term counts."""
    indices = pc.index_in(
        terms.vocabulary.cast(frequent_terms["term"].type), frequent_terms["term"]
    )
    sums = [
        row_sums(
            values.take(indices).fill_null(0).to_numpy()[terms.codes], terms.bounds
        )
        for values in frequent_terms.drop_columns("term").columns
    ]
    is_rare = indices.is_null().to_numpy(zero_copy_only=False)[terms.codes]
    row_indices = offsets_to_row_indices(
        lengths_to_offsets(row_counts(is_rare, terms.bounds))
    )
    codes, counts, offsets = count_codes_per_row(
        row_indices, terms.codes[is_rare], len(terms.lengths)
    )
    entries = pa.StructArray.from_arrays(
        [terms.vocabulary.take(codes), counts], ["term", "n"]
    )
    return [*sums, to_list_array(entries, offsets)]


def sum_over_terms(
    texts: DataFrame,
    tables: Sequence[TermTable],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join each text's term frequencies with each table, and sum the tables' values as doubles.

    The texts are scanned once. Each table's most frequent terms, up to ``broadcast_bytes``, are
    broadcast and joined map-side. Only rare terms are shuffled, each with its row id, so the
    shuffle join has no hot keys. The sums do not depend on the broadcast limit.

    Returns one row per row of ``texts``, with the sums in place of ``text``.
    """
    passthrough_cols = [name for name in texts.columns if name != "text"]
    value_cols = [name for table in tables for name in table.values]
    splitters = [table.split for table in tables]
    broadcast_terms = texts.sparkSession.sparkContext.broadcast(
        [_collect_frequent_terms(table, broadcast_bytes) for table in tables]
    )

    def sum_chunk(chunk):
        columns = [chunk[name] for name in passthrough_cols]
        for splitter, frequent_terms in zip(splitters, broadcast_terms.value):
            columns += _sum_frequent_terms(splitter(chunk["text"]), frequent_terms)
        return columns

    fields = [
        f"{name} {dtype}" for name, dtype in texts.select(*passthrough_cols).dtypes
    ]
    for index, table in enumerate(tables):
        term_type = table.rows.schema["term"].dataType.simpleString()
        fields += [f"{name} double" for name in table.values]
        fields += [f"rare_{index} array<struct<term: {term_type}, n: int>>"]
    frequent_sums = map_texts(texts, sum_chunk, ", ".join(fields))
    # Materialize so that the row ids stay stable if a downstream task is retried.
    staged_df = materialize_large_values(
        frequent_sums.withColumn("row", monotonically_increasing_id())
    )

    partial_sums = staged_df.select("row", *passthrough_cols, *value_cols)
    for index, table in enumerate(tables):
        rare_terms = staged_df.select("row", inline(f"rare_{index}")).join(
            table.rows, "term"
        )
        weighted = ((col(name) * col("n")).alias(name) for name in table.values)
        partial_sums = partial_sums.unionByName(
            rare_terms.select("row", *weighted), allowMissingColumns=True
        )
    passthrough_aggs = (
        first(name, ignorenulls=True).alias(name) for name in passthrough_cols
    )
    sum_aggs = (F.sum(name).alias(name) for name in value_cols)
    return partial_sums.groupBy("row").agg(*passthrough_aggs, *sum_aggs).drop("row")
