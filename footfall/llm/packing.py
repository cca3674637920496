"""Sequence packing: concatenate all document tokens and split them into fixed-length sequences.

The first pass tokenizes each partition and stores its tokens with partition-local offsets. Prefix
sums over the partition totals convert these to global offsets, from which the second pass derives
the split points. Tokens are never shuffled, and only the last sequence can be short.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
)

from footfall.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
)
from footfall.llm.tasks import (
    map_partitions,
    materialize_large_values,
    iter_text_chunks,
    sanitize_text,
)
from footfall.llm.tokenizer import ID_TYPE, load_tokenizer, read_tokenizer_definition

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1

# Long documents are split into runs, so that slicing out a piece never copies the whole document.
_SEQUENCES_PER_RUN = 64


def _tokenize_into_runs(
    docs_df: DataFrame, definition: str, eos_id: int, run_length: int
) -> DataFrame:
    broadcast_definition = docs_df.sparkSession.sparkContext.broadcast(definition)

    def tokenize_partition(batches):
        tokenizer = load_tokenizer(broadcast_definition.value)
        chunk_offset = 0
        for chunk in iter_text_chunks(batches):
            ids, offsets = tokenizer.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            lengths = np.diff(offsets) + 1
            n_runs = -(-lengths // run_length)
            row_indices = offsets_to_row_indices(lengths_to_offsets(n_runs))
            starts_in_doc = concat_ranges(np.zeros_like(n_runs), n_runs) * run_length
            run_offsets = np.append(
                lengths_to_offsets(lengths)[row_indices] + starts_in_doc, len(ids)
            )
            yield (
                chunk["part"].take(row_indices),
                chunk_offset + run_offsets[:-1],
                np.diff(run_offsets),
                chunk["doc_id"].take(row_indices),
                lengths[row_indices],
                starts_in_doc,
                to_binary_array(ids, run_offsets * ID_TYPE.itemsize),
            )
            chunk_offset += len(ids)

    return map_partitions(
        docs_df.select(spark_partition_id().alias("part"), "doc_id", sanitize_text()),
        tokenize_partition,
        "part int, in_part bigint, n_ids bigint, doc_id bigint, doc_tokens bigint, in_doc bigint,"
        " ids binary",
    )


def _compute_partition_offsets(runs_df: DataFrame) -> DataFrame:
    """Return the global token offset of each partition, with one row per first-pass task."""
    totals = (
        runs_df.groupBy("part")
        .agg(F.sum("n_ids").alias("total"))
        .toArrow()
        .sort_by("part")
    )
    start_offsets = lengths_to_offsets(totals["total"].to_numpy())[:-1]
    offsets_table = pa.table({"part": totals["part"], "before": start_offsets})
    return runs_df.sparkSession.createDataFrame(
        offsets_table, "part int, before bigint"
    )


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Pack ``docs_df`` (doc_id, text) into sequences, appending ``eos_id`` to each document.

    Returns one row per piece, the part of a document in one sequence: doc_id, start and length
    within the document, doc_tokens, sequence_id, offset within the sequence, and the token ids as
    little-endian uint32. The partition and row order of the input is preserved.

    A null or empty text yields only the EOS token, and a long text spans as many sequences as it
    needs. Every row is packed, including duplicates and rows with a null id. Other columns are
    ignored, and empty input gives empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    definition = read_tokenizer_definition(tokenizer_path)
    run_length = sequence_length * _SEQUENCES_PER_RUN
    runs_df = materialize_large_values(
        _tokenize_into_runs(docs_df, definition, eos_id, run_length)
    )
    runs_with_offsets_df = runs_df.join(
        broadcast(_compute_partition_offsets(runs_df)), "part"
    )

    def get_sequence_id(position):
        return call_function("div", position, lit(sequence_length))

    run_start = col("before") + col("in_part")
    run_end = run_start + col("n_ids")
    sequence_ids = sequence(get_sequence_id(run_start), get_sequence_id(run_end - 1))
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest(run_start, sequence_start)
    length = least(run_end, sequence_start + sequence_length) - piece_start
    id_bytes = ID_TYPE.itemsize
    return runs_with_offsets_df.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (col("in_doc") + piece_start - run_start).alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        substring(
            "ids", (piece_start - run_start) * id_bytes + 1, length * id_bytes
        ).alias("ids"),
    )


def build_boundary_records(pieces_df: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of each piece's token ids, so that data loaders can verify reads."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    pieces_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: sequence_id, input_ids and the ordered piece boundaries.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """

    def unpack_and_pad(batches):
        for batch in batches:
            data, offsets = flatten_bytes(batch["ids"])
            offsets = offsets // ID_TYPE.itemsize
            lengths = np.diff(offsets)
            padding = np.where(lengths & (lengths - 1), sequence_length - lengths, 0)
            ids = np.insert(
                np.frombuffer(data, ID_TYPE), np.repeat(offsets[1:], padding), pad_id
            )
            input_ids = to_list_array(ids, lengths_to_offsets(lengths + padding))
            yield batch["sequence_id"], input_ids, batch["boundaries"]

    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    grouped_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    sequences_df = grouped_df.select(
        "sequence_id",
        aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece.ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )
    return map_partitions(
        sequences_df,
        unpack_and_pad,
        "sequence_id bigint, input_ids array<int>,"
        " boundaries array<struct<offset: bigint, length: bigint, doc_id: bigint, start: bigint>>",
    )
