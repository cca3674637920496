"""Tests that token IDs, counts and packing match the tokenizer library's output on full texts."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import queries
from footfall.llm.packing import assemble_sequences, pack_documents
from footfall.llm.token_counts import count_tokens
from footfall.llm.tokenizer import (
    default_tokenizer_path,
    load_tokenizer,
    read_tokenizer_definition,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u180e'.<1٣aé漢🙂",
    "  ",
    "'s",
    "'ll",
    "re",
    "<|endoftext|>",
]
any_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text()


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(default_tokenizer_path())
    cache = {}

    def encode(text):
        if text not in cache:
            cache[text] = reference_tokenizer.encode(
                text or "", add_special_tokens=False
            ).ids
        return cache[text]

    return encode


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(read_tokenizer_definition(None))


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(any_texts, min_size=1))
def test_pre_tokenization_preserves_token_ids(tokenizer, ids_of, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_definition(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_count_query_matches_reference_tokenizer(spark, small_dir, ids_of):
    assert collect_sorted_rows(queries.token_counts(spark, small_dir)) == [
        (doc_id, len(text.encode()), len(ids_of(text)), len(ids_of(text)) > 512)
        for doc_id, text in sorted(
            read_table_rows(small_dir, "documents", "doc_id", "text")
        )
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000])
def test_edge_case_token_counts_are_independent_of_broadcast_limit(
    spark, ids_of, broadcast_bytes
):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    actual = collect_sorted_rows(count_tokens(docs, broadcast_bytes=broadcast_bytes))
    assert Counter(actual) == Counter(
        (doc_id, len((text or "").encode()), len(ids_of(text)))
        for doc_id, text in make_edge_case_rows()
    )


def test_packing_query_covers_every_token_once_without_gaps(spark, small_dir, ids_of):
    texts = dict(read_table_rows(small_dir, "documents", "doc_id", "text"))
    segments = (
        queries.packed_pieces(spark, small_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    position, packed_counts = 0, defaultdict(int)
    for segment in segments:
        ids = np.array([*ids_of(texts[segment.doc_id]), 1], "<u4")
        assert (segment.sequence_id, segment.offset) == divmod(position, 2048)
        assert 0 < segment.length <= 2048 - segment.offset
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.start : segment.start + segment.length]
        )
        position += segment.length
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(ids_of(text)) + 1 for doc_id, text in texts.items()
    }


def test_edge_case_sequences_match_concatenated_tokens(spark, ids_of):
    segments_df = pack_documents(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows())),
        sequence_length=500,
    )
    sequences = assemble_sequences(segments_df, 500).orderBy("sequence_id").toArrow()
    all_tokens = [
        token for _, text in make_edge_case_rows() for token in [*ids_of(text), 1]
    ]
    padded = np.array(all_tokens + [0] * (-len(all_tokens) % 500)).reshape(-1, 500)
    assert np.array_equal(np.stack(sequences["input_ids"].to_numpy()), padded)
    boundaries = [
        segment for row in sequences["boundaries"].to_pylist() for segment in row
    ]
    packed_doc_ids = [
        segment["doc_id"] for segment in boundaries if segment["start"] == 0
    ]
    assert packed_doc_ids == [doc_id for doc_id, _ in make_edge_case_rows()]


def test_last_sequence_is_not_padded_when_length_is_power_of_two(spark, ids_of):
    text = generate_text(1, 20)
    length = len(ids_of(text)) + 1 - 4
    segments_df = pack_documents(
        create_documents_df(spark, [(1, text)]), sequence_length=length
    )
    sequences = assemble_sequences(segments_df, length).orderBy("sequence_id").collect()
    assert [len(row.input_ids) for row in sequences] == [length, 4]


def test_token_counting_and_packing_handle_empty_input(spark):
    assert collect_sorted_rows(count_tokens(create_documents_df(spark, []))) == []
    assert (
        collect_sorted_rows(
            assemble_sequences(pack_documents(create_documents_df(spark, [])))
        )
        == []
    )
