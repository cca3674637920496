"""Tests that language model scores match the textbook reference implementations."""

import math
import zlib
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from footfall.llm import queries
from footfall.llm.context_tree import score_ngrams
from footfall.llm.scoring import score_documents
from tests.helpers import collect_sorted_rows
from tests.llm import models
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)

BASE_SCORE_COLUMNS = ["n_tokens", "n_known", "train_tokens", "base_score"]


def count_token_frequencies(texts):
    return Counter(
        token for text in texts for token in [*models.words(models.lower(text)), None]
    )


def test_scoring_query_matches_unigram_baseline_and_predicts_held_out_text(
    spark, small_dir
):
    texts = dict(read_table_rows(small_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_counts = count_token_frequencies(
        texts[doc_id] for doc_id in texts.keys() - held_out_ids
    )
    actual = queries.model_scores(spark, small_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        assert row.held_out == (row.doc_id in held_out_ids)
        expected = models.compute_unigram_scores(train_counts, texts[row.doc_id])
        assert [row[name] for name in BASE_SCORE_COLUMNS] == pytest.approx(
            expected, rel=1e-10
        )
    assert 1 < mean(row.bits_per_byte for row in actual if row.held_out) < 3


@pytest.mark.parametrize(("depth", "broadcast_bytes"), [(2, 0), (4, 400)])
def test_scores_match_exact_context_tree_weighting(spark, depth, broadcast_bytes):
    train_texts = [
        "abracadabra abracadabra",
        "Cadabra bar",
        "",
        "barbara é",
        "abra",
        "abra",
    ]
    texts = [*train_texts, "ABRA cadabra", "zq🙂", None]
    docs = create_documents_df(spark, enumerate(texts))
    is_held_out = col("doc_id") >= len(train_texts)
    actual = collect_sorted_rows(
        score_documents(docs, is_held_out, depth, broadcast_bytes), "doc_id", "score"
    )
    expected = [models.context_tree_score(train_texts, text, depth) for text in texts]
    assert [score for _, score in actual] == pytest.approx(expected, rel=1e-9)


def test_next_byte_probabilities_sum_to_one_with_large_counts(spark):
    train_counts = {b"abcd": 3 * 10**13, b"abce": 5, b"xbcd": 10**9, b"xycz": 7}
    query_ngrams = [
        context + bytes([byte]) for context in (b"abc", b"qqq") for byte in range(256)
    ]
    rows = [
        (int.from_bytes(ngram), 1, train_counts.get(ngram, 0))
        for ngram in {*train_counts, *query_ngrams}
    ]
    scores_df = score_ngrams(
        spark.createDataFrame(rows, ["term", "occurrences", "marked"]), 3
    )
    score_by_term = dict(collect_sorted_rows(scores_df, "term", "score"))
    for context_ngrams in (query_ngrams[:256], query_ngrams[256:]):
        assert sum(
            10 ** score_by_term[int.from_bytes(ngram)] for ngram in context_ngrams
        ) == pytest.approx(1)


def test_score_documents_handles_edge_cases(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    scores_df = score_documents(docs, col("doc_id") == 70, broadcast_bytes=50_000)
    train_counts = count_token_frequencies(
        text for doc_id, text in make_edge_case_rows() if doc_id not in (70, None)
    )
    expected = [
        (doc_id, *models.compute_unigram_scores(train_counts, text))
        for doc_id, text in make_edge_case_rows()
    ]
    expected.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    actual = collect_sorted_rows(scores_df, "doc_id", *BASE_SCORE_COLUMNS, "score")
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-10
    )
    assert all(-math.inf < row[-1] < 0 for row in actual)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scores_df = score_documents(create_documents_df(spark, [(1, "a b")]), lit(True))
    assert collect_sorted_rows(scores_df, *BASE_SCORE_COLUMNS, "bits_per_byte") == [
        pytest.approx((3, 0, 0, 0, 8))
    ]


def test_score_documents_handles_empty_input(spark):
    assert (
        collect_sorted_rows(score_documents(create_documents_df(spark, []), lit(False)))
        == []
    )
