"""Tests for text statistics, quantile sketches and adaptive quality thresholds."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from footfall.llm import quantiles, queries
from footfall.llm.quality import drop_low_quality, evaluate_quality
from footfall.llm.signals import COUNT_FIELDS
from tests.helpers import collect_sorted_rows
from tests.llm import models
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def test_quality_query_matches_reference_counts_and_labels(spark, medium_dir):
    actual = {
        row.doc_id: row for row in queries.quality_verdicts(spark, medium_dir).collect()
    }
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        counts = models.compute_text_counts(text)
        assert actual[doc_id][1:7] == (
            *counts,
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0],
        )
    confusion_matrix = Counter(
        (label, actual[doc_id].kept)
        for doc_id, label in read_table_rows(medium_dir, "labels", "doc_id", "quality")
        if not actual[doc_id].base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_evaluation_and_filter_agree_on_edge_cases(spark):
    eight_gram = "a b c d e f g h"
    rows = make_edge_case_rows() + [
        (80, f"{eight_gram} x {eight_gram}"),
        (81, eight_gram),
        (82, "x " * 9),
        (83, "<a> #|"),
    ]
    rows += [
        (90, generate_text(5, 20), None, None),
        (91, generate_text(5, 19), None, "web"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    evaluated_df = evaluate_quality(docs)
    filtered_df = drop_low_quality(docs)
    expected = [
        (doc_id, *models.compute_text_counts(text)) for doc_id, text, *_ in rows
    ]
    assert Counter(
        collect_sorted_rows(evaluated_df, "doc_id", *COUNT_FIELDS[:5])
    ) == Counter(expected)
    assert filtered_df.columns == docs.columns
    expected_ids = [(doc_id,) for doc_id in (50, 60, 60, 70, 70, 90, None)]
    assert (
        collect_sorted_rows(filtered_df, "doc_id")
        == collect_sorted_rows(evaluated_df.filter("kept"), "doc_id")
        == expected_ids
    )


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    def make_table_text(seed):
        return generate_text(seed, 40).replace(" ", " | ")

    rows = [(seed, generate_text(seed, 40), "en", "news") for seed in range(300)]
    rows += [(seed, make_table_text(seed), "en", "tables") for seed in range(300, 360)]
    rows += [(seed, make_table_text(seed), "xx", "tables") for seed in range(400, 420)]
    rows += [(seed, make_table_text(seed), "xx", "lists") for seed in range(420, 460)]
    rows += [
        (-1, make_table_text(0), "en", "news"),
        (-2, make_table_text(0), "en", "tiny"),
    ]
    rows += [(-3, generate_text(0, 40).upper(), "en", "news")]
    rejected_df = evaluate_quality(create_documents_df(spark, rows)).filter(
        ~col("kept")
    )
    assert collect_sorted_rows(rejected_df, "doc_id", "outliers") == [
        (-3, ["capitals"]),
        (-2, ["punctuation", "symbols"]),
        (-1, ["punctuation", "symbols"]),
    ]


def test_evaluate_quality_handles_empty_input(spark):
    assert collect_sorted_rows(evaluate_quality(create_documents_df(spark, []))) == []


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    rng = random.Random(3)
    values = [0.0] * 500 + [rng.lognormvariate(0, 4) for _ in range(2_000)]
    rows = [(0, i % 7, value) for i, value in enumerate(values)]
    df = spark.createDataFrame(rows, ["key", "load", "x"])
    merged_df = quantiles.merge_sketches(
        quantiles.build_sketch(df, ["key", "load"], "x"), ["key"]
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        quantiles.build_sketch(df, ["key"], "x")
    )
    levels = {"low": 0.1, "middle": 0.5, "high": 0.99, "top": 1.0}
    exact = np.quantile(values, list(levels.values()), method="inverted_cdf")
    (actual,) = collect_sorted_rows(
        quantiles.estimate_quantiles(merged_df, ["key"], levels), *levels
    )
    assert actual == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)
