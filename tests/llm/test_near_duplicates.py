"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import queries, queries_sql
from footfall.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from footfall.llm.own_shingles import count_exclusive_shingles
from footfall.llm.shingles import ShingleSets
from tests.helpers import collect_sorted_rows
from tests.llm import models
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    fetch_sorted_sql_rows,
    read_table_rows,
    with_conflicting_columns,
)


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_query_matches_brute_force_and_sql(spark, medium_dir):
    expected = models.find_near_duplicates(
        read_table_rows(medium_dir, "documents", "doc_id", "text"), 85
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, medium_dir)) == sorted(
        expected
    )
    assert fetch_sorted_sql_rows(
        medium_dir, queries_sql.NEAR_DUPLICATE_GROUPS
    ) == sorted(expected)
    assert not all(is_kept for *_, is_kept in expected)


def test_handles_edge_case_rows_transitive_matches_and_threshold_boundary(spark):
    rows = make_edge_case_rows() + [
        (100, "ONE"),
        (101, "two\twords"),
        (102, ""),
        (103, generate_text(4, 25)),
    ]
    rows += [
        (104, generate_text(3, 35)),
        (105, "É"),
        (106, "é"),
        (107, generate_text(1, 40)),
    ]
    rows += [(200, numbered_words(0, 24)), (201, numbered_words(0, 20))]
    rows += [(202, numbered_words(9, 24))]
    rows += [
        (300 + step, numbered_words(100 + 8 * step, 200 + 8 * step))
        for step in range(12)
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert Counter(collect_sorted_rows(groups_df)) == Counter(
        models.find_near_duplicates(rows, 80)
    )
    components = dict(collect_sorted_rows(groups_df, "doc_id", "component_id"))
    assert (components[201], components[202], components[311]) == (200, 202, 300)


def test_candidate_groups_exceeding_block_size_lose_no_matches(spark):
    base = generate_text("base", 120)
    passage = generate_text("passage", 70)
    texts = [base] * 30 + [
        apply_random_edits(base, 1 + seed % 5, seed) for seed in range(120)
    ]
    texts += [
        apply_random_edits(generate_text("sparse", 90), 2, seed) for seed in range(150)
    ]
    texts += [f"{passage} {generate_text(seed // 2, 25)} {seed}" for seed in range(120)]
    rows = list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(block_shingles=6_000)
    )
    assert collect_sorted_rows(groups_df) == sorted(
        models.find_near_duplicates(rows, 80)
    )


@pytest.mark.parametrize("shards", [1, 5])
def test_exclusive_shingles_appear_in_every_member_and_no_other_component(
    spark, shards
):
    rows = [(1, "a b c x"), (1, "a b d x"), (2, "x e f g e"), (3, "x"), (4, "")]
    texts_df = spark.createDataFrame(rows, ["component_id", "text"])
    assert collect_sorted_rows(count_exclusive_shingles(texts_df, 1, shards)) == [
        (1, 2),
        (2, 3),
    ]


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (3, generate_text(1, 50)),
        (1, generate_text(1, 50) + " more"),
        (2, None),
        (None, generate_text(1, 50)),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "row") == [
        (1, "extra"),
        (2, "extra"),
        (None, "extra"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_groups(create_documents_df(spark, [])))
        == []
    )


@pytest.mark.parametrize("n_shingles", [3, 30, 900])
def test_sketches_have_no_empty_bins_and_match_independent_hash_accuracy(n_shingles):
    sketch_size = 160
    shift = n_shingles // 3
    texts = []
    for offset in range(0, 200 * 2_000, 2_000):
        texts += [
            numbered_words(start, start + n_shingles + 4)
            for start in (offset, offset + shift)
        ]
    sketches = ShingleSets.of(pa.array(texts), 5).sketches(sketch_size)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert sketches.max() < np.iinfo(np.uint64).max
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.1 * (0.25 / sketch_size) ** 0.5


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
