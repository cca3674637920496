"""Tests that the inverted index finds exactly the same benchmark matches as a brute-force scan."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import array_join

from footfall.llm import queries, queries_sql
from footfall.llm.decontamination import measure_contamination, drop_contaminated
from footfall.llm.inverted_index import build_index, find_passages
from footfall.llm.tables import BENCHMARK
from tests.helpers import collect_sorted_rows
from tests.llm import models
from tests.llm.corpus import (
    LONG_TEXT,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    fetch_sorted_sql_rows,
    read_table_rows,
    with_conflicting_columns,
)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, BENCHMARK.schema)


def summary(result_df):
    return Counter(
        collect_sorted_rows(
            result_df, "doc_id", "n_words", "n_hit", array_join("item_ids", ",")
        )
    )


def test_query_matches_brute_force_and_sql(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    items = read_table_rows(medium_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *fields,
            n_hit,
            len(ids and ids.split(",")),
            sha256(ids.encode()).hexdigest(),
            n_hit > 0,
        )
        for *fields, n_hit, ids in models.compute_contamination(rows, items)
    ]
    assert collect_sorted_rows(queries.benchmark_overlap(spark, medium_dir)) == sorted(
        expected
    )
    assert fetch_sorted_sql_rows(medium_dir, queries_sql.BENCHMARK_OVERLAP) == sorted(
        expected
    )
    assert any(row[-1] for row in expected)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (9, "ONE!"),
        (10, "one"),
        (10, "one"),
        (2, None),
        (3, "..."),
        (None, "two, words"),
    ]
    items += [
        (4, LONG_TEXT[-200:]),
        (5, generate_text(1, 40)[30:]),
        (5, generate_text(4, 25)),
        (6, "words é"),
    ]
    docs_df = create_documents_df(spark, make_edge_case_rows())
    benchmark_df = create_benchmark_df(spark, items)
    result_df = measure_contamination(
        with_conflicting_columns(docs_df), with_conflicting_columns(benchmark_df)
    )
    assert summary(result_df) == Counter(
        models.compute_contamination(make_edge_case_rows(), items)
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_matching_with_high_frequency_words(spark, slop):
    rng = random.Random(slop)

    def generate_rows(count, min_words, max_words):
        lengths = (rng.randint(min_words, max_words) for _ in range(count))
        return list(
            enumerate(" ".join(rng.choices("abcdef", k=length)) for length in lengths)
        )

    rows = generate_rows(150, 0, 60)
    items = generate_rows(6, 3, 7)
    result_df = measure_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items), 4, slop
    )
    assert summary(result_df) == Counter(
        models.compute_contamination(rows, items, 4, slop)
    )


def test_spans_cover_each_matched_word_once(spark):
    benchmark_df = create_benchmark_df(
        spark, [(1, "b c d"), (2, "c d e"), (3, "c"), (4, "g")]
    )
    (row,) = measure_contamination(
        create_documents_df(spark, [(1, "a b c d e f g")]), benchmark_df
    ).collect()
    assert (row.n_hit, row.spans) == (5, [(1, 4), (4, 5), (6, 7)])


def test_persisted_index_supports_multi_block_benchmark(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(20)]
    build_index(create_documents_df(spark, rows)).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    passages_df = find_passages(
        index_df, create_benchmark_df(spark, rows[::2]), block_bytes=1_000
    )
    expected = [(doc_id, str(doc_id), 0, 30) for doc_id in range(0, 20, 2)]
    assert (
        collect_sorted_rows(passages_df, "doc_id", "item_id", "start", "stop")
        == expected
    )


def test_drops_only_contaminated_rows(spark):
    rows = [(1, "a b c"), (2, "a c b"), (3, None), (None, "x a b c")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, [(1, "A, B, C")]))
    assert (clean_df.columns, collect_sorted_rows(clean_df, "doc_id")) == (
        docs_df.columns,
        [(2,), (3,)],
    )


def test_empty_tables(spark):
    assert (
        collect_sorted_rows(
            measure_contamination(
                create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
            )
        )
        == []
    )
    for text, items in [("a", []), (None, [(1, "a")]), ("a", [(1, None)])]:
        result_df = measure_contamination(
            create_documents_df(spark, [(1, text)]), create_benchmark_df(spark, items)
        )
        assert collect_sorted_rows(result_df, "n_hit", "contaminated") == [(0, False)]
