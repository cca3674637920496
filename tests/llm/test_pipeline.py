"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from footfall.llm.tables import BENCHMARK, DOCUMENTS
from footfall.llm.tokenizer import default_tokenizer_path
from footfall.operators.joins import BROADCAST_BYTES_CONF
from tests.helpers import check_concurrently, collect_sorted_rows, write_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_IDS = Counter(doc_id for doc_id, _ in make_edge_case_rows())
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": Counter([50, 60, 60, 70, 70, None]),
    "near_dedup": EDGE_CASE_IDS,
    "decontamination": EDGE_CASE_IDS - Counter([70, 70]),
    "pii": EDGE_CASE_IDS,
    "packing": EDGE_CASE_IDS,
}


def write_data_dir(path, texts, benchmark_text):
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    write_rows(path / "documents.parquet", DOCUMENTS, rows)
    write_rows(path / "benchmark.parquet", BENCHMARK, [(1, benchmark_text)])
    return str(path)


def test_packed_tokens_reflect_every_stage(spark, tmp_path):
    benchmark_text = generate_text("benchmark", 15)
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(10, 20)}
    # This email address is synthetic test data.
    email = "ann@example.com"
    texts = clean_texts | {
        1: clean_texts[10].upper(),
        2: "too short",
        3: f"{generate_text(3, 50)} {benchmark_text}",
        4: f"{generate_text(4, 50)} {email}",
        21: clean_texts[11],
        22: clean_texts[12] + " and more",
    }
    packed_df = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, texts, benchmark_text)
    )
    token_ids_by_doc = {}
    for doc_id, _, token_bytes in collect_sorted_rows(
        packed_df, "doc_id", "start", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_bytes, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    redacted_text = decoded.pop(4)
    assert decoded == clean_texts
    assert redacted_text.startswith(generate_text(4, 50)) and len(redacted_text) == len(
        texts[4]
    )
    assert email not in redacted_text


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_each_stage_handles_edge_case_rows(spark, tmp_path, broadcast_bytes):
    data_dir = write_data_dir(tmp_path, {}, generate_text(2, 30))

    def check_stage(session, name):
        session.conf.set(BROADCAST_BYTES_CONF, broadcast_bytes)
        docs_df = with_conflicting_columns(
            create_documents_df(session, make_edge_case_rows())
        )
        result_df = dict(corpus_pipeline.STAGES)[name](session, docs_df, data_dir)
        if name == "packing":
            result_df = result_df.filter("start = 0")
        else:
            assert result_df.columns == corpus_pipeline.COLUMNS
        assert (
            Counter(doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id"))
            == EXPECTED_IDS_BY_STAGE[name]
        )

    assert [name for name, _ in corpus_pipeline.STAGES] == list(EXPECTED_IDS_BY_STAGE)
    check_concurrently(spark, check_stage, list(EXPECTED_IDS_BY_STAGE))


@pytest.mark.parametrize("texts", [{}, {1: "too short"}])
def test_all_stages_handle_empty_input(spark, tmp_path, texts):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_data_dir(tmp_path, texts, "quoted"))
        )
        == []
    )
