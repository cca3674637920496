"""Tests for language identification, evaluated on held-out texts."""

import random
import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import queries
from footfall.llm.language import (
    get_language_family,
    fit_language_model,
    identify_languages,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)

# Synthetic languages. Languages in the same family differ by only two syllables.
SYLLABLES = {
    "da": "sk en er or ud æg øj",
    "nb": "sk en er or ud ik øy",
    "sv": "sk en er or ud äg ök",
    "es": "la os ra me do ñe ón",
    "pt": "la os ra me do ão nh",
    "zh": "的 一 是 不 了 人 我",
}


def sample(lang, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(15)
    )


@pytest.fixture(scope="module")
def model(spark):
    sizes = dict.fromkeys(SYLLABLES, 20) | {"da": 400}
    texts = [
        (sample(lang, seed), lang)
        for lang, size in sizes.items()
        for seed in range(size)
    ]
    texts += [
        (sample("es", 0), None),
        (None, "fi"),
        ("123", "fi"),
        *[(sample("nb", 0), "nb")] * 20,
    ]
    rows = [(doc_id, text, lang) for doc_id, (text, lang) in enumerate(texts)]
    return fit_language_model(
        with_conflicting_columns(create_documents_df(spark, rows)),
        sample_per_language=30,
    )


def test_query_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions = queries.languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out)
        > 0.98
    )


def test_trains_classifiers_between_and_within_families(model):
    assert model.families == {
        "germanic": ["da", "nb", "sv"],
        "romance": ["es", "pt"],
        "other": ["zh"],
    }
    assert len(model.machines) == 3 + 3 + 1
    assert get_language_family("PT-br") == "romance"


def test_distinguishes_closely_related_languages(model):
    labels = [lang for lang in SYLLABLES for _ in range(50)]
    texts = [sample(lang, -1 - seed).upper() for seed, lang in enumerate(labels)]
    langs, scores = model.predict(pa.array(texts))
    assert np.mean(langs == np.array(labels)) > 0.98
    assert scores.mean() > 0.8


def test_batch_scores_match_single_row_scores(model):
    texts = ["sk", "", "ão", "1 la", "的"]
    single_row_scores = [model.predict(pa.array([text]))[1][0] for text in texts]
    assert model.predict(pa.array(texts))[1] == pytest.approx(single_row_scores)


def test_handles_edge_case_rows(spark, model):
    rows = make_edge_case_rows() + [(80, "12 + 3 = 🙂 ١٢")]
    predictions = identify_languages(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    ).collect()
    for (doc_id, text), row in zip(rows, predictions, strict=True):
        assert row.doc_id == doc_id and 0 <= row.score <= 1
        assert row.lang_pred in (
            SYLLABLES if any(map(str.isalpha, text or "")) else ["und"]
        )


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], ("und", 0)), ([(1, "a", "xx")], ("xx", 1))]
)
def test_model_trained_on_zero_or_one_language(spark, labelled, expected):
    fitted_model = fit_language_model(create_documents_df(spark, labelled))
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, [(5, "text")]), fitted_model)
    ) == [(5, *expected)]
    assert (
        collect_sorted_rows(
            identify_languages(create_documents_df(spark, []), fitted_model)
        )
        == []
    )
