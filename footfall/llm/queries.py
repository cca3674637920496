"""Predefined corpus queries that run over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from footfall.llm.decontamination import measure_contamination
from footfall.llm.extraction import extract_text
from footfall.llm.language import fit_language_model, identify_languages
from footfall.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from footfall.llm.packing import build_boundary_records, pack_documents
from footfall.llm.pseudonyms import pseudonymise, get_session_secret
from footfall.llm.quality import evaluate_quality
from footfall.llm.scoring import score_documents
from footfall.llm.tables import BENCHMARK, DOCUMENTS, PAGES
from footfall.llm.token_counts import count_tokens

TOKEN_LIMIT = 512


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and kept flag, at a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with format-preserving pseudonyms."""
    return pseudonymise(DOCUMENTS.read(spark, data_dir), get_session_secret(spark))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    contamination_df = measure_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and flags, with thresholds per language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = evaluate_quality(DOCUMENTS.read(spark, data_dir))
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "outliers"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2,048-token training sequences."""
    return build_boundary_records(pack_documents(DOCUMENTS.read(spark, data_dir))).drop(
        "ids"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs_df = DOCUMENTS.read(spark, data_dir)
    held_out = _assign_fold(4) == 2
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's title and visible text, preserving paragraphs, lists and tables."""
    return extract_text(PAGES.read(spark, data_dir))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on 90% of the corpus."""
    return score_documents(
        DOCUMENTS.read(spark, data_dir), held_out=_assign_fold(10) == 0
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 512-token context limit."""
    counts_df = count_tokens(DOCUMENTS.read(spark, data_dir))
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)
