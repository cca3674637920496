"""Score documents with a context-tree weighting language model and a unigram baseline."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from footfall.llm.context_tree import MAX_DEPTH, SUBTREE_DEPTH, byte_grams, score_ngrams
from footfall.llm.tasks import sanitize_text
from footfall.llm.terms import split_words
from footfall.llm.vocabulary import (
    BROADCAST_BYTES,
    TermTable,
    count_terms,
    sum_over_terms,
)
from footfall.storage.scratch import materialize

SMOOTHING = 0.1


def _fit_context_tree_model(texts: DataFrame, depth: int) -> TermTable:
    splitter = partial(byte_grams, depth=depth)
    ngram_counts = materialize(count_terms(texts, splitter, "bigint", ~col("held_out")))
    ngram_scores = materialize(score_ngrams(ngram_counts, depth)).withColumn(
        "n_symbols", lit(1)
    )
    return TermTable(splitter, ngram_scores, ["score", "n_symbols"])


def _fit_unigram_model(texts: DataFrame) -> tuple[TermTable, dict[str, Column]]:
    """Return the per-word values and the expressions that add the end token to their sums."""
    word_counts = materialize(
        count_terms(texts, split_words, "binary", ~col("held_out"))
    )
    n_end_tokens = texts.filter(~col("held_out")).count()
    n_words, n_distinct = word_counts.agg(
        F.sum("marked"), count_if(col("marked") > 0)
    ).first()
    n_tokens = (n_words or 0) + n_end_tokens
    normalizer = n_tokens + SMOOTHING * (n_distinct + (n_end_tokens > 0) + 1)
    value_cols = {
        "n_tokens": lit(1),
        "n_known": (col("marked") > 0).cast("int"),
        "base_score": log10((col("marked") + SMOOTHING) / normalizer),
    }
    total_cols = {
        "n_tokens": col("n_tokens").cast("bigint") + 1,
        "n_known": col("n_known").cast("bigint") + int(n_end_tokens > 0),
        "train_tokens": lit(n_tokens).cast("bigint"),
        "base_score": col("base_score")
        + math.log10((n_end_tokens + SMOOTHING) / normalizer),
    }
    return (
        TermTable(split_words, word_counts.withColumns(value_cols), list(value_cols)),
        total_cols,
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = 4,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text) that are not ``held_out``, then score all rows.

    ASCII letters are lowercased. Returns doc_id and held_out, followed by:

    - n_tokens, n_known, train_tokens and base_score, from a unigram model of whitespace-separated
      words and an end token, with additive smoothing;
    - score, the log10 probability of the text's bytes and end token under context-tree weighting
      with ``depth`` bytes of context, and bits_per_byte, the corresponding code length per symbol.

    Null or empty text is scored as just the end token, and long text is never truncated. A null
    ``held_out`` is treated as true. Without training rows, every bit has probability 0.5. Each
    input row is counted and produces one output row, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces empty output.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between {SUBTREE_DEPTH} and {MAX_DEPTH}")
    held_out = coalesce(held_out, lit(True)).alias("held_out")
    texts = docs.select("doc_id", held_out, sanitize_text())
    unigrams, total_cols = _fit_unigram_model(texts)
    sums = sum_over_terms(
        texts, [unigrams, _fit_context_tree_model(texts, depth)], broadcast_bytes
    )
    return sums.select(
        "doc_id",
        "held_out",
        *(total.alias(name) for name, total in total_cols.items()),
        "score",
        (-col("score") * math.log2(10) / col("n_symbols")).alias("bits_per_byte"),
    )
