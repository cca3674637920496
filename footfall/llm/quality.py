"""Quality filtering with adaptive thresholds per language and source.

A signal passes if it lies within the interquartile range (IQR) fences of its language and source.
Unlike a fixed percentile cutoff, IQR fences remove nothing from a group that has no outliers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from footfall.llm import quantiles
from footfall.llm.signals import COUNT_FIELDS, compute_text_counts
from footfall.llm.tasks import sanitize_text
from footfall.operators.joins import lookup_join
from footfall.storage.scratch import materialize

GROUP_KEYS = ["lang", "source"]


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric defined as the ratio of two text counts.

    Attributes:
        resolution: The minimum IQR. Most texts contain no symbols, so without this floor a single
            symbol would make a text an outlier.
        two_sided: Whether to flag low outliers as well as high ones.
    """

    numerator: str
    denominator: str
    resolution: float
    two_sided: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.4, two_sided=True),
    "symbols": QualitySignal("n_symbols", "word_chars", 0.008),
    "punctuation": QualitySignal("n_punctuation", "word_chars", 0.02),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.04),
    "echoes": QualitySignal("n_echoes", "n_words", 0.04),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.09),
}


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the document quality checks.

    Attributes:
        min_words: The minimum word count, applied to all groups.
        max_repeat_percent: The maximum percentage of words in repeated windows, in all groups.
        fence: The IQR multiplier: how many IQRs a signal may lie beyond the nearer quartile.
        min_group_size: A (language, source) group with fewer documents falls back to the
            language's thresholds, and a language with fewer falls back to those of the corpus.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    fence: float = 6.0
    min_group_size: int = 50

    def base_failed(self) -> Column:
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive


def _group_columns() -> list[Column]:
    return [
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in GROUP_KEYS
    ]


def _with_text_counts(df: DataFrame, text_col: str) -> DataFrame:
    counts_df = df.withColumn(
        "counts", compute_text_counts(df.sparkSession, sanitize_text(text_col))
    )
    return counts_df.select(*df.columns, "counts.*")


def _signal_values() -> Column:
    values = [
        try_divide(signal.numerator, signal.denominator) for signal in SIGNALS.values()
    ]
    return map_from_arrays(lit(list(SIGNALS)), array(*values))


def compute_text_metrics(docs_df: DataFrame) -> DataFrame:
    """Return the doc_id, lang, source and text counts of each row."""
    return _with_text_counts(
        docs_df.select("doc_id", *_group_columns(), "text"), "text"
    ).drop("text")


def sketch_signals(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per language, source and signal from texts passing the base rules."""
    values_df = metrics_df.filter(~rules.base_failed()).select(
        *GROUP_KEYS, explode(_signal_values()).alias("signal", "value")
    )
    return quantiles.build_sketch(values_df, [*GROUP_KEYS, "signal"], "value")


def compute_thresholds(
    sketches_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the ``limits`` (signal, low, high) for each language and source.

    ``sketches_df`` may be a union of sketches from several loads.
    """
    sketches_df = materialize(sketches_df)

    def estimate_quartiles(name: str, keys: list[str], min_count: int) -> DataFrame:
        quartiles_df = quantiles.estimate_quantiles(
            quantiles.merge_sketches(sketches_df, keys), keys, {"q1": 0.25, "q3": 0.75}
        )
        return quartiles_df.select(
            *keys, when(col("n") >= min_count, struct("q1", "q3")).alias(name)
        )

    def get_signal_setting(field: str) -> Column:
        values = [getattr(signal, field) for signal in SIGNALS.values()]
        return map_from_arrays(lit(list(SIGNALS)), lit(values))[col("signal")]

    # Broadcast the corpus-level quartiles, which have only one row per signal.
    fallback_df = estimate_quartiles(
        "of_lang", ["lang", "signal"], rules.min_group_size
    ).join(broadcast(estimate_quartiles("of_corpus", ["signal"], 0)), "signal")
    group_quartiles_df = estimate_quartiles(
        "of_group", [*GROUP_KEYS, "signal"], rules.min_group_size
    )
    quartiles = coalesce("of_group", "of_lang", "of_corpus")
    margin = rules.fence * greatest(
        quartiles.q3 - quartiles.q1, get_signal_setting("resolution")
    )
    limit = struct(
        "signal",
        when(get_signal_setting("two_sided"), quartiles.q1 - margin)
        .otherwise(0.0)
        .alias("low"),
        (quartiles.q3 + margin).alias("high"),
    )
    joined_df = lookup_join(
        group_quartiles_df, materialize(fallback_df), ["lang", "signal"]
    )
    return joined_df.groupBy(*GROUP_KEYS).agg(
        sort_array(collect_list(limit)).alias("limits")
    )


def _with_quality_flags(df: DataFrame, rules: QualityRules) -> DataFrame:
    values = _signal_values()
    violations = F.filter(
        "limits", lambda limit: ~values[limit.signal].between(limit.low, limit.high)
    )
    flagged_df = df.withColumns(
        {
            "base_failed": rules.base_failed(),
            "outliers": coalesce(violations.signal, array()),
        }
    )
    return flagged_df.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def evaluate_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Check ``docs_df`` (doc_id, text, lang, source) against thresholds computed from all its rows.

    Returns doc_id, the text counts, base_failed, outliers (the signals outside their thresholds)
    and kept. Thresholds are inclusive.

    Null or empty texts have no words and fail, and texts are never truncated. A null language or
    source is treated as an empty string. Every row is evaluated and counted in the sketches,
    including duplicates and rows with a null id. Other columns are ignored, and empty input gives
    empty output.
    """
    metrics_df = materialize(compute_text_metrics(docs_df))
    thresholds_df = materialize(
        compute_thresholds(sketch_signals(metrics_df, rules), rules)
    )
    flagged_df = _with_quality_flags(
        lookup_join(metrics_df, thresholds_df, GROUP_KEYS, "left"), rules
    )
    return flagged_df.select("doc_id", *COUNT_FIELDS, "base_failed", "outliers", "kept")


def drop_low_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` flags as kept, with all their columns.

    Text metrics are computed twice, which is cheaper than shuffling the texts to join the flags.
    """
    thresholds_df = materialize(
        compute_thresholds(sketch_signals(compute_text_metrics(docs_df), rules), rules)
    )
    nested_df = docs_df.select(*_group_columns(), struct("*").alias("row"))
    joined_df = _with_text_counts(
        lookup_join(nested_df, thresholds_df, GROUP_KEYS, "left"), "row.text"
    )
    return _with_quality_flags(joined_df, rules).filter("kept").select("row.*")
