"""Replace PII with format-preserving pseudonyms, using only built-in Spark SQL functions.

A pseudonym is a keyed permutation of the original value, so the mapping is deterministic and
one-to-one across all documents and runs, without a lookup table or a shuffle.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from footfall.llm.feistel import FeistelCipher, let
from footfall.llm.identifiers import (
    PII_PREFILTER_PATTERN,
    PII_TYPES,
    PII_PATTERN,
    replace_matches,
)

SECRET_OPTION = "spark.footfall.pseudonymSecret"
# This fallback is public and provides no security. It only makes trial runs reproducible.
_FALLBACK_SECRET = "footfall-trial"

_log = logging.getLogger(__name__)


def get_session_secret(spark: SparkSession) -> str:
    """Return the secret from the session config, or warn and return the public fallback."""
    secret = spark.conf.get(SECRET_OPTION, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can reverse the pseudonyms", SECRET_OPTION
        )
    return secret or _FALLBACK_SECRET


def _replace_pii(text: Column, cipher: FeistelCipher) -> Column:
    """Return a struct of the rewritten ``text`` and the replaced PII ``kinds``, in match order."""

    def classify_and_pseudonymise(value: Column) -> Column:
        branches = (
            when(
                value.rlike(f"^(?:{pii_type.shape})$"),
                struct(
                    lit(name).alias("kind"),
                    pii_type.pseudonym(value, cipher).alias("new"),
                ),
            )
            for name, pii_type in PII_TYPES.items()
        )
        return struct(value.alias("old"), coalesce(*branches).alias("verdict"))

    def apply_replacements(matches: Column) -> Column:
        replacements = transform(
            matches, lambda match: coalesce(match.verdict.new, match.old)
        )
        valid_results = F.filter(matches.verdict, lambda result: result.new.isNotNull())
        rewritten = when(
            size(matches) > 0, replace_matches(text, PII_PATTERN, replacements)
        ).otherwise(text)
        return struct(rewritten.alias("text"), valid_results.kind.alias("kinds"))

    candidates = when(
        text.rlike(PII_PREFILTER_PATTERN), regexp_extract_all(text, lit(PII_PATTERN), 0)
    )
    return let(
        transform(candidates.otherwise(array()), classify_and_pseudonymise),
        apply_replacements,
    )


def pseudonymise(docs_df: DataFrame, secret: str) -> DataFrame:
    """Pseudonymise the PII in ``docs_df`` and return doc_id, text, n_replaced and kinds.

    Replaces email addresses, credentials, IBANs, card numbers, IP addresses, US social security
    numbers, dates and phone numbers. Values that fail a checksum or range check are left unchanged.
    Pseudonyms preserve length, so character offsets do not change. Anyone who knows ``secret`` or
    can read the query plan can reverse them.

    Null and empty texts pass through unchanged, and texts are never truncated. There is one output
    row per input row, including duplicates and rows with a null id. Other columns are ignored, and
    empty input gives empty output.
    """
    rewritten_df = docs_df.select(
        "doc_id", inline(array(_replace_pii(col("text"), FeistelCipher(secret))))
    )
    return rewritten_df.select(
        "doc_id", "text", size("kinds").cast("bigint").alias("n_replaced"), "kinds"
    )


def with_pseudonyms(docs_df: DataFrame, secret: str) -> DataFrame:
    """Rewrite the text column as ``pseudonymise`` does, keeping all rows and other columns."""
    return docs_df.withColumn(
        "text", _replace_pii(col("text"), FeistelCipher(secret)).text
    )


def reverse_pseudonymisation(docs_df: DataFrame, secret: str) -> DataFrame:
    """Restore the original text from the output of ``with_pseudonyms``."""
    return docs_df.withColumn(
        "text", _replace_pii(col("text"), FeistelCipher(secret, inverse=True)).text
    )
