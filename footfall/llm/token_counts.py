"""Count tokens per document without materializing the documents' token ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length

from footfall.llm.tasks import map_texts, sanitize_text
from footfall.llm.tokenizer import load_tokenizer, read_tokenizer_definition
from footfall.llm.vocabulary import (
    BROADCAST_BYTES,
    TermTable,
    count_terms,
    sum_over_terms,
)
from footfall.storage.scratch import materialize


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for each row of ``docs`` (doc_id, text).

    Each distinct pre-token in the corpus is tokenized once. The token counts are joined with each
    document's pre-token frequencies and summed. A special token in the text counts as one token.

    Null or empty text has zero tokens, and long text is never truncated. Each input row produces
    one output row, including duplicates and rows with a null id. Other columns are ignored, and
    empty input produces empty output.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )

    def pre_tokenize(texts):
        return load_tokenizer(definition.value).pre_tokens(texts)

    def count_tokens_per_term(chunk):
        n_tokens = load_tokenizer(definition.value).count_pieces(chunk["text"])
        return chunk["text"], chunk["occurrences"], n_tokens

    texts = docs.select("doc_id", sanitize_text())
    term_counts = count_terms(texts, pre_tokenize, "binary", lit(True))
    term_stats = map_texts(
        term_counts.select(col("term").alias("text"), "occurrences"),
        count_tokens_per_term,
        "term binary, occurrences bigint, n_tokens bigint",
    )
    term_stats = materialize(term_stats).withColumn(
        "n_bytes", octet_length("term").cast("bigint")
    )
    table = TermTable(pre_tokenize, term_stats, ["n_bytes", "n_tokens"])
    sums = sum_over_terms(texts, [table], broadcast_bytes)
    return sums.select(
        "doc_id", col("n_bytes").cast("bigint"), col("n_tokens").cast("bigint")
    )
