"""Detect and remove documents contaminated with benchmark text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from footfall.llm.groups import exclude_doc_ids
from footfall.llm.inverted_index import (
    build_index,
    find_passages,
    get_indexed_documents,
)


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Measure the overlap of each row of ``docs`` (doc_id, text) with ``benchmark`` (item_id, text).

    See ``find_passages`` for the matching rules. Returns doc_id, n_words, n_hit (number of words
    covered by any match), item_ids (matched items, as sorted strings), spans (sorted,
    non-overlapping ranges of matched words) and contaminated.

    Null or empty document and item texts have no words, and text is never truncated. Each row of
    ``docs`` produces one output row, including duplicates and rows with a null ID. Duplicate items
    count once, and items with a null ID produce hits but are not listed. Other columns are ignored.
    An empty benchmark flags no documents, and empty ``docs`` gives empty output.
    """
    index = build_index(docs)
    row_keys = ["segment", "slot"]
    start, stop = col("start"), col("stop")
    doc_window = Window.partitionBy(*row_keys).orderBy(start, stop)
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    span = when(start < stop, struct(start, stop))
    hits = (
        find_passages(index, benchmark, window_words, slop)
        .withColumn("start", greatest(start, F.max(stop).over(preceding_window)))
        .groupBy(*row_keys)
        .agg(
            F.sum(span.stop - span.start).alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
            sort_array(collect_list(span)).alias("spans"),
        )
    )
    docs_with_hits = get_indexed_documents(index).join(hits, row_keys, "left")
    return docs_with_hits.select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns.

    If a row is contaminated, all rows with the same ID are dropped. Null IDs are treated as equal.
    """
    return exclude_doc_ids(
        docs, find_passages(build_index(docs), benchmark, window_words, slop)
    )
