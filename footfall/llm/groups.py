"""Skew-resistant joins shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from footfall.operators.joins import lookup_join
from footfall.storage.scratch import materialize

_NUM_SALT_BUCKETS = 64


def with_group_aggregates(
    df: DataFrame, key: str, aggregates: dict[str, Column], having: Column
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window function, this never needs a whole group in one partition. Rows are salted by
    ``doc_id``, and each group's aggregates are replicated only to the salt buckets it occupies.
    Spark may split a bucket further.
    """
    salted_df = df.withColumn(
        "lane", pmod(xxhash64("doc_id"), lit(_NUM_SALT_BUCKETS)).cast("int")
    )
    aggregated_df = salted_df.groupBy(key).agg(
        bit_or(expr("shiftleft(1L, lane)")).alias("lanes"),
        having.alias("wanted"),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
    )
    replicated_df = (
        aggregated_df.filter("wanted")
        .withColumn("lane", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1))))
        .filter(bit_get("lanes", "lane") == 1)
    )
    return salted_df.join(replicated_df, [key, "lane"]).select(*df.columns, *aggregates)


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids`` with a null-safe anti join, keeping all columns."""
    join_keys = {
        "no_id": isnull("doc_id"),
        "id": coalesce(col("doc_id").cast("bigint"), lit(0)),
    }
    key_columns = [key_expr.alias(name) for name, key_expr in join_keys.items()]
    keyed_docs = docs.select(*key_columns, struct("*").alias("row"))
    excluded_keys = materialize(ids.select(*key_columns).distinct())
    return lookup_join(keyed_docs, excluded_keys, list(join_keys), "anti").select(
        "row.*"
    )
