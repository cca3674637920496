"""Count the shingles that are exclusive to one component of documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from footfall.llm.arrays import lengths_to_offsets, to_list_array
from footfall.llm.shingles import ShingleSets
from footfall.llm.tasks import map_partitions, map_texts

# Per shingle: the min and max id of the components that contain it, and its document frequency.
_AGGREGATIONS = {"least": "min", "greatest": "max", "holders": "sum"}
_COLUMNS = ["shingle", *_AGGREGATIONS]


def _merge_partial_aggregates(*partials: pa.Table) -> pa.Table:
    grouped = pa.concat_tables(partials).group_by("shingle", use_threads=False)
    merged = grouped.aggregate(list(_AGGREGATIONS.items()))
    agg_columns = [f"{name}_{function}" for name, function in _AGGREGATIONS.items()]
    return merged.select(["shingle", *agg_columns]).rename_columns(_COLUMNS)


def count_exclusive_shingles(
    texts_df: DataFrame, shingle_words: int, n_shards: int
) -> DataFrame:
    """Count, per ``component_id``, the shingles found in all its texts and no others (``n_own``).

    Shingles are compared by hash, so a collision can only lower a count. They are shuffled as one
    array per chunk and shard, and each shard's task keeps one row per distinct shingle in memory.
    """

    def shard_shingles(chunk):
        shingle_sets = ShingleSets.of(chunk["text"], shingle_words)
        hashes = shingle_sets.hashes().view(np.int64)
        components = chunk["component_id"].take(shingle_sets.owners)
        stats = _merge_partial_aggregates(
            pa.table([hashes, components, components, np.ones_like(hashes)], _COLUMNS)
        )
        shard_ids = stats["shingle"].to_numpy() % n_shards
        unique_shards, shard_sizes = np.unique(shard_ids, return_counts=True)
        columns = [
            column.combine_chunks()
            for column in stats.take(np.argsort(shard_ids)).columns
        ]
        return unique_shards, to_list_array(
            pa.StructArray.from_arrays(columns, _COLUMNS),
            lengths_to_offsets(shard_sizes),
        )

    def count_partition(batches):
        stats = pa.schema(dict.fromkeys(_COLUMNS, pa.int64())).empty_table()
        for batch in batches:
            stats = _merge_partial_aggregates(
                stats, pa.Table.from_struct_array(batch["held"].flatten())
            )
        exclusive = stats.filter(pc.field("least") == pc.field("greatest"))
        grouped = exclusive.group_by(["least", "holders"], use_threads=False)
        counts = grouped.aggregate([([], "count_all")])
        yield [
            counts[name].combine_chunks() for name in ("least", "holders", "count_all")
        ]

    fields = ", ".join(f"{name}: bigint" for name in _COLUMNS)
    sharded_df = map_texts(
        texts_df, shard_shingles, f"shard bigint, held array<struct<{fields}>>"
    )
    component_sizes_df = texts_df.groupBy("component_id").agg(
        count("*").alias("holders")
    )
    partial_counts_df = map_partitions(
        sharded_df.repartition(n_shards, "shard"),
        count_partition,
        "component_id bigint, holders bigint, n bigint",
    )
    return (
        partial_counts_df.groupBy("component_id", "holders")
        .agg(F.sum("n").alias("n_own"))
        .join(component_sizes_df, ["component_id", "holders"], "semi")
        .drop("holders")
    )
