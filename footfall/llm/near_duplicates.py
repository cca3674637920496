"""Near-duplicate detection using MinHash sketches, LSH banding and exact verification.

Documents that share an LSH bucket are candidates, but candidate pairs are never materialized:

1. Overlapping buckets are merged into a candidate group (keyed by ``hub``), so that each text is
   shuffled about once.
2. Each task verifies one block of a group on full shingle sets and returns a spanning forest.
   This fully resolves any group that fits in one block.
3. Larger groups are hash-partitioned into blocks twice. The two partitionings overlap, which
   connects any number of duplicates at linear cost.
4. If a large group still has several components, documents with too many exclusive shingles to
   match another component are pruned. This removes documents that only share a passage.
5. The rest are compared block against block, except within the group's largest component.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from footfall.llm.arrays import lengths_to_offsets, to_list_array
from footfall.llm.groups import with_group_aggregates, exclude_doc_ids
from footfall.llm.own_shingles import count_exclusive_shingles
from footfall.llm.shingles import ShingleSets
from footfall.llm.tasks import (
    map_groups,
    map_texts,
    materialize_large_values,
    sanitize_text,
)
from footfall.operators.components import find_connected_components
from footfall.operators.joins import lookup_join
from footfall.storage.scratch import materialize

# Fixed overhead added to each document's shingle count, to cap the number of documents per block.
_BASE_WEIGHT = 250
# Far fewer would be enough to connect duplicates, and small blocks balance well across tasks.
_DOCUMENTS_PER_RANDOM_BLOCK = 100
# Let blocks grow for very long documents, whose duplicates would otherwise never share a block.
_MIN_DOCUMENTS_PER_BLOCK = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket (a false negative) with a probability of about
    ``(1 - s ** band_size) ** bands``: by default 3e-6 at 0.8 and 7e-9 at 0.85.

    Attributes:
        threshold: The minimum Jaccard similarity for two documents to match.
        shingle_words: The number of words in a shingle.
        bands: The number of LSH bands, and so of buckets per document.
        band_size: The number of MinHash values that must be equal within a bucket.
        block_shingles: The size of the blocks compared in memory. Does not affect the matches.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def _total_weight(config: SimilarityConfig) -> Column:
    max_weight = lit(config.block_shingles / _MIN_DOCUMENTS_PER_BLOCK)
    return F.sum(least(col("n_shingles") + _BASE_WEIGHT, max_weight))


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _compute_minhash_sketches(
    texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def sketch_chunk(chunk):
        shingle_sets = ShingleSets.of(chunk["text"], config.shingle_words)
        band_keys = shingle_sets.band_keys(config.bands, config.band_size)[
            shingle_sets.sizes > 0
        ]
        buckets = to_list_array(
            band_keys.reshape(-1),
            lengths_to_offsets((shingle_sets.sizes > 0) * config.bands),
        )
        return chunk["doc_id"], shingle_sets.sizes, buckets

    return map_texts(
        texts_df,
        sketch_chunk,
        "doc_id bigint, n_shingles bigint, buckets array<bigint>",
    )


def _assign_buckets_to_hubs(
    sketches_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign all documents of each shared bucket to one candidate group.

    The group key, ``hub``, is the lowest id that shares any bucket with this bucket's lowest id.
    """
    buckets_df = sketches_df.filter(col("doc_id").isNotNull()).select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_df = with_group_aggregates(
        buckets_df, "bucket", {"least": F.min("doc_id")}, _has_multiple_values("doc_id")
    )
    shared_df = materialize(shared_df.drop("bucket").distinct())
    hubs_df = materialize(
        shared_df.groupBy("doc_id").agg(F.min("least")).toDF("least", "hub")
    )
    candidates_df = lookup_join(shared_df, hubs_df, ["least"]).drop("least").distinct()
    blocks_by_weight = _total_weight(config) / config.block_shingles
    n_blocks = ceil(
        greatest(blocks_by_weight, count("*") / _DOCUMENTS_PER_RANDOM_BLOCK)
    )
    return with_group_aggregates(
        candidates_df, "hub", {"blocks": n_blocks}, _has_multiple_values("doc_id")
    )


def _select_candidate_texts(texts_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Materialize the texts of the candidates, so that the full corpus is joined only once."""
    ids_df = materialize(candidates_df.select("doc_id").distinct())
    matched_df = materialize_large_values(
        lookup_join(texts_df, ids_df, ["doc_id"], "semi")
    )
    # Deduplicate repeated rows, which would all hash to the same block.
    return (
        matched_df
        if matched_df.count() == ids_df.count()
        else materialize_large_values(matched_df.distinct())
    )


def _verify_candidates(
    texts_df: DataFrame, assignments_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify matches in each (hub, across, down) block, emitting at most one edge per document."""

    def verify_block(block):
        block = block.sort_by("doc_id")
        ids = block["doc_id"].to_numpy()
        shingle_sets = ShingleSets.of(block["text"], config.shingle_words)
        root_ids = ids[shingle_sets.leaders(config.exact_threshold)]
        return ids[ids != root_ids], root_ids[ids != root_ids]

    block_keys = ["hub", "across", "down"]
    block_texts_df = lookup_join(
        texts_df, materialize(assignments_df.select("doc_id", *block_keys)), ["doc_id"]
    )
    return map_groups(
        block_texts_df, block_keys, verify_block, "node bigint, root bigint"
    )


def _assign_random_blocks(candidates_df: DataFrame) -> DataFrame:
    salts = sequence(lit(1), least("blocks", lit(2)))
    salted_df = candidates_df.withColumn("across", explode(salts))
    return salted_df.withColumn("down", pmod(xxhash64("doc_id", "across"), "blocks"))


def _with_components(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = df.join(roots_df.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined_df.select(
        *df.columns, coalesce("root", "doc_id").alias("component_id")
    )


def _drop_isolated_documents(
    texts_df: DataFrame, groups_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Prune documents that cannot match any document outside their component.

    A shingle found in every member of a component and nowhere else cannot be in an intersection
    with an outside document. The Jaccard upper bound assumes a match with exactly the remaining
    shingles, but no smaller than the group's ``smallest`` document.
    """
    members_df = materialize(groups_df.select("doc_id", "component_id").distinct())
    n_shards = groups_df.agg(ceil(F.sum("n_shingles") / config.block_shingles)).first()[
        0
    ]
    exclusive_df = count_exclusive_shingles(
        lookup_join(texts_df, members_df, ["doc_id"]), config.shingle_words, n_shards
    )
    numerator, denominator = config.exact_threshold.as_integer_ratio()
    max_intersection = col("n_shingles") - coalesce("n_own", lit(0))
    min_union = (
        col("n_shingles") + greatest("smallest", max_intersection) - max_intersection
    )
    joined_df = lookup_join(
        groups_df, materialize(exclusive_df), ["component_id"], "left"
    )
    return joined_df.filter(
        denominator * max_intersection >= numerator * min_union
    ).select(*groups_df.columns)


def _assign_block_pairs(groups_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each block outside a group's largest component with every block of that group."""
    weights_df = groups_df.groupBy("hub", "component_id").agg(
        _total_weight(config).alias("weight")
    )
    block_counts_df = weights_df.groupBy("hub").agg(
        max_by("component_id", "weight").alias("major"),
        ceil(F.max("weight") / config.block_shingles).alias("majors"),
        ceil((F.sum("weight") - F.max("weight")) / config.block_shingles).alias(
            "minors"
        ),
    )
    n_major = col("majors")
    n_minor = col("minors")
    doc_hash = xxhash64("doc_id")
    is_major = col("component_id") == col("major")
    block_id = when(is_major, n_minor + pmod(doc_hash, n_major)).otherwise(
        pmod(doc_hash, n_minor)
    )
    n_pairs = when(is_major, n_minor).otherwise(n_minor + n_major)
    return (
        lookup_join(
            groups_df, materialize(block_counts_df.filter(n_minor > 0)), ["hub"]
        )
        .withColumn("partner", explode(sequence(lit(0), n_pairs - 1)))
        .withColumns(
            {
                "across": least(block_id, "partner"),
                "down": greatest(block_id, "partner"),
            }
        )
    )


def find_near_duplicate_groups(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each row of ``docs_df`` (doc_id, text) with the lowest id in its connected component.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    becomes a single shingle. Returns doc_id, n_shingles, component_id and kept, which flags the
    lowest id of each component.

    Null or blank texts have no shingles and no matches, and texts are never truncated. Rows with a
    null id have no matches and a null component, and are kept. Rows that share an id form one node
    with the union of their edges. Other columns are ignored, and empty input gives empty output.
    """
    texts_df = docs_df.select(col("doc_id").cast("bigint"), sanitize_text())
    sketches_df = materialize(_compute_minhash_sketches(texts_df, config))
    candidates_df = materialize(_assign_buckets_to_hubs(sketches_df, config))
    texts_df = _select_candidate_texts(texts_df, candidates_df)
    roots_df = find_connected_components(
        _verify_candidates(texts_df, _assign_random_blocks(candidates_df), config),
        "node",
        "root",
    )

    large_groups_df = _with_components(
        candidates_df.filter(col("blocks") > 1).drop("blocks"), roots_df
    )
    min_size_agg = {"smallest": F.min("n_shingles")}
    unresolved_df = materialize(
        with_group_aggregates(
            large_groups_df, "hub", min_size_agg, _has_multiple_values("component_id")
        )
    )
    if not unresolved_df.isEmpty():
        assignments_df = _assign_block_pairs(
            materialize(_drop_isolated_documents(texts_df, unresolved_df, config)),
            config,
        )
        roots_df = find_connected_components(
            roots_df.unionByName(_verify_candidates(texts_df, assignments_df, config)),
            "node",
            "root",
        )

    components_df = _with_components(sketches_df.drop("buckets"), roots_df)
    return components_df.withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` flags as kept, with all their columns."""
    return exclude_doc_ids(
        docs_df, find_near_duplicate_groups(docs_df, config).filter(~col("kept"))
    )
