"""Bot rings: connected components of users linked by two or more shared flagged windows.

A botnet of n members has about n**2 edges, so the edge list is never materialized. Users are
hash-partitioned into tiles, and one task streams through the windows that two tiles share. For each
user it keeps two bitmaps over the other tile: users that co-occur at least once, and at least twice.
It returns one row per user, with their degree and their component's minimum user ID in that pair.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from footfall.operators.components import find_connected_components
from footfall.operators.joins import lookup_join
from footfall.storage.scratch import materialize
from footfall.storage.shipping import ship_package

TILE_USERS = 4096


def _build_adjacency_bitmaps(windows: Iterable[list[list[int]]]) -> dict[int, int]:
    """Map each user to a bitmap of users sharing two or more windows. Bit i is the result's i-th key.

    Each window has one user list per tile: two lists pair users across tiles, one pairs all its users.
    """
    indices: dict[int, int] = {}
    seen_once = defaultdict(int)
    seen_twice = defaultdict(int)
    for tiles in windows:
        masks = [
            sum(1 << indices.setdefault(user, len(indices)) for user in tile)
            for tile in tiles
        ]
        for tile, other_mask in zip(tiles, reversed(masks)):
            for user in tile:
                seen_twice[user] |= seen_once[user] & other_mask
                seen_once[user] |= other_mask
    return {user: seen_twice[user] & ~(1 << index) for user, index in indices.items()}


def _iter_roots_and_degrees(
    adjacency: dict[int, int],
) -> Iterator[tuple[int, int, int]]:
    """Yield (user ID, minimum user ID in its component, degree) for each user with an edge."""
    users, visited = list(adjacency), 0
    for index, start in enumerate(users):
        if adjacency[start] and not visited >> index & 1:
            component, visited = [start], visited | 1 << index
            for member in component:
                while unvisited := adjacency[member] & ~visited:
                    component.append(users[unvisited.bit_length() - 1])
                    visited |= 1 << (unvisited.bit_length() - 1)
            root = min(component)
            yield from (
                (member, root, adjacency[member].bit_count()) for member in component
            )


def _link_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (pair_id, window, users)
        for batch in batches
        for pair_id, window, users in zip(
            batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
        )
    )
    for _, pair_rows in groupby(rows, itemgetter(0)):
        windows = (
            [users.values.to_numpy().tolist() for *_, users in window_rows]
            for _, window_rows in groupby(pair_rows, itemgetter(1))
        )
        if link_stats := list(
            _iter_roots_and_degrees(_build_adjacency_bitmaps(windows))
        ):
            columns = [pa.array(column, pa.int64()) for column in zip(*link_stats)]
            yield pa.record_batch(columns, ["user_id", "least", "links"])


def _compute_links_by_tile(flagged_windows: DataFrame, num_tiles: int) -> DataFrame:
    users_by_tile = materialize(
        flagged_windows.groupBy(
            "win_start", pmod(xxhash64("user_id"), lit(num_tiles)).alias("tile")
        ).agg(collect_list("user_id").alias("users"))
    )
    tiles_by_window = materialize(
        users_by_tile.groupBy("win_start").agg(collect_list("tile").alias("present"))
    )
    pair_id = least("tile", "other") * num_tiles + greatest("tile", "other")
    # Set the partition count explicitly: user lists compress so well that Spark would use one task.
    num_partitions = max(
        flagged_windows.sparkSession.sparkContext.defaultParallelism, num_tiles
    )
    ship_package(flagged_windows.sparkSession)
    return (
        lookup_join(users_by_tile, tiles_by_window, ["win_start"])
        .repartition(num_partitions, "win_start", "tile")
        .withColumn("other", explode("present"))
        .select(pair_id.alias("pair"), "win_start", "users")
        .repartition(num_partitions, "pair")
        .sortWithinPartitions("pair", "win_start")
        .mapInArrow(_link_tile_pairs, "user_id bigint, least bigint, links bigint")
    )


def detect_rings(
    flagged_windows: DataFrame, users_per_tile: int = TILE_USERS
) -> DataFrame:
    """Return each flagged user's ring ID (its minimum user ID), ring size, and direct link count."""
    flagged_windows = materialize(flagged_windows.select("user_id", "win_start"))
    users = materialize(flagged_windows.groupBy("user_id").count())
    recurring_users = users.filter(col("count") >= 2).select("user_id")
    parallelism = flagged_windows.sparkSession.sparkContext.defaultParallelism
    num_tiles = max(
        math.ceil(recurring_users.count() / users_per_tile), math.isqrt(2 * parallelism)
    )
    link_stats = materialize(
        _compute_links_by_tile(
            flagged_windows.join(recurring_users, "user_id"), num_tiles
        )
    )

    roots = find_connected_components(link_stats, "user_id", "least").withColumnRenamed(
        "node", "user_id"
    )
    degrees = link_stats.groupBy("user_id").agg(F.sum("links").alias("links"))
    members = materialize(
        users.join(roots, "user_id", "left")
        .join(degrees, "user_id", "left")
        .select("user_id", coalesce("root", "user_id").alias("ring_id"), "links")
        .fillna(0, "links")
    )
    ring_sizes = members.groupBy("ring_id").agg(count("*").alias("ring_size"))
    members_with_size = lookup_join(members, ring_sizes, ["ring_id"])
    return members_with_size.select("user_id", "ring_id", "ring_size", "links")
