"""Tests for folders, batch tables, keyed tables and the board store."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from footfall.storage.batch_table import BatchTable, BatchStateTable
from footfall.storage.board_store import BOT_SET, PERSISTENT, BoardStore
from footfall.storage.dated_table import DatePartitionedTable
from footfall.storage.folder import Folder
from footfall.storage.keyed_table import KeyedTable
from footfall.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    shared_root,
)
from tests.helpers import collect_sorted_rows

SCHEMA = "name string, value int"


@pytest.fixture
def pairs(spark):
    return lambda **values: spark.createDataFrame(values.items(), SCHEMA).coalesce(1)


def test_publishing_never_overwrites(folder, pairs):
    (folder / "table").publish(pairs(a=1))
    with pytest.raises(FileExistsError):
        (folder / "table").publish(pairs(b=2))
    assert collect_sorted_rows((folder / "table").read(SCHEMA)) == [("a", 1)]


def test_materialize_writes_to_shared_folder(spark, pairs):
    assert all(
        shared_root(spark).path in path for path in materialize(pairs(a=1)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_folders_on_failure(spark):
    before_scope = create_scratch_folder(spark, "before")
    with pytest.raises(KeyError), scratch_scope():
        within_scope = create_scratch_folder(spark, "within")
        raise KeyError
    after_scope = create_scratch_folder(spark, "after")
    assert [
        scratch_folder.exists()
        for scratch_folder in (before_scope, within_scope, after_scope)
    ] == [True, False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_batch_append_is_idempotent(folder, pairs):
    table = BatchTable(folder, SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for batch_id, batch_df in [(0, pairs(a=1)), (1, pairs(b=2)), (1, pairs(b=2))]:
        table.append(batch_df, batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    assert (
        collect_sorted_rows(table.read(before=1))
        == collect_sorted_rows(table.read_batch(0))
        == [("a", 1)]
    )


def test_state_table_prunes_own_batches_not_needed_for_retry(folder, pairs):
    BatchStateTable(folder, SCHEMA).append(pairs(earlier_run=0), 0)
    table = BatchStateTable(folder, SCHEMA)
    for batch_id in range(1, 5):
        table.append(pairs(a=batch_id), batch_id)
    assert folder.names("batch") == ["batch=0", "batch=3", "batch=4"]


def test_failed_write_commits_no_rows(spark, folder, pairs):
    table = BatchTable(folder, SCHEMA)
    failing_col = (
        when(col("id") < 7, 1).otherwise(raise_error("lost task")).alias("value")
    )
    with pytest.raises(Exception, match="lost task"):
        table.append(spark.range(8).select(lit("a").alias("name"), failing_col), 0)
    assert not table.has(0)
    table.append(pairs(a=1), 0)
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_keyed_table_applies_upserts_and_deletes(folder, pairs):
    table = KeyedTable(folder, SCHEMA, ["name"])
    table.upsert(pairs(a=1, b=2, c=3))
    table.upsert(pairs(a=0, d=4))
    table.delete(pairs(b=None, c=None, z=None))
    table.upsert(pairs(c=5))
    assert collect_sorted_rows(table.read()) == [("a", 0), ("c", 5), ("d", 4)]


def test_large_table_merges_small_deltas(spark, folder, pairs):
    table = KeyedTable(folder, SCHEMA, ["name"])
    name_col = when(col("id") > 0, col("id").cast("string")).alias("name")
    table.upsert(spark.range(20_000).select(name_col, lit(0).alias("value")))
    table.upsert(
        spark.createDataFrame([(None, 1), ("5", 2), ("6", 3)], SCHEMA).coalesce(1)
    )
    table.delete(pairs(**{"6": None, "7": None}))
    assert table.read().count() == 19_998
    assert collect_sorted_rows(table.read().filter("value > 0")) == [
        ("5", 2),
        (None, 1),
    ]


def test_large_snapshot_is_rewritten_only_when_deltas_are_large(spark, folder, pairs):
    def create_large_df(value):
        name_col = col("id").cast("string").alias("name")
        return spark.range(0, 50_000, 1, 1).select(name_col, lit(value).alias("value"))

    def list_snapshots():
        return [name for name in folder.names("commit") if "snapshot" in name]

    table = KeyedTable(folder, SCHEMA, ["name"], compact_after=3)
    table.upsert(create_large_df(0))
    initial_snapshots = list_snapshots()
    initial_version = table.version()
    table.delete(pairs(**{"7": None}))
    for position in range(1, 9):
        table.upsert(pairs(**{"a": position, f"b{position % 3}": position}), position)
    assert list_snapshots() == initial_snapshots and len(folder.names("commit")) <= 6

    expected = [("a", 8), ("b0", 6), ("b1", 7), ("b2", 8)]
    reopened = KeyedTable(folder, SCHEMA, ["name"], compact_after=2)
    assert (reopened.position(), reopened.read().count()) == (8, 50_003)
    assert (
        collect_sorted_rows(reopened.read().filter("value > 0 OR name = '7'"))
        == expected
    )
    assert collect_sorted_rows(
        reopened.changes_after(initial_version), "name", "value"
    ) == [("7", None), *expected]

    reopened.upsert(create_large_df(-1))
    assert len(list_snapshots()) == 2
    assert collect_sorted_rows(reopened.read().filter("value >= 0")) == expected


def test_upsert_is_idempotent_per_position_across_compaction_and_restart(folder, pairs):
    for position in [-1, 0, 1, 2, 2, 0]:
        table = KeyedTable(folder, SCHEMA, ["name"], compact_after=2)
        count = dict(collect_sorted_rows(table.read())).get("count", 0)
        table.upsert(pairs(count=count + 1), position)
    assert (collect_sorted_rows(table.read()), table.position()) == ([("count", 4)], 2)


def test_writer_removes_only_its_own_superseded_commits(folder, pairs):
    KeyedTable(folder, SCHEMA, ["name"]).upsert(pairs(old=0))
    existing_commits = folder.names("commit")
    table = KeyedTable(folder, SCHEMA, ["name"])
    table.replace(pairs(a=1))
    table.replace(pairs(a=2))
    previous_snapshot_df = table.read()
    table.replace(pairs(a=3))
    assert (
        collect_sorted_rows(previous_snapshot_df),
        collect_sorted_rows(table.read()),
    ) == ([("a", 2)], [("a", 3)])
    assert len(folder.names("commit")) == 3
    assert Path(folder.path, existing_commits[0]).exists()


def test_partitioned_table_filters_by_date_and_batch_and_compacts_without_data_loss(
    spark, folder
):
    table = DatePartitionedTable(folder, "value bigint, day date", "day")
    for batch_id in (0, 1, 1, 2):
        days_expr = "explode(array(DATE '2025-01-01', DATE '2025-01-02')) AS day"
        table.append(
            spark.range(batch_id, batch_id + 1, 1, 1).selectExpr(
                "id AS value", days_expr
            ),
            batch_id,
        )
    assert collect_sorted_rows(table.read(["2025-01-02"], before=2), "value") == [
        (0,),
        (1,),
    ]
    original_rows = collect_sorted_rows(table.read())
    table.compact("2025-01-01", before=3)
    assert (
        collect_sorted_rows(table.read()) == original_rows and len(original_rows) == 6
    )
    assert [(folder / f"day={day}").count() for day in table.dates()] == [1, 3]


def test_publish_rejects_file_system_without_atomic_rename(folder, pairs, monkeypatch):
    monkeypatch.setattr(Folder, "scheme", "s3a")
    with pytest.raises(ValueError, match="in one step"):
        (folder / "table").publish(pairs(a=1))


@pytest.fixture
def store(spark, folder):
    writes = [
        ("viewers", "a", 9, 100),
        ("viewers", "a", 1, 200),
        ("engagement", "b", 5, 199),
        ("bots", "c", 7, 100),
    ]
    board_store = BoardStore(folder)
    writes_df = spark.createDataFrame(
        writes, "board string, user_key string, score long, t_out long"
    )
    board_store.record(writes_df.withColumn("written_ms", col("t_out")))
    return board_store


def test_store_keeps_latest_write_and_adds_bots_to_bot_set(store):
    assert collect_sorted_rows(store.boards()) == [
        ("bots", "c", 7),
        ("engagement", "b", 5),
        ("viewers", "a", 1),
    ]
    assert collect_sorted_rows(store.bot_set()) == [("c", "True")]


def test_expiry_preserves_bot_board_and_bot_set(store):
    versions = [store.table(name).version() for name in (PERSISTENT, BOT_SET)]
    store.expire(at_ms=200)
    assert collect_sorted_rows(store.entries(), "board") == [
        ("bot_set",),
        ("bots",),
        ("viewers",),
    ]
    store.expire()
    assert collect_sorted_rows(store.entries(), "board") == [("bot_set",), ("bots",)]
    assert versions == [store.table(name).version() for name in (PERSISTENT, BOT_SET)]


def test_board_name_does_not_collide_with_bot_set(spark, store):
    store.put_scores(
        spark.createDataFrame([("bot_set", "c", 5.0)], ["board", "user_key", "score"])
    )
    assert ("bot_set", "c", 5) in collect_sorted_rows(store.boards())
    assert collect_sorted_rows(store.bot_set()) == [("c", "True")]


def test_reset_clears_all_entries(store):
    store.reset()
    assert collect_sorted_rows(store.entries()) == []
