"""Tests that archiving replaces old clicks with complete sessions exactly once."""

from itertools import count

import pytest

from footfall.jobs.archive import ClickArchive
from footfall.settings import DAY_MS
from footfall.storage.folder import Folder
from tests.helpers import create_clicks_df, collect_sorted_rows

CUTOFF_MS = 2 * DAY_MS
ARCHIVED_CLICKS = [(1, DAY_MS - 1), (1, DAY_MS), (1, DAY_MS), (2, CUTOFF_MS - 60_001)]
RETAINED_CLICKS = [
    (3, CUTOFF_MS - 120_000),
    (3, CUTOFF_MS - 60_000),
    (4, CUTOFF_MS - 1),
    (4, CUTOFF_MS),
    (5, 9 * DAY_MS),
]
RECORDS = [
    *[("click", user, event_ms, event_ms, 1) for user, event_ms in RETAINED_CLICKS],
    ("session", 1, DAY_MS - 1, DAY_MS, 3),
    ("session", 2, CUTOFF_MS - 60_001, CUTOFF_MS - 60_001, 1),
]


def tables(folder):
    return ClickArchive(folder / "clicks", folder / "archive")


def test_archives_only_sessions_closed_before_cutoff(spark, folder):
    click_archive = tables(folder)
    click_archive.add(create_clicks_df(spark, ARCHIVED_CLICKS + RETAINED_CLICKS))
    recent_files = set(
        click_archive.clicks.read(["1970-01-03", "1970-01-10"]).inputFiles()
    )
    for _ in range(2):
        click_archive.archive(cut_day=2)
        assert collect_sorted_rows(click_archive.records()) == RECORDS
    assert recent_files < set(click_archive.clicks.read().inputFiles())
    assert (folder / "clicks").read("user_id bigint").count() == len(RETAINED_CLICKS)


@pytest.mark.parametrize("last_move", [2, 3, 4, 5])
def test_interrupted_run_recovers_without_data_loss_or_duplicates(
    spark, folder, monkeypatch, last_move
):
    tables(folder).add(create_clicks_df(spark, ARCHIVED_CLICKS + RETAINED_CLICKS))
    original_move = Folder.move_to
    move_counter = count(1)

    def move_and_crash(self, target):
        original_move(self, target)
        if next(move_counter) == last_move:
            raise InterruptedError

    monkeypatch.setattr(Folder, "move_to", move_and_crash)
    with pytest.raises(InterruptedError):
        tables(folder).archive(cut_day=2)
    tables(folder).archive(cut_day=2)
    assert collect_sorted_rows(tables(folder).records()) == RECORDS
