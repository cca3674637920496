"""Input and storage helpers shared across queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.operators.clicks import visits_to_clicks
from footfall.settings import DAY_MS, HOUR_MS, Settings
from footfall.sources.tables import PAGE_VISITS
from footfall.storage.board_store import BoardStore
from footfall.storage.folder import Folder
from footfall.storage.scratch import create_scratch_folder, scratch_scope

# Settings for generic event tables, where each user has only a few events per day.
SPARSE_EVENT_SETTINGS = Settings(window_ms=DAY_MS, gap_ms=6 * HOUR_MS, bot_threshold=6)


def read_page_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read page visits as clicks, dropping rows with a null user ID or timestamp."""
    return visits_to_clicks(PAGE_VISITS.read(spark, data_dir))


def create_empty_store(spark: SparkSession) -> BoardStore:
    """Create an empty leaderboard store in a scratch folder."""
    return BoardStore(create_scratch_folder(spark, "store"))


@contextmanager
def replay_space(spark: SparkSession) -> Iterator[Folder]:
    """Yield a staging folder for any table copy a replay needs, and delete it on exit."""
    with scratch_scope():
        yield create_scratch_folder(spark, "replay") / "work"


def boards_by_user_id(store: BoardStore) -> DataFrame:
    """Return leaderboards by user ID. Assumes numeric keys, as in a store populated from visits."""
    user_id = col("user_key").cast("bigint").alias("user_id")
    return store.boards().select("board", user_id, "score")
