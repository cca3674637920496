"""End-to-end pipeline: producer, topic, consumer, store and dashboard, with a bot feedback loop."""

import time
from collections.abc import Callable, Iterator
from contextlib import closing

from pyspark.sql import DataFrame

from footfall.jobs.dashboard import REFRESH_SECONDS, Dashboard, in_background
from footfall.operators.bots import get_unblocked_clicks
from footfall.operators.clicks import encode_topic_records, visits_to_clicks
from footfall.settings import DEFAULTS, SECOND_MS, Settings
from footfall.sources.replay import visit_time
from footfall.sources.tables import PAGE_VISITS
from footfall.sources.topic import FolderTopic, Topic
from footfall.storage.board_store import BoardStore
from footfall.storage.folder import Folder
from footfall.streaming.consumer import LeaderboardConsumer
from footfall.streaming.intake import InputStager
from footfall.streaming.sender import VisitProducer


def run_closed_loop(
    visits: DataFrame, folder: Folder, store: BoardStore, settings: Settings = DEFAULTS
) -> None:
    """Rebuild the store from recorded visits, with every bot blocked at the source.

    Blocking is based on event time, so the result does not depend on processing speed. Each run
    keeps its topic and checkpoints in a new subfolder of ``folder``.
    """
    run_dir = folder.new_child("run")
    store.reset()
    unblocked_clicks = get_unblocked_clicks(visits_to_clicks(visits), settings)
    topic = FolderTopic(run_dir / "topic")
    topic.send(
        encode_topic_records(unblocked_clicks, settings.topic_partitions), batch_id=0
    )
    LeaderboardConsumer(run_dir / "consumer", store, settings).run(topic.stream())


class LiveLoop:
    """Runs the producer, consumer and dashboard together in wall-clock time.

    The producer looks users up in the bot set that the consumer is writing. It reloads the set
    whenever new data arrives, and after every ``feedback_ms`` of event time within a backlog. The
    dashboard refreshes every two seconds, and expiring leaderboards are cleared every
    ``expiry_ms``.
    """

    def __init__(
        self,
        folder: Folder,
        topic: Topic,
        store: BoardStore,
        settings: Settings = DEFAULTS,
        clock: Callable[[], float] = time.monotonic,
    ) -> None:
        self.store = store
        self.settings = settings
        self.topic = topic
        self._lookup: tuple[object, str] | None = None
        self.sender = VisitProducer(
            folder / "sender", topic, store.bot_set, settings, self._bot_set_version
        )
        # The consumer reads each batch immediately, so a backlog must be sent in event-time order.
        self.sender.intake = self._intake = InputStager(
            folder / "intake", PAGE_VISITS, visit_time(), settings, settings.feedback_ms
        )
        self.consumer = LeaderboardConsumer(folder / "consumer", store, settings)
        self.dashboard = Dashboard(folder / "dashboard", settings)
        self._clock = clock
        self._cleared_at = clock()

    def run(self, visits: DataFrame, every: str | None = "1 second") -> None:
        """Process a visit stream until a component fails or, if ``every`` is None, it is drained."""
        with (
            in_background(
                visits.sparkSession, self.tick, REFRESH_SECONDS
            ) as check_dashboard,
            closing(self._intake.deliveries(visits, every)) as batches,
            closing(self.sender.steps(batches)) as producer_steps,
            closing(self.consumer.steps(self._lines(producer_steps))) as consumer_steps,
        ):
            for _ in consumer_steps:
                check_dashboard()
        self.dashboard.update(self.store)

    def tick(self) -> None:
        """Clear the expiring leaderboards if their TTL has elapsed, then update the dashboard."""
        now = self._clock()
        if now - self._cleared_at >= self.settings.expiry_ms / SECOND_MS:
            self.store.expire()
            self._cleared_at = now
        self.dashboard.update(self.store)

    def _lines(self, producer_steps: Iterator[None]) -> Iterator[DataFrame]:
        for _ in producer_steps:
            yield from self.consumer.intake.deliveries(self.topic.stream())

    def _bot_set_version(self) -> str:
        """Return the bot set version as of the start of the step, pinned for all its batches."""
        if self._lookup is None or self._lookup[0] != self._intake.step:
            self._lookup = self._intake.step, self.store.bot_set_version()
        return self._lookup[1]
