"""Settings shared by all jobs."""

from dataclasses import dataclass, fields

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


@dataclass(frozen=True)
class Settings:
    """Configuration for click aggregation, bot detection and reporting.

    Attributes:
        window_ms: Duration of the epoch-aligned windows in which clicks are counted.
        slide_ms: Slide interval of the sliding windows.
        gap_ms: Maximum inactivity gap within a session.
        bot_threshold: A user with more clicks than this in one window is flagged as a bot.
        expiry_ms: TTL of the viewer and engagement boards, and of temporary blocks.
        allowed_delay_ms: How long a stream keeps a window open past its end for late clicks.
        feedback_ms: Event-time interval after which new detections reach the producer while the
            live loop processes a backlog. Once it has caught up, they are always propagated.
        top_n: Number of entries in each ranking.
        topic_partitions: Number of partitions in the topic that the producer writes to.
        delivery_bytes: Maximum backlog bytes per micro-batch. Bounds a job's state size
            without affecting its results.
    """

    window_ms: int = MINUTE_MS
    slide_ms: int = 20 * SECOND_MS
    gap_ms: int = MINUTE_MS
    bot_threshold: int = 80
    expiry_ms: int = 2 * MINUTE_MS
    allowed_delay_ms: int = 0
    feedback_ms: int = DAY_MS
    top_n: int = 10
    topic_partitions: int = 30
    delivery_bytes: int = 64 * 2**30

    def __post_init__(self) -> None:
        for field in fields(self):
            min_value = 0 if field.name in ("bot_threshold", "allowed_delay_ms") else 1
            if getattr(self, field.name) < min_value:
                raise ValueError(f"{field.name} must be at least {min_value}")


DEFAULTS = Settings()
