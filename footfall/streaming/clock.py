"""A logical clock that lets Spark watermarks track any 64-bit event time.

Spark timestamps cover only a thousandth of that range, so a single client sending nanoseconds would
overflow them. However, windows and sessions depend only on event order and short time differences.
Event time is therefore split into buckets that no window or session gap can span, and each run of
empty buckets is collapsed into one. While all event times are within ``NEAR_MS`` of the epoch,
clock time equals event time.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, lit, pmod

from footfall.functions.epoch import period_index
from footfall.operators.joins import lookup_join
from footfall.operators.ordering import with_prefix_sum
from footfall.settings import DAY_MS, Settings
from footfall.storage.folder import Folder
from footfall.storage.scratch import materialize

_DAYS_IN_400_YEARS = 146_097
# Spark starts its watermark at 1970 and drops older rows, so shift timestamps forward by this much.
CLOCK_LEAD_MS = 300 * _DAYS_IN_400_YEARS * DAY_MS
NEAR_MS = CLOCK_LEAD_MS // 2

_DEFAULT_ANCHOR = NEAR_MS, 0


class Clock:
    """Maps event time to clock time using an anchor persisted per micro-batch.

    An anchor is an event time and the clock's lag at that time. Later buckets are numbered
    consecutively from the anchor, and earlier buckets keep their original offset from it.
    """

    def __init__(self, folder: Folder, settings: Settings) -> None:
        self.folder = folder
        alignment_ms = math.lcm(settings.window_ms, settings.slide_ms)
        min_bucket_ms = settings.window_ms + settings.gap_ms + settings.allowed_delay_ms
        self.cell_ms = math.ceil(min_bucket_ms / alignment_ms) * alignment_ms

    def follows_event_time(self, batch_id: int) -> bool:
        """Return whether clock time equals event time for a batch's events within ``NEAR_MS``."""
        return self._anchor(batch_id) in (None, _DEFAULT_ANCHOR)

    def start(self, batch_id: int) -> None:
        """Record that a micro-batch was passed downstream with event time as its clock time."""
        self._save(batch_id, *_DEFAULT_ANCHOR)

    def with_readings(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """Set ``clock_ms`` for the clicks of a micro-batch, which must not be empty."""
        bucket, bucket_ms = col("cell"), self.cell_ms
        min_ms, max_ms = clicks.agg(F.min("event_ms"), F.max("event_ms")).first()
        initial_anchor = min_ms, (min_ms + NEAR_MS) // bucket_ms * bucket_ms
        anchor_ms, lag_ms = self._anchor(batch_id) or initial_anchor
        anchor_bucket = anchor_ms // bucket_ms
        last_bucket = max(anchor_ms, max_ms) // bucket_ms

        # Represent each run of empty buckets by the one just before the next non-empty bucket.
        bucketed = clicks.withColumn("cell", period_index("event_ms", bucket_ms))
        buckets = bucketed.select(
            explode(array(bucket - 1, bucket)).alias("cell")
        ).distinct()
        buckets = materialize(
            buckets.filter(bucket > anchor_bucket).withColumn("one", lit(1))
        )
        numbered = with_prefix_sum(
            buckets.withColumn("all", lit(0)), "one", "all", "cell"
        )
        offsets = materialize(
            numbered.select(bucket, (col("sum_before") + 1).alias("ahead"))
        )
        num_skipped = last_bucket - anchor_bucket - offsets.count()
        self._save(batch_id, max(anchor_ms, max_ms), lag_ms + num_skipped * bucket_ms)

        # Clamp events older than the clock's range, since they are late anyway.
        anchor_clock_ms = anchor_bucket * bucket_ms - lag_ms
        min_offset = lit(-((anchor_clock_ms + CLOCK_LEAD_MS) // bucket_ms))
        offset = greatest(coalesce("ahead", bucket - anchor_bucket), min_offset)
        clock_ms = (
            offset * bucket_ms + anchor_clock_ms + pmod("event_ms", lit(bucket_ms))
        )
        joined = lookup_join(bucketed, offsets, ["cell"], "left")
        return joined.withColumn("clock_ms", clock_ms).select(*clicks.columns)

    def _anchor(self, batch_id: int) -> tuple[int, ...] | None:
        entries = (
            tuple(map(int, name.split("_"))) for name in reversed(self.folder.names())
        )
        return next((entry[1:] for entry in entries if entry[0] < batch_id), None)

    def _save(self, batch_id: int, anchor_ms: int, lag_ms: int) -> None:
        if self._anchor(batch_id) != (anchor_ms, lag_ms):
            (self.folder / f"{batch_id:012d}_{anchor_ms}_{lag_ms}").create()
