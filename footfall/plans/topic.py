"""Queries on the click topic."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.operators import delivery
from footfall.operators.clicks import encode_topic_records, lines_to_clicks
from footfall.operators.partitions import compute_hourly_lag
from footfall.plans.inputs import read_page_clicks, replay_space
from footfall.settings import DEFAULTS, Settings
from footfall.sources.replay import (
    replay_lines_by_append_time,
    replay_visits_by_arrival_time,
)
from footfall.sources.tables import KNOWN_BOTS, PAGE_VISITS, TOPIC_LINES
from footfall.sources.topic import FolderTopic
from footfall.storage.folder import Folder
from footfall.storage.scratch import create_scratch_folder
from footfall.streaming.ingest import IngestJob
from footfall.streaming.sender import VisitProducer


def encode_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Encode each visit as a keyed topic record, truncating its timestamp to seconds."""
    return encode_topic_records(
        read_page_clicks(spark, data_dir), settings.topic_partitions
    ).drop("partition_no")


def _create_sender(folder: Folder, data_dir: str, settings: Settings) -> VisitProducer:
    known_bots_df = KNOWN_BOTS.read(folder.spark, data_dir)
    topic = FolderTopic(folder / "topic")
    return VisitProducer(
        folder / "sender", topic, lambda: known_bots_df, settings, lambda: "stored"
    )


def publish_visits_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish all visits except those from known bots and return the topic's records."""
    producer = _create_sender(
        create_scratch_folder(spark, "sender"), data_dir, settings
    )
    with replay_space(spark) as staging_folder:
        producer.replay(
            replay_visits_by_arrival_time(
                PAGE_VISITS.locate(spark, data_dir), staging_folder, settings
            )
        )
    return producer.topic.read().select("partition_no", "msg_key", "line")


def send_and_land_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish visits and ingest them into the click table, restarting both jobs mid-stream."""
    folder = create_scratch_folder(spark, "landing")
    source = PAGE_VISITS.locate(spark, data_dir)
    with replay_space(spark) as staging_folder:
        for max_batches in (1, None):
            batches = replay_visits_by_arrival_time(
                source, staging_folder, settings, at_least=2
            )
            producer = _create_sender(folder, data_dir, settings).replay(
                islice(batches, max_batches)
            )
            ingest_job = IngestJob(folder / "ingest", settings).run(
                producer.topic.stream()
            )
    numbered_clicks_df = delivery.with_click_numbers(ingest_job.clicks.read())
    return numbered_clicks_df.select(
        "user_key", "click_no", "event_ms", *delivery.RECORD_ID
    )


def parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed line into a single-click span."""
    return lines_to_clicks(
        TOPIC_LINES.read(spark, data_dir), *delivery.RECORD_ID
    ).select(
        *delivery.RECORD_ID,
        col("user_id").alias("user_key"),
        col("event_ms").alias("t_in"),
        col("event_ms").alias("t_out"),
        lit(1).cast("bigint").alias("visits"),
    )


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed records with the reason each failed to parse."""
    return delivery.summarize_malformed_records(TOPIC_LINES.read(spark, data_dir))


def strict_parse_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first record per partition on which a consumer with ``strict=True`` would fail."""
    return delivery.find_first_parse_failures(TOPIC_LINES.read(spark, data_dir))


def ingest_lines_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest each topic record into a click table exactly once and return the load report."""
    job = IngestJob(create_scratch_folder(spark, "ingest"), settings)
    with replay_space(spark) as staging_folder:
        job.replay(
            replay_lines_by_append_time(
                TOPIC_LINES.locate(spark, data_dir), staging_folder, settings
            )
        )
    return job.report()


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data skew across the topic's partitions."""
    return delivery.compute_partition_skew(TOPIC_LINES.read(spark, data_dir))


def partition_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each partition's hourly lag behind the fastest and the number of clicks it delays."""
    return compute_hourly_lag(TOPIC_LINES.read(spark, data_dir), settings)


def arrival_order_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reduce windows in arrival order to show where out-of-order records distort durations."""
    windows_df = delivery.windows_in_arrival_order(
        TOPIC_LINES.read(spark, data_dir), settings
    )
    return windows_df.withColumnRenamed("user_id", "user_key")


def out_of_order_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find clicks that arrived out of event-time order within their partition."""
    out_of_order_df = delivery.find_out_of_order_records(
        TOPIC_LINES.read(spark, data_dir), settings
    )
    return out_of_order_df.withColumnRenamed("user_id", "user_key")


def allowed_delay_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare dropped clicks and missed bot detections across several watermark delays."""
    return delivery.compare_delays(TOPIC_LINES.read(spark, data_dir), settings)


def redelivery_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find windows inflated by redelivered records and the resulting false-positive bot flags."""
    windows_df = delivery.find_inflated_windows(
        TOPIC_LINES.read(spark, data_dir), settings
    )
    return windows_df.withColumnRenamed("user_id", "user_key")
