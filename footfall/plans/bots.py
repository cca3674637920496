"""Queries for bot detection, blocking and analysis."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import maintenance
from footfall.operators import bots, floods, tuning
from footfall.operators.clicks import lines_to_clicks, count_visits_per_user
from footfall.operators.rings import detect_rings
from footfall.operators.windows import tumbling_windows
from footfall.plans.inputs import create_empty_store, read_page_clicks
from footfall.settings import DEFAULTS, Settings
from footfall.sources.tables import KNOWN_BOTS, PAGE_VISITS, TOPIC_LINES, USER_LABELS
from footfall.storage.scratch import create_scratch_folder


def route_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tag topic windows 'spider' or 'legit', write them partitioned by tag and return them."""
    windows = tumbling_windows(
        lines_to_clicks(TOPIC_LINES.read(spark, data_dir)), settings
    )
    tagged = bots.tag_windows(windows, settings).withColumnRenamed(
        "user_id", "user_key"
    )
    output = (create_scratch_folder(spark, "routes") / "windows").publish(
        tagged, ["tag"]
    )
    return output.read(tagged.schema)


def bot_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the windows in which a user exceeded the click threshold."""
    return bots.get_flagged_windows(read_page_clicks(spark, data_dir), settings)


def legit_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the windows in which a user did not exceed the click threshold."""
    windows = tumbling_windows(read_page_clicks(spark, data_dir), settings)
    return windows.filter(~bots.is_flagged(settings))


def bot_set(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the bot set detected from page visits alone."""
    return bots.detect_bots(read_page_clicks(spark, data_dir), settings)


def bot_set_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert newly detected bots into the stored bot set and return the result."""
    store = create_empty_store(spark)
    store.put_flags(KNOWN_BOTS.read(spark, data_dir))
    return maintenance.extend_bot_set(
        read_page_clicks(spark, data_dir), store, settings
    )


def bot_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each visitor's status in the stored bot set."""
    users = count_visits_per_user(PAGE_VISITS.read(spark, data_dir))
    return bots.with_bot_status(users, KNOWN_BOTS.read(spark, data_dir))


def bot_set_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check if each stored bot entry blocks a user and if that user still exceeds the threshold."""
    known_bots = KNOWN_BOTS.read(spark, data_dir)
    return bots.audit_bot_set(read_page_clicks(spark, data_dir), known_bots, settings)


def unblocked_visits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the visits that remain after blocking each bot from its detection time onward."""
    return bots.get_unblocked_clicks(read_page_clicks(spark, data_dir), settings)


def blocked_visits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the visits filtered out by bot blocking, for auditing."""
    tagged = bots.tag_blocked_clicks(read_page_clicks(spark, data_dir), settings)
    return tagged.filter("is_blocked").drop("is_blocked")


def unblocked_tumbling(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count clicks per user and tumbling window after bot blocking."""
    return bots.get_unblocked_windows(read_page_clicks(spark, data_dir), settings)


def unblocked_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sessions that remain after bot blocking."""
    sessions = bots.get_unblocked_sessions(read_page_clicks(spark, data_dir), settings)
    return sessions.select("user_id", "t_in", "t_out", "visits", "is_bot")


def blocked_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each bot's block start time and its passed and blocked visit counts."""
    return bots.build_block_report(read_page_clicks(spark, data_dir), settings)


def expiring_blocks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate bot blocks with a two-minute TTL."""
    return floods.simulate_expiring_blocks(read_page_clicks(spark, data_dir), settings)


def bot_attack_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge each bot's consecutive flagged windows into attacks."""
    return floods.detect_attacks(read_page_clicks(spark, data_dir), settings)


def rolling_rate_bots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect bots over a rolling 60-second window, including those that tumbling windows miss."""
    return floods.detect_rolling_rate_bots(read_page_clicks(spark, data_dir), settings)


def bot_rings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group bots into rings (connected components) based on shared flagged windows."""
    return detect_rings(
        bots.get_flagged_windows(read_page_clicks(spark, data_dir), settings)
    )


def bot_rule_vs_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the confusion matrix of the click threshold rule against manual labels."""
    labels = USER_LABELS.read(spark, data_dir)
    return bots.compute_confusion_matrix(
        read_page_clicks(spark, data_dir), labels, settings
    )


def bot_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the users and visits that each candidate click threshold would block."""
    return tuning.compare_thresholds(read_page_clicks(spark, data_dir), settings)


def block_lag_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count blocked and leaked bot visits for each lag in propagating a block to the producer."""
    return tuning.compare_block_lags(read_page_clicks(spark, data_dir), settings)


def calibrate_bot_threshold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive a click threshold by sigma clipping per-window counts until no outliers remain."""
    return tuning.trim_outliers(
        tumbling_windows(read_page_clicks(spark, data_dir), settings)
    )
