"""Queries that use approximate algorithms or machine learning models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.functions.lines import user_key
from footfall.learning.bot_score import compute_bot_scores
from footfall.learning.return_chance import predict_return_probabilities
from footfall.learning.session_gap import fit_gap_mixture
from footfall.learning.user_groups import cluster_users
from footfall.operators import bloom, sketches
from footfall.operators.bots import get_blocked_keys, with_bot_status
from footfall.operators.clicks import count_visits_per_user
from footfall.operators.cohorts import with_cohort
from footfall.operators.sessions import build_sessions
from footfall.plans.inputs import read_page_clicks
from footfall.settings import DEFAULTS, Settings
from footfall.sources.tables import (
    ID_COHORTS,
    KNOWN_BOTS,
    PAGE_VISITS,
    TOPIC_LINES,
    USER_LABELS,
)
from footfall.storage.scratch import create_scratch_folder


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per hour and per trailing day from persisted hourly sketches."""
    hourly_df = sketches.build_hourly_user_sketches(read_page_clicks(spark, data_dir))
    sketch_folder = (create_scratch_folder(spark, "sketches") / "hourly_users").publish(
        hourly_df
    )
    return sketches.estimate_active_users(sketch_folder.read(hourly_df.schema))


def approx_session_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper percentiles of session duration per cohort."""
    sessions_df = build_sessions(read_page_clicks(spark, data_dir), settings)
    cohort_sessions_df = with_cohort(sessions_df, ID_COHORTS.read(spark, data_dir))
    return sketches.estimate_duration_percentiles(cohort_sessions_df, "cohort")


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's daily heavy-hitter keys with their estimated counts."""
    return sketches.find_heavy_hitters(TOPIC_LINES.read(spark, data_dir))


def approx_bot_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all users against a Bloom filter of the bot set, persisted for producers to load."""
    bots_df = KNOWN_BOTS.read(spark, data_dir)
    filter_folder = create_scratch_folder(spark, "gate") / "filter"
    filter_folder.publish(
        bloom.build_bloom_filter(get_blocked_keys(bots_df), col("user_key"))
    )
    users_df = with_bot_status(
        count_visits_per_user(PAGE_VISITS.read(spark, data_dir)), bots_df
    ).select("user_id", "visits", col("is_blocked").alias("is_listed"))
    return bloom.probe_bloom_filter(
        users_df, user_key(), filter_folder.read(bloom.SCHEMA), "maybe_bot"
    )


def learn_bot_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each user's bot probability from timing features only, training on manual labels."""
    return compute_bot_scores(
        read_page_clicks(spark, data_dir), USER_LABELS.read(spark, data_dir), settings
    )


def learn_user_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster users into four segments using behavioural features only."""
    return cluster_users(read_page_clicks(spark, data_dir), settings)


def learn_return_chance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each user's probability of returning within two days."""
    return predict_return_probabilities(read_page_clicks(spark, data_dir), settings)


def learn_session_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate typical click gaps within and between human sessions with a mixture model."""
    return fit_gap_mixture(read_page_clicks(spark, data_dir), settings)
