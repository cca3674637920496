"""Bot detection from click timing, including slow bots that stay under the click rate limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p

from footfall.learning.classifier import fit_logistic_regression
from footfall.operators.history import build_user_profiles
from footfall.operators.rhythm import compute_click_gap_stats
from footfall.settings import DEFAULTS, Settings
from footfall.storage.scratch import materialize

HOLDOUT_MODULUS = 5


def _build_features() -> list[Column]:
    """Build features for a user's click volume, activity duration and timing regularity."""
    numeric_cols = [
        F.col("visits"),
        F.col("sessions"),
        F.col("active_days"),
        F.col("peak_visits"),
        F.col("longest_ms"),
        F.col("mean_ms"),
        F.col("median_ms"),
        F.col("sd_ms"),
        F.col("sd_ms") / (F.col("mean_ms") + 1),
        (F.col("last_ms") - F.col("first_ms")) / F.col("sessions"),
    ]
    boolean_cols = [F.col("is_bot"), F.col("gaps") == 0, F.col("gaps") == 1]
    return [log1p(col) for col in numeric_cols] + [
        col.cast("double") for col in boolean_cols
    ]


def compute_bot_scores(
    clicks: DataFrame, labels: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train on ``labels`` (``user_id``, ``is_bot``) and give every user a ``bot_score`` in [0, 1].

    Users whose id is divisible by five are marked ``held_out``. They are scored like the others,
    but their labels are excluded from training so they can be used to evaluate the model.
    """
    gap_stats = compute_click_gap_stats(clicks, settings)
    users = materialize(
        build_user_profiles(clicks, settings)
        .join(gap_stats, "user_id", "left")
        .fillna(0, ["gaps", "mean_ms", "sd_ms", "median_ms"])
        .withColumn("held_out", F.col("user_id") % HOLDOUT_MODULUS == 0)
    )
    valid_labels = labels.select("user_id", F.col("is_bot").alias("verdict")).dropna()
    training_set = users.filter(~F.col("held_out")).join(valid_labels, "user_id")
    score = fit_logistic_regression(training_set, _build_features(), "verdict")
    return users.select("user_id", "visits", "held_out", score.alias("bot_score"))
