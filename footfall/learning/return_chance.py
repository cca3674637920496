"""Predict the probability that each user returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, log, log1p, when

from footfall.functions.epoch import floor_to
from footfall.learning.classifier import fit_logistic_regression
from footfall.operators.sessions import number_sessions, session_pieces
from footfall.operators.windows import merged_span_aggregates
from footfall.settings import DAY_MS, DEFAULTS, HOUR_MS, Settings
from footfall.storage.scratch import materialize

HORIZON_MS = 2 * DAY_MS


def _aggregate_user_days(clicks: DataFrame, gap_ms: int) -> DataFrame:
    """Aggregate clicks into one span per user and UTC ``day``, with the latest session number."""
    partial_sessions = session_pieces(
        clicks, gap_ms, floor_to("event_ms", DAY_MS).alias("day")
    )
    return (
        number_sessions(partial_sessions, gap_ms)
        .groupBy("user_id", "day")
        .agg(*merged_span_aggregates(), F.max("session_no").alias("session_no"))
    )


def _build_user_snapshot(user_days: DataFrame, cutoff_ms: int) -> DataFrame:
    """Aggregate each user's activity before a midnight cutoff and add the ``returned`` label."""

    def before_cutoff(column: str) -> Column:
        return when(col("day") < cutoff_ms, col(column))

    snapshot = user_days.groupBy("user_id").agg(
        F.sum(before_cutoff("visits")).alias("visits_before"),
        F.max(before_cutoff("session_no")).alias("sessions"),
        count(before_cutoff("day")).alias("active_days"),
        (cutoff_ms - F.max(before_cutoff("t_out"))).alias("idle_ms"),
        bool_or(col("day").between(cutoff_ms, cutoff_ms + HORIZON_MS - 1)).alias(
            "returned"
        ),
    )
    return snapshot.filter(col("active_days") > 0)


def _build_features() -> list[Column]:
    """Return feature expressions for visit frequency, session depth and recency."""
    return [
        log("sessions"),
        log("active_days"),
        log(col("visits_before") / col("sessions")),
        (col("visits_before") == 1).cast("double"),
        log1p(col("idle_ms") / HOUR_MS),
    ]


def predict_return_probabilities(
    clicks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each user's predicted ``return_chance`` and actual outcome for the last two full days.

    The model is trained on a snapshot taken two days earlier, so no clicks after the cutoff leak
    into training.
    """
    user_days = materialize(_aggregate_user_days(clicks, settings.gap_ms))
    cutoff_ms = (user_days.agg(F.max("day")).first()[0] or 0) - HORIZON_MS
    probability = fit_logistic_regression(
        _build_user_snapshot(user_days, cutoff_ms - HORIZON_MS),
        _build_features(),
        "returned",
    )
    return _build_user_snapshot(user_days, cutoff_ms).select(
        "user_id",
        "visits_before",
        "idle_ms",
        "returned",
        probability.alias("return_chance"),
    )
