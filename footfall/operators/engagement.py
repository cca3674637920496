"""Daily session reports. A session belongs to the UTC date on which it starts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, datediff, desc, first, lag

from footfall.functions.epoch import utc_date
from footfall.functions.lines import user_key
from footfall.operators.ordering import exact_percentiles, top_n_per_group
from footfall.operators.sessions import user_time_window
from footfall.settings import DEFAULTS, Settings
from footfall.storage.scratch import materialize


def _with_session_date(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("session_date", utc_date("t_in"))


def engagement_by_day(sessions: DataFrame) -> DataFrame:
    """Compute daily sessions, users, new users, bounce rate and exact duration statistics."""
    previous_date = lag("session_date").over(user_time_window())
    histogram = materialize(
        _with_session_date(sessions)
        .withColumn("first_of_day", ~col("session_date").eqNullSafe(previous_date))
        .groupBy("session_date", "duration_ms")
        .agg(
            count("*").alias("sessions"),
            count_if("first_of_day").alias("users"),
            count_if(col("session_no") == 1).alias("new_users"),
            count_if(col("visits") == 1).alias("bounces"),
        )
    )
    total_ms = F.sum(col("duration_ms").cast("double") * col("sessions"))
    totals = histogram.groupBy("session_date").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("users").alias("users"),
        F.sum("new_users").alias("new_users"),
        (F.sum("bounces") / F.sum("sessions")).alias("bounce_rate"),
        (total_ms / F.sum("sessions")).alias("mean_ms"),
    )
    percentiles = exact_percentiles(
        histogram, "session_date", "duration_ms", "sessions", (50, 95)
    )
    return totals.join(percentiles, "session_date").withColumnsRenamed(
        {"p50": "p50_ms", "p95": "p95_ms"}
    )


def compute_retention(sessions: DataFrame) -> DataFrame:
    """Compute active users and retention rate by first session date and days since that date."""
    days_later = datediff("session_date", "first_date").alias("days_later")
    initial_users = first("users").over(
        Window.partitionBy("first_date").orderBy("days_later")
    )
    return (
        _with_session_date(sessions)
        .select("user_id", "session_date")
        .distinct()
        .withColumn(
            "first_date", F.min("session_date").over(Window.partitionBy("user_id"))
        )
        .groupBy("first_date", days_later)
        .agg(count("*").alias("users"))
        .withColumn("retained_share", col("users") / initial_users)
    )


def longest_sessions_by_day(
    sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the N longest sessions for each date.

    Ties are broken by descending user key, as on the leaderboards, then by earliest start time.
    """
    order = [desc("duration_ms"), user_key().desc(), asc("t_in")]
    top = top_n_per_group(
        _with_session_date(sessions), order, settings.top_n, ["session_date"]
    )
    return top.select(
        "session_date", "rank", "user_id", "t_in", "duration_ms", "visits"
    )
