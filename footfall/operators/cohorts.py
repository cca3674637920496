"""Cohorts: half-open ranges [``id_lo``, ``id_hi``) of user ids, which may overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    sequence,
    shiftright,
    try_divide,
)

from footfall.operators.history import build_user_profiles
from footfall.operators.joins import broadcast_if_small
from footfall.operators.windows import tumbling_windows
from footfall.settings import DEFAULTS, Settings

NO_COHORT = "other"


def with_cohort(
    df: DataFrame, cohorts: DataFrame, keep_others: bool = True
) -> DataFrame:
    """Join each row to every cohort that contains its user.

    Unmatched users are assigned to the cohort 'other', or dropped if ``keep_others`` is false.
    The range join runs as an equi-join on id buckets. Buckets are at least as wide as the widest
    cohort, so each cohort overlaps at most two.
    """
    ranges = cohorts.filter(col("id_lo") < col("id_hi"))
    width = col("id_hi").cast("decimal(20, 0)") - col("id_lo")
    bits = min(int(ranges.agg(F.max(width)).first()[0] or 1).bit_length(), 63)
    buckets = sequence(shiftright("id_lo", bits), shiftright(col("id_hi") - 1, bits))
    user_id = col("user_id")
    is_member = (
        (shiftright(user_id, bits) == col("zone"))
        & (user_id >= col("id_lo"))
        & (user_id < col("id_hi"))
    )
    bucketed_ranges = broadcast_if_small(ranges.withColumn("zone", explode(buckets)))
    joined = df.join(bucketed_ranges, is_member, "left" if keep_others else "inner")
    return joined.fillna(NO_COHORT, "cohort").drop("zone", "id_lo", "id_hi")


def activity_by_cohort(
    clicks: DataFrame, cohorts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute user, bot, click and session counts and the mean session duration per cohort."""
    members = with_cohort(build_user_profiles(clicks, settings), cohorts)
    return members.groupBy("cohort").agg(
        count("*").alias("users"),
        count_if("is_bot").alias("bot_users"),
        F.sum("visits").alias("visits"),
        F.sum("sessions").alias("sessions"),
        (F.sum(col("active_ms").cast("double")) / F.sum("sessions")).alias(
            "mean_duration_ms"
        ),
    )


def compare_load_to_plan(
    clicks: DataFrame, cohorts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare actual and planned click counts for each cohort and window."""
    planned_visits = col("visits_per_user").cast("bigint") * col("users_per_window")
    cohort_windows = with_cohort(
        tumbling_windows(clicks, settings), cohorts, keep_others=False
    )
    return cohort_windows.groupBy("cohort", "win_start").agg(
        F.sum("visits").alias("visits"),
        count("*").alias("users"),
        F.max(planned_visits).alias("planned_visits"),
        try_divide(F.sum("visits"), F.max(planned_visits)).alias("load_ratio"),
        count_if(col("visits") > col("visits_per_user")).alias("users_over_plan"),
    )
