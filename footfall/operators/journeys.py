"""User journeys within sessions: conversion funnels and action transitions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    get,
    inline,
    isnotnull,
    lag,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from footfall.functions.epoch import floor_to, utc_date
from footfall.operators.joins import lookup_join
from footfall.operators.sessions import build_sessions
from footfall.settings import DEFAULTS, HOUR_MS, SECOND_MS, Settings
from footfall.storage.scratch import materialize

PURCHASE_FUNNEL = ("view", "click", "purchase")

ENTRY = "entry"
NEXT = "next"
EXIT = "exit"


def _advance_funnel(sessions: DataFrame, clicks: DataFrame, gap_ms: int) -> DataFrame:
    """Keep sessions with a click after ``reached_ms`` and advance it to the earliest such click.

    A time bucket of ``gap_ms`` never contains two sessions of one user, which allows an equi-join.
    """
    remaining_buckets = sequence(
        floor_to("reached_ms", gap_ms), floor_to("t_out", gap_ms), lit(gap_ms)
    )
    session_buckets = sessions.withColumn("stretch", explode(remaining_buckets))
    bucketed_clicks = clicks.select(
        "user_id", "event_ms", floor_to("event_ms", gap_ms).alias("stretch")
    )
    return (
        lookup_join(bucketed_clicks, session_buckets, ["user_id", "stretch"])
        .filter(col("event_ms") > col("reached_ms"))
        .groupBy("user_id", "session_date", "t_out")
        .agg(F.min("event_ms").alias("reached_ms"))
    )


def compute_funnel(
    clicks: DataFrame,
    settings: Settings = DEFAULTS,
    actions: Sequence[str] = PURCHASE_FUNNEL,
) -> DataFrame:
    """Count the sessions that reach each funnel step in order, by session start date.

    Each step must occur strictly after the previous one; other actions may occur in between.
    """
    sessions = build_sessions(clicks, settings).select(
        "user_id",
        utc_date("t_in").alias("session_date"),
        "t_out",
        (col("t_in") - 1).alias("reached_ms"),
    )
    steps = [materialize(sessions)]
    for action in actions:
        action_clicks = clicks.filter(col("action") == action)
        steps.append(
            materialize(_advance_funnel(steps[-1], action_clicks, settings.gap_ms))
        )

    numbered_steps = [
        step.withColumn("step_no", lit(step_no)) for step_no, step in enumerate(steps)
    ]
    step_numbers = explode(lit(list(range(len(steps))))).alias("step_no")
    date_step_grid = (
        steps[0].select("session_date").distinct().select("*", step_numbers)
    )
    previous_step_count = lag("sessions").over(
        Window.partitionBy("session_date").orderBy("step_no")
    )
    return (
        reduce(DataFrame.unionByName, numbered_steps)
        .unionByName(date_step_grid, allowMissingColumns=True)
        .groupBy("session_date", "step_no")
        .agg(
            count("user_id").alias("sessions"), count_distinct("user_id").alias("users")
        )
        .select(
            "session_date",
            "step_no",
            get(lit(list(actions)), col("step_no") - 1).alias("action"),
            "sessions",
            "users",
            try_divide("sessions", previous_step_count).alias("conversion"),
        )
        .filter(col("step_no") > 0)
    )


def _pair_consecutive_events(events: DataFrame) -> DataFrame:
    """Pair each user's consecutive events as ``one`` and ``other``, null-padded at both ends.

    Events are sorted only within each second. The resulting spans are then merged per hour and
    finally per user, so a hot user's events are never shuffled to a single task.
    """
    spans = events.select(
        "user_id", col("event").alias("first"), col("event").alias("last")
    )
    pairs = []
    for bucket_ms in (SECOND_MS, HOUR_MS, None):
        group_keys = [
            "user_id",
            *([floor_to("first.event_ms", bucket_ms)] if bucket_ms else []),
        ]
        previous_event = lag("last").over(
            Window.partitionBy(*group_keys).orderBy("first")
        )
        paired = spans.select(
            "user_id", previous_event.alias("one"), col("first").alias("other")
        )
        pairs.append(paired.filter(isnotnull("one")) if bucket_ms else paired)
        merged = spans.groupBy(*group_keys).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        spans = materialize(merged.select(*spans.columns))
    return reduce(DataFrame.union, pairs).union(
        spans.select("user_id", "last", lit(None))
    )


def _transition_struct(
    kind: str, source: Column, target: Column, gap: Column | None = None
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        source.alias("from_action"),
        target.alias("to_action"),
        lit(gap).cast("double").alias("gap_ms"),
    )


def compute_action_transitions(
    clicks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate session entries, transitions between ``action`` values, and session exits.

    Events are ordered by time, ``event_id`` and action. For entries, ``share`` is the fraction of
    all sessions; for other transitions, it is the fraction of all events with the source action.
    """
    event = struct("event_ms", "event_id", "action").alias("event")
    event_counts = clicks.groupBy("user_id", "event_ms", "event_id", "action").count()
    events = materialize(event_counts.select("user_id", event, "count"))
    duplicate_count = col("count") - 1
    self_pairs = events.filter(duplicate_count > 0).select(
        "user_id", "event", "event", duplicate_count
    )
    pairs = (
        _pair_consecutive_events(events).withColumn("moves", lit(1)).union(self_pairs)
    )

    source = col("one")
    target = col("other")
    no_action = lit("")
    gap = target.event_ms - source.event_ms
    within_session = array(_transition_struct(NEXT, source.action, target.action, gap))
    between_sessions = array(
        _transition_struct(EXIT, source.action, no_action),
        _transition_struct(ENTRY, no_action, target.action),
    )
    transitions = when(gap <= settings.gap_ms, within_session).otherwise(
        between_sessions
    )
    source_window = Window.partitionBy(col("kind") == ENTRY, "from_action")
    return (
        pairs.select("user_id", "moves", inline(transitions))
        .dropna(subset=["from_action", "to_action"])
        .groupBy("kind", "from_action", "to_action")
        .agg(
            F.sum("moves").alias("moves"),
            count_distinct("user_id").alias("users"),
            F.sum("gap_ms").alias("total_gap_ms"),
        )
        .withColumns(
            {
                "share": col("moves") / F.sum("moves").over(source_window),
                "mean_gap_ms": col("total_gap_ms") / col("moves"),
            }
        )
        .drop("total_gap_ms")
    )
