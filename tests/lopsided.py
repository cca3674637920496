"""Generate heavily skewed traffic and collect per-query Spark execution metrics on it."""

import json
import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from pathlib import Path

from footfall.operators.joins import BROADCAST_BYTES_CONF, ROWS_PER_SLICE_CONF
from footfall.operators.rings import detect_rings
from footfall.plans.catalog import all_queries
from footfall.plans.inputs import read_page_clicks
from footfall.session import build_session
from footfall.settings import DAY_MS, HOUR_MS, MINUTE_MS
from tests.awkward import make_edge_case_tables
from tests.helpers import assert_matches_sql, write_tables
from tests.statements import STATEMENTS

HOT_ROWS = 20_000
ORDINARY_ROWS = 2_000
BOTNET_SIZE = 3_000
START_MS = 20_000 * DAY_MS

# Tiny test tables would otherwise be broadcast or processed in a single task, hiding any skew.
LARGE_DATA_OPTIONS = {
    BROADCAST_BYTES_CONF: "0",
    ROWS_PER_SLICE_CONF: "1000",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.openCostInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
}


@dataclass
class QueryMetrics:
    """Shuffle read metrics, physical operators and any error recorded for one query."""

    error: str | None = None
    most_shuffled_rows_in_a_task: int = 0
    shuffled_rows: int = 0
    operators: set[str] = field(default_factory=set)


def make_skewed_tables():
    """Build tables where a bot, a duplicated row and a hot minute each make up ~1/3 of the rows."""
    rng = random.Random(6)

    def generate_clicks(count, users, duration_ms):
        return [
            (rng.choice(users), START_MS + rng.randrange(duration_ms))
            for _ in range(count)
        ]

    clicks = sorted(
        generate_clicks(HOT_ROWS, [7], HOUR_MS)
        + generate_clicks(HOT_ROWS, range(1_000, 3_000), MINUTE_MS)
        + generate_clicks(ORDINARY_ROWS, range(20, 200), 2 * DAY_MS),
        key=lambda click: click[1] + rng.randrange(2_000),
    )
    rows = [*enumerate(clicks), *[(-1, (8, START_MS))] * HOT_ROWS]
    rng.shuffle(rows)
    return make_edge_case_tables() | {
        "page_visits": [(user, ms * 1000, (ms + 500) * 1000) for _, (user, ms) in rows],
        # Space out the offsets to simulate a topic with 100x as many records.
        "topic_lines": [
            (100 * row_id, user % 30, str(user), f"{user};{ms}", ms * 1000)
            for row_id, (user, ms) in rows
        ],
        "session_pieces": [(str(user), ms, ms + 500, 2) for _, (user, ms) in rows],
        "events": [(row_id, ms * 1000, user, "view") for row_id, (user, ms) in rows],
    }


def sort_by_user(spark, data_dir):
    """Partition and sort clicks per user, as a deliberately skewed control for the skew check."""
    return (
        read_page_clicks(spark, data_dir)
        .repartition("user_id")
        .sortWithinPartitions("event_ms")
    )


def botnet_in_random_minutes(spark, data_dir):
    """Detect rings among bots active in a random 20 of 40 minutes; nearly all pairs are linked."""
    rng = random.Random(8)
    bot_windows = [
        (bot, start)
        for bot in range(BOTNET_SIZE)
        for start in rng.sample(range(40), 20)
    ]
    rings_df = detect_rings(
        spark.createDataFrame(bot_windows, "user_id bigint, win_start bigint")
    )
    assert rings_df.groupBy().sum("links").first()[0] > 0.99 * BOTNET_SIZE**2
    return rings_df


def run_all_queries(folder: Path) -> dict[str, QueryMetrics]:
    """Run every query in a new Spark application and return metrics parsed from its event log."""
    data_dir = write_tables(folder / "tables", **make_skewed_tables())
    log_dir = folder / "log"
    log_dir.mkdir()
    spark = build_session(
        "footfall-lopsided",
        LARGE_DATA_OPTIONS
        | {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(log_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.scheduler.listenerbus.eventqueue.capacity": "1000000",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    metrics_by_query = defaultdict(QueryMetrics)

    def run_query(name, query):
        spark.sparkContext.setLocalProperty("query", name)
        try:
            result_df = query(spark.newSession(), data_dir)
            if query in STATEMENTS:
                assert_matches_sql(result_df, data_dir, STATEMENTS[query])
            else:
                result_df.write.format("noop").mode("overwrite").save()
        except Exception as error:
            metrics_by_query[name].error = repr(error)

    queries = all_queries() | {
        "sort_by_user": sort_by_user,
        "botnet": botnet_in_random_minutes,
    }
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run_query, queries, queries.values()))
    spark.stop()
    _parse_event_log(next(log_dir.glob("local-*")), metrics_by_query)
    return dict(metrics_by_query)


def _collect_operators(plan):
    return {plan["nodeName"]}.union(*map(_collect_operators, plan["children"]))


def _parse_event_log(log_path: Path, metrics_by_query: dict[str, QueryMetrics]) -> None:
    query_by_stage = {}
    query_by_execution = {}
    operators = defaultdict(set)
    with log_path.open(encoding="utf-8") as lines:
        for event in map(json.loads, lines):
            if "sparkPlanInfo" in event:
                operators[str(event["executionId"])] |= _collect_operators(
                    event["sparkPlanInfo"]
                )
            elif event["Event"] == "SparkListenerJobStart":
                name = event["Properties"]["query"]
                query_by_stage |= dict.fromkeys(event["Stage IDs"], name)
                query_by_execution[
                    event["Properties"].get("spark.sql.execution.id")
                ] = name
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                metrics = metrics_by_query[query_by_stage[event["Stage ID"]]]
                rows_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics.shuffled_rows += rows_read
                metrics.most_shuffled_rows_in_a_task = max(
                    metrics.most_shuffled_rows_in_a_task, rows_read
                )
    for execution_id, name in query_by_execution.items():
        metrics_by_query[name].operators |= operators[execution_id]
