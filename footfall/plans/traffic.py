"""Click count queries per user, per cohort and for the whole page."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import cohorts, traffic
from footfall.operators.sessions import build_sessions
from footfall.operators.windows import sliding_windows, tumbling_windows
from footfall.plans.inputs import read_page_clicks
from footfall.settings import DEFAULTS, Settings
from footfall.sources.tables import ID_COHORTS, PAGE_VISITS


def tumbling_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count clicks per user in one-minute tumbling event-time windows."""
    return tumbling_windows(read_page_clicks(spark, data_dir), settings)


def sliding_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count clicks per user in one-minute sliding windows."""
    return sliding_windows(read_page_clicks(spark, data_dir), settings)


def site_traffic_per_minute(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate page traffic by minute: visits, visitors, bots and peak visits per second."""
    return traffic.traffic_per_window(PAGE_VISITS.read(spark, data_dir), settings)


def arrival_delays(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily arrival delay statistics, for tuning the allowed lateness."""
    return traffic.delays_by_day(PAGE_VISITS.read(spark, data_dir), settings)


def traffic_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up clicks and distinct visitors by hour, by day and overall, for bots and humans."""
    return traffic.roll_up_traffic(read_page_clicks(spark, data_dir), settings)


def concurrent_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the open session count and peak concurrency for each minute."""
    sessions_df = build_sessions(read_page_clicks(spark, data_dir), settings)
    return traffic.open_sessions_per_window(sessions_df, settings)


def cohort_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate users, bots, clicks and sessions by ID cohort."""
    cohorts_df = ID_COHORTS.read(spark, data_dir)
    return cohorts.activity_by_cohort(
        read_page_clicks(spark, data_dir), cohorts_df, settings
    )


def cohort_load_vs_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each cohort's clicks per minute with its planned load."""
    cohorts_df = ID_COHORTS.read(spark, data_dir)
    return cohorts.compare_load_to_plan(
        read_page_clicks(spark, data_dir), cohorts_df, settings
    )
