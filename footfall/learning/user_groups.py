"""Segment users by clustering their behavioural features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, log

from footfall.operators.history import build_user_profiles
from footfall.settings import DEFAULTS, Settings
from footfall.storage.scratch import materialize

_COUNT_COLUMNS = ("visits", "sessions", "peak_visits")
_NUM_RESTARTS = 3


def _with_feature_vector(df: DataFrame) -> DataFrame:
    visits_per_session = col("visits") / col("sessions")
    features = array(log("sessions"), log(visits_per_session), log("peak_visits"))
    return df.withColumn("features", array_to_vector(features))


def cluster_users(
    clicks: DataFrame, settings: Settings = DEFAULTS, n_clusters: int = 4
) -> DataFrame:
    """Assign each user a ``group_no`` by k-means on session count, session depth and peak visits.

    Many users have identical counts, so k-means runs on distinct points weighted by frequency. It
    can converge to a poor local optimum, so the lowest-cost model of several restarts is used.
    """
    users = materialize(
        build_user_profiles(clicks, settings).select("user_id", *_COUNT_COLUMNS)
    )
    weighted_points = _with_feature_vector(
        materialize(users.groupBy(*_COUNT_COLUMNS).count())
    )
    n_clusters = min(n_clusters, weighted_points.count())
    if n_clusters < 2:
        return users.withColumn("group_no", lit(1))
    models = [
        KMeans(k=n_clusters, weightCol="count", seed=seed, maxIter=100, tol=1e-3).fit(
            weighted_points
        )
        for seed in range(_NUM_RESTARTS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    predictions = best_model.transform(_with_feature_vector(users))
    return predictions.select(*users.columns, (col("prediction") + 1).alias("group_no"))
