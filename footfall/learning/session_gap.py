"""Model click gaps within and between sessions to help choose the session gap threshold."""

import math
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, log, struct

from footfall.operators.bots import get_flagged_windows
from footfall.operators.joins import lookup_join
from footfall.operators.rhythm import compute_click_gaps
from footfall.settings import DEFAULTS, HOUR_MS, SECOND_MS, Settings
from footfall.storage.scratch import materialize

MIN_STDDEV = 0.01

# E-step. Moments are centred on the previous means to keep the variances numerically stable.
_MOMENTS_SQL = """
SELECT sum(share_1), sum(share_1 * off_1), sum(share_1 * off_1 * off_1),
       sum(share_2), sum(share_2 * off_2), sum(share_2 * off_2 * off_2)
FROM (
    SELECT x - :mean_1 AS off_1,
           x - :mean_2 AS off_2,
           :height_1 - pow(off_1 / :sd_1, 2) / 2 AS log_density_1,
           :height_2 - pow(off_2 / :sd_2, 2) / 2 AS log_density_2,
           times / (1 + exp(log_density_2 - log_density_1)) AS share_1,
           times / (1 + exp(log_density_1 - log_density_2)) AS share_2
    FROM {histogram})
"""


class GaussianComponent(NamedTuple):
    """A weighted component of the Gaussian mixture over log click gaps."""

    component: str
    weight: float
    mean_log: float
    sd_log: float

    def parameters(self, component_no: int) -> dict[str, float]:
        """Return this component's named SQL parameters for the E-step query."""
        log_coefficient = (
            math.log(self.weight) - math.log(self.sd_log)
            if self.weight > 0
            else -math.inf
        )
        params = {"mean": self.mean_log, "sd": self.sd_log, "height": log_coefficient}
        return {f"{name}_{component_no}": value for name, value in params.items()}

    def refitted(
        self,
        total_count: float,
        effective_count: float,
        sum_deviations: float,
        sum_squares: float,
    ) -> Self:
        """Apply the M-step. A zero-weight component keeps its mean and standard deviation."""
        if effective_count == 0:
            return self._replace(weight=0.0)
        mean_delta = sum_deviations / effective_count
        stddev = math.sqrt(
            max(sum_squares / effective_count - mean_delta**2, MIN_STDDEV**2)
        )
        return self._replace(
            weight=effective_count / total_count,
            mean_log=self.mean_log + mean_delta,
            sd_log=stddev,
        )


INITIAL_COMPONENTS = (
    GaussianComponent("within", 0.5, math.log(5 * SECOND_MS), 1.0),
    GaussianComponent("between", 0.5, math.log(HOUR_MS), 1.0),
)


def _run_em_step(
    histogram: DataFrame, first: GaussianComponent, second: GaussianComponent
) -> tuple[GaussianComponent, ...]:
    """Run one expectation-maximisation iteration as a single aggregation over the histogram."""
    sql_params = first.parameters(1) | second.parameters(2)
    (moments,) = histogram.sparkSession.sql(
        _MOMENTS_SQL, sql_params, histogram=histogram
    ).collect()
    total_count = moments[0] + moments[3]
    return first.refitted(total_count, *moments[:3]), second.refitted(
        total_count, *moments[3:]
    )


def fit_gap_mixture(
    clicks: DataFrame, settings: Settings = DEFAULTS, iterations: int = 20
) -> DataFrame:
    """Fit a two-component Gaussian mixture to the log of positive click gaps, excluding bots.

    Clicks are aggregated once into a gap histogram, so each iteration only scans the histogram.
    """
    bots = materialize(
        get_flagged_windows(clicks, settings).select("user_id").distinct()
    )
    histogram = materialize(
        compute_click_gaps(lookup_join(clicks, bots, ["user_id"], "anti"))
        .filter(col("pause_ms") > 0)
        .groupBy("pause_ms")
        .agg(F.sum("times").alias("times"))
        .select(log("pause_ms").alias("x"), "times")
    )
    mixture = INITIAL_COMPONENTS
    for _ in range(0 if histogram.isEmpty() else iterations):
        mixture = _run_em_step(histogram, *mixture)
    component_structs = array(*[struct(*map(lit, component)) for component in mixture])
    return (
        histogram.limit(1)
        .select(inline(component_structs))
        .toDF(*GaussianComponent._fields)
    )
