"""Final estimates from landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightstats.functions.error_models import TONS, VALUE
from freightstats.functions.measures import POUNDS_PER_TON, ratio
from freightstats.operators.calibration import RakingResult


def commodity_estimates(calibrated: RakingResult) -> DataFrame:
    """Estimates per commodity with calibrated weights, or with the survey's own ones if the margins could not be met."""
    weight = F.col("calibrated_weight" if calibrated.converged else "wgt_factor")
    size = F.col("n_records")
    sums = calibrated.weights.groupBy("sctg").agg(
        F.count("*").alias("n_records"), F.sum(weight * F.col("shipmt_value")).alias("total_value"),
        F.sum(weight * F.col("shipmt_wght") / POUNDS_PER_TON).alias("total_tons"),
        ratio(F.sum(weight * F.col("shipmt_dist_routed")), F.sum(weight)).alias("avg_miles"),
    )
    return sums.select("*", VALUE.cv(size).alias("cv_value"), TONS.cv(size).alias("cv_tons"), F.lit(calibrated.converged).alias("calibrated"))
