"""A gravity model of freight between areas: flows grow with both ends' size and fall with distance.

``expected_tons = a * b * miles ** -k`` has a factor ``a`` for each origin, a
factor ``b`` for each destination and one exponent ``k``. They are determined
by three conditions: expected and observed tons agree in their sums per origin,
in their sums per destination, and in their sums weighted by the logarithm of
miles.

The search runs on the table of area pairs, whose size depends on the number of
areas and not on the number of shipments. Each step scales that table to the
sums of origins and destinations a few times and then moves the exponent by
Newton's method, for which one row of moments returns to the driver. The table of each step is
written to the session's shared folder.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightstats.functions.measures import POUNDS_PER_TON
from freightstats.functions.text import withheld_area
from freightstats.session import run_folder

log = logging.getLogger(__name__)

ENDS = ("orig_cfs_area", "dest_cfs_area")
#: Up to so many pairs, one task holds the table and sums it without a shuffle.
PAIRS_IN_ONE_TASK = 200_000


@dataclass(frozen=True)
class GravityModel:
    """Flows with what the model expects, the distance exponent, and how well the conditions are met."""

    flows: DataFrame
    exponent: float
    met: bool
    steps: int
    largest_gap: float | None

    def report(self) -> DataFrame:
        row = (self.exponent, self.met, self.steps, self.largest_gap)
        return self.flows.sparkSession.createDataFrame([row], "exponent double, conditions_met boolean, steps int, largest_gap double")


def area_flows(current: DataFrame) -> DataFrame:
    """Tons and mean miles (weighted by tons, at least 1) of every pair of known areas that ships anything."""
    pounds = F.col("wgt_factor") * F.col("shipmt_wght")
    known = current.where(~withheld_area("orig_cfs_area") & ~withheld_area("dest_cfs_area"))
    used = known.where(pounds.isNotNull() & F.col("shipmt_dist_routed").isNotNull())
    sums = used.groupBy(*ENDS).agg(F.sum(pounds).alias("_pounds"), F.sum(pounds * F.col("shipmt_dist_routed")).alias("_pound_miles"))
    miles = F.greatest(F.col("_pound_miles") / F.col("_pounds"), F.lit(1.0))
    return sums.where("_pounds > 0").select(*ENDS, (F.col("_pounds") / POUNDS_PER_TON).alias("tons"), miles.alias("miles"))


def _per(end: str, measure: Column) -> Column:
    return F.sum(measure).over(Window.partitionBy(end))


def _moments(flows: DataFrame) -> dict:
    """How far the conditions are from being met, and how the weighted sum of log miles answers to the exponent."""
    tons, expected, log_miles = F.col("tons"), F.col("expected_tons"), F.log("miles")
    gaps = [F.abs(_per(end, expected) / _per(end, tons) - 1) for end in ENDS]
    # Log miles without the parts that origins and destinations take up.
    own = log_miles - sum(_per(end, expected * log_miles) / _per(end, expected) for end in ENDS)
    parts = flows.select(F.greatest(*gaps).alias("gap"), tons.alias("t"), expected.alias("e"), log_miles.alias("l"), own.alias("c"))
    return parts.agg(
        F.max("gap").alias("gap"), F.sum(F.expr("t * l")).alias("observed"), F.sum(F.expr("e * l")).alias("expected"),
        (F.sum(F.expr("e * c * c")) - F.pow(F.sum(F.expr("e * c")), 2) / F.sum("e")).alias("spread"), F.sum("e").alias("tons"),
    ).first().asDict()


def fit_gravity(flows: DataFrame, tolerance: float = 1e-8, most_steps: int = 200, balancings: int = 4) -> GravityModel:
    """Fit the model to ``flows`` (the two areas, ``tons`` above 0 and ``miles`` of at least 1).

    Ends when all conditions hold within ``tolerance``, relative, or after
    ``most_steps``. Where distance is fully explained by the areas (as with a
    single pair), the exponent stays 0. Without flows the result is empty.
    """
    spark, folder = flows.sparkSession, run_folder(flows.sparkSession, "gravity-steps")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        table = spark.read.schema(table.schema).parquet(f"{folder}/{name}")
        return table.coalesce(1) if few else table

    few = False
    flows = stored(flows.select(*ENDS, "tons", "miles"), "flows")
    few = flows.count() <= PAIRS_IN_ONE_TASK
    # Start without any influence of distance.
    flows, exponent, met, gap = flows.withColumn("expected_tons", F.lit(1.0)), 0.0, False, None
    for step in range(1, most_steps + 1):
        for _ in range(balancings):
            for end in ENDS:
                flows = flows.withColumn("expected_tons", F.col("expected_tons") * _per(end, F.col("tons")) / _per(end, F.col("expected_tons")))
        flows = stored(flows, f"{step}")
        now = _moments(flows)
        if now["tons"] is None:
            return GravityModel(_with_ratio(flows), exponent, True, step, None)
        short = now["observed"] - now["expected"]
        gap = max(now["gap"], abs(short) / now["observed"] if now["observed"] else 0.0)
        if gap <= tolerance:
            met = True
            break
        if now["spread"] > 1e-12 * now["tons"]:
            move = math.copysign(min(abs(short / now["spread"]), 2.0), short)
            exponent -= move
            flows = flows.withColumn("expected_tons", F.col("expected_tons") * F.pow("miles", F.lit(move)))
    log.log(logging.INFO if met else logging.WARNING, "gravity model: exponent %s, conditions %s after %d steps (largest gap %s)", exponent, "met" if met else "not met", step, gap)
    return GravityModel(_with_ratio(flows), exponent, met, step, gap)


def _with_ratio(flows: DataFrame) -> DataFrame:
    return flows.withColumn("flow_ratio", F.col("tons") / F.col("expected_tons"))
