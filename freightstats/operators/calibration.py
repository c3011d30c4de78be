"""Raking survey weights to known population totals (iterative proportional fitting).

A shipment's calibrated weight is its design weight times one factor per
margin code (origin state, industry, mode). The factors depend only on the
shipment's (state, industry, mode) cell, so raking runs on the table of
cell weight sums, which is bounded by the product of the code domains,
never by the number of shipments. Each cycle rescales that table three times
with window sums per margin code; the cell table is checkpointed to the session's
checkpoint folder every cycle to cut the lineage. One final join
applies the cell factors to the shipment rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightstats.operators.lookups import small_table
from freightstats.session import shared_folder

log = logging.getLogger(__name__)

MARGINS = ("orig_state", "naics", "mode")


@dataclass(frozen=True)
class RakingResult:
    weights: DataFrame
    converged: bool
    cycles: int
    max_relative_gap: float | None

    def report(self) -> DataFrame:
        """One row: whether the margins were met, after how many cycles, and the largest gap left."""
        row = (self.converged, self.cycles, self.max_relative_gap)
        return self.weights.sparkSession.createDataFrame([row], "margins_met boolean, cycles int, largest_gap double")


def _targets(margins: DataFrame, margin: str) -> DataFrame:
    return margins.where(F.col("margin") == margin).select(
        F.col("code").alias(margin), F.col("target").alias(f"_target_{margin}")
    )


def _margin_sum(margin: str):
    return F.sum("_w").over(Window.partitionBy(margin))


def _gap(cells: DataFrame) -> float | None:
    """Largest relative gap |sum / target - 1| over all margin codes with rows."""
    gaps = [F.abs(_margin_sum(m) / F.col(f"_target_{m}") - 1) for m in MARGINS]
    return cells.select(F.greatest(*gaps).alias("_gap")).agg(F.max("_gap")).first()[0]


def rake(
    rows: DataFrame,
    margins: DataFrame,
    tolerance: float = 1e-6,
    max_cycles: int = 100,
) -> RakingResult:
    """Calibrate ``wgt_factor`` so weighted counts meet every margin's targets.

    Rows take part when ``wgt_factor > 0`` and their state, industry and
    mode each have a target; other rows keep ``wgt_factor``. Returns the rows
    with ``calibrated_weight`` and whether (and after how many cycles) the
    margins were met within ``tolerance``.
    """
    spark = rows.sparkSession
    shared_folder(spark)
    taking_part = F.col("wgt_factor") > 0
    eligible = rows.where(F.col("wgt_factor") > 0)
    for m in MARGINS:
        eligible = eligible.join(_targets(margins, m).select(m), m, "left_semi")
    base = eligible.groupBy(*MARGINS).agg(F.sum("wgt_factor").alias("_w0"))
    for m in MARGINS:
        base = base.join(_targets(margins, m), m)
    # The cell table is bounded by the product of the margin code counts (the
    # margins table lists every code), so one partition holds it and the
    # per-margin window sums run without any shuffle.
    cells = base.withColumn("_w", F.col("_w0")).repartition(1).checkpoint()
    converged, cycles, gap = False, 0, None
    for cycle in range(1, max_cycles + 1):
        for m in MARGINS:
            # Scale each code's cells so their weights sum to the code's target.
            cells = cells.withColumn("_w", F.col("_w") * F.col(f"_target_{m}") / _margin_sum(m))
        cells = cells.checkpoint()
        cycles = cycle
        gap = _gap(cells)
        if gap is not None and gap <= tolerance:
            converged = True
            break
    cells = cells.checkpoint()
    adjust = small_table(cells.select(*MARGINS, (F.col("_w") / F.col("_w0")).alias("_adjust")))
    weighted = rows.join(adjust, list(MARGINS), "left")
    calibrated = F.when(
        taking_part & F.col("_adjust").isNotNull(), F.col("wgt_factor") * F.col("_adjust")
    ).otherwise(F.col("wgt_factor"))
    out = weighted.withColumn("calibrated_weight", calibrated).drop("_adjust")
    level, met = (logging.INFO, "met") if converged else (logging.WARNING, "not met")
    log.log(level, "population margins %s after %d cycles (largest gap %s)", met, cycles, gap)
    return RakingResult(out, converged, cycles, gap)
