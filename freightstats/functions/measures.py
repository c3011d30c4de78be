"""Weighted survey estimators as Spark column expressions.

Each sampled shipment stands for ``wgt_factor`` real shipments, so a
population total is ``sum(wgt_factor * x)`` and a mean is a ratio of two such
sums. All estimators here are plain sums and counts: Spark computes them with
a partial (map-side) and a final aggregate, and partial results of one
grouping can be summed again to a coarser grouping (a label shared by several
codes) without touching the fact rows a second time.

NULL handling follows SQL: a product with a NULL factor is skipped by ``sum``,
a sum over no values is NULL, and ``count(col)`` counts non-NULL values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT = "wgt_factor"
POUNDS_PER_TON = 2000


def weighted(column: str, weight: str = WEIGHT, divisor: float | None = None) -> Column:
    """Per-row weighted contribution ``weight * column`` (optionally divided)."""
    product = F.col(weight) * F.col(column)
    return product / F.lit(float(divisor)) if divisor else product


def weighted_value() -> Column:
    return weighted("shipmt_value")


def weighted_tons() -> Column:
    """Short tons: ``wgt_factor * pounds / 2000`` with true division."""
    return weighted("shipmt_wght", divisor=POUNDS_PER_TON)


def weighted_miles() -> Column:
    return weighted("shipmt_dist_routed")


def weighted_ton_miles() -> Column:
    return weighted_tons() * F.col("shipmt_dist_routed")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient that is NULL (never an error) when the divisor is 0 or NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


# Partial sums behind the standard summary (count, value, tons, mean miles).
_MILES_SUM = "_weighted_miles"
_WEIGHT_SUM = "_weight"


def summary_parts() -> list[Column]:
    """Aggregates whose sums can be merged again to any coarser grouping."""
    return [
        F.count("shipmt_id").alias("n_records"),
        F.sum(weighted_value()).alias("total_value"),
        F.sum(weighted_tons()).alias("total_tons"),
        F.sum(weighted_miles()).alias(_MILES_SUM),
        F.sum(WEIGHT).alias(_WEIGHT_SUM),
    ]


def merged_parts() -> list[Column]:
    """Re-aggregate :func:`summary_parts` output (e.g. codes merged by label)."""
    return [
        F.sum("n_records").alias("n_records"),
        F.sum("total_value").alias("total_value"),
        F.sum("total_tons").alias("total_tons"),
        F.sum(_MILES_SUM).alias(_MILES_SUM),
        F.sum(_WEIGHT_SUM).alias(_WEIGHT_SUM),
    ]


def finish_summary(parts: DataFrame) -> DataFrame:
    """Turn partial sums into the published measures.

    ``avg_miles`` divides by the total weight of the group *including* rows
    whose distance is NULL, and is NULL when that weight is 0 or NULL.
    """
    return parts.withColumn("avg_miles", ratio(_MILES_SUM, _WEIGHT_SUM)).drop(
        _MILES_SUM, _WEIGHT_SUM
    )


def summarize(rows: DataFrame, by: list[str | Column]) -> DataFrame:
    """Sample count, weighted value, tons and mean routed miles per group."""
    return finish_summary(rows.groupBy(*by).agg(*summary_parts()))


SUMMARY_COLUMNS = ["n_records", "total_value", "total_tons", "avg_miles"]
