"""Sampling errors measured from the shipments themselves, beside those that the published curves predict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightstats.functions.error_models import error_columns
from freightstats.functions.measures import ratio, weighted_miles, weighted_ton_miles, weighted_tons, weighted_value
from freightstats.operators.lookups import small_table

GROUPINGS = {"mode": "mode", "commodity": "sctg", "origin": "orig_state"}
TOTALS = {"value": weighted_value, "tons": weighted_tons, "ton_miles": weighted_ton_miles}
#: Percentages below this are rounding, as where all records of a group are alike.
LEAST_PERCENT = 1e-6


def _percent(squares: Column, total: Column, estimate: Column, rows: Column) -> Column:
    """The coefficient of variation of a sum over ``rows`` records, from the sums of its terms and their squares."""
    variance = F.greatest(squares - total * total / rows, F.lit(0.0)) * rows / F.nullif(rows - 1, F.lit(0))
    percent = ratio(100 * F.sqrt(variance), F.nullif(estimate, F.lit(0.0)))
    return F.when(percent < LEAST_PERCENT, 0.0).otherwise(percent)


def direct_and_modelled_errors(current: DataFrame) -> DataFrame:
    """Direct and modelled coefficients of variation of every published estimate by mode, commodity and origin.

    The sample counts as drawn with replacement. A total's error is that of a
    sum over all records, in which those outside the group are zero. Mean miles
    are a ratio of two sums, so their error is that of the linearised ratio: each
    record's weighted distance from the mean, over the group's weight. These terms
    need the mean first, so the groups' means are joined back to the records.
    """
    codes = list(GROUPINGS.values())
    code = F.coalesce(*(F.when(F.col("grouping") == name, F.col(column).cast("string")) for name, column in GROUPINGS.items()))
    level = sum((F.when(F.grouping(column) == 0, k + 1).otherwise(0) for k, column in enumerate(codes)), F.lit(0))
    by_level = F.element_at(F.array(*map(F.lit, GROUPINGS)), level).alias("grouping")
    sums = current.groupingSets([[c] for c in codes], *codes).agg(
        by_level, F.count("*").cast("double").alias("n_rows"), F.count("shipmt_id").alias("n_records"), F.sum("wgt_factor").alias("weight"),
        ratio(F.sum(weighted_miles()), F.sum("wgt_factor")).alias("avg_miles"),
        *(F.sum(measure()).alias(name) for name, measure in TOTALS.items()),
        *(F.sum(measure() * measure()).alias(f"{name}_squares") for name, measure in TOTALS.items()),
    ).select("grouping", code.alias("code"), "n_rows", "n_records", "weight", "avg_miles", *TOTALS, *(f"{name}_squares" for name in TOTALS))
    sums = small_table(sums)

    # One sum of squared terms per grouping, each with its own mean.
    parts = None
    for name, column in GROUPINGS.items():
        means = sums.where(F.col("grouping") == name).select(F.col("code").alias("_code"), "avg_miles")
        rows = current.select(F.col(column).cast("string").alias("code"), "wgt_factor", F.coalesce("shipmt_dist_routed", F.lit(0)).alias("miles"))
        apart = F.col("wgt_factor") * (F.col("miles") - F.col("avg_miles"))
        own = rows.join(F.broadcast(means), F.col("code").eqNullSafe(F.col("_code"))).groupBy("code").agg(F.sum(apart).alias("apart"), F.sum(apart * apart).alias("apart_squares"))
        own = own.select(F.lit(name).alias("_grouping"), F.col("code").alias("_code"), "apart", "apart_squares")
        parts = own if parts is None else parts.unionByName(own)

    rows = F.sum("n_rows").over(Window.partitionBy("grouping"))
    found = sums.withColumn("rows", rows).join(parts, (F.col("grouping") == F.col("_grouping")) & F.col("code").eqNullSafe(F.col("_code")), "left")
    weight = F.nullif(F.col("weight"), F.lit(0.0))
    miles = _percent(F.col("apart_squares") / (weight * weight), F.col("apart") / weight, F.col("avg_miles"), F.col("rows"))
    direct = [_percent(F.col(f"{name}_squares"), F.col(name), F.col(name), F.col("rows")).alias(f"direct_{name}") for name in TOTALS]
    return found.select("grouping", "code", *direct, miles.alias("direct_avg_miles"), *error_columns(F.col("n_records"), F.col("avg_miles"), "modelled_"))
