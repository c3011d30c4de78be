"""Exact weighted quantiles per group, without gathering a group into one task.

The quantile of a group is the smallest value ``v`` whose cumulative weight
(all weight at values ``<= v``) reaches ``p`` times the group's total. A
distributed prefix sum computes it:

1. Sum the weight per (group, value): a partial+final aggregate, so repeated
   values shrink before any shuffle.
2. Range-partition those cells by (group, value). A hot group is spread over
   many consecutive partitions, each of bounded size.
3. Total weight per (partition, group) is a tiny table (partitions x groups);
   a window over it gives each partition the weight of the same group's
   values in all earlier partitions.
4. Within a partition, a running sum plus that offset is the cumulative
   weight; the first value reaching ``p * total`` is the quantile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightstats.session import run_folder


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def cumulative_weight(
    rows: DataFrame, by: list[str], value: str, weight: Column | str, partitions: int | None = None
) -> DataFrame:
    """Distinct (by, value) cells with their weight, cumulative weight and group total."""
    w = F.col(weight) if isinstance(weight, str) else weight
    cells = rows.groupBy(*by, value).agg(F.sum(w).alias("_w"))
    n = _partitions(rows, partitions)
    # Written once and read twice: both uses must see the same partition numbers.
    folder = run_folder(rows.sparkSession, "quantile-cells")
    cells.repartitionByRange(n, *by, value).withColumn("_part", F.spark_partition_id()).write.parquet(folder)
    ranged = rows.sparkSession.read.parquet(folder)
    totals = ranged.groupBy("_part", *by).agg(F.sum("_w").alias("_part_w"))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_part").alias("_of__part"),
        *(F.col(c).alias(f"_of_{c}") for c in by),
        F.coalesce(F.sum("_part_w").over(earlier), F.lit(0.0)).alias("_offset"),
        F.sum("_part_w").over(group).alias("_total"),
    )
    # The offsets hold one row per (range partition, group); adaptive execution
    # sees their real size at run time and broadcasts them.
    with_offset = ranged.join(offsets, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in ("_part", *by)])
    running = Window.partitionBy("_part", *by).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return with_offset.select(
        *by,
        value,
        F.col("_w").alias("weight"),
        (F.col("_offset") + F.sum("_w").over(running)).alias("cum_weight"),
        F.col("_total").alias("total_weight"),
    )


def weighted_quantiles(
    rows: DataFrame,
    by: list[str],
    value: str,
    weight: Column | str,
    probabilities: dict[str, float],
    partitions: int | None = None,
) -> DataFrame:
    """Per group: total weight and, for each named ``p``, the smallest value reaching ``p * total``.

    Rows with a NULL value or a NULL weight should be filtered by the caller.
    """
    cum = cumulative_weight(rows, by, value, weight, partitions)
    picks = [
        F.min(F.when(F.col("cum_weight") >= F.lit(p) * F.col("total_weight"), F.col(value))).alias(name)
        for name, p in probabilities.items()
    ]
    return cum.groupBy(*by).agg(F.first("total_weight").alias("total_weight"), *picks)
