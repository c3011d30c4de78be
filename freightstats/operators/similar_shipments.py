"""Shipments that were probably reported twice under different identifiers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUTE = ["quarter", "orig_cfs_area", "dest_cfs_area"]
MEASURES = ["shipmt_value", "shipmt_wght", "shipmt_dist_routed"]
#: Bands are so many tolerances wide: most shipments then look into one band per measure, some into two.
BAND_WIDTH = 10


def _band(value: Column, percent: float) -> Column:
    """The band of a positive number on a logarithmic scale."""
    return F.floor(F.log(value) / (-BAND_WIDTH * math.log(1 - percent / 100))).cast("int")


def similar_shipments(current: DataFrame, percent: int = 1) -> DataFrame:
    """Pairs of identifiers with the same quarter and route whose value, weight and distance all nearly agree.

    Two numbers agree if they differ by at most ``percent`` of the larger one,
    so 0 agrees only with 0, and NULL with nothing. Returns ``first_id`` (the
    smaller) and ``second_id``, each pair once.

    A shipment sits in one cell of bands of the three measures. It is compared
    with the shipments of that cell and of the few next ones that its tolerance
    reaches into, so a busy route is spread over many cells.
    """
    rows = current.where(F.col("shipmt_id").isNotNull()).select("shipmt_id", *ROUTE, *MEASURES).dropna().distinct()
    share, slack = 1 - percent / 100, 1e-9
    own = rows.select(
        F.col("shipmt_id").alias("second_id"), *ROUTE, *(F.col(m).alias(f"other_{m}") for m in MEASURES),
        *(F.when(F.col(m) > 0, _band(F.col(m), percent)).otherwise(-1).alias(f"band_{m}") for m in MEASURES),
    )
    reach = rows.withColumnRenamed("shipmt_id", "first_id")
    for m in MEASURES:
        lowest, highest = F.col(m) * (share * (1 - slack)), F.col(m) / (share * (1 - slack))
        bands = F.when(F.col(m) > 0, F.sequence(F.greatest(_band(lowest, percent), F.lit(0)), _band(highest, percent))).otherwise(F.array(F.lit(-1)))
        reach = reach.withColumn(f"band_{m}", F.explode(bands))
    agree = [100 * F.abs(F.col(m) - F.col(f"other_{m}")) <= percent * F.greatest(m, f"other_{m}") for m in MEASURES]
    pairs = reach.join(own, [*ROUTE, *(f"band_{m}" for m in MEASURES)]).where(F.col("first_id") < F.col("second_id"))
    for condition in agree:
        pairs = pairs.where(condition)
    return pairs.select("first_id", "second_id").distinct()
