"""Means of many thin cells, shrunk toward what a regression on both codes expects."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightstats.session import run_folder

CELL = ["orig_cfs_area", "sctg"]
#: A cell with so many effective records follows its own mean at least by half, even if no difference between true means shows.
RECORDS_FOR_HALF = 1_000


def _sums(rows: Column | None = None) -> Column:
    """Sums of weights, squared weights, weighted miles and weighted squared miles, over all or some rows."""
    weight, miles = F.col("wgt_factor").cast("double"), F.col("shipmt_dist_routed").cast("double")
    terms = {"w": weight, "ww": weight * weight, "wx": weight * miles, "wxx": weight * miles * miles}
    return F.struct(*(F.sum(term if rows is None else F.when(rows, term)).alias(name) for name, term in terms.items()))


def cell_sums(current: DataFrame) -> DataFrame:
    """Per origin area and commodity: records, and sums over all rows and over those with an odd identifier."""
    used = current.where((F.col("wgt_factor") > 0) & F.col("shipmt_dist_routed").isNotNull())
    odd = F.pmod("shipmt_id", F.lit(2)) == 1
    return used.groupBy(*CELL).agg(F.count("*").alias("n_records"), _sums().alias("all_rows"), _sums(odd).alias("odd_rows"))


def shrunk_means(cells: DataFrame, sums: str) -> DataFrame:
    """Per cell its direct mean, what the regression expects, and an estimate between the two.

    The regression explains a cell's mean by the means of its area and of its
    commodity, each taken over the other cells. Cells count by their effective
    number of records. An estimate follows its direct mean by the share
    ``n / (n + k)``: ``k`` is the variance between shipments of one cell over the
    variance of true means around the regression. Both variances grow with
    the square of the expected mean, as long hauls differ more than short ones.
    """
    part = cells.where(F.col(f"{sums}.w") > 0).select(*CELL, f"{sums}.*")
    others = [
        F.coalesce(F.try_divide(F.sum("wx").over(by) - F.col("wx"), F.nullif(F.sum("w").over(by) - F.col("w"), F.lit(0.0))), F.col("overall"))
        for by in (Window.partitionBy(code) for code in CELL)
    ]
    overall = part.agg((F.sum("wx") / F.sum("w")).alias("overall"))
    part = part.crossJoin(F.broadcast(overall)).select(
        *CELL, "w", "ww", "wx", "wxx", (F.col("wx") / F.col("w")).alias("direct"), (F.col("w") * F.col("w") / F.col("ww")).alias("n"),
        F.lit(1.0).alias("x0"), *(F.greatest(other, F.lit(0.0)).alias(f"x{k}") for k, other in enumerate(others, 1)),
    )
    # One row of moments returns to the driver, however many cells there are.
    xs = ["x0", "x1", "x2"]
    moments = part.agg(*(F.sum(F.col("n") * F.col(a) * F.col(b)) for a in xs for b in [*xs, "direct"])).first()
    table = np.array([v or 0.0 for v in moments]).reshape(3, 4)
    slopes = np.linalg.lstsq(table[:, :3], table[:, 3], rcond=1e-10)[0]
    model = F.greatest(sum((F.lit(float(b)) * F.col(x) for b, x in zip(slopes, xs)), F.lit(0.0)), F.lit(0.0))
    part = part.withColumn("model", model)

    scale = F.nullif(F.col("model") * F.col("model"), F.lit(0.0))
    within = F.greatest(F.col("wxx") - F.col("wx") * F.col("direct"), F.lit(0.0)) / scale
    apart = F.col("n") * F.pow(F.col("direct") - F.col("model"), 2) / scale
    spread = part.agg(
        F.sum(within).alias("within"), F.sum(F.when(scale.isNotNull(), F.col("w") - F.col("ww") / F.col("w"))).alias("freedom"),
        F.sum(apart).alias("apart"), F.sum(F.when(scale.isNotNull(), F.col("n"))).alias("n"), F.count(scale).alias("cells"),
    ).first()
    inside = spread.within / spread.freedom if spread.freedom else 0.0
    between = max((spread.apart - spread.cells * inside) / spread.n, inside / RECORDS_FOR_HALF) if spread.n else 0.0
    share = F.col("n") * between / (F.col("n") * between + inside) if between > 0 else F.lit(1.0)
    return part.select(*CELL, "direct", "model", (F.col("model") + share * (F.col("direct") - F.col("model"))).alias("estimate"))


def small_area_means(current: DataFrame) -> DataFrame:
    """Mean miles per origin area and commodity that thin cells can be used with.

    ``check_miles`` is the same estimate made from the shipments with odd
    identifiers alone, so that those with even ones can tell how good it is. Only
    shipments with a weight above 0 and a distance take part.
    """
    spark, folder = current.sparkSession, run_folder(current.sparkSession, "small-areas")
    cell_sums(current).write.parquet(folder)
    cells = spark.read.parquet(folder)
    check = shrunk_means(cells, "odd_rows").select(F.col("orig_cfs_area").alias("_area"), F.col("sctg").alias("_sctg"), F.col("estimate").alias("check_miles"))
    full = shrunk_means(cells, "all_rows").select(F.struct(*CELL).alias("_cell"), "direct", "model", "estimate")
    out = cells.select(*CELL, "n_records").join(full, F.struct(*CELL).eqNullSafe(F.col("_cell")))
    out = out.join(check, F.struct(*CELL).eqNullSafe(F.struct("_area", "_sctg")), "left")
    return out.select(
        *CELL, "n_records", F.col("direct").alias("direct_miles"), F.col("model").alias("model_miles"), F.col("estimate").alias("estimated_miles"), "check_miles"
    )
