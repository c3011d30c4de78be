"""Clustering origin areas by the commodity mix of the value they ship.

Each origin area becomes a vector of value shares per commodity code,
built by one aggregate per (area, commodity) cell and a pivot over the
commodity codes (a bounded domain). Spark ML's k-means then iterates,
distributed, until the centres move less than the tolerance.
"""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightstats.functions.measures import weighted_value
from freightstats.session import run_folder

log = logging.getLogger(__name__)


def commodity_mix(current: DataFrame) -> DataFrame:
    """Per origin area: total value and the share of it in each commodity code.

    The cell totals are written to the session's shared folder, as the pivot
    and every iteration of the clustering read them again.
    """
    cells = (
        current.where(F.col("shipmt_value").isNotNull() & F.col("wgt_factor").isNotNull())
        .withColumn("_sctg", F.coalesce(F.col("sctg"), F.lit("missing")))
        .groupBy("orig_cfs_area", "_sctg")
        .agg(F.sum(weighted_value()).alias("_v"))
    )
    folder = run_folder(current.sparkSession, "commodity-mix")
    cells.write.parquet(folder)
    cells = current.sparkSession.read.schema(cells.schema).parquet(folder)
    area_total = F.sum("_v").over(Window.partitionBy("orig_cfs_area"))
    shares = cells.withColumn("_share", F.try_divide(F.col("_v"), area_total))
    wide = shares.groupBy("orig_cfs_area").pivot("_sctg").agg(F.first("_share")).na.fill(0.0)
    totals = cells.groupBy("orig_cfs_area").agg(F.sum("_v").alias("total_value"))
    return wide.join(totals, "orig_cfs_area")


def cluster_areas(current: DataFrame, k: int = 6, seed: int = 3, max_iter: int = 100, tol: float = 1e-6) -> DataFrame:
    """Assign each origin area to one of ``k`` clusters of similar commodity mix."""
    mix = commodity_mix(current)
    features = [c for c in mix.columns if c not in ("orig_cfs_area", "total_value")]
    vectors = VectorAssembler(inputCols=features, outputCol="_features").transform(mix)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_features", predictionCol="cluster").fit(
        vectors
    )
    if model.summary.numIter >= max_iter:
        log.warning("area clusters had not settled after %d iterations", max_iter)
    assigned = model.transform(vectors)
    top = F.array_max(F.array(*[F.struct(F.col(f"`{c}`").alias("share"), F.lit(c).alias("sctg")) for c in features]))
    return assigned.select(
        "orig_cfs_area",
        F.col("cluster").cast("int"),
        "total_value",
        top.getField("sctg").alias("main_sctg"),
        top.getField("share").alias("main_share"),
    ).orderBy("cluster", "orig_cfs_area")
