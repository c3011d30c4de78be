"""Predicting withheld or missing shipment attributes from reported ones.

Both predictors are built from aggregates over discretized features, so
training is a partial+final hash aggregate over the training rows and
scoring is a join with a model table whose size is bounded by the number of
feature cells, not by the number of shipments.

* Mode: the most frequent mode among training shipments in the same cell
  of (weight band, circuity band), backing off to the weight band and then
  to the overall most frequent mode for cells never seen in training.
* Routed miles: great-circle miles times the median circuity (routed over
  great-circle) of training shipments of the same mode and distance band,
  backing off to the mode's median and then to the overall median.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightstats.operators.lookups import small_table
from freightstats.operators.quantiles import weighted_quantiles


def holdout_flag(fold: int = 10) -> Column:
    """Rows whose id falls in the hold-out fold (``shipmt_id mod fold == 0``)."""
    return F.pmod(F.col("shipmt_id"), F.lit(fold)) == 0


def weight_band() -> Column:
    """Half-octave band of shipment weight in pounds (NULL weight is band -1)."""
    return F.coalesce(F.floor(F.log2(F.col("shipmt_wght") + 1) * 2), F.lit(-1)).cast("int")


def circuity_band() -> Column:
    """Routed over great-circle miles in steps of 0.05 (unknown is band -1)."""
    ratio = F.try_divide(F.col("shipmt_dist_routed").cast("double"), F.col("shipmt_dist_gc").cast("double"))
    return F.coalesce(F.floor(ratio * 20), F.lit(-1)).cast("int")


def distance_band() -> Column:
    """Half-octave band of great-circle miles."""
    return F.coalesce(F.floor(F.log2(F.col("shipmt_dist_gc") + 1) * 2), F.lit(-1)).cast("int")


def _most_frequent(counts: DataFrame, keys: list[str], label: str, name: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("_n").desc(), F.col(label))
    return (
        counts.withColumn("_r", F.row_number().over(order))
        .where(F.col("_r") == 1)
        .select(*keys, F.col(label).alias(name))
    )


def fit_mode_classifier(training: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Model tables: per (weight, circuity) cell, per weight band, and overall."""
    feats = training.select(weight_band().alias("_wb"), circuity_band().alias("_cb"), "mode")
    cells = feats.groupBy("_wb", "_cb", "mode").agg(F.count(F.lit(1)).alias("_n"))
    by_cell = _most_frequent(cells, ["_wb", "_cb"], "mode", "_pred_cell")
    bands = cells.groupBy("_wb", "mode").agg(F.sum("_n").alias("_n"))
    by_band = _most_frequent(bands, ["_wb"], "mode", "_pred_band")
    overall = cells.groupBy("mode").agg(F.sum("_n").alias("_n")).withColumn("_all", F.lit(1))
    by_all = _most_frequent(overall, ["_all"], "mode", "_pred_all").drop("_all")
    return by_cell, by_band, by_all


def predict_mode(rows: DataFrame, model: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    by_cell, by_band, by_all = map(small_table, model)
    scored = rows.withColumn("_wb", weight_band()).withColumn("_cb", circuity_band())
    scored = scored.join(by_cell, ["_wb", "_cb"], "left").join(by_band, ["_wb"], "left").join(by_all, F.lit(True), "left")
    pred = F.coalesce("_pred_cell", "_pred_band", "_pred_all")
    return scored.withColumn("predicted_mode", pred).drop("_wb", "_cb", "_pred_cell", "_pred_band", "_pred_all")


def impute_withheld_mode(current: DataFrame, withheld: int = 0) -> DataFrame:
    """A mode for every withheld-mode row and every hold-out row, learned from the rest."""
    keyed = current.where(F.col("shipmt_id").isNotNull() | (F.col("mode") == withheld))
    known = F.col("mode") != withheld
    training = keyed.where(known & F.col("shipmt_id").isNotNull() & ~holdout_flag())
    model = fit_mode_classifier(training)
    targets = keyed.where((F.col("mode") == withheld) | (known & holdout_flag()))
    scored = predict_mode(targets.withColumn("holdout", known), model)
    return scored.select("shipmt_id", "holdout", F.col("predicted_mode").cast("int"))


def fit_circuity(training: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Median circuity per (mode, distance band), per mode, and overall."""
    pts = training.where(F.col("shipmt_dist_gc") > 0).select(
        "mode",
        distance_band().alias("_db"),
        (F.col("shipmt_dist_routed") / F.col("shipmt_dist_gc")).alias("_ratio"),
        F.lit(1).alias("_all"),
    )
    one = F.lit(1.0)
    by_cell = weighted_quantiles(pts, ["mode", "_db"], "_ratio", one, {"_r_cell": 0.5}).drop("total_weight")
    by_mode = weighted_quantiles(pts, ["mode"], "_ratio", one, {"_r_mode": 0.5}).drop("total_weight")
    by_all = weighted_quantiles(pts, ["_all"], "_ratio", one, {"_r_all": 0.5}).drop("total_weight", "_all")
    return by_cell, by_mode, by_all


def predict_routed_miles(rows: DataFrame, model: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    by_cell, by_mode, by_all = map(small_table, model)
    scored = rows.withColumn("_db", distance_band())
    scored = scored.join(by_cell, ["mode", "_db"], "left").join(by_mode, ["mode"], "left").join(by_all, F.lit(True), "left")
    ratio = F.coalesce("_r_cell", "_r_mode", "_r_all")
    miles = F.greatest(F.lit(0.0), F.col("shipmt_dist_gc") * ratio)
    return scored.withColumn("predicted_miles", miles).drop("_db", "_r_cell", "_r_mode", "_r_all")


def predict_missing_routed_distance(current: DataFrame) -> DataFrame:
    """Routed miles for rows missing them (and for hold-out rows), from great-circle miles."""
    both = F.col("shipmt_dist_routed").isNotNull() & F.col("shipmt_dist_gc").isNotNull()
    keyed_hold = F.col("shipmt_id").isNotNull() & holdout_flag()
    training = current.where(both & F.col("shipmt_id").isNotNull() & ~holdout_flag())
    model = fit_circuity(training)
    targets = current.where(
        (F.col("shipmt_dist_routed").isNull() & F.col("shipmt_dist_gc").isNotNull()) | (both & keyed_hold)
    )
    scored = predict_routed_miles(targets.withColumn("holdout", both & keyed_hold), model)
    return scored.select("shipmt_id", "holdout", "predicted_miles")
