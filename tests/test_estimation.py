"""Sampling, refit, intervals and models on invented shipments."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightstats.operators.calibration import rake
from freightstats.operators.clustering import cluster_areas
from freightstats.operators.models import impute_withheld_mode
from freightstats.operators.sampling import stratified_sample
from freightstats.plans import estimation

COLUMNS = (
    "shipmt_id long, mode int, sctg string, orig_state int, orig_cfs_area string, shipmt_value long, "
    "shipmt_wght long, shipmt_dist_gc long, shipmt_dist_routed long, wgt_factor double, src_file string, loaded_at timestamp"
)


@pytest.fixture(scope="module")
def shipments(spark):
    """Made-up shipments; some have no mode or no commodity."""
    draw = random.Random(4)
    rows = [
        (
            k, draw.choice([3, 4, 5, None]), draw.choice(["01", "02", None]), draw.choice([1, 2]), f"{k % 7}",
            draw.randint(1, 5000), draw.randint(1, 9000), 10 + k % 90, 12 + k % 90, draw.uniform(1, 50), "a", None,
        )
        for k in range(1500)
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_sample_has_each_stratum_in_full_size(spark):
    rows = spark.createDataFrame([(k, None if k % 3 else k % 2) for k in range(900)] + [(-1, 9)], "id long, s int")
    drawn = stratified_sample(rows, "s", 20, ["id", "s"]).collect()
    assert len({r.id for r in drawn}) == len(drawn)
    counts = {s: sum(r.s == s for r in drawn) for s in (None, 0, 1, 9)}
    assert counts == {None: 20, 0: 20, 1: 20, 9: 1}
    assert {r.s: r._stratum_size for r in drawn} == {None: 600, 0: 150, 1: 150, 9: 1}


def test_rows_that_share_an_id_are_drawn_apart(shipments):
    same = shipments.limit(400).withColumn("shipmt_id", F.lit(1).cast("long")).withColumn("mode", F.lit(4))
    assert 0 < estimation.stratified_sample_by_mode(same, per_mode=100).count() == 100


def test_refit_equals_weighted_least_squares(shipments):
    fitted = {r.measure: r for r in estimation.refit_error_model(shipments).collect()}
    rows, cells = shipments.collect(), {}
    for r in rows:
        for domain in (("mode", r.mode, r.orig_state), ("sctg", r.sctg, r.orig_state)):
            cell = cells.setdefault(domain, [0, np.zeros(10)])
            cell[0] += 1
            cell[1][r.shipmt_id % 10] += r.shipmt_value * r.wgt_factor
    n = np.array([c[0] for c in cells.values()], dtype=float)
    cv = np.array([100 * np.std(10 * c[1], ddof=1) / math.sqrt(10) / c[1].sum() for c in cells.values()])
    x, y = (np.log(v) / math.log(2.71828) for v in (n, cv))
    want = np.polyfit(x, y, 2, w=np.sqrt(n))[::-1]
    got = fitted["value"]
    assert got.domains == len(cells)
    assert np.allclose([got.intercept, got.slope, got.curvature], want, rtol=1e-4)


def test_refit_of_no_shipments(shipments):
    assert [r.slope for r in estimation.refit_error_model(shipments.limit(0)).collect()] == [None] * 3


def test_intervals_hold_the_estimate(shipments):
    for r in estimation.bootstrap_intervals_by_mode(shipments).collect():
        assert r.value_low < r.total_value < r.value_high and r.avg_miles_low < r.avg_miles < r.avg_miles_high


def test_modes_are_predicted_without_training_rows(spark, shipments):
    withheld = shipments.limit(5).withColumn("mode", F.lit(0))
    assert [r.mode for r in impute_withheld_mode(withheld).select(F.col("predicted_mode").alias("mode")).collect()] == [None] * 5


def test_areas_of_one_commodity(shipments):
    found = cluster_areas(shipments.withColumn("sctg", F.lit("01")), k=2).collect()
    assert len(found) == 7 and {(r.main_sctg, r.main_share) for r in found} == {("01", 1.0)}


def test_raking_meets_the_margins(spark, shipments):
    rows = shipments.where("mode IS NOT NULL").withColumn("naics", F.col("orig_state") + 10)
    targets = [("orig_state", 1, 600.0), ("orig_state", 2, 400.0), ("naics", 11, 600.0), ("naics", 12, 400.0)]
    targets += [("mode", 3, 500.0), ("mode", 4, 300.0), ("mode", 5, 200.0)]
    found = rake(rows, spark.createDataFrame(targets, "margin string, code int, target double"))
    sums = {r.mode: r.w for r in found.weights.groupBy("mode").agg(F.sum("calibrated_weight").alias("w")).collect()}
    assert found.converged and all(math.isclose(sums[code], want, rel_tol=1e-5) for _, code, want in targets[4:])
