"""The gravity model's conditions, on made-up flows and on a dataset."""

import math
import random

import pytest
from pyspark.sql import functions as F

from freightstats import jobs
from freightstats.operators import gravity
from tests.conftest import dataset

SCHEMA = "orig_cfs_area string, dest_cfs_area string, tons double, miles double"


def gaps(rows):
    """How far the three kinds of sums are apart, computed row by row."""
    found = []
    for key in (lambda r: r.orig_cfs_area, lambda r: r.dest_cfs_area):
        for name in {key(r) for r in rows}:
            own = [r for r in rows if key(r) == name]
            found.append(math.fsum(r.expected_tons for r in own) / math.fsum(r.tons for r in own) - 1)
    logs = [math.fsum(x * math.log(r.miles) for x, r in zip(xs, rows)) for xs in ([r.expected_tons for r in rows], [r.tons for r in rows])]
    return max(map(abs, [*found, logs[0] / logs[1] - 1 if logs[1] else 0.0]))


@pytest.mark.parametrize("in_one_task", [0, 10_000])
def test_known_factors_are_found_again(spark, monkeypatch, in_one_task):
    monkeypatch.setattr(gravity, "PAIRS_IN_ONE_TASK", in_one_task)
    draw = random.Random(7)
    a, b = [draw.uniform(1, 90) for _ in range(6)], [draw.uniform(1, 90) for _ in range(5)]
    rows = [(f"o{i}", f"d{j}", a[i] * b[j] * m**-1.3, m) for i in range(6) for j in range(5) for m in [draw.uniform(1, 900)]]
    model = gravity.fit_gravity(spark.createDataFrame(rows, SCHEMA))
    assert model.met and math.isclose(model.exponent, 1.3, rel_tol=1e-5)
    assert all(math.isclose(r.flow_ratio, 1, rel_tol=1e-5) for r in model.flows.collect())


def test_conditions_hold_where_flows_do_not_follow_the_model(spark):
    draw = random.Random(9)
    rows = [(f"o{i}", f"d{j}", draw.uniform(0.1, 500), draw.uniform(1, 900)) for i in range(7) for j in range(7) if draw.random() < 0.8]
    model = gravity.fit_gravity(spark.createDataFrame(rows, SCHEMA))
    assert model.met and gaps(model.flows.collect()) < 1e-7


def test_flows_without_a_choice_of_distance(spark):
    one = gravity.fit_gravity(spark.createDataFrame([("a", "b", 5.0, 1.0)], SCHEMA))
    assert one.met and one.exponent == 0 and one.flows.first().flow_ratio == 1
    none = gravity.fit_gravity(spark.createDataFrame([], SCHEMA))
    assert none.flows.count() == 0 and none.report().first().conditions_met


def test_model_of_a_dataset(spark, scratch):
    found = jobs.area_flow_gravity_model(spark, dataset("sf0.01"), f"{scratch}/model")
    assert found.columns == ["orig_cfs_area", "dest_cfs_area", "tons", "miles", "expected_tons", "flow_ratio"]
    rows = found.collect()
    report = spark.read.parquet(f"{scratch}/model/report").first()
    assert report.conditions_met and 0.5 < report.exponent < 1 and gaps(rows) < 1e-7
    flows = {(r.orig_cfs_area, r.dest_cfs_area): r for r in rows}
    total, known = {}, jobs.current(spark, dataset("sf0.01")).where(~F.col("orig_cfs_area").endswith("-00000") & ~F.col("dest_cfs_area").endswith("-00000"))
    for r in known.collect():
        if None not in (r.wgt_factor, r.shipmt_wght, r.shipmt_dist_routed):
            entry = total.setdefault((r.orig_cfs_area, r.dest_cfs_area), [0.0, 0.0])
            entry[0] += r.wgt_factor * r.shipmt_wght
            entry[1] += r.wgt_factor * r.shipmt_wght * r.shipmt_dist_routed
    total = {pair: t for pair, t in total.items() if t[0] > 0}
    assert flows.keys() == total.keys()
    for pair, (pounds, pound_miles) in total.items():
        assert math.isclose(flows[pair].tons, pounds / 2000, rel_tol=1e-9) and math.isclose(flows[pair].miles, max(pound_miles / pounds, 1), rel_tol=1e-9)
