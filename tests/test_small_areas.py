"""Shrunk means of thin cells predict held-out shipments better than direct ones."""

import math

import pytest

from freightstats import jobs
from freightstats.operators.small_areas import small_area_means
from tests.conftest import dataset
from tests.fixtures import NINE, landed, shipments_df


def means(rows):
    sums = {}
    for r in rows:
        entry = sums.setdefault((r.orig_cfs_area, r.sctg), [0.0, 0.0, 0])
        entry[0] += r.wgt_factor * r.shipmt_dist_routed
        entry[1] += r.wgt_factor
        entry[2] += 1
    return {cell: (total / weight, count) for cell, (total, weight, count) in sums.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_held_out_error(spark, scale):
    used = [r for r in jobs.current(spark, dataset(scale)).collect() if (r.wgt_factor or 0) > 0 and r.shipmt_dist_routed is not None]
    found = {(r.orig_cfs_area, r.sctg): r for r in jobs.small_area_mean_miles(spark, dataset(scale)).collect()}
    direct, odd, even = means(used), *(means(r for r in used if r.shipmt_id is not None and r.shipmt_id % 2 == k) for k in (1, 0))
    assert found.keys() == direct.keys()
    for cell, r in found.items():
        assert r.n_records == direct[cell][1] and math.isclose(r.direct_miles, direct[cell][0], rel_tol=1e-9, abs_tol=1e-9)
        low, high = sorted((r.direct_miles, r.model_miles))
        assert r.estimated_miles >= 0 and low - 1e-9 <= r.estimated_miles <= high + 1e-9
        assert (r.check_miles is None) == (cell not in odd)
    both = odd.keys() & even.keys()
    errors = [sum((guess(cell) - even[cell][0]) ** 2 for cell in both) for guess in (lambda c: found[c].check_miles, lambda c: odd[c][0])]
    assert errors[0] <= 0.7 * errors[1]


def test_few_shipments(spark):
    few = small_area_means(shipments_df(spark, landed(NINE))).collect()
    assert few and all(r.estimated_miles >= 0 for r in few)
    one = small_area_means(shipments_df(spark, landed(NINE[1:2]))).collect()
    assert [(r.direct_miles, r.estimated_miles, r.check_miles) for r in one] == [(300.0, 300.0, None)]
    assert small_area_means(shipments_df(spark, [])).count() == 0
