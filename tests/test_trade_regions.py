"""No single move or merge improves the regions, by the plain formula."""

import itertools

import numpy as np
import pytest

from freightstats import jobs
from freightstats.operators.trade_regions import find_regions, trade_regions
from tests.conftest import dataset
from tests.fixtures import shipments_df


def score(flows, region):
    total, found = flows.sum(), 0.0
    for r in set(region):
        own = [k for k, x in enumerate(region) if x == r]
        found += flows[np.ix_(own, own)].sum() / total - (flows[own].sum() / total) ** 2
    return found


def assert_no_better_neighbour(flows, region):
    now, names = score(flows, region), set(region)
    for area in range(len(region)):
        for other in names | {"new"}:
            assert score(flows, [other if k == area else r for k, r in enumerate(region)]) <= now + 1e-9
    for a, b in itertools.combinations(names, 2):
        assert score(flows, [a if r == b else r for r in region]) <= now + 1e-9


@pytest.mark.parametrize("seed", range(12))
def test_random_flows(seed):
    draw = np.random.default_rng(seed)
    flows = draw.pareto(1.0, (14, 14)) * (draw.random((14, 14)) < 0.4) + np.eye(14) * 0.1
    flows = flows + flows.T
    assert_no_better_neighbour(flows, find_regions(flows).tolist())


def test_planted_regions_are_found():
    groups = np.repeat([0, 1, 2], [5, 7, 4])
    flows = np.where(groups[:, None] == groups, 10.0, 1.0)
    region = find_regions(flows)
    assert all((region[a] == region[b]) == (groups[a] == groups[b]) for a in range(16) for b in range(16))


def test_regions_of_a_dataset(spark):
    found = sorted(jobs.area_trade_regions(spark, dataset("sf0.001")).collect())
    assert found == sorted(jobs.area_trade_regions(spark, dataset("sf0.001")).collect())
    place, flows = {r.cfs_area: k for k, r in enumerate(found)}, np.zeros((len(found), len(found)))
    for r in jobs.current(spark, dataset("sf0.001")).collect():
        if r.orig_cfs_area in place and r.dest_cfs_area in place and None not in (r.wgt_factor, r.shipmt_wght):
            tons, a, b = r.wgt_factor * r.shipmt_wght / 2000, place[r.orig_cfs_area], place[r.dest_cfs_area]
            flows[a, b] += tons
            flows[b, a] += tons
    region = [r.region for r in found]
    assert [r.tons for r in found] == pytest.approx(flows.sum(axis=1), rel=1e-9)
    assert found[0].modularity == pytest.approx(score(flows, region), abs=1e-9)
    assert all(name == min(r.cfs_area for r in found if r.region == name) for name in set(region))
    again = find_regions(flows)
    assert score(flows, again.tolist()) == pytest.approx(found[0].modularity, abs=1e-6)


def test_no_shipments(spark):
    assert trade_regions(shipments_df(spark, [])).count() == 0
