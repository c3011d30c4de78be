"""The way from landed files to final estimates, against plain loops."""

import math

import pytest

from freightstats import jobs
from tests.conftest import dataset

MARGINS = ("orig_state", "naics", "mode")


def raked(rows, targets, cycles=100):
    """Weights per row, and after how many cycles they meet every target (None if they don't)."""
    weights = [r.wgt_factor for r in rows]
    taking_part = [k for k, r in enumerate(rows) if r.wgt_factor > 0 and all((m, r[m]) in targets for m in MARGINS)]
    for cycle in range(1, cycles + 1):
        gap = 0.0
        for last in (False, True):
            for m in MARGINS:
                sums = {}
                for k in taking_part:
                    sums[rows[k][m]] = sums.get(rows[k][m], 0.0) + weights[k]
                if last:
                    gap = max([gap, *(abs(total / targets[m, code] - 1) for code, total in sums.items())])
                else:
                    for k in taking_part:
                        weights[k] *= targets[m, rows[k][m]] / sums[rows[k][m]]
        if gap <= 1e-6:
            return weights, cycle
    return [r.wgt_factor for r in rows], None


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_release(spark, scratch, scale):
    found = {r.sctg: r for r in jobs.survey_release_estimates(spark, dataset(scale), f"{scratch}/release").collect()}
    staged = spark.read.parquet(f"{scratch}/release/staged").collect()
    report = spark.read.parquet(f"{scratch}/release/report").first()
    assert spark.read.parquet(f"{scratch}/release/quarantine").where("reason IS NULL").count() == 0
    targets = {(r.margin, r.code): r.target for r in spark.read.parquet(f"{dataset(scale)}/calibration_margins.parquet").collect()}
    weights, cycle = raked(staged, targets)
    assert report.margins_met == (cycle is not None) and report.cycles == (cycle or 100)
    assert sum(r.n_records for r in found.values()) == len(staged) and {r.sctg for r in staged} == found.keys()
    for code, r in found.items():
        own = [(w, s) for w, s in zip(weights, staged) if s.sctg == code]
        want = {
            "total_value": sum(w * s.shipmt_value for w, s in own if s.shipmt_value is not None),
            "total_tons": sum(w * s.shipmt_wght / 2000 for w, s in own if s.shipmt_wght is not None),
            "avg_miles": sum(w * s.shipmt_dist_routed for w, s in own if s.shipmt_dist_routed is not None) / sum(w for w, _ in own),
        }
        assert r.calibrated == report.margins_met
        assert all(math.isclose(r[name] or 0.0, value, rel_tol=1e-6) for name, value in want.items())
