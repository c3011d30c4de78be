"""No withheld cell can be solved from the published table, and none is withheld without need."""

import random

import numpy as np
import pytest

from freightstats import jobs
from freightstats.operators.suppression import complementary_cells, derivable
from freightstats.plans.disclosure import complementary_cell_suppression
from tests.conftest import dataset
from tests.fixtures import NINE, landed, shipments_df


def solvable(withheld):
    """Withheld cells with one possible value, by the rank of the reader's equations."""
    cells = sorted(withheld, key=str)
    nodes = sorted({("row", r) for r, _ in cells} | {("column", c) for _, c in cells}, key=str)
    equations = np.zeros((len(nodes), len(cells)))
    for k, (row, column) in enumerate(cells):
        # A total stands on the other side of the equation than its cells.
        equations[nodes.index(("row", row)), k] = -1 if column is None else 1
        equations[nodes.index(("column", column)), k] = -1 if row is None else 1
    if not cells:
        return set()
    _, sizes, directions = np.linalg.svd(equations)
    free = directions[int((sizes > 1e-9).sum()):]
    return {cell for k, cell in enumerate(cells) if np.abs(free[:, k]).max(initial=0) < 1e-9}


def table(pairs):
    """All cells of a table with the given pairs, totals included."""
    return {*pairs, *((r, None) for r, _ in pairs), *((None, c) for _, c in pairs), (None, None)}


@pytest.mark.parametrize("seed", range(40))
def test_choice_agrees_with_linear_algebra(seed):
    draw = random.Random(seed)
    cells = table({(r, c) for r in range(5) for c in range(6) if draw.random() < draw.choice([0.3, 0.7])} or {(1, 1)})
    sensitive = {c for c in cells if draw.random() < 0.15}
    assert set(derivable(sensitive)) == solvable(sensitive)
    further = complementary_cells({c: draw.random() for c in sorted(cells, key=str)}, sensitive)
    withheld = sensitive | further
    assert further <= cells - sensitive and not solvable(withheld)
    assert all(solvable(withheld - {c}) for c in further)


def test_made_up_shipments(spark):
    found = complementary_cell_suppression(shipments_df(spark, landed(NINE))).collect()
    assert len(found) == len({(r.orig_state, r.dest_state) for r in found})
    assert next(r.n_records for r in found if (r.orig_state, r.dest_state) == (None, None)) == 8
    assert complementary_cell_suppression(shipments_df(spark, [])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_table_of_a_dataset(spark, scale):
    found = {(r.orig_state, r.dest_state): r for r in jobs.complementary_cell_suppression(spark, dataset(scale)).collect()}
    value = {}
    for r in jobs.current(spark, dataset(scale)).select("orig_state", "dest_state", "wgt_factor", "shipmt_value").collect():
        for cell in ((r.orig_state, r.dest_state), (r.orig_state, None), (None, r.dest_state), (None, None)):
            value[cell] = value.get(cell, 0.0) + (r.wgt_factor or 0) * (r.shipmt_value or 0)
    assert found.keys() == value.keys()
    withheld = {cell for cell, r in found.items() if r.withheld}
    assert all(r.sensitive == (r.n_records < 3) and r.withheld >= r.sensitive for r in found.values())
    assert all(r.total_value is None if r.withheld else r.total_value == pytest.approx(value[cell], rel=1e-9) for cell, r in found.items())
    assert not derivable(withheld)
    assert all(derivable(withheld - {cell}) for cell, r in found.items() if r.withheld and not r.sensitive)
