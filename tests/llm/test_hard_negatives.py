"""Mined negatives against all pairs. All vectors are made up for the tests."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightstats.llm import hard_negatives as miner
from freightstats.llm.hilbert import hilbert_positions


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    places = hilbert_positions(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def plain(rows, is_anchor, positives=5, negatives=5):
    """What the miner returns, by comparing all pairs with Python's numbers."""
    good = {}
    for key, vector, label in rows:
        if key is None or label is None or vector is None or any(x is None or not np.isfinite(x) for x in vector):
            continue
        entry = (label, [int(np.floor(256 * float(x))) for x in vector])
        good[key] = min(good.get(key, entry), entry)
    out = []
    for a, (label, point) in good.items():
        if not is_anchor(a):
            continue
        score = {k: sum(x * y for x, y in zip(point, p)) for k, (_, p) in good.items()}
        first = lambda keys, most: sorted(keys, key=lambda k: (-score[k], k))[:most]
        for p in first([k for k in good if k != a and good[k][0] == label], positives):
            near = [k for k in good if good[k][0] != label and 80 * score[p] <= 100 * score[k] <= 100 * score[p]]
            out += [(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(first(near, negatives), 1)]
    return sorted(out)


def mined(spark, rows, **options):
    made = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, id int").repartition(5)
    found = miner.hard_negatives(made, F.col("vec_id") % 10 == 0, **options)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("anchors_at_once", [1000, 15])
def test_mined_rows_match_all_pairs(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(miner, "BLOCK_ROWS", 16)
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(6, 8))
    rows = [(k, (centres[k % 6] + 0.4 * draw.normal(size=8)).astype(np.float32).tolist(), int(draw.integers(3))) for k in range(400)]
    rows += [(k, [0.5] * 8, k % 2) for k in range(400, 480)]
    rows += [rows[0], (10, [9.0] * 8, 7), (500, None, 1), (510, [1.0] * 8, None), (520, [float("nan")] * 8, 1), (530, [None] * 8, 1), (540, [float("inf")] * 8, 1), (None, [1.0] * 8, 1), (550, [], 1), (560, [1.0, -2.0], 1)]
    assert mined(spark, rows, anchors_at_once=anchors_at_once) == plain(rows, lambda k: k % 10 == 0)


def test_large_components_are_exact(spark):
    draw = np.random.default_rng(1)
    rows = [(k, [float(x) for x in draw.integers(-9, 9, 4) * 500009], k % 2) for k in range(60)]
    assert mined(spark, rows) == plain(rows, lambda k: k % 10 == 0)


def test_without_rows_or_anchors(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, [1.0], 1), (2, [1.0], 2)]) == []


def test_zone_maps_leave_out_blocks_far_from_every_window():
    import pyarrow as pa

    anchors = pa.table({"id": [1], "label": [1], "point": [[100, 0]]})
    windows = miner.Windows(anchors, 2, np.array([0]), np.array([8000]), np.array([10000]), 5, own=False)
    block = lambda low, high: {"low": low, "high": high}
    assert len(windows.wanted(block([70, -9], [120, 9])))
    assert not len(windows.wanted(block([-50, -9], [79, 9]))) and not len(windows.wanted(block([101, 0], [130, 0])))
