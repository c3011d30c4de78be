"""Hand-computed answers on the nine invented shipments."""

import math

import pytest

from freightstats.functions.error_models import error_columns
from freightstats.operators.lookups import enrich
from freightstats.plans import analyses, reports
from pyspark.sql import functions as F

from .fixtures import NINE, code_tables, landed, shipments_df


@pytest.fixture()
def nine(spark):
    return shipments_df(spark, landed(NINE))


def test_mode_summary_by_hand(nine):
    got = {r["mode"]: r for r in reports.mode_summary(nine).collect()}
    expected = {
        0: (1, 200.0, 1.0, 50.0),
        4: (2, 7000.0, 25.0, 250.0),
        5: (1, 20.0, 0.1, 30.0),
        6: (2, 5500.0, 87.5, 200.0),
        11: (1, 0.0, 0.0, None),
        14: (1, 2.5, 0.00025, 20.0),
    }
    assert set(got) == set(expected)
    for mode, (n, value, tons, miles) in expected.items():
        row = got[mode]
        assert row["n_records"] == n
        assert math.isclose(row["total_value"], value)
        assert math.isclose(row["total_tons"], tons, rel_tol=1e-12)
        if miles is None:
            assert row["avg_miles"] is None
        else:
            assert math.isclose(row["avg_miles"], miles)


def test_published_error_curves(spark):
    cells = spark.createDataFrame([(1, 50.0), (2, 250.0), (197, 500.0), (10000, 500.0), (0, None)], "n long, m double")
    got = cells.select("n", *error_columns(F.col("n"), F.col("m"))).collect()
    expected = {
        1: (46.711949, 42.991396, 59.859491, 40.329304),
        2: (47.532975, 44.905065, 58.899779, 20.774056),
        197: (32.844999, 37.795515, 39.559447, 10.886423),
        10000: (12.263089, 17.274081, 18.838054, 7.827449),
    }
    for row in got:
        if row["n"] == 0:
            assert all(row[c] is None for c in ("cv_value", "cv_tons", "cv_ton_miles", "cv_avg_miles"))
            continue
        for value, want in zip(row[1:], expected[row["n"]]):
            assert round(value, 6) == pytest.approx(want, abs=1e-6)


def test_hazard_and_export_counts(nine, spark):
    states = code_tables(spark)[0]
    assert {r["hazmat"]: r["n_records"] for r in reports.hazmat_counts(nine).collect()} == {
        None: 0, "H": 1, "P": 3, "N": 4
    }
    by_origin = {(r[0], r[1]): r[2] for r in reports.hazmat_by_origin(nine, states).collect()}
    assert by_origin == {("Alpha", "P"): 1, ("Beta", "H"): 1, ("Beta", "P"): 1}
    assert {r[0]: r[1] for r in reports.exports_by_country(nine).collect()} == {"C": 1, "M": 1, "O": 1}


def test_enrich_labels_each_role_from_its_own_code(nine, spark):
    states, areas, industries, commodities, modes = code_tables(spark)
    rows = enrich(nine, states, areas, industries, commodities, modes).collect()
    assert sorted(r["shipmt_id"] or 0 for r in rows) == [0, 1, 2, 3, 7, 8]
    first = [r for r in rows if r["shipmt_id"] == 1][0]
    assert (first["orig_state_name"], first["dest_state_name"]) == ("Alpha", "Beta")
    assert first["dest_area_name"] == "Area two,  with blanks "
    left = enrich(nine, states, areas, industries, commodities, modes, how="left").count()
    assert left == len(NINE)


def test_whole_number_text_rounds_half_to_even(nine):
    got = {r["mode"]: r for r in analyses.format_report_numbers(nine).collect()}
    assert got[6]["total_value"] == "5,500"
    assert got[6]["total_tons"] == "88"
    assert got[14]["total_value"] == "2"
    assert got[11]["avg_miles"] is None
