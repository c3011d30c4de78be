"""Small shipment tables built by the tests; every row is made up."""

from __future__ import annotations

import datetime as dt

from freightstats import schemas

UTC = dt.timezone.utc
T0 = dt.datetime(2012, 5, 1, tzinfo=UTC)

# Nine invented shipments: suppressed codes, a range commodity code, a NULL
# hazard code, a zero weight, a NULL distance and a NULL identifier.
NINE = [
    (1, 1, 142, "01-142", 6, 348, "06-348", 311, 1, "02", 4, 100, 2000, 80, 100, "N", "N", "N", "N", 10.0),
    (2, 1, 142, "01-142", 36, 408, "36-408", 311, 1, "02", 4, 200, 1000, 250, 300, "Y", "Y", "C", "P", 30.0),
    (3, 6, 348, "06-348", 1, 142, "01-142", 325, 2, "17", 6, 1000, 40000, 400, 500, "N", "Y", "M", "H", 2.5),
    (4, 0, 0, "00-00000", 6, 348, "06-348", 325, 2, "00", 0, 50, 500, 40, 50, "N", "Y", "O", "P", 4.0),
    (5, 6, 0, "06-00000", 6, 348, "06-348", 311, 3, "17", 6, 400, 10000, 80, 100, "N", "N", "N", "P", 7.5),
    (6, 36, 408, "36-408", 1, 142, "01-142", 311, 4, "01-05", 14, 5, 1, 10, 20, "N", "N", "N", "N", 0.5),
    (7, 36, 408, "36-408", 36, 408, "36-408", 325, 4, "02", 11, 70, 10, 0, 0, "N", "N", "N", None, 0.0),
    (8, 1, 142, "01-142", 1, 142, "01-142", 311, 3, "02", 5, 10, 100, 50, 60, "N", "N", "N", "N", 1.0),
    (None, 1, 142, "01-142", 1, 142, "01-142", 311, 3, "02", 5, 10, 100, None, None, "N", "N", "N", "N", 1.0),
]


def landed(rows, src="landing/2012/q1/east/batch-00001.csv", at=T0):
    return [tuple(r) + (src, at) for r in rows]


def shipments_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SHIPMENTS)


def code_tables(spark):
    states = spark.createDataFrame([(1, "Alpha"), (6, "Beta"), (36, "Gamma")], schemas.STATE_CODES)
    modes = spark.createDataFrame(
        [(m, f"Mode {m}") for m in (0, 4, 5, 6, 11, 14)], schemas.MODE_CODES
    )
    commodities = spark.createDataFrame([(0, "Withheld"), (2, "Grain"), (17, "Fuel")], schemas.COMMODITY_CODES)
    industries = spark.createDataFrame([(311, "Food"), (325, "Chemicals")], schemas.INDUSTRY_CODES)
    areas = spark.createDataFrame(
        [
            ("01-142", 142, "1", "C", "Area one"),
            ("06-348", 348, "6", "M", "Area two,  with blanks "),
            ("36-408", 408, "36", "C", "Area three"),
            ("NN-00000", 0, "NN", "R", "Template"),
            ("00-00000", 0, "00", "R", "Withheld"),
        ],
        schemas.AREA_CODES,
    )
    return states, areas, industries, commodities, modes
