"""The full workbook: every published report from one load of the tables.

The shipment file is read once and its current rows are landed as a staged
Parquet table under the target folder. That cuts the lineage (a lost
executor recomputes from the staged files, not from the raw landing) and
lets each report read only the columns it needs. Each report is then
written as its own table, ``<target>/<report>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightstats import schemas
from freightstats.operators.current import current_rows
from freightstats.plans import reports
from freightstats.sources.tables import Dataset, load_dataset


def _report_table(ds: Dataset) -> dict[str, Callable[[], DataFrame]]:
    c = ds.shipments
    return {
        "mode_summary": lambda: reports.mode_summary(c),
        "mode_counts": lambda: reports.mode_counts(c, ds.mode_codes),
        "mode_tonnage": lambda: reports.mode_tonnage(c, ds.mode_codes),
        "mode_avg_miles": lambda: reports.mode_avg_miles(c, ds.mode_codes),
        "mode_value": lambda: reports.mode_value(c, ds.mode_codes),
        "commodity_summary": lambda: reports.commodity_summary(c),
        "commodity_by_count": lambda: reports.commodity_by_count(c, ds.commodity_codes),
        "commodity_by_value": lambda: reports.commodity_by_value(c, ds.commodity_codes),
        "commodity_by_tonnage": lambda: reports.commodity_by_tonnage(c, ds.commodity_codes),
        "commodity_avg_miles": lambda: reports.commodity_avg_miles(c, ds.commodity_codes),
        "origin_summary": lambda: reports.origin_summary(c),
        "origin_by_count": lambda: reports.origin_by_count(c, ds.state_codes),
        "origin_by_value": lambda: reports.origin_by_value(c, ds.state_codes),
        "destination_by_count": lambda: reports.destination_by_count(c, ds.state_codes),
        "destination_by_value": lambda: reports.destination_by_value(c, ds.state_codes),
        "error_by_mode": lambda: reports.error_by_mode(c),
        "error_by_commodity": lambda: reports.error_by_commodity(c),
        "error_by_origin": lambda: reports.error_by_origin(c),
        "hazmat_counts": lambda: reports.hazmat_counts(c),
        "hazmat_by_quarter": lambda: reports.hazmat_by_quarter(c),
        "hazmat_by_origin": lambda: reports.hazmat_by_origin(c, ds.state_codes),
        "hazmat_by_destination": lambda: reports.hazmat_by_destination(c, ds.state_codes),
        "exports_by_origin": lambda: reports.exports_by_origin(c, ds.state_codes),
        "exports_by_country": lambda: reports.exports_by_country(c),
    }


def run_workbook(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write all 24 reports under ``target``; returns (report, n_rows, path) per report."""
    ds = load_dataset(spark, folder)
    staged = f"{target}/_current_shipments"
    current_rows(ds.shipments).write.mode("overwrite").parquet(staged)
    ds = ds.with_shipments(spark.read.schema(schemas.SHIPMENTS).parquet(staged))
    written = []
    for name, build in _report_table(ds).items():
        path = f"{target}/{name}"
        build().write.mode("overwrite").parquet(path)
        written.append((name, path))
    index = spark.createDataFrame(written, "report string, path string")
    counts = None
    for name, path in written:
        n = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report"), "n_rows"
        )
        counts = n if counts is None else counts.unionByName(n)
    return index.join(counts, "report").select("report", "n_rows", "path").orderBy("report")
