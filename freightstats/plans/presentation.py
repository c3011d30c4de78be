"""Showing reports the way the workbook prints them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightstats.functions.error_models import error_columns
from freightstats.functions.measures import SUMMARY_COLUMNS, finish_summary, summary_parts
from freightstats.functions.text import two_decimals_text
from freightstats.plans import reports


def preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of an ordered report (planned as a top-k, not a full sort)."""
    return report.limit(n)


#: Reports that are ordered by a measure: what builds them, the measure, and the columns of label and code.
ORDERED_REPORTS = {
    "commodity_by_count": (reports.commodity_by_count, "n_records", "commodity_name", None),
    "commodity_by_value": (reports.commodity_by_value, "total_value", "commodity_name", None),
    "commodity_by_tonnage": (reports.commodity_by_tonnage, "total_tons", "commodity_name", None),
    "origin_by_count": (reports.origin_by_count, "n_records", "state_name", "orig_state"),
    "origin_by_value": (reports.origin_by_value, "total_value", "state_name", "orig_state"),
    "destination_by_count": (reports.destination_by_count, "n_records", "state_name", "dest_state"),
    "destination_by_value": (reports.destination_by_value, "total_value", "state_name", "dest_state"),
}


def report_previews(current: DataFrame, commodity_codes: DataFrame, state_codes: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of each report that is ordered by a measure, with their position from 1."""
    out = None
    for name, (build, measure, label, code) in ORDERED_REPORTS.items():
        first = preview(build(current, state_codes if code else commodity_codes), n)
        # The limit leaves a few rows, which one task can number.
        position = F.row_number().over(Window.orderBy(measure, code or label))
        rows = first.select(
            F.lit(name).alias("report"), position.alias("position"), (F.col(code) if code else F.lit(None)).cast("int").alias("code"),
            F.col(label).alias("label"), *SUMMARY_COLUMNS,
        )
        out = rows if out is None else out.unionByName(rows)
    return out


#: The published groupings and the columns that hold their codes.
GROUPINGS = {"mode": "mode", "commodity": "sctg", "origin": "orig_state"}


def survey_tables(current: DataFrame) -> DataFrame:
    """Every estimate by mode, commodity and origin state with its modelled error, as text for print.

    Totals and means are whole numbers, errors (in percent) have two decimals;
    thousands are separated by commas and halves go to the even neighbour. One
    pass over the shipments sums all three groupings.
    """
    columns = list(GROUPINGS.values())
    grouping = F.coalesce(*(F.when(F.grouping(column) == 0, name) for name, column in GROUPINGS.items()))
    sums = finish_summary(current.groupingSets([[c] for c in columns], *columns).agg(grouping.alias("grouping"), *summary_parts()))
    errors = error_columns(F.col("n_records"), F.col("avg_miles"))
    cells = sums.select("grouping", F.coalesce(*(F.col(c).cast("string") for c in columns)).alias("code"), *SUMMARY_COLUMNS, *errors)
    whole = [F.format_number(F.col(c).cast("double"), 0).alias(c) for c in SUMMARY_COLUMNS[1:]]
    return cells.select("grouping", "code", "n_records", *whole, *(two_decimals_text(c).alias(c) for c in cells.columns if c.startswith("cv_")))
