"""The 24 published survey reports.

Every function takes the *current* shipment rows (see
:func:`freightstats.operators.current.current_rows`) and, where a label is
shown, the code table that supplies it. Outputs are ordered as the published
tables are; the order is presentation only, and the full result is returned
(previewing the first rows is :func:`freightstats.plans.presentation.preview`).

Plan shape: each report is one partial+final hash aggregate over the fact
rows. Labelled reports aggregate by *code* first, so at most a few hundred
rows reach the join with the code table, and then merge codes that share a
label. No fact row is ever joined or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightstats.functions.error_models import error_columns
from freightstats.functions.measures import (
    SUMMARY_COLUMNS,
    finish_summary,
    merged_parts,
    ratio,
    summarize,
    summary_parts,
    weighted_miles,
)
from freightstats.functions.text import clean_flag, commodity_number

_CODE = "_code"


def _label_summary(rows: DataFrame, code: Column, codes: DataFrame, key: str, label: str, name: str) -> DataFrame:
    """Summary per label: aggregate by code, decode the few code rows, merge by label."""
    parts = rows.where(code.isNotNull()).groupBy(code.alias(_CODE)).agg(*summary_parts())
    lookup = codes.select(F.col(key).alias(_CODE), F.col(label).alias(name))
    merged = parts.join(lookup, _CODE).groupBy(name).agg(*merged_parts())
    return finish_summary(merged)


def _code_summary(rows: DataFrame, code: str, codes: DataFrame, key: str, label: str, name: str) -> DataFrame:
    """Summary per matched code, with its label (keys are unique in code tables)."""
    parts = rows.groupBy(code).agg(*summary_parts())
    lookup = codes.select(F.col(key).alias(code), F.col(label).alias(name))
    return finish_summary(parts.join(lookup, code)).select(name, code, *SUMMARY_COLUMNS)


# Table B1: transport mode -------------------------------------------------


def mode_summary(current: DataFrame) -> DataFrame:
    """Count and weighted value, tons and mean miles per mode code, decoded or not."""
    return summarize(current, ["mode"]).orderBy("mode")


def mode_counts(current: DataFrame, mode_codes: DataFrame) -> DataFrame:
    """Summary per mode label; codes without a label row are dropped."""
    out = _label_summary(current, F.col("mode"), mode_codes, "mode_code", "description", "mode_name")
    return out.select("mode_name", *SUMMARY_COLUMNS).orderBy("mode_name")


def mode_tonnage(current: DataFrame, mode_codes: DataFrame) -> DataFrame:
    """Value, tons and mean miles per mode label (ordered by label, as published)."""
    return mode_counts(current, mode_codes).drop("n_records")


def mode_avg_miles(current: DataFrame, mode_codes: DataFrame) -> DataFrame:
    """Mean miles per mode label; the published miles table repeats the count table."""
    return mode_counts(current, mode_codes)


def mode_value(current: DataFrame, mode_codes: DataFrame) -> DataFrame:
    """Value, tons and mean miles per mode label (ordered by label, as published)."""
    return mode_counts(current, mode_codes).drop("n_records")


# Table B2: commodity ------------------------------------------------------


def commodity_summary(current: DataFrame) -> DataFrame:
    """Summary per commodity text as stored: ranges, '00' and NULL are groups."""
    return summarize(current, ["sctg"]).orderBy("sctg")


def commodity_labels(current: DataFrame, commodity_codes: DataFrame) -> DataFrame:
    """Summary per commodity label; the stored text is read as a whole number."""
    out = _label_summary(
        current, commodity_number(), commodity_codes, "sctg", "description", "commodity_name"
    )
    return out.select("commodity_name", *SUMMARY_COLUMNS)


def commodity_by_count(current: DataFrame, commodity_codes: DataFrame) -> DataFrame:
    return commodity_labels(current, commodity_codes).orderBy("n_records", "commodity_name")


def commodity_by_value(current: DataFrame, commodity_codes: DataFrame) -> DataFrame:
    return commodity_labels(current, commodity_codes).orderBy("total_value", "commodity_name")


def commodity_by_tonnage(current: DataFrame, commodity_codes: DataFrame) -> DataFrame:
    return commodity_labels(current, commodity_codes).orderBy("total_tons", "commodity_name")


def commodity_avg_miles(current: DataFrame, commodity_codes: DataFrame) -> DataFrame:
    return commodity_labels(current, commodity_codes).orderBy("commodity_name")


# Table B3: state ----------------------------------------------------------


def origin_summary(current: DataFrame) -> DataFrame:
    """Summary per origin state code, withheld code 0 included."""
    return summarize(current, ["orig_state"]).orderBy("orig_state")


def origin_states(current: DataFrame, state_codes: DataFrame) -> DataFrame:
    return _code_summary(current, "orig_state", state_codes, "code", "state", "state_name")


def destination_states(current: DataFrame, state_codes: DataFrame) -> DataFrame:
    return _code_summary(current, "dest_state", state_codes, "code", "state", "state_name")


def origin_by_count(current: DataFrame, state_codes: DataFrame) -> DataFrame:
    return origin_states(current, state_codes).orderBy("n_records", "orig_state")


def origin_by_value(current: DataFrame, state_codes: DataFrame) -> DataFrame:
    return origin_states(current, state_codes).orderBy("total_value", "orig_state")


def destination_by_count(current: DataFrame, state_codes: DataFrame) -> DataFrame:
    return destination_states(current, state_codes).orderBy("n_records", "dest_state")


def destination_by_value(current: DataFrame, state_codes: DataFrame) -> DataFrame:
    return destination_states(current, state_codes).orderBy("total_value", "dest_state")


# Tables C1-C3: modelled sampling error ------------------------------------


def modelled_error(current: DataFrame, key: str) -> DataFrame:
    """Published coefficients of variation per ``key`` from sample size and mean miles."""
    cells = current.groupBy(key).agg(
        F.count("shipmt_id").alias("_n"),
        ratio(F.sum(weighted_miles()), F.sum("wgt_factor")).alias("_mean_miles"),
    )
    return cells.select(key, *error_columns(F.col("_n"), F.col("_mean_miles"))).orderBy(key)


def error_by_mode(current: DataFrame) -> DataFrame:
    return modelled_error(current, "mode")


def error_by_commodity(current: DataFrame) -> DataFrame:
    return modelled_error(current, "sctg")


def error_by_origin(current: DataFrame) -> DataFrame:
    return modelled_error(current, "orig_state")


# Hazard and export counts (unweighted) -----------------------------------


def hazardous(rows: DataFrame) -> DataFrame:
    """Rows with a hazard class: cleaned hazmat neither 'N' nor NULL."""
    return rows.withColumn("hazmat", clean_flag("hazmat")).where(F.col("hazmat") != "N")


def exports(rows: DataFrame) -> DataFrame:
    """Rows flagged as exports ('Y' after cleaning), with the country group cleaned."""
    return rows.where(clean_flag("export_yn") == "Y").withColumn(
        "export_cntry", clean_flag("export_cntry")
    )


def hazmat_counts(current: DataFrame) -> DataFrame:
    """Shipments per cleaned hazmat code; the NULL group counts 0 (non-NULL values are counted)."""
    cleaned = current.withColumn("hazmat", clean_flag("hazmat"))
    return cleaned.groupBy("hazmat").agg(F.count("hazmat").alias("n_records")).orderBy(
        "n_records", "hazmat"
    )


def hazmat_by_quarter(current: DataFrame) -> DataFrame:
    """Shipments per (quarter, cleaned hazmat); a NULL hazmat group counts its rows."""
    cleaned = current.withColumn("hazmat", clean_flag("hazmat"))
    return cleaned.groupBy("quarter", "hazmat").agg(F.count("quarter").alias("n_records")).orderBy(
        "n_records", "quarter", "hazmat"
    )


def _counts_by_state_label(
    rows: DataFrame, state_col: str, other: str, counted: str | None, state_codes: DataFrame
) -> DataFrame:
    """Counts per (state label, other): count by code first, then decode and merge labels."""
    counter = F.count(counted) if counted else F.count(F.lit(1))
    parts = rows.groupBy(state_col, other).agg(counter.alias("n_records"))
    lookup = state_codes.select(F.col("code").alias(state_col), F.col("state").alias("state_name"))
    merged = parts.join(lookup, state_col).groupBy("state_name", other).agg(
        F.sum("n_records").alias("n_records")
    )
    return merged.orderBy("n_records", "state_name", other)


def hazmat_by_origin(current: DataFrame, state_codes: DataFrame) -> DataFrame:
    return _counts_by_state_label(hazardous(current), "orig_state", "hazmat", None, state_codes)


def hazmat_by_destination(current: DataFrame, state_codes: DataFrame) -> DataFrame:
    return _counts_by_state_label(hazardous(current), "dest_state", "hazmat", None, state_codes)


def exports_by_origin(current: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Export shipments per origin state label and country group; no hazard filter applies."""
    return _counts_by_state_label(
        exports(current), "orig_state", "export_cntry", "export_cntry", state_codes
    )


def exports_by_country(current: DataFrame) -> DataFrame:
    out = exports(current).groupBy("export_cntry").agg(F.count("export_cntry").alias("n_records"))
    return out.orderBy("n_records", "export_cntry")
