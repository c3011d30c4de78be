"""Runnable jobs: each takes a Spark session and a dataset folder.

A dataset folder holds the staged Parquet tables (``shipments.parquet``,
``mode_codes.parquet`` and the other code tables). Every job reads the
tables it needs, derives the current shipment rows where the estimate calls
for them, and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from freightstats.operators import models
from freightstats.operators.calibration import rake
from freightstats.operators.clustering import cluster_areas
from freightstats.operators.current import current_as_of, current_rows
from freightstats.operators.gravity import area_flows, fit_gravity
from freightstats.operators.lookups import enrich
from freightstats.operators.similar_shipments import similar_shipments
from freightstats.operators.small_areas import small_area_means
from freightstats.operators.trade_regions import trade_regions
from freightstats.plans import analyses, completion, disclosure, estimation, presentation, release, reports, workbook
from freightstats.plans.direct_errors import direct_and_modelled_errors as errors_side_by_side
from freightstats.session import run_folder
from freightstats.sources import staging
from freightstats.sources.csv import read_code_csv, read_shipments_csv
from freightstats.sources.history import extend_history, read_history
from freightstats.sources.tables import load_dataset, read_shipments, read_table, register_views, table_path

# Moment at which the as-of mode totals are taken by default.
AS_OF = dt.datetime(2013, 1, 31, tzinfo=dt.timezone.utc)


def current(spark: SparkSession, folder: str) -> DataFrame:
    """Current shipment rows of a dataset folder."""
    return current_rows(read_shipments(spark, folder))


def _codes(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# Table B1 ------------------------------------------------------------------


def mode_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mode_summary(current(spark, folder))


def mode_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mode_counts(current(spark, folder), _codes(spark, folder, "mode_codes"))


def mode_tonnage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mode_tonnage(current(spark, folder), _codes(spark, folder, "mode_codes"))


def mode_avg_miles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mode_avg_miles(current(spark, folder), _codes(spark, folder, "mode_codes"))


def mode_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mode_value(current(spark, folder), _codes(spark, folder, "mode_codes"))


# Table B2 ------------------------------------------------------------------


def commodity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.commodity_summary(current(spark, folder))


def commodity_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.commodity_by_count(current(spark, folder), _codes(spark, folder, "commodity_codes"))


def commodity_by_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.commodity_by_value(current(spark, folder), _codes(spark, folder, "commodity_codes"))


def commodity_by_tonnage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.commodity_by_tonnage(current(spark, folder), _codes(spark, folder, "commodity_codes"))


def commodity_avg_miles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.commodity_avg_miles(current(spark, folder), _codes(spark, folder, "commodity_codes"))


# Table B3 ------------------------------------------------------------------


def origin_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.origin_summary(current(spark, folder))


def origin_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.origin_by_count(current(spark, folder), _codes(spark, folder, "state_codes"))


def origin_by_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.origin_by_value(current(spark, folder), _codes(spark, folder, "state_codes"))


def destination_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return reports.destination_by_count(current(spark, folder), _codes(spark, folder, "state_codes"))


def destination_by_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.destination_by_value(current(spark, folder), _codes(spark, folder, "state_codes"))


# Tables C1-C3 --------------------------------------------------------------


def error_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return reports.error_by_mode(current(spark, folder))


def error_by_commodity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.error_by_commodity(current(spark, folder))


def error_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return reports.error_by_origin(current(spark, folder))


# Hazard and export counts --------------------------------------------------


def hazmat_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hazmat_counts(current(spark, folder))


def hazmat_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hazmat_by_quarter(current(spark, folder))


def hazmat_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hazmat_by_origin(current(spark, folder), _codes(spark, folder, "state_codes"))


def hazmat_by_destination(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hazmat_by_destination(current(spark, folder), _codes(spark, folder, "state_codes"))


def exports_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exports_by_origin(current(spark, folder), _codes(spark, folder, "state_codes"))


def exports_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.exports_by_country(current(spark, folder))


# Further estimates ---------------------------------------------------------


def format_report_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.format_report_numbers(current(spark, folder))


def weighted_shipment_measures(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.weighted_shipment_measures(current(spark, folder))


def ton_miles_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.ton_miles_by_mode(current(spark, folder))


def mode_estimates_with_error(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.mode_estimates_with_error(current(spark, folder))


def hazmat_tons_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.hazmat_tons_by_mode(current(spark, folder))


def circuity_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.circuity_by_mode(current(spark, folder))


def quarter_by_mode_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.quarter_by_mode_pivot(current(spark, folder))


def quarterly_trend_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.quarterly_trend_by_mode(current(spark, folder))


def export_value_by_country_and_mode(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.export_value_by_country_and_mode(current(spark, folder))


def mode_commodity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.mode_commodity_rollup(current(spark, folder))


def value_per_ton_by_commodity(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.value_per_ton_by_commodity(current(spark, folder))


def temperature_controlled_share(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.temperature_controlled_share(current(spark, folder))


def mode_share_by_commodity(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.mode_share_by_commodity(current(spark, folder))


def industry_commodity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.industry_commodity_matrix(current(spark, folder))


def industry_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.industry_summary(current(spark, folder), _codes(spark, folder, "industry_codes"))


def distance_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.distance_band_summary(current(spark, folder))


def state_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.state_flow_matrix(current(spark, folder))


def area_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.area_flow_matrix(current(spark, folder))


def top_corridors_by_value(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_corridors_by_value(current(spark, folder))


def state_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.state_net_flow(current(spark, folder))


def small_cell_suppression(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.small_cell_suppression(current(spark, folder))


def complementary_cell_suppression(spark: SparkSession, folder: str) -> DataFrame:
    return disclosure.complementary_cell_suppression(current(spark, folder))


def intrastate_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.intrastate_share_by_state(current(spark, folder))


def export_share_by_origin_state(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.export_share_by_origin_state(current(spark, folder))


def top_commodities_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.top_commodities_by_origin(current(spark, folder))


def origin_area_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.origin_area_summary(current(spark, folder), _codes(spark, folder, "area_codes"))


def metro_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.metro_type_summary(current(spark, folder), _codes(spark, folder, "area_codes"))


def suppression_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.suppression_summary(current(spark, folder))


def code_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.code_coverage_audit(
        current(spark, folder),
        _codes(spark, folder, "state_codes"),
        _codes(spark, folder, "area_codes"),
        _codes(spark, folder, "industry_codes"),
        _codes(spark, folder, "commodity_codes"),
        _codes(spark, folder, "mode_codes"),
    )


def as_of_mode_totals(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The mode summary as it stood at ``as_of``, from rows landed by then."""
    return reports.mode_summary(current_as_of(read_shipments(spark, folder), as_of))


# Landing -------------------------------------------------------------------


def late_arrivals_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.late_arrivals_by_quarter(read_shipments(spark, folder))


def repeated_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.repeated_batch_files(read_shipments(spark, folder))


def revision_impact_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.revision_impact_by_mode(read_shipments(spark, folder))


def describe_shipments_schema(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.describe_schema(spark.read.parquet(table_path(folder, "shipments")))


def enrich_shipments(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Decode all seven codes of every current row and write the enriched table.

    The table is written as Parquet to ``target`` (a new folder under the
    session's checkpoint folder when not given) and returned as read back.
    """
    enriched = enrich(
        current(spark, folder),
        _codes(spark, folder, "state_codes"),
        _codes(spark, folder, "area_codes"),
        _codes(spark, folder, "industry_codes"),
        _codes(spark, folder, "commodity_codes"),
        _codes(spark, folder, "mode_codes"),
    )
    target = target or run_folder(spark, "enriched_shipments")
    enriched.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Staging -------------------------------------------------------------------


def stage_code_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Check and land the five code tables; returns them in one long table."""
    return staging.stage_code_tables(spark, folder, target or run_folder(spark, "code_tables"))


def _ingest(spark: SparkSession, folder: str, staged: str | None, quarantine: str | None):
    staged = staged or run_folder(spark, "staged_shipments")
    quarantine = quarantine or run_folder(spark, "quarantined_shipments")
    return staging.ingest_shipments(read_shipments(spark, folder), staged, quarantine)


def ingest_shipments(
    spark: SparkSession, folder: str, staged: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Validate, deduplicate and stage current shipments by quarter; bad rows go to quarantine."""
    return _ingest(spark, folder, staged, quarantine)[0]


def quarantine_shipments(
    spark: SparkSession, folder: str, staged: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """The quarantine table written by an ingest: bad rows with the first rule they break."""
    return _ingest(spark, folder, staged, quarantine)[1]


def merge_shipment_revisions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Stage the base landing files, then merge the correction files into that table in place."""
    table = table or run_folder(spark, "shipments_with_revisions")
    rows = read_shipments(spark, folder)
    staging.merge_revisions(spark, table, rows.where(~staging.is_revision()))
    return staging.merge_revisions(spark, table, rows.where(staging.is_revision()))


# Distribution, sketches, sampling error ------------------------------------


def approx_value_quantiles_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return estimation.approx_value_quantiles_by_mode(current(spark, folder))


def weighted_median_distance_by_commodity(spark: SparkSession, folder: str) -> DataFrame:
    return estimation.weighted_median_distance_by_commodity(current(spark, folder))


def value_outliers_by_commodity(spark: SparkSession, folder: str) -> DataFrame:
    return estimation.value_outliers_by_commodity(current(spark, folder))


def approx_distinct_routes_by_commodity(spark: SparkSession, folder: str) -> DataFrame:
    return estimation.approx_distinct_routes_by_commodity(current(spark, folder))


def heavy_hitter_origin_areas(spark: SparkSession, folder: str) -> DataFrame:
    return estimation.heavy_hitter_origin_areas(current(spark, folder))


def stratified_sample_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return estimation.stratified_sample_by_mode(current(spark, folder))


def random_group_variance_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return estimation.random_group_variance_by_mode(current(spark, folder))


def bootstrap_intervals_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return estimation.bootstrap_intervals_by_mode(current(spark, folder))


def refit_error_model(spark: SparkSession, folder: str) -> DataFrame:
    return estimation.refit_error_model(current(spark, folder))


def weight_calibration_raking(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Current rows with weights raked to the calibration margins.

    Writes one row saying whether the margins were met, and after how many
    cycles, to ``target/report``; ``target`` is a new folder under the session's
    checkpoint folder when not given.
    """
    target = target or run_folder(spark, "calibration")
    result = rake(current(spark, folder), read_table(spark, folder, "calibration_margins"))
    result.report().write.parquet(f"{target}/report")
    return result.weights.select("shipmt_id", "orig_state", "naics", "mode", "wgt_factor", "calibrated_weight")


def impute_withheld_mode(spark: SparkSession, folder: str) -> DataFrame:
    return models.impute_withheld_mode(current(spark, folder))


def predict_missing_routed_distance(spark: SparkSession, folder: str) -> DataFrame:
    return models.predict_missing_routed_distance(current(spark, folder))


def area_commodity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_areas(current(spark, folder))


def shipment_workbook(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """All 24 published reports from one load, each written as its own table."""
    return workbook.run_workbook(spark, folder, target or run_folder(spark, "workbook"))


def ton_miles_error_by_commodity(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.ton_miles_error_by_commodity(current_rows(read_shipments(spark, folder)))


DEFAULT_STATEMENT = """
SELECT a.ma_type, i.description AS industry_name, COUNT(*) AS n_rows,
       SUM(s.wgt_factor * s.shipmt_value) AS total_value
FROM Current_Shipments s
JOIN AREA_CODES a ON s.orig_cfs_area = a.cfs_area
JOIN industry_codes i ON s.naics = i.naics
GROUP BY a.ma_type, i.description
"""


def sql_over_views(spark: SparkSession, folder: str, statement: str = DEFAULT_STATEMENT) -> DataFrame:
    """Any SELECT over the folder's tables by name, and over ``current_shipments``."""
    dataset = load_dataset(spark, folder)
    register_views(dataset)
    current_rows(dataset.shipments).createOrReplaceTempView("current_shipments")
    return spark.sql(statement)


def reports_from_files(spark: SparkSession, files: dict[str, str], target: str | None = None) -> DataFrame:
    """Load the survey's CSV files, stage them as Parquet and report by mode, commodity and origin state.

    ``files`` maps ``shipments``, ``mode_codes``, ``commodity_codes`` and
    ``state_codes`` to paths. Tables are staged in ``target``, or in a new folder
    under the session's checkpoint folder.
    """
    target = target or run_folder(spark, "survey-files")
    for name, path in files.items():
        table = read_shipments_csv(spark, path) if name == "shipments" else read_code_csv(spark, path, name)
        table.write.parquet(table_path(target, name))
    codes = {name: read_table(spark, target, name) for name in files if name != "shipments"}
    return analyses.labelled_reports(read_shipments(spark, target), codes)


def area_flow_gravity_model(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Freight between survey areas next to what their size and distance suggest.

    Writes the flows to ``target/flows`` and one row with the distance exponent
    and whether the model's conditions were met to ``target/report``; ``target``
    is a new folder under the session's checkpoint folder when not given.
    """
    target = target or run_folder(spark, "gravity-model")
    model = fit_gravity(area_flows(current(spark, folder)))
    model.report().write.parquet(f"{target}/report")
    model.flows.write.parquet(f"{target}/flows")
    return spark.read.parquet(f"{target}/flows")


def shipment_version_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """All versions of all shipments: the survey's own files first, then the correction files that extend them.

    The history is kept in ``table``, or in a new folder under the session's checkpoint folder.
    """
    table = table or run_folder(spark, "shipment-history")
    rows = read_shipments(spark, folder)
    extend_history(spark, table, rows.where(~staging.is_revision()), 0)
    extend_history(spark, table, rows.where(staging.is_revision()), 1)
    return read_history(spark, table)


def _stored_current(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Current rows written once, for jobs that read them several times."""
    target = run_folder(spark, name)
    current(spark, folder).write.parquet(target)
    return spark.read.parquet(target)


def direct_and_modelled_errors(spark: SparkSession, folder: str) -> DataFrame:
    return errors_side_by_side(_stored_current(spark, folder, "current-shipments"))


def shipments_repeated_under_new_ids(spark: SparkSession, folder: str) -> DataFrame:
    return similar_shipments(current(spark, folder))


def report_previews(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the seven reports that are ordered by a measure."""
    rows = _stored_current(spark, folder, "current-shipments")
    return presentation.report_previews(rows, _codes(spark, folder, "commodity_codes"), _codes(spark, folder, "state_codes"))


def publish_survey_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates and their modelled errors by mode, commodity and origin state, as text for print."""
    return presentation.survey_tables(current(spark, folder))


def small_area_mean_miles(spark: SparkSession, folder: str) -> DataFrame:
    return small_area_means(current(spark, folder))


def area_trade_regions(spark: SparkSession, folder: str) -> DataFrame:
    return trade_regions(current(spark, folder))


def survey_release_estimates(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """From landed shipments to final estimates per commodity: staged, calibrated, summed.

    Writes ``staged`` (by quarter), ``quarantine`` (bad rows with their reason),
    ``report`` (whether the margins were met, and after how many cycles) and
    ``estimates`` to ``target``, or to a new folder under the session's checkpoint folder.
    """
    target = target or run_folder(spark, "survey-release")
    staged, _ = _ingest(spark, folder, f"{target}/staged", f"{target}/quarantine")
    result = rake(staged, read_table(spark, folder, "calibration_margins"))
    result.report().write.parquet(f"{target}/report")
    release.commodity_estimates(result).write.parquet(f"{target}/estimates")
    return spark.read.parquet(f"{target}/estimates")


def project_quarter_totals(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return completion.project_quarter_totals(read_shipments(spark, folder), as_of)


def complete_commodity_totals(spark: SparkSession, folder: str) -> DataFrame:
    return completion.complete_commodity_totals(current(spark, folder), _codes(spark, folder, "commodity_codes"))
