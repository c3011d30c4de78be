"""Further weighted estimates and data-quality summaries over the shipment survey.

Like :mod:`freightstats.plans.reports`, each function is one (sometimes two)
partial+final hash aggregates over the current rows; ranking, shares and
period-over-period changes run as window functions over the *aggregated*
cells, whose count is bounded by the code domains (states, modes,
commodities, quarters), never by the number of shipments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightstats.functions.error_models import TON_MILES, error_columns
from freightstats.functions.measures import (
    SUMMARY_COLUMNS,
    finish_summary,
    merged_parts,
    ratio,
    summarize,
    summary_parts,
    weighted_miles,
    weighted_ton_miles,
    weighted_tons,
    weighted_value,
)
from freightstats.functions.text import clean_flag, commodity_number, whole_number_text, withheld_area
from freightstats.plans.reports import exports, hazardous

UTC = dt.timezone.utc


def _value_sum() -> Column:
    return F.sum(weighted_value())


def _tons_sum() -> Column:
    return F.sum(weighted_tons())


def _zero_if_null(column: Column) -> Column:
    return F.coalesce(column, F.lit(0.0))


# Publication forms -------------------------------------------------------


def format_report_numbers(current: DataFrame) -> DataFrame:
    """The mode summary with totals and means as whole-number text ('5,500')."""
    summary = summarize(current, ["mode"])
    return summary.select(
        "mode",
        "n_records",
        whole_number_text("total_value").alias("total_value"),
        whole_number_text("total_tons").alias("total_tons"),
        whole_number_text("avg_miles").alias("avg_miles"),
    ).orderBy("mode")


def weighted_shipment_measures(current: DataFrame) -> DataFrame:
    """Per current row, its weighted contribution to each published total."""
    return current.select(
        "shipmt_id",
        "mode",
        weighted_value().alias("weighted_value"),
        weighted_tons().alias("weighted_tons"),
        weighted_ton_miles().alias("weighted_ton_miles"),
        weighted_miles().alias("weighted_miles"),
    )


# Mode estimates ------------------------------------------------------------


def _ton_mile_parts() -> list[Column]:
    complete = (
        F.col("wgt_factor").isNotNull()
        & F.col("shipmt_wght").isNotNull()
        & F.col("shipmt_dist_routed").isNotNull()
    )
    return [
        F.sum(F.when(complete, weighted_ton_miles())).alias("ton_miles"),
        F.sum(F.when(complete, weighted_tons())).alias("_haul_tons"),
    ]


def ton_miles_by_mode(current: DataFrame) -> DataFrame:
    """Ton-miles per mode and the average haul (ton-miles per ton moved)."""
    cells = current.groupBy("mode").agg(*_ton_mile_parts(), _tons_sum().alias("total_tons"))
    return cells.select(
        "mode", "ton_miles", "total_tons", ratio("ton_miles", "_haul_tons").alias("avg_haul")
    ).orderBy("mode")


def ton_miles_error_by_commodity(current: DataFrame) -> DataFrame:
    """Ton-miles per commodity code as stored, with their modelled cv (percent) and standard error."""
    ton_miles = F.sum(F.col("wgt_factor") * (F.col("shipmt_wght") / 2000) * F.col("shipmt_dist_routed"))
    cells = current.groupBy("sctg").agg(F.count("shipmt_id").alias("n_records"), ton_miles.alias("ton_miles"))
    with_cv = cells.withColumn("cv_ton_miles", TON_MILES.cv(F.col("n_records")))
    return with_cv.withColumn("se_ton_miles", F.col("ton_miles") * F.col("cv_ton_miles") / 100).orderBy("sctg")


def mode_estimates_with_error(current: DataFrame) -> DataFrame:
    """Each mode estimate with its modelled cv (percent) and standard error."""
    cells = finish_summary(current.groupBy("mode").agg(*summary_parts(), *_ton_mile_parts()))
    cvs = cells.select("*", *error_columns(F.col("n_records"), F.col("avg_miles")))

    def se(measure: str) -> Column:
        return (F.col(measure) * F.col("cv_" + measure.replace("total_", "")) / 100).alias(
            "se_" + measure.replace("total_", "")
        )

    return cvs.select(
        "mode",
        "total_value",
        "cv_value",
        se("total_value"),
        "total_tons",
        "cv_tons",
        se("total_tons"),
        "ton_miles",
        "cv_ton_miles",
        se("ton_miles"),
        "avg_miles",
        "cv_avg_miles",
        se("avg_miles"),
    ).orderBy("mode")


def hazmat_tons_by_mode(current: DataFrame) -> DataFrame:
    """Weighted tonnage and value of hazardous shipments per mode and hazard class."""
    return hazardous(current).groupBy("mode", "hazmat").agg(
        F.count("shipmt_id").alias("n_records"),
        _tons_sum().alias("total_tons"),
        _value_sum().alias("total_value"),
    ).orderBy("mode", "hazmat")


def circuity_by_mode(current: DataFrame) -> DataFrame:
    """Routed over great-circle miles, weighted, per mode; counts routes shorter than the crow flies."""
    used = current.where(
        F.col("wgt_factor").isNotNull()
        & F.col("shipmt_dist_routed").isNotNull()
        & F.col("shipmt_dist_gc").isNotNull()
        & (F.col("shipmt_dist_gc") > 0)
    )
    return used.groupBy("mode").agg(
        F.count(F.lit(1)).alias("n_used"),
        ratio(F.sum(weighted_miles()), F.sum(F.col("wgt_factor") * F.col("shipmt_dist_gc"))).alias(
            "circuity"
        ),
        F.count(F.when(F.col("shipmt_dist_routed") < F.col("shipmt_dist_gc"), 1)).alias("short_routes"),
    ).orderBy("mode")


def quarter_by_mode_pivot(current: DataFrame) -> DataFrame:
    """Weighted value per mode with one column per quarter and the year total.

    Written as conditional sums rather than ``pivot`` so the four quarter
    columns are fixed and one aggregate computes them all.
    """
    quarters = [
        F.sum(F.when(F.col("quarter") == q, weighted_value())).alias(f"q{q}_value") for q in (1, 2, 3, 4)
    ]
    year = F.sum(F.when(F.col("quarter").isin(1, 2, 3, 4), weighted_value())).alias("year_value")
    return current.groupBy("mode").agg(*quarters, year).orderBy("mode")


def quarterly_trend_by_mode(current: DataFrame) -> DataFrame:
    """Weighted value per mode and quarter with the change from the quarter before."""
    cells = current.groupBy("mode", "quarter").agg(_zero_if_null(_value_sum()).alias("total_value"))
    by_mode = Window.partitionBy("mode").orderBy("quarter")
    previous_q = F.lag("quarter").over(by_mode)
    previous_v = F.lag("total_value").over(by_mode)
    prev = F.when(previous_q == F.col("quarter") - 1, previous_v)
    out = cells.withColumn("prev_value", prev)
    return out.withColumn(
        "change_ratio", F.when(F.col("prev_value") != 0, F.col("total_value") / F.col("prev_value") - 1)
    ).orderBy("mode", "quarter")


def export_value_by_country_and_mode(current: DataFrame) -> DataFrame:
    return exports(current).groupBy("export_cntry", "mode").agg(
        F.count("shipmt_id").alias("n_records"),
        _value_sum().alias("total_value"),
        _tons_sum().alias("total_tons"),
    ).orderBy("export_cntry", "mode")


def mode_commodity_rollup(current: DataFrame) -> DataFrame:
    """Value by (mode, commodity) with per-mode subtotals and a grand total.

    ``rollup`` expands each row into its three levels *before* the partial
    aggregate, so the shuffle still carries only aggregated cells.
    ``grouping_id`` tells a subtotal's NULL apart from a NULL commodity code.
    """
    cells = current.rollup("mode", "sctg").agg(
        F.count("shipmt_id").alias("n_records"),
        _value_sum().alias("total_value"),
        F.grouping_id().alias("_level"),
    )
    level = (
        F.when(F.col("_level") == 0, "mode_sctg").when(F.col("_level") == 1, "mode").otherwise("all")
    )
    return cells.select(level.alias("level"), "mode", "sctg", "n_records", "total_value").orderBy(
        "level", "mode", "sctg"
    )


# Commodity estimates -----------------------------------------------------


def value_per_ton_by_commodity(current: DataFrame) -> DataFrame:
    complete = current.where(
        F.col("wgt_factor").isNotNull() & F.col("shipmt_value").isNotNull() & F.col("shipmt_wght").isNotNull()
    )
    cells = complete.groupBy("sctg").agg(_value_sum().alias("total_value"), _tons_sum().alias("total_tons"))
    return cells.withColumn("value_per_ton", ratio("total_value", "total_tons")).orderBy("sctg")


def temperature_controlled_share(current: DataFrame) -> DataFrame:
    controlled = clean_flag("temp_cntl_yn") == "Y"
    cells = current.groupBy("sctg").agg(
        _zero_if_null(F.sum("wgt_factor")).alias("total_shipments"),
        _zero_if_null(F.sum(F.when(controlled, F.col("wgt_factor")))).alias("controlled_shipments"),
    )
    return cells.withColumn(
        "controlled_share", ratio("controlled_shipments", "total_shipments")
    ).orderBy("sctg")


def mode_share_by_commodity(current: DataFrame) -> DataFrame:
    cells = (
        current.where(F.col("sctg").isNotNull())
        .groupBy("sctg", "mode")
        .agg(_zero_if_null(_value_sum()).alias("total_value"))
    )
    commodity_total = F.sum("total_value").over(Window.partitionBy("sctg"))
    return cells.withColumn("value_share", ratio(F.col("total_value"), commodity_total)).orderBy(
        "sctg", "mode"
    )


def industry_commodity_matrix(current: DataFrame) -> DataFrame:
    return current.groupBy("naics", "sctg").agg(
        F.count("shipmt_id").alias("n_records"),
        _value_sum().alias("total_value"),
        _tons_sum().alias("total_tons"),
    )


def industry_summary(current: DataFrame, industry_codes: DataFrame) -> DataFrame:
    """Summary per industry label (codes sharing a label merge; unmatched codes drop)."""
    parts = current.groupBy("naics").agg(*summary_parts())
    lookup = industry_codes.select("naics", F.col("description").alias("industry_name"))
    merged = parts.join(lookup, "naics").groupBy("industry_name").agg(*merged_parts())
    return finish_summary(merged).select("industry_name", *SUMMARY_COLUMNS).orderBy("industry_name")


# Distance ------------------------------------------------------------------

# Lower bounds (miles, inclusive) of the routed-distance bands; the last is open.
DISTANCE_BANDS = [0, 50, 100, 250, 500, 750, 1000, 1500, 2000]


def distance_band(column: str = "shipmt_dist_routed", bounds: list[int] = DISTANCE_BANDS) -> tuple[Column, Column]:
    """(lower, upper) bound of the band holding ``column``; NULL distance gives NULL bounds."""
    lower = F.lit(None).cast("int")
    upper = F.lit(None).cast("int")
    for i, bound in enumerate(bounds):
        nxt = bounds[i + 1] if i + 1 < len(bounds) else None
        inside = F.col(column) >= bound
        lower = F.when(inside, F.lit(bound)).otherwise(lower)
        upper = F.when(inside, F.lit(nxt).cast("int")).otherwise(upper)
    return lower.alias("band_lower"), upper.alias("band_upper")


def distance_band_summary(current: DataFrame) -> DataFrame:
    lower, upper = distance_band()
    return current.groupBy(lower, upper).agg(
        F.count("shipmt_id").alias("n_records"),
        F.sum("wgt_factor").alias("total_shipments"),
        _value_sum().alias("total_value"),
        _tons_sum().alias("total_tons"),
    ).orderBy("band_lower")


# Geography -----------------------------------------------------------------


def state_flow_matrix(current: DataFrame) -> DataFrame:
    return current.groupBy("orig_state", "dest_state").agg(
        F.count("shipmt_id").alias("n_records"),
        _value_sum().alias("total_value"),
        _tons_sum().alias("total_tons"),
    )


def area_flow_matrix(current: DataFrame) -> DataFrame:
    return current.groupBy("orig_cfs_area", "dest_cfs_area").agg(
        F.count("shipmt_id").alias("n_records"),
        _value_sum().alias("total_value"),
        _tons_sum().alias("total_tons"),
    )


def _interstate(current: DataFrame) -> DataFrame:
    return current.where((F.col("orig_state") != 0) & (F.col("orig_state") != F.col("dest_state")))


def top_corridors_by_value(current: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` interstate state pairs by weighted value (a top-k report)."""
    pairs = _interstate(current).groupBy("orig_state", "dest_state").agg(
        _value_sum().alias("total_value"), _tons_sum().alias("total_tons")
    )
    order = [F.col("total_value").desc_nulls_last(), F.col("orig_state"), F.col("dest_state")]
    best = pairs.orderBy(*order).limit(top)
    ranked = best.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank_no", "orig_state", "dest_state", "total_value", "total_tons").orderBy("rank_no")


def state_net_flow(current: DataFrame) -> DataFrame:
    """Tons shipped out of and into each state across state lines, and the balance."""
    pairs = _interstate(current).groupBy("orig_state", "dest_state").agg(_tons_sum().alias("tons"))
    legs = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("orig_state").alias("state"), F.col("tons").alias("out_t"), F.lit(None).cast("double").alias("in_t")),
                F.struct(F.col("dest_state").alias("state"), F.lit(None).cast("double").alias("out_t"), F.col("tons").alias("in_t")),
            )
        ).alias("leg")
    ).select("leg.*")
    flows = legs.groupBy("state").agg(
        _zero_if_null(F.sum("out_t")).alias("outbound_tons"),
        _zero_if_null(F.sum("in_t")).alias("inbound_tons"),
    )
    return flows.withColumn("net_tons", F.col("inbound_tons") - F.col("outbound_tons")).orderBy("state")


def small_cell_suppression(current: DataFrame, min_records: int = 3) -> DataFrame:
    """State-to-state value table with cells on fewer than ``min_records`` records withheld."""
    cells = current.groupBy("orig_state", "dest_state").agg(
        F.count("shipmt_id").alias("n_records"), _value_sum().alias("_value")
    )
    suppressed = F.col("n_records") < min_records
    return cells.select(
        "orig_state",
        "dest_state",
        "n_records",
        suppressed.alias("suppressed"),
        F.when(~suppressed, F.col("_value")).alias("total_value"),
    )


def intrastate_share_by_state(current: DataFrame) -> DataFrame:
    cells = current.where(F.col("orig_state") != 0).groupBy("orig_state").agg(
        _value_sum().alias("total_value"),
        _zero_if_null(F.sum(F.when(F.col("dest_state") == F.col("orig_state"), weighted_value()))).alias(
            "within_value"
        ),
    )
    return cells.withColumn("within_share", ratio("within_value", "total_value")).orderBy("orig_state")


def export_share_by_origin_state(current: DataFrame) -> DataFrame:
    exported = clean_flag("export_yn") == "Y"
    cells = current.where(F.col("orig_state") != 0).groupBy("orig_state").agg(
        _zero_if_null(_value_sum()).alias("total_value"),
        _zero_if_null(F.sum(F.when(exported, weighted_value()))).alias("export_value"),
    )
    return cells.withColumn("export_share", ratio("export_value", "total_value")).orderBy("orig_state")


def top_commodities_by_origin(current: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` commodity codes by weighted value from each origin state."""
    cells = (
        current.where(F.col("sctg").isNotNull())
        .groupBy("orig_state", "sctg")
        .agg(_zero_if_null(_value_sum()).alias("total_value"))
    )
    rank = F.row_number().over(
        Window.partitionBy("orig_state").orderBy(F.col("total_value").desc(), F.col("sctg"))
    )
    ranked = cells.withColumn("rank_no", rank).where(F.col("rank_no") <= top)
    return ranked.select("orig_state", "rank_no", "sctg", "total_value").orderBy("orig_state", "rank_no")


def origin_area_summary(current: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Summary per origin survey area, labelled where the code table knows the area."""
    cells = summarize(current, ["orig_cfs_area"])
    lookup = area_codes.select(
        F.col("cfs_area").alias("orig_cfs_area"), F.col("description").alias("area_name"), "ma_type"
    )
    return cells.join(lookup, "orig_cfs_area", "left").select(
        "orig_cfs_area", "area_name", "ma_type", *SUMMARY_COLUMNS
    ).orderBy("orig_cfs_area")


def metro_type_summary(current: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Summary per origin area type (metro, other metro, rest of state)."""
    parts = current.groupBy("orig_cfs_area").agg(*summary_parts())
    lookup = area_codes.select(F.col("cfs_area").alias("orig_cfs_area"), "ma_type")
    merged = parts.join(lookup, "orig_cfs_area").groupBy("ma_type").agg(*merged_parts())
    return finish_summary(merged).select("ma_type", *SUMMARY_COLUMNS).orderBy("ma_type")


# Data quality ----------------------------------------------------------------


def suppression_summary(current: DataFrame) -> DataFrame:
    """Share of sample and weight carrying withheld, range or missing codes, per column.

    One global aggregate of conditional counts and sums (partial per task,
    a single tiny final row), unpivoted to one row per category.
    """
    categories = [
        ("orig_state", "withheld", F.col("orig_state") == 0),
        ("orig_cfs_area", "withheld", withheld_area("orig_cfs_area")),
        ("mode", "withheld", F.col("mode") == 0),
        ("sctg", "withheld", F.col("sctg") == "00"),
        ("sctg", "range", F.col("sctg").contains("-")),
        ("sctg", "missing", F.col("sctg").isNull()),
    ]
    aggs = [F.sum("wgt_factor").alias("_all_weight")]
    for i, (_, _, cond) in enumerate(categories):
        aggs.append(F.count(F.when(cond, 1)).alias(f"_n{i}"))
        aggs.append(F.sum(F.when(cond, F.col("wgt_factor"))).alias(f"_w{i}"))
    totals = current.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.lit(category).alias("category"),
                    F.col(f"_n{i}").alias("n_rows"),
                    ratio(_zero_if_null(F.col(f"_w{i}")), F.col("_all_weight")).alias("weight_share"),
                )
                for i, (column, category, _) in enumerate(categories)
            ]
        )
    )
    return totals.select(rows.alias("r")).select("r.*").where(F.col("n_rows") > 0)


def code_coverage_audit(
    current: DataFrame,
    state_codes: DataFrame,
    area_codes: DataFrame,
    industry_codes: DataFrame,
    commodity_codes: DataFrame,
    mode_codes: DataFrame,
) -> DataFrame:
    """Shipment code values with no row in their code table, with rows and weight.

    Each row is unpivoted to its seven (column, code) pairs inside the map
    task and immediately partially aggregated, so only distinct codes per
    task are shuffled. The aggregated codes are then anti-joined with the
    code table keys.
    """
    checked = ["orig_state", "dest_state", "orig_cfs_area", "dest_cfs_area", "naics", "sctg", "mode"]
    pairs = current.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("code")) for c in checked])
        ).alias("p"),
        "wgt_factor",
    ).select("p.column_name", "p.code", "wgt_factor")
    codes = pairs.groupBy("column_name", "code").agg(
        F.count(F.lit(1)).alias("n_rows"), _zero_if_null(F.sum("wgt_factor")).alias("total_weight")
    )
    match_key = F.when(
        F.col("column_name") == "sctg", commodity_number("code").cast("string")
    ).otherwise(F.col("code"))
    codes = codes.withColumn("_match", match_key)

    def keys(table: DataFrame, key: str, columns: list[str]) -> DataFrame:
        column_names = F.explode(F.array(*[F.lit(c) for c in columns]))
        return table.select(column_names.alias("column_name"), F.col(key).cast("string").alias("_match"))

    known = (
        keys(state_codes, "code", ["orig_state", "dest_state"])
        .unionByName(keys(area_codes, "cfs_area", ["orig_cfs_area", "dest_cfs_area"]))
        .unionByName(keys(industry_codes, "naics", ["naics"]))
        .unionByName(keys(commodity_codes, "sctg", ["sctg"]))
        .unionByName(keys(mode_codes, "mode_code", ["mode"]))
    )
    missing = codes.join(known, ["column_name", "_match"], "left_anti")
    return missing.select("column_name", "code", "n_rows", "total_weight").orderBy("column_name", "code")


# Landing and revisions ---------------------------------------------------------

# End of each 2012 shipping quarter (start of the next one), 00:00 UTC.
QUARTER_ENDS = {
    1: dt.datetime(2012, 4, 1, tzinfo=UTC),
    2: dt.datetime(2012, 7, 1, tzinfo=UTC),
    3: dt.datetime(2012, 10, 1, tzinfo=UTC),
    4: dt.datetime(2013, 1, 1, tzinfo=UTC),
}
BOOKS_CLOSE_AFTER = dt.timedelta(days=90)


def quarter_close(quarter: str = "quarter", after: dt.timedelta = BOOKS_CLOSE_AFTER) -> Column:
    """Moment the quarter's books close: its end plus ``after`` (NULL for other quarters)."""
    close = F.lit(None).cast("timestamp")
    for q, end in sorted(QUARTER_ENDS.items(), reverse=True):
        close = F.when(F.col(quarter) == q, F.lit(end + after)).otherwise(close)
    return close


def late_arrivals_by_quarter(shipments: DataFrame) -> DataFrame:
    """Landed rows per shipping quarter and how many landed after the books closed."""
    late = F.col("loaded_at") > quarter_close()
    cells = shipments.groupBy("quarter").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(late, 1)).alias("n_late")
    )
    return cells.withColumn("late_share", ratio("n_late", "n_rows")).orderBy("quarter")


def repeated_batch_files(shipments: DataFrame) -> DataFrame:
    """Landing files holding rows that arrived more than once."""
    copies = shipments.groupBy(*shipments.columns).agg(F.count(F.lit(1)).alias("_copies"))
    files = copies.groupBy("src_file").agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
    )
    return files.withColumn("n_extra", F.col("n_rows") - F.col("n_distinct_rows")).where(
        F.col("n_extra") > 0
    ).orderBy("src_file")


def revision_impact_by_mode(shipments: DataFrame) -> DataFrame:
    """Weighted value and tons per mode over first versus current versions."""
    distinct = shipments.where(F.col("shipmt_id").isNotNull()).dropDuplicates()
    span = distinct.groupBy("shipmt_id").agg(
        F.min("loaded_at").alias("_first_at"), F.max("loaded_at").alias("_last_at")
    )
    versions = distinct.join(span, "shipmt_id")
    is_first = F.col("loaded_at") == F.col("_first_at")
    is_current = F.col("loaded_at") == F.col("_last_at")
    revised = F.col("_first_at") < F.col("_last_at")
    cells = versions.where(is_first | is_current).groupBy("mode").agg(
        _zero_if_null(F.sum(F.when(is_first, weighted_value()))).alias("first_value"),
        _zero_if_null(F.sum(F.when(is_current, weighted_value()))).alias("current_value"),
        _zero_if_null(F.sum(F.when(is_first, weighted_tons()))).alias("first_tons"),
        _zero_if_null(F.sum(F.when(is_current, weighted_tons()))).alias("current_tons"),
        F.count(F.when(is_current & revised, 1)).alias("n_revised"),
    )
    return cells.orderBy("mode")


def describe_schema(table: DataFrame) -> DataFrame:
    """Column name, 1-based position, simple type name and nullability of a loaded table."""
    spark = table.sparkSession
    rows = [
        (f.name.lower(), i + 1, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(table.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "column_name string, position int, data_type string, nullable boolean"
    )


def labelled_reports(shipments: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """The mode, commodity and origin reports in one table; every row of ``shipments`` counts.

    ``codes`` has ``mode_codes``, ``commodity_codes`` and ``state_codes``. Codes
    are reported as stored, with a NULL label where the code table has none.
    """
    weight = F.col("wgt_factor")
    measures = [
        F.count("shipmt_id").alias("n_records"),
        F.sum(weight * F.col("shipmt_value")).alias("total_value"),
        (F.sum(weight * F.col("shipmt_wght")) / 2000).alias("total_tons"),
        F.try_divide(F.sum(weight * F.col("shipmt_dist_routed")), F.sum(weight)).alias("avg_miles"),
    ]
    out = None
    for report, column, table, code, label in (
        ("mode", "mode", "mode_codes", "mode_code", "description"),
        ("commodity", "sctg", "commodity_codes", "sctg", "description"),
        ("origin", "orig_state", "state_codes", "code", "state"),
    ):
        cells = shipments.groupBy(F.col(column).cast("string").alias("code")).agg(*measures)
        labels = codes[table].select(F.col(code).alias("_code"), F.col(label).alias("label"))
        one = cells.join(labels, F.col("code").try_cast("int") == F.col("_code"), "left").select(
            F.lit(report).alias("report"), "code", "label", "n_records", "total_value", "total_tons", "avg_miles"
        )
        out = one if out is None else out.unionByName(one)
    return out.orderBy("report", "code")
