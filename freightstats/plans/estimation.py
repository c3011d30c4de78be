"""Distribution estimates, sketches and sampling-error estimates over current rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightstats.functions.error_models import PUBLISHED_LOG_BASE, TON_MILES, TONS, VALUE
from freightstats.functions.measures import ratio, weighted_miles, weighted_value
from freightstats.operators.lookups import small_table
from freightstats.operators.quantiles import weighted_quantiles
from freightstats.operators.sampling import stratified_sample

# Quantiles ---------------------------------------------------------------------


def approx_value_quantiles_by_mode(current: DataFrame) -> DataFrame:
    """Weighted median, 90th and 99th percentile of shipment value per mode.

    Computed exactly (which the approximate form allows) with a distributed
    prefix sum, so a hot mode is spread over many tasks.
    """
    used = current.where(F.col("shipmt_value").isNotNull() & (F.col("wgt_factor") > 0))
    q = weighted_quantiles(
        used, ["mode"], "shipmt_value", "wgt_factor", {"p50_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}
    )
    return q.select("mode", "p50_value", "p90_value", "p99_value").orderBy("mode")


def weighted_median_distance_by_commodity(current: DataFrame) -> DataFrame:
    used = current.where(F.col("shipmt_dist_routed").isNotNull() & (F.col("wgt_factor") > 0))
    q = weighted_quantiles(used, ["sctg"], "shipmt_dist_routed", "wgt_factor", {"median_miles": 0.5})
    return q.select("sctg", "total_weight", "median_miles").orderBy("sctg")


def value_outliers_by_commodity(current: DataFrame, factor: float = 100.0) -> DataFrame:
    """Rows whose dollars per pound lie beyond ``factor`` times their commodity's median either way."""
    used = current.where(
        F.col("shipmt_value").isNotNull() & (F.col("shipmt_wght") > 0) & F.col("sctg").isNotNull()
    ).withColumn("unit_value", F.col("shipmt_value") / F.col("shipmt_wght"))
    medians = weighted_quantiles(used, ["sctg"], "unit_value", F.lit(1.0), {"group_median": 0.5})
    flagged = used.join(small_table(medians.select("sctg", "group_median")), "sctg").where(
        (F.col("unit_value") > F.lit(factor) * F.col("group_median"))
        | (F.col("unit_value") < F.col("group_median") / F.lit(factor))
    )
    return flagged.select("shipmt_id", "sctg", "unit_value", "group_median")


# Sketches ----------------------------------------------------------------------


def approx_distinct_routes_by_commodity(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct origin-destination area pairs per commodity code (HyperLogLog++ sketch).

    Sketches merge map-side, so only one small sketch per commodity per task
    is shuffled; the 1% relative standard deviation keeps the count well
    within 5% of the exact number.
    """
    route = F.concat_ws("\u0001", F.col("orig_cfs_area"), F.col("dest_cfs_area"))
    has_route = F.col("orig_cfs_area").isNotNull() & F.col("dest_cfs_area").isNotNull()
    return (
        current.where(F.col("sctg").isNotNull())
        .groupBy("sctg")
        .agg(F.approx_count_distinct(F.when(has_route, route), rsd).alias("approx_routes"))
        .orderBy("sctg")
    )


def heavy_hitter_origin_areas(current: DataFrame, share: float = 0.01) -> DataFrame:
    """Origin areas holding at least ``share`` of all current rows, with their row counts.

    Area codes form a bounded domain, so an exact partial+final count per
    area is as cheap as a sketch and its counts are exact.
    """
    per_area = current.groupBy("orig_cfs_area").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = current.agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_area.crossJoin(total)
        .where(F.col("approx_rows") >= F.lit(share) * F.col("_n"))
        .select("orig_cfs_area", "approx_rows")
        .orderBy(F.col("approx_rows").desc(), "orig_cfs_area")
    )


# Sampling ----------------------------------------------------------------------


def stratified_sample_by_mode(current: DataFrame, per_mode: int = 100, seed: int = 7) -> DataFrame:
    """Simple random sample of up to ``per_mode`` shipments per mode with draw-adjusted weights."""
    population = current.where(F.col("shipmt_id").isNotNull() & F.col("wgt_factor").isNotNull())
    drawn = stratified_sample(population, "mode", per_mode, population.columns, seed)
    n = F.col("_stratum_size")
    return drawn.select(
        "shipmt_id",
        "mode",
        "wgt_factor",
        (F.col("wgt_factor") * n / F.least(F.lit(per_mode), n)).alias("sample_weight"),
    )


# Sampling error ----------------------------------------------------------------

RANDOM_GROUPS = 10


def _random_group_sums(measure: Column, groups: int, name: str = "") -> list[Column]:
    """A measure's full total and each random group's total scaled up by ``groups``."""
    g = F.pmod(F.col("shipmt_id"), F.lit(groups))
    parts = [F.coalesce(F.sum(F.when(g == i, measure)), F.lit(0.0)) for i in range(groups)]
    scaled = [(F.lit(float(groups)) * part).alias(f"{name}_t{i}") for i, part in enumerate(parts)]
    return [F.coalesce(F.sum(measure), F.lit(0.0)).alias(f"{name}_total"), *scaled]


def _random_group_variance(groups: int, name: str = "") -> Column:
    ts = [F.col(f"{name}_t{i}") for i in range(groups)]
    mean = sum(ts, F.lit(0.0)) / F.lit(float(groups))
    return sum([(t - mean) * (t - mean) for t in ts], F.lit(0.0)) / F.lit(float(groups * (groups - 1)))


def random_group_variance_by_mode(current: DataFrame, groups: int = RANDOM_GROUPS) -> DataFrame:
    """Direct standard error of total value per mode from fixed random groups of the sample.

    The group of a shipment is ``shipmt_id mod groups``; each group's total
    scaled by ``groups`` is an estimate of the full total, and their spread
    gives the variance. One aggregate computes all groups at once.
    """
    cells = current.where(F.col("shipmt_id").isNotNull()).groupBy("mode").agg(*_random_group_sums(weighted_value(), groups))
    var = _random_group_variance(groups)
    out = cells.select(
        "mode", F.col("_total").alias("total_value"), F.sqrt(var).alias("se_value")
    )
    return out.withColumn(
        "cv_value", F.when(F.col("total_value") != 0, F.lit(100.0) * F.col("se_value") / F.col("total_value"))
    ).orderBy("mode")


# Poisson(1) cumulative probabilities P(X <= k) for k = 0..7.
POISSON_ONE_CDF = [0.36787944, 0.73575888, 0.91969860, 0.98101184, 0.99634015, 0.99940582, 0.99991676, 0.99998975]


def poisson_one(u: Column) -> Column:
    """Inverse-CDF draw from Poisson(1) for a uniform ``u``."""
    draw = F.lit(8)
    for k in reversed(range(len(POISSON_ONE_CDF))):
        draw = F.when(u < POISSON_ONE_CDF[k], F.lit(k)).otherwise(draw)
    return draw


def bootstrap_intervals_by_mode(
    current: DataFrame, replicates: int = 100, level: float = 0.95, seed: int = 11
) -> DataFrame:
    """Percentile bootstrap intervals for total value and mean miles per mode.

    Poisson bootstrap: in replicate ``b`` each shipment is drawn
    Poisson(1) times, from a hash of (seed, b, row), so replicates need no
    shuffle of rows and a retried task draws the same counts. Each row fans
    out to its replicates inside the map task and is partially aggregated
    to (mode, replicate) cells right away.
    """
    ident = [F.col(c) for c in ("shipmt_id", "loaded_at", "src_file", "shipmt_value", "wgt_factor")]
    b = F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("_b")
    rows = current.select(
        "mode",
        weighted_value().alias("_wv"),
        weighted_miles().alias("_wm"),
        F.col("wgt_factor").alias("_w"),
        F.xxhash64(*ident).alias("_row"),
    ).select("*", b)
    u = F.abs(F.xxhash64(F.lit(seed), F.col("_b"), F.col("_row")).cast("double")) / F.lit(float(2**63))
    rows = rows.withColumn("_k", poisson_one(u))
    reps = rows.groupBy("mode", "_b").agg(
        F.sum(F.col("_k") * F.col("_wv")).alias("_value"),
        ratio(F.sum(F.col("_k") * F.col("_wm")), F.sum(F.col("_k") * F.col("_w"))).alias("_miles"),
    )
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    intervals = reps.groupBy("mode").agg(
        F.percentile("_value", lo).alias("value_low"),
        F.percentile("_value", hi).alias("value_high"),
        F.percentile("_miles", lo).alias("avg_miles_low"),
        F.percentile("_miles", hi).alias("avg_miles_high"),
        F.count(F.lit(1)).alias("replicates"),
    )
    point = current.groupBy("mode").agg(
        F.sum(weighted_value()).alias("total_value"),
        ratio(F.sum(weighted_miles()), F.sum("wgt_factor")).alias("avg_miles"),
    )
    return point.join(intervals, "mode").select(
        "mode", "total_value", "value_low", "value_high", "avg_miles", "avg_miles_low", "avg_miles_high", "replicates"
    ).orderBy("mode")


def refit_error_model(current: DataFrame, groups: int = RANDOM_GROUPS) -> DataFrame:
    """Refit the curves ``log cv = a + b L + c L^2`` (L = log n) from direct estimates.

    Domains are all observed (mode, origin state) and (commodity, origin
    state) cells. For each domain and measure the random-group standard error
    of the total gives a direct cv. Least squares over all domains with a cv
    above zero, each weighted by its number of records, gives new
    coefficients, reported next to the published ones. One pass over the
    shipments sums all measures; the driver solves a 3x3 system for each.
    """
    tons = F.col("wgt_factor") * F.col("shipmt_wght") / F.lit(2000.0)
    ton_miles = tons * F.col("shipmt_dist_routed")
    measures = {"value": (weighted_value(), VALUE), "tons": (tons, TONS), "ton_miles": (ton_miles, TON_MILES)}
    sums = [part for name, (measure, _) in measures.items() for part in _random_group_sums(measure, groups, name)]
    domains = [["mode", "orig_state"], ["sctg", "orig_state"]]
    cells = current.where(F.col("shipmt_id").isNotNull()).groupingSets(domains, "mode", "sctg", "orig_state")
    points = cells.agg(F.count(F.lit(1)).cast("double").alias("_n"), *sums).select(
        "_n",
        F.log(PUBLISHED_LOG_BASE, F.col("_n")).alias("x"),
        *[
            F.log(PUBLISHED_LOG_BASE, ratio(F.lit(100.0) * F.sqrt(_random_group_variance(groups, name)), F.col(f"{name}_total"))).alias(name)
            for name in measures
        ],
    )
    moments = points.agg(
        *[F.count(name).alias(f"{name}_domains") for name in measures],
        *[F.sum(F.when(F.col(name).isNotNull(), F.col("_n") * F.pow("x", F.lit(k)))).alias(f"{name}_x{k}") for name in measures for k in range(5)],
        *[F.sum(F.col("_n") * F.pow("x", F.lit(k)) * F.col(name)).alias(f"{name}_y{k}") for name in measures for k in range(3)],
    ).first()
    out = []
    for name, (_, published) in measures.items():
        fitted = _weighted_quadratic(moments[f"{name}_domains"], [moments[f"{name}_x{k}"] for k in range(5)], [moments[f"{name}_y{k}"] for k in range(3)])
        out.append((name, moments[f"{name}_domains"], *fitted, published.intercept, published.slope, published.curvature))
    return current.sparkSession.createDataFrame(
        out,
        "measure string, domains long, intercept double, slope double, curvature double, "
        "published_intercept double, published_slope double, published_curvature double",
    )


def _weighted_quadratic(points: int, x: list[float], y: list[float]) -> tuple[float | None, float | None, float | None]:
    """Coefficients from the weighted sums of x^0..x^4 and of y, xy, x^2 y; NULL where they are not determined."""
    if points < 3:
        return None, None, None
    try:
        return tuple(float(v) for v in np.linalg.solve([x[k : k + 3] for k in range(3)], y))
    except np.linalg.LinAlgError:
        return None, None, None
