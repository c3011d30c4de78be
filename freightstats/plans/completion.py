"""Estimates that fill in what is not known yet: late files, and commodities known only by a range."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightstats.functions.measures import weighted_tons, weighted_value
from freightstats.functions.text import commodity_number
from freightstats.operators.current import current_rows
from freightstats.session import run_folder

SURVEY_YEAR = 2012
PERIOD = dt.timedelta(days=30)
#: Commodity codes that stand for no commodity: withheld and unknown.
NO_COMMODITY = (0, 99)


def quarter_end(quarter: int) -> dt.datetime:
    return dt.datetime(SURVEY_YEAR + quarter // 4, quarter % 4 * 3 + 1, 1, tzinfo=dt.timezone.utc)


def growth_factors(landed: dict[tuple[int, int], float], ages: dict[int, int]) -> dict[int, float]:
    """By how much each quarter still grows, from how older quarters grew at the same age.

    ``landed`` has the value per quarter and delay in periods; ``ages`` has the
    periods since each quarter's end.
    """
    def by_then(quarter: int, periods: int) -> float:
        return math.fsum(value for (q, delay), value in landed.items() if q == quarter and delay < periods)

    def step(age: int) -> float:
        older = [q for q in ages if ages[q] > age]
        before = math.fsum(by_then(q, age) for q in older)
        return math.fsum(by_then(q, age + 1) for q in older) / before if before else 1.0

    return {q: math.prod(step(k) for k in range(age, max(ages.values()))) for q, age in ages.items()}


def project_quarter_totals(shipments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Value per mode and quarter as landed by ``as_of``, and as expected once late files are in.

    A shipment's delay is the time from its quarter's end to its first landing, in
    whole periods of 30 days; later corrections change its value, not its delay.
    """
    spark, folder = shipments.sparkSession, run_folder(shipments.sparkSession, "landed-by-delay")
    ages = {q: max((as_of - quarter_end(q)) // PERIOD, 0) for q in range(1, 5)}
    rows = current_rows(shipments.where((F.col("loaded_at") <= F.lit(as_of)) & F.col("quarter").between(1, 4)), first_landed="_first")
    per_quarter = lambda values: F.element_at(F.array(*(F.lit(values[q]) for q in range(1, 5))), F.col("quarter").cast("int"))
    seconds = F.unix_timestamp("_first") - per_quarter({q: int(quarter_end(q).timestamp()) for q in ages})
    delay = F.floor(F.greatest(seconds, F.lit(0)) / int(PERIOD.total_seconds())).cast("int")
    rows.groupBy("mode", "quarter", delay.alias("delay")).agg(F.coalesce(F.sum(weighted_value()), F.lit(0.0)).alias("value")).write.parquet(folder)
    cells = spark.read.parquet(folder)
    # At most one row per quarter and period up to the date returns to the driver.
    landed = cells.where(F.col("delay") < max(ages.values())).groupBy("quarter", "delay").agg(F.sum("value").alias("value")).collect()
    growth = growth_factors({(r.quarter, r.delay): r.value for r in landed}, ages)
    in_time = F.when(F.col("delay") < per_quarter(ages), F.col("value"))
    totals = cells.groupBy("mode", "quarter").agg(F.coalesce(F.sum(in_time), F.lit(0.0)).alias("landed_value"))
    return totals.withColumn("projected_value", F.col("landed_value") * per_quarter(growth))


def complete_commodity_totals(current: DataFrame, commodity_codes: DataFrame) -> DataFrame:
    """Value and tons per commodity, including shipments whose commodity is a range of codes or unknown.

    Such a shipment is divided among the commodities it may be as its industry's
    other shipments are; where the industry has none of them, as all shipments
    are; and evenly where nobody ships them. All shipments of one industry and
    one commodity text are divided alike, so only their sums take part.
    """
    spark, folder = current.sparkSession, run_folder(current.sparkSession, "industry-commodities")
    sums = [F.coalesce(F.sum(measure), F.lit(0.0)).alias(name) for name, measure in (("value", weighted_value()), ("tons", weighted_tons()))]
    current.groupBy("naics", "sctg").agg(*sums).write.parquet(folder)
    cells = spark.read.parquet(folder).withColumn("code", commodity_number())
    codes = commodity_codes.where(~F.col("sctg").isin(*NO_COMMODITY)).select(F.col("sctg").alias("code"), F.col("description").alias("commodity_name"))
    direct = cells.join(codes, "code", "left_semi").groupBy("naics", "code").agg(F.sum("value").alias("value"), F.sum("tons").alias("tons"))
    overall = direct.groupBy("code").agg(F.sum("value").alias("direct_value"), F.sum("tons").alias("direct_tons"))
    overall = codes.join(overall, "code", "left").fillna(0.0, ["direct_value", "direct_tons"])

    listed = F.broadcast(codes.agg(F.collect_set("code").alias("known")))
    low, high = (F.expr(f"try_cast(regexp_extract(sctg, '^\\\\s*([0-9]+)-([0-9]+)\\\\s*$', {k}) AS INT)") for k in (1, 2))
    fitting = F.filter("known", lambda code: code.between(F.col("low"), F.col("high")))
    open_cells = cells.join(codes, "code", "left_anti").crossJoin(listed).withColumns({"low": low, "high": high}).withColumn("fitting", fitting)
    possible = F.when(F.size("fitting") > 0, F.col("fitting")).otherwise(F.col("known"))
    parts = open_cells.select("naics", "sctg", "value", "tons", F.explode(possible).alias("code"))
    own = direct.select(F.col("naics").alias("_naics"), F.col("code").alias("_code"), F.col("value").alias("own_value"), F.col("tons").alias("own_tons"))
    parts = parts.join(own, F.col("naics").eqNullSafe(F.col("_naics")) & (F.col("code") == F.col("_code")), "left").join(overall, "code")
    cell = Window.partitionBy("naics", "sctg")

    def part(measure: str):
        shares = [F.try_divide(F.col(c), F.nullif(F.sum(c).over(cell), F.lit(0.0))) for c in (f"own_{measure}", f"direct_{measure}")]
        in_industry = F.coalesce(F.sum(f"own_{measure}").over(cell), F.lit(0.0)) != 0
        return F.col(measure) * F.when(in_industry, F.coalesce(shares[0], F.lit(0.0))).otherwise(F.coalesce(shares[1], 1 / F.count("*").over(cell)))

    spread = parts.select("code", part("value").alias("value"), part("tons").alias("tons")).groupBy("code").agg(F.sum("value").alias("value"), F.sum("tons").alias("tons"))
    total = [(F.col(f"direct_{m}") + F.coalesce(m, F.lit(0.0))).alias(f"total_{m}") for m in ("value", "tons")]
    return overall.join(spread, "code", "left").select(F.col("code").alias("sctg"), "commodity_name", "direct_value", "direct_tons", *total)
