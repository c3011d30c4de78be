"""Current rows, the schema as stored, quantiles of a NULL group, and reports from CSV files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightstats import jobs
from freightstats.operators.current import current_rows
from freightstats.operators.quantiles import weighted_quantiles
from freightstats.sources.csv import read_shipments_csv
from tests.fixtures import NINE, code_tables, landed, shipments_df


def test_rows_without_a_landing_time_are_current(spark):
    rows = shipments_df(spark, landed(NINE, at=None))
    assert current_rows(rows).count() == len(NINE)


def test_current_rows_scan_the_table_once(spark, scratch):
    shipments_df(spark, landed(NINE)).write.parquet(f"{scratch}/shipments.parquet")
    plan = jobs.mode_summary(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_current_rows_are_dealt_out_once_and_without_unused_columns(spark, scratch):
    shipments_df(spark, landed(NINE)).write.parquet(f"{scratch}/shipments.parquet")
    plan = jobs.mode_summary(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    # Once by shipment and once by mode; the tasks that read the table keep no table of distinct rows.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "keys=[shipmt_id" not in plan


def test_rows_that_differ_in_which_value_is_missing_are_no_copies(spark):
    row = shipments_df(spark, landed(NINE)).limit(1)
    number = F.lit(5).cast("int")
    one = row.withColumn("shipmt_dist_gc", number).withColumn("shipmt_dist_routed", F.lit(None).cast("int"))
    other = row.withColumn("shipmt_dist_gc", F.lit(None).cast("int")).withColumn("shipmt_dist_routed", number)
    assert current_rows(one.union(other).union(one)).count() == 2


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_quantiles_keep_the_null_group(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.createDataFrame([(None if k % 3 else "a", k) for k in range(999)], "g string, v int")
        found = weighted_quantiles(rows, ["g"], "v", F.lit(1.0), {"median": 0.5}, partitions=5)
        assert {r.g: r.median for r in found.collect()} == {"a": 498, None: 499}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_described_schema_is_that_of_the_file(spark, scratch):
    spark.range(1).withColumnRenamed("id", "other").write.parquet(f"{scratch}/shipments.parquet")
    assert [r.column_name for r in jobs.describe_shipments_schema(spark, scratch).collect()] == ["other"]


def test_reports_from_files_count_every_line_in_any_column_order(spark, scratch):
    table = shipments_df(spark, landed(NINE, at=dt.datetime(2012, 5, 1))).drop("src_file", "loaded_at")
    table = table.select([F.col(c).alias(c.upper()) for c in reversed(table.columns)])
    table.unionByName(table).write.csv(f"{scratch}/ship.txt", header=True)
    states, _, _, commodities, modes = code_tables(spark)
    files = {"shipments": f"{scratch}/ship.txt"}
    for name, codes in {"state_codes": states, "commodity_codes": commodities, "mode_codes": modes}.items():
        files[name] = f"{scratch}/{name}.csv"
        codes.write.csv(files[name], header=True)
    assert read_shipments_csv(spark, files["shipments"]).where("loaded_at IS NULL OR src_file IS NULL").count() == 0
    found = {(r.report, r.code): r for r in jobs.reports_from_files(spark, files).collect()}
    four = found["mode", "4"]
    assert (four.label, four.n_records, four.total_value) == ("Mode 4", 4, 2 * (10 * 100 + 30 * 200))
    assert found["commodity", "01-05"].label is None and found["origin", "0"].label is None


def test_own_sql_sees_current_and_landed_rows(spark, scratch):
    rows = shipments_df(spark, landed(NINE) * 2)
    rows.write.parquet(f"{scratch}/shipments.parquet")
    for name, table in zip(("state_codes", "area_codes", "industry_codes", "commodity_codes", "mode_codes"), code_tables(spark)):
        table.write.parquet(f"{scratch}/{name}.parquet")
    counts = "SELECT (SELECT count(*) FROM Shipments) AS landed, (SELECT count(*) FROM current_shipments) AS now"
    assert tuple(jobs.sql_over_views(spark, scratch, counts).first()) == (18, 9)
    assert jobs.sql_over_views(spark, scratch).count() > 0
