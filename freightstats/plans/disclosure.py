"""Tables that can be published without giving away what single shippers sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightstats.functions.measures import weighted_value
from freightstats.operators.suppression import complementary_cells
from freightstats.session import run_folder

#: The choice of cells looks at the whole table of states at once; codes beyond any list of states are an error.
MOST_CELLS = 200_000
ENDS = ["orig_state", "dest_state"]


def complementary_cell_suppression(current: DataFrame, min_records: int = 3) -> DataFrame:
    """State-to-state value with totals, in which no withheld value can be worked out from the others.

    Cells on fewer than ``min_records`` records are ``sensitive``. Further cells
    are withheld only where needed, those of low value first. A NULL state marks
    a total; shipments whose own state is NULL count under the withheld code 0.
    The sums are taken over all shipments in one pass; only the few thousand
    cells of the finished table take part in the choice.
    """
    spark, folder = current.sparkSession, run_folder(current.sparkSession, "state-cells")
    rows = current.select(*(F.coalesce(end, F.lit(0)).alias(end) for end in ENDS), "shipmt_id", weighted_value().alias("value"))
    cells = rows.cube(*ENDS).agg(F.count("shipmt_id").alias("n_records"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"), F.count("*").alias("n_rows"))
    # An empty table still has a grand total, over no rows.
    cells.where("n_rows > 0").withColumn("sensitive", F.col("n_records") < min_records).drop("n_rows").write.parquet(folder)
    cells = spark.read.parquet(folder)
    listed = cells.select(*ENDS, "value", "sensitive").limit(MOST_CELLS + 1).collect()
    if len(listed) > MOST_CELLS:
        raise ValueError(f"more than {MOST_CELLS} pairs of states")
    costs = {(r.orig_state, r.dest_state): abs(r.value) for r in listed}
    further = complementary_cells(costs, {(r.orig_state, r.dest_state) for r in listed if r.sensitive})
    chosen = spark.createDataFrame(sorted(further, key=str), "_orig int, _dest int").withColumn("further", F.lit(True))
    same = F.col("orig_state").eqNullSafe(F.col("_orig")) & F.col("dest_state").eqNullSafe(F.col("_dest"))
    withheld = F.col("sensitive") | F.col("further").isNotNull()
    return cells.join(F.broadcast(chosen), same, "left").select(
        *ENDS, "n_records", "sensitive", withheld.alias("withheld"), F.when(~withheld, F.col("value")).alias("total_value")
    )
