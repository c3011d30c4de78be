"""The current version of the landed shipment rows.

Shipment files land in batches; a batch file can land twice (exact copies)
and revision files re-send a shipment with changed values. Every estimate is
computed over the *current* rows:

* exact repeat rows count once;
* for each non-NULL ``shipmt_id`` only the rows carrying its latest
  ``loaded_at`` remain (distinct rows tied at that moment all remain);
* rows with a NULL ``shipmt_id`` cannot be matched to a revision and stay.

Plan shape, chosen for very large inputs:

1. Every row gets a 128-bit fingerprint of all its columns. From there on Spark
   carries only the fingerprint and the columns that the caller uses.
2. One shuffle deals the rows by ``shipmt_id``. Sorted by landing time and
   fingerprint, the latest version comes first and copies stand side by side,
   so one pass finds both. The sort spills to disk where memory is short; no
   task keeps a table of the distinct rows it has seen.
3. Rows with a NULL id share that plan, so the table is scanned once, but are
   spread over tasks by their fingerprint instead of meeting in one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fingerprint(columns: list[str]) -> Column:
    """128 bits that tell rows apart by all of ``columns``.

    Spark's hash skips NULLs, so which columns are NULL is hashed as well.
    """
    nulls = reduce(Column.bitwiseOR, (F.when(F.col(c).isNull(), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, c in enumerate(columns)))
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(F.lit("b"), nulls, *columns).alias("b"))


def current_rows(shipments: DataFrame, first_landed: str | None = None, row: Column | None = None) -> DataFrame:
    """Exact repeats once; per non-NULL shipmt_id only its latest landing.

    A NULL landing time is earlier than any other; an id that has no other
    keeps its rows. ``first_landed`` names a further column for the time at which
    any version of the shipment first landed. ``row`` is the :func:`fingerprint` of
    rows that were stored with one, in place of all their columns.
    """
    unkeyed = F.col("shipmt_id").isNull()
    rows = shipments.withColumn("_row", fingerprint(shipments.columns) if row is None else row).withColumn("_spread", F.when(unkeyed, F.col("_row.a")))
    versions = Window.partitionBy("shipmt_id", "_spread")
    latest_first = versions.orderBy(F.col("loaded_at").desc_nulls_last(), "_row")
    ranked = rows.select(
        "*",
        F.first("loaded_at").over(latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_latest_at"),
        F.lag("_row").over(latest_first).alias("_before"),
    )
    if first_landed:
        ranked = ranked.withColumn(first_landed, F.min("loaded_at").over(versions))
    is_copy = F.col("_row").eqNullSafe(F.col("_before"))
    is_latest = unkeyed | F.col("loaded_at").eqNullSafe(F.col("_latest_at"))
    return ranked.where(is_latest & ~is_copy).drop("_row", "_spread", "_latest_at", "_before")


def current_as_of(shipments: DataFrame, as_of, row: Column | None = None) -> DataFrame:
    """Current rows as they stood at ``as_of``: only rows landed by then count."""
    landed = shipments.where(F.col("loaded_at") <= F.lit(as_of))
    return current_rows(landed, row=row)
