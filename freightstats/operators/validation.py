"""Row validation rules for landed shipment files.

Each rule is a column expression; :func:`rejection_reason` gives the first
rule a row breaks (NULL for a good row), so validation is a single
projection inside the scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightstats.functions.text import clean_flag

# Allowed values of each one-letter flag after trimming and upper-casing.
FLAG_DOMAINS = {
    "temp_cntl_yn": ("Y", "N"),
    "export_yn": ("Y", "N"),
    "export_cntry": ("C", "M", "O", "N"),
    "hazmat": ("P", "H", "N"),
}
FLAG_COLUMNS = list(FLAG_DOMAINS)


def _outside(column: str, allowed: tuple[str, ...]) -> Column:
    value = clean_flag(column)
    return value.isNotNull() & ~value.isin(*allowed)


def rejection_reason() -> Column:
    """The first broken rule, in order: null_id, bad_weight, bad_quarter, bad_flag, export_conflict."""
    bad_flag = None
    for column, allowed in FLAG_DOMAINS.items():
        cond = _outside(column, allowed)
        bad_flag = cond if bad_flag is None else (bad_flag | cond)
    export_yn = clean_flag("export_yn")
    country = clean_flag("export_cntry")
    conflict = ((export_yn == "Y") & (country == "N")) | (
        (export_yn == "N") & country.isin("C", "M", "O")
    )
    return (
        F.when(F.col("shipmt_id").isNull(), "null_id")
        .when(F.col("wgt_factor").isNull() | (F.col("wgt_factor") < 0), "bad_weight")
        .when(~F.col("quarter").between(1, 4) | F.col("quarter").isNull(), "bad_quarter")
        .when(bad_flag, "bad_flag")
        .when(F.coalesce(conflict, F.lit(False)), "export_conflict")
    )


def with_reason(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reason", rejection_reason())


def clean_flags(rows: DataFrame) -> DataFrame:
    """Trim and upper-case the four flags, keeping every other value as received."""
    return rows.withColumns({c: clean_flag(c) for c in FLAG_COLUMNS})


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows with cleaned flags, bad rows as received with their reason)."""
    checked = with_reason(rows)
    good = clean_flags(checked.where(F.col("reason").isNull()).drop("reason"))
    bad = checked.where(F.col("reason").isNotNull())
    return good, bad
