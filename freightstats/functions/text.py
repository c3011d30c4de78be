"""Small column helpers for codes and flags as received, and for publication text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_flag(column: str | Column) -> Column:
    """A one-letter flag with surrounding blanks removed and upper-cased."""
    col = F.col(column) if isinstance(column, str) else column
    return F.upper(F.trim(col))


def commodity_number(column: str = "sctg") -> Column:
    """The stored commodity text read as a whole number.

    '07' and '7' both read as 7; ranges such as '06-09' and NULL give NULL, so
    they never match a code table row.
    """
    return F.expr(f"try_cast({column} AS INT)")


def whole_number_text(column: str | Column) -> Column:
    """Publication text: rounded half to even, thousands separated by commas.

    Sums differ in their last bits with the order of their terms, which would
    decide about exact halves; rounding to four decimals first takes that away.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.format_number(F.round(col.cast("double"), 4), 0)


def two_decimals_text(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return F.format_number(col.cast("double"), 2)


def withheld_area(column: str) -> Column:
    """Survey area text whose metro part is withheld ('SS-00000')."""
    return F.col(column).endswith("-00000")
