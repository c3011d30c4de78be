"""Decoding shipment codes with their code tables.

Code tables are small and fixed (tens to a few hundred rows), but a
broadcast is only safe behind a proven bound, so :func:`bounded_broadcast`
counts at most ``max_rows + 1`` rows of the table before hinting it. A table
over the bound is joined without the hint and Spark falls back to a shuffled
join.

Reports that group by a label never join the fact rows at all: they
aggregate by code first (a few dozen rows leave each map task), decode that
tiny result and merge codes that share a label (see ``plans.reports``).
Only row-level output such as :func:`enrich` joins every fact row, and it does
so with broadcast hash joins: no shuffle of the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightstats.functions.text import commodity_number

# Largest code table that is shipped whole to every task.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(table)`` when it has at most ``max_rows`` rows, else ``table``."""
    size = table.limit(max_rows + 1).count()
    return F.broadcast(table) if size <= max_rows else table


def small_table(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """An aggregated table, computed once and broadcast when it has at most ``max_rows`` rows.

    Fact rows that join it on a code with few values then stay where they are
    instead of meeting in one task per code. A larger table is returned as it is.
    """
    rows = table.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return table
    return F.broadcast(table.sparkSession.createDataFrame(rows, table.schema))


def decode(
    rows: DataFrame,
    codes: DataFrame,
    on: Column | str,
    key: str,
    label: str,
    alias: str,
    how: str = "inner",
    broadcast: bool = True,
) -> DataFrame:
    """Add one label column by an equi-join of ``on`` to ``codes[key]``.

    ``how='inner'`` drops rows without a code table row (as the published
    tables do); ``how='left'`` keeps them with a NULL label.
    """
    on_col = F.col(on) if isinstance(on, str) else on
    tag = f"_{alias}_key"
    lookup = codes.select(F.col(key).alias(tag), F.col(label).alias(alias))
    if broadcast:
        lookup = bounded_broadcast(lookup)
    return rows.join(lookup, on_col == F.col(tag), how).drop(tag)


# Output order of the enriched table: the twenty survey columns with each
# code's label right after it.
ENRICHED_COLUMNS = [
    "shipmt_id",
    "orig_state",
    "orig_state_name",
    "orig_ma",
    "orig_cfs_area",
    "orig_area_name",
    "dest_state",
    "dest_state_name",
    "dest_ma",
    "dest_cfs_area",
    "dest_area_name",
    "naics",
    "industry_name",
    "quarter",
    "sctg",
    "commodity_name",
    "mode",
    "mode_name",
    "shipmt_value",
    "shipmt_wght",
    "shipmt_dist_gc",
    "shipmt_dist_routed",
    "temp_cntl_yn",
    "export_yn",
    "export_cntry",
    "hazmat",
    "wgt_factor",
]


def enrich(
    rows: DataFrame,
    state_codes: DataFrame,
    area_codes: DataFrame,
    industry_codes: DataFrame,
    commodity_codes: DataFrame,
    mode_codes: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Decode all seven shipment codes; the state and area tables play two roles each.

    With ``how='inner'`` a row missing any match is dropped; ``how='left'``
    keeps every row.
    """
    out = rows
    out = decode(out, state_codes, "orig_state", "code", "state", "orig_state_name", how)
    out = decode(out, state_codes, "dest_state", "code", "state", "dest_state_name", how)
    out = decode(out, area_codes, "orig_cfs_area", "cfs_area", "description", "orig_area_name", how)
    out = decode(out, area_codes, "dest_cfs_area", "cfs_area", "description", "dest_area_name", how)
    out = decode(out, industry_codes, "naics", "naics", "description", "industry_name", how)
    out = decode(out, commodity_codes, commodity_number(), "sctg", "description", "commodity_name", how)
    out = decode(out, mode_codes, "mode", "mode_code", "description", "mode_name", how)
    return out.select(*ENRICHED_COLUMNS)
