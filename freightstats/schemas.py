"""Explicit schemas for the shipment fact table and its code tables.

Every reader in the library passes these schemas, so no job pays for schema
inference (a full extra scan on CSV) and type drift in a landed file fails at
read time instead of deep inside a report.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The twenty survey columns of one sampled shipment, in stored order.
SURVEY_FIELDS = [
    StructField("shipmt_id", LongType()),
    StructField("orig_state", IntegerType()),
    StructField("orig_ma", IntegerType()),
    StructField("orig_cfs_area", StringType()),
    StructField("dest_state", IntegerType()),
    StructField("dest_ma", IntegerType()),
    StructField("dest_cfs_area", StringType()),
    StructField("naics", IntegerType()),
    StructField("quarter", IntegerType()),
    StructField("sctg", StringType()),
    StructField("mode", IntegerType()),
    StructField("shipmt_value", LongType()),
    StructField("shipmt_wght", LongType()),
    StructField("shipmt_dist_gc", IntegerType()),
    StructField("shipmt_dist_routed", IntegerType()),
    StructField("temp_cntl_yn", StringType()),
    StructField("export_yn", StringType()),
    StructField("export_cntry", StringType()),
    StructField("hazmat", StringType()),
    StructField("wgt_factor", DoubleType()),
]

# Landing metadata: which file a row arrived in and when that file landed.
ARRIVAL_FIELDS = [
    StructField("src_file", StringType()),
    StructField("loaded_at", TimestampType()),
]

SHIPMENTS = StructType(SURVEY_FIELDS + ARRIVAL_FIELDS)
SURVEY_COLUMNS = [f.name for f in SURVEY_FIELDS]
SHIPMENT_COLUMNS = [f.name for f in SHIPMENTS.fields]

AREA_CODES = StructType(
    [
        StructField("cfs_area", StringType()),
        StructField("ma_code", IntegerType()),
        StructField("state_code", StringType()),
        StructField("ma_type", StringType()),
        StructField("description", StringType()),
    ]
)
MODE_CODES = StructType(
    [StructField("mode_code", IntegerType()), StructField("description", StringType())]
)
INDUSTRY_CODES = StructType(
    [StructField("naics", IntegerType()), StructField("description", StringType())]
)
COMMODITY_CODES = StructType(
    [StructField("sctg", IntegerType()), StructField("description", StringType())]
)
STATE_CODES = StructType(
    [StructField("code", IntegerType()), StructField("state", StringType())]
)
CALIBRATION_MARGINS = StructType(
    [
        StructField("margin", StringType()),
        StructField("code", IntegerType()),
        StructField("target", DoubleType()),
    ]
)

# Code table name -> (schema, key column, label column).
CODE_TABLES = {
    "area_codes": (AREA_CODES, "cfs_area", "description"),
    "mode_codes": (MODE_CODES, "mode_code", "description"),
    "industry_codes": (INDUSTRY_CODES, "naics", "description"),
    "commodity_codes": (COMMODITY_CODES, "sctg", "description"),
    "state_codes": (STATE_CODES, "code", "state"),
}

TABLE_SCHEMAS = {
    "shipments": SHIPMENTS,
    "calibration_margins": CALIBRATION_MARGINS,
    **{name: spec[0] for name, spec in CODE_TABLES.items()},
}

QUARANTINE = StructType(SHIPMENTS.fields + [StructField("reason", StringType())])
REVISED = StructType(SHIPMENTS.fields + [StructField("revised", BooleanType())])
