"""Readers for the staged Parquet tables.

A dataset folder holds one Parquet file or directory per table
(``<folder>/<table>.parquet``). Readers always pass the explicit schema from
:mod:`freightstats.schemas`, so column pruning and filter pushdown reach the
Parquet scan and no inference pass runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from freightstats import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one staged table with its fixed schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shipments")


@dataclass(frozen=True)
class Dataset:
    """The shipment fact table with its five code tables and calibration margins."""

    shipments: DataFrame
    area_codes: DataFrame
    mode_codes: DataFrame
    industry_codes: DataFrame
    commodity_codes: DataFrame
    state_codes: DataFrame
    calibration_margins: DataFrame | None = None

    def with_shipments(self, shipments: DataFrame) -> "Dataset":
        return Dataset(
            shipments,
            self.area_codes,
            self.mode_codes,
            self.industry_codes,
            self.commodity_codes,
            self.state_codes,
            self.calibration_margins,
        )


def load_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Open every table of a dataset folder lazily (no data is read here)."""
    return Dataset(
        shipments=read_shipments(spark, folder),
        area_codes=read_table(spark, folder, "area_codes"),
        mode_codes=read_table(spark, folder, "mode_codes"),
        industry_codes=read_table(spark, folder, "industry_codes"),
        commodity_codes=read_table(spark, folder, "commodity_codes"),
        state_codes=read_table(spark, folder, "state_codes"),
        calibration_margins=_optional(spark, folder, "calibration_margins"),
    )


def _optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    from freightstats.sources.staging import path_exists

    path = table_path(folder, name)
    return read_table(spark, folder, name) if path_exists(spark, path) else None


def register_views(dataset: Dataset, prefix: str = "") -> list[str]:
    """Name the tables as temporary views so that SQL can query them."""
    names = []
    for name in (
        "shipments",
        "area_codes",
        "mode_codes",
        "industry_codes",
        "commodity_codes",
        "state_codes",
        "calibration_margins",
    ):
        df = getattr(dataset, name)
        if df is not None:
            df.createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
    return names
