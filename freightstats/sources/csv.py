"""Reading the survey's delimited files and landing them as Parquet.

The public microdata ships as one CSV-like text file of shipments and five
code table CSVs (UTF-8 with a byte-order mark, CRLF line ends, quoted
labels that keep doubled and trailing blanks and may contain commas).
Columns are found by their header, whatever their order, letter case or
underscores, and cast to fixed types; no inference pass runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from freightstats import schemas
from freightstats.sources.tables import Dataset, table_path


def _plain(header: str) -> str:
    return header.strip("\ufeff ").replace("_", "").lower()


#: Quotes within text are doubled, blanks at its ends belong to it, and only NULL is written without quotes.
DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: What the reader puts for quotes without text between them, which it would otherwise take for NULL.
EMPTY = "\u0001"


def _read(spark: SparkSession, path: str, fields: list[StructField], line_breaks: bool = False) -> DataFrame:
    """The file's text columns under the names and types of ``fields``, and its ``_metadata``.

    With ``line_breaks``, quoted text may hold some; one task then reads each file.
    """
    lines = spark.read.options(**DIALECT, emptyValue=EMPTY, multiLine=line_breaks).csv(path)
    found = {_plain(c): c for c in lines.columns}
    missing = [f.name for f in fields if _plain(f.name) not in found]
    if missing:
        raise ValueError(f"{path} has no column for {', '.join(missing)}")

    def value(field: StructField) -> Column:
        text = F.col(f"`{found[_plain(field.name)]}`")
        empty = F.lit("" if field.dataType.simpleString() == "string" else None)
        return F.when(text == EMPTY, empty).otherwise(text).cast(field.dataType).alias(field.name)

    return lines.select(*map(value, fields), "_metadata")


def read_shipments_csv(spark: SparkSession, path: str) -> DataFrame:
    """The shipment file (any extension) with the twenty survey columns.

    The published file does not say where and when it landed, so ``src_file``
    and ``loaded_at`` are the file's own path and modification time.
    """
    rows = _read(spark, path, schemas.SURVEY_FIELDS)
    landed = {"src_file": F.col("_metadata.file_path"), "loaded_at": F.col("_metadata.file_modification_time")}
    return rows.withColumns(landed).drop("_metadata")


def read_code_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One published code table CSV, renamed and typed like the staged table."""
    return _read(spark, path, schemas.CODE_TABLES[name][0].fields, line_breaks=True).drop("_metadata")


def stage_dataset(dataset: Dataset, target: str, partition_by: dict[str, list[str]] | None = None) -> None:
    """Land every table of a dataset as Parquet under ``target`` (one folder per table)."""
    partition_by = partition_by or {}
    for name in schemas.TABLE_SCHEMAS:
        if getattr(dataset, name) is None:
            continue
        writer = getattr(dataset, name).write.mode("overwrite")
        if partition_by.get(name):
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(table_path(target, name))


def land_files(spark: SparkSession, files: dict[str, str], target: str) -> DataFrame:
    """Land the survey's CSV files (by table name) under ``target`` and describe every column of what landed.

    Landing a file again replaces its table. Returns one row per table and
    column: its type, rows, filled and distinct values, the ``total`` of numbers
    and the ``n_characters`` of text.
    """
    landed = {}
    for name, path in files.items():
        table = read_shipments_csv(spark, path).drop("src_file", "loaded_at") if name == "shipments" else read_code_csv(spark, path, name)
        table.write.mode("overwrite").parquet(table_path(target, name))
        landed[name] = spark.read.schema(table.schema).parquet(table_path(target, name))
    return column_profile(spark, landed) if landed else None


def column_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Counts, distinct values and sums of every column of ``tables`` (by name).

    Equal values are counted together first, so that tasks exchange distinct
    values and not rows. Their counts are then summed for all tables at once.
    """
    fields = [(name, f.name, f.dataType.simpleString()) for name, table in tables.items() for f in table.schema]

    def values(name: str, table: DataFrame) -> DataFrame:
        number = lambda f: (F.lit(None) if f.dataType.simpleString() == "string" else F.col(f.name)).cast("double")
        cell = lambda f: F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"), number(f).alias("number"))
        cells = table.select(F.explode(F.array(*map(cell, table.schema))).alias("cell"))
        return cells.groupBy("cell.column_name", "cell.value", "cell.number").agg(F.count("*").alias("n")).withColumn("table_name", F.lit(name))

    column = ["table_name", "column_name"]
    sums = reduce(DataFrame.unionByName, (values(*item) for item in tables.items())).groupBy(*column).agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n_filled"), F.count("value").alias("n_distinct"),
        F.sum(F.col("number") * F.col("n")).alias("total"), F.sum(F.length("value") * F.col("n")).alias("n_characters"),
    )
    columns = spark.createDataFrame(fields, "table_name string, column_name string, column_type string")
    text, or_none = F.col("column_type") == "string", lambda c: F.coalesce(c, F.lit(0))
    return columns.join(sums, column, "left").select(
        *column, "column_type", *(or_none(F.col(c)).alias(c) for c in ("n_rows", "n_filled", "n_distinct")),
        F.when(~text, or_none(F.col("total"))).alias("total"), F.when(text, or_none(F.col("n_characters"))).alias("n_characters"),
    )
