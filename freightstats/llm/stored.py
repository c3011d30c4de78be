"""Tables that a job writes for its own use."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from freightstats.session import run_folder


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession):
    """Queries that end within delete their shuffle files at once; for those whose results are written and read again."""
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)


def stored(table: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """The table written to a new folder in the session's shared folder, and read from there.

    Later steps do not repeat its work, a lost executor takes nothing with it,
    and Spark plans joins by the size that the table really has.
    """
    folder = run_folder(table.sparkSession, name)
    with short_lived_shuffles(table.sparkSession):
        table.write.parquet(folder, compression=compression)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


@contextmanager
def passing(table: DataFrame, name: str, compression: str | None = None) -> Iterator[DataFrame]:
    """As :func:`stored`, but the new folder is deleted at the end. What is made of the table within must be stored by then."""
    folder = run_folder(table.sparkSession, name)
    with short_lived_shuffles(table.sparkSession):
        table.write.parquet(folder, compression=compression)
    yield table.sparkSession.read.schema(table.schema).parquet(folder)
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
