"""Stratified simple random sampling without replacement, exact and distributed.

Each row gets a uniform key from a hash of its identity and a seed, so a
retried task draws the same keys. The ``k`` smallest keys of a stratum form a
simple random sample of size ``min(k, N)``. Rather than sorting a whole
stratum (a hot stratum would sit in one task), rows are first thinned with a
per-stratum threshold chosen so that far more than ``k`` rows survive in
expectation; only the survivors are ranked. A stratum that, against the
odds, keeps fewer than ``min(k, N)`` survivors is ranked in full by a second
branch, so the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightstats.operators.lookups import small_table

HASH_SCALE = float(2**63)


def uniform_key(columns: list[str], seed: int) -> Column:
    """A deterministic uniform number in [0, 1) from the row's columns and a seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return (F.abs(h.cast("double")) / F.lit(HASH_SCALE)).alias("_u")


def stratified_sample(
    rows: DataFrame, stratum: str, k: int, key_columns: list[str], seed: int = 7
) -> DataFrame:
    """``min(k, N)`` rows per stratum, every subset of that size equally likely.

    ``key_columns`` tell rows apart: rows that agree in all of them would be
    drawn or skipped together. Rows with a NULL stratum form a stratum. Adds
    ``_stratum_size`` (N) to the sampled rows.
    """
    keyed = rows.withColumn("_u", uniform_key(key_columns, seed))
    sizes = keyed.groupBy(F.col(stratum).alias("_s")).agg(F.count(F.lit(1)).alias("_stratum_size"))
    # Expected survivors: 3k + 50 (or all rows of small strata).
    threshold = F.least(F.lit(1.0), F.lit(3.0 * k + 50.0) / F.col("_stratum_size"))
    sizes = small_table(sizes.withColumn("_t", threshold))
    thinned = keyed.join(sizes, F.col(stratum).eqNullSafe(F.col("_s"))).where(F.col("_u") < F.col("_t"))
    kept = thinned.groupBy(F.col("_s").alias("_k")).agg(F.count(F.lit(1)).alias("_kept"))
    needed = F.least(F.lit(k), F.col("_stratum_size"))
    short = sizes.join(kept, F.col("_s").eqNullSafe(F.col("_k")), "left").where(F.coalesce("_kept", F.lit(0)) < needed)
    short = small_table(short.select(F.col("_s"), "_stratum_size", F.lit(2.0).alias("_t")))
    full = keyed.join(short, F.col(stratum).eqNullSafe(F.col("_s")))
    enough = thinned.join(short.select(F.col("_s").alias("_k")), F.col("_s").eqNullSafe(F.col("_k")), "left_anti")
    rank = F.row_number().over(Window.partitionBy(stratum).orderBy("_u", *key_columns))
    return enough.unionByName(full).withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank", "_u", "_t", "_s")
