"""Mix a corpus so that its sources reach target weights.

Token counts are summed per source, a repetition rate (target size over
source size) follows for each source, and every document is emitted
``floor(rate)`` times plus once more with a probability equal to the rate's
fraction. The draw comes from a hash of the document's key and a seed, so a
rerun, a retried task or another partitioning gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightstats.llm.words import WORD

DRAWS = 1 << 53


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, source: str, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code point order with NULL last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def capped_targets(totals: DataFrame, most_repeats: float) -> DataFrame:
    """Share the sum of ``source_size`` among sources by ``weight``; adds ``target``.

    No target exceeds ``most_repeats`` times its source's size; what is left
    over goes to the other sources by weight until none is above. Going
    through the sources by the level (size per unit of weight) at which each
    is full, the highest level reached is the one that all others share.
    """
    full_at = F.col("source_size") * most_repeats / F.col("weight")
    order = Window.orderBy("_full_at", "source_size", "weight")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.col("source_size") * most_repeats).over(earlier), F.lit(0.0))
    return (
        totals.withColumn("_full_at", full_at)
        .withColumn("_level", left / F.sum("weight").over(later))
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(F.col("source_size") * most_repeats, F.col("weight") * F.col("_level")).cast("double"))
        .drop("_full_at", "_level")
    )


def _with_copies(
    docs: DataFrame, key: str, text: str, source: str, weights: tuple[float, ...], most_repeats: float, seed: int
) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with what ``repetitions`` describes."""
    sized = docs.select(F.struct("*").alias("row"), F.col(source).alias("_source"), word_count(F.col(text)).alias("size"))
    totals = sized.groupBy("_source").agg(F.sum("size").alias("source_size"))
    targets = capped_targets(cycled_weights(totals, "_source", weights), most_repeats).withColumnRenamed("_source", "_of")
    rate = F.coalesce(F.least(F.try_divide("target", "source_size"), F.lit(most_repeats)), F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("row").getField(key)), F.lit(DRAWS)) / F.lit(float(DRAWS))
    copies = F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)
    return sized.join(targets, F.col("_source").eqNullSafe(F.col("_of"))).withColumn("copies", copies.cast("long"))


def repetitions(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0), most_repeats: float = 3.0, seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: the key, ``size`` (words),
    ``source_size``, ``target`` (both of its source) and ``copies``. Sources
    get ``weights`` in turn. NULL is a source of its own; a NULL text has size
    0. A source without words has target 0 and its documents no copies. Rows
    that repeat a key share its draw. An empty table gives an empty result;
    other columns of ``docs`` play no part.

    Only per-source totals are shuffled. Their join back to the documents is
    null-safe; Spark broadcasts them after measuring that they are small and
    otherwise splits the rows of a large source over tasks.
    """
    found = _with_copies(docs, key, text, source, weights, most_repeats, seed)
    return found.select(F.col("row").getField(key).alias(key), "size", "source_size", "target", "copies")


def mix(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0), most_repeats: float = 3.0, seed: int = 17,
) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, all columns kept, each as often as ``repetitions`` says."""
    found = _with_copies(docs, key, text, source, weights, most_repeats, seed)
    return found.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
