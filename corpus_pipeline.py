"""From raw documents to token ids: the corpus operators in the order a training run needs them.

Each stage takes the session, the documents its predecessor kept and the
dataset folder, and returns a DataFrame. All but the last return the columns of
the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightstats.llm import byte_bpe, exact_dedup, jaccard_join, language_id, mixing
from freightstats.llm.queries import bound_batches, documents, rank_file
from freightstats.session import run_folder


def keep_identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    bound_batches(spark)
    guess = language_id.guessed(F.col("text"), language_id.fit_dictionaries(docs))
    return docs.where(~guess["rejected"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    bound_batches(spark)
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word passages."""
    bound_batches(spark)
    return jaccard_join.drop_similar(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out documents until the sources reach their weights."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document of the mix."""
    bound_batches(spark)
    return byte_bpe.encode(docs, byte_bpe.load_ranks(spark, rank_file()))


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to the session's shared folder and read again."""
    docs, target = documents(spark, folder), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
