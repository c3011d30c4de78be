"""The corpus operators applied to whole tables of a dataset folder.

Each function takes the session and the folder and returns one row per
document (or per finding), with digests and counts in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightstats.llm import byte_bpe, jaccard_join, katz_model, language_id, line_templates, mixing, phrases, quality_rules, site_quality, url_rules

#: What is decided about whole parts of the web: host, path and whether pages there are blocked.
SITE_RULES = {"net/": True, "example.net/en/": False, "example.com/de/": True, "org/fr/": False}
#: Words that name unwanted sites.
UNWANTED = [
    "^casino^", "^poker^", "^bets^", "^betting^", "^pills^", "^viagra^", "^porn^", "^xxx^", "^torrent^", "^warez^",
    "||adult-", "||*-adult.", "||spam-", "||*-spam.", "||ads-", "||ads.", "||*-ads.",
]


def bound_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python by megabytes: ten thousand long ones at once can fill an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def key_remainder(key: str, divisor: int) -> Column:
    """A fixed split of documents: CRC-32 of the key's text, modulo ``divisor``."""
    return F.crc32(F.col(key).cast("string")) % divisor


def rank_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary in the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    ranks = byte_bpe.load_ranks(spark, rank_file())
    ids = F.col("ids")
    return byte_bpe.encode(documents(spark, folder), ranks).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        byte_bpe.ids_sha256(ids).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded(ids, ranks), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs, held_out = documents(spark, folder), key_remainder("doc_id", 3) == 1
    dictionaries = language_id.fit_dictionaries(docs.where(~held_out))
    guess = docs.select("doc_id", held_out.alias("held_out"), language_id.guessed(F.col("text"), dictionaries).alias("guess"))
    return guess.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score", "guess.rejected")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of documents whose sets of three-word n-grams are at least 90% alike."""
    return jaccard_join.linked_documents(documents(spark, folder), width=3, percent=90)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources weighted 5, 2, 1 in turn takes."""
    found = mixing.repetitions(documents(spark, folder))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes all quality rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality_rules.judged(documents(spark, folder), measures=measures)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select("doc_id", *measures, failed.alias("base_failed"), "kept")


def site_scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, from its text and its source and language."""
    return site_quality.scored_documents(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(documents(spark, folder))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, from a model of six sevenths of them."""
    docs, held_out = documents(spark, folder), key_remainder("doc_id", 7) == 2
    found = katz_model.scored_texts(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is blocked: by the rule of its site, or else by words that name unwanted sites."""
    bound_batches(spark)
    sites = [url_rules.Rule(f"||{site}", blocks, rank=1) for site, blocks in SITE_RULES.items()]
    found = url_rules.judged(spark.read.parquet(f"{folder}/pages.parquet"), sites + [url_rules.Rule(p) for p in UNWANTED])
    site = F.when(F.col("rank") == 1, F.substring("pattern", 3, 1 << 30))
    return found.select("page_id", "host", "path", site.alias("rule"), F.when(F.col("blocked"), "block").otherwise("allow").alias("verdict"), "pattern")


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,000 phrases of each language whose words stand together more often than their parts suggest."""
    found = phrases.collocations(documents(spark, folder), least_count=10, most_phrases=2000)
    return found.withColumnsRenamed({"n": "a", "left": "l", "right": "r", "total": "n"})
