"""Score documents by their text and by what is known of the site they come from.

A naive Bayes classifier turns a text into evidence for or against quality.
The prior it is weighed against comes from the site: the share of good
documents among the labelled ones of a host, shrunk toward the share of all
hosts, and of a path within the host, shrunk toward the host's. Sites with few
labels thus stay near the level above, and well-known ones speak for themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightstats.llm.words import LOWER, find_words, hash_spans, slices, text_bytes

FEATURES = 1 << 16
BINS, WIDEST = 40, 2.0


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the number of each feature: whole words, word ends, and words said twice in a row."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    word = hash_spans(data, words.starts, words.ends, LOWER)
    end = hash_spans(data, np.maximum(words.starts, words.ends - 3), words.ends, LOWER)
    again = np.r_[False, (word[1:] == word[:-1]) & (np.diff(words.text) == 0)] if len(word) else np.zeros(0, dtype=bool)
    numbers = np.concatenate([word, end ^ np.uint64(1 << 63), np.where(again, np.uint64(1), np.uint64(2))]) % np.uint64(FEATURES)
    return np.tile(words.text, 3), numbers.astype(np.int64)


def fit_weights(labelled: DataFrame) -> np.ndarray:
    """Log-odds of every feature from ``text`` and the boolean ``good``; all rows count.

    Each task sums its rows into two arrays of fixed size, which are then added up.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, FEATURES))
        for batch in slices(batches, "text"):
            good = batch.column("good").to_numpy(zero_copy_only=False).astype(np.int64)
            text, number = features(batch.column("text"))
            seen += np.bincount(good[text] * FEATURES + number, minlength=2 * FEATURES).reshape(2, FEATURES)
        used = np.flatnonzero(seen.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])], names=["feature", "bad", "good"])

    rows = labelled.mapInArrow(count, "feature long, bad double, good double").groupBy("feature").agg(F.sum("bad"), F.sum("good")).collect()
    seen = np.ones((2, FEATURES))
    for feature, bad, good in rows:
        seen[:, feature] += bad, good
    return np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())


def evidence(text: Column, weights: Broadcast) -> Column:
    """Mean log-odds of a text's features; 0 for a text without words."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for batch in slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text"):
            of, number = features(batch.column("text"))
            sums = np.bincount(of, weights=weights.value[number], minlength=batch.num_rows)
            out.append(sums / np.maximum(np.bincount(of, minlength=batch.num_rows), 1))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text)


def _bin(score: Column) -> Column:
    return F.width_bucket(score, F.lit(-WIDEST), F.lit(WIDEST), F.lit(BINS)).cast("int")


def fit_calibration(labelled: DataFrame, weights: Broadcast) -> list[float]:
    """The log-likelihood ratio that each range of evidence stands for, from labelled texts kept out of ``fit_weights``."""
    rows = labelled.groupBy(_bin(evidence(F.col("text"), weights)).alias("bin")).agg(
        F.count_if(F.col("good")).alias("good"), F.count_if(~F.col("good")).alias("bad")
    ).collect()
    seen = np.ones((2, BINS + 2))
    for at, good, bad in rows:
        seen[:, at] += bad, good
    return (np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())).tolist()


def shrunk_shares(labelled: DataFrame, levels: tuple[str, ...]) -> tuple[float, list[DataFrame]]:
    """The share of good documents overall, and per site for each level with its ``share``.

    How strongly a level is drawn to the one above follows from how much its
    sites differ beyond chance (the method of moments for a beta prior).
    """
    n, good = labelled.agg(F.count("*"), F.count_if(F.col("good"))).first()
    overall, out = (good + 1) / (n + 2), []
    for depth in range(1, len(levels) + 1):
        by = [f"_{level}" for level in levels[:depth]]
        sites = labelled.groupBy(*(F.col(level).alias(name) for level, name in zip(levels, by))).agg(F.count("*").alias("n"), F.count_if(F.col("good")).alias("good"))
        chance = overall * (1 - overall)
        spread, inverse = sites.agg(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - overall, 2)) / F.sum("n"), F.count("*") / F.sum("n")).first()
        between = max((spread or 0.0) - chance * (inverse or 0.0), chance / 1000)
        strength = max(chance / between - 1, 1.0)
        above = F.lit(overall)
        if out:
            upper = out[-1].select(*(F.col(c).alias(f"up{c}") for c in by[:-1]), F.col("share").alias("above"))
            same = [F.col(c).eqNullSafe(F.col(f"up{c}")) for c in by[:-1]]
            sites, above = sites.join(upper, same), F.col("above")
        out.append(sites.select(*by, ((F.col("good") + strength * above) / (F.col("n") + strength)).alias("share")))
    return overall, out


def scored_documents(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    levels: tuple[str, ...] = ("source", "lang"), least_score: float = 0.5, most_fitted: int = 20_000,
) -> DataFrame:
    """The probability that each document is good.

    ``labels`` has the key and a label of 0 or 1 for some documents; ``levels``
    name the columns of ``docs`` that hold the host and the path within it.
    Returns one row per row of ``docs``: the key, ``site_share`` (prior),
    ``evidence`` (log-likelihood ratio of the text), ``score`` and ``kept``.
    NULL is a site of its own; a site without labels takes the level above. A
    NULL text is an empty one. Without labels every score follows the prior 1/2.

    The classifier is fitted on about ``most_fitted`` labelled texts, chosen by
    a hash of the key; the shares of the sites count all labels.
    """
    spark = docs.sparkSession
    marked = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("_key")).agg((F.max(label) > 0).alias("good"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), *levels)
    labelled = rows.drop("text").join(marked, F.col("key") == F.col("_key"))
    chosen = F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) < F.lit(int(min(1.0, most_fitted / max(marked.count(), 1)) * (1 << 30)))
    fitted = rows.select("key", "text").join(F.broadcast(marked.where(chosen)), F.col("key") == F.col("_key"))
    half = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(2))
    weights = spark.sparkContext.broadcast(fit_weights(fitted.where(half == 0).select("text", "good")))
    ratios = F.array(*map(F.lit, fit_calibration(fitted.where(half == 1), weights)))

    overall, sites = shrunk_shares(labelled, levels)
    found = rows.select("key", *levels, F.element_at(ratios, _bin(evidence(F.col("text"), weights)) + 1).alias("evidence"))
    share = F.lit(overall)
    for depth, site in enumerate(sites, 1):
        renamed = site.select(*(F.col(f"_{level}").alias(f"_{depth}{level}") for level in levels[:depth]), F.col("share").alias(f"_share{depth}"))
        found = found.join(renamed, [F.col(level).eqNullSafe(F.col(f"_{depth}{level}")) for level in levels[:depth]], "left")
        share = F.coalesce(F.col(f"_share{depth}"), share)
    score = 1 / (1 + F.exp(-(F.log(share / (1 - share)) + F.col("evidence"))))
    return found.select(F.col("key").alias(key), share.alias("site_share"), "evidence", score.alias("score"), (score >= least_score).alias("kept"))
