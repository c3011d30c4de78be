"""The bigram model against counts and probabilities worked out one token at a time."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from freightstats.llm import katz_model


def tokens(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", folded), None]


def invented_texts(seed, n):
    """Made-up sentences over a small skewed vocabulary."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(60)]
    return [" ".join(draw.choices(words, [1 / (k + 1) for k in range(60)], k=draw.randint(0, 40))) for _ in range(n)]


def scored(spark, rows, train, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    return katz_model.scored_texts(docs, docs.where(train), **options).collect()


@pytest.mark.parametrize("most_words", [10, 60_000])
def test_counts_and_scores_match_a_plain_model(spark, most_words):
    texts = [*invented_texts(3, 150), None, "", "W1 new word É", "a\tb\x0bc"]
    rows = list(enumerate(texts))
    training = [t for k, t in rows if k % 5]
    found = {r.doc_id: r for r in scored(spark, rows, "doc_id % 5 <> 0", most_words=most_words, part_tokens=500)}

    count = collections.Counter(w for t in training for w in tokens(t))
    total, types = sum(count.values()), len(count)
    for doc, text in rows:
        own = tokens(text)
        got = found[doc]
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(own), sum(w in count for w in own), total)
        assert got.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + types + 1)) for w in own))

    bigrams = collections.defaultdict(collections.Counter)
    for text in training:
        for before, word in zip(["<s>", *tokens(text)], tokens(text)):
            bigrams[before][word] += 1
    factors = katz_model.good_turing(collections.Counter(n for c in bigrams.values() for n in c.values()))
    unigram = {w: n / (total + 1) for w, n in count.items()}

    def probability(before, word):
        seen = bigrams.get(before, {})
        kept = {w: n * factors[min(n, 6)] for w, n in seen.items()}
        size = sum(seen.values()) + (sum(kept.values()) >= sum(seen.values()))
        if word in seen:
            return kept[word] / size
        weight = (1 - sum(kept.values()) / size) / (1 - sum(unigram[w] for w in seen)) if seen else 1
        return weight * unigram.get(word, 1 / (total + 1))

    for doc, text in rows:
        own = [w if w in count else "new" for w in tokens(text)]
        want = sum(math.log10(probability(b, w)) for b, w in zip(["<s>", *own], own))
        assert found[doc].score == pytest.approx(want)


def test_every_context_sums_to_one(spark):
    draw = np.random.default_rng(1)
    count = draw.integers(20, 1000, 50)
    tokens = int(count.sum())
    factors = katz_model.good_turing({1: 500, 2: 200, 3: 110, 4: 70, 5: 50, 6: 40})
    assert all(0 < f < 1 for f in factors[1:-1])
    rows = []
    for _ in range(50):
        word = draw.choice(50, draw.integers(1, 51), replace=False)
        n = draw.integers(1, 20, len(word))
        rows.append((int(n.sum()), float(katz_model.discounted(n, factors).sum()), int(count[word].sum())))
    contexts = spark.createDataFrame(rows, "n long, kept double, seen long")
    total, weight = katz_model.context_weights(F.col("n"), F.col("kept"), F.col("seen"), F.lit(tokens))
    for r in contexts.select("*", total.alias("total"), weight.alias("weight")).collect():
        assert r.kept / r.total + r.weight * (tokens + 1 - r.seen) / (tokens + 1) == pytest.approx(1)


def test_repeated_rows_empty_tables_and_no_training(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "a")]
    found = sorted((r.n_tokens, round(r.score, 6)) for r in scored(spark, rows, "true"))
    assert len(found) == 4 and found[2] == found[3]
    assert scored(spark, [], "true") == []
    assert [r.n_known for r in scored(spark, [(1, "a b")], "false")] == [0]


def test_blobs_of_many_rows_are_read_at_once():
    values = np.arange(10, dtype=np.int64) << 40
    blobs = katz_model._blobs(values, np.array([0, 3, 3, 7]))
    assert [len(b.as_py()) for b in blobs] == [24, 0, 32, 24]
    assert katz_model._starts(blobs, np.int64).tolist() == [0, 3, 3, 7]
    assert katz_model._values(blobs.slice(1, 2), np.int64).tolist() == values[3:7].tolist()
    assert katz_model._values(pa.chunked_array([blobs.slice(2), blobs.slice(1, 1), blobs.slice(0, 1)]), np.int64).tolist() == [*values[3:], *values[:3]]
    assert katz_model._values(blobs.slice(1, 1), np.int64).tolist() == []
