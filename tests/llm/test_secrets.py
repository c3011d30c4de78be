"""The secret scan against a plain search, and on inputs without anything to learn. All credentials are made up for the tests."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from freightstats.llm import secrets

NAMES = "(?i:secret|token|passw|passphrase|pwd|key|auth|credential|bearer)"


def plain(text):
    """Candidates of one text, found word by word."""
    words = re.split("[\x20\x09-\x0d]+", text) if text is not None else []
    out = []
    for k, word in enumerate(words):
        before = " ".join(words[max(k - 2, 0) : k])
        assigned = word and (re.search(rf"{NAMES}[^=:]*[=:]+[^=:]", word) or re.search(rf"{NAMES}[^\s=:]*\s?[=:]+>?$|[=:]\s?(?i:bearer)$", before))
        if assigned or len(word) >= 12 and re.search("[0-9]", word):
            bare = re.sub("^[^A-Za-z0-9]+|[^A-Za-z0-9=]+$", "", word)
            out.append((k, bare or word, before, words[k + 1] if k + 1 < len(words) else ""))
    return out


def docs_of(spark, texts):
    return spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, source string").repartition(3)


def test_candidates_match_a_plain_search(spark):
    draw = random.Random(6)
    parts = ["password", "=", ":", "token=", "a1b2c3d4e5f6", '"x9y8z7w6v5u4"', "key:abc", "Bearer", "word", "\n", "", "%%&!", "API_KEY", "=>", "é1234567890123"]
    texts = [None, "", " ", "password =", "= x"] + [" ".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(200)]
    found = {}
    for r in secrets.candidates(docs_of(spark, texts)).collect():
        found.setdefault(r.doc_id, []).append((r.at, r.candidate, r.before, r.after))
    assert {k: sorted(v) for k, v in found.items()} == {k: plain(t) for k, t in enumerate(texts) if plain(t)}


def test_long_texts_take_no_longer_than_their_length(spark):
    start = time.perf_counter()
    found = secrets.candidates(docs_of(spark, ["some plain words and 123456789012 " * 40_000]))
    assert found.count() == 40_000 and time.perf_counter() - start < 60


@pytest.mark.parametrize("texts", [[], ["nothing to see"], ["id 1234567890123 and 9876543210987"] * 3])
def test_without_known_secrets_nothing_is_one(spark, texts):
    found = secrets.find_secrets(docs_of(spark, texts), lambda c: c.withColumn("is_secret", F.lit(False)))
    assert {"doc_id", "candidate", "score", "is_secret"} <= set(found.columns)
    assert [r for r in found.collect() if r.is_secret] == []
