"""Phrase counts and scores against plain versions. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from freightstats.llm import count_automaton, phrases
from freightstats.llm.queries import language_phrases
from tests.conftest import dataset

ODD = [None, "", " ", ".", "a", "A b", "a\x0bb", "a\xa0b c", "É é É é", "x" * 300_000 + " a b", "a, b. a b\ta b\n"]


def plain(rows, least, most):
    """What the operator returns, by counting in one process."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = tuple(re.findall("[^ \t]+", piece))
            totals[lang or "und"] += len(words)
            own.update(words[k : k + size] for size in (1, 2, 3) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        often = [p for p, n in f.items() if len(p) > 1 and n >= least]
        for p in often:
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * f[q] >= 50 * f[p] for q in often):
                continue
            cuts = [(1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, n, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -n, left, right, totals[lang], -score))
    return sorted(out)


def draw_rows():
    draw = random.Random(8)
    words = ["the", "of", "New", "york", "city", "a", "É", "漢字", "x-1", "big", "apple", "of the"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(draw.randint(0, 80)))
    rows = [(text(), draw.choice(["en", "en", "de", None, "und"])) for _ in range(400)]
    return rows + [(t, lang) for t in ODD for lang in ("en", None)] + [("same words in one long line again " * 500, "en")]


@pytest.mark.parametrize("range_bytes, shard_words", [(16 << 20, 1_900_000), (3000, 1000)])
def test_phrases_match_a_plain_count(spark, monkeypatch, range_bytes, shard_words):
    rows = draw_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(3)
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(phrases.count_phrases, "__defaults__", (range_bytes,))
    found = phrases.collocations(docs, least_count=5, most_phrases=40)
    assert found.columns == ["lang", "rank", "phrase", "n", "left", "right", "total", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, 5, 40)


def test_no_texts_have_no_phrases(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(docs).count() == 0


def test_parts_of_an_automaton_add_up_to_it():
    draw = np.random.default_rng(4)
    words = draw.integers(1, 40, 5000).astype(np.uint64)
    joined = np.r_[draw.random(4999) < 0.9, False]

    def counts(automaton):
        pair, third, weight = automaton.phrases()
        names = np.r_[0, automaton.symbols]
        return Counter({(automaton.symbols[automaton.first[p]], automaton.symbols[automaton.second[p]], names[t]): w for p, t, w in zip(pair, third, weight)})

    want = Counter()
    for k in np.flatnonzero(joined):
        want[words[k], words[k + 1], words[k + 2] if joined[k + 1] else 0] += 1
    whole, single = count_automaton.from_words(words, joined, len(words))
    assert counts(whole) == want and single.sum() == len(words)
    assert len(whole.arcs) - 1 < len(whole.first), "phrases that go on alike share a state"
    halves = [count_automaton.from_words(words[:2502], joined[:2502], 2500)[0], count_automaton.from_words(words[2500:], joined[2500:], 2500)[0]]
    assert counts(count_automaton.union(halves)) == want
    pieces = dict(count_automaton.cut(whole, 7))
    assert len(pieces) == 7 and sum((counts(p) for p in pieces.values()), Counter()) == want


def test_phrases_of_a_dataset(spark):
    found = language_phrases(spark, dataset("sf0.001"))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    rows = spark.read.parquet(dataset("sf0.001") + "/documents.parquet").select("text", "lang").collect()
    want = plain(rows, 10, 2000)
    assert want and sorted(tuple(r) for r in found.collect()) == want
