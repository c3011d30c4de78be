"""Near-duplicate components against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa

from freightstats.llm import jaccard_join
from freightstats.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


def brute_force(rows):
    sets = [grams(t) for _, t in rows]
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    least = {p: min(rows[i][0] for i in range(len(rows)) if part[i] == p) for p in part}
    return sorted((rows[i][0], len(sets[i]), least[part[i]]) for i in range(len(rows)))


def invented_texts(seed, families=25, copies=12):
    """Made-up texts: families of near copies with a few words changed, plus odd ones."""
    draw = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = [None, "", "  \n", "One", "one", "one two", "ONE two", "one two three", "É é é é", "é é é é", "x " * 500]
    for _ in range(families):
        words = draw.choices(vocabulary, k=draw.choice([3, 9, 12, 20, 35, 80, 200]))
        for _ in range(copies):
            changed = list(words)
            for _ in range(draw.randint(0, 3)):
                changed[draw.randrange(len(changed))] = draw.choice(vocabulary)
            texts.append(draw.choice([" ", "\n", "  "]).join(changed))
    draw.shuffle(texts)
    return list(enumerate(texts))


def components(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    return sorted(tuple(r) for r in jaccard_join.linked_documents(docs, **options).collect())


def test_components_match_all_pairs(spark):
    rows = invented_texts(1)
    assert components(spark, rows) == brute_force(rows)


def test_a_neighbourhood_of_many_blocks_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    rows = invented_texts(2, families=3, copies=60)
    assert components(spark, rows) == brute_force(rows)


def test_similar_sets_always_share_a_signature():
    draw = np.random.default_rng(5)
    counts = draw.integers(0, 9, jaccard_join.BUCKETS)
    for _ in range(400):
        size = int(draw.choice([1, 5, 10, 11, 19, 40, 150, 900]))
        one = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        other = np.unique(np.r_[one[draw.random(len(one)) > 0.05], draw.integers(0, 1 << 63, size // 20, dtype=np.uint64)])
        common = len(np.intersect1d(one, other))
        if 100 * common >= 90 * (len(one) + len(other) - common):
            assert np.intersect1d(jaccard_join.signatures(one, 90, counts), jaccard_join.signatures(other, 90, counts)).size


def test_phrases_shared_by_chance_give_long_texts_no_common_signature():
    draw, counts = np.random.default_rng(3), np.zeros(jaccard_join.BUCKETS, dtype=np.int64)
    shared = draw.integers(0, 1 << 63, 100, dtype=np.uint64) * np.uint64(2)
    one, other = (np.unique(np.r_[shared, draw.integers(0, 1 << 63, 5000, dtype=np.uint64) * np.uint64(2)]) for _ in range(2))
    assert not np.intersect1d(jaccard_join.signatures(one, 80, counts), jaccard_join.signatures(other, 80, counts)).size


def test_repeated_keys_null_keys_and_extra_columns(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(1, text, 0), (1, "something else entirely here", 0), (None, text + " end", 0), (7, text + " stop", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    found = jaccard_join.linked_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 1), (1, 1), (1, 1), (7, 1)]


def test_empty_table(spark):
    assert components(spark, []) == []


def test_words_are_those_of_the_pattern():
    column = pa.array(["a\u00a0b c\x0bd", None, "A b  c", "a b c"])
    sizes = [len(s) for s in jaccard_join.shingle_sets(column, 1)]
    assert sizes == [3, 0, 3, 3]


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(900, 901), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(201)}, 900: 900, 901: 900}


def test_sketches_never_part_similar_sets():
    draw, passed, apart = np.random.default_rng(8), 0, 0
    for _ in range(300):
        size = int(draw.choice([1, 2, 7, 10, 33, 64, 300, 2000]))
        one = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        other = np.unique(np.r_[one[draw.random(len(one)) > draw.choice([0.02, 0.1, 0.9])], draw.integers(0, 1 << 63, size // 15, dtype=np.uint64)])
        if not len(other):
            continue
        common = len(np.intersect1d(one, other))
        allowed = jaccard_join.sketches_allow([jaccard_join.sketch(one), jaccard_join.sketch(other)], np.array([len(one), len(other)]), 80, most_bytes=64)
        if 100 * common >= 80 * (len(one) + len(other) - common):
            passed += 1
            assert allowed.all()
        apart += not allowed[0, 1]
    assert passed > 50 and apart > 50


def test_one_row_stays_of_each_group(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(1, text, 5), (1, text, 5), (2, text + " end", 6), (3, "alone", 7), (3, "alone", 8), (None, None, 9)]
    left = jaccard_join.drop_similar(spark.createDataFrame(rows, "doc_id long, text string, id int"))
    assert left.columns == ["doc_id", "text", "id"]
    assert sorted((r.text or "")[:5] for r in left.collect()) == ["", "alone", "w0 w1"]


def test_each_turn_takes_its_own_part_of_the_signatures(spark):
    rows = spark.createDataFrame([(" ".join(f"w{d}x{k}" for k in range(60)),) for d in range(20)], "text string")
    counts = spark.sparkContext.broadcast(np.zeros(jaccard_join.BUCKETS, dtype=np.int64))
    turns = [{tuple(r) for r in jaccard_join._signatures(rows, 3, 90, counts, turn).collect()} for turn in range(jaccard_join.TURNS)]
    whole = {s for _, s in set.union(*turns)}
    assert sum(map(len, turns)) == len(set.union(*turns)) and max(map(len, turns)) < 0.7 * len(whole)
