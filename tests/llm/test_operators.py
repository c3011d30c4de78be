"""Corpus operators against plain versions, on texts made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from freightstats.llm import byte_bpe, language_id, line_templates, mixing, quality_rules, secrets, site_quality

ODD = [None, "", " ", "\n\n", "A", "a", "É", "é", "x" * 3000, " " * 2000 + "b", "a b c\x0bd", "# $ %\n# $ %\nword"]


def docs_of(spark, texts, **columns):
    rows = [(k, t, *(c[k] for c in columns.values())) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {c} string" for c in columns)).repartition(3)


def test_pieces_encode_like_the_whole_text(spark):
    ranks = byte_bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe._ranks(ranks.value), special_tokens={})
    draw = random.Random(3)
    parts = ["a", "B", "é", " ", "  ", "\n", "12", "'s", "'re", "!!", "漢", "\t", "<|endoftext|>", "the "]
    texts = ODD + ["".join(draw.choices(parts, k=draw.randint(0, 400))) for _ in range(100)]
    ids = byte_bpe.encode(docs_of(spark, texts), ranks, chunk_chars=50, overlap=12)
    found = ids.select("doc_id", "ids", byte_bpe.decoded(F.col("ids"), ranks).alias("data"), byte_bpe.ids_sha256(F.col("ids")).alias("sha")).collect()
    assert len(found) == len(texts)
    for r in found:
        want = whole.encode_ordinary(texts[r.doc_id] or "")
        assert r.ids == want and bytes(r.data) == (texts[r.doc_id] or "").encode()
        assert r.sha == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in want)).hexdigest()


def test_targets_stop_at_three_times_the_source(spark):
    sizes = {"a": 10, "b": 500, "c": 2000, "d": 30, "e": 0, None: 400}
    rows = [(k, " ".join(["w"] * 10), s) for s, n in sizes.items() for k in range(n // 10)] + [(0, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights, left, target = dict(zip(sizes, [5, 2, 1, 5, 2, 1])), float(sum(sizes.values())), {}
    while True:
        free = {s: left * w / sum(v for k, v in weights.items() if k not in target) for s, w in weights.items() if s not in target}
        above = [s for s, t in free.items() if t > 3 * sizes[s]]
        if not above:
            break
        for s in above:
            target[s] = 3 * sizes[s]
            left -= target[s]
    target |= free
    found = mixing.repetitions(docs).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 3 for r in found)
    assert {r.source_size: r.target for r in found} == pytest.approx({sizes[s]: t for s, t in target.items()})
    taken = Counter()
    for r in found:
        taken[r.source_size] += r["size"] * r.copies
    assert taken[2000] == pytest.approx(target["c"], rel=0.25)
    assert mixing.mix(docs).count() == sum(r.copies for r in found)


def test_language_of_held_out_sentences(spark):
    draw = random.Random(1)
    words = {"xx": "kala mora tiku sena rapo".split(), "yy": "brunt schelf drong pfuhl knast".split()}
    langs = [draw.choice(["xx", "yy"]) for _ in range(200)]
    docs = docs_of(spark, [" ".join(draw.choices(words[lang], k=12)) for lang in langs], lang=langs)
    dictionaries = language_id.fit_dictionaries(docs.where("doc_id < 100"))
    found = docs.where("doc_id >= 100").select("lang", language_id.guessed(F.col("text"), dictionaries).alias("g")).collect()
    assert sum(r.lang == r.g.lang for r in found) >= 95
    odd = [r.g for r in docs_of(spark, [None, "", "12 34"]).select(language_id.guessed(F.col("text"), dictionaries).alias("g")).collect()]
    assert all((g.lang, g.score, g.rejected) == ("und", 0.0, True) for g in odd)
    assert language_id.fit_dictionaries(docs.limit(0)) == {}


def test_quality_measures_match_a_plain_count(spark):
    draw = random.Random(2)
    texts = ODD + ["".join(draw.choices(["a ", "b ", "é", "\n", "#", " c"], k=draw.randint(0, 80))) for _ in range(150)]
    measured = quality_rules.Texts(pa.array(texts))
    for k, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + j for i, w in enumerate(windows) if w in often for j in range(5)}
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
        assert tuple(int(getattr(measured, n)[k]) for n in names) == want
    verdicts = {r.doc_id: r.kept for r in quality_rules.judged(docs_of(spark, texts)).collect()}
    rejected = sum(rule.rejects(measured).astype(int) for rule in quality_rules.RULES)
    assert verdicts == {k: not rejected[k] for k in range(len(texts))}


def test_lines_with_variable_fields_go_and_others_stay(spark):
    names = ["ann", "bob", "cyd", "dan", "eve", "fay", "gus"]
    texts = [" ".join("abcdefg"[k] * n for n in range(3, 9)) + f"\nprinted on page {k} for {n} by the press" for k, n in enumerate(names)]
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs_of(spark, [*texts, None, ""])).collect()}
    assert all(found[k].text == t.split("\n")[0] and found[k].n_dropped == 1 for k, t in enumerate(texts))
    assert (found[7].text, found[7].n_lines, found[8].text) == (None, 0, "")


def test_short_lines_recur_word_for_word(spark):
    texts = [f"text {'abcde'[k]}\nAll rights reserved.\nHome\nPage {k}" for k in range(5)] + ["rights All reserved.\nhome"]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs_of(spark, texts)).collect()}
    assert found == {k: t.replace("\nAll rights reserved.\nHome", "") for k, t in enumerate(texts)}


def test_texts_that_share_a_key_lose_only_their_own_lines(spark):
    rows = [(k, f"text {'abcde'[k]}\nAll rights reserved.") for k in range(5)] + [(0, "first\nsecond"), (0, "first\nsecond")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.text) for r in line_templates.drop_recurring_lines(docs).collect())
    assert found == sorted([*((k, f"text {'abcde'[k]}") for k in range(5)), *rows[5:]])


def test_long_lines_recur_from_two_documents_on(spark):
    passage, shorter = (" ".join(f"{c}{k}" for k in range(n)) for c, n in (("w", 51), ("v", 50)))
    texts = [f"one\n{passage}\n{shorter}", f"{passage}\ntwo\n{shorter}", f"{passage} more", passage.replace("w7 ", "w8 ")]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs_of(spark, texts)).collect()}
    assert found == {0: f"one\n{shorter}", 1: f"two\n{shorter}", 2: texts[2], 3: texts[3]}


def test_site_and_text_both_count(spark):
    draw = random.Random(4)
    good = [k % 3 > 0 for k in range(300)]
    texts = [" ".join(draw.choices(["clear", "prose", "reads"] if g else ["buy", "now", "!!!"], k=15)) for g in good]
    docs = docs_of(spark, [*texts, None], source=["s" if g else None for g in good] + ["new"], lang=["en"] * 301)
    labels = spark.createDataFrame([(k, int(g)) for k, g in enumerate(good) if k < 200], "doc_id long, quality int")
    found = {r.doc_id: r for r in site_quality.scored_documents(docs, labels).collect()}
    assert len(found) == 301 and all(found[k].kept == good[k] for k in range(200, 300))
    assert site_quality.scored_documents(docs, labels.limit(0)).count() == 301


def test_assigned_words_are_candidates_whatever_their_form(spark):
    # All credentials here are made up for the test.
    texts = ["password = hunter22 then", "my password=correcthorse then", 'Passphrase: "correct-horse-staple" then', "PWD: %%&! then", "Authorization: Bearer abc then", "the password then a key"]
    found = secrets.candidates(docs_of(spark, texts, source=["src"] * 6)).collect()
    want = {(0, "hunter22"), (1, "password=correcthorse"), (2, "correct-horse-staple"), (3, "%%&!"), (4, "abc")}
    assert want <= {(r.doc_id, r.candidate) for r in found} and all(r.doc_id < 5 for r in found)


def test_forest_tells_keys_from_look_alikes(spark):
    draw = random.Random(5)
    # All credentials here are made up for the test.
    texts = [f'set token = "{draw.getrandbits(160):040x}" then' if k % 2 else f"call {draw.randrange(10**15, 10**16)} or mail user{k}@mail.example.com now" for k in range(200)]
    docs = docs_of(spark, [*texts, None, ""], source=["src"] * 202)
    found = secrets.with_features(secrets.candidates(docs), secrets.frequent_words(docs))
    labelled = found.withColumn("is_secret", F.col("doc_id") % 2 == 1)
    judged = secrets.judged(found, secrets.fit_forest(labelled.where("doc_id < 100"))).where("doc_id >= 100").collect()
    assert len(judged) == 150 and all(r.is_secret == (r.doc_id % 2 == 1) for r in judged)
