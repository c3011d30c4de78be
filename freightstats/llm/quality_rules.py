"""Heuristic quality rules as a cascade that rejects early and cheaply.

Measuring a text costs more than judging it, and rules differ in both what
they cost and how much they reject. A first small job measures both on a
sample; the cascade then runs the rules by documents rejected per second, and
each rule sees only the texts that all rules before it let pass. The order
changes the work, never the verdict: a text is kept when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightstats.llm.words import chained, find_words, hash_spans, slices, text_bytes

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CONTINUES = (np.arange(256) & 0xC0) == 0x80
LETTERS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")) | (np.arange(256) >= 0xC3)


class Texts:
    """A batch of texts; each measure is an array with a number per text, computed when first asked for."""

    def __init__(self, column: pa.Array):
        self.column = column
        self.data, self.offsets = text_bytes(column)
        self.words = find_words(self.data, self.offsets)

    def _sum(self, of_bytes: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(of_bytes, dtype=np.int64)][self.offsets])

    def _per_text(self, of_words: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(of_words, dtype=np.int64)][np.r_[0, np.cumsum(self.words.per_text)]])

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.per_text

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words."""
        first_bytes = np.r_[0, np.cumsum(~CONTINUES[self.data], dtype=np.int64)]
        return self._per_text(first_bytes[self.words.ends] - first_bytes[self.words.starts])

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._sum(SYMBOLS[self.data])

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        """Words with a letter; every character from U+00C0 on counts as one."""
        letters = np.r_[0, np.cumsum(LETTERS[self.data], dtype=np.int64)]
        return self._per_text(letters[self.words.ends] > letters[self.words.starts])

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """The text and the hash of every line that has a word."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.unique(np.r_[self.offsets[:-1], breaks + 1])
        starts = starts[starts < len(self.data)]
        ends = np.minimum(np.r_[starts[1:], len(self.data)], np.r_[breaks, len(self.data)][np.searchsorted(breaks, starts)])
        filled = np.searchsorted(self.words.starts, ends) > np.searchsorted(self.words.starts, starts)
        starts, ends = starts[filled], ends[filled]
        return np.searchsorted(self.offsets, starts, side="right") - 1, hash_spans(self.data, starts, ends)

    @cached_property
    def n_lines(self) -> np.ndarray:
        return np.bincount(self._lines[0], minlength=len(self.n_words))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of the text."""
        text, line = self._lines
        order = np.lexsort((line, text))
        again = (np.diff(line[order]) == 0) & (np.diff(text[order]) == 0)
        return np.bincount(text[order[1:][again]], minlength=len(self.n_words))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words within windows of five that occur twice or more in the text, the first included."""
        width, text = 5, self.words.text
        windows = chained(hash_spans(self.data, self.words.starts, self.words.ends), width)
        at = np.flatnonzero(text[: len(windows)] == text[width - 1 :]) if len(windows) else np.zeros(0, dtype=np.int64)
        order = np.lexsort((windows[at], text[at]))
        same = (np.diff(windows[at][order]) == 0) & (np.diff(text[at][order]) == 0)
        repeated = at[order[np.r_[False, same] | np.r_[same, False]]] if len(at) else at
        opened, closed = (np.bincount(x, minlength=len(text) + 1) for x in (repeated, repeated + width))
        return self._per_text(np.cumsum(opened - closed)[:-1] > 0)


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells for every text of a batch whether the rule turns it down."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def too_few_words(t: Texts) -> np.ndarray:
    return t.n_words < 10


def repeated_passages(t: Texts) -> np.ndarray:
    return 100 * t.n_repeat_words > 20 * t.n_words


def odd_word_length(t: Texts) -> np.ndarray:
    """A mean word length outside 2 to 15 characters."""
    return (t.word_chars < 2 * t.n_words) | (t.word_chars > 15 * t.n_words)


def many_symbols(t: Texts) -> np.ndarray:
    """More than one symbol for every five words."""
    return 5 * t.n_symbols > t.n_words


def many_repeated_lines(t: Texts) -> np.ndarray:
    return 10 * t.n_dup_lines > 3 * t.n_lines


def few_letter_words(t: Texts) -> np.ndarray:
    """Fewer than seven words in ten have a letter."""
    return 10 * t.n_letter_words < 7 * t.n_words


BASE_RULES = (Rule("too_few_words", too_few_words), Rule("repeated_passages", repeated_passages))
RULES = BASE_RULES + (
    Rule("odd_word_length", odd_word_length), Rule("many_symbols", many_symbols),
    Rule("many_repeated_lines", many_repeated_lines), Rule("few_letter_words", few_letter_words),
)


def measured_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", sample_rows: int = 2000) -> list[tuple[Rule, float, float]]:
    """Each rule with its seconds and its share of rejected texts, on about ``sample_rows`` texts."""
    rules = tuple(rules)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            column, rows = batch.column("text"), []
            for k, rule in enumerate(rules):
                texts, began = Texts(column), time.perf_counter()
                rejected = int(rule.rejects(texts).sum())
                rows.append((k, time.perf_counter() - began, rejected, batch.num_rows))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["rule", "seconds", "rejected", "texts"])

    sample = docs.select(F.col(text).alias("text")).sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=11)
    found = sample.mapInArrow(measure, "rule long, seconds double, rejected long, texts long")
    sums = {r["rule"]: r for r in found.groupBy("rule").agg(*(F.sum(c).alias(c) for c in ("seconds", "rejected", "texts"))).collect()}
    return [(rule, sums[k]["seconds"], sums[k]["rejected"] / sums[k]["texts"]) if k in sums else (rule, 0.0, 0.0) for k, rule in enumerate(rules)]


def ordered_rules(measured: Sequence[tuple[Rule, float, float]]) -> list[Rule]:
    """The rules by rejections per second, most first; equal ones keep their order."""
    return [rule for rule, *_ in sorted(measured, key=lambda m: -m[2] / max(m[1], 1e-9))]


def first_rejections(texts: Texts, rules: Sequence[Rule]) -> np.ndarray:
    """For each text the place in ``rules`` of the first that rejects it, or -1.

    Once a tenth of the texts at hand is rejected, the rest is taken on alone:
    cutting it out costs less than the later rules would spend on the others.
    """
    out, left = np.full(len(texts.n_words), -1), np.arange(len(texts.n_words))
    for k, rule in enumerate(rules):
        rejected = np.asarray(rule.rejects(texts), dtype=bool) & (out[left] < 0)
        out[left[rejected]] = k
        open_still = out[left] < 0
        if not open_still.any():
            break
        if open_still.mean() < 0.9:
            left, texts = left[open_still], Texts(texts.column.filter(pa.array(open_still)))
    return out


def judged(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (), sample_rows: int = 2000,
) -> DataFrame:
    """The verdict of the cascade on every document.

    Returns one row per row of ``docs``: the key, ``kept``, ``rejected_by``
    (name of the first rule that turned the text down; NULL when kept) and the
    named ``measures`` of ``Texts`` as longs, for every text. A NULL text is an
    empty one. With no rules everything is kept. ``rejected_by`` follows the
    measured order and may differ between runs; ``kept`` does not.
    """
    ordered, measures = ordered_rules(measured_rules(docs, rules, text, sample_rows)), tuple(measures)
    names = pa.array([r.name for r in ordered], type=pa.string())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = Texts(batch.column("text"))
            by = first_rejections(texts, ordered)
            counts = [pa.array(np.asarray(getattr(texts, m), dtype=np.int64)) for m in measures]
            rejected_by = names.take(pa.array(by, mask=by < 0))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(by < 0), rejected_by, *counts], names=out.names)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    out = T.StructType([T.StructField(key, rows.schema["key"].dataType), T.StructField("kept", T.BooleanType()), T.StructField("rejected_by", T.StringType())])
    for m in measures:
        out = out.add(m, T.LongType())
    return rows.mapInArrow(judge, out)
