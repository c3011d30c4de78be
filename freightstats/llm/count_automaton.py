"""Counts of two- and three-word phrases as a weighted acyclic automaton over words.

A phrase's first two words lead to a state, whose arcs carry the third words
and their counts. Phrases that go on alike share one state. Automata of parts
of a corpus are built from sorted phrases, cut into ranges of prefixes, and
added up range by range.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from freightstats.llm.words import mixed

#: The arc that ends a phrase after two words: nothing follows them in the same piece of text.
NO_WORD = 0


class CountAutomaton(NamedTuple):
    """Words are numbered in ``symbols``; ``third`` holds their numbers plus one, or ``NO_WORD``.

    The arcs of state s are those from ``arcs[s]`` to ``arcs[s + 1]``.
    """

    symbols: np.ndarray
    first: np.ndarray
    second: np.ndarray
    state: np.ndarray
    arcs: np.ndarray
    third: np.ndarray
    weight: np.ndarray

    def phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every path: the number of its first two words, its arc's word and weight."""
        start = self.arcs[self.state].astype(np.int64)
        size = self.arcs[self.state + 1].astype(np.int64) - start
        at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.repeat(np.arange(len(size)), size), self.third[at], self.weight[at]


def _merged_states(third: np.ndarray, weight: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One of the equal states for each state, and which one stands for it."""
    size = np.diff(np.r_[start, len(third)])
    arcs = mixed(third.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + weight.astype(np.uint64))
    _, kept, state = np.unique(np.add.reduceat(arcs, start), return_index=True, return_inverse=True)
    same = kept[state]
    if (size == size[same]).all():
        other = np.arange(len(third)) + np.repeat(start[same] - start, size)
        if (third == third[other]).all() and (weight == weight[other]).all():
            return kept, state
    # Different states share a hash: leave all as they are.
    return np.arange(len(start)), np.arange(len(start))


def _built(symbols: np.ndarray, pair: np.ndarray, third: np.ndarray, weight: np.ndarray) -> CountAutomaton:
    """The automaton of phrases sorted by ``pair`` (first word times the number of symbols, plus second) and third word."""
    start = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]]) if len(pair) else np.zeros(0, dtype=np.int64)
    first, second = np.divmod(pair[start], max(len(symbols), 1))
    if not len(pair):
        return CountAutomaton(symbols, first, second, start, np.zeros(1, dtype=np.int64), third, weight)
    kept, state = _merged_states(third, weight, start)
    size = np.diff(np.r_[start, len(third)])[kept]
    arcs = np.r_[0, np.cumsum(size)]
    at = np.repeat(start[kept] - arcs[:-1], size) + np.arange(arcs[-1])
    return CountAutomaton(symbols, first, second, state, arcs, third[at], weight[at])


def from_words(words: np.ndarray, joined: np.ndarray, own: int) -> tuple[CountAutomaton, np.ndarray]:
    """Counts of the phrases that begin with the first ``own`` of ``words``, and of these words by symbol.

    ``joined`` tells which words have the next one in the same piece of text.
    ``words`` holds two more than ``own`` where the text goes on, and at most two million.
    """
    symbols, number = np.unique(words, return_inverse=True)
    ahead = np.r_[number[1:] + 1, NO_WORD] * joined
    first = np.flatnonzero(joined[:own])
    third = ahead[np.minimum(first + 1, len(words) - 1)]
    size = len(symbols)
    phrase, weight = np.unique((number[first] * size + number[first + 1]) * (size + 1) + third, return_counts=True)
    pair, third = np.divmod(phrase, size + 1)
    return _built(symbols, pair, third, weight), np.bincount(number[:own], minlength=size)


def prefix_ranges(first: np.ndarray, second: np.ndarray, ranges: int) -> np.ndarray:
    """Which of equal ranges of prefix hashes two words fall into. A frequent first word is spread over all."""
    return (mixed(first * np.uint64(0x9E3779B97F4A7C15) + second) >> np.uint64(32)).astype(np.int64) * ranges >> 32


def cut(whole: CountAutomaton, ranges: int) -> Iterator[tuple[int, CountAutomaton]]:
    """The automaton's parts by range of prefixes, each with the words it needs."""
    part = prefix_ranges(whole.symbols[whole.first], whole.symbols[whole.second], ranges)
    pair, third, weight = whole.phrases()
    order = np.argsort(part[pair], kind="stable")
    names, starts = np.unique(part[pair[order]], return_index=True)
    for name, at in zip(names, np.split(order, starts[1:])):
        known = np.zeros(len(whole.symbols) + 1, dtype=bool)
        first, second, last = whole.first[pair[at]], whole.second[pair[at]], third[at]
        known[first + 1] = known[second + 1] = known[last] = True
        known[NO_WORD] = False
        number = np.cumsum(known)
        symbols = whole.symbols[known[1:]]
        last = np.where(last == NO_WORD, NO_WORD, number[last])
        yield int(name), _built(symbols, (number[first + 1] - 1) * len(symbols) + number[second + 1] - 1, last, weight[at])


def union(parts: list[CountAutomaton]) -> CountAutomaton:
    """The automaton of all phrases of the parts, with their weights summed."""
    symbols = np.unique(np.concatenate([p.symbols for p in parts]))
    pairs, thirds, weights = [], [], []
    for part in parts:
        number = np.searchsorted(symbols, part.symbols)
        pair, third, weight = part.phrases()
        pairs.append((number[part.first] * len(symbols) + number[part.second])[pair])
        thirds.append(np.r_[NO_WORD, number + 1][third])
        weights.append(weight)
    pair, third, weight = (np.concatenate(x) for x in (pairs, thirds, weights))
    order = np.lexsort((third, pair))
    pair, third, weight = pair[order], third[order], weight[order].astype(np.int64)
    start = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (third[1:] != third[:-1])]) if len(pair) else np.zeros(0, dtype=np.int64)
    return _built(symbols, pair[start], third[start], np.add.reduceat(weight, start) if len(start) else weight)
