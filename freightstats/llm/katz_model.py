"""A word bigram model with Katz backoff, trained and evaluated on whole corpora.

Counts of seen bigrams are discounted after Good and Turing; what this sets
free in a context goes to the words not seen there, in proportion to their
unigram probability, with a weight that makes each context sum to one exactly.

Every word keeps its own bigrams. Words are told apart by 64-bit hashes; the
most frequent ones also have numbers, which every task knows, so that a bigram
of two such words travels in four bytes. Bigram counts are kept in a partitioned
table. Bigrams of a frequent word are spread over all partitions; a rare word
has all of its bigrams in one, which therefore knows its count as well. To
score, the bigrams of the documents are sent to their partition, and partial
sums come back; what depends on a rare context is joined to them at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from freightstats.llm.stored import passing, stored
from freightstats.llm.words import LOWER, as_signed, find_words, hash_spans, mixed, slices, text_bytes

#: The hashes that stand for the end of a text, which counts as a word, and for its start, which is only a context.
END, START = 1, 2
MOST_DISCOUNTED = 5
SLICE_BYTES = 4 << 20
ROW_BIGRAMS = 1 << 19
#: Documents are scored in so many turns, which bounds the share of all word pairs that is on its way at once.
PASSES = 2
#: Parquet cannot encode the numbers in blobs, so stored ones are compressed more.
COMPRESSION = "zstd"


class Vocabulary(NamedTuple):
    """Numbered words by hash, their training counts, and the totals of all words."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int

    @property
    def other(self) -> int:
        """What stands in place of a number for words that have none."""
        return len(self.words)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), self.other - 1)
        return np.where(self.words[at] == words, at, self.other).astype(np.uint16)


class Bigrams(NamedTuple):
    """Contexts and words in two columns: their hashes, and their numbers in the vocabulary."""

    hashes: np.ndarray
    numbers: np.ndarray

    def at(self, which: np.ndarray) -> Bigrams:
        return Bigrams(np.take(self.hashes, which, axis=0), np.take(self.numbers, which, axis=0))

    @property
    def keys(self) -> np.ndarray:
        """One hash for both words."""
        context, word = self.hashes.view(np.uint64).T
        return mixed(mixed(context) + word)


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens (words in lower case, then an end) and the number of tokens of each text."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    per_text = words.per_text + 1
    is_end = np.zeros(per_text.sum(), dtype=bool)
    is_end[np.cumsum(per_text) - 1] = True
    tokens = np.full(len(is_end), END, dtype=np.int64)
    tokens[~is_end] = as_signed(hash_spans(data, words.starts, words.ends, LOWER))
    return tokens, per_text


def count_words(training: DataFrame) -> DataFrame:
    """A table of every training token's hash (``word``) and count (``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            word, n = np.unique(token_hashes(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], names=["word", "n"])

    return stored(training.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")


def number_words(words: DataFrame, most_words: int) -> Vocabulary:
    """Number a text's start and end and the most frequent words, ``most_words`` (at most 65,000) or fewer.

    Words of equal count are numbered together or not at all, so the driver
    only receives the words above one count.
    """
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    down_to = F.sum("words").over(Window.orderBy(F.desc("n")))
    per_count = words.groupBy("n").agg(F.count("*").alias("words")).withColumn("down_to", down_to)
    least = per_count.where(F.col("down_to") <= min(most_words, 65_000)).agg(F.min("n")).first()[0]
    top = words.where((F.col("word") == END) | (F.col("n") >= F.lit(least))).collect()
    found = np.array(sorted(({END: 0, START: 0} | dict(map(tuple, top))).items()), dtype=np.int64)
    return Vocabulary(found[:, 0], found[:, 1], tokens, types)


def text_bigrams(column: pa.Array, vocabulary: Vocabulary) -> tuple[Bigrams, np.ndarray]:
    """The bigrams that end in each token of the texts, and their number by text."""
    tokens, per_text = token_hashes(column)
    numbers, starts = vocabulary.numbers(tokens), np.cumsum(per_text) - per_text
    before, number_before = np.roll(tokens, 1), np.roll(numbers, 1)
    before[starts], number_before[starts] = START, vocabulary.numbers(np.array([START]))[0]
    return Bigrams(np.column_stack([before, tokens]), np.column_stack([number_before, numbers])), per_text


def _part(found: Bigrams, vocabulary: Vocabulary, parts: int) -> np.ndarray:
    """The partition of a bigram follows from both words, or from the second alone if it has no number."""
    dealt_by = np.where(found.numbers[:, 1] == vocabulary.other, found.hashes[:, 1].view(np.uint64), found.keys)
    return (mixed(dealt_by) % np.uint64(parts)).astype(np.int64)


def _by_part(part: np.ndarray, parts: int) -> np.ndarray:
    """The order of partitions, in which bigrams of one partition keep their own."""
    return np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts ``keys``, and where each distinct one starts in it."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    return order, np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]])


def _blobs(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of the values from each cut to the next. Spark copies them at once, but lists value by value."""
    offsets = (np.r_[cuts, len(values)] * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _values(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The values in all blobs of a column."""
    found = [np.zeros(0, dtype=dtype)]
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        _, offsets, data = chunk.buffers()
        if len(chunk) and data:
            offsets = np.frombuffer(offsets, dtype=np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
            found.append(np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]].view(dtype))
    return found[1] if len(found) == 2 else np.concatenate(found)


def _starts(column: pa.Array, dtype: type) -> np.ndarray:
    """At which of a column's values each blob starts."""
    lengths = pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize
    return np.cumsum(lengths) - lengths


def _packed(found: Bigrams, cuts: np.ndarray, vocabulary: Vocabulary) -> tuple[pa.Array, pa.Array]:
    """Blobs of both numbers in one, and of the hashes of all words without a number, in order."""
    others = found.numbers == vocabulary.other
    before = np.r_[0, np.cumsum(others[:, 0].astype(np.int8) + others[:, 1])]
    return _blobs(np.ascontiguousarray(found.numbers).view(np.int32).ravel(), cuts), _blobs(found.hashes[others], before[cuts])


def _unpacked(code: np.ndarray, other: np.ndarray, vocabulary: Vocabulary) -> Bigrams:
    numbers = np.ascontiguousarray(code).view(np.uint16).reshape(-1, 2)
    hashes = np.r_[vocabulary.words, 0][numbers]
    hashes[numbers == vocabulary.other] = other
    return Bigrams(hashes, numbers)


def count_bigrams(training: DataFrame, vocabulary: Broadcast, parts: int) -> DataFrame:
    """A table of bigram counts: each partition's in the order of their keys, ``ROW_BIGRAMS`` to a row.

    ``n_other`` has the counts of second words without a number, one for each of their bigrams,
    and ``of_count`` how many bigrams occur 0, 1, 2 times and so on, the last of them more than ``MOST_DISCOUNTED`` + 1 times.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found, _ = text_bigrams(batch.column("text"), vocabulary.value)
            order, first = _distinct(found.keys)
            found, n = found.at(order[first]), np.diff(np.r_[first, len(order)]).astype(np.int32)
            part = _part(found, vocabulary.value, parts)
            order = _by_part(part, parts)
            names, cuts = np.unique(part[order], return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(names), *_packed(found.at(order), cuts, vocabulary.value), _blobs(n[order], cuts)], names=["part", "code", "other", "n"])

    def add(group: pa.Table) -> pa.Table:
        found = _unpacked(_values(group.column("code"), np.int32), _values(group.column("other"), np.int64), vocabulary.value)
        order, first = _distinct(found.keys)
        n, found = np.add.reduceat(_values(group.column("n"), np.int32)[order].astype(np.int64), first), found.at(order[first])
        others = found.numbers[:, 1] == vocabulary.value.other
        _, word = np.unique(found.hashes[others, 1], return_inverse=True)
        n_other, cuts = np.bincount(word, weights=n[others]).astype(np.int64)[word], np.arange(0, len(n), ROW_BIGRAMS)
        part = np.full(len(cuts), group.column("part")[0].as_py())
        blobs = [*_packed(found, cuts, vocabulary.value), _blobs(n, cuts), _blobs(n_other, np.r_[0, np.cumsum(others)][cuts])]
        of_count = [np.bincount(np.minimum(some, MOST_DISCOUNTED + 2)) for some in np.split(n, cuts[1:])]
        return pa.table([pa.array(part), *blobs, pa.array(of_count, pa.list_(pa.int64()))], names=["part", "code", "other", "n", "n_other", "of_count"])

    found = training.select("text").mapInArrow(count, "part long, code binary, other binary, n binary")
    return stored(found.groupBy("part").applyInArrow(add, "part long, code binary, other binary, n binary, n_other binary, of_count array<long>"), "bigrams", COMPRESSION)


def _counted(table: pa.Table | pa.RecordBatch, vocabulary: Vocabulary) -> Iterator[tuple[Bigrams, np.ndarray, np.ndarray]]:
    """The bigrams of each row of the model, their counts, and those of second words without a number."""
    for k in range(table.num_rows):
        code, other, n, n_other = (_values(table.column(c).slice(k, 1), t) for c, t in (("code", np.int32), ("other", np.int64), ("n", np.int64), ("n_other", np.int64)))
        yield _unpacked(code, other, vocabulary), n, n_other


def _word_counts(found: Bigrams, words: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """How often training has the second word of each bigram, given the partition's words without a number."""
    n = np.r_[vocabulary.counts, 0][found.numbers[:, 1]]
    others = np.flatnonzero(found.numbers[:, 1] == vocabulary.other)
    if len(words) and len(others):
        wanted = found.hashes[others, 1]
        at = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
        n[others] = np.where(words[at] == wanted, counts[at], 0)
    return n


def good_turing(count_of_counts: dict[int, int]) -> np.ndarray:
    """The factor for counts 0 to ``MOST_DISCOUNTED`` + 1 and above (index by count; the last is 1).

    Where a corpus has too few bigrams for the estimate, half a count is taken off.
    """
    k, n = MOST_DISCOUNTED, count_of_counts
    factors = np.ones(k + 2)
    for r in range(1, k + 1):
        factors[r] = (r - 0.5) / r
        if n.get(1) and n.get(r) and n.get(r + 1):
            rest = (k + 1) * n.get(k + 1, 0) / n[1]
            found = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if rest < 1 else 0
            factors[r] = found if 0 < found < 1 else factors[r]
    return factors


def discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return n * factors[np.minimum(n, MOST_DISCOUNTED + 1)]


def context_weights(n: Column, kept: Column, seen: Column, tokens: Column) -> tuple[Column, Column]:
    """What a context divides discounted counts by, and the weight that turns unigram probabilities into those of unseen words.

    Takes the context's count, the sum of its discounted counts, how often
    training has the words seen there, and the number of all training tokens.
    Where no count is discounted, one more token is supposed, so that unseen
    words keep some probability. A new word's unigram probability is that of
    one token more.
    """
    total = n + F.when(kept >= n, 1).otherwise(0)
    return total, (1 - kept / total) * (tokens + 1) / (tokens + 1 - seen)


def weigh_contexts(bigrams: DataFrame, vocabulary: Broadcast, factors: np.ndarray) -> DataFrame:
    """A table of every ``context`` with the log10 of what its ``seen`` and ``unseen`` words are multiplied by."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, n, n_other in _counted(batch, vocabulary.value):
                of_word = np.r_[vocabulary.value.counts, 0][found.numbers[:, 1]]
                of_word[found.numbers[:, 1] == vocabulary.value.other] = n_other
                context, at = np.unique(found.hashes[:, 0], return_inverse=True)
                sums = [np.bincount(at, weights=x) for x in (n, discounted(n, factors), of_word)]
                yield pa.RecordBatch.from_arrays([pa.array(context), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2].astype(np.int64))], names=["context", "n", "kept", "of_words"])

    sums = bigrams.drop("part", "of_count").mapInArrow(add, "context long, n long, kept double, of_words long")
    sums = sums.groupBy("context").agg(*(F.sum(c).alias(c) for c in ("n", "kept", "of_words")))
    total, weight = context_weights(F.col("n"), F.col("kept"), F.col("of_words"), F.lit(vocabulary.value.tokens))
    return stored(sums.select("context", "n", (-F.log10(total)).alias("seen"), F.log10(weight).alias("unseen")), "contexts")


def numbered_weights(contexts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """``seen`` and ``unseen`` by the context's number; 0 for contexts that training lacks and for words without a number."""
    weights = np.zeros((vocabulary.other + 1, 2))
    least = int(vocabulary.counts[~np.isin(vocabulary.words, [START, END])].min(initial=np.iinfo(np.int64).max))
    rows = contexts.where((F.col("context") == START) | (F.col("n") >= least)).select("context", "seen", "unseen").collect()
    if rows:
        weights[vocabulary.numbers(np.array([r["context"] for r in rows]))] = [(r["seen"], r["unseen"]) for r in rows]
    weights[vocabulary.other] = 0
    return weights


def _document_sums(docs: DataFrame, bigrams: DataFrame, contexts: DataFrame, vocabulary: Broadcast, factors: np.ndarray, parts: int) -> DataFrame:
    """Per ``row``: its ``copies``, and summed over them tokens, known tokens, log10(count + 1) and the bigrams' log10 probabilities.

    Documents travel in slices: a row for each slice and partition takes their
    bigrams there, and a row brings their sums back to the slice.
    """
    weights = docs.sparkSession.sparkContext.broadcast(numbered_weights(contexts, vocabulary.value))
    counted = ["n_tokens", "copies", "n_known"]
    measures = dict.fromkeys(counted, np.int32) | {"log_n": np.float64, "score": np.float64}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found, per_text = text_bigrams(batch.column("text"), vocabulary.value)
            text, part = np.repeat(np.arange(len(per_text)), per_text), _part(found, vocabulary.value, parts)
            order = _by_part(part, parts)
            text, part = text[order], part[order]
            first = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(part) != 0)])
            names, cuts = np.unique(part, return_index=True)
            groups = np.searchsorted(first, cuts)
            row, length = batch.column("row").to_numpy()[text[first]], np.diff(np.r_[first, len(text)]).astype(np.int32)
            name = pa.array(np.full(len(names), xxhash.xxh3_64_intdigest(row.tobytes()) >> 1))
            yield pa.RecordBatch.from_arrays([name, pa.array(names), _blobs(row, groups), _blobs(length, groups), *_packed(found.at(order), cuts, vocabulary.value)], names=["slice", "part", "row", "length", "code", "other"])

    def score(events: pa.Table, model: pa.Table) -> pa.Table:
        if not events.num_rows:
            return sums.empty_table()
        keys, log_seen, words, counts = [], [], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for known, n, n_other in _counted(model, vocabulary.value):
            keys.append(known.keys)
            log_seen.append(np.log10(discounted(n, factors)))
            word, first = np.unique(known.hashes[known.numbers[:, 1] == vocabulary.value.other, 1], return_index=True)
            words.append(word)
            counts.append(n_other[first])
        rows = sorted(range(len(keys)), key=lambda k: keys[k][0])
        # A last entry takes the searches that end behind all keys.
        keys = np.concatenate([*(keys[k] for k in rows), np.zeros(1, dtype=np.uint64)])
        log_seen = np.concatenate([*(log_seen[k] for k in rows), np.zeros(1)])
        words, first = np.unique(np.concatenate(words), return_index=True)
        counts = np.concatenate(counts)[first]
        start, found = vocabulary.value.numbers(np.array([START]))[0], []
        for some in slices(events.to_batches(), "code", SLICE_BYTES):
            own = _unpacked(_values(some.column("code"), np.int32), _values(some.column("other"), np.int64), vocabulary.value)
            wanted, of_word = own.keys, _word_counts(own, words, counts, vocabulary.value)
            at = np.searchsorted(keys[:-1], wanted)
            new, context = keys[at] != wanted, own.numbers[:, 0]
            new |= at == len(keys) - 1
            log_p = np.where(new, np.log10(np.maximum(of_word, 1) / (vocabulary.value.tokens + 1)), log_seen[at])
            log_p += weights.value[context, new.astype(np.int8)]
            row, length = _values(some.column("row"), np.int64), _values(some.column("length"), np.int32)
            per_row = [length, *(np.add.reduceat(x, np.cumsum(length) - length) for x in (context == start, of_word > 0, np.log10(of_word + 1), log_p))]
            rare, groups = context == vocabulary.value.other, _starts(some.column("row"), np.int64)
            rare_groups = np.r_[0, np.cumsum(rare)][_starts(some.column("code"), np.int32)]
            own_sums = [_blobs(x.astype(t), groups) for x, t in zip(per_row, measures.values())]
            of_rare = [_blobs(x, rare_groups) for x in (np.repeat(row, length)[rare], own.hashes[rare, 0], new[rare])]
            found.append(pa.RecordBatch.from_arrays([some.column("slice"), _blobs(row, groups), *own_sums, *of_rare], schema=sums))
        return pa.Table.from_batches(found, sums)

    def add(group: pa.Table) -> pa.Table:
        row, at = np.unique(_values(group.column("row"), np.int64), return_inverse=True)
        own = [np.bincount(at, weights=_values(group.column(c), t)) for c, t in measures.items()]
        own = pa.StructArray.from_arrays([pa.array(x.astype(np.int64) if c in counted else x) for c, x in zip(measures, own)], fields=list(struct))
        # A row's own sums meet no context; its hash only spreads them.
        own = pa.table([pa.array(row), pa.array(row), pa.nulls(len(row), pa.bool_()), own], schema=flat)
        rare = [pa.array(_values(group.column(name), t)) for name, t in (("rare_row", np.int64), ("context", np.int64), ("is_unseen", np.bool_))]
        return pa.concat_tables([own, pa.table([*rare, pa.nulls(len(rare[0]), struct)], schema=flat)])

    sums = pa.schema({"slice": pa.int64()} | dict.fromkeys(["row", *measures, "rare_row", "context", "is_unseen"], pa.binary()))
    struct = pa.struct({c: pa.int64() if c in counted else pa.float64() for c in measures})
    flat = pa.schema({"row": pa.int64(), "context": pa.int64(), "is_unseen": pa.bool_(), "own": struct})
    spread = None
    for turn in range(PASSES):
        some = docs.where(F.pmod("row", F.lit(PASSES)) == turn)
        events = some.mapInArrow(send, "slice long, part long, row binary, length binary, code binary, other binary")
        by_slice = events.groupBy("part").cogroup(bigrams.drop("of_count").groupBy("part")).applyInArrow(score, from_arrow_schema(sums))
        # Written in two steps, so that the pairs' way to the counts, the sums' way back and the join never take up disk together.
        with passing(by_slice, "slice-sums", COMPRESSION) as by_slice:
            found = stored(by_slice.groupBy("slice").applyInArrow(add, from_arrow_schema(flat)), "row-sums")
        spread = found if spread is None else spread.unionByName(found)
    spread = spread.join(contexts.drop("n"), "context", "left")
    weight = F.when(F.col("is_unseen"), F.col("unseen")).when(~F.col("is_unseen"), F.col("seen"))
    own = [F.sum(f"own.{c}").alias(c) for c in measures if c != "score"]
    return spread.groupBy("row").agg(*own, (F.sum("own.score") + F.coalesce(F.sum(weight), F.lit(0.0))).alias("score"))


def scored_texts(
    docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text", most_words: int = 60_000, part_tokens: int = 2_000_000
) -> DataFrame:
    """The log10 probability of every whole text under a model of the texts in ``training``.

    Returns one row per row of ``docs``: the key, ``n_tokens``, ``n_known``
    (tokens that training has), ``train_tokens``, ``base_score`` (a unigram
    model that adds one to each count and supposes one more word) and
    ``score``. A-Z count as a-z; NULL is an empty text, which is one token, its
    end. Without training texts, every word is equally new. ``most_words`` have
    numbers, which makes their bigrams short and changes no result;
    ``part_tokens`` sets how much of the corpus one partition of bigrams answers for.

    The tables of word, bigram and context counts are written to the session's shared folder.
    """
    training = training.select(F.col(text).alias("text"))
    numbered = number_words(count_words(training), most_words)
    vocabulary = docs.sparkSession.sparkContext.broadcast(numbered)
    parts = 1 + numbered.tokens // part_tokens
    bigrams = count_bigrams(training, vocabulary, parts)
    counts = bigrams.select(F.posexplode("of_count").alias("n", "bigrams")).groupBy("n").agg(F.sum("bigrams").alias("bigrams")).collect()
    factors = good_turing({r["n"]: r["bigrams"] for r in counts})
    contexts = weigh_contexts(bigrams, vocabulary, factors)

    # Rows are told apart by a hash of key and text; equal rows share their sums.
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("row", F.xxhash64("key", "text"))
    sums = _document_sums(rows.select("row", "text"), bigrams, contexts, vocabulary, factors, parts)
    own = lambda c: F.col(c) / F.col("copies")
    base = own("log_n") - own("n_tokens") * float(np.log10(numbered.tokens + numbered.types + 1))
    return rows.select("key", "row").join(sums, "row").select(
        F.col("key").alias(key), own("n_tokens").cast("long").alias("n_tokens"), own("n_known").cast("long").alias("n_known"),
        F.lit(numbered.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), own("score").alias("score"),
    )
