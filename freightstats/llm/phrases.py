"""Find phrases whose words stand together more often than their parts suggest.

Every task counts the words of its texts and their two- and three-word phrases
in weighted automata (:mod:`count_automaton`), which are small because phrases
share words and continuations. Their parts for one range of prefixes meet in
one task, which adds them up and passes on what is frequent enough. Only these
few counts take part in the look-ups of a phrase's parts, which are joins.

Words are known by 64-bit hashes of language and word until the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightstats.llm import count_automaton
from freightstats.llm.count_automaton import NO_WORD, CountAutomaton
from freightstats.llm.stored import stored
from freightstats.llm.words import AS_IS, LOWER, as_signed, find_words, hash_spans, mixed, slices, text_bytes

#: Bytes that end a piece of text: .,;:!? and line ends of any kind.
ENDING = np.zeros(256, dtype=bool)
ENDING[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
AS_BLANK = np.where(ENDING, np.uint8(0x20), AS_IS)
SHARD_WORDS = 1_300_000
SLICE_BYTES = 4 << 20

ARRAYS = {name: np.uint64 if name == "symbols" else np.int32 for name in CountAutomaton._fields}
PART = "part int, symbol array<long>, n array<long>, lang array<string>, word array<string>, " + ", ".join(f"{a} binary" for a in ARRAYS)
COUNTED = "words int, lang string, word string, first long, second long, third long, n long, n_first_two long"


def packed(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones, and so on: the last are mostly zero and compress to nothing."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def text_words(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """The symbols of all words, whether the next word is in the same piece, and ``symbol``, ``lang`` and ``word`` of each distinct one."""
    data, offsets = text_bytes(texts)
    words = find_words(AS_BLANK[data], offsets)
    langs = langs.dictionary_encode()
    of_lang = np.array([xxhash.xxh3_64_intdigest(name) for name in langs.dictionary.to_pylist()], dtype=np.uint64)
    lang = langs.indices.to_numpy()[words.text]
    symbols = mixed(hash_spans(data, words.starts, words.ends, LOWER) + of_lang[lang]) if len(lang) else np.zeros(0, dtype=np.uint64)
    endings = np.cumsum(ENDING[data], dtype=np.int64)
    joined = np.zeros(len(symbols), dtype=bool)
    if len(symbols):
        joined[:-1] = (np.diff(words.text) == 0) & (endings[words.starts[1:]] == endings[words.ends[:-1] - 1])
    distinct, at = np.unique(symbols, return_index=True)
    size = words.ends[at] - words.starts[at]
    ends = np.cumsum(size)
    letters = LOWER[data[np.repeat(words.starts[at] - ends + size, size) + np.arange(size.sum())]]
    spelled = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(np.r_[0, ends].astype(np.int64)), pa.py_buffer(letters.tobytes())])
    return symbols, joined, pa.table({"symbol": as_signed(distinct), "lang": langs.dictionary.take(pa.array(lang[at])), "word": spelled.cast(pa.string())})


def _parts(symbols: np.ndarray, joined: np.ndarray, own: int, names: pa.Table, ranges: int) -> pa.RecordBatch:
    """One row for each range of prefixes: its words with their counts, and its part of the automaton."""
    whole, counts = count_automaton.from_words(symbols, joined, own)
    counted = np.flatnonzero(counts)
    known = as_signed(whole.symbols[counted])
    spelling = names.take(pc.index_in(pa.array(known), names["symbol"].combine_chunks()))
    part = count_automaton.prefix_ranges(whole.symbols[counted], np.uint64(0), ranges)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(ranges + 1))
    spelling = spelling.take(pa.array(order))
    pieces, rows = dict(count_automaton.cut(whole, ranges)), []
    for k in range(ranges):
        first, last = cuts[k], cuts[k + 1]
        if first == last and k not in pieces:
            continue
        own_words = spelling.slice(first, last - first)
        piece = pieces.get(k)
        arrays = {name: packed(getattr(piece, name).astype(kind)) if piece else None for name, kind in ARRAYS.items()}
        at = counted[order[first:last]]
        rows.append({"part": k, "symbol": as_signed(whole.symbols[at]), "n": counts[at], "lang": own_words["lang"].to_pylist(), "word": own_words["word"].to_pylist(), **arrays})
    return pa.RecordBatch.from_pylist(rows, schema=PART_ARROW)


PART_ARROW = pa.schema(
    [("part", pa.int32()), ("symbol", pa.list_(pa.int64())), ("n", pa.list_(pa.int64())), ("lang", pa.list_(pa.string())), ("word", pa.list_(pa.string()))]
    + [(name, pa.binary()) for name in ARRAYS]
)
COUNTED_ARROW = pa.schema([("words", pa.int32()), ("lang", pa.string()), ("word", pa.string())] + [(c, pa.int64()) for c in ("first", "second", "third", "n", "n_first_two")])


def _rows(words: int, n: np.ndarray, **columns) -> pa.Table:
    columns = {"words": np.full(len(n), words, dtype=np.int32), "n": n.astype(np.int64)} | columns
    return pa.table([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(len(n), f.type) for f in COUNTED_ARROW], schema=COUNTED_ARROW)


def count_phrases(docs: DataFrame, least_count: int, range_bytes: int = 8 << 20) -> DataFrame:
    """Words and phrases of ``docs`` (``text``, ``lang``) that occur ``least_count`` times or more in their language.

    ``words`` tells a row's length in words; ``first``, ``second`` and
    ``third`` are their symbols. Rows of length 0 hold how many words a language
    has, over several rows. ``range_bytes`` is how much text one group answers for.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // range_bytes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in slices(batches, "text", SLICE_BYTES):
            found = text_words(batch.column("text"), batch.column("lang"))
            if waiting + len(found[0]) > SHARD_WORDS and held:
                yield from flush(held)
                held, waiting = [], 0
            held.append(found)
            waiting += len(found[0])
        if waiting:
            yield from flush(held)

    def flush(held: list) -> Iterator[pa.RecordBatch]:
        symbols, joined = (np.concatenate([h[k] for h in held]) for k in (0, 1))
        names = pa.concat_tables([h[2] for h in held])
        for first in range(0, len(symbols), SHARD_WORDS):
            last = min(first + SHARD_WORDS, len(symbols))
            yield _parts(symbols[first : last + 2], joined[first : last + 2], last - first, names, ranges)

    def add(parts: pa.Table) -> pa.Table:
        flat = {c: pa.chunked_array([x.flatten() for x in parts[c].chunks], PART_ARROW.field(c).type.value_type) for c in ("symbol", "n", "lang", "word")}
        symbol, at, which = np.unique(flat["symbol"].to_numpy(), return_index=True, return_inverse=True)
        n = np.zeros(len(symbol), dtype=np.int64)
        np.add.at(n, which, flat["n"].to_numpy())
        lang = flat["lang"].take(pa.array(at))
        totals = pa.table({"lang": lang, "n": n}).group_by("lang").aggregate([("n", "sum")])
        often = np.flatnonzero(n >= least_count)
        found = [
            _rows(0, totals["n_sum"].to_numpy(), lang=totals["lang"].combine_chunks()),
            _rows(1, n[often], first=symbol[often], lang=lang.take(pa.array(often)).combine_chunks(), word=flat["word"].take(pa.array(at[often])).combine_chunks()),
        ]
        pieces = parts.select(list(ARRAYS)).filter(pc.is_valid(parts["symbols"])).to_pylist()
        if pieces:
            whole = count_automaton.union([CountAutomaton(*(unpacked(p[name], kind) for name, kind in ARRAYS.items())) for p in pieces])
            pair, third, weight = whole.phrases()
            n_pair = np.bincount(pair, weights=weight, minlength=len(whole.first)).astype(np.int64)
            name = as_signed(whole.symbols)
            often = np.flatnonzero(n_pair >= least_count)
            found.append(_rows(2, n_pair[often], first=name[whole.first[often]], second=name[whole.second[often]]))
            often = np.flatnonzero((weight >= least_count) & (third != NO_WORD))
            of = pair[often]
            found.append(_rows(3, weight[often], first=name[whole.first[of]], second=name[whole.second[of]], third=name[third[often] - 1], n_first_two=n_pair[of]))
        return pa.concat_tables(found)

    return docs.mapInArrow(count, PART).groupBy("part").applyInArrow(add, COUNTED)


def _cut_score(words: int, left: str, right: str) -> Column:
    """The score of cutting a phrase after ``words`` words, ordered so that the least decides. Products have up to 38 digits."""
    score = F.expr(f"(1000000 * cast(n as decimal(16, 0)) * cast(n as decimal(16, 0))) div (cast({left} as decimal(19, 0)) * cast({right} as decimal(19, 0)))")
    return F.struct(score.alias("score"), F.lit(words).alias("cut"), F.col(left).alias("left"), F.col(right).alias("right"))


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least_count: int = 10, most_phrases: int | None = None, covered_percent: int = 50
) -> DataFrame:
    """Phrases of two and three words per language, best first.

    Texts end pieces at any of ``.,;:!?`` and line ends, and pieces fall into
    words at blanks and tabs; A-Z count as a-z. A phrase of at least
    ``least_count`` occurrences is cut into two parts where that gives the lowest
    ``score``: a million times the square of its count over the product of
    those of its parts, rounded down. Two-word phrases are left out where a
    three-word phrase around them has ``covered_percent`` of their occurrences.

    Returns ``lang`` (NULL counts as ``und``), ``rank``, ``phrase``, ``n``,
    ``left`` and ``right`` (occurrences of the phrase and its parts), ``total``
    (words of the language) and ``score``. Ties go to the more frequent phrase,
    then to the first in byte order. ``most_phrases`` limits the report per
    language. NULL texts are empty; repeated rows count each time.

    The counts of frequent words and phrases are written to the session's shared folder.
    """
    counted = stored(count_phrases(docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang")), least_count), "phrase-counts")
    of_length = lambda k, *columns: counted.where(F.col("words") == k).select(*columns)
    word = lambda name: of_length(1, F.col("first").alias(name), F.col("n").alias(f"n_{name}"), F.col("word").alias(f"word_{name}"))
    pairs = of_length(2, "first", "second", "n")
    triples = of_length(3, "first", "second", "third", "n", "n_first_two")

    around = triples.select("first", "second", "n").unionByName(triples.select(F.col("second").alias("first"), F.col("third").alias("second"), "n"))
    around = around.groupBy("first", "second").agg(F.max("n").alias("n_around"))
    free = pairs.join(around, ["first", "second"], "left").where(F.coalesce(100 * F.col("n_around") < covered_percent * F.col("n"), F.lit(True)))
    free = free.join(word("first"), "first").join(word("second"), "second")
    free = free.select("first", F.concat_ws(" ", "word_first", "word_second").alias("phrase"), "n", _cut_score(1, "n_first", "n_second").alias("best"))

    last_two = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("n").alias("n_last_two"))
    longer = triples.join(last_two, ["second", "third"]).join(word("first"), "first").join(word("second"), "second").join(word("third"), "third")
    cuts = F.least(_cut_score(1, "n_first", "n_last_two"), _cut_score(2, "n_first_two", "n_third"))
    longer = longer.select("first", F.concat_ws(" ", "word_first", "word_second", "word_third").alias("phrase"), "n", cuts.alias("best"))

    found = free.unionByName(longer).join(of_length(1, "first", "lang"), "first")
    best_first = lambda *group: F.row_number().over(Window.partitionBy("lang", *group).orderBy(F.desc("best.score"), F.desc("n"), "phrase"))
    if most_phrases is not None:
        # The first of each of 64 parts hold the first of all, so that no task sorts a whole language.
        parts = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
        found = parts.withColumn("rank", best_first("part")).where(F.col("rank") <= most_phrases)
    found = found.withColumn("rank", best_first())
    if most_phrases is not None:
        found = found.where(F.col("rank") <= most_phrases)
    totals = of_length(0, "lang", "n").groupBy("lang").agg(F.sum("n").alias("total"))
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "n", "best.left", "best.right", "total", "best.score")
