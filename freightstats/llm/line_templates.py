"""Drop lines whose template recurs across documents.

Boilerplate rarely repeats letter by letter: names, dates and numbers vary. A
tree of fixed depth groups lines as log parsers do: first by their number of
tokens, then by their leading tokens, tokens with a digit counting as variable
fields. Within a leaf, a token that few documents have at its place is a
variable field too. What remains is the line's template; when enough documents
share it, the lines that follow it go.

Very short lines have no room for fields: they go when enough documents have
them word for word. Long lines do not agree word for word by chance, so for
them two documents are enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightstats.llm.stored import stored
from freightstats.llm.words import as_signed, chained, find_words, hash_spans, mixed, slices, text_bytes

DIGITS = np.isin(np.arange(256), list(b"0123456789"))
FIELD = np.uint64(0x2A)


def parsed_lines(column: pa.Array, depth: int) -> tuple[np.ndarray, ...]:
    """All lines with a token: text, line number, leaf, first token and number of tokens; all tokens' hashes; and all words' own.

    Tokens with a digit share one hash, words do not. Lines are split at line feeds.
    """
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    digits = np.r_[0, np.cumsum(DIGITS[data], dtype=np.int64)]
    hashes = hash_spans(data, words.starts, words.ends)
    tokens = np.where(digits[words.ends] > digits[words.starts], FIELD, hashes)
    breaks, text = np.flatnonzero(data == 0x0A), words.text
    line = np.searchsorted(breaks, words.starts) - np.searchsorted(breaks, offsets)[text]
    first = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(line) != 0)]) if len(text) else np.zeros(0, dtype=np.int64)
    count = np.diff(np.r_[first, len(text)])
    leaf = mixed(count.astype(np.uint64))
    for k in range(depth):
        at = np.minimum(first + k, max(len(tokens) - 1, 0))
        leaf = mixed(leaf + np.where(count > k, tokens[at] if len(tokens) else FIELD, np.uint64(0)))
    return text[first], line[first], leaf, first, count, tokens, hashes


def _leaves(rows: DataFrame, depth: int, least_tokens: int) -> DataFrame:
    """``key`` and ``leaf`` once for each leaf that a text has a line of enough tokens in."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, _, leaf, _, count, _, _ = parsed_lines(batch.column("text"), depth)
            text, leaf = text[count >= least_tokens], leaf[count >= least_tokens]
            _, once = np.unique(np.c_[text.astype(np.uint64), leaf], axis=0, return_index=True)
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(text[once])), pa.array(as_signed(leaf[once]))], names=out.names)

    out = T.StructType([rows.schema["key"], T.StructField("leaf", T.LongType())])
    return rows.mapInArrow(parse, out)


def _lines(rows: DataFrame, depth: int) -> DataFrame:
    """The lines of ``rows`` that fall into one of the row's ``leaves``, with their tokens' hashes."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, line, leaf, first, count, tokens, _ = parsed_lines(batch.column("text"), depth)
            leaves = [set(x) for x in batch.column("leaves").to_pylist()]
            wanted = [k for k, (t, one) in enumerate(zip(text, as_signed(leaf).tolist())) if one in leaves[t]]
            found = [as_signed(tokens[first[k] : first[k] + count[k]]) for k in wanted]
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(text[wanted])), pa.array(line[wanted], pa.int32()),
                pa.array(as_signed(leaf[wanted])), pa.array(found, pa.list_(pa.int64())),
            ], names=out.names)

    out = T.StructType([rows.schema["key"], T.StructField("line", T.IntegerType()), T.StructField("leaf", T.LongType()), T.StructField("tokens", T.ArrayType(T.LongType()))])
    return rows.mapInArrow(parse, out)


def _repeated_lines(rows: DataFrame, least_docs: int, least_tokens: int, long_tokens: int) -> DataFrame:
    """``key`` and ``line`` of lines that enough documents have word for word: ``least_docs`` for short lines, two for long ones."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, line, _, first, count, _, words = parsed_lines(batch.column("text"), 0)
            place = np.arange(len(words)) - np.repeat(first, count)
            same = mixed(np.add.reduceat(mixed(words + mixed(place.astype(np.uint64))), first)) if len(first) else words
            taken = (count < least_tokens) | (count > long_tokens)
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(text[taken])), pa.array(line[taken], pa.int32()), pa.array(as_signed(same[taken])),
                pa.array(np.where(count > long_tokens, min(2, least_docs), least_docs)[taken], pa.int32()),
            ], names=out.names)

    out = T.StructType([rows.schema["key"], T.StructField("line", T.IntegerType()), T.StructField("same", T.LongType()), T.StructField("least", T.IntegerType())])
    lines = stored(rows.mapInArrow(parse, out), "same-lines")
    docs_of = lines.select("same", "least", "key").distinct().groupBy("same", "least").count()
    return lines.join(docs_of.where(F.col("count") >= F.col("least")).select("same"), "same").select("key", "line")


def recurring_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", depth: int = 3, least_docs: int = 5,
    least_tokens: int = 4, least_constant: float = 0.6, long_tokens: int = 50,
) -> DataFrame:
    """``key`` and ``line`` (from 0) of every line whose template recurs in ``least_docs`` documents.

    Lines of fewer than ``least_tokens`` tokens recur only word for word. Lines
    of more than ``long_tokens`` also go when two documents have them word for word.
    Templates of which less than ``least_constant`` is constant say too little
    and are left alone.
    Rows that repeat a key count as one document.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    leaves = _leaves(rows, depth, least_tokens)
    common = leaves.groupBy("leaf").count().where(F.col("count") >= least_docs).select("leaf")
    wanted = leaves.join(common, "leaf").groupBy(F.col("key").alias("_key")).agg(F.collect_set("leaf").alias("leaves"))
    lines = stored(_lines(rows.join(wanted, F.col("key").eqNullSafe(F.col("_key"))).drop("_key"), depth), "lines")

    places = lines.select("key", "line", "leaf", F.posexplode("tokens").alias("place", "token"))
    constant = places.groupBy("leaf", "place", "token").agg((F.count("*") >= least_docs).alias("constant")).where("constant")
    field = F.when(F.col("constant"), F.xxhash64("place", "token"))
    templates = places.join(constant, ["leaf", "place", "token"], "left").groupBy("key", "line", "leaf").agg(
        F.bit_xor(field).alias("template"), F.avg(F.when(F.col("constant"), 1.0).otherwise(0.0)).alias("share")
    )
    templates = templates.where(F.col("share") >= least_constant)
    docs_of = templates.groupBy("leaf", "template", "key").agg(F.lit(1).alias("one")).groupBy("leaf", "template").agg(F.sum("one").alias("n"))
    shared = docs_of.where(F.col("n") >= least_docs).drop("n")
    found = templates.join(shared, ["leaf", "template"]).select("key", "line")
    return found.union(_repeated_lines(rows, least_docs, least_tokens, long_tokens)).select(F.col("key").alias(key), "line").distinct()


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Each document's key, its ``text`` without recurring lines, ``n_lines`` and ``n_dropped``.

    One row per row of ``docs``. A NULL text stays NULL, with no lines. Rows are
    told apart by a hash of key and text, so texts that share a key count apart.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))
    gone = recurring_lines(rows, "row", "text", **options).groupBy("row").agg(F.collect_set("line").alias("gone"))
    rows = rows.join(gone, "row", "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, k: ~F.array_contains("gone", k))
    left = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    dropped = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(lines))
    return rows.select(F.col("key").alias(key), left.alias(text), n_lines.alias("n_lines"), dropped.alias("n_dropped"))
