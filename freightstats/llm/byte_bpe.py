"""Byte-level BPE encoding of whole texts, long ones in parallel, and decoding.

A long text is cut into chunks that overlap. Chunks are pre-tokenised on
different tasks, and where the pre-token boundaries of two neighbours agree
within their overlap, the text is cut for good: from such a boundary on, both
split the rest of the text alike. The pieces between the cuts are encoded on
their own and their ids put together in order. Texts of one chunk are encoded
where they are read. Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightstats.llm.words import slices

#: How the rank files' vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

IDS = T.ArrayType(T.IntegerType())


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file's bytes, sent to every executor; a vocabulary's size is fixed (about 1 MB)."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@lru_cache(maxsize=2)
def _ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=2)
def _encoding(lines: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(lines), special_tokens={})


@lru_cache(maxsize=2)
def _tokens(lines: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(lines).items()}


def boundaries(chunk: str, first: int, last: int) -> list[int]:
    """Pre-token ends in ``chunk`` from ``first`` to ``last`` that hold however the text goes on.

    The last pre-token may end only because the chunk does. White space before
    a cut would be split differently without the text behind it, so no cut
    follows white space.
    """
    ends = [m.end() for m in regex.finditer(PATTERN, chunk)][:-1]
    return [e for e in ends if first <= e <= last and not chunk[e - 1].isspace()]


def _chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Rows of ``texts`` (``row``, ``key``, ``text``) as numbered chunks that reach ``overlap`` characters into the next."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            parts = [
                (at, k, text[start : start + chunk_chars + overlap])
                for at, text in enumerate(batch.column("text").to_pylist())
                for k, start in enumerate(range(0, max(len(text) - overlap, 1), chunk_chars))
            ]
            at, number, text = (pa.array(x, kind) for x, kind in zip(zip(*parts), (pa.int32(), pa.int32(), pa.string())))
            yield pa.RecordBatch.from_arrays([batch.column("row").take(at), batch.column("key").take(at), number, text], names=out.names)

    out = T.StructType([texts.schema["row"], texts.schema["key"]]).add("chunk", T.IntegerType()).add("text", T.StringType())
    return texts.mapInArrow(cut, out)


def _with_boundaries(chunks: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Adds ``head`` and ``tail``: boundaries in the overlaps with the last and the next chunk.

    Both count from the start of the overlap, so neighbours can be compared.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            heads = [boundaries(t[: 2 * overlap], 1, overlap) for t in texts]
            tails = [[e - chunk_chars for e in boundaries(t, chunk_chars + 1, len(t))] for t in texts]
            found = [pa.array(x, pa.list_(pa.int32())) for x in (heads, tails)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, "head", "tail"])

    return chunks.mapInArrow(scan, T.StructType([*chunks.schema, T.StructField("head", IDS), T.StructField("tail", IDS)]))


def _pieces(scanned: DataFrame, chunk_chars: int) -> DataFrame:
    """Cut neighbours at their first common boundary; each piece can then be encoded alone.

    Where two neighbours have none (a run of letters or blanks fills the
    overlap), the text stays in one piece from there to its end.
    """
    along = Window.partitionBy("row").orderBy("chunk")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.lead("chunk").over(along).isNull()
    cut = (
        scanned.withColumn("end", F.array_min(F.array_intersect("tail", F.lead("head").over(along))))
        .withColumn("last", last)
        .withColumn("start", F.coalesce(F.lag("end").over(along), F.lit(0)))
        .withColumn("joined", F.min(F.when(F.col("end").isNull() & ~F.col("last"), F.col("chunk"))).over(so_far))
        .withColumn("start", F.when(F.col("joined") < F.col("chunk"), 0).otherwise(F.col("start")))
    )
    stop = F.when(F.col("last"), F.length("text")).when(F.col("joined").isNotNull(), chunk_chars).otherwise(F.col("end") + chunk_chars)
    part = F.substring("text", F.col("start") + 1, stop - F.col("start"))
    pieces = cut.select("row", "key", F.coalesce("joined", "chunk").alias("piece"), F.struct("chunk", part.alias("text")).alias("part"))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["text"]), "")
    return pieces.groupBy("row", "key", "piece").agg(whole.alias("text"))


def _encoded(texts: DataFrame, ranks: Broadcast) -> DataFrame:
    """``text`` replaced by ``ids``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in slices(batches, "text"):
            ids = [np.array(encoding.encode_ordinary(t or ""), dtype=np.int32) for t in batch.column("text").to_pylist()]
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=[*batch.schema.names[:-1], "ids"])

    return texts.mapInArrow(encode, T.StructType(texts.schema.fields[:-1]).add("ids", IDS))


def encode(
    docs: DataFrame, ranks: Broadcast, key: str = "doc_id", text: str = "text", chunk_chars: int = 1 << 15, overlap: int = 1 << 10
) -> DataFrame:
    """Token ids of every whole text, as one encoding of the undivided text would give them.

    Returns one row per row of ``docs``: the key and ``ids`` (array of int).
    No special tokens are added, and their strings are ordinary text. NULL and
    empty texts have no ids. ``ranks`` comes from ``load_ranks``.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars + overlap
    short = _encoded(rows.where(~is_long), ranks)
    # Long texts are few but costly: each step deals their chunks out anew.
    long = rows.where(is_long).withColumn("row", F.monotonically_increasing_id())
    chunks = _chunks(long.select("row", "key", "text"), chunk_chars, overlap).repartition("row", "chunk")
    pieces = _pieces(_with_boundaries(chunks, chunk_chars, overlap), chunk_chars).repartition("row", "piece")
    parts = F.array_sort(F.collect_list(F.struct("piece", "ids")))
    joined = _encoded(pieces, ranks).groupBy("row", "key").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
    return short.unionByName(joined.drop("row")).withColumnRenamed("key", key)


def decoded(ids: Column, ranks: Broadcast) -> Column:
    """The bytes that token ids stand for, one after the other; NULL for NULL, an error for an unknown id."""

    @F.arrow_udf(T.BinaryType())
    def concatenate(lists: pa.Array) -> pa.Array:
        tokens = _tokens(ranks.value)
        return pa.array([None if x is None else b"".join([tokens[i] for i in x]) for x in _lists(lists)], pa.binary())

    return concatenate(ids)


def _lists(column: pa.Array) -> Iterator[list[int] | None]:
    for ids in column:
        yield ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else None


@F.arrow_udf(T.StringType())
def ids_sha256(lists: pa.Array) -> pa.Array:
    """SHA-256 of the ids as little-endian unsigned 32-bit integers, in lower-case hex; NULL for NULL."""
    return pa.array([
        sha256(ids.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()).hexdigest() if ids.is_valid else None for ids in lists
    ], pa.string())
