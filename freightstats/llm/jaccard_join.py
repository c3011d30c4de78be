"""Documents linked by the Jaccard similarity of their word n-grams.

Candidates come from PartEnum signatures. Sets are banded by size; within a
band, two sets that are similar enough differ in at most k n-grams. The hash
space of n-grams is divided into more than k partitions, so both sets hold the
same n-grams in all but k of them, and hashing partitions gives the sets common
signatures. Each set keeps its k + 1 partitions with the rarest contents: one of
them is still common to both, and passages that many documents share bring
together only documents that hold little else. Sets that share signatures,
directly or through others, form a neighbourhood.

Within it, pairs are first compared by sketches of about a byte per n-gram or
less. Sets whose sketches differ in more places than similar sets could are not
linked, so neighbourhoods fall apart into small ones. Only what remains sends
its texts, which are then compared exactly, every pair.

N-grams are compared as 64-bit hashes, and equal sets as one 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightstats.llm.components import connected_components
from freightstats.llm.stored import stored
from freightstats.llm.words import LOWER, as_signed, chained, find_words, hash_spans, mixed, slices, text_bytes

#: A block of sets that are compared in one task holds about so many sets or n-grams.
BLOCK_SETS, BLOCK_SHINGLES = 256, 1 << 19

#: N-grams are counted by so many buckets of their hashes.
BUCKETS = 1 << 20

#: Partitions for each n-gram in which similar sets may differ.
PARTS_PER_DIFFERENCE = 3

#: Signatures meet in so many turns, which bounds the share of them that is on its way at once.
TURNS = 2

_EMPTY = np.iinfo(np.int64).max


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct n-grams of ``width`` words as sorted hashes.

    A text with fewer words has its whole sequence as its only n-gram; one
    without words has none. A-Z count as a-z.
    """
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    hashes, text = hash_spans(data, words.starts, words.ends, LOWER), words.text
    grams = chained(hashes, width)
    whole = text[: len(grams)] == text[width - 1 :] if len(grams) else np.zeros(0, dtype=bool)
    grams, of = grams[whole], text[: len(whole)][whole]
    order = np.lexsort((grams, of))
    grams, of = grams[order], of[order]
    new = np.r_[True, (np.diff(of) != 0) | (grams[1:] != grams[:-1])] if len(grams) else np.zeros(0, dtype=bool)
    sets = np.split(grams[new], np.searchsorted(of[new], np.arange(1, len(column))))
    first = np.r_[0, np.cumsum(words.per_text)]
    for k in np.flatnonzero((words.per_text > 0) & (words.per_text < width)):
        n = words.per_text[k]
        sets[k] = mixed(chained(hashes[first[k] : first[k + 1]], int(n)) + np.uint64(n))
    return sets


def set_hash(grams: np.ndarray) -> int | None:
    """A sorted set's hash as a Spark long; None for an empty set."""
    number = xxhash.xxh3_64_intdigest(grams.tobytes())
    return number - ((number >> 63) << 64) if len(grams) else None


def sketch(grams: np.ndarray) -> bytes:
    """One byte for each partition of a sorted set: the sum of the n-grams in it.

    There are as many partitions as the power of two up to the set's size. An
    n-gram that only one of two sets has changes one byte at most, and adding up
    neighbours gives the sketch of half as many partitions.
    """
    if not len(grams):
        return b""
    level = len(grams).bit_length() - 1
    part = (grams >> np.uint64(64 - level)).astype(np.int64) if level else np.zeros(len(grams), dtype=np.int64)
    return np.bincount(part, weights=(mixed(grams) & np.uint64(255)).astype(float), minlength=1 << level).astype(np.int64).astype(np.uint8).tobytes()


def sketches_allow(sketches: list[bytes], sizes: np.ndarray, percent: int, most_bytes: int = 1 << 24) -> np.ndarray:
    """Which pairs of sets may reach the similarity, as a square of booleans. Pairs that do reach it always may."""
    length, out = np.array([len(s) for s in sketches]), np.zeros((len(sketches),) * 2, dtype=bool)
    for parts in np.unique(length):
        own, others = np.flatnonzero(length == parts), np.flatnonzero(length >= parts)
        rows = {k: np.frombuffer(sketches[k], dtype=np.uint8) for k in others}
        folded = np.stack([r if len(r) == parts else r.reshape(parts, -1).sum(1, dtype=np.uint8) for r in rows.values()])
        mine = folded[np.searchsorted(others, own)]
        differ = np.zeros((len(own), len(others)), dtype=np.int64)
        step = max(1, most_bytes // (len(own) * len(others)))
        for first in range(0, parts, step):
            part = slice(first, first + step)
            differ += (mine[:, None, part] != folded[None, :, part]).sum(2)
        both = sizes[own][:, None] + sizes[others][None, :]
        out[np.ix_(own, others)] = differ * (100 + percent) <= both * (100 - percent)
    # The intersection is no larger than the smaller set, the union no smaller than the larger one.
    return (out | out.T) & (100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes))


@lru_cache(maxsize=4)
def size_bands(percent: int) -> np.ndarray:
    """The largest set size of each band; similar sets lie in the same or neighbouring bands."""
    out, first = [], 1
    while first < 1 << 40:
        out.append(first * 100 // percent)
        first = out[-1] + 1
    return np.array(out)


def bucket_counts(rows: DataFrame, width: int) -> np.ndarray:
    """How often n-grams of each bucket occur in ``rows``; 0 for buckets that are not common.

    Each task counts the n-grams of its texts by ``BUCKETS`` buckets and
    reports those with over twice its average, so the table stays small at any
    input size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in slices(batches, "text"):
            grams = np.concatenate(shingle_sets(batch.column("text"), width))
            total += np.bincount(bucket(grams), minlength=BUCKETS)
        common = np.flatnonzero(total > 2 + 2 * total.mean())
        yield pa.RecordBatch.from_arrays([pa.array(common), pa.array(total[common])], names=["bucket", "seen"])

    found = rows.select("text").mapInArrow(count, "bucket long, seen long").groupBy("bucket").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("seen").to_numpy()
    return counts


def bucket(grams: np.ndarray) -> np.ndarray:
    return (grams % np.uint64(BUCKETS)).astype(np.int64)


def signatures(grams: np.ndarray, percent: int, counts: np.ndarray) -> np.ndarray:
    """PartEnum signatures of a sorted set: if two sets' similarity reaches ``percent``, they share one.

    Similar sets differ in at most ``differ`` partitions. So when all sets rank
    their partitions by one order of contents, the first ``differ`` + 1 of one
    set and of the other have a partition in common. The order puts contents
    with a rare n-gram first and empty partitions last. Of equally rare contents,
    those of more n-grams come first: long texts share single phrases by chance,
    and more of them the more texts there are.
    """
    out, size, band = [], len(grams), int(np.searchsorted(size_bands(percent), len(grams)))
    sums, seen = np.r_[np.uint64(0), np.cumsum(mixed(grams))], np.r_[counts[bucket(grams)], _EMPTY]
    for join_band in (band, band + 1) if size else ():
        largest = int(size_bands(percent)[join_band])
        parts = PARTS_PER_DIFFERENCE * (2 * largest * (100 - percent) // (100 + percent)) + 1
        differ = (size + min(largest, size * 100 // percent)) * (100 - percent) // (100 + percent)
        edges = np.searchsorted(grams, np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts))
        edges = np.r_[0, edges, size]
        found = mixed(sums[edges[1:]] - sums[edges[:-1]] + mixed(np.arange(parts, dtype=np.uint64) + np.uint64(join_band << 40)))
        rarest = np.where(np.diff(edges) > 0, np.minimum.reduceat(seen, edges[:-1]), _EMPTY)
        out.append(found[np.lexsort((found, -np.diff(edges), rarest))[: differ + 1]])
    return np.concatenate(out) if out else grams


def _hashed_sets(rows: DataFrame, width: int) -> DataFrame:
    """``key``, ``n_shingles``, ``set`` (its hash; NULL when empty) and ``sketch`` of each document."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), width)
            sizes, hashes = pa.array([len(s) for s in sets], pa.int64()), pa.array([set_hash(s) for s in sets], pa.int64())
            sketches = pa.array([sketch(s) for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("key"), sizes, hashes, sketches], names=["key", "n_shingles", "set", "sketch"])

    out = T.StructType([rows.schema["key"]]).add("n_shingles", "long").add("set", "long").add("sketch", "binary")
    return rows.mapInArrow(name, out)


def _signatures(rows: DataFrame, width: int, percent: int, counts: Broadcast, turn: int) -> DataFrame:
    """``set`` and ``signature`` for each signature of a turn; of equal sets that a task meets close together, only one has any."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = {set_hash(s): s for s in shingle_sets(batch.column("text"), width) if len(s)}
            signed = [signatures(s, percent, counts.value) for s in found.values()]
            names = np.repeat(np.array(list(found), dtype=np.int64), [len(s) for s in signed])
            of = as_signed(np.concatenate(signed)) if signed else names
            now = of % TURNS == turn
            yield pa.RecordBatch.from_arrays([pa.array(names[now]), pa.array(of[now])], names=["set", "signature"])

    return rows.select("text").mapInArrow(sign, "set long, signature long")


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets reach the similarity, as a square of booleans."""
    sizes = np.array([len(s) for s in sets])
    of = np.repeat(np.arange(len(sets)), sizes)
    _, gram, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(seen > 1)
    column = np.full(len(seen), -1)
    column[shared] = np.arange(len(shared))
    gram, common = column[gram], np.zeros((len(sets), len(sets)), dtype=np.float64)
    order = np.argsort(gram, kind="stable")
    gram, of = gram[order], of[order]
    for first in range(0, len(shared), 4096):
        part = slice(*np.searchsorted(gram, [first, first + 4096]))
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[of[part], gram[part] - first] = 1
        common += has @ has.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``linked`` connects, one fewer than sets for each connected part."""
    out, seen = [], np.zeros(len(linked), dtype=bool)
    for root in range(len(linked)):
        todo = [] if seen[root] else [root]
        seen[root] = True
        while todo:
            at = todo.pop()
            new = np.flatnonzero(linked[at] & ~seen)
            seen[new] = True
            out += [(at, int(k)) for k in new]
            todo += new.tolist()
    return out


def _blocks(members: DataFrame, percent: int) -> DataFrame:
    """Deal the sets of each neighbourhood to tasks that compare two blocks each.

    A small neighbourhood is one block. A larger one is cut by set size, and
    each size band by a hash into blocks; only blocks of the same or
    neighbouring bands meet. Counts per band decide this, so no task has to
    see a whole neighbourhood.
    """
    load = (F.count("*") / BLOCK_SETS + F.sum("n_shingles") / BLOCK_SHINGLES).alias("load")
    band = F.floor(F.log("n_shingles") / (1.000001 * math.log(100 / percent)))
    sized = members.join(members.groupBy("component").agg(load), "component")
    sized = sized.withColumn("band", F.when(F.col("load") <= 1, 0).otherwise(band)).drop("load")
    parts = sized.groupBy("component", "band").agg(load).withColumn("parts", F.ceil("load")).drop("load")
    placed = sized.join(parts, ["component", "band"])
    placed = placed.withColumn("block", F.struct("band", F.pmod(F.xxhash64("set"), "parts").alias("part"))).drop("band", "parts")

    blocks = parts.select("component", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "band")
    blocks = blocks.select("component", F.struct("band", F.col("part").cast("long").alias("part")).alias("block"))
    others = blocks.withColumnRenamed("block", "other")
    near = (F.col("other") >= F.col("block")) & (F.col("other.band") - F.col("block.band") <= 1)
    pairs = blocks.join(others, "component").where(near)
    sides = pairs.select("component", F.col("block").alias("x"), F.col("other").alias("y"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return placed.join(sides, ["component", "block"])


def _neighbours(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a`` and ``b`` from each set to the smallest one that shares a signature with it."""
    counts, hub = rows.sparkSession.sparkContext.broadcast(bucket_counts(rows, width)), F.min("set").over(Window.partitionBy("signature"))
    turns = []
    for turn in range(TURNS):
        near = _signatures(rows, width, percent, counts, turn).select(F.col("set").alias("a"), hub.alias("b")).where("a <> b")
        turns.append(stored(near.distinct(), "signature-links"))
    return reduce(DataFrame.unionByName, turns)


def _possible_links(placed: DataFrame, percent: int) -> DataFrame:
    """Compare the sketches of all sets that meet in a task; returns enough links to connect sets that may be similar."""

    def compare(group: pa.Table) -> pa.Table:
        name, sizes = group.column("set").to_numpy(), group.column("n_shingles").to_numpy()
        links = spanning_links(sketches_allow(group.column("sketch").to_pylist(), sizes, percent))
        a, b = (np.array([link[side] for link in links], dtype=np.int64) for side in (0, 1))
        return pa.table({"a": name[a], "b": name[b]})

    return placed.groupBy("component", "x", "y").applyInArrow(compare, "a long, b long")


def _links(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare all sets that meet in a task; returns enough links to connect them."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        found = shingle_sets(group.column("text").chunk(0), width)
        name = group.column("set").to_numpy()
        # Rows that repeat a key with another text came along with the join.
        own = [k for k, grams in enumerate(found) if set_hash(grams) == name[k]]
        found, name = [found[k] for k in own], name[own]
        links = spanning_links(similar(found, percent))
        a, b = (np.array([link[side] for link in links], dtype=np.int64) for side in (0, 1))
        return pa.table({"a": name[a], "b": name[b]})

    return texts.groupBy("component", "x", "y").applyInArrow(compare, "a long, b long")


def linked_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, percent: int = 90) -> DataFrame:
    """The component of near-duplicates that each document belongs to.

    Two documents link when the intersection of their sets of ``width``-word
    n-grams is at least ``percent`` per cent of the union. Returns one row per
    row of ``docs``: the key, ``n_shingles`` (set size) and ``component_id``,
    the smallest key that can be reached by links. Texts without a word (NULL
    too) link with nothing and are their own component. NULL keys are never
    the smallest. No link is lost, however many documents share a signature.

    Tables between the steps are written to the session's shared folder.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sets = stored(_hashed_sets(rows, width), "sets")

    one_each = sets.groupBy("set", "n_shingles").agg(F.min("key").alias("key"), F.min("sketch").alias("sketch"))
    members = stored(connected_components(_neighbours(rows, width, percent)).withColumnRenamed("node", "set").join(one_each, "set"), "neighbours")
    possible = connected_components(_possible_links(_blocks(members.drop("key"), percent), percent))
    members = stored(members.select("set", "n_shingles", "key").join(possible.withColumnRenamed("node", "set"), "set"), "near-neighbours")

    # Texts join last, so that they travel only once before they meet.
    placed = _blocks(members, percent).select("key", "set", "component", "x", "y")
    texts = rows.withColumnRenamed("key", "_key").join(placed, F.col("_key").eqNullSafe(F.col("key"))).drop("_key", "key")
    found = connected_components(_links(texts, width, percent))

    placed = sets.drop("sketch").join(found.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("key").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("component").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id")
    )


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns kept, that stay when each component of near-duplicates keeps one.

    Rows are told apart by a hash of key and text, so rows with a NULL or
    repeated key are judged by their own text; the smallest hash stays, and one
    row of those that repeat it.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(key, text).alias("id"), F.col(text).alias("text"))
    gone = linked_documents(rows, "id", "text", width, percent).where("component_id <> id").select(F.col("id").alias("gone"))
    left = rows.join(stored(gone, "similar"), F.col("id") == F.col("gone"), "left_anti")
    repeated = stored(docs.groupBy(F.xxhash64(key, text).alias("repeated")).count().where("count > 1").select("repeated"), "repeated-rows")
    if not repeated.isEmpty():
        again = F.col("id") == F.col("repeated")
        left = left.join(repeated, again, "left_anti").unionByName(left.join(repeated, again, "left_semi").dropDuplicates(["id"]))
    return left.select("row.*")
