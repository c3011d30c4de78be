"""Mine hard negatives: rows of other labels that are nearly as close to an anchor as its positives.

Candidates are ordered along a Hilbert curve and stored in Parquet as blocks of
neighbours. Each block has a zone map, the least and greatest value of every
dimension. Interval arithmetic on it bounds the scores that an anchor can reach
in the block, and so tells which files and blocks the anchor's windows must
read. A window is a range of scores of which the first rows are wanted.

Windows are answered in two rounds. The first reads every sixteenth block. What
it finds bounds the scores that still matter, so the second passes on few rows
per window, however many tasks there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightstats.llm.hilbert import hilbert_positions
from freightstats.session import run_folder

CURVE_DIMENSIONS, CURVE_BITS = 16, 3
BLOCK_ROWS = 1024
SEED_SHARE = 16
ANCHOR_ROWS = 512
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

BLOCKS = "block long, ids binary, labels binary, points binary, low array<long>, high array<long>"
FOUND = "window long, id long, score long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def scaled(vector: Column, scale: int) -> Column:
    """Whole numbers in place of the components: each one times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def _matrix(points: pa.Array, dimensions: int) -> np.ndarray:
    """One row per point; shorter ones end in zeros."""
    out = np.zeros((len(points), dimensions), dtype=np.int64)
    size = np.diff(points.offsets.to_numpy())
    row = np.repeat(np.arange(len(points)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = points.flatten().to_numpy(zero_copy_only=False)
    return out


def _spread(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                column = batch.column("point")
                x = _matrix(column, max(np.diff(column.offsets.to_numpy()).max(), 1)).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(x.shape[1])), pa.array(x.sum(0)), pa.array((x * x).sum(0)), pa.array(np.full(x.shape[1], float(len(x))))], names=["d", "s", "q", "n"])

    sums = points.select("point").mapInArrow(add, "d long, s double, q double, n double")
    rows = sorted(sums.groupBy("d").agg(F.sum("s"), F.sum("q"), F.max("d")).collect())
    count = max(points.count(), 1)
    mean = np.array([r[1] for r in rows]) / count
    return mean, np.sqrt(np.maximum(np.array([r[2] for r in rows]) / count - mean**2, 0))


def write_blocks(points: DataFrame, folder: str) -> int:
    """Store ``points`` (``id``, ``label``, ``point``) as blocks along the curve; returns the number of dimensions.

    The curve runs through the dimensions that vary most, in steps of half a
    standard deviation.
    """
    mean, deviation = _spread(points)
    dimensions = len(mean)
    chosen = np.argsort(-deviation, kind="stable")[:CURVE_DIMENSIONS]
    steps = 1 << CURVE_BITS

    @F.arrow_udf("long")
    def place(point: pa.Array) -> pa.Array:
        x = (_matrix(point, dimensions)[:, chosen] - mean[chosen]) / np.maximum(deviation[chosen] / 2, 1e-9)
        return pa.array(hilbert_positions(np.clip(np.floor(x) + steps // 2, 0, steps - 1), CURVE_BITS) if len(chosen) else np.zeros(len(x), dtype=np.int64))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= BLOCK_ROWS:
                rows = pa.Table.from_batches(held)
                yield block(rows.slice(0, BLOCK_ROWS))
                held = rows.slice(BLOCK_ROWS).to_batches()
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    def block(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        x = _matrix(rows["point"].chunk(0), dimensions)
        ids, labels = (rows[c].to_numpy().astype(np.int64) for c in ("id", "label"))
        return pa.RecordBatch.from_pylist([{"ids": ids.tobytes(), "labels": labels.tobytes(), "points": x.astype(_width(x.min(0), x.max(0))).tobytes(), "low": x.min(0), "high": x.max(0)}])

    ordered = points.withColumn("place", place("point")).repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    blocks = ordered.select("id", "label", "point").mapInArrow(pack, BLOCKS.removeprefix("block long, "))
    number = F.monotonically_increasing_id()
    # A partition's blocks stay in one file, so that whole files can be left out.
    blocks.select(number.alias("block"), "*", F.shiftright(number, 33).cast("int").alias("file")).write.partitionBy("file").parquet(folder)
    return dimensions


def _width(low: np.ndarray, high: np.ndarray) -> type:
    """The shortest whole numbers that hold a block's components."""
    most = max(-int(low.min(initial=0)), int(high.max(initial=0)))
    return np.int16 if most < 1 << 15 else np.int32 if most < 1 << 31 else np.int64


def _exact(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type that holds the scores of both sides' points, and all partial sums, without rounding."""
    most = np.sqrt((a.astype(float) ** 2).sum(1).max(initial=0) * (b.astype(float) ** 2).sum(1).max(initial=0))
    return np.float32 if most < 1 << 23 else np.float64 if most < 1 << 52 else np.int64


def _reach(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each anchor can reach between two corners of a box, with room for rounding."""
    above, below = np.maximum(anchors, 0).astype(float), np.minimum(anchors, 0).astype(float)
    slack = 1e-12 * ((above - below) @ np.maximum(np.abs(low), np.abs(high)))
    return above @ low + below @ high - slack, above @ high + below @ low + slack


def first_rows(window: np.ndarray, row: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Which entries are among the first ``most`` of their window, by score and then the smaller id; in that order."""
    order = np.lexsort((row, -score, window))
    of = window[order]
    start = np.flatnonzero(np.r_[True, of[1:] != of[:-1]]) if len(of) else np.zeros(0, dtype=np.int64)
    place = np.arange(len(of)) - np.repeat(start, np.diff(np.r_[start, len(of)]))
    return order[place < most]


class Windows:
    """Ranges of scores, some per anchor, of whose rows the first ``most`` are wanted.

    ``own`` windows take rows of the anchor's label, others all but these.
    """

    def __init__(self, anchors: pa.Table, dimensions: int, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, most: int, own: bool):
        self.ids, self.labels = (anchors[c].to_numpy().astype(np.int64) for c in ("id", "label"))
        points = anchors["point"].combine_chunks()
        self.points = _matrix(points.chunk(0) if isinstance(points, pa.ChunkedArray) else points, dimensions)
        self.anchor, self.low, self.high, self.most, self.own = anchor, low, high, most, own

    def wanted(self, block: dict, floor: np.ndarray | None = None) -> np.ndarray:
        """The windows that a block may have rows for, by its zone map; ``floor`` is the least score that still matters."""
        least, greatest = _reach(self.points, np.array(block["low"]), np.array(block["high"]))
        return np.flatnonzero((greatest[self.anchor] >= (self.low if floor is None else floor)) & (least[self.anchor] <= self.high))

    def search(self, blocks: Iterator[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, id and score of the first rows of each window among the blocks."""
        found, waiting = [np.zeros((3, 0), dtype=np.int64)], 0
        # Rows must beat the last of a full window: by score, or by id where scores are equal.
        floor, floor_id = self.low.copy(), np.full(len(self.low), HIGHEST)

        def settle() -> None:
            window, row, score = held = np.concatenate(found, axis=1)
            kept = held[:, first_rows(window, row, score, self.most)]
            count = np.bincount(kept[0], minlength=len(floor))
            full = np.flatnonzero(count >= self.most)
            floor_id[full], floor[full] = kept[1:, np.cumsum(count)[full] - 1]
            found[:] = [kept]

        for block in blocks:
            wanted = self.wanted(block, floor)
            ids, labels = (np.frombuffer(block[c], dtype=np.int64) for c in ("ids", "labels"))
            width = _width(np.array(block["low"]), np.array(block["high"]))
            points = np.frombuffer(block["points"], dtype=width).reshape(len(ids), -1)
            number = _exact(self.points, points)
            points = points.T.astype(number)
            for part in np.split(wanted, np.flatnonzero(np.diff(self.anchor[wanted] // ANCHOR_ROWS)) + 1):
                if not len(part):
                    continue
                anchors, at = np.unique(self.anchor[part], return_inverse=True)
                scores = self.points[anchors].astype(number) @ points
                fits = (self.labels[anchors, None] == labels) == self.own
                fits &= self.ids[anchors, None] != ids
                scores, fits = scores[at], fits[at]
                fits &= (scores >= floor[part, None]) & (scores <= self.high[part, None])
                window, row = np.nonzero(fits)
                window, row, score = part[window], ids[row], scores[window, row].astype(np.int64)
                ahead = (score > floor[window]) | (row < floor_id[window])
                found.append(np.stack([window, row, score])[:, ahead])
                waiting += int(ahead.sum())
                if waiting > 2 * self.most * len(floor):
                    settle()
                    waiting = 0
        settle()
        return tuple(found[0])


def answer(spark: SparkSession, folder: str, windows: Windows) -> pa.Table:
    """``window``, ``id``, ``score`` and ``rank`` of every window's first rows among all blocks in ``folder``."""
    table = spark.read.schema(f"{BLOCKS}, file int").parquet(folder)
    is_seed = F.pmod(F.xxhash64("block"), F.lit(SEED_SHARE)) == 0

    def round_over(blocks: DataFrame) -> DataFrame:
        shared = spark.sparkContext.broadcast(windows)

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [r for r in batch.to_pylist() if len(shared.value.wanted(r))]
                yield pa.RecordBatch.from_pylist([{"file": r["file"]} for r in rows], schema=pa.schema([("file", pa.int32())]))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = shared.value.search(row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["window", "id", "score"])

        files = [r["file"] for r in blocks.select("file", "low", "high").mapInArrow(choose, "file int").distinct().collect()]
        return blocks.where(F.col("file").isin(files)).drop("file").mapInArrow(search, FOUND)

    def first(found: DataFrame) -> pa.Table:
        by_score = Window.partitionBy("window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= windows.most).toArrow()

    seeds = first(round_over(table.where(is_seed)))
    last = seeds.filter(pc.equal(seeds["rank"], windows.most))
    windows.low = windows.low.copy()
    windows.low[last["window"].to_numpy()] = last["score"].to_numpy()
    rest = round_over(table.where(~is_seed))
    return first(rest.unionByName(spark.createDataFrame(seeds.select(["window", "id", "score"]), FOUND)))


def hard_negatives(
    rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", *,
    positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100, scale: int = 256, anchors_at_once: int = 16_384,
) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels within a window of scores.

    A score is the inner product of two vectors whose components are first
    multiplied by ``scale`` and rounded down; it must fit 64 bits. Higher scores
    come first, then smaller keys. An anchor's positives are the first
    ``positives`` other rows of its label. A negative's score lies between
    ``least_percent`` and ``most_percent`` of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a NULL key, label,
    vector or component, or with a component that is not finite, take no part.
    Shorter vectors count as ending in zeros. Of rows that repeat a key, one with
    the least label and vector takes part.

    Blocks and results are written to the session's shared folder. Anchors are
    taken ``anchors_at_once`` at a time (about 8 MB of 64 dimensions), which bounds what
    every task is sent and what returns to the driver.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "hard-negatives")
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & complete(F.col(vector)))
    content = F.struct(F.col(label).cast("long").alias("label"), scaled(F.col(vector), scale).alias("point"), is_anchor.alias("is_anchor"))
    points = usable.select(F.col(key).cast("long").alias("id"), content.alias("row")).groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    points.write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    dimensions = write_blocks(points, f"{folder}/blocks")

    anchors = points.where("is_anchor").drop("is_anchor")
    passes = max(1, -(-anchors.count() // anchors_at_once))
    # In two steps, so that products of large scores stay within 64 bits.
    percent = lambda score, share: score // 100 * share + score % 100 * share // 100
    for k in range(passes):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == k).toArrow()
        every = np.arange(some.num_rows)
        near = answer(spark, f"{folder}/blocks", Windows(some, dimensions, every, np.full(len(every), LOWEST), np.full(len(every), HIGHEST), positives, own=True))
        anchor, positive, score = (near[c].to_numpy() for c in ("window", "id", "score"))
        order = np.argsort(anchor, kind="stable")
        anchor, positive, score = anchor[order], positive[order], score[order]
        least, most = -percent(-score, least_percent), percent(score, most_percent)
        found = answer(spark, f"{folder}/blocks", Windows(some, dimensions, anchor, least, most, negatives, own=False))
        window = found["window"].to_numpy()
        out = pa.table({
            "anchor_id": some["id"].to_numpy()[anchor[window]], "positive_id": positive[window], "rank": found["rank"],
            "negative_id": found["id"], "positive_score": score[window], "negative_score": found["score"],
        })
        spark.createDataFrame(out, MINED).write.parquet(f"{folder}/found/{k}")
    return spark.read.schema(MINED).parquet(*(f"{folder}/found/{k}" for k in range(passes)))
