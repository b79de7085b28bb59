"""Mine hard negatives: for each anchor and positive, the closest rows of other labels that do not beat the positive.

An anchor's positives set upper limits that overlap: what may serve a weak positive
may serve every stronger one as well. The limits therefore cut the scores into slots
without overlap. Each task keeps the best rows of every slot, tasks are combined slot
by slot, and a positive's negatives are the best of its own slot and those below it.
So one pass over all rows answers every positive of an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitledger.session import shared_folder

#: Bytes of vectors in one block; a pair of blocks is what a task holds at once.
BLOCK_BYTES = 4 << 20
MOST_ANCHORS = 512
BLOCK = "lane int, ids binary, labels binary, limits binary, vectors binary"
FOUND = "anchor_id long, slot int, vec_id long, score double"


def whole_vectors(column: pa.Array, dimensions: int, scale: float | None) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows, shorter ones filled up with zeros, and which of them hold finite numbers only."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.zeros((len(column), dimensions))
    values[np.arange(dimensions) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    finite = np.isfinite(values).all(axis=1)
    return np.floor(values[finite] * scale) if scale else values[finite], finite


def blocks_of(dimensions: int, scale: float | None, lanes: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of up to ``most`` rows, sorted by label and dealt to the lanes in turn."""

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane = TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                vectors, finite = whole_vectors(part.column(2), dimensions, scale)
                ids, labels = (part.column(i).to_numpy()[finite] for i in range(2))
                order = np.argsort(labels, kind="stable")
                limits = part.column(3).filter(pa.array(finite)).take(pa.array(order))
                parts = (ids[order].tobytes(), labels[order].tobytes(), b"".join(limits.to_pylist()), vectors[order].tobytes())
                if len(order):
                    yield pa.RecordBatch.from_arrays([pa.array([lane % lanes], pa.int32()), *(pa.array([p]) for p in parts)], BLOCK_NAMES)
                    lane += 1

    return block


BLOCK_NAMES = [field.split()[0] for field in BLOCK.split(", ")]


def best_in_slots(scores: np.ndarray, ids: np.ndarray, uppers: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and slots of the ``k`` best scores of each slot; ``uppers`` are the slots' upper limits, rising.

    Slot 0 reaches down without end. Scores above all limits are in no slot. Ties go to smaller ids.
    """
    slots = np.searchsorted(uppers, scores)
    inside = np.flatnonzero(slots < len(uppers))
    if len(inside) > 4 * k * len(uppers):
        # Only scores that reach their slot's k-th best can be among its best.
        floors = np.full(len(uppers), -np.inf)
        for slot in range(len(uppers)):
            own = scores[inside[slots[inside] == slot]]
            if len(own) > k:
                floors[slot] = np.partition(own, len(own) - k)[len(own) - k]
        inside = inside[scores[inside] >= floors[slots[inside]]]
    order = inside[np.lexsort((ids[inside], -scores[inside], slots[inside]))]
    sorted_slots = slots[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_slots, sorted_slots)
    return order[rank < k], sorted_slots[rank < k]


def search(positives: bool, k: int, dimensions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best rows of each anchor and slot in pairs of blocks: of the anchor's label, or of all others."""

    def find(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], found: list) -> None:
        for label in np.unique(anchors["labels"]):
            own = np.flatnonzero(anchors["labels"] == label)
            same = slice(*np.searchsorted(rows["labels"], [label, label + 1]))
            scope = same if positives else slice(None)
            scores = anchors["vectors"][own] @ rows["vectors"][scope].T
            if not positives:
                scores[:, same] = np.inf  # above every limit
            ids = rows["ids"][scope]
            for anchor, line in zip(own, scores, strict=True):
                if positives:
                    line[ids == anchors["ids"][anchor]] = np.inf
                at, slots = best_in_slots(line, ids, anchors["limits"][anchor], k)
                found.append((np.full(len(at), anchors["ids"][anchor]), slots.astype(np.int32), ids[at], line[at]))

    def unpack(batch: pa.RecordBatch, row: int, first: int) -> dict[str, np.ndarray]:
        ids, labels, limits, vectors = (batch.column(first + i)[row].as_py() for i in range(4))
        count = len(ids) // 8
        return {
            "ids": np.frombuffer(ids, np.int64),
            "labels": np.frombuffer(labels, np.int64),
            "limits": np.frombuffer(limits).reshape(count, -1),
            "vectors": np.frombuffer(vectors).reshape(count, dimensions),
        }

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found: list = []
                find(unpack(batch, row, 0), unpack(batch, row, 4), found)
                columns = [pa.array(np.concatenate(part)) for part in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "slot", "vec_id", "score"])

    return pairs


def top_rows(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each anchor and slot, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    label: Column,
    positives: int = 5,
    negatives: int = 5,
    least_share: tuple[int, int] = (80, 100),
    scale: float | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    A row's score is its inner product with the anchor. An anchor's positives are its
    best rows of the same label. The negatives of a positive are the best rows of other
    labels that score no higher than it and at least ``least_share`` of it. Ties go to
    smaller ids, and where there are fewer rows all are returned. A positive below zero
    has no negatives.

    With ``scale``, components are first multiplied by it and rounded down; scores are
    exact as long as they stay under 2**53. Rows with a NULL id, label or vector, or a
    component that is NULL or not finite, take no part. Shorter vectors count as filled
    up with zeros. Rows that share an id are not one another's positives. An empty table
    gives an empty result; other columns are not read.

    Anchors are sent to every lane of blocks, so each task meets all of them in turn
    and holds one pair of blocks. What tasks send on does not grow with the rows.
    """
    spark = vectors.sparkSession
    shared_folder(spark)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        label.cast("long").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        is_anchor.alias("anchor"),
    ).dropna(subset=["id", "label", "vector"])
    dimensions = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 1)
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    most = max(1, BLOCK_BYTES // (8 * dimensions))

    def blocks(some: DataFrame, limits: Column, size: int) -> DataFrame:
        return some.select("id", "label", "vector", limits.alias("limits")).mapInArrow(blocks_of(dimensions, scale, lanes, size), BLOCK)

    candidates = blocks(rows, F.lit(b""), most).checkpoint()

    def meet(some: DataFrame, limits: Column, same_label: bool, k: int) -> DataFrame:
        sent = blocks(some, limits, min(most, MOST_ANCHORS)).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
        sent = sent.select("lane", *(F.col(name).alias(f"anchor_{name}") for name in BLOCK_NAMES[1:]))
        # A given number of partitions is kept, where small ones would be joined into few long tasks.
        pairs = sent.repartition(lanes, "lane").join(candidates.repartition(lanes, "lane"), "lane").drop("lane")
        return top_rows(pairs.mapInArrow(search(same_label, k, dimensions), FOUND), k)

    anchors = rows.where("anchor")
    no_limit = F.lit(np.array([np.finfo(np.float64).max]).tobytes())
    chosen = meet(anchors, no_limit, True, positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    @F.pandas_udf("binary")
    def as_limits(scores):
        """Rising limits, as many for each anchor; repeated ones make empty slots."""
        return scores.map(lambda s: np.pad(np.sort(s), (0, positives - len(s)), "edge").tobytes())

    limited = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("positive_score").alias("scores"))
    limited = anchors.join(limited, "id")
    slots = meet(limited, as_limits("scores"), False, negatives)
    by_anchor = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))).alias("best"))
    # Of all slots up to the positive's own the best come first, and the lower limit only ends the list.
    allowed = F.slice(F.filter("best", lambda row: -row["below"] <= F.col("positive_score")), 1, negatives)
    low, whole = least_share
    close = F.filter(allowed, lambda row: -row["below"] * whole >= F.col("positive_score") * low)
    mined = chosen.join(by_anchor, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(close).alias("place", "row"))
    return mined.select(
        "anchor_id",
        "positive_id",
        (F.col("place") + 1).alias("rank"),
        F.col("row.vec_id").alias("negative_id"),
        "positive_score",
        (-F.col("row.below")).alias("negative_score"),
    )
