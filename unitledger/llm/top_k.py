"""Exact nearest vectors by inner product, with candidates ruled out dimension block by dimension block.

Vectors lie in blocks that store one dimension after another. Scores grow by a
few dimensions at a time. What the remaining dimensions can still add is at most
the product of both remainders' lengths, so most candidates drop out early and
only survivors are read further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitledger.session import shared_folder

CANDIDATES = 16_384
QUERIES = 1_024
#: Dimensions added to the scores in one step.
STEP = 16


def block_vectors(rows_per_block: int, scale: float | None, dimensions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of vectors, one dimension after another; vectors that are not whole are left out."""

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_block):
                part = batch.slice(start, rows_per_block)
                vectors = part.column(1)
                whole = [i for i, v in enumerate(vectors) if v.is_valid and len(v.values) == dimensions and not v.values.null_count]
                values = np.array([vectors[i].values.to_numpy() for i in whole], np.float64).reshape(-1, dimensions)
                finite = np.isfinite(values).all(axis=1)
                values = np.floor(values[finite] * scale) if scale else values[finite]
                ids = np.array(part.column(0).take(pa.array(whole, pa.int64())), np.int64)[finite]
                if len(ids):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number]), pa.array([ids.tobytes()], pa.binary()), pa.array([values.T.tobytes()], pa.binary())],
                        ["block", "ids", "columns"],
                    )
                    number += 1

    return block


def best_of_block(
    queries: np.ndarray, query_ids: np.ndarray, columns: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, candidate, score) of each query's ``k`` best in one block; ties go to smaller ids."""
    dimensions = len(columns)
    steps = range(0, dimensions, STEP)
    left = [np.sqrt((columns[s:] ** 2).sum(axis=0)) for s in [*steps, dimensions]]
    own_left = [np.sqrt((queries[:, s:] ** 2).sum(axis=1)) for s in [*steps, dimensions]]
    first = queries[:, :STEP] @ columns[:STEP]
    seeds = min(4 * k + 1, len(ids))
    found: tuple[list, list, list] = ([], [], [])
    for i, query in enumerate(queries):
        partial = first[i]
        promising = np.argpartition(-partial, seeds - 1)[:seeds]
        promising = promising[ids[promising] != query_ids[i]]
        scores = query @ columns[:, promising]
        floor = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
        alive = np.flatnonzero(partial + own_left[1][i] * left[1] * (1 + 1e-9) + 1e-6 >= floor)
        partial = partial[alive]
        for step, start in enumerate(steps[1:], 2):
            partial = partial + query[start : start + STEP] @ columns[start : start + STEP, alive]
            kept = partial + own_left[step][i] * left[step][alive] * (1 + 1e-9) + 1e-6 >= floor
            alive, partial = alive[kept], partial[kept]
        other = ids[alive] != query_ids[i]
        alive, partial = alive[other], partial[other]
        best = np.lexsort((ids[alive], -partial))[:k]
        found[0].append(np.full(len(best), query_ids[i]))
        found[1].append(ids[alive[best]])
        found[2].append(partial[best])
    return tuple(np.concatenate(x) for x in found)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: float | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` rows of highest inner product, never itself.

    With ``scale``, components are first multiplied by it and rounded down, which
    makes scores whole numbers. Ties go to the smaller id; fewer rows than ``k``
    are all returned. Rows with a NULL id, a NULL vector, a component that is NULL
    or not finite, or another length than most vectors take no part. An empty
    table gives an empty result. Rows that share an id count as one another's self.

    Blocks of queries meet blocks of candidates; each pair sends on ``k`` rows a query.
    """
    shared_folder(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("query"))
    rows = rows.where("id is not null and vector is not null")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = length["n"] if length else 1
    layout = "block long, ids binary, columns binary"
    candidates = rows.select("id", "vector").mapInArrow(block_vectors(CANDIDATES, scale, dimensions), layout).checkpoint()
    queries = rows.where("query").select("id", "vector").mapInArrow(block_vectors(QUERIES, scale, dimensions), layout)
    lanes = max(1, min(candidates.count(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    dealt = candidates.withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)).cast("int"))
    sent = queries.select(
        F.col("ids").alias("query_ids"), F.col("columns").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, own, ids, columns = (batch.column(i)[row].as_py() for i in range(4))
                found = best_of_block(
                    np.ascontiguousarray(np.frombuffer(own, np.float64).reshape(dimensions, -1).T),
                    np.frombuffer(query_ids, np.int64),
                    np.frombuffer(columns, np.float64).reshape(dimensions, -1),
                    np.frombuffer(ids, np.int64),
                    k,
                )
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    pairs = sent.join(dealt, "lane").select("query_ids", "queries", "ids", "columns")
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
