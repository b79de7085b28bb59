"""Link documents whose sets of word runs overlap, and group what is linked.

Texts are compared as sets of five-word runs. Comparing all pairs is out of
reach, so sets are split again and again by tokens sampled from them: sets that
share much also share most samples and stay together, until the buckets are
small enough to compare every pair. One run misses some pairs; as many runs are
made as the wanted recall needs. Runs compare small sketches and only propose
groups. Within a proposed group the full sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.llm.components import connected_components, local_roots
from unitledger.llm.words import mix, shingle_hashes, word_hashes
from unitledger.session import shared_folder

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Share of links at the threshold itself that the runs together find; closer texts are found more surely.
RECALL = 0.9998
#: Samples in a sketch, a byte each.
SKETCH = 64
#: Largest bucket compared at once.
BUCKET = 1000
#: Splits of a bucket before its sets are taken to be copies of each other.
SPLITS = 8
#: Sets compared in full at once.
BLOCK = 256
#: Hashes handled at once while sampling a long text.
SAMPLED_AT_ONCE = 1 << 15


def run_count(threshold: float, recall: float) -> int:
    """Runs needed if a pair has to share three samples in a row to be compared in one of them."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**3))


def sample_tokens(tokens: np.ndarray, samples: int) -> np.ndarray:
    """The same draw from every set: two sets agree in a sample with the probability of their Jaccard similarity."""
    factors = mix(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1)
    lowest = np.full(samples, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(tokens), SAMPLED_AT_ONCE):
        part = tokens[start : start + SAMPLED_AT_ONCE]
        np.minimum(lowest, np.array([(part * factor).min() for factor in factors]), out=lowest)
    return lowest


def sketch_texts(runs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, tokens, sketches = [], [], []
            for text in batch.column(1):
                sets = np.unique(shingle_hashes(word_hashes(text.as_py()), SHINGLE_WORDS))
                if not len(sets):
                    nodes.append(None)
                    tokens.append(None)
                    sketches.append(None)
                    continue
                samples = mix(sample_tokens(sets, runs + SKETCH))
                nodes.append(xxhash.xxh3_64_intdigest(sets.tobytes()) - (1 << 63))
                tokens.append(samples[:runs].view(np.int64))
                sketches.append(samples[runs:].astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array(tokens, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["id", "node", "tokens", "sketch"],
            )

    return sketch


def propose_links(least_alike: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare all sketches of a bucket; input sorted by path and node has them in one piece.

    Each set is linked to the smallest node it is connected to, so that different runs give equal links.
    """

    def compare(paths: np.ndarray, nodes: np.ndarray, sketches: np.ndarray) -> pa.RecordBatch:
        left, right = [], []
        ahead = np.arange(len(paths) - 1)
        distance = 1
        while len(ahead):
            ahead = ahead[ahead + distance < len(paths)]
            ahead = ahead[paths[ahead] == paths[ahead + distance]]
            alike = (sketches[ahead] == sketches[ahead + distance]).sum(axis=1) >= least_alike * SKETCH
            left.append(ahead[alike])
            right.append(ahead[alike] + distance)
            distance += 1
        if not left:
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, ["left", "right"])
        roots = local_roots(len(paths), np.concatenate(left), np.concatenate(right))
        linked = np.flatnonzero(roots != np.arange(len(paths)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[roots[linked]])], ["left", "right"])

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: tuple[np.ndarray, ...] | None = None
        for batch in batches:
            rows = (
                batch.column(0).to_numpy(),
                batch.column(1).to_numpy(),
                np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, SKETCH),
            )
            if kept is not None:
                rows = tuple(map(np.concatenate, zip(kept, rows, strict=True)))
            if not len(rows[0]):
                continue
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            kept = tuple(column[last:] for column in rows)
            if last:
                yield compare(*(column[:last] for column in rows))
        if kept is not None:
            yield compare(*kept)

    return propose


def bucket_sets(sets: DataFrame) -> DataFrame:
    """(path, node, sketch): every run's buckets, none much larger than ``BUCKET``.

    A bucket that is too large is split by one more sample of each set. Sets that
    still agree after ``SPLITS`` samples are near copies of each other; they are
    dealt to blocks at random, in another way in each run, and stay connected
    through their many links.
    """
    level = sets.select("node", "sketch", F.posexplode("tokens").alias("run", "token")).select(
        F.xxhash64("run", "token").alias("path"), "node", "sketch"
    )
    done = []
    for split in range(SPLITS + 1):
        large = (
            level.groupBy("path").agg(F.count("*").alias("sets")).where(F.col("sets") > BUCKET).checkpoint()
        )
        if not large.limit(1).count():
            break
        done.append(level.join(large, "path", "left_anti"))
        rest = level.join(large, "path")
        if split < SPLITS:
            at = F.pmod(F.xxhash64("path"), F.lit(SKETCH)).cast("int") + 1
            further = F.substring("sketch", at, F.lit(1))
        else:
            further = F.pmod(F.xxhash64("node", "path"), F.ceil(F.col("sets") / BUCKET))
        level = rest.select(F.xxhash64("path", further).alias("path"), "node", "sketch").checkpoint()
    for part in done:
        level = level.union(part)
    return level


def verify_links(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Exact Jaccard similarity of all pairs in a block, or between two blocks of one group."""

    def overlaps(sets: list[np.ndarray]) -> np.ndarray:
        tokens = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        _, columns, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        shared = counts[columns] > 1
        columns, owners = np.unique(columns[shared], return_inverse=True)[1], owners[shared]
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(columns, kind="stable")
        columns, owners = columns[order], owners[order]
        width = 4096
        for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
            low, high = np.searchsorted(columns, (first, first + width))
            part = np.zeros((len(sets), width), np.float32)
            part[owners[low:high], columns[low:high] - first] = 1
            common += part @ part.T
        return common

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        common = overlaps(sets)
        linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        blocks = group["block"].to_numpy()
        if group["first"].iat[0] != group["second"].iat[0]:
            linked &= blocks[:, None] != blocks[None, :]
        left, right = np.nonzero(np.triu(linked))
        roots = local_roots(len(sets), left, right)
        nodes = group["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "root": nodes[roots], "links": linked @ group["copies"].to_numpy()})

    return verify


def set_of_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(shingle_hashes(word_hashes(text.as_py()), SHINGLE_WORDS)).tobytes() for text in batch.column(0)]
        nodes = [xxhash.xxh3_64_intdigest(s) - (1 << 63) for s in sets]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "shingles"])


def join_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(doc_id, class_id, links) for every row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of five-word
    runs, in lower case, is at least ``threshold``; a shorter text is one run.
    ``links`` counts the other rows a document is linked to, copies included.
    ``class_id`` is the smallest id among all documents connected by links. A NULL
    text or one without words is a class of its own. Rows with a NULL id take part;
    their class is NULL only if no linked row has an id. Repeated rows are copies. An empty table gives an empty result.

    Copies are compared once. Links themselves are never written out: a group of
    near copies gives one row per document however many links it holds.
    """
    shared_folder(docs.sparkSession)
    runs = run_count(threshold, recall)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketched = texts.mapInArrow(
        sketch_texts(runs), f"id {id_type}, node long, tokens array<long>, sketch binary"
    ).checkpoint()
    sets = (
        sketched.where("node is not null")
        .groupBy("node")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("tokens").alias("tokens"),
            F.first("sketch").alias("sketch"),
        )
        .checkpoint()
    )
    margin = 4 * math.sqrt(threshold * (1 - threshold) / SKETCH)
    proposed = (
        bucket_sets(sets)
        .repartition("path")
        .sortWithinPartitions("path", "node")
        .mapInArrow(propose_links(threshold - margin), "left long, right long")
    )
    groups = connected_components(proposed)
    confirmed = _confirm(texts, sets, groups, threshold).checkpoint()
    joined = connected_components(confirmed.where("node <> root").select(F.col("node").alias("left"), F.col("root").alias("right")))
    links = confirmed.groupBy("node").agg(F.sum("links").alias("links"))
    near = sets.select("node", "first_id").join(joined, "node").join(links, "node")
    classes = near.groupBy("root").agg(F.min("first_id").alias("class_id"))
    near = near.join(classes, "root").select("node", "class_id", "links")
    known = sets.select("node", "first_id", "copies").join(near, "node", "left").select(
        "node",
        F.coalesce("class_id", "first_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    return sketched.select("id", "node").join(known, "node", "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
    )


def _confirm(texts: DataFrame, sets: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(node, root, links): exact links within each proposed group, a large group in pairs of blocks."""
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (
        groups.join(sizes, "root")
        .join(sets.select("node", "first_id", "copies"), "node")
        .select("node", "root", "copies", "first_id", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    )
    wanted = members.select("first_id").distinct()
    shingles = texts.join(wanted, F.col("id").eqNullSafe(F.col("first_id")), "left_semi").select("text").mapInArrow(set_of_text, "node long, shingles binary")
    once = shingles.groupBy("node").agg(F.first("shingles").alias("shingles"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (
        members.join(once, "node")
        .select("node", "root", "copies", "block", "shingles", others)
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
        .groupBy("root", "first", "second")
        .applyInPandas(verify_links(threshold), "node long, root long, links long")
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **join: float) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, the one with the smallest id.

    Rows with a NULL id all stay. Of rows that repeat both id and text, one stays.
    """
    classes = join_near_duplicates(docs, id_column=id_column, text_column=text_column, **join)
    kept = classes.where("class_id = doc_id").select(F.col("doc_id").alias(id_column)).distinct()
    once = (
        docs.join(kept, id_column, "left_semi")
        .select(F.struct(*docs.columns).alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
        .dropDuplicates(["id", "text"])
    )
    return once.select(*(F.col("row")[name].alias(name) for name in docs.columns)).union(docs.where(F.col(id_column).isNull()))
