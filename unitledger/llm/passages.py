"""Find passages that several documents share, with a sparse suffix array.

A suffix array sorts all ends of all texts, so repeated passages become
neighbours. Here only the suffixes at chosen positions are kept: of every
``WINDOW`` runs of ``RUN`` words, the one with the lowest hash. The choice depends
on the words alone, so a passage of ``PASSAGE`` words or more has a chosen position
inside it wherever it occurs. Suffixes that start with the same run meet in one
group, where they are extended to the left and to the right.

Long passages hold many chosen runs. A run that every text has between the same two
others is inner: the way from the one to the other is shared by all these texts, and
whatever reaches further holds one of the two. So only the ends of such chains are
compared, however many texts share them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitledger.llm.words import mix, word_hashes
from unitledger.session import shared_folder

PASSAGE = 50
RUN = 25
#: With this many runs to choose from, every passage of PASSAGE words holds a chosen run.
WINDOW = PASSAGE - RUN + 1
#: Words kept on each side of a chosen run; the next chosen run is no further away.
SIDE = PASSAGE - RUN
#: Suffixes with the same beginning that are compared in one group.
GROUP = 1000
FACTOR = np.uint64(0xD1342543DE82EF95)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


def run_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of every ``RUN`` words in a row, from differences of one running sum."""
    powers = np.cumprod(np.full(len(words), FACTOR, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers)))
    back = np.cumprod(np.full(len(words) - RUN + 1, INVERSE, np.uint64))
    return mix((sums[RUN:] - sums[:-RUN]) * back)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` values in a row."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :])


def chosen_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs that are lowest in some window.

    Runs in a row are equal only where one word repeats. Of those the first, the last
    and every ``RUN``-th between them are kept. The first and the last lie alike in all
    texts that share an end of the stretch; the others reach every word between.
    """
    if len(words) < PASSAGE:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = run_hashes(words)
    lowest = sliding(hashes, WINDOW, np.minimum)
    edge = np.zeros(WINDOW - 1, np.uint64)
    highest = sliding(np.concatenate((edge, lowest, edge)), WINDOW, np.maximum)
    at = np.flatnonzero(hashes == highest)
    changes = (np.diff(at) > 1) | (hashes[at[1:]] != hashes[at[:-1]])
    first, last = np.append(True, changes), np.append(changes, True)
    since = at - np.maximum.accumulate(np.where(first, at, 0))
    at = at[first | last | (since % RUN == 0)]
    return at, hashes[at]


def links(words: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each chosen run and the next one, a hash of both with all words from one to the other; 0 if they are far apart."""
    distance = np.diff(at)
    between = np.where(distance > RUN, words[np.minimum(at[:-1] + RUN, len(words) - 1)], np.uint64(0))
    joined = mix(mix(mix(hashes[:-1]) + hashes[1:]) + between + distance.astype(np.uint64))
    return np.where(distance <= RUN + 1, joined, np.uint64(0))


def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chosen runs of every text, each with its links to the runs before and after it."""
    edge = np.zeros(1, np.uint64)
    for batch in batches:
        ids, positions, keys, before, after = [], [], [], [], []
        for row, text in enumerate(batch.column(1)):
            words = word_hashes(text.as_py())
            at, hashes = chosen_runs(words)
            if len(at):
                linked = links(words, at, hashes)
                ids.append(np.full(len(at), row))
                positions.append(at)
                keys.append(hashes)
                before.append(np.concatenate((edge, linked)))
                after.append(np.concatenate((linked, edge)))
        if ids:
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.concatenate(ids).astype(np.int64))),
                    pa.array(np.concatenate(positions).astype(np.int32)),
                    *(pa.array(np.concatenate(x).view(np.int64)) for x in (keys, before, after)),
                ],
                ["id", "at", "key", "before", "after"],
            )


def follow_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each document around its inner runs that an earlier document holds as well."""
    for batch in batches:
        runs = batch.column(1)
        values = runs.flatten()
        rows = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
        at, low, inner = (values.field(name).to_numpy(zero_copy_only=False) for name in ("at", "low", "inner"))
        order = np.lexsort((at, rows))
        rows, at, low, inner = rows[order], at[order], low[order], inner[order]
        ids = batch.column(0).to_numpy()[rows]
        # Every text with an inner run holds both of its neighbours, which makes them repeated runs, too.
        middle = np.flatnonzero(inner & (ids > low))
        start, end = at[middle - 1], at[np.minimum(middle + 1, len(at) - 1)] + RUN
        long = end - start >= PASSAGE
        middle, start, end = middle[long], start[long], end[long]
        if len(middle):
            opens = np.append(True, (rows[middle[1:]] != rows[middle[:-1]]) | (start[1:] > end[:-1]))
            first = np.flatnonzero(opens)
            last = np.append(first[1:], len(middle)) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[middle[first]]), pa.array(start[first]), pa.array(end[last]), pa.array(np.minimum.reduceat(low[middle], first))],
                ["id", "start", "end", "first_id"],
            )


def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each repeated run of a document, the words on both sides as 32-bit hashes; 0 beyond the text."""
    for batch in batches:
        for identity, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
            words = word_hashes(text.as_py())
            at, keys, parts = (runs.values.field(name).to_numpy() for name in ("at", "key", "parts"))
            inside = at + RUN <= len(words)
            at, keys, parts = at[inside].astype(np.int64), keys[inside], parts[inside]
            if not len(at):
                continue
            padded = np.concatenate((np.zeros(SIDE, np.uint32), words.astype(np.uint32) | 1, np.zeros(SIDE, np.uint32)))
            left = padded[at[:, None] + np.arange(SIDE - 1, -1, -1)]
            right = padded[at[:, None] + SIDE + RUN + np.arange(SIDE)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys),
                    pa.array(np.full(len(at), identity, np.int64)),
                    pa.array(at.astype(np.int32)),
                    pa.array([row.tobytes() for row in right], pa.binary()),
                    pa.array([row.tobytes() for row in left], pa.binary()),
                    pa.array(parts),
                ],
                ["key", "id", "at", "after", "before", "parts"],
            )


def prefix_hashes(words: np.ndarray) -> np.ndarray:
    """For each row a hash of its first 0, 1, 2 ... words."""
    powers = np.cumprod(np.full(words.shape[1], FACTOR, np.uint64))
    return np.pad(np.cumsum(words * powers, axis=1, dtype=np.uint64), ((0, 0), (1, 0)))


def extend(rows: pa.Table) -> pa.RecordBatch:
    """What suffixes with the same runs share with earlier documents.

    A passage of ``PASSAGE`` words can lie around its run in ``SIDE`` + 1 ways. For
    each way the words are one hash, so equal passages meet without comparing pairs.
    All ways in which a suffix meets an earlier document are one row, without ``passage``.
    Where a run has several groups, the first document of each way comes back with its
    hash as ``passage``, to meet the other groups.
    """
    key, ids, at, parts = (rows.column(name).to_numpy() for name in ("key", "id", "at", "parts"))
    after, before = (np.frombuffer(b"".join(rows.column(name).to_pylist()), np.uint32).reshape(-1, SIDE) for name in ("after", "before"))
    whole = np.ones((len(at), 1), bool)
    within = np.hstack((whole, before != 0)) & np.hstack((whole, after != 0))[:, ::-1]
    hashes = mix(mix(mix(prefix_hashes(before)) + prefix_hashes(after)[:, ::-1]) + key.view(np.uint64)[:, None])
    suffix, way = np.nonzero(within)
    passage = hashes[suffix, way] + way.astype(np.uint64)
    order = np.lexsort((ids[suffix], passage))
    suffix, way, passage = suffix[order], way[order], passage[order]
    leads = np.append(True, passage[1:] != passage[:-1])[: len(order)]
    first = ids[suffix][np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))]
    met = ids[suffix] > first
    furthest, nearest, least = np.full(len(at), -1), np.full(len(at), SIDE), ids.copy()
    np.maximum.at(furthest, suffix[met], way[met])
    np.minimum.at(nearest, suffix[met], way[met])
    np.minimum.at(least, suffix[met], first[met])
    found = np.flatnonzero(furthest >= 0)
    ahead = np.flatnonzero(leads & (parts[suffix] > 1))
    start = np.concatenate((at[found] - furthest[found], at[suffix[ahead]] - way[ahead]))
    end = np.concatenate((at[found] + PASSAGE - nearest[found], at[suffix[ahead]] - way[ahead] + PASSAGE))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate((ids[found], ids[suffix[ahead]]))),
            pa.array(start.astype(np.int32)),
            pa.array(end.astype(np.int32)),
            pa.array(np.concatenate((least[found], ids[suffix[ahead]]))),
            pa.array(np.concatenate((np.zeros(len(found), np.uint64), passage[ahead])).view(np.int64), mask=np.arange(len(start)) < len(found)),
        ],
        ["id", "start", "end", "first_id", "passage"],
    )


def extend_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend the suffixes of whole groups, which lie together in the batches."""
    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if kept is None else [*kept.to_batches(), batch]).combine_chunks()
        if not len(rows):
            continue
        key, part = rows.column("key").to_numpy(), rows.column("part").to_numpy()
        last = int(np.flatnonzero((key == key[-1]) & (part == part[-1]))[0])
        kept = rows.slice(last)
        if last:
            yield extend(rows.slice(0, last))
    if kept is not None and len(kept):
        yield extend(kept)


def shared_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, start, end, first_doc_id): passages that an earlier document holds as well.

    ``start`` and ``end`` count words between white space; letter case is ignored.
    ``first_doc_id`` is an earlier document that holds the passage or part of it.
    The document with the smallest id keeps a passage and has no row for it, so
    cutting all rows' passages leaves each text in the corpus once. Passages that
    touch or overlap are one row. Repetition within one document does not count.
    Rows with a NULL id or text, or under 50 words, have none; rows that repeat an
    id count as the same document. An empty table gives an empty result.

    A run that very many documents hold is extended in groups of about ``GROUP``. The
    first documents of each group then meet those of the others, so every shared
    passage is found.
    """
    shared_folder(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).dropna()
    runs = texts.mapInArrow(choose, "id long, at int, key long, before long, after long").checkpoint()
    alike = [(F.min(side) == F.max(side)) & (F.min(side) != 0) for side in ("before", "after")]
    repeated = runs.groupBy("key").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.ceil(F.count("*") / GROUP).alias("parts"), (alike[0] & alike[1]).alias("inner")
    )
    repeated = repeated.where("low < high").drop("high")
    by_text = runs.select("id", "at", "key").join(repeated, "key").groupBy("id")
    by_text = by_text.agg(F.collect_list(F.struct("at", "key", "parts", "low", "inner")).alias("runs")).checkpoint()
    span = "id long, start int, end int, first_id long"
    chains = by_text.mapInArrow(follow_chains, span)
    ends = by_text.select("id", F.filter("runs", lambda run: ~run["inner"]).alias("runs")).where(F.size("runs") > 0)
    suffixes = texts.join(ends, "id").select("id", "text", "runs")
    suffixes = suffixes.mapInArrow(surround, "key long, id long, at int, after binary, before binary, parts long")
    extended = (
        suffixes.withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        .repartition("key", "part")
        .sortWithinPartitions("key", "part")
        .mapInArrow(extend_groups, f"{span}, passage long")
        .checkpoint()
    )
    ahead = extended.where("passage is not null")
    firsts = ahead.groupBy("passage").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    met = ahead.drop("first_id").join(firsts, "passage").where("id > first_id").select("id", "start", "end", "first_id")
    found = extended.where("passage is null").drop("passage").union(met).union(chains)
    return merge_spans(found).withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})


def merge_spans(spans: DataFrame) -> DataFrame:
    """Join the spans of a document that touch or overlap."""
    before = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True))
    return (
        spans.distinct()
        .withColumn("opens", opens.cast("int"))
        .withColumn("passage", F.sum("opens").over(upto))
        .groupBy("id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias("first_id"))
        .drop("passage")
    )


def cut_passages(
    docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` without the words of ``passages`` (doc_id, start, end), other columns unchanged.

    White space before a passage stays. Documents left without any word are
    dropped; those without passages stay as they are, NULL and empty texts included.
    """

    @F.pandas_udf("string")
    def cut_once(texts: pd.Series, passages: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else cut_words(text, spans) for text, spans in zip(texts, passages, strict=True)])

    cut = cut_once.asNondeterministic()  # keeps the filter below from running it a second time
    spans = passages.groupBy(F.col("doc_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    text = F.col("row")[text_column]
    return (
        rows.join(spans, F.col("row")[id_column] == F.col("id"), "left")
        .select("row", cut(F.when(F.col("spans").isNotNull(), text), "spans").alias("cut"))
        .where(F.col("cut").isNull() | F.col("cut").rlike(r"\S"))
        .select(*(F.coalesce("cut", text).alias(name) if name == text_column else F.col("row")[name].alias(name) for name in docs.columns))
    )


def cut_words(text: str, spans: Iterable[dict[str, int]]) -> str:
    """The text without the words from ``start`` to before ``end`` of each span, in ascending order."""
    starts = [word.start() for word in re.finditer(r"\S+", text)] + [len(text)]
    kept, last = [], 0
    for span in spans:
        kept.append(text[last : starts[min(span["start"], len(starts) - 1)]])
        last = starts[min(span["end"], len(starts) - 1)]
    return "".join(kept) + text[last:]
