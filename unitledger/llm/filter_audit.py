"""Which of several text filters removes which documents, in every order the filters can run in.

Texts are read once, as a stream of files in micro-batches. Of each distinct text,
known by its digest, the state keeps the document with the smallest id. All others are copies. When a
smaller id arrives later, the document that held the place before becomes a copy:
its earlier count is taken back and counted anew. What remains is one counter for
each part of the corpus and set of failed filters, from which all orders follow.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from unitledger.session import new_output_path

#: The filters by letter: few words, few distinct words, many capitals, symbols, copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = re.compile(rb"[#$%&*|]")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GOOD, TOXIC = 1, 2
COUNTER = ["part", "fails", "marks"]
COUNTERS = "part string, fails int, marks int, n long"
#: The two halves of a text's digest.
TEXT = ["text", "text_more"]
#: State groups for each shuffle partition; a batch reads and writes whole groups.
GROUPS = 16


def failed_filters(text: str) -> tuple[int, bytes]:
    """A bit for each of the filters A to D that ``text`` fails, and a digest that equal texts share."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # splits bytes at ASCII white space only
    fails = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * (len(data) - len(data.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * len(text),
        SYMBOLS.search(data) is not None,
    )
    return sum(failed << i for i, failed in enumerate(fails)), hashlib.blake2b(data, digest_size=16).digest()


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [failed_filters(text.as_py() or "") for text in batch.column(2)]
        digests = np.frombuffer(b"".join(digest for _, digest in found), np.int64).reshape(-1, 2)
        fails = pa.array([fails for fails, _ in found], pa.int32())
        columns = [batch.column(0), batch.column(1), pa.array(digests[:, 0]), pa.array(digests[:, 1]), fails]
        yield pa.RecordBatch.from_arrays(columns, ["id", "part", "text", "text_more", "fails"])


def combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the copies of a text within a batch: its first document and the number of others, by part and marks."""
    for rows in frames:
        rows = rows.sort_values([*TEXT, "id", "part", "marks"], ignore_index=True)
        copy = rows.duplicated(TEXT)
        others = rows[copy].groupby(["group", *TEXT, *COUNTER], as_index=False).agg(n=("id", "size"))
        yield pd.concat([rows[~copy].assign(n=1, first=True), others.assign(id=0, first=False)], ignore_index=True)


def settle(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Counter changes from new documents; the state lists the first document of every text of the group."""
    new = pd.concat(list(frames), ignore_index=True)
    firsts = new.loc[new["first"], [*TEXT, "id", *COUNTER]].assign(new=1)
    if state.exists:
        held = pa.ipc.open_stream(state.get[0]).read_pandas().assign(new=0)
        firsts = pd.concat([held, firsts], ignore_index=True)
    firsts = firsts.sort_values([*TEXT, "id", "part", "marks", "new"], ignore_index=True)
    beaten = firsts.duplicated(TEXT)
    # New documents count as copies until they are first; what was first before loses its place.
    gained, lost = firsts[~beaten & (firsts["new"] == 1)], firsts[beaten & (firsts["new"] == 0)]
    changes = [new.assign(fails=new["fails"] | COPY)]
    for rows, sign in ((gained, 1), (lost, -1)):
        changes += [rows.assign(n=sign), rows.assign(n=-sign, fails=rows["fails"] | COPY)]
    if len(gained):
        table = pa.Table.from_pandas(firsts[~beaten].drop(columns="new"), preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        state.update((sink.getvalue().to_pybytes(),))
    yield pd.concat(changes)[[*COUNTER, "n"]].groupby(COUNTER, as_index=False).sum()


def count_failures(
    stream: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang"
) -> DataFrame:
    """(part, fails, marks, n): documents by the set of filters they fail, after all files of ``stream``.

    ``stream`` is a streaming DataFrame of documents. Each micro-batch writes its
    changes to a folder of its own, which a repeated batch writes anew, so a
    restart counts nothing twice.
    """
    spark = stream.sparkSession
    counters = new_output_path(spark, "filter-counters")
    spark.createDataFrame([], COUNTERS).write.parquet(f"{counters}/batch=-1")
    texts = stream.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
        F.coalesce(F.col(part_column), F.lit("")).alias("part"),
        F.col(text_column).alias("text"),
    )
    measured = texts.mapInArrow(measure, "id long, part string, text long, text_more long, fails int")
    marks = (F.max((F.col("quality") == 1).cast("int")) * GOOD, F.max((F.col("toxic") == 1).cast("int")) * TOXIC)
    marked = labels.groupBy(F.col(id_column).cast("long").alias("id")).agg(sum(F.coalesce(m, F.lit(0)) for m in marks).alias("marks"))
    group = F.pmod("text", F.lit(GROUPS * int(spark.conf.get("spark.sql.shuffle.partitions")))).alias("group")
    changes = (
        measured.join(marked, "id", "left")
        .select(group, *TEXT, "id", "part", "fails", F.coalesce("marks", F.lit(0)).alias("marks"))
        .mapInPandas(combine, "group long, text long, text_more long, id long, part string, fails int, marks int, n long, first boolean")
        .groupBy("group")
        .applyInPandasWithState(settle, COUNTERS, "texts binary", "append", GroupStateTimeout.NoTimeout)
    )

    def add_up(batch: DataFrame, number: int) -> None:
        sums = batch.groupBy("part", "fails", "marks").agg(F.sum("n").alias("n"))
        sums.write.mode("overwrite").parquet(f"{counters}/batch={number}")

    query = (
        changes.writeStream.foreachBatch(add_up)
        .option("checkpointLocation", new_output_path(spark, "filter-state"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    written = spark.read.schema(COUNTERS).parquet(counters)
    return written.groupBy("part", "fails", "marks").agg(F.sum("n").alias("n")).where("n <> 0")


def audit_orders(counters: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, for each part of the corpus.

    ``kept`` documents pass this step and all before it. ``removed`` ones fail here
    first, ``redundant`` ones fail here but went earlier, and ``unique_fails`` fail no
    other filter. ``shapley`` adds up what the filter removes over all orders.
    """
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            steps.append(("".join(order), step, bit, before))
            before |= bit
    layout = "array<struct<filter_order:string,step:int,bit:int,before:int>>"
    every_step = F.from_json(F.lit(str([list(s) for s in steps]).replace("'", '"')), "array<array<string>>")
    every_step = F.transform(every_step, lambda s: F.struct(s[0], s[1].cast("int"), s[2].cast("int"), s[3].cast("int"))).cast(layout)
    rows = counters.select("*", F.explode(every_step).alias("at")).select("part", "fails", "marks", "n", "at.*")
    fails_here = F.col("fails").bitwiseAND(F.col("bit")) != 0
    gone = F.col("fails").bitwiseAND(F.col("before")) != 0
    removed = fails_here & ~gone
    orders = F.lit(factorial(len(FILTERS)))

    def total(which, count=F.col("n")):
        return F.sum(F.when(which, count).otherwise(0)).cast("long")

    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails_here & ~gone).alias("kept"),
        total(removed).alias("removed"),
        total(fails_here & gone).alias("redundant"),
        total(F.col("fails") == F.col("bit")).alias("unique_fails"),
        total(removed & (F.col("marks").bitwiseAND(F.lit(GOOD)) != 0)).alias("good_lost"),
        total(removed & (F.col("marks").bitwiseAND(F.lit(TOXIC)) != 0)).alias("toxic_lost"),
        # A document fails k filters, and each of them comes first in one k-th of all orders.
        total(fails_here, F.col("n") * orders / F.bit_count("fails")).alias("shapley"),
    )


def audit_filters(
    stream: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang"
) -> DataFrame:
    """One row for each part, order of the five filters and step, with the documents it keeps and removes.

    ``labels`` marks documents of quality 1 and toxic 1; one labelled more than once
    has all its marks. A NULL text counts as empty and a NULL part as ``''``. A NULL id
    counts as the largest. Of repeated rows all but one are copies. An empty stream
    gives an empty result; other columns are not read.
    """
    return audit_orders(count_failures(stream, labels, id_column, text_column, part_column))
