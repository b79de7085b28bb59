"""Mix sources to target shares of words by entropy balancing.

A mix should change the corpus as little as possible while each source gives a
set number of words. The rates closest to "take every document once", in
relative entropy, grow exponentially with a document's length: ``exp(tilt x
length)``, cut off at the most copies allowed. The tilt of each source solves a
convex problem with one unknown, found by Newton steps over the counts of
documents by source and length. Rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitledger.session import shared_folder

WORD = r"[^\x20\x09-\x0D]+"
#: Newton stops once every source is this close to its target.
TOLERANCE = 1e-5
#: Documents of a source and similar length that one task rounds together.
ROUNDED_TOGETHER = 1000
#: Starting points tried for each source's rounding.
PHASES = 64
#: Length classes for each factor of e; lengths within a class differ by about 6 %.
CLASSES = 16


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...], source_column: str = "source") -> DataFrame:
    """The sources in code-point order, NULL last, with the weights of ``cycle`` in turn.

    The order is taken over the table of distinct sources, one short row each.
    """
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*map(F.lit, map(float, cycle)))
    return sources.select("source", F.element_at(turn, (place % len(cycle) + 1).cast("int")).alias("weight"))


def source_targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Share ``total`` words among sources by weight; no source gives over ``most`` times its words.

    What a source cannot give is shared again among the others. The words for
    one unit of weight rise from step to step, so a source at its limit stays there.
    """
    limit = F.col("source_size") * most
    unit = 0.0
    while True:
        full = F.col("weight") * unit > limit
        given, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        if not weight or (total - given) / weight <= unit:
            break
        unit = (total - given) / weight
    return sources.withColumn("target", F.least(F.col("weight") * unit, limit.cast("double")))


def solve_tilts(lengths: DataFrame, sources: DataFrame, most: float) -> DataFrame:
    """Per source the ``tilt`` at which the expected words reach its target.

    ``lengths`` counts the documents of each source and length, ``sources`` has
    one row each; only the latter is rewritten at every step. A Newton step that
    leaves the known bounds is replaced by their middle.
    """
    ratio = F.col("target") / F.col("source_size")
    shortest = F.col("shortest") / F.col("mean_size")
    fixed = (F.col("source_size") == 0) | (F.col("target") >= F.col("source_size") * most * (1 - TOLERANCE))
    state = sources.select(
        "source",
        "source_size",
        "target",
        "mean_size",
        F.when(F.col("source_size") == 0, 0.0).when(fixed, float("inf")).otherwise(F.log(ratio)).alias("tilt"),
        F.when(fixed, 0.0).otherwise(F.least(F.lit(0.0), F.log(ratio)) / shortest).alias("low"),
        F.when(fixed, 0.0).otherwise(F.log(F.lit(float(most))) / shortest).alias("high"),
        F.when(fixed, 0.0).otherwise(1.0).alias("gap"),
    ).checkpoint()
    x = F.col("size") / F.col("mean_size")
    rate = F.exp(F.col("tilt") * x)
    words = F.col("documents") * F.col("size")
    while state.agg(F.max("gap")).first()[0] or 0.0:
        sums = (
            lengths.join(state.where("gap > 0").withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source")
            .agg(
                (F.sum(words * F.least(rate, F.lit(float(most)))) - F.first("target")).alias("over"),
                F.sum(F.when(rate < most, words * x * rate).otherwise(0.0)).alias("slope"),
            )
            .withColumnRenamed("source", "of")
        )
        low = F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.col("over") / F.nullif(F.col("slope"), F.lit(0.0))
        reached = F.abs(F.col("over")) <= F.col("target") * TOLERANCE
        narrow = (F.col("high") - F.col("low")) <= F.lit(1e-12) * F.abs(F.col("high"))
        moved = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        state = (
            state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left")
            .select(
                "source",
                "source_size",
                "target",
                "mean_size",
                F.when(F.col("over").isNull() | reached, F.col("tilt")).otherwise(moved).alias("tilt"),
                F.coalesce(low, "low").alias("low"),
                F.coalesce(high, "high").alias("high"),
                F.when(F.col("over").isNull() | reached | narrow, 0.0).otherwise(1.0).alias("gap"),
            )
            .checkpoint()
        )
    return state


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    most: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """All documents with ``mix_copies``, how often the mix takes each of them (0 to ``most``).

    The mix holds ``share`` times the corpus's words. ``weights`` (source,
    weight) says in which proportion the sources give them; a source that it
    lacks gives none, NULL is a source of its own. Also added are ``mix_size``,
    ``mix_source_size`` (words of the document and of its source) and
    ``mix_target`` (words its source should give); columns of these names are
    replaced, all others kept. Documents without words count as 0 words.
    Repeated rows are documents of their own. The same input gives the same mix.
    An empty table gives an empty result.
    """
    shared_folder(docs.sparkSession)
    sized = docs.withColumn("mix_size", count_words(F.col(text_column)))
    lengths = (
        sized.groupBy(F.col(source_column).alias("source"), F.col("mix_size").alias("size"))
        .agg(F.count("*").alias("documents"))
        .checkpoint()
    )
    words = F.col("size") * F.col("documents")
    sources = (
        lengths.groupBy("source")
        .agg(
            F.sum(words).alias("source_size"),
            (F.sum(words) / F.sum(F.when(F.col("size") > 0, F.col("documents")))).alias("mean_size"),
            F.min(F.when(F.col("size") > 0, F.col("size"))).alias("shortest"),
        )
        .join(weights.select(F.col("source").alias("of"), "weight"), F.col("source").eqNullSafe(F.col("of")), "left")
        .select("source", "source_size", "mean_size", "shortest", F.coalesce("weight", F.lit(0.0)).alias("weight"))
        .checkpoint()
    )
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    tilts = solve_tilts(lengths, source_targets(sources, total, most), most)
    return _round_rates(sized, lengths, tilts, most, id_column, source_column)


def best_phases(rated: DataFrame) -> DataFrame:
    """Per source, where its rounding should start so that the words taken come closest to the target.

    Documents of equal length are alike here, so the counts by length are enough.
    """
    by_length = Window.partitionBy("source").orderBy("size")
    expected = F.sum(F.col("rate") * F.col("documents"))
    phases = F.array(*(F.lit((i + 0.5) / PHASES) for i in range(PHASES)))
    copies = F.floor(F.col("until") + F.col("phase")) - F.floor(F.col("before") + F.col("phase"))
    return (
        rated.withColumns(
            {
                "until": expected.over(by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                "before": F.coalesce(
                    expected.over(by_length.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
                ),
            }
        )
        .withColumn("phase", F.explode(phases))
        .groupBy("source", "phase")
        .agg(F.abs(F.sum(copies * F.col("size")) - F.first("target")).alias("error"))
        .groupBy("source")
        .agg(F.min(F.struct("error", F.abs(F.col("phase") - 0.5), "phase"))["phase"].alias("phase"))
    )


def unused(name: str, columns: list[str]) -> str:
    """``name``, made longer until no column has it."""
    while name in columns:
        name += "_"
    return name


def _round_rates(
    sized: DataFrame, lengths: DataFrame, tilts: DataFrame, most: int, id_column: str, source_column: str
) -> DataFrame:
    """Whole copies whose running total follows the rates, from the shortest document to the longest.

    Neighbours are of similar length, so an error in one is made good by the
    next. Each length class starts where the one before it ends. A class of very
    many documents is split by a hash of the id, each part starting anew.
    """
    class_name, rate_name = unused("mix_class", sized.columns), unused("mix_rate", sized.columns)
    rate = F.when(F.col("target") == 0, 0.0).otherwise(
        F.least(F.exp(F.col("tilt") * F.coalesce(F.col("size") / F.col("mean_size"), F.lit(0.0))), F.lit(float(most)))
    )
    length_class = F.floor(F.log1p(F.col("size")) * CLASSES)
    by_source = Window.partitionBy("source").orderBy("length_class").rowsBetween(Window.unboundedPreceding, -1)
    rated = lengths.join(
        tilts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    ).withColumn("rate", rate)
    phases = best_phases(rated).withColumnRenamed("source", "of")
    classes = (
        rated.drop("of")
        .join(phases, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source", length_class.alias("length_class"))
        .agg(
            F.sum(F.col("rate") * F.col("documents")).alias("expected"),
            F.sum("documents").alias("documents"),
            *(F.first(c).alias(c) for c in ("source_size", "target", "mean_size", "tilt", "phase")),
        )
        .select(
            F.struct(
                "source",
                "length_class",
                "source_size",
                "target",
                "mean_size",
                "tilt",
                (F.col("phase") + F.coalesce(F.sum("expected").over(by_source), F.lit(0.0))).alias("start"),
                F.ceil(F.col("documents") / ROUNDED_TOGETHER).alias("parts"),
            ).alias(class_name)
        )
    )
    size, of = F.col("mix_size"), F.col(class_name)
    part = F.pmod(F.xxhash64(id_column), of["parts"])
    group = Window.partitionBy(source_column, of["length_class"], part).orderBy("mix_size", F.xxhash64(id_column), id_column)
    own_rate = F.when(of["target"] == 0, 0.0).otherwise(
        F.least(F.exp(of["tilt"] * F.coalesce(size / of["mean_size"], F.lit(0.0))), F.lit(float(most)))
    )
    start = F.when(of["parts"] == 1, of["start"]).otherwise(0.5)

    def running(last: int) -> Column:
        rows = group.rowsBetween(Window.unboundedPreceding, last)
        return F.floor(start + F.coalesce(F.sum(rate_name).over(rows), F.lit(0.0)))

    kept = [c for c in sized.columns if c not in ("mix_source_size", "mix_target", "mix_copies")]
    return (
        sized.join(
            classes,
            F.col(source_column).eqNullSafe(of["source"])
            & (F.floor(F.log1p(size) * CLASSES) == of["length_class"]),
        )
        .withColumn(rate_name, own_rate)
        .select(
            *kept,
            of["source_size"].alias("mix_source_size"),
            of["target"].alias("mix_target"),
            (running(Window.currentRow) - running(-1)).cast("int").alias("mix_copies"),
        )
    )
