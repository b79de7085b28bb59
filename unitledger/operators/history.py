"""Per-serial history: balances, first and last movements, flags, stories and phase numbers.

History order (ORD) is ``moved_at`` ascending with NULL first, then
``movement_id``. Copies of one movement share both keys, so ties between them
are harmless.

Scale design
------------
Everything a report needs per serial is computed in one two-level aggregate:

1. ``serial_day_facts`` groups by (serial, moved_at). Its exchange is keyed on
   both columns, so a hot serial (the blank serial of unserialised stock can
   hold a large share of the ledger) is spread over as many tasks as it has
   distinct timestamps. Partial aggregation combines rows map-side first.
   This level is also the natural grain of the same-day purchase-and-sale
   test: the test is exact on the raw timestamp.
2. ``serial_facts`` groups the day rows by serial. Every measure is a
   partial-aggregatable function with a fixed-width buffer (sum, min, max,
   scalar min_by/max_by, bool_or), so Spark uses code-generated hash
   aggregation and a hot serial arrives at its final task as one partial row
   per map task.

Stories are text and need ordered concatenation, which only an object
aggregate can do. Each movement becomes one short token and a single ordered
concatenation per serial (``serial_histories``, two-level like the facts)
carries everything every story needs; the stories are rendered from it by
replacing marks in the text. It is joined to the facts on the serial key that
both branches are already partitioned by.

Reports need facts and stories together, and nearly all of their serials are single units
with a handful of movements. Two levels save nothing there, so ``serial_facts_with_histories``
shuffles the movements of units once, by serial, and takes everything from one aggregate.
Only the blank serial goes through the two levels above.

Phase numbers avoid a window over a whole serial: each row is numbered within
its (serial, moved_at) block, and the block's offset is a running sum over the
much smaller table of block counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitledger.functions.text import clean_serial, iso_date
from unitledger.functions.vocabulary import (
    MARKS,
    NO_LINE,
    case_of,
    full_label,
    lifecycle_label,
    short_label,
    signed_full_label,
    signed_short_label,
    story_label,
)
from unitledger.operators.dimensions import NAME_COLUMNS

CRLF = "\r\n"
LF = "\n"
STORY_KINDS = {
    "story_short": short_label,
    "story_full": full_label,
}
SIGNED_STORY_KINDS = {
    "signed_story_short": signed_short_label,
    "signed_story_full": signed_full_label,
}
#: Tokens of a long history that are numbered at a time.
STRETCH = 500
# An unambiguous stand-in for a NULL date inside block keys; ``dated`` tells them apart.
_NO_DATE = "1970-01-01 00:00:00"


def serial_rows(movements: DataFrame) -> DataFrame:
    """Movements of serialised units: trimmed serial, NULL serials left out."""
    return movements.where(F.col("serial_no").isNotNull()).withColumn(
        "serial_no", clean_serial(F.col("serial_no"))
    )


def _listagg(column: str, sep: str, order_by: str) -> Column:
    sep_sql = sep.replace("\r", "\\r").replace("\n", "\\n")
    return F.expr(f"listagg({column}, '{sep_sql}') WITHIN GROUP (ORDER BY {order_by})")


def serial_day_facts(rows: DataFrame, with_tag: bool = False, also_by: tuple[str, ...] = ()) -> DataFrame:
    """First level: one row per (serial, moved_at) with partial facts.

    Only fixed-width aggregation buffers are used (counts, sums, integer and
    boolean extremes), so Spark plans a code-generated hash aggregate with
    map-side combining. Name columns, when present, are expected as integer
    ranks (see :class:`unitledger.operators.dimensions.NameCodec`).
    """
    vt, qty = F.col("voucher_type"), F.col("qty")
    names = [c for c in NAME_COLUMNS if c in rows.columns]
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum("qty").alias("net"),
        F.min("movement_id").alias("first_id"),
        F.min_by("voucher_type", "movement_id").alias("first_type"),
        F.max("movement_id").alias("last_id"),
        F.max_by("voucher_type", "movement_id").alias("last_type"),
        F.bool_or(vt.isin(1, 2)).alias("has_purchase"),
        F.bool_or(vt == 9).alias("has_sale"),
        F.bool_or((vt == 9) & (qty == -1)).alias("has_outward_sale"),
        F.bool_or(vt == 10).alias("has_purchase_return"),
        F.bool_or(vt == 8).alias("has_journal"),
        F.bool_or(vt.isin(1, 2, 3) | ((vt == 9) & (qty != -1))).alias("has_acquisition"),
        *[F.max(c).alias(c) for c in names],
    ]
    if with_tag:
        # A string maximum needs a sort-based aggregate, so it is only added on request.
        aggs.append(F.max("tag").alias("max_tag"))
    return rows.groupBy(*also_by, "serial_no", "moved_at").agg(*aggs)


def per_day_flags(rows: DataFrame) -> DataFrame:
    """Per serial and raw ``moved_at`` value: has an opening or purchase; has a sale of either sign."""
    vt = F.col("voucher_type")
    return rows.groupBy("serial_no", "moved_at").agg(
        F.coalesce(F.bool_or(vt.isin(1, 2)), F.lit(False)).alias("has_purchase"),
        F.coalesce(F.bool_or(vt == 9), F.lit(False)).alias("has_sale"),
    )


def attach_serial_summary(movements: DataFrame, summary: DataFrame) -> DataFrame:
    """Movements joined to their serial's summary row; NULL serials drop out."""
    return serial_rows(movements).join(summary, "serial_no")


def attach_serial_flags(df: DataFrame, *flags: DataFrame) -> DataFrame:
    """Left-join optional per-serial facts (each keyed by ``serial_no``) onto ``df``."""
    for extra in flags:
        df = df.join(extra, "serial_no", "left")
    return df


def serial_facts(rows: DataFrame, with_tag: bool = False, also_by: tuple[str, ...] = ()) -> DataFrame:
    """Second level: one row per trimmed non-NULL serial with every per-serial fact.

    ``rows`` are movement rows with a trimmed, non-NULL ``serial_no`` and
    optionally name columns; ``with_tag`` adds the largest tag, and ``also_by``
    names columns that keep rows of one serial apart. Columns produced: phase_count,
    net_qty, start_date, first_/last_ voucher_type, moved_at and movement_id,
    same_day, has_outward_sale, has_purchase_return, has_journal,
    after_journal, first_purchase_date, last_sale_date, and max_tag and the
    names when the input carries them. Unused columns are pruned by Catalyst.

    First and last in ORD: a NULL-dated block, if any, comes first; otherwise
    the earliest dated block. The last is the latest dated block, or the
    NULL-dated one when no row has a date. Each is picked with a scalar
    ``min_by``/``max_by`` keyed on the timestamp, whose NULL keys are skipped.
    """
    days = serial_day_facts(rows, with_tag, also_by)
    day = F.col("moved_at")
    undated = day.isNull()

    def flag(c: Column) -> Column:
        return F.coalesce(F.bool_or(c), F.lit(False))

    names = [c for c in NAME_COLUMNS if c in days.columns]
    extra = [F.max("max_tag").alias("max_tag")] if "max_tag" in days.columns else []
    facts = days.groupBy(*also_by, "serial_no").agg(
        F.sum("n").alias("phase_count"),
        F.sum("net").cast("decimal(28,3)").alias("net_qty"),
        F.min(day).alias("start_date"),
        F.max(day).alias("last_dated_at"),
        F.bool_or(undated).alias("_has_undated"),
        F.min_by("first_type", day).alias("_first_type_dated"),
        F.min_by("first_id", day).alias("_first_id_dated"),
        F.max_by("last_type", day).alias("_last_type_dated"),
        F.max_by("last_id", day).alias("_last_id_dated"),
        F.max_by("first_type", undated).alias("_first_type_undated"),
        F.max_by("first_id", undated).alias("_first_id_undated"),
        F.max_by("last_type", undated).alias("_last_type_undated"),
        F.max_by("last_id", undated).alias("_last_id_undated"),
        flag(F.col("has_purchase") & F.col("has_sale")).alias("same_day"),
        flag(F.col("has_outward_sale")).alias("has_outward_sale"),
        flag(F.col("has_purchase_return")).alias("has_purchase_return"),
        flag(F.col("has_journal")).alias("has_journal"),
        F.max(F.when(F.col("has_outward_sale"), day)).alias("last_sale_date"),
        F.min(F.when(F.col("has_journal"), day)).alias("_first_journal"),
        F.min(F.when(F.col("has_acquisition"), day)).alias("first_purchase_date"),
        *[F.max(c).alias(c) for c in names],
        *extra,
    )
    has_undated = F.col("_has_undated")
    has_dated = F.col("start_date").isNotNull()
    return facts.select(
        *also_by,
        "serial_no",
        "phase_count",
        "net_qty",
        "start_date",
        F.when(has_undated, F.col("_first_type_undated")).otherwise(F.col("_first_type_dated")).alias(
            "first_voucher_type"
        ),
        F.when(has_undated, F.lit(None)).otherwise(F.col("start_date")).alias("first_moved_at"),
        F.when(has_undated, F.col("_first_id_undated")).otherwise(F.col("_first_id_dated")).alias(
            "first_movement_id"
        ),
        F.when(has_dated, F.col("_last_type_dated")).otherwise(F.col("_last_type_undated")).alias(
            "last_voucher_type"
        ),
        F.col("last_dated_at").alias("last_moved_at"),
        F.when(has_dated, F.col("_last_id_dated")).otherwise(F.col("_last_id_undated")).alias("last_movement_id"),
        "same_day",
        "has_outward_sale",
        "has_purchase_return",
        "has_journal",
        F.coalesce(F.col("last_sale_date") > F.col("_first_journal"), F.lit(False)).alias("after_journal"),
        "first_purchase_date",
        "last_sale_date",
        *[c for c in ["max_tag"] if c in facts.columns],
        *names,
    )


def history_token() -> Column:
    """One movement as its date and a mark for its type and direction, as ``yyyy-MM-dd=``.

    A movement without a date or with an unknown type has no line in any story. It is a
    bare ``~``, which only holds its place in the numbering. Tokens hold no comma, the
    list separator.
    """
    vtype, qty = F.col("voucher_type"), F.col("qty")
    mark = None
    for (known, direction), symbol in MARKS.items():
        cond = vtype == known if direction is None else (vtype == known) & (qty == direction)
        mark = F.when(cond, F.lit(symbol)) if mark is None else mark.when(cond, F.lit(symbol))
    return F.coalesce(F.concat(iso_date(F.col("moved_at")), mark), F.lit(NO_LINE))


def serial_histories(rows: DataFrame) -> DataFrame:
    """Per serial, every movement as a compact token, comma-joined in history order.

    Built in two levels like the facts: tokens per (serial, moved_at) in
    ``movement_id`` order, then fragments per serial in date order (NULL date
    first), so a hot serial's tokens are assembled by many tasks. One short
    token per movement keeps the shuffled text small; every story is rendered
    from it afterwards.
    """
    tokens = rows.select("serial_no", "moved_at", "movement_id", history_token().alias("_token"))
    fragments = tokens.groupBy("serial_no", "moved_at").agg(_listagg("_token", ",", "movement_id").alias("_fragment"))
    return fragments.groupBy("serial_no").agg(_listagg("_fragment", ",", "moved_at").alias("history"))


def unit_facts_with_histories(rows: DataFrame, with_tag: bool = False) -> DataFrame:
    """``serial_facts_with_histories`` for serials with few movements each: all of a serial's are held in one list."""
    vt, qty, day = F.col("voucher_type"), F.col("qty"), F.col("moved_at")
    outward_sale = (vt == 9) & (qty == -1)
    names = [c for c in NAME_COLUMNS if c in rows.columns]

    def flag(c: Column) -> Column:
        return F.coalesce(F.bool_or(c), F.lit(False))

    def days_of(*types: int) -> Column:
        return F.transform(F.filter("_moves", lambda m: m["voucher_type"].isin(*types)), lambda m: m["moved_at"])

    units = rows.repartition("serial_no").withColumn("_token", history_token()).groupBy("serial_no").agg(
        F.count(F.lit(1)).alias("phase_count"),
        F.sum("qty").cast("decimal(28,3)").alias("net_qty"),
        F.min(day).alias("start_date"),
        flag(outward_sale).alias("has_outward_sale"),
        flag(vt == 10).alias("has_purchase_return"),
        flag(vt == 8).alias("has_journal"),
        F.min(F.when(vt == 8, day)).alias("_first_journal"),
        F.min(F.when(vt.isin(1, 2, 3) | ((vt == 9) & (qty != -1)), day)).alias("first_purchase_date"),
        F.max(F.when(outward_sale, day)).alias("last_sale_date"),
        F.sort_array(F.collect_list(F.struct("moved_at", "movement_id", "voucher_type", "_token"))).alias("_moves"),
        *[F.max(c).alias(c) for c in names],
        *([F.max("tag").alias("max_tag")] if with_tag else []),
    )
    return units.select(
        "serial_no",
        "phase_count",
        "net_qty",
        "start_date",
        F.get("_moves", F.lit(0))["voucher_type"].alias("first_voucher_type"),
        (F.size(F.array_intersect(days_of(1, 2), days_of(9))) > 0).alias("same_day"),
        "has_outward_sale",
        "has_purchase_return",
        "has_journal",
        F.coalesce(F.col("last_sale_date") > F.col("_first_journal"), F.lit(False)).alias("after_journal"),
        "first_purchase_date",
        "last_sale_date",
        F.array_join(F.col("_moves")["_token"], ",").alias("history"),
        *(["max_tag"] if with_tag else []),
        *names,
    )


def serial_facts_with_histories(rows: DataFrame, with_tag: bool = False) -> DataFrame:
    """The facts that reports need of each serial, with its ``history`` of tokens.

    Units are shuffled once. The blank serial can hold a large share of the ledger, so
    its movements are spread over many tasks by ``serial_facts`` and ``serial_histories``.
    """
    units = unit_facts_with_histories(rows.where(F.col("serial_no") != ""), with_tag)
    blank = rows.where(F.col("serial_no") == "")
    blank = serial_facts(blank, with_tag).join(serial_histories(blank), "serial_no")
    return units.union(blank.select(*units.columns))


def _line(kind: str, date: Column, vtype: Column, qty: Column, position: Column) -> Column:
    """The text of one movement in a story of ``kind``; NULL when it has no line."""
    if kind == "story":
        return F.concat(position.cast("string"), F.lit(". "), lifecycle_label(vtype), F.lit(" on "), date)
    if kind in SIGNED_STORY_KINDS:
        return F.concat(date, F.lit(": "), SIGNED_STORY_KINDS[kind](vtype, qty))
    return F.concat(date, F.lit(": "), STORY_KINDS[kind](vtype))


def story_text(history: Column, kind: str) -> Column:
    """The story of ``kind`` from a history of tokens; NULL when no movement has a line.

    Dated stories are written by replacing each mark in the whole text, so the memory for
    the longest history is a few times its text. Only the numbered story takes its tokens
    apart, ``STRETCH`` of them at a time.
    """
    labels = {symbol: story_label(kind, *movement) for movement, symbol in MARKS.items()}
    has_line = f"[{''.join(symbol for symbol, label in labels.items() if label is not None)}]"
    if kind == "story":
        return F.when(history.rlike(has_line), _numbered_text(history, labels, has_line))
    unlined = [NO_LINE, *(symbol for symbol, label in labels.items() if label is None)]
    some = F.lit(False)
    for symbol in unlined:
        some = some | history.contains(symbol)
    lined = F.rtrim(F.regexp_replace(history, f"[-+0-9]*[{''.join(unlined)}],?", ""), F.lit(","))
    text = F.replace(F.when(some, lined).otherwise(history), F.lit(","), F.lit(CRLF))
    for symbol, label in labels.items():
        if label is not None:
            text = F.replace(text, F.lit(symbol), F.lit(f": {label}"))
    return F.when(history.rlike(has_line), text)


def _numbered_text(history: Column, labels: dict, has_line: str) -> Column:
    """Lines ``N. label on yyyy-MM-dd`` of the tokens that have a line, N being their place."""

    def lines(tokens: Column, before: Column) -> Column:
        def line(token: Column, index: Column) -> Column:
            number = (before + index + 1).cast("string")
            label = case_of(F.right(token, F.lit(1)), labels)
            return F.concat(number, F.lit(". "), label, F.lit(" on "), F.left(token, F.length(token) - 1))

        return F.array_join(F.transform(F.split(tokens, ","), line), LF)

    def stretch(tokens: Column, index: Column) -> Column:
        return F.when(tokens.rlike(has_line), lines(F.rtrim(tokens, F.lit(",")), index * STRETCH))

    stretches = F.regexp_extract_all(F.concat(history, F.lit(",")), F.lit(f"(?:[^,]*,){{1,{STRETCH}}}"), F.lit(0))
    short = F.length(history) < STRETCH
    return F.when(short, lines(history, F.lit(0))).otherwise(F.array_join(F.transform(stretches, stretch), LF))


def serial_stories(rows: DataFrame, kinds=None) -> DataFrame:
    """Each serial's history as text, one column per story kind.

    Dated kinds (``story_short``, ``story_full`` and the signed pair) have
    lines ``yyyy-MM-dd: label`` joined by CR LF; ``story`` has lines
    ``N. label on yyyy-MM-dd`` joined by LF, N being the phase number. Lines
    with a NULL date or label are left out (``story`` keeps the gap in N) and
    a story without lines is NULL.
    """
    kinds = list(kinds or [*STORY_KINDS, *SIGNED_STORY_KINDS])
    return serial_histories(rows).select("serial_no", *[story_text(F.col("history"), k).alias(k) for k in kinds])


def phase_numbers(rows: DataFrame) -> DataFrame:
    """Number each serial's rows in ORD from the oldest (``phase_no``) and the newest.

    Rows are numbered within their (serial, moved_at) block by
    ``movement_id``; each block's offset is the running count of the serial's
    earlier blocks. The only window over a whole serial runs on the block
    table, which holds one row per distinct timestamp rather than per movement.
    """
    keyed = rows.withColumn("_dated", F.col("moved_at").isNotNull()).withColumn(
        "_at", F.coalesce(F.col("moved_at"), F.lit(_NO_DATE).cast("timestamp_ntz"))
    )
    block = ["serial_no", "_dated", "_at"]
    keyed = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*block).orderBy("movement_id"))
    )
    blocks = keyed.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("serial_no").orderBy("_dated", "_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        *block,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy("serial_no")).alias("_count"),
    )
    numbered = keyed.join(blocks, block).withColumn(
        "phase_no", (F.col("_offset") + F.col("_local")).cast("long")
    )
    return numbered.withColumn(
        "reverse_phase_no", (F.col("_count") + 1 - F.col("phase_no")).cast("long")
    ).drop("_dated", "_at", "_local", "_offset", "_count")


def serial_story_lines(rows: DataFrame) -> DataFrame:
    """One row per movement with its line of every story; NULL where its date or label is.

    Nothing grows with a serial's history here, so the blank serial spreads over many tasks.
    """
    numbered = phase_numbers(rows.select("serial_no", "moved_at", "movement_id", "voucher_type", "qty"))
    names = {"line_short": "story_short", "line_full": "story_full", "signed_line_short": "signed_story_short"}
    names |= {"signed_line_full": "signed_story_full", "lifecycle_line": "story"}
    movement = iso_date(F.col("moved_at")), F.col("voucher_type"), F.col("qty"), F.col("phase_no")
    return numbered.select("serial_no", "phase_no", *(_line(kind, *movement).alias(name) for name, kind in names.items()))


def numbered_story(rows: DataFrame) -> DataFrame:
    """Per serial, lines ``N. label on yyyy-MM-dd`` joined by LF in phase order."""
    return serial_stories(rows, ["story"])
