"""The end-to-end serial reports.

Each report is one plan: the ledger is scanned once, the dimension names are
broadcast-joined map-side, per-serial facts and histories come from the aggregates
in :mod:`unitledger.operators.history`, and the ignore list is joined on the
already hash-partitioned serial key. Only the final ordering by serial adds a
range exchange, and that runs over one row per serial. Rows carry their history
as short tokens until then; the stories are written out last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.operators.dimensions import NAME_COLUMNS, NameCodec
from unitledger.operators.history import (
    SIGNED_STORY_KINDS,
    STORY_KINDS,
    numbered_story,
    serial_facts,
    serial_facts_with_histories,
    serial_rows,
    story_text,
)
from unitledger.operators.status import (
    actual_sale,
    days_purchase_to_sale,
    days_since_start,
    ignore_matches,
    mark_listed,
    status_by_balance,
    status_by_last_voucher,
    status_by_tag,
    suspected,
    yes_no,
    MISSING_SPAN,
)
from unitledger.sources.tables import LedgerTables

AGEING_COLUMNS = [
    "serial_no",
    *NAME_COLUMNS,
    "start_date",
    "days_since_start",
    "phase_count",
    "story_short",
    "story_full",
    "current_stock",
    "suspected",
]
SALES_COLUMNS = [
    *AGEING_COLUMNS,
    "actual_sale",
    "first_purchase_date",
    "last_sale_date",
    "days_purchase_to_sale",
]
LIFECYCLE_COLUMNS = [
    "serial_no",
    *NAME_COLUMNS,
    "start_date",
    "phase_count",
    "story",
    "current_stock",
]


def named_serial_facts(
    t: LedgerTables, histories: bool = True, with_tag: bool = False, names: NameCodec | None = None
) -> DataFrame:
    """Serial facts with the five names (largest of each, taken independently) and the history of tokens.

    Pass ``names`` to share the name lookups between several results of one job.
    """
    rows = serial_rows(t.movements)
    codec = names or NameCodec(t.masters, t.aliases)
    facts = serial_facts_with_histories if histories else serial_facts
    return codec.decode(facts(codec.attach(rows), with_tag))


def _ageing_columns(as_of, status) -> list:
    return [
        "serial_no",
        *NAME_COLUMNS,
        "start_date",
        days_since_start(F.col("start_date"), as_of).alias("days_since_start"),
        F.col("phase_count").cast("long").alias("phase_count"),
        "history",
        status.alias("current_stock"),
        yes_no(suspected(F.col("first_voucher_type"), F.col("same_day"))).alias("suspected"),
    ]


def with_stories(rows: DataFrame, kinds=STORY_KINDS) -> DataFrame:
    """Report rows with their history written out as a short and a full story."""
    stories = [story_text(F.col("history"), kind).alias(name) for kind, name in zip(kinds, STORY_KINDS)]
    at = rows.columns.index("history")
    return rows.select(*rows.columns[:at], *stories, *rows.columns[at + 1 :])


def _by_serial(rows: DataFrame, stored: bool, kinds=STORY_KINDS) -> DataFrame:
    """The report in order of serial; ``stored`` keeps the ordered rows in the checkpoint folder.

    Rows are sorted and stored with their history, a fraction of the size of its stories.
    They are stored before the sort as well, which reads them twice to find its ranges.
    """
    ordered = (rows.checkpoint() if stored else rows).orderBy("serial_no")
    return with_stories(ordered.checkpoint() if stored else ordered, kinds)


def ageing_rows(t: LedgerTables, as_of, names: NameCodec | None = None) -> DataFrame:
    """The rows of the ageing report in no order, for summaries and for sorts of their own."""
    return with_stories(ageing_histories(t, as_of, names))


def ageing_histories(t: LedgerTables, as_of, names: NameCodec | None = None) -> DataFrame:
    """The rows of the ageing report with their history in place of its stories."""
    facts = mark_listed(named_serial_facts(t, names=names), ignore_matches(t.listed))
    status = status_by_balance(F.col("net_qty"), F.col("listed"))
    return facts.select(*_ageing_columns(as_of, status))


def ageing_report(t: LedgerTables, as_of, stored: bool = False) -> DataFrame:
    """The served ageing report: names, age, dated stories, stock status, suspicion; by serial."""
    return _by_serial(ageing_histories(t, as_of), stored)


def ageing_report_excluding_listed(t: LedgerTables, as_of, stored: bool = False) -> DataFrame:
    """The ageing report with every listed serial left out entirely; an empty list lists the blank serial."""
    facts = mark_listed(named_serial_facts(t), ignore_matches(t.listed))
    status = status_by_balance(F.col("net_qty"), F.col("listed"))
    return _by_serial(facts.where(~F.col("listed")).select(*_ageing_columns(as_of, status)), stored)


def defect_aware_ageing_report(t: LedgerTables, as_of, stored: bool = False) -> DataFrame:
    """Ageing report whose status treats defective-location or ignore-tagged units as Ignored."""
    facts = named_serial_facts(t, with_tag=True)
    status = status_by_tag(F.col("net_qty"), F.col("location"), F.col("max_tag"))
    return _by_serial(facts.select(*_ageing_columns(as_of, status)), stored)


def sales_report(t: LedgerTables, as_of, missing: int | None = MISSING_SPAN, stored: bool = False) -> DataFrame:
    """The ageing report with signed stories, the real-sale verdict and purchase-to-sale days."""
    return _by_serial(_sales_histories(t, as_of, missing), stored, SIGNED_STORY_KINDS)


def sales_rows(t: LedgerTables, as_of, missing: int | None = MISSING_SPAN) -> DataFrame:
    """The rows of the sales report in no order."""
    return with_stories(_sales_histories(t, as_of, missing), SIGNED_STORY_KINDS)


def _sales_histories(t: LedgerTables, as_of, missing: int | None) -> DataFrame:
    facts = mark_listed(named_serial_facts(t), ignore_matches(t.listed))
    status = status_by_balance(F.col("net_qty"), F.col("listed"))
    verdict = actual_sale(
        F.col("has_outward_sale"), F.col("has_purchase_return"), F.col("has_journal"), F.col("after_journal")
    )
    span = days_purchase_to_sale(F.col("first_purchase_date"), F.col("last_sale_date"), missing)
    return facts.select(
        *_ageing_columns(as_of, status),
        yes_no(verdict).alias("actual_sale"),
        "first_purchase_date",
        "last_sale_date",
        span.alias("days_purchase_to_sale"),
    )


def lifecycle_report(t: LedgerTables) -> DataFrame:
    """Numbered lifecycle story per serial; status from the last voucher; unordered."""
    facts = named_serial_facts(t, histories=False)
    story = numbered_story(serial_rows(t.movements))
    return facts.join(story, "serial_no", "left").select(
        "serial_no",
        *NAME_COLUMNS,
        "start_date",
        F.col("phase_count").cast("long").alias("phase_count"),
        "story",
        status_by_last_voucher(F.col("last_voucher_type")).alias("current_stock"),
    )
