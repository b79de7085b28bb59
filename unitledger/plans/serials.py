"""Per-serial views: balances, first and last movements, flags, verdicts and stories.

Each view is a projection of the shared per-serial facts
(:func:`unitledger.operators.history.serial_facts`); Catalyst prunes every
aggregate a view does not select, so each one runs only the measures it shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitledger.functions.vocabulary import (
    category,
    full_label,
    lifecycle_label,
    short_label,
    signed_full_label,
    signed_short_label,
)
from unitledger.operators.dimensions import broadcast_bounded, location_names
from unitledger.operators.history import (
    phase_numbers,
    serial_facts,
    serial_rows,
    serial_stories,
)
from unitledger.operators.status import (
    actual_sale,
    days_purchase_to_sale,
    status_by_balance,
    status_by_last_voucher,
    status_by_tag,
    suspected,
    yes_no,
    ignore_matches,
    mark_listed,
    IN_STOCK,
    IGNORED,
)
from unitledger.plans.reports import named_serial_facts
from unitledger.sources.tables import LedgerTables


def serial_net_stock(movements: DataFrame) -> DataFrame:
    """Net signed quantity and movement count per serial, over every voucher type."""
    facts = serial_facts(serial_rows(movements))
    return facts.select("serial_no", "net_qty", F.col("phase_count").alias("movement_count"))


def first_last_movement(movements: DataFrame) -> DataFrame:
    """Type, date and id of each serial's first and last movement in history order."""
    facts = serial_facts(serial_rows(movements))
    return facts.select(
        "serial_no",
        "first_voucher_type",
        "first_moved_at",
        "first_movement_id",
        "last_voucher_type",
        "last_moved_at",
        "last_movement_id",
        "start_date",
    )


def same_day_purchase_sale(movements: DataFrame) -> DataFrame:
    """Whether a serial was acquired and sold at the same recorded timestamp."""
    return serial_facts(serial_rows(movements)).select("serial_no", "same_day")


def sale_after_journal(movements: DataFrame) -> DataFrame:
    """Serials with an outward sale strictly later than one of their journal movements.

    Instead of pairing every sale with every journal, the test is whether the
    latest outward sale is later than the earliest journal.
    """
    return serial_facts(serial_rows(movements)).where(F.col("after_journal")).select("serial_no")


def actual_sale_verdict(movements: DataFrame) -> DataFrame:
    """Whether each serial was really sold: outward sale, no purchase return, journal resolved."""
    facts = serial_facts(serial_rows(movements))
    verdict = actual_sale(
        F.col("has_outward_sale"), F.col("has_purchase_return"), F.col("has_journal"), F.col("after_journal")
    )
    return facts.select(
        "serial_no",
        "has_outward_sale",
        "has_purchase_return",
        "has_journal",
        "after_journal",
        yes_no(verdict).alias("actual_sale"),
    )


def purchase_to_sale_days(movements: DataFrame) -> DataFrame:
    """First acquisition, last outward sale and the calendar days between them."""
    facts = serial_facts(serial_rows(movements))
    return facts.select(
        "serial_no",
        "first_purchase_date",
        "last_sale_date",
        days_purchase_to_sale(F.col("first_purchase_date"), F.col("last_sale_date")).alias(
            "days_purchase_to_sale"
        ),
    )


def suspected_serials(movements: DataFrame) -> DataFrame:
    """Serials whose history does not start with an opening or purchase, never cleared same-day."""
    facts = serial_facts(serial_rows(movements))
    return facts.where(suspected(F.col("first_voucher_type"), F.col("same_day"))).select(
        "serial_no",
        "first_voucher_type",
        "first_moved_at",
        F.col("phase_count").alias("phase_count"),
    )


def serial_attributes(t: LedgerTables) -> DataFrame:
    """Per serial the largest of each attached name and of the tag, column by column."""
    facts = named_serial_facts(t, histories=False, with_tag=True)
    return facts.select("serial_no", "item_name", "location", "item_group", "parent_group", "alt_group", "max_tag")


def serial_story_texts(movements: DataFrame) -> DataFrame:
    """Each serial's history as dated short, full and signed stories and a numbered lifecycle."""
    kinds = ["story_short", "story_full", "signed_story_short", "signed_story_full", "story"]
    return serial_stories(serial_rows(movements), kinds)


def phase_numbered_movements(movements: DataFrame) -> DataFrame:
    """Each serial's movements numbered from the oldest and from the newest."""
    numbered = phase_numbers(serial_rows(movements).select("serial_no", "moved_at", "movement_id"))
    return numbered.select("serial_no", "phase_no", "movement_id", "reverse_phase_no")


def godown_transfers(movements: DataFrame, masters: DataFrame) -> DataFrame:
    """Each unit's transfers: its nth departure from a godown with its nth arrival at one.

    A transfer is booked as one movement out and one in, often on the same date.
    Where one of them is missing, its columns are NULL and ``complete`` is false.
    Repeated movements count once; stock without a serial cannot be traced.
    """
    outward = F.col("qty") < 0
    legs = (
        serial_rows(movements)
        .where((F.col("voucher_type") == 5) & (F.col("qty") != 0) & (F.col("serial_no") != ""))
        .dropDuplicates(["movement_id"])
        .select("serial_no", "movement_id", "moved_at", "location_code", outward.alias("outward"))
    )
    in_order = Window.partitionBy("serial_no", "outward").orderBy(F.col("moved_at").asc_nulls_first(), "movement_id")
    columns = ("movement_id", "moved_at", "location_code")
    left, reached = F.col("outward"), ~F.col("outward")
    transfers = (
        legs.withColumn("transfer_no", F.row_number().over(in_order).cast("long"))
        .groupBy("serial_no", "transfer_no")
        .agg(
            *(F.max(F.when(left, F.col(c))).alias(f"out_{c}") for c in columns),
            *(F.max(F.when(reached, F.col(c))).alias(f"in_{c}") for c in columns),
        )
    )
    names = broadcast_bounded(location_names(masters), masters)
    origins = names.select(F.col("l_code").alias("out_location_code"), F.col("location").alias("from_location"))
    goals = names.select(F.col("l_code").alias("in_location_code"), F.col("location").alias("to_location"))
    return (
        transfers.join(origins, "out_location_code", "left")
        .join(goals, "in_location_code", "left")
        .select(
            "serial_no",
            "transfer_no",
            "out_movement_id",
            F.col("out_moved_at").alias("sent_at"),
            "from_location",
            "in_movement_id",
            F.col("in_moved_at").alias("received_at"),
            "to_location",
            (F.col("out_movement_id").isNotNull() & F.col("in_movement_id").isNotNull()).alias("complete"),
        )
    )


def movement_labels(movements: DataFrame) -> DataFrame:
    """The voucher vocabulary of each distinct movement."""
    vt, qty = F.col("voucher_type"), F.col("qty")
    return movements.dropDuplicates(["movement_id"]).select(
        "movement_id",
        short_label(vt).alias("short_label"),
        full_label(vt).alias("full_label"),
        lifecycle_label(vt).alias("lifecycle_label"),
        signed_short_label(vt, qty).alias("signed_short_label"),
        signed_full_label(vt, qty).alias("signed_full_label"),
        category(vt, qty).alias("category"),
    )


def stock_status_comparison(t: LedgerTables) -> DataFrame:
    """The three stock rules side by side, flagging serials where balance and last voucher disagree."""
    facts = mark_listed(named_serial_facts(t, histories=False, with_tag=True), ignore_matches(t.listed))
    by_balance = status_by_balance(F.col("net_qty"), F.col("listed"))
    by_last = status_by_last_voucher(F.col("last_voucher_type"))
    in_stock_by_balance = F.when(by_balance == IGNORED, F.lit(IN_STOCK)).otherwise(by_balance)
    return facts.select(
        "serial_no",
        "net_qty",
        by_last.alias("by_last_voucher"),
        by_balance.alias("by_balance"),
        status_by_tag(F.col("net_qty"), F.col("location"), F.col("max_tag")).alias("by_tag"),
        (by_last != in_stock_by_balance).alias("disagree"),
    )


def units_at_service(t: LedgerTables) -> DataFrame:
    """Serials sent to the service centre by journal and not yet received back."""
    rows = serial_rows(t.movements)
    vt, qty = F.col("voucher_type"), F.col("qty")
    journal = vt == 8
    per_serial = rows.groupBy("serial_no").agg(
        F.sum(F.when(journal, qty)).alias("_journal_net"),
        F.count(F.when(journal & (qty < 0), 1)).alias("journals_out"),
        F.count(F.when(journal & (qty > 0), 1)).alias("journals_in"),
        F.max(F.when(journal & (qty < 0), F.col("moved_at"))).alias("last_sent_at"),
    )
    away = per_serial.where(F.col("_journal_net") < 0)
    names = named_serial_facts(t, histories=False).select("serial_no", "item_name")
    return away.join(names, "serial_no", "left").select(
        "serial_no", "journals_out", "journals_in", "last_sent_at", "item_name"
    )


def negative_balance_serials(movements: DataFrame) -> DataFrame:
    """Serials whose net quantity is below zero: a missing purchase or a double sale."""
    vt, qty = F.col("voucher_type"), F.col("qty")
    per_serial = serial_rows(movements).groupBy("serial_no").agg(
        F.sum("qty").cast("decimal(28,3)").alias("net_qty"),
        F.count(F.lit(1)).alias("movement_count"),
        F.count(F.when((vt == 9) & (qty < 0), 1)).alias("sales"),
    )
    return per_serial.where(F.col("net_qty") < 0)


def impossible_stock_periods(movements: DataFrame) -> DataFrame:
    """Periods in which a unit's balance was below zero or above one, so that the wrong entry can be found.

    Movements of one calendar date count together, whatever their order within it.
    Undated ones may lie on any date, so they count on all. ``to_date`` is NULL while
    the period lasts. Repeated movements count once. The ledger is first summed per serial and date, so what comes
    together for one serial grows with its dates and not with its movements.
    """
    daily = (
        serial_rows(movements)
        .where(F.col("serial_no") != "")
        .dropDuplicates(["movement_id"])
        .groupBy("serial_no", F.to_date("moved_at").alias("day"))
        .agg(F.sum(F.coalesce("qty", F.lit(0))).alias("qty"))
    )
    by_day = Window.partitionBy("serial_no").orderBy(F.col("day").asc_nulls_first())
    balance = F.col("balance")
    problem = F.when(balance < 0, "negative").when(balance > 1, "double")
    balances = (
        daily.withColumn("balance", F.sum("qty").over(by_day))
        .where(F.col("day").isNotNull())
        .select("serial_no", "day", "balance", problem.alias("problem"), F.lead("day").over(by_day).alias("next_day"))
    )
    begins = ~F.col("problem").eqNullSafe(F.lag("problem").over(by_day))
    periods = balances.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(by_day))
    return (
        periods.where(F.col("problem").isNotNull())
        .groupBy("serial_no", "period", "problem")
        .agg(
            F.min("day").alias("from_date"),
            F.date_sub(F.max_by("next_day", "day"), 1).alias("to_date"),
            F.max_by("balance", F.abs("balance")).cast("decimal(28,3)").alias("peak_qty"),
        )
        .select("serial_no", "from_date", "to_date", "problem", "peak_qty")
    )
