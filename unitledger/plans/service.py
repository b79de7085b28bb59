"""The ledger beside the service centre's job cards: whole lives of units, and entries that only one side has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitledger.functions.text import canonical_serial
from unitledger.operators.history import serial_facts
from unitledger.operators.replacements import clean_cards, replacement_chains
from unitledger.operators.status import actual_sale, suspected, yes_no
from unitledger.sources.snapshots import distinct_movements


def physical_unit_histories(movements: DataFrame, cards: DataFrame) -> DataFrame:
    """One row per physical unit, known by its latest serial, over all serials it has carried.

    Movements of all its serials count as if they carried the latest one. A unit can
    be in the ledger, on job cards or both. A card belongs to the unit it sent in.
    Stock without a serial has no history.
    """
    chains = replacement_chains(cards).checkpoint()
    latest = chains.select("serial_no", "latest_serial")
    rows = movements.withColumn("serial_no", canonical_serial(F.col("serial_no"))).where("serial_no is not null")
    rows = rows.join(latest, "serial_no", "left").withColumn("serial_no", F.coalesce("latest_serial", "serial_no"))
    sold = actual_sale(*(F.col(name) for name in ("has_outward_sale", "has_purchase_return", "has_journal", "after_journal")))
    lives = serial_facts(rows).select(
        F.col("serial_no").alias("unit_serial"),
        F.col("phase_count").alias("movement_count"),
        "first_purchase_date",
        "last_sale_date",
        yes_no(sold).alias("actual_sale"),
        yes_no(suspected(F.col("first_voucher_type"), F.col("same_day"))).alias("suspected"),
    )
    oldest_first = F.array_sort(F.collect_list(F.struct((-F.col("replacements")).alias("age"), "serial_no")))
    carried = chains.groupBy(F.col("latest_serial").alias("unit_serial")).agg(F.transform(oldest_first, lambda s: s["serial_no"]).alias("serials"))
    is_away = F.col("new_serial").isNull() & F.col("returned_at").isNull()
    owned = clean_cards(cards).withColumn("serial_no", F.coalesce("old_serial", "new_serial")).join(latest, "serial_no")
    visits = owned.groupBy(F.col("latest_serial").alias("unit_serial")).agg(
        F.count_distinct("sent_at").alias("service_visits"),
        F.max(F.struct("sent_at", "job_id", is_away.alias("away")))["away"].alias("away"),
    )
    return (
        lives.join(carried, "unit_serial", "full")
        .join(visits, "unit_serial", "left")
        .select(
            "unit_serial",
            F.coalesce("serials", F.array("unit_serial")).alias("serials"),
            F.coalesce("movement_count", F.lit(0).cast("long")).alias("movement_count"),
            "first_purchase_date",
            "last_sale_date",
            *(F.coalesce(name, F.lit("No")).alias(name) for name in ("actual_sale", "suspected")),
            F.coalesce("service_visits", F.lit(0).cast("long")).alias("service_visits"),
            F.coalesce("away", F.lit(False)).alias("away"),
        )
    )


def service_journal_reconciliation(movements: DataFrame, cards: DataFrame) -> DataFrame:
    """Per serial, direction and day: service journals in the ledger against job cards.

    ``stock_before`` is the serial's balance before that day. Above zero it was own
    stock, which needs a journal; customers' units don't. Only the ledger of serials
    with such an entry is summed up, once per day.
    """
    ledger = distinct_movements(movements).select(
        canonical_serial(F.col("serial_no")).alias("serial_no"), F.to_date("moved_at").alias("entry_date"), "voucher_type", "qty"
    )
    ledger = ledger.where("serial_no is not null")
    direction = F.when(F.col("qty") < 0, "out").when(F.col("qty") > 0, "back")
    journals = ledger.where("voucher_type = 8 and qty <> 0").select("serial_no", direction.alias("direction"), "entry_date", F.lit(1).alias("journal"), F.lit(0).alias("card"))
    sides = F.array(
        F.struct(F.col("old_serial").alias("serial_no"), F.lit("out").alias("direction"), F.to_date("sent_at").alias("entry_date")),
        F.struct(F.col("new_serial").alias("serial_no"), F.lit("back").alias("direction"), F.to_date("returned_at").alias("entry_date")),
    )
    carded = clean_cards(cards).select(F.inline(sides)).where("serial_no is not null").select("*", F.lit(0).alias("journal"), F.lit(1).alias("card"))
    entries = journals.union(carded).groupBy("serial_no", "direction", "entry_date").agg(F.sum("journal").alias("journals"), F.sum("card").alias("cards"))
    daily = ledger.where("entry_date is not null").join(entries.select("serial_no").distinct(), "serial_no", "left_semi")
    daily = daily.groupBy("serial_no", "entry_date").agg(F.sum("qty").alias("qty"))
    rows = entries.unionByName(daily, allowMissingColumns=True).withColumn("day", F.unix_date("entry_date"))
    earlier = Window.partitionBy("serial_no").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    balance = F.when(F.col("day").isNotNull(), F.coalesce(F.sum("qty").over(earlier), F.lit(0))).cast("decimal(28,3)")
    status = F.when(F.col("journals") == 0, "card only").when(F.col("cards") == 0, "ledger only").otherwise("matched")
    return rows.withColumn("stock_before", balance).where("direction is not null").select(
        "serial_no", "direction", "entry_date", "journals", "cards", status.alias("status"), "stock_before"
    )
