"""What newly posted movements changed in the ageing report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.operators.dimensions import NameCodec
from unitledger.operators.history import serial_facts, serial_rows
from unitledger.operators.status import ignore_matches, mark_listed, status_by_balance, suspected, yes_no
from unitledger.sources.tables import LedgerTables


def stock_status_changes(t: LedgerTables, cutoff: str) -> DataFrame:
    """Serials that are new since ``cutoff`` or whose stock status or suspicion differs from before.

    Only serials with newly posted movements can differ, so the ledger is cut down to
    those first. Their state before and after comes from one aggregate, in which each
    earlier movement counts for both. Back-dated movements count by when they were posted.
    """
    new = F.col("posted_at") >= F.lit(cutoff).cast("timestamp")
    rows = serial_rows(t.movements)
    touched = rows.where(new).groupBy("serial_no").agg(F.count("*").alias("new_movements"))
    history = rows.join(touched.select("serial_no"), "serial_no", "left_semi")
    states = F.explode(F.when(new, F.array(F.lit("after"))).otherwise(F.array(F.lit("before"), F.lit("after"))))
    codec = NameCodec(t.masters, t.aliases)
    facts = serial_facts(codec.attach(history.withColumn("state", states)), also_by=("state",))
    facts = facts.select("serial_no", "state", "item_name", "net_qty", suspected(F.col("first_voucher_type"), F.col("same_day")).alias("suspected"))
    facts = mark_listed(codec.decode(facts), ignore_matches(t.listed))
    stock = status_by_balance(F.col("net_qty"), F.col("listed"))

    def of(state: str, value: Column) -> Column:
        return F.max(F.when(F.col("state") == state, value))

    both = facts.groupBy("serial_no").agg(
        of("after", F.col("item_name")).alias("item_name"),
        of("before", stock).alias("stock_before"),
        of("after", stock).alias("stock_after"),
        of("before", yes_no(F.col("suspected"))).alias("suspected_before"),
        of("after", yes_no(F.col("suspected"))).alias("suspected_after"),
    )
    same = F.col("stock_before").eqNullSafe(F.col("stock_after")) & F.col("suspected_before").eqNullSafe(F.col("suspected_after"))
    return both.where(~same).join(touched, "serial_no")
