"""Data-quality checks of the ledger and the master dimension.

Each check is a side table of flagged rows or codes; the ledger itself is
never changed. Master codes are looked up with size-checked broadcast joins,
and ledger-side counts are pre-aggregated before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.functions.text import clean_serial
from unitledger.functions.vocabulary import ALLOWED_QTY, KNOWN_TYPES
from unitledger.operators.joins import broadcast_bounded
from unitledger.operators.history import serial_rows
from unitledger.sources.schemas import MOVEMENT_COLUMNS


def _master_codes(masters: DataFrame, name: str) -> DataFrame:
    codes = masters.select(F.col("code").alias(name)).where(F.col(name).isNotNull()).distinct()
    return broadcast_bounded(codes.withColumn(f"{name}_found", F.lit(True)), masters)


def validate_movements(movements: DataFrame, masters: DataFrame) -> DataFrame:
    """One row per (movement_id, rule) for every rule a ledger row breaks.

    Rules: null_serial, blank_serial, null_date, unknown_type, invalid_qty,
    orphan_item, orphan_location, repeated_row. Rows that break no rule are
    absent. Copies of one movement are grouped by ``movement_id`` (a shuffle of
    small groups), which also yields the repeated-row rule.
    """
    vt, qty, serial = F.col("voucher_type"), F.col("qty"), F.col("serial_no")
    m = (
        movements.join(_master_codes(masters, "_item"), F.col("item_code") == F.col("_item"), "left")
        .join(_master_codes(masters, "_loc"), F.col("location_code") == F.col("_loc"), "left")
    )
    invalid_qty = None
    for vtype, allowed in ALLOWED_QTY.items():
        bad = (vt == vtype) & (qty.isNull() | ~qty.isin(*allowed))
        invalid_qty = bad if invalid_qty is None else invalid_qty | bad
    rules = {
        "null_serial": serial.isNull(),
        "blank_serial": clean_serial(serial) == "",
        "null_date": F.col("moved_at").isNull(),
        "unknown_type": vt.isNull() | ~vt.isin(*KNOWN_TYPES),
        "invalid_qty": invalid_qty,
        "orphan_item": F.col("_item_found").isNull(),
        "orphan_location": F.col("_loc_found").isNull(),
    }
    broken = [F.bool_or(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()]
    per_movement = m.groupBy("movement_id").agg(*broken, (F.count(F.lit(1)) > 1).alias("repeated_row"))
    names = F.array(*[F.when(F.col(name), F.lit(name)) for name in [*rules, "repeated_row"]])
    return per_movement.select("movement_id", F.explode(F.array_compact(names)).alias("rule"))


def repeated_movements(movements: DataFrame) -> DataFrame:
    """Movement ids found on two or more rows, and whether the copies agree in every column.

    Repeated ids are found with a narrow hash aggregate over (id, posted_at);
    only the rows of those ids, a small share of the ledger, are then compared
    whole: all copies agree when the smallest and largest row are equal
    (NULL fields compare equal).
    """
    counts = movements.groupBy("movement_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("posted_at").alias("first_posted_at"),
        F.max("posted_at").alias("last_posted_at"),
    ).where(F.col("copies") > 1)
    whole = F.struct(*[F.col(c) for c in MOVEMENT_COLUMNS])
    copies = movements.join(counts.select("movement_id"), "movement_id", "left_semi")
    agreement = copies.groupBy("movement_id").agg(F.min(whole).eqNullSafe(F.max(whole)).alias("identical"))
    return counts.join(agreement, "movement_id").select(
        "movement_id", "copies", "identical", "first_posted_at", "last_posted_at"
    )


def orphan_references(movements: DataFrame, masters: DataFrame) -> DataFrame:
    """Codes used by the ledger or the dimension that point at no master row.

    The ledger is first reduced to one row per code value (partial
    aggregation), so only distinct codes meet the master lookup.
    """
    known = _master_codes(masters, "_code")

    def orphans(df: DataFrame, column: str, ignore_zero: bool, ignore_null: bool) -> DataFrame:
        counts = df.groupBy(F.col(column).alias("code")).agg(F.count(F.lit(1)).alias("row_count"))
        if ignore_zero:
            counts = counts.where(F.col("code").isNull() | (F.col("code") != 0))
        if ignore_null:
            counts = counts.where(F.col("code").isNotNull())
        missing = counts.join(known, F.col("code") == F.col("_code"), "left").where(F.col("_code_found").isNull())
        return missing.select(F.lit(column).alias("reference_column"), "code", "row_count")

    return (
        orphans(movements, "item_code", False, False)
        .unionByName(orphans(movements, "location_code", False, False))
        .unionByName(orphans(masters, "parent_code", True, False))
        .unionByName(orphans(masters, "alt_group_code", True, True))
    )


def multi_item_serials(movements: DataFrame) -> DataFrame:
    """Serials recorded under two or more item codes.

    Rows are first reduced to one per (serial, item code), so a hot serial
    costs one row per distinct item rather than per movement.
    """
    per_item = serial_rows(movements).groupBy("serial_no", "item_code").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_item.groupBy("serial_no")
        .agg(
            F.array_sort(F.collect_list("item_code")).alias("item_codes"),
            F.sum("_rows").alias("movement_count"),
        )
        .where(F.size("item_codes") > 1)
    )


def serial_case_variants(movements: DataFrame) -> DataFrame:
    """Serials that differ only by letter case, grouped by their upper-case form."""
    per_serial = serial_rows(movements).groupBy("serial_no").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_serial.groupBy(F.upper("serial_no").alias("folded_serial"))
        .agg(
            F.array_sort(F.collect_list("serial_no")).alias("variants"),
            F.sum("_rows").alias("movement_count"),
        )
        .where(F.size("variants") > 1)
    )
