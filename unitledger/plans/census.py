"""Ledger-wide counts: voucher categories, godown balances, stock equations and profiles.

All of these group on low-cardinality keys (category, month, location, item
code, voucher type) with partial aggregation, so each executor ships only one
small partial row per key and a hot key never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.functions.text import clean_serial
from unitledger.functions.vocabulary import category
from unitledger.operators.dimensions import unique_masters
from unitledger.operators.joins import broadcast_bounded

NET = "decimal(28,3)"


def count_and_net_by(m: DataFrame, *keys) -> DataFrame:
    """Rows and summed quantity per value of ``keys`` (columns or expressions)."""
    return m.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.sum("qty").cast(NET).alias("net_qty"),
    )


def with_category(m: DataFrame) -> DataFrame:
    return m.withColumn("category", category(F.col("voucher_type"), F.col("qty")))


def category_counts(movements: DataFrame) -> DataFrame:
    """Rows and net quantity per voucher category (invalid pairs are Other), by category."""
    return count_and_net_by(with_category(movements), "category").orderBy("category")


def monthly_category_counts(movements: DataFrame) -> DataFrame:
    """The category census per calendar month of the movement date."""
    m = with_category(movements).withColumn("month", F.date_format("moved_at", "yyyy-MM"))
    return count_and_net_by(m, "month", "category").select("month", "category", "record_count", "net_qty")


def category_counts_by_item(movements: DataFrame, masters: DataFrame) -> DataFrame:
    """The category census per item code, with the item's name."""
    counts = count_and_net_by(with_category(movements), "item_code", "category")
    names = broadcast_bounded(
        unique_masters(masters).select(F.col("code").alias("_code"), F.col("name").alias("item_name")), masters
    )
    return counts.join(names, counts.item_code == names._code, "left").select(
        "item_code", "category", "item_name", "record_count", "net_qty"
    )


def stock_by_location(movements: DataFrame, masters: DataFrame) -> DataFrame:
    """Godown balances: net, inward and outward quantity and movement count per location."""
    qty = F.col("qty")
    sums = movements.groupBy("location_code").agg(
        F.sum(qty).cast(NET).alias("net_qty"),
        F.sum(F.when(qty > 0, qty)).cast(NET).alias("inward_qty"),
        F.sum(F.when(qty < 0, qty)).cast(NET).alias("outward_qty"),
        F.count(F.lit(1)).alias("movement_count"),
    )
    names = broadcast_bounded(
        unique_masters(masters).select(F.col("code").alias("_code"), F.col("name").alias("location")), masters
    )
    return sums.join(names, sums.location_code == names._code, "left").select(
        "location_code", "location", "net_qty", "inward_qty", "outward_qty", "movement_count"
    )


def _equation_counts(vt, qty, within=None):
    def rows(cond):
        cond = cond if within is None else cond & within
        return F.count(F.when(cond, 1))

    counts = {
        "opening": rows(vt == 1),
        "purchases": rows(vt == 2),
        "sales_returns": rows(vt == 3),
        "transfers_in": rows((vt == 5) & (qty > 0)),
        "transfers_out": rows((vt == 5) & (qty < 0)),
        "journals_in": rows((vt == 8) & (qty > 0)),
        "journals_out": rows((vt == 8) & (qty < 0)),
        "sales": rows(vt == 9),
        "purchase_returns": rows(vt == 10),
    }
    return counts


def _equation(c) -> F.Column:
    inflow = c("opening") + c("purchases") + c("sales_returns") + c("transfers_in") + c("journals_in")
    outflow = c("sales") + c("purchase_returns") + c("transfers_out") + c("journals_out")
    return inflow - outflow


def stock_reconciliation(movements: DataFrame) -> DataFrame:
    """The stock equation over the whole ledger against the summed quantity.

    One pass: a per-serial partial aggregate (NULL serials form their own
    group) feeds a single global aggregate, so the in-stock serial count needs
    no second scan and no join.
    """
    vt, qty = F.col("voucher_type"), F.col("qty")
    serial = F.when(F.col("serial_no").isNotNull(), clean_serial(F.col("serial_no")))
    per_serial = movements.withColumn("_serial", serial).groupBy("_serial").agg(
        F.sum("qty").alias("_net"),
        *[expr.alias(name) for name, expr in _equation_counts(vt, qty).items()],
    )
    names = list(_equation_counts(vt, qty))
    totals = per_serial.agg(
        *[F.sum(n).alias(n) for n in names],
        F.sum("_net").cast(NET).alias("net_qty"),
        F.count(F.when(F.col("_serial").isNotNull() & (F.col("_net") > 0), 1)).alias("serials_in_stock"),
    )
    equation = _equation(lambda n: F.col(n))
    return totals.select(
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names],
        F.coalesce(equation, F.lit(0)).cast("long").alias("equation_stock"),
        "net_qty",
        (F.col("net_qty") - F.coalesce(equation, F.lit(0))).cast("decimal(29,3)").alias("difference"),
        "serials_in_stock",
    )


def period_reconciliation(movements: DataFrame, start, end) -> DataFrame:
    """Opening balance, voucher counts in and out within [start, end) and closing balance."""
    vt, qty, at = F.col("voucher_type"), F.col("qty"), F.col("moved_at")
    start_ts = F.lit(start).cast("timestamp_ntz")
    end_ts = F.lit(end).cast("timestamp_ntz")
    dated = movements.where(at.isNotNull())
    within = (at >= start_ts) & (at < end_ts)
    counts = _equation_counts(vt, qty, within)
    totals = dated.agg(
        F.sum(F.when(at < start_ts, qty)).cast(NET).alias("opening_qty"),
        F.sum(F.when(at < end_ts, qty)).cast(NET).alias("closing_qty"),
        *[expr.alias(name) for name, expr in counts.items()],
    )
    equation = _equation(lambda n: F.col(n))
    period_net = F.col("closing_qty") - F.col("opening_qty")
    return totals.select(
        "opening_qty",
        *[F.col(n).cast("long").alias(n) for n in counts],
        equation.cast("long").alias("equation_stock"),
        "closing_qty",
        period_net.cast("decimal(29,3)").alias("period_net"),
        (period_net - equation).cast("decimal(30,3)").alias("difference"),
    )


def _profile_base(movements: DataFrame) -> DataFrame:
    qty = F.col("qty")
    sign = F.when(qty > 0, 1).when(qty < 0, -1).when(qty == 0, 0).cast("int")
    serial = F.when(F.col("serial_no").isNotNull(), clean_serial(F.col("serial_no")))
    # Pre-aggregate to one row per (type, sign, serial) so a hot serial costs one row.
    return movements.groupBy(F.col("voucher_type"), sign.alias("sign"), serial.alias("_serial")).agg(
        F.count(F.lit(1)).alias("_rows")
    )


def _profile(movements: DataFrame, distinct) -> DataFrame:
    base = _profile_base(movements)
    rolled = base.rollup("voucher_type", "sign").agg(
        F.sum("_rows").alias("row_count"),
        distinct,
        F.grouping_id().alias("_level"),
    )
    level = F.when(F.col("_level") == 0, "type_sign").when(F.col("_level") == 1, "type").otherwise("all")
    return rolled.select(level.alias("level"), "voucher_type", "sign", "row_count", *[
        c for c in rolled.columns if c not in ("voucher_type", "sign", "row_count", "_level")
    ])


def ledger_profile(movements: DataFrame) -> DataFrame:
    """Rows and distinct serials overall, per voucher type, and per type and sign.

    Movements become one row per serial and type with a count for each sign. Those rows are
    distinct already, so the serials of every level are counted without a set of them.
    """
    qty = F.col("qty")
    signs = {"plus": (qty > 0, 1), "minus": (qty < 0, -1), "zero": (qty == 0, 0), "unknown": (qty.isNull(), None)}
    serial = F.when(F.col("serial_no").isNotNull(), clean_serial(F.col("serial_no")))
    held = movements.groupBy("voucher_type", serial.alias("_serial")).agg(*(F.count_if(has).alias(name) for name, (has, _) in signs.items()))
    named = F.col("_serial").isNotNull()
    rows = sum((F.col(name) for name in signs), F.lit(0))
    by_type = held.groupBy("voucher_type").agg(
        F.struct(F.sum(rows).alias("row_count"), F.count_if(named).alias("distinct_serials")).alias("type"),
        *(F.struct(F.sum(name).alias("row_count"), F.count_if(named & (F.col(name) > 0)).alias("distinct_serials")).alias(name) for name in signs),
    )

    def line(level: str, sign: int | None, counts: str):
        return F.struct(F.lit(level).alias("level"), F.lit(sign).cast("int").alias("sign"), F.col(counts).alias("counts"))

    lines = F.array(line("type", None, "type"), *(line("type_sign", sign, name) for name, (_, sign) in signs.items()))
    typed = by_type.select("voucher_type", F.explode(lines).alias("line")).select("line.level", "voucher_type", "line.sign", "line.counts.*")
    per_serial = held.groupBy("_serial").agg(*(F.sum(name).alias(name) for name in signs))
    whole = per_serial.agg(F.sum(rows).alias("row_count"), F.count_if(named).alias("distinct_serials"))
    whole = whole.select(F.lit("all").alias("level"), F.lit(None).cast("int").alias("voucher_type"), F.lit(None).cast("int").alias("sign"), "*")
    return whole.unionByName(typed).where(F.col("row_count") > 0)


def approx_ledger_profile(movements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``ledger_profile`` but with HyperLogLog++ estimates of the distinct serials."""
    estimate = F.approx_count_distinct("_serial", rsd).cast("double").alias("distinct_serials_estimate")
    return _profile(movements, estimate)


def stock_as_of(movements: DataFrame, cutoff) -> DataFrame:
    """Each serial's balance counting only movements dated at or before ``cutoff``."""
    at = F.col("moved_at")
    counted = movements.where(
        at.isNotNull() & (at <= F.lit(cutoff).cast("timestamp_ntz")) & F.col("serial_no").isNotNull()
    ).withColumn("serial_no", clean_serial(F.col("serial_no")))
    per_serial = counted.groupBy("serial_no").agg(
        F.sum("qty").cast(NET).alias("net_qty"),
        F.max(at).alias("last_moved_at"),
        F.count(F.lit(1)).alias("movement_count"),
    )
    status = F.when(F.col("net_qty") > 0, "In Stock").otherwise("Not in Stock")
    return per_serial.select("serial_no", "net_qty", status.alias("status"), "last_moved_at", "movement_count")
