"""Monthly stock statements: balances carried from month to month, and closed months changed afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.operators.dimensions import unique_masters
from unitledger.operators.joins import broadcast_bounded

QTY = "decimal(28,3)"


def month_start(month: str) -> Column:
    return F.to_date(F.lit(f"{month}-01"))


def month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def with_name(rows: DataFrame, masters: DataFrame, code: str, name: str) -> DataFrame:
    """``rows`` with the master name of ``code`` as ``name``, NULL where there is none."""
    names = unique_masters(masters).select(F.col("code").alias("_code"), F.col("name").alias(name))
    return rows.join(broadcast_bounded(names, masters), F.col(code) == F.col("_code"), "left").drop("_code")


def total(qty: Column) -> Column:
    return F.coalesce(F.sum(qty), F.lit(0)).cast(QTY)


def monthly_stock_statement(movements: DataFrame, masters: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Opening, inward, outward and closing quantity per month, item and location, months without movement included.

    The ledger is first summed by item, location and month, with all earlier months
    as one. What then comes together per item and location is one short list of
    months, however many movements there were, and balances are carried within it.
    Movements without a date are in no month and are left out.
    """
    first, last = month_start(first_month), month_start(last_month)
    qty, moved = F.col("qty"), F.to_date("moved_at")
    month = F.greatest(month_number(moved), month_number(first) - 1) - month_number(first)
    sums = (
        movements.where(F.col("moved_at") < F.add_months(last, 1).cast("timestamp_ntz"))
        .groupBy("item_code", "location_code", month.alias("month"))
        .agg(total(F.when(qty > 0, qty)).alias("inward"), total(F.when(qty < 0, qty)).alias("outward"))
    )
    pairs = sums.groupBy("item_code", "location_code").agg(F.collect_list(F.struct("month", "inward", "outward")).alias("sums"))
    named = with_name(with_name(pairs, masters, "item_code", "item_name"), masters, "location_code", "location")
    months = F.sequence(F.lit(0), month_number(last) - month_number(first))

    def add(which: Column, *parts: str) -> Column:
        return F.aggregate(which, F.lit(0).cast(QTY), lambda so_far, m: (so_far + sum(m[p] for p in parts)).cast(QTY))

    rows = named.select("*", F.explode(months).alias("at"))
    before = F.filter("sums", lambda m: m["month"] < F.col("at"))
    within = F.filter("sums", lambda m: m["month"] == F.col("at"))
    rows = rows.select(
        F.date_format(F.add_months(first, F.col("at")), "yyyy-MM").alias("month"),
        "item_code",
        "location_code",
        "item_name",
        "location",
        add(before, "inward", "outward").alias("opening_qty"),
        add(within, "inward").alias("inward_qty"),
        add(within, "outward").alias("outward_qty"),
    )
    return rows.withColumn("closing_qty", (F.col("opening_qty") + F.col("inward_qty") + F.col("outward_qty")).cast(QTY))


def restated_month_closings(
    movements: DataFrame, masters: DataFrame, first_month: str, last_month: str, close_days: int
) -> DataFrame:
    """Closed months whose stock of an item was changed afterwards by back-dated entries.

    A month closes ``close_days`` days after its end, at midnight UTC. An entry is late
    for each month that had closed when it was posted and that its business date
    reaches, so it restates every such month from its own on. ``reported_qty`` is the
    stock known at the close, ``current_qty`` the one known now.
    """
    first, last = month_start(first_month), month_start(last_month)
    span = month_number(last) - month_number(first)
    starts = F.greatest(month_number(F.to_date("moved_at")) - month_number(first), F.lit(0))
    # The first month that was still open when the entry was posted: all before it are restated.
    posted = F.date_sub(F.to_utc_timestamp("posted_at", F.current_timezone()).cast("date"), close_days)
    opens = F.greatest(month_number(posted) - month_number(first), F.lit(0))
    sums = (
        movements.where("moved_at is not null")
        .groupBy("item_code", starts.alias("from_month"), F.greatest(starts, opens).alias("open_month"))
        .agg(total(F.col("qty")).alias("qty"), F.count("*").alias("rows"))
        .where(F.col("from_month") <= span)
    )
    items = sums.groupBy("item_code").agg(F.collect_list(F.struct("from_month", "open_month", "qty", "rows")).alias("sums"))
    rows = with_name(items, masters, "item_code", "item_name").select("*", F.explode(F.sequence(F.lit(0), span)).alias("at"))
    reached = F.filter("sums", lambda s: s["from_month"] <= F.col("at"))
    late = F.filter("sums", lambda s: (s["from_month"] <= F.col("at")) & (s["open_month"] > F.col("at")))

    def add(which: Column, part: str, kind: str) -> Column:
        return F.aggregate(which, F.lit(0).cast(kind), lambda so_far, s: (so_far + s[part]).cast(kind))

    rows = rows.select(
        F.date_format(F.add_months(first, F.col("at")), "yyyy-MM").alias("month"),
        "item_code",
        "item_name",
        add(reached, "qty", QTY).alias("current_qty"),
        add(late, "qty", QTY).alias("late_qty"),
        add(late, "rows", "bigint").alias("late_movements"),
    ).where("late_movements > 0")
    return rows.select(
        "month",
        "item_code",
        "item_name",
        (F.col("current_qty") - F.col("late_qty")).cast(QTY).alias("reported_qty"),
        "current_qty",
        F.col("late_qty").cast("decimal(29,3)").alias("difference"),
        "late_movements",
    )
