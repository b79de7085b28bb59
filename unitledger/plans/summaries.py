"""Summaries over the serial reports: stock per item and group, age bands, sales per month.

They aggregate the one-row-per-serial reports on low-cardinality keys (item,
group, band, month); quantiles use Spark's mergeable approximate-percentile
sketch, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitledger.functions.text import as_of_date, calendar_days, clean_serial, strip_whitespace
from unitledger.operators.dimensions import location_names
from unitledger.operators.status import (
    IGNORED,
    IN_STOCK,
    NOT_IN_STOCK,
    ignore_matches,
    mark_listed,
    status_by_balance,
)
from unitledger.plans.statements import with_name
from unitledger.sources.tables import LedgerTables

QUANTILE_ACCURACY = 10_000


def stock_by_item(report: DataFrame) -> DataFrame:
    """Per item name: serials in stock, ignored, gone and suspected."""
    stock = F.col("current_stock")
    return report.groupBy("item_name").agg(
        F.count(F.lit(1)).alias("serials"),
        F.count(F.when(stock == IN_STOCK, 1)).alias("in_stock"),
        F.count(F.when(stock == IGNORED, 1)).alias("ignored"),
        F.count(F.when(stock == NOT_IN_STOCK, 1)).alias("not_in_stock"),
        F.count(F.when(F.col("suspected") == "Yes", 1)).alias("suspected"),
    )


def current_location_stock(t: LedgerTables) -> DataFrame:
    """Serials in stock or ignored per location of their last inward movement.

    Outward rows place no unit: both sides of a transfer often share a date. One
    pass over the ledger keeps a fixed-width row per serial.
    """
    arrival = F.struct("moved_at", "movement_id", "location_code")
    units = (
        t.movements.where(F.col("serial_no").isNotNull())
        .groupBy(clean_serial(F.col("serial_no")).alias("serial_no"))
        .agg(F.sum("qty").alias("net"), F.max(F.when(F.col("qty") > 0, arrival))["location_code"].alias("location_code"))
        .where(F.col("net") > 0)
    )
    status = status_by_balance(F.col("net"), F.col("listed"))
    placed = mark_listed(units, ignore_matches(t.listed)).withColumn("status", status)
    counts = placed.groupBy("location_code").agg(
        F.count(F.when(F.col("status") == IN_STOCK, 1)).alias("in_stock"),
        F.count(F.when(F.col("status") == IGNORED, 1)).alias("ignored"),
    )
    names = location_names(t.masters)
    return counts.join(names, counts.location_code == names.l_code, "left").select(
        "location_code", "location", "in_stock", "ignored"
    )


def stock_by_group(report: DataFrame) -> DataFrame:
    """Serials in stock by parent group and item group, with subtotals and a grand total."""
    rolled = report.rollup("parent_group", "item_group").agg(
        F.count(F.lit(1)).alias("serials"),
        F.count(F.when(F.col("current_stock") == IN_STOCK, 1)).alias("in_stock"),
        F.grouping_id().alias("_level"),
    )
    level = F.when(F.col("_level") == 0, "detail").when(F.col("_level") == 1, "parent").otherwise("all")
    return rolled.select(level.alias("level"), "parent_group", "item_group", "serials", "in_stock")


def age_band(days, edges) -> F.Column:
    """Band label for ``days`` given ascending edges: ``<e1``, ``a-b`` or ``en+``."""
    edges = sorted(edges)
    expr = F.when(days.isNull(), F.lit(None).cast("string")).when(days < edges[0], F.lit(f"<{edges[0]}"))
    for low, high in zip(edges, edges[1:]):
        expr = expr.when(days < high, F.lit(f"{low}-{high - 1}"))
    return expr.otherwise(F.lit(f"{edges[-1]}+"))


def ageing_buckets(report: DataFrame, edges=(0, 90, 180, 365, 730)) -> DataFrame:
    """In-stock serials per item group by age band."""
    in_stock = report.where(F.col("current_stock") == IN_STOCK)
    banded = in_stock.withColumn("band", age_band(F.col("days_since_start"), edges))
    return banded.groupBy("item_group", "band").agg(F.count(F.lit(1)).alias("serials"))


def unserialised_stock_ageing(movements: DataFrame, masters: DataFrame, as_of: str, edges: tuple[int, ...]) -> DataFrame:
    """What is left of each item's stock without serials by age band, first in, first out.

    An item's balance is what its newest receipts hold, back to the date on which they
    reach it. Transfers only change the godown and are left out. The ledger is summed
    per item and time first: the dates of an item, then the times of one of its dates,
    are all that comes together, however many movements there were.
    """
    qty, received = F.col("qty"), F.coalesce(F.sum("received"), F.lit(0))
    times = (
        movements.where((clean_serial(F.col("serial_no")) == "") & ~F.col("voucher_type").eqNullSafe(5))
        .dropDuplicates(["movement_id"])
        .groupBy("item_code", F.to_date("moved_at").alias("day"), "moved_at")
        .agg(F.sum("qty").alias("qty"), F.sum(F.when(qty > 0, qty)).alias("received"))
    )
    item = Window.partitionBy("item_code")
    newer_days = item.orderBy(F.col("day").desc_nulls_last())
    newer_times = Window.partitionBy("item_code", "day").orderBy(F.col("moved_at").desc())
    days = times.groupBy("item_code", "day").agg(F.sum("qty").alias("qty"), received.alias("received"))
    open_at_day = F.sum("qty").over(item) - F.sum("received").over(newer_days) + F.col("received")
    days = days.select(F.col("item_code").alias("_item"), F.col("day").alias("_day"), open_at_day.alias("open")).where("open > 0")
    same_day = F.col("item_code").eqNullSafe(F.col("_item")) & F.col("day").eqNullSafe(F.col("_day"))
    open_at_time = F.col("open") - F.sum("received").over(newer_times) + F.col("received")
    left = (
        times.where("received > 0")
        .join(days, same_day)
        .select("item_code", "day", "moved_at", F.least("received", open_at_time).alias("left"))
        .where(F.col("left") > 0)
    )
    band = age_band(calendar_days(F.col("day"), as_of_date(as_of)), edges)
    bands = left.groupBy("item_code", band.alias("band")).agg(
        F.sum("left").cast("decimal(28,3)").alias("qty"), F.min("moved_at").alias("oldest_at")
    )
    return with_name(bands, masters, "item_code", "item_name").select("item_code", "item_name", "band", "qty", "oldest_at")


def _really_sold(sales: DataFrame, both_dates: bool = False) -> DataFrame:
    sold = sales.where(F.col("actual_sale") == "Yes")
    if both_dates:
        sold = sold.where(F.col("first_purchase_date").isNotNull() & F.col("last_sale_date").isNotNull())
    return sold


def monthly_actual_sales(sales: DataFrame) -> DataFrame:
    """Real sales per month of the last sale and item group."""
    sold = _really_sold(sales).withColumn("month", F.date_format("last_sale_date", "yyyy-MM"))
    return sold.groupBy("month", "item_group").agg(
        F.count(F.lit(1)).alias("units"),
        F.count(F.when(F.col("suspected") == "Yes", 1)).alias("suspected"),
    )


def purchase_to_sale_summary(sales: DataFrame) -> DataFrame:
    """Days from purchase to sale per item group for really sold units with both dates."""
    days = F.col("days_purchase_to_sale")
    return _really_sold(sales, both_dates=True).groupBy("item_group").agg(
        F.count(F.lit(1)).alias("units"),
        F.avg(days).alias("avg_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
        F.count(F.when(days < 0, 1)).alias("negative_spans"),
    )


def purchase_cohort_sell_through(sales: DataFrame, horizons: tuple[int, ...]) -> DataFrame:
    """Units bought per month and item group, and how many were really sold within each number of days.

    Unsold units stay in the base. Recent months are not adjusted for having had less time.
    """
    sold = (F.col("actual_sale") == "Yes") & F.col("last_sale_date").isNotNull()
    within = [F.count(F.when(sold & (F.col("days_purchase_to_sale") <= days), 1)) for days in horizons]
    cohorts = (
        sales.where(F.col("first_purchase_date").isNotNull())
        .groupBy(F.date_format("first_purchase_date", "yyyy-MM").alias("cohort"), "item_group")
        .agg(F.count(F.lit(1)).alias("units"), *(count.alias(f"sold_{i}") for i, count in enumerate(within)))
    )
    by_horizon = F.array(
        *(F.struct(F.lit(days).alias("within_days"), F.col(f"sold_{i}").alias("sold")) for i, days in enumerate(horizons))
    )
    return cohorts.select("cohort", "item_group", "units", F.inline(by_horizon)).select(
        "cohort", "item_group", "within_days", "units", "sold", (F.col("sold") / F.col("units")).alias("sold_share")
    )


def approx_age_quantiles(report: DataFrame) -> DataFrame:
    """Approximate median and upper percentiles of stock age per item group (in stock only)."""
    days = F.col("days_since_start")
    in_stock = report.where((F.col("current_stock") == IN_STOCK) & days.isNotNull())
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return in_stock.groupBy("item_group").agg(F.count(F.lit(1)).alias("serials"), q.alias("_q")).select(
        "item_group", "serials", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_purchase_to_sale_quantiles(sales: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of purchase-to-sale days per item group."""
    q = F.percentile_approx(F.col("days_purchase_to_sale"), [0.5, 0.9], QUANTILE_ACCURACY)
    return _really_sold(sales, both_dates=True).groupBy("item_group").agg(
        F.count(F.lit(1)).alias("units"), q.alias("_q")
    ).select("item_group", "units", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def oldest_in_stock_serials(report: DataFrame, k: int = 100) -> DataFrame:
    """The k oldest units still in stock, for slow-moving stock review.

    Planned as a top-k (each task keeps its k best rows), so only k rows per
    task ever leave the executors; the ranking window then runs over k rows.
    """
    candidates = report.where((F.col("current_stock") == IN_STOCK) & F.col("start_date").isNotNull())
    top = candidates.orderBy("start_date", "serial_no").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("start_date", "serial_no")).cast("long"))
    return ranked.select("rank", "serial_no", "item_name", "location", "start_date", "days_since_start")


def ignore_list_audit(t: LedgerTables) -> DataFrame:
    """Check each listed serial against the ledger: found, balance, tagged, and how it reports.

    Only ledger rows of listed serials are aggregated (a join on the trimmed
    serial), and the reported status follows from the balance: a listed serial
    with a positive net reports ``Ignored``, otherwise ``Not in Stock``.
    """
    lines = (
        t.ignore_lines.select(strip_whitespace(F.col("line")).alias("serial_no"))
        .where(F.length("serial_no") > 0)
        .groupBy("serial_no")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    ledger = t.movements.where(F.col("serial_no").isNotNull()).select(
        clean_serial(F.col("serial_no")).alias("serial_no"), "qty", "tag"
    )
    found = ledger.join(lines.select("serial_no"), "serial_no", "left_semi").groupBy("serial_no").agg(
        F.count(F.lit(1)).alias("movement_count"),
        F.sum("qty").cast("decimal(28,3)").alias("net_qty"),
        F.bool_or(F.col("tag") == "ignore").alias("tagged"),
    )
    audit = lines.join(found, "serial_no", "left")
    in_ledger = F.col("movement_count").isNotNull()
    status = F.when(~in_ledger, F.lit(None).cast("string")).when(F.col("net_qty") > 0, IGNORED).otherwise(NOT_IN_STOCK)
    return audit.select(
        "serial_no",
        "lines",
        F.coalesce(F.col("movement_count"), F.lit(0)).alias("movement_count"),
        "net_qty",
        F.coalesce(F.col("tagged"), F.lit(False)).alias("tagged"),
        status.alias("current_stock"),
    )
