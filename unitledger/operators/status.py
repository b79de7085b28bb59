"""Stock status rules and per-serial verdicts, as Column expressions over serial facts.

Three stock rules exist side by side and can disagree:

* by balance (the served report): a positive net is ``In Stock``, or
  ``Ignored`` when the serial is on the ignore list;
* by the last voucher (the lifecycle report): out of stock after a sale or a
  purchase return, whatever the quantity;
* by tag and location: a positive net is ``Ignored`` when the serial's largest
  location name is the defective location or its largest tag is ``ignore``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.functions.text import as_of_date, calendar_days

IN_STOCK, NOT_IN_STOCK, IGNORED = "In Stock", "Not in Stock", "Ignored"
DEFECTIVE_LOCATION = "Z DEFECTIVE"
IGNORE_TAG = "ignore"
MISSING_SPAN = -9911457143


def yes_no(flag: Column) -> Column:
    return F.when(flag, F.lit("Yes")).otherwise(F.lit("No"))


def status_by_balance(net: Column, listed: Column) -> Column:
    positive = net > 0
    return (
        F.when(positive & listed, F.lit(IGNORED))
        .when(positive, F.lit(IN_STOCK))
        .otherwise(F.lit(NOT_IN_STOCK))
    )


def status_by_last_voucher(last_type: Column) -> Column:
    return F.when(last_type.isin(9, 10), F.lit(NOT_IN_STOCK)).otherwise(F.lit(IN_STOCK))


def status_by_tag(net: Column, location: Column, max_tag: Column, defective: str = DEFECTIVE_LOCATION) -> Column:
    flagged = F.coalesce((location == defective) | (max_tag == IGNORE_TAG), F.lit(False))
    return status_by_balance(net, flagged)


def suspected(first_type: Column, same_day: Column) -> Column:
    """History does not begin with an opening or purchase, and no same-day purchase and sale."""
    begins_well = F.coalesce(first_type.isin(1, 2), F.lit(False))
    return ~begins_well & ~same_day


def actual_sale(has_outward_sale: Column, has_purchase_return: Column, has_journal: Column, after_journal: Column) -> Column:
    return has_outward_sale & ~has_purchase_return & (~has_journal | after_journal)


def days_since_start(start_date: Column, as_of=None) -> Column:
    """Calendar days from the first movement to ``as_of`` (today when None), sold units too."""
    return calendar_days(start_date, as_of_date(as_of))


def days_purchase_to_sale(first_purchase: Column, last_sale: Column, missing: int | None = MISSING_SPAN) -> Column:
    span = calendar_days(first_purchase, last_sale)
    return span if missing is None else F.coalesce(span, F.lit(missing).cast("long"))


def ignore_matches(listed: DataFrame) -> DataFrame:
    """Serials that count as listed for the balance rule.

    An empty ignore list lists the blank serial, as the served report has
    always done. The fallback row comes from a global count, so no action runs
    on the driver.
    """
    fallback = (
        listed.agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == 0)
        .select(F.lit("").alias("serial_no"))
    )
    return listed.select("serial_no").unionByName(fallback)


def mark_listed(df: DataFrame, listed: DataFrame, name: str = "listed") -> DataFrame:
    """Add a boolean column: is the row's serial on the list (exact match)."""
    marks = listed.select("serial_no", F.lit(True).alias(name))
    return df.join(marks, "serial_no", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
