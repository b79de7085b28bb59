"""Impossible balances and the age of stock without serials, worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

from unitledger.plans.serials import impossible_stock_periods
from unitledger.plans.summaries import unserialised_stock_ageing


def test_periods_of_impossible_balance(spark):
    def day(number, hour=0):
        return datetime(2023, 1, number, hour)

    moves = [
        # Sold on the 2nd and again on the 4th, bought on the 6th and 8th: below zero from the 2nd to the 7th.
        (1, " A", day(2), -1),
        (2, "A", day(4), -1),
        (3, "A", day(6), 1),
        (3, "A", day(6), 1),
        (4, "A ", day(8), 1),
        # In and out on one date is no problem in whatever order; twice in stock from the 5th on.
        (5, "B", day(3, 9), -1),
        (6, "B", day(3, 17), 1),
        (7, "B", day(5), 2),
        (8, "B", day(7), None),
        # The undated purchase counts from the start, so the sale is covered and the second purchase is one too many.
        (9, "C", None, 1),
        (10, "C", day(1), -1),
        (11, "C", day(2), 2),
        (12, "C", day(3), -3),
        (13, "D", None, -1),
        (14, " ", day(1), -1),
        (15, None, day(1), -1),
    ]
    schema = "movement_id long, serial_no string, moved_at timestamp_ntz, qty decimal(18,3)"
    rows = [(i, serial, at, None if qty is None else Decimal(qty)) for i, serial, at, qty in moves]
    found = impossible_stock_periods(spark.createDataFrame(rows, schema))
    assert {tuple(r) for r in found.collect()} == {
        ("A", date(2023, 1, 2), date(2023, 1, 7), "negative", Decimal(-2)),
        ("B", date(2023, 1, 5), None, "double", Decimal(2)),
        ("C", date(2023, 1, 2), date(2023, 1, 2), "double", Decimal(2)),
        ("C", date(2023, 1, 3), None, "negative", Decimal(-1)),
    }


def test_newest_receipts_are_what_is_left(spark):
    old, noon, evening, new = datetime(2023, 1, 1), datetime(2023, 6, 1, 12), datetime(2023, 6, 1, 18), datetime(2023, 12, 31)
    moves = [
        # 10 received, 6 gone: the newest 4 are one of December, two of the evening and one of noon.
        (1, "", 7, old, 2, 5),
        (2, " ", 7, noon, 2, 2),
        (3, "", 7, evening, None, 2),
        (4, "", 7, new, 2, 1),
        (4, "", 7, new, 2, 1),
        (5, "", 7, new, 9, -6),
        # Transfers, units with serials and NULL serials do not count.
        (6, "", 7, new, 5, 1),
        (7, "A", 7, new, 2, 1),
        (8, None, 7, new, 2, 1),
        # Undated receipts are the oldest; items sold out have no rows.
        (9, "", None, None, 1, 3),
        (10, "", None, new, 2, 1),
        (11, "", 8, old, 2, 1),
        (12, "", 8, new, 9, -1),
    ]
    schema = "movement_id long, serial_no string, item_code long, moved_at timestamp_ntz, voucher_type int, qty int"
    masters = spark.createDataFrame([(7, "Cable", 6)], "code long, name string, master_type int")
    found = unserialised_stock_ageing(spark.createDataFrame(moves, schema), masters, "2024-01-01", (0, 90))
    assert {tuple(r) for r in found.collect()} == {
        (7, "Cable", "0-89", Decimal(1), new),
        (7, "Cable", "90+", Decimal(3), noon),
        (None, None, "0-89", Decimal(1), new),
        (None, None, None, Decimal(3), None),
    }
