"""Whole lives of units across their serials. All serials are made up for the test."""

import datetime as dt
from decimal import Decimal

from unitledger.plans.service import physical_unit_histories
from unitledger.sources.schemas import MOVEMENTS, SERVICE_JOBS


def day(number):
    return dt.datetime(2024, 1, number)


def test_one_history_per_physical_unit(spark):
    ledger = [("a1 ", 1, 2, 1), ("A1", 3, 8, -1), ("B1", 6, 8, 1), ("b1", 9, 9, -1), ("C1", 4, 9, -1), (" ", 1, 2, 1), (None, 1, 2, 1)]
    movements = spark.createDataFrame([(i, s, 1, 1, day(d), kind, Decimal(q), None, day(d)) for i, (s, d, kind, q) in enumerate(ledger)], MOVEMENTS)
    cards = [("A1", "B1", 3, 6), ("A1", "B1", 3, 6), ("D1", "D1", 2, 4), ("d1", None, 8, None), (None, "E1", None, 5)]
    cards = [(i, old, new, sent and day(sent), back and day(back)) for i, (old, new, sent, back) in enumerate(cards)]
    found = physical_unit_histories(movements, spark.createDataFrame(cards, SERVICE_JOBS)).collect()
    assert {r.unit_serial: tuple(r)[1:] for r in found} == {
        "B1": (["A1", "B1"], 4, day(1), day(9), "Yes", "No", 1, False),
        "C1": (["C1"], 1, None, day(4), "Yes", "Yes", 0, False),
        "D1": (["D1"], 0, None, None, "No", "No", 2, True),
        "E1": (["E1"], 0, None, None, "No", "No", 0, False),
    }
    assert len(found) == 4
