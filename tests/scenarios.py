"""Small hand-built ledgers whose results are worked out by reading the rules.

Serials are made up for the tests. Days are in January 2024 at midnight unless
an hour is given; every movement is item 101 at location 201 unless noted.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from unitledger.sources.schemas import ALIASES, IGNORE_LINES, MASTERS, MOVEMENTS
from unitledger.sources.tables import LedgerTables

AS_OF = "2024-01-31"

# serial -> list of (day, hour, voucher_type, qty); day None is a NULL date.
HISTORIES = [
    ("G01", [(1, 0, 2, 1)]),
    ("G02", [(1, 0, 1, 1), (11, 0, 9, -1)]),
    ("G03", [(2, 0, 2, 1), (5, 0, 9, -1), (7, 0, 3, 1)]),
    ("G04", [(2, 0, 2, 1), (5, 0, 9, -1), (7, 0, 9, 1)]),
    ("G05", [(3, 0, 2, 1), (4, 0, 10, -1)]),
    ("G06", [(6, 0, 9, -1)]),
    ("G07", [(8, 0, 9, -1), (8, 0, 2, 1)]),
    ("G08", [(8, 9, 9, -1), (8, 17, 2, 1)]),
    ("G09", [(1, 0, 2, 1), (4, 0, 9, -1), (6, 0, 8, 1), (9, 0, 8, -1)]),
    ("G10", [(1, 0, 2, 1), (3, 0, 8, -1), (6, 0, 8, 1), (9, 0, 9, -1)]),
    ("G11", [(5, 0, 8, 1), (5, 0, 9, -1)]),
    ("G12", [(4, 0, 9, -1), (10, 0, 3, 1)]),
    ("G13", [(1, 0, 2, 1), (2, 0, 5, -1), (2, 0, 5, 1)]),
    ("G14", [(1, 0, 2, 1)]),
    ("G15", [(1, 0, 2, 1), (2, 0, 9, -1)]),
    ("G16", [(3, 0, 4, 1)]),
    ("G17", [(1, 0, 2, 1), (2, 0, 4, 1), (3, 0, 9, -1)]),
    ("G18", [(1, 0, 2, 1), (5, 0, 9, -2)]),
    ("G19", [(None, 0, 9, -1), (5, 0, 2, 1)]),
    ("G20", [(1, 0, 2, 1), (3, 0, 9, -1), (4, 0, 3, 1), (5, 0, 10, -1)]),
    ("  ", [(1, 0, 2, 1)]),
]

# serial -> (count, net, age, by last voucher, by balance, suspected, actual sale, days purchase to sale)
EXPECTED = {
    "G01": (1, 1, 30, "In Stock", "In Stock", "No", "No", None),
    "G02": (2, 0, 30, "Not in Stock", "Not in Stock", "No", "Yes", 10),
    "G03": (3, 1, 29, "In Stock", "In Stock", "No", "Yes", 3),
    "G04": (3, 1, 29, "Not in Stock", "In Stock", "No", "Yes", 3),
    "G05": (2, 0, 28, "Not in Stock", "Not in Stock", "No", "No", None),
    "G06": (1, -1, 25, "Not in Stock", "Not in Stock", "Yes", "Yes", None),
    "G07": (2, 0, 23, "In Stock", "Not in Stock", "No", "Yes", 0),
    "G08": (2, 0, 23, "In Stock", "Not in Stock", "Yes", "Yes", 0),
    "G09": (4, 0, 30, "In Stock", "Not in Stock", "No", "No", 3),
    "G10": (4, 0, 30, "Not in Stock", "Not in Stock", "No", "Yes", 8),
    "G11": (2, 0, 26, "Not in Stock", "Not in Stock", "Yes", "No", None),
    "G12": (2, 0, 27, "In Stock", "Not in Stock", "Yes", "Yes", -6),
    "G13": (3, 1, 30, "In Stock", "In Stock", "No", "No", None),
    "G14": (1, 1, 30, "In Stock", "Ignored", "No", "No", None),
    "G15": (2, 0, 30, "Not in Stock", "Not in Stock", "No", "Yes", 1),
    "G16": (1, 1, 28, "In Stock", "In Stock", "Yes", "No", None),
    "G17": (3, 1, 30, "Not in Stock", "In Stock", "No", "Yes", 2),
    "G18": (2, -1, 30, "Not in Stock", "Not in Stock", "No", "No", None),
    "G19": (2, 0, 26, "In Stock", "Not in Stock", "Yes", "Yes", None),
    "G20": (4, 0, 30, "Not in Stock", "Not in Stock", "No", "No", 2),
    "": (1, 1, 30, "In Stock", "In Stock", "No", "No", None),
}

CATEGORY_COUNTS = {
    "Other": (3, 0),
    "PreviousYears": (1, 1),
    "PurchaseOnly": (17, 17),
    "PurchaseReturn": (2, -2),
    "SaleOnly(+1)_AlsoSalesReturn": (1, 1),
    "SaleOnly(-1)": (14, -14),
    "SalesReturn": (3, 3),
    "StockJournal": (5, 1),
    "StockTransfer": (2, 0),
}

# Groups: code, name, parent, override; aliases: code, name, kind.
GROUPS = [(1, "Devices", 0, 0), (2, "Phones", 1, 0), (3, "Budget", 2, 4), (4, "Acme", 0, 0), (5, "Refurbished", 3, 999)]
ALIAS_ROWS = [
    (1, "Devices", 1), (1, "Gadgets", 1), (1, "All Devices", 2), (2, "Phones", 1),
    (3, "Cheap", 2), (4, "Acme", 1), (5, "Refurbished", 1),
]
ITEMS = [(101, 1), (102, 2), (103, 3), (104, 5), (105, 201), (106, 999)]
# item -> (item_group, parent_group, alt_group)
ITEM_NAMES = {
    101: ("Devices", "Devices", "Devices"),
    102: ("Phones", "Devices", "Devices"),
    103: ("Budget", "Phones", "Acme"),
    104: ("Refurbished", None, None),
    105: ("Main", None, None),
    106: (None, None, None),
}


def movement_rows():
    rows = []
    movement_id = 0
    for serial, history in HISTORIES:
        for position, (day, hour, vtype, qty) in enumerate(history):
            movement_id += 1
            stored = " G02 " if serial == "G02" and position == 1 else serial
            location = 202 if serial == "G13" and position < 2 else 201
            moved_at = None if day is None else dt.datetime(2024, 1, day, hour)
            posted = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=movement_id)
            rows.append((movement_id, stored, 101, location, moved_at, vtype, Decimal(qty), None, posted))
    movement_id += 1
    rows.append((movement_id, None, 101, 201, dt.datetime(2024, 1, 1), 2, Decimal(1), None,
                 dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)))
    return rows


def scenario_tables(spark, ignore_lines=("G14", "G15"), masters_extra=()) -> LedgerTables:
    masters = [(code, name, 5, parent, alt) for code, name, parent, alt in GROUPS]
    masters += [(code, f"Item {code}", 6, parent, 0) for code, parent in ITEMS]
    masters += [(201, "Main", 12, 0, 0), (202, "Z DEFECTIVE", 12, 0, 0), *masters_extra]
    return LedgerTables(
        movements=spark.createDataFrame(movement_rows(), MOVEMENTS),
        masters=spark.createDataFrame(masters, MASTERS),
        aliases=spark.createDataFrame(ALIAS_ROWS, ALIASES),
        ignore_lines=spark.createDataFrame([(i + 1, s) for i, s in enumerate(ignore_lines)], IGNORE_LINES),
    )
