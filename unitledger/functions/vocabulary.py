"""The voucher vocabulary: labels, signed labels and census categories.

The label texts are report output, so their spelling (including its quirks)
is kept exactly as users know it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPENING, PURCHASE, SALES_RETURN, TRANSFER, JOURNAL, SALE, PURCHASE_RETURN = 1, 2, 3, 5, 8, 9, 10
KNOWN_TYPES = (OPENING, PURCHASE, SALES_RETURN, TRANSFER, JOURNAL, SALE, PURCHASE_RETURN)

# Short label per voucher type.
SHORT_LABELS = {1: "Prev", 2: "Pur", 3: "Ret", 5: "Trf", 8: "Jrn", 9: "Sal", 10: "PRet"}

# Full sentence per voucher type, as the ageing report prints it.
FULL_LABELS = {
    1: "transfer from PreviousYears stock",
    2: "Purchased this year",
    3: "came from SalesReturn",
    5: "Stock Transfered from one godown to another",
    8: "StockJournal replace from service center (but serial number might changed)",
    9: "Sale this year",
    10: "return to whome, we purchased",
}

# The lifecycle report's spelling differs only for type 8 (no space before the bracket).
LIFECYCLE_LABELS = {
    **FULL_LABELS,
    8: "StockJournal replace from service center(but serial number might changed)",
}

# Direction-signed labels of sales and journals: (type, qty) -> (short, full).
SIGNED_LABELS = {
    (9, -1): ("Sal(-1)", "Sale this year (outflow)"),
    (9, 1): ("Sal(+1)", "Sale Return / reversed sale (inflow)"),
    (8, -1): ("Jrn(-1)", "StockJournal sent to service center (outflow)"),
    (8, 1): ("Jrn(+1)", "StockJournal received back from service center (inflow)"),
}

# One mark for every (type, direction) that some story tells apart; the first match holds. No label
# and no date contains a mark.
MARKS = {
    (OPENING, None): "!",
    (PURCHASE, None): "#",
    (SALES_RETURN, None): "$",
    (TRANSFER, None): "%",
    (PURCHASE_RETURN, None): "&",
    (JOURNAL, -1): "*",
    (JOURNAL, 1): ";",
    (JOURNAL, None): "<",
    (SALE, -1): "=",
    (SALE, 1): ">",
    (SALE, None): "?",
}
NO_LINE = "~"

# Census category per (type, allowed qty values); anything else is "Other".
CATEGORIES = [
    ("PreviousYears", 1, (1,)),
    ("PurchaseOnly", 2, (1,)),
    ("SalesReturn", 3, (1,)),
    ("StockTransfer", 5, (-1, 1)),
    ("StockJournal", 8, (-1, 1)),
    ("SaleOnly(-1)", 9, (-1,)),
    ("SaleOnly(+1)_AlsoSalesReturn", 9, (1,)),
    ("PurchaseReturn", 10, (-1,)),
]
OTHER = "Other"

# Quantities each known type may carry; used by the data-quality check.
ALLOWED_QTY = {1: (1,), 2: (1,), 3: (1,), 5: (-1, 1), 8: (-1, 1), 9: (-1, 1), 10: (-1,)}


def case_of(key: Column, mapping: dict, default: Column | None = None) -> Column:
    """A simple CASE over ``key``: the first matching entry wins, else ``default`` (NULL)."""
    expr = None
    for value, label in mapping.items():
        expr = F.when(key == value, F.lit(label)) if expr is None else expr.when(key == value, F.lit(label))
    return expr if default is None else expr.otherwise(default)


def short_label(voucher_type: Column) -> Column:
    return case_of(voucher_type, SHORT_LABELS)


def full_label(voucher_type: Column) -> Column:
    return case_of(voucher_type, FULL_LABELS)


def lifecycle_label(voucher_type: Column) -> Column:
    return case_of(voucher_type, LIFECYCLE_LABELS)


def _signed(voucher_type: Column, qty: Column, position: int, plain: dict) -> Column:
    expr = None
    for (vtype, sign), labels in SIGNED_LABELS.items():
        cond = (voucher_type == vtype) & (qty == sign)
        expr = F.when(cond, F.lit(labels[position])) if expr is None else expr.when(cond, F.lit(labels[position]))
    for vtype, label in plain.items():
        if vtype not in (SALE, JOURNAL):
            expr = expr.when(voucher_type == vtype, F.lit(label))
    return expr


def signed_short_label(voucher_type: Column, qty: Column) -> Column:
    """Short label that splits sales and journals by direction; other qty gives NULL."""
    return _signed(voucher_type, qty, 0, SHORT_LABELS)


def signed_full_label(voucher_type: Column, qty: Column) -> Column:
    """Sentence that splits sales and journals by direction; other qty gives NULL."""
    return _signed(voucher_type, qty, 1, FULL_LABELS)


def story_label(kind: str, voucher_type: int, direction: int | None) -> str | None:
    """The label a story of ``kind`` gives a movement; None when the story leaves it out."""
    plain = {"story": LIFECYCLE_LABELS, "story_short": SHORT_LABELS, "signed_story_short": SHORT_LABELS}
    if kind.startswith("signed") and voucher_type in (SALE, JOURNAL):
        labels = SIGNED_LABELS.get((voucher_type, direction))
        return labels and labels[kind == "signed_story_full"]
    return plain.get(kind, FULL_LABELS)[voucher_type]


def category(voucher_type: Column, qty: Column) -> Column:
    """Census category of a movement; invalid type and sign pairs are ``Other``."""
    expr = None
    for name, vtype, signs in CATEGORIES:
        cond = (voucher_type == vtype) & qty.isin(*signs)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER))


def movement_is(voucher_type: Column, types, qty: Column | None = None, sign: int | None = None) -> Column:
    """Predicate: the movement has one of ``types`` and, if given, exactly ``sign`` as qty."""
    cond = voucher_type.isin(*types)
    if qty is not None and sign is not None:
        cond = cond & (qty == sign)
    return cond
