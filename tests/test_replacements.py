"""Replacement chains on hand-made and random job cards. All serials are made up for the tests."""

import datetime as dt
import random

import pytest

from unitledger.operators.replacements import replacement_chains
from unitledger.sources.schemas import SERVICE_JOBS


def cards(spark, links):
    """Cards from (old, new, day sent); None for a day leaves the date out."""
    rows = [(i, old, new, None if day is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=day), None) for i, (old, new, day) in enumerate(links)]
    return spark.createDataFrame(rows, SERVICE_JOBS)


def chains(spark, links):
    return {r.serial_no: (r.next_serial, r.latest_serial, r.replacements) for r in replacement_chains(cards(spark, links)).collect()}


@pytest.mark.parametrize(
    ("links", "found"),
    [
        ([("A1", "B1", 1), ("b1 ", "\tC1", 2)], {"A1": ("B1", "C1", 2), "B1": ("C1", "C1", 1), "C1": (None, "C1", 0)}),
        # Repaired, still away, blank on both sides.
        ([("A1", "a1 ", 1), ("D1", None, 1), ("  ", "", 1), (None, "E1", 2)], {"A1": (None, "A1", 0), "D1": (None, "D1", 0), "E1": (None, "E1", 0)}),
        # The last card counts; a missing date comes first; equal dates go by card number.
        ([("A1", "X1", 5), ("A1", "Y1", None), ("A1", "Z1", 5)], {"A1": ("Z1", "Z1", 1), "X1": (None, "X1", 0), "Y1": (None, "Y1", 0), "Z1": (None, "Z1", 0)}),
        # Two units replaced by one.
        ([("A1", "C1", 1), ("B1", "C1", 2)], {"A1": ("C1", "C1", 1), "B1": ("C1", "C1", 1), "C1": (None, "C1", 0)}),
        # Old and new swapped on the second card: the later link ends at A1.
        ([("A1", "B1", 1), ("B1", "A1", 2)], {"A1": (None, "A1", 0), "B1": ("A1", "A1", 1)}),
        # A way into a circle whose own link is later than all of the circle's.
        ([("A1", "B1", 1), ("B1", "C1", 3), ("C1", "A1", 2), ("T1", "B1", 9)], {"A1": ("B1", "C1", 2), "B1": ("C1", "C1", 1), "C1": (None, "C1", 0), "T1": ("B1", "C1", 2)}),
        ([], {}),
    ],
)
def test_chains_by_hand(spark, links, found):
    assert chains(spark, links) == found


def walk(links):
    """The same chains one serial at a time, cutting each circle at its last link."""
    order = lambda i: (links[i][2] is not None, links[i][2] or 0, i)
    last = {}
    for i in sorted(range(len(links)), key=order):
        if links[i][0] != links[i][1]:
            last[links[i][0]] = i
    following = {old: links[i][1] for old, i in last.items()}
    for start in list(following):
        seen, at = [], start
        while at in following and at not in seen:
            seen.append(at)
            at = following[at]
        if at in seen:
            circle = seen[seen.index(at) :]
            del following[links[max((last[s] for s in circle), key=order)][1]]
    found = {}
    for serial in {s for old, new, _ in links for s in (old, new)}:
        at, steps = serial, 0
        while at in following:
            at, steps = following[at], steps + 1
        found[serial] = (following.get(serial), at, steps)
    return found


def test_random_cards_with_long_chains_and_circles(spark):
    draw = random.Random(11)
    links = [(f"L{i}", f"L{i + 1}", draw.randrange(900)) for i in range(60)]
    links += [(f"R{i}", f"R{(i + 1) % 37}", draw.randrange(900)) for i in range(37)]
    links += [(f"S{draw.randrange(80)}", f"S{draw.randrange(80)}", draw.choice([None, *range(30)])) for _ in range(120)]
    draw.shuffle(links)
    assert chains(spark, links) == walk(links)
