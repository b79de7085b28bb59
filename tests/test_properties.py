"""Per-serial facts, stories and phase numbers against a brute-force Python version.

Ledgers are generated with blank and space-padded serials, NULL dates, unknown
types, odd quantities and re-sent copies; results must not depend on how the
rows are partitioned.
"""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from unitledger.functions.vocabulary import SHORT_LABELS
from unitledger.operators.history import phase_numbers, serial_facts, serial_rows, serial_stories, STORY_KINDS
from unitledger.sources.schemas import MOVEMENTS

SERIALS = ["A1", " A1", "A1 ", "a1", "B2", "", "  ", None]
DATES = [None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 5)]
TYPES = [1, 2, 3, 4, 5, 8, 9, 10, None]
QTYS = [-2, -1, 0, 1, 2, None]

row = st.tuples(st.sampled_from(SERIALS), st.sampled_from(DATES), st.sampled_from(TYPES), st.sampled_from(QTYS), st.booleans())


def build(rows):
    out, mid = [], 0
    posted = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    for serial, moved, vtype, qty, resend in rows:
        mid += 1
        record = (mid, serial, 1, 1, moved, vtype, None if qty is None else Decimal(qty), None, posted)
        out.append(record)
        if resend:
            out.append(record)
    return out


def brute_force(records):
    by_serial = {}
    for r in records:
        if r[1] is None:
            continue
        by_serial.setdefault(r[1].strip(" "), []).append(r)
    facts = {}
    for serial, rs in by_serial.items():
        ordered = sorted(rs, key=lambda r: (r[4] is not None, r[4] or dt.datetime.min, r[0]))
        qtys = [r[6] for r in rs if r[6] is not None]
        dates = [r[4] for r in rs if r[4] is not None]
        bought = {r[4] for r in rs if r[5] in (1, 2)}
        sold = {r[4] for r in rs if r[5] == 9}
        sales = [r[4] for r in rs if r[5] == 9 and r[6] == -1 and r[4] is not None]
        journals = [r[4] for r in rs if r[5] == 8 and r[4] is not None]
        acquired = [r[4] for r in rs if r[4] is not None and (r[5] in (1, 2, 3) or (r[5] == 9 and r[6] is not None and r[6] != -1))]
        lines = [f"{r[4]:%Y-%m-%d}: {SHORT_LABELS[r[5]]}" for r in ordered if r[4] is not None and r[5] in SHORT_LABELS]
        facts[serial] = {
            "phase_count": len(rs),
            "net_qty": sum(qtys) if qtys else None,
            "start_date": min(dates) if dates else None,
            "first_voucher_type": ordered[0][5],
            "first_movement_id": ordered[0][0],
            "last_voucher_type": ordered[-1][5],
            "last_movement_id": ordered[-1][0],
            "same_day": bool(bought & sold),
            "after_journal": bool(sales and journals and max(sales) > min(journals)),
            "first_purchase_date": min(acquired) if acquired else None,
            "last_sale_date": max(sales) if sales else None,
            "story_short": "\r\n".join(lines) if lines else None,
        }
    return facts


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=30), partitions=st.integers(1, 5))
def test_serial_facts_match_brute_force(spark, rows, partitions):
    records = build(rows)
    movements = spark.createDataFrame(records, MOVEMENTS).repartition(partitions)
    srows = serial_rows(movements)
    facts = {r.serial_no: r.asDict() for r in serial_facts(srows).collect()}
    stories = {r.serial_no: r.story_short for r in serial_stories(srows, {"story_short": STORY_KINDS["story_short"]}).collect()}
    expected = brute_force(records)
    assert set(facts) == set(expected)
    for serial, want in expected.items():
        got = {k: facts[serial][k] for k in want if k != "story_short"}
        got["story_short"] = stories[serial]
        assert got == want, serial


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=30), partitions=st.integers(1, 5))
def test_phase_numbers_follow_history_order(spark, rows, partitions):
    records = build(rows)
    movements = spark.createDataFrame(records, MOVEMENTS).repartition(partitions)
    numbered = phase_numbers(serial_rows(movements)).collect()
    per_serial = {}
    for r in numbered:
        per_serial.setdefault(r.serial_no, []).append(r)
    for serial, rs in per_serial.items():
        by_phase = sorted(rs, key=lambda r: r.phase_no)
        assert [r.phase_no for r in by_phase] == list(range(1, len(rs) + 1))
        keys = [(r.moved_at is not None, r.moved_at or dt.datetime.min, r.movement_id) for r in by_phase]
        assert keys == sorted(keys)
        assert all(r.reverse_phase_no == len(rs) + 1 - r.phase_no for r in rs)
