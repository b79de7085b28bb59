"""Month-end statements, changes between two reports, and the report without listed serials."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import functions as F

from scenarios import AS_OF, scenario_tables
from unitledger.plans import changes, reports, statements
from unitledger.sources.schemas import IGNORE_LINES, MASTERS, MOVEMENTS
from unitledger.sources.tables import LedgerTables


def movements(spark, rows):
    """Movements of one item from (day moved, day posted, quantity)."""
    utc = dt.timezone.utc
    full = [
        (i, "S1", 7, 201, moved and dt.datetime.fromisoformat(moved), 2, None if qty is None else Decimal(qty), None, dt.datetime.fromisoformat(posted).replace(tzinfo=utc))
        for i, (moved, posted, qty) in enumerate(rows)
    ]
    return spark.createDataFrame(full, MOVEMENTS)


def test_statement_carries_balances_over_quiet_months(spark):
    ledger = movements(spark, [("2023-01-05", "2023-01-05", 4), ("2023-04-30T23:59:59", "2023-05-01", -1), ("2023-07-01", "2023-07-01", 2), ("2023-07-09", "2023-07-09", None), ("2023-09-01", "2023-09-01", 5), (None, "2023-04-01", 9)])
    masters = spark.createDataFrame([(7, "Phone", 6, 0, 0)], MASTERS)
    found = statements.monthly_stock_statement(ledger, masters, "2023-04", "2023-08").orderBy("month").collect()
    assert [(r.month, *map(int, r[5:9])) for r in found] == [
        ("2023-04", 4, 0, -1, 3), ("2023-05", 3, 0, 0, 3), ("2023-06", 3, 0, 0, 3), ("2023-07", 3, 2, 0, 5), ("2023-08", 5, 0, 0, 5),
    ]
    assert {(r.item_name, r.location) for r in found} == {("Phone", None)}


def test_each_closing_is_the_next_opening(spark, small_folder):
    t = LedgerTables.load(spark, small_folder)
    rows = statements.monthly_stock_statement(t.movements, t.masters, "2022-11", "2023-03").collect()
    balances = {(r.item_code, r.location_code, r.month): r for r in rows}
    months = sorted({r.month for r in rows})
    assert len(months) == 5 and len(rows) == 5 * len({key[:2] for key in balances})
    for *pair, month in balances:
        if month != months[-1]:
            later = months[months.index(month) + 1]
            assert balances[*pair, month].closing_qty == balances[*pair, later].opening_qty


def test_late_entries_restate_every_closed_month_they_reach(spark):
    ledger = movements(spark, [("2023-04-10", "2023-04-10", 5), ("2023-04-20", "2023-05-05T23:59:59", 1), ("2023-04-21", "2023-06-06", -2)])
    masters = spark.createDataFrame([], MASTERS)
    found = statements.restated_month_closings(ledger, masters, "2023-04", "2023-07", 5).orderBy("month").collect()
    assert [(r.month, int(r.reported_qty), int(r.current_qty), int(r.difference), r.late_movements) for r in found] == [
        ("2023-04", 6, 4, -2, 1), ("2023-05", 6, 4, -2, 1),
    ]


def test_changes_equal_two_full_reports(spark, small_folder):
    t = LedgerTables.load(spark, small_folder)
    cutoff = "2023-09-01T00:00:00Z"
    old = t.movements.where(F.col("posted_at") < F.lit(cutoff).cast("timestamp"))
    report = lambda ledger: {r.serial_no: (r.item_name, r.current_stock, r.suspected) for r in reports.ageing_rows(replace(t, movements=ledger), AS_OF).collect()}
    before, after = report(old), report(t.movements)
    want = {s: (name, *before.get(s, (None,) * 3)[1:], *now) for s, (name, *now) in after.items() if list(before.get(s, (None,))[1:]) != now}
    found = changes.stock_status_changes(t, cutoff).collect()
    assert {r.serial_no: (r.item_name, r.stock_before, r.suspected_before, r.stock_after, r.suspected_after) for r in found} == want
    assert len(found) == len(want) > 0 and all(r.new_movements > 0 for r in found)


def test_changes_aggregate_touched_serials_only(spark, small_folder):
    plan = changes.stock_status_changes(LedgerTables.load(spark, small_folder), "2024-03-01T00:00:00Z")._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and plan.index("LeftSemi") > plan.index("Aggregate")


def test_report_without_listed_serials(spark):
    tables = scenario_tables(spark)
    kept = {r.serial_no for r in reports.ageing_report_excluding_listed(tables, AS_OF).collect()}
    assert {"G13", "G16", ""} <= kept and not {"G14", "G15"} & kept
    # With an empty list the blank serial counts as listed, in this report as in the full one.
    unlisted = replace(tables, ignore_lines=spark.createDataFrame([], IGNORE_LINES))
    rows = reports.ageing_report_excluding_listed(unlisted, AS_OF).collect()
    assert {"G14", "G15"} <= {r.serial_no for r in rows} and "" not in {r.serial_no for r in rows}
    assert "Ignored" not in {r.current_stock for r in rows}
