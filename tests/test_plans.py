"""Plan shape of the main reports: no Python in the hot path, no pairing of rows, narrow scans."""

import pytest

from unitledger import jobs
from unitledger.plans import census, reports, summaries
from unitledger.sources.tables import LedgerTables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, small_folder):
    return LedgerTables.load(spark, small_folder)


@pytest.mark.parametrize("build", [
    lambda t: reports.ageing_report(t, "2024-04-01"),
    lambda t: reports.sales_report(t, "2024-04-01"),
    lambda t: reports.lifecycle_report(t),
])
def test_report_plan(tables, build):
    plan = plan_text(build(tables))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan
    # The dimensions are broadcast, so the ledger is never shuffled on an item or location code.
    assert "hashpartitioning(item_code" not in plan
    assert "hashpartitioning(location_code" not in plan


def test_ageing_scan_reads_only_needed_columns(tables):
    plan = plan_text(reports.ageing_report(tables, "2024-04-01"))
    scans = [line for line in plan.splitlines() if "movements.parquet" in line]
    assert scans
    for line in scans:
        assert "posted_at" not in line and "tag:" not in line


def test_served_report_is_sorted_once(spark, small_folder):
    """What the job returns is the stored report: neither built nor sorted again."""
    served = jobs.ageing_report(spark, small_folder)
    plan = plan_text(served)
    assert "Sort " not in plan and "Exchange" not in plan
    serials = [r.serial_no for r in served.select("serial_no").collect()]
    assert serials == sorted(serials, key=str.encode)


def test_served_report_is_stored_without_its_stories(spark, small_folder):
    """The stored rows hold each serial's history once, not written out as two stories."""
    for job in (jobs.ageing_report, jobs.sales_report):
        stored = [line for line in plan_text(job(spark, small_folder)).splitlines() if "ExistingRDD" in line]
        assert len(stored) == 1 and "history" in stored[0] and "story_" not in stored[0]


def test_filters_store_serials_only(spark, small_folder):
    """The one stored table in a filter's plan holds the numbered serials, no story text."""
    plan = plan_text(jobs.report_exact_filter(spark, small_folder, {"current_stock": ["in stock"]}))
    stored = [line for line in plan.splitlines() if "ExistingRDD" in line and "serial_no" in line]
    assert stored and all("story" not in line for line in stored)


def unpartitioned_windows(plan: str) -> list:
    """Window operators with no partition columns (they gather all rows in one task).

    In a window spec, partition columns come first; a spec that starts with an
    ordering or with the frame has none.
    """
    found = []
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        for spec in line.split("windowspecdefinition(")[1:]:
            first = spec.split(",", 1)[0]
            if " ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe"):
                found.append(line.strip())
    return found


def test_phase_numbering_has_no_global_window(tables):
    from unitledger.plans import serials

    plan = plan_text(serials.phase_numbered_movements(tables.movements))
    assert "Window" in plan
    assert unpartitioned_windows(plan) == []


def test_lifecycle_stories_need_no_window(tables):
    plan = plan_text(reports.lifecycle_report(tables))
    assert [line for line in plan.splitlines() if "movements.parquet" in line]
    # Only the small, size-checked name dictionary is ranked by a global window.
    for line in unpartitioned_windows(plan):
        assert "name" in line and "serial_no" not in line


def test_summaries_of_the_report_do_not_sort_it(tables):
    plan = plan_text(summaries.stock_by_group(reports.ageing_rows(tables, "2024-04-01")))
    assert "rangepartitioning" not in plan


def test_profile_counts_serials_without_copies_of_rows(tables):
    """Each level of the profile is counted from one row per serial and type, not from a copy of the ledger's rows."""
    plan = plan_text(census.ledger_profile(tables.movements))
    assert "Expand" not in plan


def test_sorted_report_is_stored_without_its_stories(spark, small_folder):
    """Stories are written out from the sorted rows, which hold each history once."""
    stored = [line for line in plan_text(jobs.report_sort(spark, small_folder)).splitlines() if "ExistingRDD" in line and "serial_no" in line]
    assert stored and all("story_" not in line for line in stored)


def test_reports_are_sorted_from_stored_rows(spark, small_folder):
    """A sort reads its input twice, so the rows are built and stored before it."""
    for job in (jobs.defect_aware_ageing_report, jobs.ageing_report_excluding_listed):
        assert "movements.parquet" not in plan_text(job(spark, small_folder))
