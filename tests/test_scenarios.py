"""Report results on hand-built histories, checked against values worked out by reading the rules."""

import pytest
from pyspark.sql import functions as F

from scenarios import AS_OF, CATEGORY_COUNTS, EXPECTED, ITEM_NAMES, scenario_tables
from unitledger.operators import dimensions
from unitledger.operators.status import MISSING_SPAN
from unitledger.plans import census, reports, serials


@pytest.fixture(scope="module")
def tables(spark):
    return scenario_tables(spark)


@pytest.fixture(scope="module")
def ageing(tables):
    return {r.serial_no: r for r in reports.ageing_report(tables, AS_OF).collect()}


@pytest.fixture(scope="module")
def sales(tables):
    return {r.serial_no: r for r in reports.sales_report(tables, AS_OF).collect()}


@pytest.fixture(scope="module")
def lifecycle(tables):
    return {r.serial_no: r for r in reports.lifecycle_report(tables).collect()}


def test_one_row_per_trimmed_serial(ageing):
    assert set(ageing) == set(EXPECTED)


@pytest.mark.parametrize("serial", sorted(EXPECTED))
def test_ageing_row(ageing, serial):
    count, _net, age, _last, balance, suspected, _sale, _days = EXPECTED[serial]
    row = ageing[serial]
    assert (row.phase_count, row.days_since_start, row.current_stock, row.suspected) == (count, age, balance, suspected)


@pytest.mark.parametrize("serial", sorted(EXPECTED))
def test_sales_row(sales, serial):
    *_, sale, days = EXPECTED[serial]
    row = sales[serial]
    assert row.actual_sale == sale
    assert row.days_purchase_to_sale == (MISSING_SPAN if days is None else days)


@pytest.mark.parametrize("serial", sorted(EXPECTED))
def test_lifecycle_status(lifecycle, serial):
    assert lifecycle[serial].current_stock == EXPECTED[serial][3]


def test_net_stock(tables):
    got = {r.serial_no: r.net_qty for r in serials.serial_net_stock(tables.movements).collect()}
    assert {k: int(v) for k, v in got.items()} == {k: v[1] for k, v in EXPECTED.items()}


def test_stories(ageing, sales, lifecycle):
    assert ageing["G04"].story_short == "2024-01-02: Pur\r\n2024-01-05: Sal\r\n2024-01-07: Sal"
    assert sales["G04"].story_short == "2024-01-02: Pur\r\n2024-01-05: Sal(-1)\r\n2024-01-07: Sal(+1)"
    assert ageing["G16"].story_short is None and ageing["G16"].story_full is None
    assert lifecycle["G16"].story is None
    assert lifecycle["G17"].story == "1. Purchased this year on 2024-01-01\n3. Sale this year on 2024-01-03"
    assert sales["G18"].story_short == "2024-01-01: Pur"
    assert lifecycle["G19"].story == "2. Purchased this year on 2024-01-05"


def test_names_are_independent_maxima(ageing):
    assert ageing["G13"].location == "Z DEFECTIVE"
    assert ageing["G01"].location == "Main"


def test_defect_aware_status(tables):
    rows = {r.serial_no: r.current_stock for r in reports.defect_aware_ageing_report(tables, AS_OF).collect()}
    assert rows["G13"] == "Ignored"
    assert rows["G14"] == "In Stock"


def test_category_counts(tables):
    rows = census.category_counts(tables.movements).collect()
    assert {r.category: (r.record_count, int(r.net_qty)) for r in rows} == CATEGORY_COUNTS
    assert [r.category for r in rows] == sorted(CATEGORY_COUNTS)
    assert sum(r.record_count for r in rows) == tables.movements.count()


def test_item_dimension(tables):
    got = {
        r.code: (r.item_group, r.parent_group, r.alt_group)
        for r in dimensions.item_dimension(tables.masters, tables.aliases).collect()
    }
    assert got == ITEM_NAMES


def test_repeated_master_code_stops_the_report(spark):
    doubled = scenario_tables(spark, masters_extra=[(201, "Main again", 12, 0, 0)])
    with pytest.raises(Exception, match="masters holds a code more than once"):
        reports.ageing_report(doubled, AS_OF).collect()


def test_empty_ignore_list_lists_the_blank_serial(spark):
    tables = scenario_tables(spark, ignore_lines=())
    rows = {r.serial_no: r.current_stock for r in reports.ageing_report(tables, AS_OF).collect()}
    assert rows[""] == "Ignored"
    assert rows["G14"] == "In Stock"


def test_excluding_listed_drops_listed_serials(tables, ageing):
    rows = reports.ageing_report_excluding_listed(tables, AS_OF).collect()
    assert {r.serial_no for r in rows} == set(ageing) - {"G14", "G15"}
    assert all(r.current_stock != "Ignored" for r in rows)


def test_first_and_last_movement(tables):
    rows = {r.serial_no: r for r in serials.first_last_movement(tables.movements).collect()}
    assert rows["G19"].first_voucher_type == 9 and rows["G19"].first_moved_at is None
    assert rows["G19"].last_voucher_type == 2
    assert rows["G07"].first_voucher_type == 9 and rows["G07"].last_voucher_type == 2
    assert rows["G19"].start_date is not None


def test_sale_after_journal_is_strict(tables):
    got = {r.serial_no for r in serials.sale_after_journal(tables.movements).collect()}
    assert got == {"G10"}


def test_unknown_type_leaves_a_gap(tables):
    numbered = serials.phase_numbered_movements(tables.movements).where(F.col("serial_no") == "G17").collect()
    assert sorted((r.phase_no, r.reverse_phase_no) for r in numbered) == [(1, 3), (2, 2), (3, 1)]


def test_per_day_flags_and_flag_joins(tables):
    from unitledger.operators.history import attach_serial_flags, attach_serial_summary, per_day_flags, serial_rows

    flags = per_day_flags(serial_rows(tables.movements)).where(F.col("serial_no") == "G07").collect()
    assert [(r.has_purchase, r.has_sale) for r in flags] == [(True, True)]
    summary = serials.serial_net_stock(tables.movements)
    joined = attach_serial_summary(tables.movements, summary)
    assert joined.count() == tables.movements.where(F.col("serial_no").isNotNull()).count()
    flagged = attach_serial_flags(summary, serials.sale_after_journal(tables.movements).withColumn("after", F.lit(True)))
    assert {r.serial_no for r in flagged.where(F.col("after")).collect()} == {"G10"}
