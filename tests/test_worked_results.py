"""Every per-serial view and summary on the hand-built histories, with results worked out by hand."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest

from scenarios import AS_OF, CATEGORY_COUNTS, EXPECTED, HISTORIES, scenario_tables
from unitledger.operators import dimensions
from unitledger.plans import census, reports, serials, summaries
from unitledger.sources.schemas import MOVEMENTS

DEVICES = ("Devices", "Devices", "Devices")


@pytest.fixture(scope="module")
def tables(spark):
    return scenario_tables(spark)


@pytest.fixture(scope="module")
def ageing(tables):
    return reports.ageing_rows(tables, AS_OF).cache()


@pytest.fixture(scope="module")
def sales(tables):
    return reports.sales_rows(tables, AS_OF).cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def day(number, hour=0):
    return dt.datetime(2024, 1, number, hour)


def test_stock_per_item_and_group(ageing):
    assert rows(summaries.stock_by_item(ageing)) == [("Item 101", 21, 7, 1, 13, 6)]
    assert rows(summaries.stock_by_group(ageing)) == [
        ("all", None, None, 21, 7), ("detail", "Devices", "Devices", 21, 7), ("parent", "Devices", None, 21, 7),
    ]


def test_age_bands_hold_stock_only(ageing):
    found = {r.band: r.serials for r in summaries.ageing_buckets(ageing, (0, 29, 30)).collect()}
    assert found == {"0-28": 1, "29-29": 2, "30+": 4}


def test_oldest_stock(ageing):
    found = [(r["rank"], r.serial_no, r.days_since_start) for r in summaries.oldest_in_stock_serials(ageing, 5).collect()]
    assert found == [(1, "", 30), (2, "G01", 30), (3, "G13", 30), (4, "G17", 30), (5, "G03", 29)]


def test_real_sales(sales):
    assert rows(summaries.monthly_actual_sales(sales)) == [("2024-01", "Devices", 10, 3), (None, "Devices", 1, 1)]
    (found,) = rows(summaries.purchase_to_sale_summary(sales))
    assert found[:2] == ("Devices", 9) and found[2] == pytest.approx(21 / 9) and found[3:] == (-6, 10, 1)


def test_census_by_month_and_item(tables):
    dated = {**CATEGORY_COUNTS, "SaleOnly(-1)": (13, -13)}
    found = {(r.month, r.category): (r.record_count, int(r.net_qty)) for r in census.monthly_category_counts(tables.movements).collect()}
    assert found == {**{("2024-01", c): v for c, v in dated.items()}, (None, "SaleOnly(-1)"): (1, -1)}
    by_item = census.category_counts_by_item(tables.movements, tables.masters).collect()
    assert {(r.item_code, r.category, r.item_name): (r.record_count, int(r.net_qty)) for r in by_item} == {
        (101, c, "Item 101"): v for c, v in CATEGORY_COUNTS.items()
    }


def test_movement_labels(spark):
    service = "StockJournal replace from service center"
    want = {
        (1, 1): ("Prev", "transfer from PreviousYears stock", "Prev", "transfer from PreviousYears stock", "PreviousYears"),
        (5, -1): ("Trf", "Stock Transfered from one godown to another", "Trf", "Stock Transfered from one godown to another", "StockTransfer"),
        (8, -1): ("Jrn", f"{service} (but serial number might changed)", "Jrn(-1)", "StockJournal sent to service center (outflow)", "StockJournal"),
        (9, 1): ("Sal", "Sale this year", "Sal(+1)", "Sale Return / reversed sale (inflow)", "SaleOnly(+1)_AlsoSalesReturn"),
        (10, 1): ("PRet", "return to whome, we purchased", "PRet", "return to whome, we purchased", "Other"),
        (4, 1): (None, None, None, None, "Other"),
    }
    ledger = [(i, "A1", 1, 1, day(1), kind, Decimal(qty), None, day(1)) for i, (kind, qty) in enumerate(want)]
    found = serials.movement_labels(spark.createDataFrame([*ledger, ledger[0]], MOVEMENTS)).orderBy("movement_id").collect()
    assert [(r.short_label, r.full_label, r.signed_short_label, r.signed_full_label, r.category) for r in found] == list(want.values())
    assert found[2].lifecycle_label == f"{service}(but serial number might changed)"


def test_the_three_stock_rules(tables):
    found = {r.serial_no: r for r in serials.stock_status_comparison(tables).collect()}
    assert {s: (r.by_last_voucher, r.by_balance) for s, r in found.items()} == {s: v[3:5] for s, v in EXPECTED.items()}
    assert {s for s, r in found.items() if r.by_tag == "Ignored"} == {"G13"}
    assert {s for s, r in found.items() if r.disagree} == {"G04", "G07", "G08", "G09", "G12", "G17", "G19"}


def test_sale_verdict_and_what_it_rests_on(tables):
    found = {r.serial_no: tuple(r)[1:] for r in serials.actual_sale_verdict(tables.movements).collect()}
    assert {s: v[-1] for s, v in found.items()} == {s: v[6] for s, v in EXPECTED.items()}
    assert found["G09"] == (True, False, True, False, "No")
    assert found["G10"] == (True, False, True, True, "Yes")
    assert found["G20"] == (True, True, False, False, "No")
    assert found["G18"] == (False, False, False, False, "No")  # sold two at once


def test_days_from_purchase_to_sale(tables):
    found = {r.serial_no: tuple(r)[1:] for r in serials.purchase_to_sale_days(tables.movements).collect()}
    assert {s: None if v[2] == -9911457143 else v[2] for s, v in found.items()} == {s: v[7] for s, v in EXPECTED.items()}
    assert found["G12"][:2] == (day(10), day(4)) and found["G08"][:2] == (day(8, 17), day(8, 9))


def test_first_last_and_same_day(tables):
    found = {r.serial_no: tuple(r)[1:] for r in serials.first_last_movement(tables.movements).collect()}
    assert found["G02"] == (1, day(1), 2, 9, day(11), 3, day(1))
    assert found["G11"] == (8, day(5), 25, 9, day(5), 26, day(5))  # equal dates go by movement id
    assert {r.serial_no for r in serials.same_day_purchase_sale(tables.movements).collect() if r.same_day} == {"G07"}


def test_balances_and_suspicion(tables):
    found = {r.serial_no: (r.movement_count, int(r.net_qty)) for r in serials.serial_net_stock(tables.movements).collect()}
    assert found == {s: v[:2] for s, v in EXPECTED.items()}
    found = {r.serial_no: (r.first_voucher_type, r.phase_count) for r in serials.suspected_serials(tables.movements).collect()}
    assert found == {"G06": (9, 1), "G08": (9, 2), "G11": (8, 2), "G12": (9, 2), "G16": (4, 1), "G19": (9, 2)}


def test_names_on_groups_movements_and_serials(tables):
    groups = {r.code: (r.name, r.parent_group, r.alt_group) for r in dimensions.group_hierarchy(tables.masters, tables.aliases).collect()}
    assert groups == {
        1: ("Devices", "Devices", "Devices"), 2: ("Phones", "Devices", "Devices"), 3: ("Budget", "Phones", "Acme"),
        4: ("Acme", "Acme", "Acme"), 5: ("Refurbished", None, None),
    }
    named = dimensions.enrich_movements(tables.movements, tables.masters, tables.aliases).collect()
    assert len(named) == sum(len(history) for _, history in HISTORIES) + 1
    assert {(r.item_name, r.item_group, r.parent_group, r.alt_group) for r in named} == {("Item 101", *DEVICES)}
    assert [(r.serial_no, r.voucher_type) for r in named if r.location == "Z DEFECTIVE"] == [("G13", 2), ("G13", 5)]
    assert [r.serial_no for r in named if r.movement_id == 3] == ["G02"]
    attributes = {r.serial_no: tuple(r)[1:] for r in serials.serial_attributes(tables).collect()}
    assert attributes["G13"] == ("Item 101", "Z DEFECTIVE", *DEVICES, None) and attributes["G01"] == ("Item 101", "Main", *DEVICES, None)


def test_units_at_service(spark, tables):
    journals = [("S1", 3, -1), ("S1", 5, 1), ("S1", 9, -1), ("S2", 4, -1), ("S2", 6, 1), ("S3", 7, 1)]
    ledger = [(i, s, 101, 201, day(d), 8, Decimal(q), None, day(d)) for i, (s, d, q) in enumerate(journals)]
    found = rows(serials.units_at_service(replace(tables, movements=spark.createDataFrame(ledger, MOVEMENTS))))
    assert found == [("S1", 2, 1, day(9), "Item 101")]


@pytest.mark.parametrize("report", [reports.ageing_report, reports.sales_report, reports.defect_aware_ageing_report, reports.ageing_report_excluding_listed])
def test_reports_are_ordered_by_serial(spark, tables, report):
    order = ["", " A", "A1", "A2", "B", "a1", "é", "é2"]
    ledger = [(i, s.replace(" A", "\tA"), 101, 201, day(1), 2, Decimal(1), None, day(1)) for i, s in enumerate(reversed(order))]
    found = [r.serial_no for r in report(replace(tables, movements=spark.createDataFrame(ledger, MOVEMENTS).repartition(5)), AS_OF).collect()]
    assert found == sorted((s.replace(" A", "\tA") for s in order), key=str.encode)
