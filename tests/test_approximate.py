"""Approximate and formatted results checked against exact answers computed in Python."""

import math
import os
import re

import pytest

from unitledger import jobs

LEADING = re.compile(r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)")


def within_rank_bounds(values, q, answer):
    values = sorted(values)
    n = len(values)
    low = values[max(1, math.floor((q - 0.01) * n)) - 1]
    high = values[min(n, math.ceil((q + 0.01) * n)) - 1]
    return low <= answer <= high


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_distinct_estimates_are_close(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    exact = {(r.level, r.voucher_type, r.sign): r for r in jobs.ledger_profile(spark, folder).collect()}
    approx = {(r.level, r.voucher_type, r.sign): r for r in jobs.approx_ledger_profile(spark, folder).collect()}
    assert set(exact) == set(approx)
    for key, row in exact.items():
        estimate = approx[key].distinct_serials_estimate
        assert approx[key].row_count == row.row_count
        assert estimate >= 0
        if row.distinct_serials < 40:
            assert abs(estimate - row.distinct_serials) <= 2
        else:
            assert abs(estimate - row.distinct_serials) <= 0.05 * row.distinct_serials


def test_age_quantiles_lie_within_rank_bounds(spark, small_folder):
    report = jobs.ageing_report(spark, small_folder).collect()
    groups = {}
    for r in report:
        if r.current_stock == "In Stock" and r.days_since_start is not None:
            groups.setdefault(r.item_group, []).append(r.days_since_start)
    rows = jobs.approx_age_quantiles(spark, small_folder).collect()
    assert {r.item_group for r in rows} == set(groups)
    for r in rows:
        values = groups[r.item_group]
        assert r.serials == len(values)
        for q, answer in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert answer in values and within_rank_bounds(values, q, answer)


def test_purchase_to_sale_quantiles_lie_within_rank_bounds(spark, small_folder):
    sales = jobs.sales_report(spark, small_folder).collect()
    groups = {}
    for r in sales:
        if r.actual_sale == "Yes" and r.first_purchase_date is not None and r.last_sale_date is not None:
            groups.setdefault(r.item_group, []).append(r.days_purchase_to_sale)
    rows = jobs.approx_purchase_to_sale_quantiles(spark, small_folder).collect()
    assert {r.item_group for r in rows} == set(groups)
    for r in rows:
        values = groups[r.item_group]
        assert r.units == len(values)
        assert within_rank_bounds(values, 0.5, r.p50) and within_rank_bounds(values, 0.9, r.p90)


def leading_number(text):
    if text is None:
        return 0.0
    match = LEADING.match(text)
    return float(match.group(1)) if match else 0.0


def test_filtered_totals_match_brute_force(spark, small_folder):
    kept = jobs.report_exact_filter(spark, small_folder, {"current_stock": ["in stock"]}).collect()
    totals = {r.column_name: r for r in jobs.report_filtered_totals(spark, small_folder).collect()}
    assert set(totals) == {"phase_count", "days_since_start", "qty"}
    for column in ("phase_count", "days_since_start"):
        expected = sum(leading_number(None if getattr(r, column) is None else str(getattr(r, column))) for r in kept)
        assert totals[column].total == pytest.approx(expected)
    assert totals["qty"].total == 0.0 and totals["qty"].total_text == "0.00"
