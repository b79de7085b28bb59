"""Sell-through of purchase months, worked out by hand."""

from datetime import datetime

from unitledger.plans.summaries import purchase_cohort_sell_through


def test_unsold_units_stay_in_the_base(spark):
    bought, sold = datetime(2023, 5, 3), datetime(2023, 6, 12)
    rows = [
        ("TV", "Yes", bought, sold, 40),
        ("TV", "No", bought, sold, 40),
        ("TV", "Yes", bought, datetime(2023, 5, 1), -2),
        ("TV", "No", bought, None, -9911457143),
        (None, "Yes", bought, sold, 40),
        ("TV", "Yes", None, sold, -9911457143),
    ]
    schema = "item_group string, actual_sale string, first_purchase_date timestamp_ntz, last_sale_date timestamp_ntz, days_purchase_to_sale long"
    found = purchase_cohort_sell_through(spark.createDataFrame(rows, schema), (30, 90))
    assert {tuple(r) for r in found.collect()} == {
        ("2023-05", "TV", 30, 4, 1, 0.25),
        ("2023-05", "TV", 90, 4, 2, 0.5),
        ("2023-05", None, 30, 1, 0, 0.0),
        ("2023-05", None, 90, 1, 1, 1.0),
    }
