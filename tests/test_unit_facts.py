"""Facts and histories of units from one shuffle, against the two-level aggregates."""

import pytest

from oracle import normalized
from unitledger.operators.history import serial_facts, serial_facts_with_histories, serial_histories, serial_rows
from unitledger.sources.tables import read_movements


@pytest.fixture(scope="module")
def rows(spark, odd_folder):
    return serial_rows(read_movements(spark, f"{odd_folder}/movements.parquet"))


def test_equal_the_two_level_aggregates(rows):
    found = serial_facts_with_histories(rows, with_tag=True)
    want = serial_facts(rows, with_tag=True).join(serial_histories(rows), "serial_no").select(*found.columns)
    assert normalized(found.collect()) == normalized(want.collect())


def test_movements_of_units_are_shuffled_once(rows):
    plan = serial_facts_with_histories(rows.where("serial_no <> ''"))._jdf.queryExecution()
    units = plan.executedPlan().toString().split("REPARTITION_BY_COL")
    assert len(units) == 2 and "Exchange" not in units[0].rsplit("Exchange", 1)[0]
