"""Text functions, the ignore-list reader and the grid operations on small inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitledger.functions.text import indian_grouping, lenient_number, strip_whitespace
from unitledger.sources.tables import listed_serials, read_ignore_text


def test_ignore_text_file_lines_are_cleaned(spark, scratch):
    path = f"{scratch}/list.txt"
    with open(path, "w", newline="") as fh:
        fh.write("007\r\n\r\n\tA_1 \n007")
    got = sorted(r.serial_no for r in listed_serials(read_ignore_text(spark, path)).collect())
    assert got == ["007", "A_1"]


def test_missing_ignore_file_is_an_empty_list(spark, scratch):
    assert listed_serials(read_ignore_text(spark, f"{scratch}/absent.txt")).count() == 0


def test_strip_whitespace_removes_unicode_space_and_bom(spark):
    df = spark.createDataFrame([("﻿A1 ",), ("\t b2 　",), ("c 3",)], "v string")
    assert [r[0] for r in df.select(strip_whitespace(F.col("v"))).collect()] == ["A1", "b2", "c 3"]


@pytest.mark.parametrize(
    "text, number",
    [("12ab", 12.0), ("-1.5e2x", -150.0), (".5", 0.5), ("1,200", 1.0), ("NaN", 0.0), ("", 0.0), (None, 0.0)],
)
def test_lenient_number(spark, text, number):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(lenient_number(F.col("v"))).first()[0] == number


@pytest.mark.parametrize(
    "value, text",
    [(0, "0.00"), (999, "999.00"), (1000, "1,000.00"), (100000, "1,00,000.00"), (-123, "-123.00"),
     (12345678.5, "1,23,45,678.50"), (1.005, "1.01")],
)
def test_indian_grouping(spark, value, text):
    df = spark.createDataFrame([(float(value),)], "v double")
    assert df.select(indian_grouping(F.col("v"))).first()[0] == text


@pytest.fixture(scope="module")
def report(spark):
    rows = [
        (f"S{i:03d}", f"Zentro {i % 7}" if i % 3 else f"Other {i}", "In Stock" if i % 2 else "Not in Stock",
         i % 5 if i % 11 else None, dt.datetime(2023, 1, 1 + i % 28))
        for i in range(200)
    ]
    schema = "serial_no string, item_name string, current_stock string, days_since_start bigint, start_date timestamp_ntz"
    return spark.createDataFrame(rows, schema).repartition(7)


def test_text_matches_and_two_decimals(spark):
    from unitledger.functions.text import as_of_date, text_matches, two_decimals

    df = spark.createDataFrame([("In Stock",), ("Not in Stock",), (None,)], "v string")
    exact = [r[0] for r in df.select(text_matches(F.col("v"), ["in stock"], exact=True)).collect()]
    partial = [r[0] for r in df.select(text_matches(F.col("v"), ["IN STOCK", "zz"], exact=False)).collect()]
    assert exact == [True, False, False]
    assert partial == [True, True, False]
    assert df.select(text_matches(F.col("v"), [], exact=False)).first()[0] is False
    one = spark.createDataFrame([(1.005,), (-2.5,)], "v double").select(two_decimals(F.col("v"))).collect()
    assert [str(r[0]) for r in one] == ["1.01", "-2.50"]
    assert spark.range(1).select(as_of_date("2024-04-01").cast("string")).first()[0] == "2024-04-01"
    assert spark.range(1).select(as_of_date().isNotNull()).first()[0]
