"""Snapshots, merges, tagging, JSON export and the group tree on small hand-built tables."""

import datetime as dt
import json
import os
from decimal import Decimal
from unitledger.operators import hierarchy
from unitledger.operators.quality import repeated_movements
from unitledger.sources.jdbc import DatabaseLogin
from unitledger.sources.schemas import MASTERS, MOVEMENT_COLUMNS, MOVEMENTS


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*MOVEMENT_COLUMNS).collect())


def test_group_ancestry_flags_broken_and_circular_chains(spark):
    masters = spark.createDataFrame(
        [
            (1, "Root", 5, 0, 0),
            (2, "Child", 5, 1, 0),
            (3, "Grandchild", 5, 2, 0),
            (4, "Orphan", 5, 77, 0),
            (5, "Loop A", 5, 6, 0),
            (6, "Loop B", 5, 5, 0),
            (7, None, 5, 1, 0),
            (8, "Under item", 5, 9, 0),
            (9, "An item", 6, 1, 0),
        ],
        MASTERS,
    )
    got = {r.code: (r.status, r.root_code, r.depth, r.path) for r in hierarchy.group_ancestry(masters).collect()}
    assert got == {
        1: ("ok", 1, 0, "Root"),
        2: ("ok", 1, 1, "Root > Child"),
        3: ("ok", 1, 2, "Root > Child > Grandchild"),
        4: ("broken", None, None, None),
        5: ("cycle", None, None, None),
        6: ("cycle", None, None, None),
        7: ("ok", 1, 1, "Root > "),
        8: ("broken", None, None, None),
    }


def test_database_login_url():
    # A made-up host and login, used only to check how the URL is built.
    login = DatabaseLogin("db.example", 1433, "stock", "reader", "secret")
    assert login.url == "jdbc:sqlserver://db.example:1433;databaseName=stock"
    assert login.properties() == {"user": "reader", "password": "secret"}


def test_repeated_movements_compare_whole_rows(spark):
    posted = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, None, 1, 1, None, 2, Decimal(1), None, posted),
        (1, None, 1, 1, None, 2, Decimal(1), None, posted),
        (2, "A", 1, 1, None, 2, Decimal(1), None, posted),
        (2, "A", 1, 1, None, 2, Decimal(1), "repair", posted),
        (3, "B", 1, 1, None, 2, None, None, posted),
    ]
    got = repeated_movements(spark.createDataFrame(rows, MOVEMENTS)).select("movement_id", "copies", "identical")
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2, True), (2, 2, False)]


def test_sales_report_can_be_served_as_json_lines(spark, small_folder, scratch):
    from unitledger import jobs

    report = jobs.sales_report(spark, small_folder, output=f"{scratch}/sales")
    back = spark.read.schema(report.schema).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").json(f"{scratch}/sales")
    assert back.count() == report.count()
    assert back.exceptAll(report).count() == 0
