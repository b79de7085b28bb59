"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from importlib import resources

import duckdb

LEDGER_TABLES = ("movements", "masters", "aliases", "ignore_list", "service_jobs")


def reference_sql(name: str) -> str:
    return resources.files("unitledger.sql").joinpath(f"{name}.sql").read_text()


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in LEDGER_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, int) and not isinstance(value, bool):
        return decimal.Decimal(value).normalize()
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, sql_rows, ordered: bool = False):
    """Multiset equality of rows (or list equality when ``ordered``), with a readable diff."""
    left = [tuple(normalize(v) for v in r) for r in spark_rows]
    right = [tuple(normalize(v) for v in r) for r in sql_rows]
    if ordered:
        if left != right:
            for i, (a, b) in enumerate(zip(left, right)):
                if a != b:
                    raise AssertionError(f"row {i} differs:\nspark {a}\nsql   {b}")
            raise AssertionError(f"row counts differ: spark {len(left)} sql {len(right)}")
        return
    only_spark = Counter(left) - Counter(right)
    only_sql = Counter(right) - Counter(left)
    if only_spark or only_sql:
        sample_a = list(only_spark.items())[:3]
        sample_b = list(only_sql.items())[:3]
        raise AssertionError(
            f"{sum(only_spark.values())} rows only in spark, {sum(only_sql.values())} only in sql\n"
            f"spark: {sample_a}\nsql:   {sample_b}"
        )
