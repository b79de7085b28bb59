"""Reading the ledger straight from the relational database that owns it.

The table is split into ranges of ``movement_id`` that executors read in
parallel. Spark's range reader leaves the first and last range open-ended,
so rows outside the given bounds are still read exactly once: the bounds only
shape the split, never the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from unitledger.sources.schemas import MOVEMENTS, apply_schema


@dataclass(frozen=True)
class DatabaseLogin:
    """Where the ledger lives and how to log in."""

    host: str
    port: int
    database: str
    user: str
    password: str
    driver: str | None = None
    scheme: str = "sqlserver"

    @property
    def url(self) -> str:
        if self.scheme == "sqlserver":
            return f"jdbc:sqlserver://{self.host}:{self.port};databaseName={self.database}"
        return f"jdbc:{self.scheme}://{self.host}:{self.port}/{self.database}"

    def properties(self) -> dict:
        props = {"user": self.user, "password": self.password}
        if self.driver:
            props["driver"] = self.driver
        return props


def read_ledger_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    column: str = "movement_id",
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``column`` and apply the ledger schema."""
    raw = spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties={**properties, "fetchsize": str(fetch_size)},
    )
    return apply_schema(raw, MOVEMENTS)


def import_ledger(spark: SparkSession, login: DatabaseLogin, table: str, num_partitions: int, bounds: tuple[int, int]) -> DataFrame:
    """The whole ledger from the database, without a date bound, in parallel id ranges."""
    low, high = bounds
    return read_ledger_jdbc(spark, login.url, table, login.properties(), low, high, num_partitions)
