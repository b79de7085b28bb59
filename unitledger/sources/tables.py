"""Readers for the ledger tables and the ignore list.

Every reader returns a lazily planned DataFrame with the declared schema, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.functions.text import strip_whitespace
from unitledger.sources.schemas import ALIASES, IGNORE_LINES, MASTERS, MOVEMENTS, SERVICE_JOBS, apply_schema


def read_movements(spark: SparkSession, path: str) -> DataFrame:
    """The whole ledger, with no date bound: balances need every movement."""
    return apply_schema(spark.read.parquet(path), MOVEMENTS)


def read_masters(spark: SparkSession, path: str) -> DataFrame:
    """Items, locations, groups and accounts in one shared code space."""
    return apply_schema(spark.read.parquet(path), MASTERS)


def read_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Names and aliases per master code."""
    return apply_schema(spark.read.parquet(path), ALIASES)


def read_service_jobs(spark: SparkSession, path: str) -> DataFrame:
    """Job cards of the service centre: the serial a unit was sent with and the one it came back with."""
    return apply_schema(spark.read.parquet(path), SERVICE_JOBS)


def read_ignore_lines(spark: SparkSession, path: str) -> DataFrame:
    """The ignore-list file as stored line by line (``line_no``, ``line``)."""
    try:
        return apply_schema(spark.read.parquet(path), IGNORE_LINES)
    except AnalysisException as error:
        return _empty_if_missing(spark, error)


def _empty_if_missing(spark: SparkSession, error: AnalysisException) -> DataFrame:
    """A missing ignore list lists nothing; any other fault is raised."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error
    return spark.createDataFrame([], IGNORE_LINES)


def read_ignore_text(spark: SparkSession, path: str) -> DataFrame:
    """The ignore list as a plain text file, one serial per line.

    Lines end with LF or CRLF; the CR is trimmed with other white space. A missing file is an empty
    list, as the report treats it.
    """
    try:
        raw = spark.read.option("lineSep", "\n").text(path)
        raw.schema  # resolves the path now, so a missing file is caught here
    except AnalysisException as error:
        return _empty_if_missing(spark, error)
    return raw.select(F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))


def listed_serials(ignore_lines: DataFrame) -> DataFrame:
    """Clean ignore-list lines into the distinct set of listed serials.

    Leading and trailing Unicode white space and byte-order marks are removed;
    inner characters and letter case are kept; lines that become empty drop.
    """
    cleaned = strip_whitespace(F.col("line")).alias("serial_no")
    return ignore_lines.select(cleaned).where(F.length("serial_no") > 0).distinct()


@dataclass(frozen=True)
class LedgerTables:
    """The four inputs every report reads."""

    movements: DataFrame
    masters: DataFrame
    aliases: DataFrame
    ignore_lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LedgerTables":
        """Read ``movements``, ``masters``, ``aliases`` and ``ignore_list`` from one folder."""
        folder = folder.rstrip("/")
        return cls(
            movements=read_movements(spark, f"{folder}/movements.parquet"),
            masters=read_masters(spark, f"{folder}/masters.parquet"),
            aliases=read_aliases(spark, f"{folder}/aliases.parquet"),
            ignore_lines=read_ignore_lines(spark, f"{folder}/ignore_list.parquet"),
        )

    @property
    def listed(self) -> DataFrame:
        return listed_serials(self.ignore_lines)
