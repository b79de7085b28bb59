"""Declared schemas of the ledger tables and the service centre's job cards.

The ledger is owned by an upstream system, so every reader applies these
types explicitly instead of trusting whatever the files happen to carry.
Columns that are not declared pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOVEMENTS = T.StructType(
    [
        T.StructField("movement_id", T.LongType()),
        T.StructField("serial_no", T.StringType()),
        T.StructField("item_code", T.LongType()),
        T.StructField("location_code", T.LongType()),
        T.StructField("moved_at", T.TimestampNTZType()),
        T.StructField("voucher_type", T.IntegerType()),
        T.StructField("qty", T.DecimalType(18, 3)),
        T.StructField("tag", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
    ]
)

MASTERS = T.StructType(
    [
        T.StructField("code", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("master_type", T.IntegerType()),
        T.StructField("parent_code", T.LongType()),
        T.StructField("alt_group_code", T.LongType()),
    ]
)

ALIASES = T.StructType(
    [
        T.StructField("code", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("name_kind", T.IntegerType()),
    ]
)

IGNORE_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SERVICE_JOBS = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("old_serial", T.StringType()),
        T.StructField("new_serial", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("returned_at", T.TimestampNTZType()),
    ]
)

MOVEMENT_COLUMNS = [f.name for f in MOVEMENTS.fields]


def apply_schema(df: DataFrame, schema: T.StructType, columns: dict[str, str] | None = None) -> DataFrame:
    """Cast the declared columns to their types, keep extra columns as they are.

    ``columns`` maps our names to the source's where they differ. A declared
    column that the source lacks is an error, never a column of NULLs.
    """
    columns = columns or {}
    df = df.withColumnsRenamed({theirs: ours for ours, theirs in columns.items()})
    missing = [f"{f.name} (as {columns[f.name]})" if f.name in columns else f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"the source lacks the columns {', '.join(missing)}; it has {', '.join(df.columns)}")
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    names = {f.name for f in schema.fields}
    extras = [F.col(c) for c in df.columns if c not in names]
    return df.select(*declared, *extras)
