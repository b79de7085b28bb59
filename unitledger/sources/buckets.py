"""A ledger snapshot kept in buckets of movement ids, so that an update rewrites only the buckets it touches.

New movements have the highest ids and corrections are few, so a batch touches the
last buckets and some earlier ones. Rewritten buckets go to new folders. A manifest
then names the current folder of every bucket. It is written last and as a whole, so
a failed run leaves the earlier manifest and all of its files as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitledger.functions.text import clean_serial
from unitledger.sources.schemas import MOVEMENT_COLUMNS, MOVEMENTS
from unitledger.streaming.source import committed_versions, read_latest, version_path

#: Movement ids in one bucket, a few hundred MB of Parquet.
BUCKET_IDS = 10_000_000
#: Files of one bucket, each written by a task of its own.
BUCKET_FILES = 10
MANIFEST = "bucket long, folder string, bucket_ids long"


def bucket_of(bucket_ids: int) -> Column:
    return F.floor(F.col("movement_id") / bucket_ids)


class BucketedLedger:
    """The ledger snapshot under ``root``, a folder of its own on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def manifest(self) -> DataFrame | None:
        """The folder of every bucket; None before the first write."""
        return read_latest(self.spark, f"{self.root}/manifest", MANIFEST)

    def create(self, movements: DataFrame, bucket_ids: int = BUCKET_IDS) -> DataFrame:
        """Write the first snapshot, one row per ``movement_id``."""
        if self.manifest() is not None:
            raise ValueError(f"{self.root} already holds a snapshot; merge into it instead")
        self._publish(self._write(movements.withColumn("newer", F.lit(True)), bucket_ids), None)
        return self.read()

    def read(self) -> DataFrame:
        return self._read_folders([row.folder for row in self.manifest().collect()])

    def merge(self, batch: DataFrame) -> DataFrame:
        """Upsert ``batch`` by ``movement_id``; its rows win. Merging it again changes nothing."""
        manifest = self.manifest()
        first = manifest.first()
        bucket_ids = first.bucket_ids if first else BUCKET_IDS
        touched = manifest.join(batch.select(bucket_of(bucket_ids).alias("bucket")).distinct(), "bucket", "left_semi")
        old = self._read_folders([row.folder for row in touched.collect()])
        rows = old.withColumn("newer", F.lit(False)).unionByName(batch.select(*MOVEMENT_COLUMNS, F.lit(True).alias("newer")))
        self._publish(self._write(rows, bucket_ids), manifest)
        return self.read()

    def tag(self, listed: DataFrame, tag: str = "ignore") -> DataFrame:
        """Set ``tag`` on every movement of a listed serial; buckets without such a change stay as they are."""
        marks = listed.select(F.col("serial_no").alias("_serial"))
        due = self.read().where(~F.col("tag").eqNullSafe(F.lit(tag))).withColumn("_serial", clean_serial(F.col("serial_no")))
        return self.merge(due.join(marks, "_serial", "left_semi").withColumn("tag", F.lit(tag)).select(*MOVEMENT_COLUMNS))

    def _read_folders(self, folders: list[str]) -> DataFrame:
        """One row per bucket names its folder, so the list is about as long as that of the table's files."""
        return self.spark.read.schema(MOVEMENTS).parquet(*folders) if folders else self.spark.createDataFrame([], MOVEMENTS)

    def _write(self, rows: DataFrame, bucket_ids: int) -> DataFrame:
        """Write one row per ``movement_id``, a ``newer`` one if there is any, to new folders, one per bucket.

        Returns their part of the manifest. All rows of an id lie in one slice of a bucket,
        so the shuffle that gathers the slices also serves to find the copies.
        """
        path = f"{self.root}/buckets-{uuid.uuid4().hex}"
        places = {"bucket": bucket_of(bucket_ids), "slice": F.floor(F.pmod("movement_id", F.lit(bucket_ids)) * BUCKET_FILES / bucket_ids)}
        copies = Window.partitionBy("bucket", "slice", "movement_id").orderBy(F.desc("newer"))
        sliced = rows.select(*MOVEMENT_COLUMNS, "newer").withColumns(places).repartition("bucket", "slice")
        latest = sliced.withColumn("copy", F.row_number().over(copies)).where("copy = 1")
        latest.select(*MOVEMENT_COLUMNS, "bucket").write.partitionBy("bucket").parquet(path)
        layout = T.StructType([*MOVEMENTS.fields, T.StructField("bucket", T.LongType())])
        written = self.spark.read.schema(layout).parquet(path).select("bucket").distinct()
        return written.select("bucket", F.concat(F.lit(f"{path}/bucket="), F.col("bucket")).alias("folder"), F.lit(bucket_ids).cast("long").alias("bucket_ids"))

    def _publish(self, new: DataFrame, manifest: DataFrame | None) -> None:
        if manifest is not None:
            new = manifest.join(new, "bucket", "left_anti").unionByName(new)
        number = max(committed_versions(self.spark, f"{self.root}/manifest"), default=-1) + 1
        new.write.parquet(version_path(f"{self.root}/manifest", number))
