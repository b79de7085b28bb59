"""Reports follow the masters of their own time, and sources must have all declared columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from unitledger import jobs
from unitledger.sources.schemas import MASTERS, apply_schema


def copy_tables(spark, source, target):
    for name in ("movements", "masters", "aliases", "ignore_list"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")


def test_names_follow_replaced_masters(spark, small_folder, scratch):
    copy_tables(spark, small_folder, scratch)
    before = jobs.serial_attributes(spark, scratch).where("item_name like 'new %'").count()
    masters = spark.createDataFrame(spark.read.parquet(f"{scratch}/masters.parquet").select(*MASTERS.names).collect(), MASTERS)
    masters.withColumn("name", F.concat(F.lit("new "), "name")).write.mode("overwrite").parquet(f"{scratch}/masters.parquet")
    after = jobs.serial_attributes(spark, scratch).where("item_name like 'new %'").count()
    assert before == 0 and after > 0


def test_missing_column_is_an_error_and_names_can_be_mapped(spark):
    source = spark.createDataFrame([(1, "Phone", 6, 0, 0)], "code long, name string, Kind int, parent_code long, alt_group_code long")
    with pytest.raises(ValueError, match="master_type"):
        apply_schema(source, MASTERS)
    assert apply_schema(source, MASTERS, {"master_type": "Kind"}).first()["master_type"] == 6


def test_unit_is_counted_where_it_came_in_last(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "A1", 1, 10, day, 2, 1), (3, "A1", 1, 10, day, 5, -1), (2, "A1", 1, 11, day, 5, 1), (4, "B1", 1, 10, None, 2, 1)]
    spark.createDataFrame(rows, "movement_id long, serial_no string, item_code long, location_code long, moved_at timestamp_ntz, voucher_type int, qty int").selectExpr(
        "*", "cast(null as string) tag", "timestamp'2024-01-01' posted_at"
    ).write.parquet(f"{scratch}/movements.parquet")
    spark.createDataFrame([(10, "Main", 12, 0, 0), (11, "Shop", 12, 0, 0)], MASTERS).write.parquet(f"{scratch}/masters.parquet")
    spark.createDataFrame([], "code long, name string, name_kind int").write.parquet(f"{scratch}/aliases.parquet")
    found = {tuple(r) for r in jobs.current_location_stock(spark, scratch).collect()}
    assert found == {(10, "Main", 1, 0), (11, "Shop", 1, 0)}
