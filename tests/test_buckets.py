"""Updates of a bucketed snapshot: what changes, what stays and what a failed run leaves."""

import pytest
from pyspark.sql import functions as F

from oracle import normalized
from unitledger.sources.buckets import BucketedLedger
from unitledger.sources.tables import LedgerTables


def files(folder):
    return {str(p): (p.stat().st_mtime_ns, p.stat().st_size) for p in folder.rglob("*.parquet") if "manifest" not in str(p)}


@pytest.fixture(scope="module")
def tables(spark, small_folder):
    return LedgerTables.load(spark, small_folder)


def test_a_failed_merge_leaves_the_old_snapshot(spark, tables, tmp_path):
    ledger = BucketedLedger(spark, str(tmp_path))
    want = normalized(ledger.create(tables.movements, bucket_ids=1000).collect())
    broken = tables.movements.limit(5).withColumn("tag", F.raise_error(F.lit("cut off on purpose")).cast("string"))
    with pytest.raises(Exception, match="cut off on purpose"):
        ledger.merge(broken)
    assert normalized(ledger.read().collect()) == want
