"""Ledger files exported as text: a round trip with awkward texts, and records that don't fit. All made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle import normalized
from unitledger.sources.exports import import_ledger
from unitledger.sources.schemas import MOVEMENTS

TEXTS = [None, "", " ", "007", " a1\t", 'say "hi"', '"', '""', "a,b;c", "two\nlines", "two\r\nlines", "end\r", "\\N", "\\", "null", " é😀", "#x", "'", 'x"\n,"y']


def quoted(text):
    return "" if text is None else '"' + text.replace('"', '""') + '"'


def write(path, header, rows):
    path.write_text("\n".join([header, *(",".join(row) for row in rows)]) + "\n", encoding="utf-8", newline="")


def test_round_trip_in_files_with_different_column_orders(spark, tmp_path):
    utc = dt.timezone.utc
    rows = [
        (i, text, None if i % 5 == 0 else i * 10**12, 201, dt.datetime(2024, 1, 2, 3, 4, 5, 60 + i), 9, Decimal("-1.250"), TEXTS[-i], dt.datetime(2024, 1, 2, 3, 4, 5, 7, utc))
        for i, text in enumerate(TEXTS)
    ]
    rows.append(rows[3])
    files = tmp_path / "files"
    files.mkdir()
    plain = lambda value: "" if value is None else str(value)
    first = [(plain(m), quoted(s), plain(i), plain(p), d.isoformat(), str(v), str(q), quoted(t), "2024-01-02T08:34:05.000007+05:30") for m, s, i, p, d, v, q, t, _ in rows[::2]]
    write(files / "one.csv", "movement_id,SerialNo,ItemCode,MCCode,Date,VchType,Value1,C10,posted_at", first)
    second = [("2024-01-02 03:04:05.000007Z", quoted(t), '"more, text"', str(q), str(v), str(d), plain(p), plain(i), quoted(s), str(m)) for m, s, i, p, d, v, q, t, _ in rows[1::2]]
    write(files / "two.csv", "\ufeffposted_at,C10,Other,Value1,VchType,Date,MCCode,ItemCode,SerialNo,movement_id", second)
    ledger, rejected = import_ledger(spark, str(files), f"{tmp_path}/ledger")
    assert ledger.dtypes == spark.createDataFrame([], MOVEMENTS).dtypes
    instant = F.unix_micros("posted_at").alias("posted_at")
    want = spark.createDataFrame(rows, MOVEMENTS)
    assert normalized(ledger.withColumn("posted_at", instant).collect()) == normalized(want.withColumn("posted_at", instant).collect())
    assert rejected.count() == 0


def test_records_that_do_not_fit_are_set_aside(spark, tmp_path):
    files = tmp_path / "files"
    files.mkdir()
    header = "movement_id,SerialNo,ItemCode,MCCode,Date,VchType,Value1,C10,posted_at"
    good = ["1", "A1", "5", "6", "2024-01-02", "9", "-1", "", "2024-01-02T00:00:00Z"]
    bad = [["", *good[1:]], [*good[:2], "five", *good[3:]], [*good[:4], "2 January", *good[5:]], good[:4], [*good, "extra"]]
    write(files / "one.csv", header, [good, *bad])
    ledger, rejected = import_ledger(spark, str(files), f"{tmp_path}/ledger")
    assert [r.movement_id for r in ledger.collect()] == [1]
    texts = [r.record for r in rejected.collect()]
    assert len(texts) == len(bad) and all("A1" in text for text in texts)
    assert any("five" in text for text in texts) and any("2 January" in text for text in texts)


def test_a_missing_column_is_an_error(spark, tmp_path):
    write(tmp_path / "one.csv", "movement_id,SerialNo", [["1", "A1"]])
    with pytest.raises(ValueError, match="lacks the columns C10"):
        import_ledger(spark, str(tmp_path), f"{tmp_path}/ledger")
