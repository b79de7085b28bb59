"""The ledger from delimited text files, as the database that owns it exports them."""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitledger.sources.schemas import MOVEMENTS

#: Our column names and the owner's, where they differ.
EXPORT_COLUMNS = {
    "serial_no": "SerialNo",
    "item_code": "ItemCode",
    "location_code": "MCCode",
    "moved_at": "Date",
    "voucher_type": "VchType",
    "qty": "Value1",
    "tag": "C10",
}
#: Stands for quoted empty text while reading, which would else become NULL. Texts cannot hold it.
EMPTY = "\0"
#: Files whose first line is read at once.
HEADERS_AT_ONCE = 32


def file_headers(spark: SparkSession, path: str, delimiter: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by the column names in their first line."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    listed, files = fs.listFiles(root, True), []
    while listed.hasNext():
        status = listed.next()
        if status.getLen() and not status.getPath().getName().startswith(("_", ".")):
            files.append(status.getPath().toString())

    def names(file: str) -> tuple[str, ...]:
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(file))
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return tuple(next(csv.reader([reader.readLine().lstrip("\ufeff")], delimiter=delimiter)))
        finally:
            stream.close()

    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for file, header in zip(files, pool.map(names, files), strict=True):
            found.setdefault(header, []).append(file)
    return found


def read_export(
    spark: SparkSession, path: str, schema: T.StructType = MOVEMENTS, columns: dict[str, str] = EXPORT_COLUMNS, delimiter: str = ","
) -> DataFrame:
    """Records of delimited text files with the declared columns, and ``rejected``: the text of those that don't fit.

    Each file starts with its column names, in any order and with others among them;
    ``columns`` maps our names to theirs. A file without one of them is an error.
    Fields may be quoted, with quotes doubled inside, and hold delimiters and line
    breaks. A field without any text is NULL, quoted empty text stays empty. Nothing is
    trimmed. Times have no zone in columns without one, and otherwise their own or the session's.

    Files are read whole, one task each, since a line break may be part of a text.
    """
    theirs = {columns.get(field.name, field.name): field for field in schema.fields}
    parts = []
    for header, files in file_headers(spark, path, delimiter).items():
        missing = theirs.keys() - set(header)
        if missing:
            raise ValueError(f"{files[0]} lacks the columns {', '.join(sorted(missing))}; it has {', '.join(header)}")
        fields = [T.StructField(f"c{i}", theirs[name].dataType if name in theirs else T.StringType()) for i, name in enumerate(header)]
        raw = (
            spark.read.schema(T.StructType([*fields, T.StructField("rejected", T.StringType())]))
            .options(header=True, sep=delimiter, quote='"', escape='"', multiLine=True, nullValue="", emptyValue=EMPTY)
            .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="PERMISSIVE", columnNameOfCorruptRecord="rejected")
            .csv(files)
        )
        places = {name: F.col(f"c{i}") for i, name in enumerate(header)}
        texts = {name for name, field in theirs.items() if isinstance(field.dataType, T.StringType)}
        kept = [(F.when(places[n] == EMPTY, F.lit("")).otherwise(places[n]) if n in texts else places[n]).alias(f.name) for n, f in theirs.items()]
        every = F.to_csv(F.struct(*(places[name].alias(f"c{i}") for i, name in enumerate(header))))
        unnamed = F.when(places[columns.get(schema.fields[0].name, schema.fields[0].name)].isNull(), every)
        parts.append(raw.select(*kept, F.coalesce("rejected", unnamed).alias("rejected")))
    if not parts:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("rejected", T.StringType())]))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def import_ledger(spark: SparkSession, path: str, output: str, columns: dict[str, str] = EXPORT_COLUMNS, delimiter: str = ",") -> tuple[DataFrame, DataFrame]:
    """Load exported ledger files into ``output``; return the movements and the text of the records set aside.

    The files are read once and both parts are written together. A record is set
    aside if it has no ``movement_id`` or a value that its column's type cannot hold.
    """
    records = read_export(spark, path, MOVEMENTS, columns, delimiter)
    records.withColumn("fits", F.col("rejected").isNull()).write.partitionBy("fits").mode("errorifexists").parquet(output)
    layout = T.StructType([*MOVEMENTS.fields, T.StructField("rejected", T.StringType()), T.StructField("fits", T.BooleanType())])
    written = spark.read.schema(layout).parquet(output)
    return written.where("fits").drop("rejected", "fits"), written.where("not fits").select(F.col("rejected").alias("record"))
