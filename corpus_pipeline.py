"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, so a lost executor or a restart never repeats an earlier stage.
All stages but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.llm.jaccard_join import drop_near_duplicates
from unitledger.llm.jobs import SOURCE_WEIGHTS
from unitledger.llm.language import UNKNOWN, identify_language, learn_languages
from unitledger.llm.mixing import cycled_weights, mix_sources
from unitledger.llm.packing import pack_documents
from unitledger.llm.passages import cut_passages, shared_passages
from unitledger.session import new_output_path

#: Texts further than this from every language share next to nothing with any of them.
FOREIGN = 0.9
#: Texts passed to Python at once; with long texts the usual 10,000 take too much memory.
TEXTS_AT_ONCE = 1000


def bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label each document with its language; drop those without letters or in none of the languages.

    Languages are learned from the labels at hand. Without any, all documents stay as they are.
    """
    bound_batches(spark)
    profiles = learn_languages(docs)
    if not profiles.languages:
        return docs
    found = docs.select(F.struct(*docs.columns).alias("row"), identify_language(F.col("text"), profiles).alias("found"))
    known = (F.col("found.lang") != UNKNOWN) & (F.col("found.distance") <= FOREIGN)
    return found.where(known).select(
        *(F.col("found.lang").alias(name) if name == "lang" else F.col("row")[name].alias(name) for name in docs.columns)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    bound_batches(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds as well."""
    bound_batches(spark)
    cut = cut_passages(docs, shared_passages(docs))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source gives its share of the words."""
    mixed = mix_sources(docs, cycled_weights(docs, SOURCE_WEIGHTS))
    copies = F.explode(F.array_repeat(F.lit(True), F.col("mix_copies"))).alias("copy")
    return mixed.select(*docs.columns, copies).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4,096 tokens."""
    bound_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result lies in a new folder under spark.checkpoint.dir."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
