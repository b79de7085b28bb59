"""Jobs over a folder of corpus tables; each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.llm.filter_audit import audit_filters
from unitledger.llm.jaccard_join import join_near_duplicates
from unitledger.llm.language import identify_language, learn_languages
from unitledger.llm.licenses import scan_licenses, train_licenses
from unitledger.llm.mixing import cycled_weights, mix_sources
from unitledger.llm.packing import pack_documents
from unitledger.llm.passages import shared_passages
from unitledger.llm.quality import learn_quality, score_quality
from unitledger.llm.secrets import BASE_RULES, scan_secrets
from unitledger.llm.token_counts import count_tokens
from unitledger.llm.top_k import nearest_vectors

#: Weights that the sources take in turn.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
#: Files in one micro-batch, about 32 GB of usual Parquet files.
FILES_PER_BATCH = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A fixed, even split of the rows by the checksum of their key's text."""
    return F.crc32(F.col(key).cast("string")) % folds


def identify_corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three folds in four."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    profiles = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.distance")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 4,096 tokens; ids are given by their checksum."""
    pieces = pack_documents(read_table(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half corpora takes from each document, sources weighing 3, 1, 2 in turn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, cycled_weights(docs, SOURCE_WEIGHTS))
    return mixed.select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_copies") * F.col("mix_size")).alias("taken"),
    )


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates each document belongs to, and how many others it is linked to."""
    return join_near_duplicates(read_table(spark, folder, "documents"))


def find_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document holds as well."""
    return shared_passages(read_table(spark, folder, "documents"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product of components in 64ths."""
    vectors = read_table(spark, folder, "embeddings")
    found = nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64.0)
    return found.withColumn("score", F.col("score").cast("long"))


def count_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"))


def score_corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of two folds in three."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score_quality(F.col("text"), learn_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def scan_corpus_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan_licenses(read_table(spark, folder, "documents"), train_licenses())


def audit_corpus_filters(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """What five text filters remove from each language, in every order they can run in."""
    docs = read_table(spark, folder, "documents")
    # As a pattern the path may name one file or a folder of files; a stream takes no single file otherwise.
    path = f"{folder}/documents.parque[t]"
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return audit_filters(stream, read_table(spark, folder, "labels"))


def place_texts(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_corpus_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: how many of each base kind, and where all of them are."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(place_texts(base), 256).alias("base_sha256"), place_texts(F.col("spans")).alias("spans"))
