"""The corpus operators applied to the tables of a folder: documents, embeddings and pages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugferry.llm import (
    exact_search,
    language,
    line_dedup,
    packing,
    pieces,
    repeats,
    resampling,
    secret_scan,
    sharding,
    simhash,
)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def drop_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages of lines that an earlier one holds."""
    return line_dedup.drop_repeated_chunks(table(spark, base, "documents")).select("doc_id", "text", "removed_chunks")


def scan_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many secrets of each fixed kind it holds, a digest of their places, all
    places, and how many of them hold a widely copied value."""
    found = secret_scan.find_secrets(table(spark, base, "documents"))
    kinds = F.col("base.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{name}")
        for k, name in enumerate(secret_scan.KINDS[:3])
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.listed(F.col("base")), 256).alias("base_sha256"),
        secret_scan.listed(F.col("spans")).alias("spans"),
        "copied",
    )


def find_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of at least 50 words that several documents, or one document twice, hold."""
    return repeats.repeated_passages(table(spark, base, "documents"))


def search_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors, by inner product in steps of 1/256, of every fiftieth one. Vectors
    with a component that is null or not finite take no part."""
    # Rounding makes whole numbers of NaN and infinity, so they go first.
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = table(spark, base, "embeddings").filter(~odd).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector")
    )
    return exact_search.top_k(vectors, F.col("vec_id") % 50 == 0)


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, base, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def place_documents(docs: DataFrame) -> DataFrame:
    """The place of each piece of the documents in training sequences of 1024 tokens, with a
    checksum of its ids."""
    cut = packing.token_pieces(docs, packing.default_ranks())
    return packing.pack(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    return place_documents(table(spark, base, "documents"))


def encode_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text that they decode to."""
    return pieces.encode_and_decode(table(spark, base, "documents"), pieces.default_model())


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from about two thirds of them; ``held_out`` marks
    the others, on which the result can be measured."""
    docs = table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = language.language(F.col("text"), language.learn(docs.filter(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def resample_documents(spark: SparkSession, base: str) -> DataFrame:
    """Draws a twentieth of the documents, those most like the texts of ``benchmark``."""
    return resampling.resample(table(spark, base, "documents"), table(spark, base, "benchmark"))


def deal_to_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of every document, of 40 with nearly equal bytes, and its place there."""
    docs = table(spark, base, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    )
    return sharding.shard_documents(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
