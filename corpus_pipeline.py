"""Prepares a corpus for training: each stage works on all that the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bugferry.llm import language, line_dedup, queries, secret_scan, simhash
from bugferry.llm.frames import stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts in none of the languages that labelled texts teach: those without letters, long ones of
    random letters or of another language, and all if none is labelled."""
    return language.keep_known_languages(docs, language.learn(docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages of lines that an earlier document holds. Null and empty texts stay as they are."""
    return line_dedup.drop_repeated_chunks(docs).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates. Texts without words are one group."""
    return simhash.keep_one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials; every row stays."""
    return secret_scan.redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences. A text without tokens takes one place, for its end mark."""
    return queries.place_documents(docs)


STAGES = [
    ("known_languages", known_languages),
    ("without_repeated_lines", without_repeated_lines),
    ("without_near_duplicates", without_near_duplicates),
    ("without_secrets", without_secrets),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each one's result is written and read again."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
