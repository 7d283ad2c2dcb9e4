"""Reading the tracker, export, destination and commit tables from a folder of Parquet tables.

``read(spark, base, name)`` applies the declared schema, so only the used columns are read.
A table is ``{base}/{name}.parquet``: one file or a folder of part files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugferry.sources.schemas import DECLARED


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(DECLARED[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, base).bugs``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in DECLARED:
            return read(self.spark, self.base, name)
        raise AttributeError(name)


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    table: str | None = None,
    partition_column: str | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read tracker table ``name`` from a database with its declared columns.

    With ``partition_column`` (a numeric key such as bug_id) the read is split into
    ``num_partitions`` key ranges read in parallel; the range bounds come from one
    min/max query run by the database. Source times are read as TIMESTAMP_NTZ, and filters
    on the result are pushed into each range's query.
    """
    table = table or name
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    def reader():
        return spark.read.options(**props)

    if partition_column and num_partitions > 1:
        bounds = (
            reader()
            .format("jdbc")
            .option("url", url)
            .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
            .load()
            .first()
        )
        if bounds is not None and bounds["LO"] is not None:
            df = reader().jdbc(
                url,
                table,
                column=partition_column,
                lowerBound=int(bounds["LO"]),
                upperBound=int(bounds["HI"]) + 1,
                numPartitions=num_partitions,
            )
        else:
            df = reader().jdbc(url, table)
    else:
        df = reader().jdbc(url, table)
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
            for f in DECLARED[name].fields
            if f.name.lower() in by_lower
        ]
    )
