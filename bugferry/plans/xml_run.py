"""Running an XML migration: records, audits and the request outbox, written as tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugferry.operators import boards
from bugferry.operators import xml_export as xe
from bugferry.options import DEFAULT, Options
from bugferry.plans import xml_migration as xm

OUTBOX_COLUMNS = ["seq", "kind", "path", "ref", "payload"]


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _records(spark: SparkSession, t, out: str, options: Options) -> tuple[DataFrame, DataFrame]:
    numbers = xe.saved_issue_numbers(spark, t.xml_bugs, os.path.join(out, "numbers"))
    records = xm.issue_records(t.xml_bugs, t.issues, t.components, numbers, options.login_map)
    return write_table(records, os.path.join(out, "records")), numbers


def write_outbox_table(requests: DataFrame, path: str) -> DataFrame:
    """Write requests partitioned by kind; nothing is sent anywhere."""
    out = requests.select(*OUTBOX_COLUMNS)
    out.write.mode("errorifexists").partitionBy("kind").parquet(path)
    return requests.sparkSession.read.schema(out.schema).parquet(path).select(*OUTBOX_COLUMNS)


def run_xml_migration(spark: SparkSession, t, out: str, options: Options = DEFAULT) -> DataFrame:
    """Convert the export into issue records and write, under ``out``: the number assignment,
    the records, unmapped values, unconverted fields, orphan attachments, repeated source ids,
    the labels in use, split into those the destination has and those to create, and the outbox
    of issue requests. Returns the records."""
    records, numbers = _records(spark, t, out, options)
    write_table(xe.unmapped_values_report(t.xml_bugs, t.components), os.path.join(out, "unmapped_values"))
    write_table(xe.unconverted_fields_report(t.xml_bugs), os.path.join(out, "unconverted_fields"))
    write_table(xe.match_xml_attachments(t.xml_bugs), os.path.join(out, "orphan_attachments"))
    write_table(numbers.filter(F.col("repeats") > 1), os.path.join(out, "repeated_ids"))
    write_table(xm.reconcile_labels(records, t.dest_labels), os.path.join(out, "labels"))
    no_cards = spark.createDataFrame([], "issue_id bigint, issue_number bigint, column_id bigint")
    write_outbox_table(xm.action_outbox(records, no_cards), os.path.join(out, "outbox"))
    return records


def write_outbox(spark: SparkSession, t, out: str, options: Options = DEFAULT) -> DataFrame:
    """The full outbox of an XML migration followed by a board backfill."""
    records, _ = _records(spark, t, out, options)
    cards = boards.backfill_board(t.issues, t.board_columns, t.cards, options.project, options.column)
    return write_outbox_table(xm.action_outbox(records, cards), os.path.join(out, "outbox"))
