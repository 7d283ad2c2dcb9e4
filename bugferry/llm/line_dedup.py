"""Removal of passages of several lines that the corpus holds more than once.

A chunk starts at every line that is not blank and reaches to the next such line, so chunks overlap,
and any shared passage of two lines or more consists of shared chunks, wherever it stands in a text.
Chunks are grouped by their hashes and compared by their bytes; of each group the first copy stays.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugferry.llm.frames import let, stored, text_key

#: A line with anything but white space.
FILLED = r"[^\s\p{Z}]"
#: Keeps few texts in a writer's memory at a time.
SMALL_GROUPS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 10}


def _joined(lines: Column, start: Column, end: Column) -> Column:
    return F.array_join(F.slice(lines, start + 1, end - start + 1), "\n")


def line_chunks(text: Column, min_lines: int = 2) -> Column:
    """Every run of ``min_lines`` lines that are not blank, with the blank ones between them: its
    first and last line (from 0) and the hash of its bytes."""

    def chunks(lines: Column, filled: Column) -> Column:
        return F.transform(
            F.slice(filled, F.lit(min_lines), F.greatest(F.size(filled) - min_lines + 1, F.lit(0))),
            lambda end, i: let(
                F.get(filled, i),
                lambda start: F.struct(
                    start.alias("start"), end.alias("end"), F.xxhash64(_joined(lines, start, end)).alias("hash")
                ),
            ),
        )

    def cut(lines: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(lines) - 1)
        return let(F.filter(places, lambda i: F.get(lines, i).rlike(FILLED)), lambda filled: chunks(lines, filled))

    return let(F.split(text, "\n"), cut)


def drop_repeated_chunks(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without the lines of repeated chunks, that is,
    without every passage of at least ``min_lines`` lines, blank ones not counted, that stands
    earlier in the corpus.

    The first copy, by doc_id and then by place in the text, stays and all others go; a copy that
    overlaps the first one stays too. Blank lines around a passage stay. Adds ``removed_chunks``,
    how many passages a text lost.

    Chunks are the same only if all their bytes are. Different chunks with equal 64-bit hashes are
    all left alone. A null text stays null; an empty one stays empty. Documents without a doc_id
    come after all others. Rows that agree in doc_id and text are one document and keep equal
    texts. A text can become empty; its row stays.
    """
    own = docs.select(F.struct("*").alias("row"), "doc_id", "text", text_key().alias("key"))
    doc = F.coalesce(F.col("doc_id").cast("decimal(20,0)"), F.lit(Decimal(2**63)))
    # Texts that share a doc_id, or have none, are told apart by their hashes.
    text_place = doc * F.lit(Decimal(2**30)) + F.pmod("key", F.lit(2**30))
    place = (text_place * F.lit(Decimal(2**31)) + F.col("start")).cast("decimal(38,0)")
    chunks = (
        own.filter(F.contains("text", F.lit("\n")))
        .select("doc_id", "key", F.explode(line_chunks(F.col("text"), min_lines)).alias("chunk"))
        .select("doc_id", "key", "chunk.*")
    )
    repeated = chunks.groupBy("hash").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first"))
    # Stored, so that the join below deals out both sides anew and can split a frequent chunk.
    repeated = stored(repeated.filter("copies > 1").select("hash", "first"), "repeated_chunks")
    later = place > F.col("first") + F.col("end") - F.col("start")
    hits = (
        chunks.join(repeated, "hash")
        .withColumn("later", later)
        .filter(F.col("later") | (place == F.col("first")))
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("key").alias("hit_key"))
        .agg(F.collect_set(F.struct("start", "end", "hash", "later")).alias("hits"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("key") == F.col("hit_key"))
    marked = stored(own.join(hits, same, "left").select("row", "hits"), "marked_documents", **SMALL_GROUPS)
    lines = F.split(F.col("row")["text"], "\n")
    copies = let(
        lines,
        lambda x: F.transform("hits", lambda h: F.struct(h["hash"].alias("hash"), _joined(x, h["start"], h["end"]).alias("bytes"))),
    )
    each = marked.filter("hits IS NOT NULL").select(F.explode(copies).alias("c")).select("c.*").distinct()
    # Hardly ever any: two different chunks with one hash.
    mixed = [r["hash"] for r in each.groupBy("hash").count().filter("count > 1").collect()]
    removed = F.filter("hits", lambda h: h["later"] & ~h["hash"].isin(mixed))
    places = F.flatten(F.transform(removed, lambda h: F.sequence(h["start"], h["end"])))
    gone = F.coalesce(F.array_sort(F.array_distinct(places)), F.array().cast("array<int>"))

    def without(lines: Column, gone: Column) -> Column:
        """The lines between the removed positions: before each one, and after the last."""
        last = F.size(gone)
        return F.flatten(
            F.transform(
                F.sequence(F.lit(0), last),
                lambda i: let(
                    F.when(i == 0, F.lit(0)).otherwise(F.get(gone, i - 1) + 1),
                    lambda start: F.slice(
                        lines, start + 1, F.when(i == last, F.size(lines)).otherwise(F.get(gone, i)) - start
                    ),
                ),
            )
        )

    text = F.when(F.size("gone") == 0, F.col("row")["text"]).otherwise(
        F.array_join(let(lines, lambda x: without(x, F.col("gone"))), "\n")
    )
    passages = F.filter("gone", lambda p, i: (i == 0) | (F.get("gone", i - 1) != p - 1))
    return marked.select("row", gone.alias("gone")).select(
        *[text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_chunks"],
        F.size(passages).alias("removed_chunks"),
    )
