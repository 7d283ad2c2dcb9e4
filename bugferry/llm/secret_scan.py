"""Credentials in texts, with corpus-wide counts of the owners and documents of each candidate.

Three patterns find what always counts as a secret. A wider pattern finds other long mixed
tokens; how many owners and how many documents hold the same token tells a credential of one owner
from an example that is copied widely. Only the former become spans of their own kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugferry.llm.frames import let, running_total, stored, text_key

#: Kinds in the order in which spans of equal start are listed.
KINDS = ["assign", "access", "hex", "owned"]
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Long tokens with a digit and a letter, from the first character of the token on.
WIDE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
SPAN = "array<struct<start:bigint,end:bigint,kind:int,value:bigint>>"


def matches(text: Column, pattern: str, kind: int, group: int = 0, min_length: int = 0) -> Column:
    """Leftmost non-overlapping matches as spans in code points. ``value`` is the hash of the
    pattern's ``group``, which must have ``min_length`` characters. A match's place follows from
    the lengths of the matches and of the gaps between them."""
    rx = F.lit(pattern)

    def spans(hits: Column) -> Column:
        values = F.regexp_extract_all(text, rx, F.lit(group)) if group else hits
        steps = F.zip_with(
            F.slice(F.split(text, pattern), F.lit(1), F.size(hits)), hits, lambda gap, hit: F.length(gap) + F.length(hit)
        )
        return F.zip_with(
            F.arrays_zip(hits.alias("hit"), values.alias("value")),
            running_total(steps),
            lambda m, end: F.struct(
                (end - F.length(m["hit"])).alias("start"),
                end.alias("end"),
                F.lit(kind).alias("kind"),
                F.when(F.length(m["value"]) >= min_length, F.xxhash64(m["value"])).alias("value"),
            ),
        )

    found = F.when(text.rlike(pattern), let(F.regexp_extract_all(text, rx, F.lit(0)), spans))
    return F.filter(F.coalesce(found.cast(SPAN), F.array().cast(SPAN)), lambda s: s["value"].isNotNull())


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def find_secrets(docs: DataFrame, owner: str = "source", copied_owners: int = 3, copied_documents: int = 25) -> DataFrame:
    """One row per document: doc_id, key (hash of the text), ``base`` (spans of the three fixed
    patterns), ``spans`` (these and the owner-specific ones) and ``copied``, how many base spans
    hold a widely copied value, as examples in manuals are: one that at least ``copied_owners``
    owners share, or several owners in at least ``copied_documents`` documents. What one owner repeats,
    however often, is that owner's credential.

    A repository is a document here, and ``owner`` names the column of its owner. Documents without
    one could be anybody's: a value in ``copied_documents`` of them is copied too. A null text
    counts as empty and has no spans. Rows that agree in doc_id and text are one document.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.sort_array(
        F.concat(matches(text, ASSIGN, 0, group=2, min_length=8), matches(text, ACCESS, 1), matches(text, HEX, 2))
    )

    def apart(wide: Column) -> Column:
        """The wide matches that share no character with a base span."""
        return F.filter(
            wide,
            lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])),
        )

    found = stored(
        docs.select("doc_id", F.col(owner).cast("string").alias("owner"), "text")
        .select("doc_id", "owner", text_key().alias("key"), base.alias("base"), matches(text, WIDE, 3).alias("wide"))
        .select("doc_id", "owner", "key", "base", apart(F.col("wide")).alias("wide")),
        "secret_candidates",
    )
    each = found.select("doc_id", "key", "owner", F.explode(F.concat("base", "wide")).alias("span"))
    # One row for each document and value, so that plain sums count documents.
    held = each.select("doc_id", "key", "owner", F.col("span.value").alias("value")).distinct()
    owned = held.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("documents"))
    holders = owned.groupBy("value").agg(
        F.count("owner").alias("owners"),
        F.sum("documents").alias("documents"),
        F.coalesce(F.sum(F.when(F.col("owner").isNull(), F.col("documents"))), F.lit(0)).alias("nameless"),
    )
    several = (F.col("owners") > 1) & (F.col("documents") >= copied_documents)
    copied = (F.col("owners") >= copied_owners) | several | (F.col("nameless") >= copied_documents)
    holders = holders.select("value", copied.alias("common"))
    judged = (
        each.withColumn("value", F.col("span.value"))
        .join(holders, "value")
        .groupBy(F.col("doc_id").alias("id"), F.col("key").alias("k"))
        .agg(
            F.collect_set(F.when((F.col("span.kind") == 3) & ~F.col("common"), F.col("span"))).alias("own"),
            F.size(F.collect_set(F.when((F.col("span.kind") < 3) & F.col("common"), F.col("span")))).alias(
                "copied"
            ),
        )
    )
    return found.join(judged, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("k")), "left").select(
        "doc_id",
        "key",
        "base",
        F.sort_array(F.concat("base", F.coalesce("own", F.array().cast(SPAN)))).alias("spans"),
        F.coalesce("copied", F.lit(0)).cast("bigint").alias("copied"),
    )


def redact(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with each span, or group of overlapping spans, replaced by ``mark``. Four bytes
    per character make every cut a plain offset, so long texts cost no search for their
    characters."""
    order_mark = F.unhex(F.lit("0000FEFF"))

    def kept(wide: Column) -> Column:
        size = F.floor(F.octet_length(wide) / 4).cast("bigint")
        start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<a:bigint,b:bigint>>").alias("gaps"))
        covered = F.aggregate(
            spans,
            start,
            lambda s, x: F.struct(
                F.greatest(s["at"], x["end"]).alias("at"),
                F.when(
                    (x["start"] >= s["at"]) & ((x["start"] > s["at"]) | (s["at"] == 0)),
                    F.array_append(s["gaps"], F.struct(s["at"].alias("a"), x["start"].alias("b"))),
                )
                .otherwise(s["gaps"])
                .alias("gaps"),
            ),
        )
        gaps = let(covered, lambda c: F.array_append(c["gaps"], F.struct(c["at"].alias("a"), size.alias("b"))))
        return F.transform(
            gaps,
            lambda g: F.decode(
                F.concat(order_mark, F.substring(wide, (g["a"] * 4 + 1).cast("int"), ((g["b"] - g["a"]) * 4).cast("int"))),
                "UTF-32",
            ),
        )

    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(let(F.encode(text, "UTF-32"), kept), mark))


def redact_secrets(docs: DataFrame, mark: str = "[secret]", **options: object) -> DataFrame:
    """``docs`` with every span that ``find_secrets`` reports replaced by ``mark``. Widely copied
    tokens outside the three fixed patterns stay readable."""
    found = (
        find_secrets(docs, **options)
        .filter(F.size("spans") > 0)
        .groupBy(F.col("doc_id").alias("id"), F.col("key").alias("k"))
        .agg(F.first("spans").alias("spans"))
    )
    own = docs.select(F.struct("*").alias("row"), "doc_id", "text", text_key().alias("key"))
    joined = own.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("k")), "left")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("spans"), mark))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
