"""Column functions and small helpers."""

from pyspark.sql import functions as F

from bugferry.functions import rows, text, time
from bugferry.operators.snapshot import source_id_of


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(col(F.col("x")).alias("y")).first().y


def test_rewrite_is_idempotent_and_has_no_word_boundary(spark):
    # Invented comment text with mixed case, tabs and a line break before the digits.
    s = "See Bug\t12, debug 5 and BUG\n\n7; bug #3 stays"
    once = one(spark, text.rewrite_bug_refs, s)
    assert once == "See Bug #12, debug #5 and BUG #7; bug #3 stays"
    assert one(spark, text.rewrite_bug_refs, once) == once


def test_percent_encoding_keeps_only_unreserved(spark):
    assert one(spark, text.percent_encode, "a b+*~é/_.-") == "a%20b%2B%2A~%C3%A9%2F_.-"


def test_source_id_is_recovered_from_both_markers(spark):
    rows_ = [
        ("(Original Bugzilla Bug ID: [42](https://x/show_bug.cgi?id=42))\n\nDate:", "42", "db"),
        ("\n# Bugzilla Bug ID: 17\nDate: x", "17", "xml"),
        ("original bugzilla bug id: [5]", None, None),
        ("text\n(Original Bugzilla Bug ID: [9](u))", None, None),
        ("", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(b,) for b, _, _ in rows_], "body string")
    sid, prof = source_id_of(F.col("body"))
    got = [(r.s, r.p) for r in df.select(sid.alias("s"), prof.alias("p")).collect()]
    assert got == [(s, p) for _, s, p in rows_]


def test_number_rows_is_dense_across_blocks(spark):
    ids = [5, 70000, 70001, 3, 1 << 20, 131072, 9]
    df = spark.createDataFrame([(i,) for i in ids], "bug_id bigint")
    got = {r.bug_id: r.seq for r in rows.number_rows(df, ["bug_id"], rows.id_block(F.col("bug_id")), "seq").collect()}
    assert got == {b: i + 1 for i, b in enumerate(sorted(ids))}


def test_iso_time_keeps_the_wall_clock(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2021, 7, 1, 12, 0, 0),), (dt.datetime(2021, 1, 1, 12, 0, 0),)], "t timestamp_ntz")
    got = [r.y for r in df.select(time.iso_with_zone(F.col("t"), "Europe/Berlin").alias("y")).collect()]
    assert got == ["2021-07-01T12:00:00+02:00", "2021-01-01T12:00:00+01:00"]
    utc = [r.y for r in df.select(time.iso_with_zone(F.col("t"), "UTC").alias("y")).collect()]
    assert utc == ["2021-07-01T12:00:00+00:00", "2021-01-01T12:00:00+00:00"]
