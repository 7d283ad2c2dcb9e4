"""Streams end equal to their batch jobs, and a restart from saved progress adds nothing."""

import os

from bugferry import jobs, workspace
from bugferry.operators import comments
from bugferry.sources.tables import Tables, table_path
from bugferry.streaming import jobs as streams
from tests.compare import rows_of_spark


def test_fix_commit_stream_equals_batch_and_restarts_cleanly(spark, sf001):
    t = Tables(spark, sf001)
    run = workspace.run_dir(spark, "test_stream_fix")
    args = (spark, table_path(sf001, "commits"), t.issues, t.board_columns, t.cards,
            os.path.join(run, "out"), os.path.join(run, "ckpt"))
    first = sorted(rows_of_spark(streams.stream_fix_commits(*args)))
    batch = sorted(rows_of_spark(jobs.find_fix_commits(spark, sf001)))
    assert first == batch
    again = sorted(rows_of_spark(streams.stream_fix_commits(*args)))
    assert again == first


def test_comment_stream_equals_batch(spark, sf001):
    got = sorted(rows_of_spark(jobs.stream_comment_migration(spark, sf001)))
    want = sorted(rows_of_spark(jobs.render_comments(spark, sf001)))
    assert got == want


def test_comment_stream_keeps_each_comment_once(spark, odd):
    from pyspark.sql import functions as F

    t = Tables(spark, odd)
    run = workspace.run_dir(spark, "test_stream_repeats")
    # Invented repeats: every tenth comment listed again unchanged, and again with other text.
    some = t.longdescs.filter(F.col("comment_id") % 10 == 0)
    longdescs = t.longdescs.unionByName(some).unionByName(
        some.withColumn("thetext", F.concat(F.coalesce("thetext", F.lit("")), F.lit(" (edited)")))
    )
    longdescs.write.parquet(os.path.join(run, "longdescs"))
    got = rows_of_spark(streams.stream_comment_migration(
        spark, os.path.join(run, "longdescs"), t.attachments, t.profiles,
        os.path.join(run, "out"), os.path.join(run, "rejects"), os.path.join(run, "ckpt")))
    versions = {}
    rendered = comments.rendered_comments(spark.read.parquet(os.path.join(run, "longdescs")), t.attachments, t.profiles)
    for comment_id, bug_id, body in rows_of_spark(rendered.select("comment_id", "bug_id", "body")):
        versions.setdefault(comment_id, set()).add((bug_id, body))
    assert any(len(v) > 1 for v in versions.values())
    assert sorted(r[0] for r in got) == sorted(versions)
    assert all((bug_id, body) in versions[comment_id] for comment_id, bug_id, body in got)
