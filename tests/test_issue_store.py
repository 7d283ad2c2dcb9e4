"""The kept issue table: any batch order gives the snapshot; a repeated batch is a no-op."""

import datetime as dt

from pyspark.sql import functions as F

from bugferry import jobs, workspace
from bugferry.sinks import issue_store
from bugferry.sources.tables import Tables
from tests.compare import rows_of_spark

SCHEMA = "id bigint, number bigint, title string, body string, state string, created_at timestamp, fetched_at timestamp, page int, pos int"


def test_order_of_batches_does_not_matter(spark):
    t0 = dt.datetime(2020, 1, 1)
    t1 = dt.datetime(2020, 1, 2)
    # Invented saved pages: issue 1 re-fetched later as closed, issue 2 listed twice.
    rows = [
        (1, 10, "a", None, "open", t0, t0, 0, 1),
        (1, 10, "a", "body", "closed", t0, t1, 0, 1),
        (2, 11, "b", "", "open", t0, t0, 0, 2),
        (2, 11, "b", "", "open", t0, t0, 1, 0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    store = workspace.run_dir(spark, "test_store")
    issue_store.merge_batch(df.filter(F.col("fetched_at") == t1), store, "late")
    issue_store.merge_batch(df.filter(F.col("fetched_at") == t0), store, "early")
    issue_store.merge_batch(df.filter(F.col("fetched_at") == t0), store, "early")
    got = {r.id: (r.state, r.pages, r.body) for r in issue_store.read_store(spark, store).collect()}
    assert got == {1: ("closed", 2, "body"), 2: ("open", 2, "")}


def test_folded_batches_are_still_known(spark):
    day = [dt.datetime(2020, 1, d) for d in (1, 2, 3)]
    # Invented saved pages of one issue, a day apart.
    pages = [spark.createDataFrame([(1, 10, "a", None, state, day[0], at, 0, 1)], SCHEMA) for state, at in zip("xyz", day)]
    first, second, third = (workspace.run_dir(spark, "test_store") for _ in range(3))
    issue_store.merge_batch(pages[0], first, "a")
    issue_store.compact(spark, first, second)
    issue_store.merge_batch(pages[1], second, "b")
    issue_store.compact(spark, second, third)
    for name, page in zip("abcc", [*pages, pages[2]]):
        issue_store.merge_batch(page, third, name)
    assert [(r.state, r.pages) for r in issue_store.read_store(spark, third).collect()] == [("z", 3)]


def test_merged_pages_equal_the_snapshot(spark, sf001):
    issues = Tables(spark, sf001).issues
    store = workspace.run_dir(spark, "test_store_full")
    for page in sorted({r.page for r in issues.select("page").distinct().collect()}, reverse=True):
        issue_store.merge_batch(issues.filter(F.col("page") == page), store, f"p{page}")
    issue_store.merge_batch(issues.filter(F.col("page") == 0), store, "p0")
    got = sorted(rows_of_spark(issue_store.read_store(spark, store).drop("body", "title")))
    want = sorted(rows_of_spark(jobs.scan_issue_snapshot(spark, sf001).drop("body", "title")))
    assert got == want
