"""Removing what jobs store for their own later steps."""

import os

import pytest

from bugferry import jobs, workspace


def test_scratch_tables_go_and_outputs_stay(spark, sf001):
    before = workspace.scratch_dir(spark, "test_scratch")
    output = workspace.run_dir(spark, "test_output")
    spark.range(3).write.parquet(before)
    with pytest.raises(ValueError), workspace.scratch_removed(spark):
        inside = workspace.scratch_dir(spark, "test_scratch")
        spark.range(3).write.parquet(inside)
        spark.read.parquet(inside).write.parquet(output)
        unused = workspace.scratch_dir(spark, "test_scratch")
        raise ValueError
    assert [workspace.exists(spark, p) for p in (before, inside, unused, output)] == [True, False, False, True]
    assert spark.read.parquet(output).count() == 3


def test_a_job_leaves_only_what_its_caller_wrote(spark, sf001):
    output = workspace.run_dir(spark, "test_output")
    kept = os.path.join(workspace.shared_root(spark), "bugferry", "dependency_closure")
    stored = set(os.listdir(kept.removeprefix("file:"))) if workspace.exists(spark, kept) else set()
    with workspace.scratch_removed(spark):
        jobs.dependency_closure(spark, sf001).write.parquet(output)
    assert set(os.listdir(kept.removeprefix("file:"))) == stored
    assert spark.read.parquet(output).count() == jobs.dependency_closure(spark, sf001).count()
