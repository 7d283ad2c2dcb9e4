"""Where jobs write their tables and files: the shared folder named by ``spark.checkpoint.dir``.

On a cluster that folder is shared storage every executor can reach. Only when it is not
set (a local session, as in tests) does a fresh local folder take its place.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: The folders to remove when the current block of ``scratch_removed`` ends.
_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def shared_root(spark: SparkSession) -> str:
    """The configured checkpoint folder. A local session without one gets a new local
    folder; a cluster session without one is an error, since executors cannot share a
    machine-local folder."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="bugferry-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root; never reused."""
    return os.path.join(shared_root(spark), "bugferry", job, uuid.uuid4().hex)


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new folder, as from ``run_dir``, for a table that jobs store for their own later steps."""
    path = run_dir(spark, job)
    made = _scratch.get()
    if made is not None:
        made.append(path)
    return path


def _file_system(spark: SparkSession, path: str):
    """Hadoop's handle for ``path`` and the file system that holds it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    at, files = _file_system(spark, path)
    return files.exists(at)


@contextmanager
def scratch_removed(spark: SparkSession) -> Iterator[None]:
    """Removes the intermediate tables that jobs store inside the block when it ends, also after an
    error. Results may read from these tables, so write them out before the block ends.

    What jobs write as their output stays, and so do tables of other threads and earlier runs.
    """
    made: list[str] = []
    token = _scratch.set(made)
    try:
        yield
    finally:
        _scratch.reset(token)
        for path in made:
            at, files = _file_system(spark, path)
            files.delete(at, True)


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, so a lost executor does not replay
    the whole lineage of an iterative job."""
    shared_root(spark)
    return df.checkpoint(eager=True)
