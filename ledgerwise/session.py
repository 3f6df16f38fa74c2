"""Session construction and shared working folders.

Jobs that write intermediate tables (stream checkpoints, staged batches, quarantine
tables, PageRank checkpoints) put them under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``.  Only when that setting is absent *and* Spark runs in local
mode do we create a private folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Working folders named in this process; only these may be deleted.
_NAMED: set[str] = set()
#: Working folders named since the innermost :func:`passing_work_dirs` began.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def get_session(master: str | None = None, app_name: str = "ledgerwise",
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session configured for these jobs.

    Adaptive execution is on so shuffles coalesce and skewed joins split at run time;
    the session time zone is UTC because every timestamp in the data is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for this application's intermediate data.

    Reads ``spark.checkpoint.dir``; if unset in local mode, creates a private folder and
    records it in the session so later calls agree.  On a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder (HDFS, object store) for this job")
        root = tempfile.mkdtemp(prefix="ledgerwise-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run of one job."""
    path = os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    _NAMED.add(path)
    if (passing := _PASSING.get()) is not None:
        passing.append(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_work_dir` named in this process, once nothing reads it."""
    if path not in _NAMED:
        raise ValueError(f"{path} is no working folder of this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _NAMED.remove(path)


@contextmanager
def passing_work_dirs(spark: SparkSession) -> Iterator[None]:
    """Delete the working folders that are named inside this block at its end.

    What is needed later is written inside to a folder named before."""
    held = _PASSING.set([])
    try:
        yield
    finally:
        passing = _PASSING.get()
        _PASSING.reset(held)
        for path in passing:
            if path in _NAMED:
                remove_work_dir(spark, path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (writes under the shared folder)."""
    work_root(spark)
