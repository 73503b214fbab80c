"""The shared work folder for intermediate tables, and what a run leaves there."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_made: list[str] = []


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a single-machine session (``local`` master)
    without that setting gets a fresh local folder of its own."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="starloom-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the work folder for one run of one job."""
    path = f"{work_dir(spark)}/starloom/{label}-{uuid.uuid4().hex[:12]}"
    _made.append(path)
    return path


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def delete_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder that this process has written. False if there was none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def remove_run_dirs(spark: SparkSession, keep: int = 0) -> int:
    """Delete every folder that ``new_run_dir`` named in this process, but for the first ``keep``, once the results
    built on them have been used. Returns how many there were to delete."""
    deleted = 0
    while len(_made) > keep:
        deleted += delete_folder(spark, _made.pop())
    return deleted


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete at the end all run folders named within the block. Nothing built on them can be read afterwards."""
    before = len(_made)
    try:
        yield
    finally:
        remove_run_dirs(spark, before)


def together(*tasks: Callable) -> list:
    """Run tasks that don't need each other at the same time, so that small Spark jobs share the cluster. Returns their
    results; once all have ended, the first error is raised."""
    within = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        running = [pool.submit(within(task)) for task in tasks]
    return [task.result() for task in running]


def materialize(df, label: str = "stage"):
    """Write ``df`` as Parquet to a fresh folder of the shared work area and read it back.

    This cuts the lineage (a lost executor no longer recomputes the whole plan), runs the plan
    exactly once, and gives later stages a columnar input with exact size statistics."""
    path = new_run_dir(df.sparkSession, label)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
