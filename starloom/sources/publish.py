"""All-or-nothing publishing of warehouse tables.

A table's rows live in immutable version folders (``<root>/<layer>/<table>/v=<run>``). Which version
is current is recorded in a small Parquet log at ``<root>/_published``: publishing appends one row
per table, for all tables of the set, in a single one-file write, so the switch is one atomic file
commit. A failed check, a failed write or a stopped process therefore never changes what readers
see, and a rerun needs no cleanup: it simply writes new versions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from starloom.runtime import delete_folder, folder_exists, together

LOG_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("path", StringType(), False),
    StructField("seq", LongType(), False),
    StructField("published_at", TimestampType(), False),
])


#: Version folders written by this process: (warehouse, table name, folder).
_written: list[tuple[str, str, str]] = []


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_published"


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(root))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def current_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """Table name -> folder of its current version."""
    log = _log(spark, root)
    if log is None:
        return {}
    latest = log.groupBy("table_name").agg(F.max(F.struct("seq", "path")).alias("v"))
    return {r["table_name"]: r["path"] for r in latest.select("table_name", "v.path").collect()}


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a published table."""
    path = current_versions(spark, root).get(name)
    if path is None:
        raise KeyError(f"{name} has never been published under {root}")
    return spark.read.parquet(path)


def write_version(df: DataFrame, root: str, name: str, run: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new, not yet published version of table ``name`` (``layer.table``)."""
    layer, _, table = name.rpartition(".")
    folder = f"{root.rstrip('/')}/{layer or 'default'}/{table}/v={run or uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _written.append((root, name, folder))
    writer.parquet(folder)
    return folder


def remove_old_versions(spark: SparkSession, root: str, names: Sequence[str]) -> list[str]:
    """Delete the versions of the named tables that this process wrote and that are not current, so that nothing keeps
    their rows. Returns the folders of older versions by other processes, which are left to whoever runs those."""
    current = current_versions(spark, root)
    old = [w for w in _written if w[0] == root and w[1] in names and w[2] != current.get(w[1])]
    for entry in old:
        delete_folder(spark, entry[2])
        _written.remove(entry)
    log = _log(spark, root)
    logged = [] if log is None else log.where(F.col("table_name").isin(list(names))).select("table_name", "path").collect()
    gone = {folder for _, _, folder in old}
    return sorted(r["path"] for r in logged
                  if r["path"] != current[r["table_name"]] and r["path"] not in gone and folder_exists(spark, r["path"]))


def commit_versions(
    spark: SparkSession,
    root: str,
    written: Mapping[str, str],
    checks: Callable[[Mapping[str, DataFrame]], None] | None = None,
) -> dict[str, str]:
    """Run ``checks`` on already written versions, then make all of them current in one commit."""
    if checks is not None:
        checks({name: spark.read.parquet(path) for name, path in written.items()})
    log = _log(spark, root)
    seq = 0 if log is None else (log.agg(F.max("seq")).collect()[0][0] or 0)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(name, path, seq + 1, now) for name, path in written.items()]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(root))
    return dict(written)


def publish(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame],
    checks: Callable[[Mapping[str, DataFrame]], None] | None = None,
    run: str | None = None,
) -> dict[str, str]:
    """Write every table as a new version, run ``checks`` on the written versions, then make all of
    them current at once. If writing or a check fails (raising), nothing published changes."""
    run = run or uuid.uuid4().hex[:12]
    paths = together(*[partial(write_version, df, root, name, run) for name, df in tables.items()])
    written = dict(zip(tables, paths))
    return commit_versions(spark, root, written, checks)
