"""CSV extracts: strict and lenient readers, a reject listing and a writer whose output the lenient
reader turns back into the same rows.

Files are parsed as text with an all-string schema and converted afterwards (``conform``): the typed
CSV reader would silently turn a padded number into NULL. Records may contain quoted commas and
newlines, so files are parsed in multi-line mode; each file is one task, which is why writers split
large tables into many part files.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom import runtime
from starloom.operators.checks import CheckFailed, conform
from starloom.operators.frames import load_pass
from starloom.schemas import TableSpec

CORRUPT = "_corrupt_record"

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    # A file is read back by one task.
    "maxRecordsPerFile": "1000000",
}


def _reader(spark: SparkSession, multi_line: bool):
    reader = spark.read.options(**_READ_OPTIONS)
    return reader if multi_line else reader.option("multiLine", "false")


def read_csv_strict(spark: SparkSession, path: str, spec: TableSpec, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV extract binding fields to the declared columns **by position**.

    The header line is skipped, an empty field becomes NULL and any other text (blanks included) is
    kept. Values are converted to the declared types; a value that does not convert, text over its
    declared length, or a record with the wrong number of fields raises ``CheckFailed`` (or Spark's
    malformed-record error) before anything is written.

    ``multi_line=False`` splits large files across tasks but requires records without line breaks
    inside quoted fields."""
    schema = StructType(spec.string_schema.fields + [StructField(CORRUPT, StringType(), True)])
    parsed = runtime.materialize(
        _reader(spark, multi_line)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(schema)
        .csv(path),
        "csv",
    )
    bad = parsed.where(F.col(CORRUPT).isNotNull()).select(CORRUPT).limit(3).collect()
    if bad:
        raise CheckFailed(f"{spec.name}: malformed records in {path}: {[r[0] for r in bad]}")
    return conform(parsed.drop(CORRUPT), spec)


@dataclass
class LenientRead:
    """Result of a lenient CSV read: typed rows, rejected records and the counts of both."""

    rows: DataFrame
    rejects: DataFrame
    blank_lines: int

    def rejected_records(self) -> int:
        return self.rejects.count()


def headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their header line's columns. Files without any byte have none."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"), "value",
        F.monotonically_increasing_id().alias("line"))
    first = lines.where("at = 0").groupBy("file").agg(F.min_by("value", "line").alias("header")).collect()
    found: dict[tuple[str, ...], list[str]] = {}
    for row in sorted(first):
        columns = next(csv.reader([row["header"].lstrip("\ufeff").rstrip("\r")]), [])
        found.setdefault(tuple(columns), []).append(row["file"])
    return found


def _blank_lines_within(value: Column) -> Column:
    """Empty lines inside a quoted value, which are part of it."""
    lines = F.split(value, "\r?\n")
    empty = F.size(F.filter(F.slice(lines, F.lit(2), F.greatest(F.size(lines) - 2, F.lit(0))), lambda line: line == ""))
    return F.when(F.contains(value, F.lit("\n")), empty).otherwise(0)


def read_csv_lenient(spark: SparkSession, path: str, spec: TableSpec, multi_line: bool = True) -> LenientRead:
    """Read a headed CSV extract binding fields **by header name** (ignoring case), file by file.

    Every field is stripped of whitespace and a blank field becomes NULL. Records with the wrong
    number of fields are set aside as rejects (with their file and raw text) and blank lines between records
    are counted; neither stops the load. A value that does not convert to its declared type raises
    ``CheckFailed``. A file with only a header, or without any byte, gives no rows. ``multi_line`` as in
    ``read_csv_strict``."""
    rows = spark.createDataFrame([], spec.string_schema)
    rejects = spark.createDataFrame([], "source_file string, record string")
    for header, files in headers(spark, path).items():
        if sorted(h.lower() for h in header) != sorted(c.lower() for c in spec.names):
            raise CheckFailed(f"{spec.name}: header {list(header)} does not match columns {spec.names}")
        schema = StructType([StructField(h, StringType(), True) for h in [*header, CORRUPT]])
        parsed = runtime.materialize(
            _reader(spark, multi_line)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .schema(schema)
            .csv([unquote(f) for f in files])
            .withColumn("__file", F.input_file_name()),
            "csv",
        )
        by_name = {h.lower(): F.col(f"`{h}`") for h in header}
        rows = rows.unionByName(parsed.where(F.col(CORRUPT).isNull()).select(
            *[by_name[c.lower()].alias(c) for c in spec.names]))
        rejects = rejects.unionByName(parsed.where(F.col(CORRUPT).isNotNull()).select(
            F.regexp_extract(F.col("__file"), r"([^/]+)$", 1).alias("source_file"),
            F.regexp_replace(F.col(CORRUPT), r"\r?\n$", "").alias("record"),
        ))
    empty = spark.read.text(path).where(F.regexp_replace("value", "\r", "") == F.lit("")).count()
    inside = sum(n or 0 for n in (*rows.agg(*[F.sum(_blank_lines_within(F.col(c))) for c in spec.names]).first(),
                                  *rejects.agg(F.sum(_blank_lines_within(F.col("record")))).first()))
    return LenientRead(conform(load_pass(rows), spec), rejects, empty - inside)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as headed UTF-8 CSV part files (quotes doubled, NULL as an empty field, dates as
    yyyy-mm-dd, text unchanged). Returns the number of rows written, counted during the write."""
    obs = Observation("csv_rows")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).options(**_WRITE_OPTIONS).csv(path)
    return int(obs.get["rows"])
