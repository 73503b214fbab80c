"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on, with the columns they came
with; the last returns the packed pieces. ``run`` applies them in order, with a written table between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import runtime
from starloom.llm.grading import grade_documents, ratings_of
from starloom.llm.minhash import near_duplicates
from starloom.llm.mixing import mix_sources
from starloom.llm.packing import pack_documents


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on the labelled ones, rejects."""
    ratings = ratings_of(spark.read.parquet(f"{folder}/labels.parquet"))
    whole = docs.select("doc_id", "text", F.struct("*").alias("__document"))
    return grade_documents(whole, ratings).where("kept").select("__document.*")


def keyed(docs: DataFrame) -> DataFrame:
    """Add ``__row``, a key that depends on a row's id, source and text alone. Ids may be missing or repeated.
    Among tens of billions of rows a few differ but share a key; ``__check`` tells them apart."""
    ids = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("doc_id", "source", "text")]
    missing = [F.col(c).isNull() for c in ("doc_id", "source", "text")]
    return docs.withColumns({"__row": F.xxhash64(*ids, *missing), "__check": F.xxhash64(F.lit("check"), *ids, *missing)})


def once(rows: DataFrame) -> DataFrame:
    """One of each set of equal rows."""
    return rows.dropDuplicates(["__row", "__check"])


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, whatever their ids. Of equal rows one stays."""
    rows = keyed(docs)
    kept = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("__row"))
    return once(rows.join(kept.distinct(), "__row", "left_semi")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights: each document appears as
    often as the mix takes it. One that it takes in part stays whole, so no source with words disappears."""
    rows = keyed(docs)
    taken, _ = mix_sources(rows.select(F.col("__row").alias("doc_id"), "source", "text"))
    copies = (taken.where("size > 0").groupBy(F.col("doc_id").alias("__row"))
              .agg(F.sum(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("__copies")))
    times = F.explode(F.array_repeat(F.lit(0), F.col("__copies")))
    return once(rows).join(copies, "__row").withColumn("__copy", times).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut and combine the documents' tokens into sequences of 2048."""
    return pack_documents(docs.select("doc_id", "text"))


STAGES = [("keep_good", keep_good), ("keep_distinct", keep_distinct), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = runtime.materialize(stage(spark, docs, folder), name)
    return docs
