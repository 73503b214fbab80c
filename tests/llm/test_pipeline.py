"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, source string, text string"


def _text(i):
    return " ".join(f"w{i}x{k}" for k in range(30))


def test_distinct_texts_stay_without_an_id_of_their_own(spark):
    rows = [(None, "a", _text(i)) for i in range(5)] + [(7, "a", _text(i)) for i in range(5, 10)]
    copies = [(8, "a", _text(0)), (7, "a", _text(5)), (None, "a", _text(1))]
    kept = corpus_pipeline.keep_distinct(spark, spark.createDataFrame(rows + copies, SCHEMA), "").collect()
    assert sorted(r["text"] for r in kept) == sorted(_text(i) for i in range(10))


def test_mix_takes_documents_without_an_id_of_their_own(spark):
    rows = [(None, "a", _text(i)) for i in range(4)] + [(7, "a", _text(i)) for i in range(4, 8)] + [(9, "b", _text(8))] * 2
    # Both sources have targets above their sizes, so every text is taken.
    mixed = Counter(r["text"] for r in corpus_pipeline.mix(spark, spark.createDataFrame(rows, SCHEMA), "").collect())
    assert set(mixed) == {_text(i) for i in range(9)} and all(mixed[_text(i)] <= 2 for i in range(8)) and mixed[_text(8)] <= 4


def test_mix_keeps_a_source_whose_only_document_exceeds_its_target(spark):
    # Of 1,500 words, c gets a sixteenth: 94, less than half of its one text.
    rows = [(i, source, " ".join(f"w{i}x{k}" for k in range(50))) for i, source in enumerate("aaaaabbdddddeef")]
    docs = spark.createDataFrame(rows + [(99, "c", " ".join(map(str, range(250))))], SCHEMA)
    assert {r["source"] for r in corpus_pipeline.mix(spark, docs, "").collect()} == set("abcdef")


def test_different_rows_with_one_key_both_stay(spark):
    rows = corpus_pipeline.keyed(spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (1, "a", "y")], SCHEMA)).withColumn("__row", F.lit(5))
    assert sorted(r["text"] for r in corpus_pipeline.once(rows).collect()) == ["x", "y"]


def test_good_documents_stay_with_their_own_columns(spark, tmp_path):
    # Made-up ratings: every third text is junk.
    rows = [(i, "a", _text(i % 50) + " junk" * (i % 3 == 0), "own") for i in range(300)]
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(200)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, SCHEMA + ", kept string")
    found = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert found.columns == docs.columns and sorted(r["doc_id"] for r in found.collect()) == [i for i in range(300) if i % 3]
    assert {r["kept"] for r in found.collect()} == {"own"}


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), str(tmp_path)).count() == 0
