"""CSV readers and publishing on small hand-written files."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from starloom.operators.checks import CheckFailed, count_misfits, require_primary_key
from starloom.operators.frames import load_pass
from starloom.schemas import CRM_SALES_DETAILS, Column, TableSpec
from starloom.sources.catalog import register_published
from starloom.sources.csv import read_csv_lenient, read_csv_strict, write_csv
from starloom.sources.publish import publish, read_published

SPEC = TableSpec("t", (Column("id", IntegerType()), Column("a", StringType(), 50), Column("b", StringType(), 50)))


def _file(tmp_path, text: str, name: str = "t.csv") -> str:
    path = tmp_path / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_strict_binds_by_position_and_keeps_blanks(spark, tmp_path):
    path = _file(tmp_path, 'id,a,b\n1,x,y\n2,,""\n3, x , \n5,"a,b","q""r"\n6,"two\nlines",z\n')
    assert _rows(read_csv_strict(spark, path, SPEC)) == [
        (1, "x", "y"), (2, None, None), (3, " x ", " "), (5, "a,b", 'q"r'), (6, "two\nlines", "z")]


def test_strict_fails_on_wrong_width_bad_value_or_long_text(spark, tmp_path):
    for body in ["4,x\n", "4,x,y,z\n", "abc,x,y\n", "7," + "w" * 51 + ",y\n"]:
        with pytest.raises(Exception):
            read_csv_strict(spark, _file(tmp_path, "id,a,b\n1,x,y\n" + body), SPEC).collect()


def test_lenient_binds_by_header_name_strips_and_counts_rejects(spark, tmp_path):
    # Made-up malformed records for the test: one too short, one too long, plus a blank line.
    text = "B,ID,A\ny,1,x\n, 3, x \nshort,4\n\ntoo,many,fields,9\n\"a,b\",5,\"q\"\"r\"\n"
    read = read_csv_lenient(spark, _file(tmp_path, text), SPEC)
    assert _rows(read.rows) == [(1, "x", "y"), (3, "x", None), (5, 'q"r', "a,b")]
    assert sorted(r["record"] for r in read.rejects.collect()) == ["short,4", "too,many,fields,9"]
    assert read.blank_lines == 1


def test_lenient_reads_each_file_by_its_own_header(spark, tmp_path):
    folder = tmp_path / "many"
    folder.mkdir()
    _file(folder, "id,a,b\n1,x,y\n", "1.csv")
    _file(folder, "id,b,a\n2,y,x\n", "2.csv")
    _file(folder, "", "3.csv")
    assert _rows(read_csv_lenient(spark, str(folder), SPEC).rows) == [(1, "x", "y"), (2, "x", "y")]


def test_lenient_takes_a_file_without_any_byte_as_an_empty_table(spark, tmp_path):
    assert read_csv_lenient(spark, _file(tmp_path, ""), SPEC).rows.count() == 0


def test_empty_lines_inside_quotes_are_not_blank_lines(spark, tmp_path):
    read = read_csv_lenient(spark, _file(tmp_path, 'id,a,b\n1,"one\n\nthree",y\n\n2,x,y\n'), SPEC)
    assert _rows(read.rows) == [(1, "one\n\nthree", "y"), (2, "x", "y")] and read.blank_lines == 1


def test_run_folders_go_when_asked(spark):
    from pathlib import Path
    from urllib.parse import urlparse

    from starloom import runtime

    stored = runtime.materialize(spark.range(3), "test")
    folder = Path(urlparse(stored.inputFiles()[0]).path).parent
    assert folder.exists() and runtime.remove_run_dirs(spark) >= 1 and not folder.exists()


def test_lenient_fails_on_bad_value_and_reads_header_only_file(spark, tmp_path):
    with pytest.raises(CheckFailed):
        read_csv_lenient(spark, _file(tmp_path, "id,a,b\nxx,1,2\n"), SPEC).rows.collect()
    empty = read_csv_lenient(spark, _file(tmp_path, "id,a,b\n", "empty.csv"), SPEC)
    assert empty.rows.count() == 0 and empty.rejects.count() == 0


def test_written_csv_reads_back_to_the_same_rows(spark, tmp_path):
    rows = [(1, "a,b", 'q"r'), (2, None, "two\nlines"), (3, " padded ", "x")]
    df = spark.createDataFrame(rows, SPEC.schema)
    assert write_csv(df, str(tmp_path / "out")) == 3
    assert _rows(read_csv_strict(spark, str(tmp_path / "out"), SPEC)) == _rows(df)


def _pk(tables):
    for name, df in tables.items():
        require_primary_key(df, "id", name)


def test_publish_keeps_old_version_when_a_check_fails(spark, tmp_path):
    root = str(tmp_path / "wh")
    good = spark.createDataFrame([(1, "a", "b"), (2, "c", "d")], SPEC.schema)
    bad = spark.createDataFrame([(1, "a", "b"), (1, "c", "d")], SPEC.schema)
    publish(spark, root, {"curated.t": good}, checks=_pk)
    with pytest.raises(CheckFailed):
        publish(spark, root, {"curated.t": bad}, checks=_pk)
    assert _rows(read_published(spark, root, "curated.t")) == _rows(good)
    newer = good.where("id = 2")
    publish(spark, root, {"curated.t": newer}, checks=_pk)
    register_published(spark, root)
    assert _rows(spark.table("curated.t")) == _rows(newer)


def test_large_tables_are_written_to_several_files(spark, tmp_path):
    folder = str(tmp_path / "large")
    assert write_csv(spark.range(0, 1_000_001, 1, 1), folder) == 1_000_001
    assert len(spark.read.text(folder).inputFiles()) == 2


def test_the_type_check_of_a_wide_table_is_compiled(spark):
    # Java leaves methods of 8,000 bytes and more uncompiled.
    text = spark.range(100).select(*[F.col("id").cast("string").alias(c) for c in CRM_SALES_DETAILS.names]).repartition(2)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no compiled stages before it runs
    try:
        counts = count_misfits(load_pass(text), CRM_SALES_DETAILS)
        assert not any(counts.first())
        debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
        stages = debug.codegenStringSeq(counts._jdf.queryExecution().executedPlan())
        assert 0 < max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
