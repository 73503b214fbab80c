"""The warehouse as a whole: catalog tables, deliveries, key checks and reruns."""

import datetime as dt
from decimal import Decimal

import pytest

from starloom import runtime
from starloom.operators.checks import CheckFailed, foreign_key_violations
from starloom.plans import warehouse as wh
from starloom.plans.quality import value_conflicts
from starloom.plans.star import FACT_LINE_COLUMNS, REPAIRED, Extracts, Star
from starloom.schemas import (
    CLEAN_CATEGORIES,
    CLEAN_DEMOGRAPHICS,
    CLEAN_LOCATIONS,
    ERP_LOC_A101,
    ERP_PX_CAT_G1V2,
    FACT_SALES,
    RAW_WITH_FIXES,
)
from starloom.sources.catalog import define_layer
from starloom.sources.publish import current_versions, publish, read_published
from tests.helpers import data_dir


def _rows(df):
    return sorted(map(str, df.collect()))


def test_layers_are_typed_tables_and_survive_a_second_run(spark, tmp_path):
    root = str(tmp_path)
    first = wh.register_layers(spark, data_dir("odd"), root, "2025-01-01")
    described, facts = _rows(first), _rows(spark.sql("SELECT * FROM curated.fact_sales"))
    tables = {(r["layer"], r["table_name"]) for r in first.collect()}
    assert len(tables) == 15 and all(spark.catalog.getTable(f"{a}.{b}").tableType == "EXTERNAL" for a, b in tables)
    old = current_versions(spark, root)
    assert _rows(wh.register_layers(spark, data_dir("odd"), root, "2025-01-01")) == described
    assert _rows(spark.table("curated.fact_sales")) == facts
    # Both builds are whole versions of their own with equal rows, keys included.
    new = current_versions(spark, root)
    for name in ("curated.dim_customers", "curated.dim_products", "curated.fact_sales"):
        assert new[name] != old[name] and _rows(spark.read.parquet(new[name])) == _rows(spark.read.parquet(old[name]))


def test_new_layers_hold_empty_typed_tables(spark, tmp_path):
    define_layer(spark, "made_layer", (ERP_LOC_A101,), str(tmp_path))
    assert spark.table("made_layer.erp_loc_a101").columns == ["cid", "cntry"] and spark.table("made_layer.erp_loc_a101").count() == 0


def test_a_failed_check_publishes_no_table(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    wh.build_warehouse(spark, data_dir("odd"), root, as_of="2025-01-01")
    before = {k: v for k, v in current_versions(spark, root).items() if k.startswith("curated")}
    number = wh.number_facts
    monkeypatch.setattr(wh, "number_facts", lambda lines: number(lines).selectExpr("sales_key", "order_number", "-1L as product_key", *number(lines).columns[3:]))
    with pytest.raises(CheckFailed, match="product_key"):
        wh.build_warehouse(spark, data_dir("odd"), root, as_of="2025-01-01")
    assert {k: v for k, v in current_versions(spark, root).items() if k.startswith("curated")} == before


def test_foreign_key_violations_list_orphans_with_their_rows(spark):
    fact = spark.createDataFrame([(1,), (2,), (2,), (None,), (5,)], "k bigint")
    found = foreign_key_violations(fact, spark.createDataFrame([(1,), (None,)], "id bigint"), "k", "id", "fact")
    assert sorted(map(tuple, found.collect())) == [("fact", "k", 2, 2), ("fact", "k", 5, 1)]


def test_a_damaged_delivery_stops_at_the_first_bad_value(spark, tmp_path):
    root, files = str(tmp_path / "warehouse"), tmp_path / "delivery"
    specs = (CLEAN_LOCATIONS, CLEAN_CATEGORIES, CLEAN_DEMOGRAPHICS)
    publish(spark, root, {f"transformation.{s.name}": spark.createDataFrame([("old",) + (None,) * (len(s.names) - 1)], s.schema) for s in specs})
    files.mkdir()
    (files / "erp_loc_a101").write_text("cid,cntry\nA,France\nB,Spain\n")
    (files / "erp_px_cat_g1v2").write_text("")
    (files / "erp_cust_az12").write_text("cid,bdate,gen\nA,1990-01-01,Male\nB,unknown,Male\n")
    done = wh.load_delivery(spark, str(files), root, specs)
    assert [tuple(r) for r in done.report.collect()] == [("erp_loc_a101", "loaded", 2), ("erp_px_cat_g1v2", "emptied", 0), ("erp_cust_az12", "kept", 1)]
    assert "unknown" in done.stopped_by and read_published(spark, root, "transformation.erp_cust_az12").first()["cid"] == "old"


def test_ingestion_reports_tables_that_keep_their_rows(spark, tmp_path):
    (tmp_path / "LOC_A101.csv").write_text("cid,cntry\nA,France\n")
    (tmp_path / "PX_CAT_G1V2.csv").write_text(f"id,cat,subcat,maintenance\n{'x' * 51},a,b,c\n")
    report = wh.ingest_extracts(spark, str(tmp_path), str(tmp_path / "warehouse"), (ERP_LOC_A101, ERP_PX_CAT_G1V2))
    assert [tuple(r) for r in report.collect()] == [("erp_loc_a101", 1), ("erp_px_cat_g1v2", 0)]


def test_conflicting_values_of_one_id(spark):
    rows = [("A", "France"), ("A", "Spain"), ("A", None), ("B", "Spain"), ("B", "Spain"), (None, "x"), (None, "y")]
    found = value_conflicts(spark.createDataFrame(rows, "cid string, cntry string"), "cntry", "t").collect()
    assert [tuple(r) for r in found] == [("t", "cntry", "A", "France", "Spain", 2)]


def test_tables_that_are_written_anyway_need_no_intermediate_copy_of_the_sales(spark):
    empty = {spec.name: spark.createDataFrame([], spec.schema) for spec in RAW_WITH_FIXES}
    x = Extracts(*[empty[name] for name in (*wh.EXTRACT_FILES, "order_date_fixes")])
    before = len(runtime._made)
    wh.cleaned_tables(x, "2025-01-01", repair_dates=True)
    assert len(runtime._made) == before


def test_fact_lines_are_numbered_in_order_and_written_once(spark):
    day = dt.date(2024, 5, 1)
    line = lambda order: (0, order, 1, 1, day, day, day, Decimal("2.00"), 1, Decimal("2.00"))
    lines = spark.createDataFrame([line("B"), line("C"), line("A"), line("B")], FACT_SALES.schema).select(*FACT_LINE_COLUMNS)
    before = len(runtime._made)
    numbered = Star(REPAIRED, lines, lines, lines).fact_sales()
    assert sorted((r["sales_key"], r["order_number"]) for r in numbered.collect()) == [(1, "A"), (2, "B"), (3, "B"), (4, "C")]
    assert len(runtime._made) == before + 1
