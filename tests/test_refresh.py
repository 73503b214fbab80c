"""Load-by-load refresh of the sales fact, compared with a full refresh over all lines received."""

import datetime as dt

import pytest

from starloom.plans import cleaning, refresh, star
from starloom.schemas import CRM_SALES_DETAILS, ORDER_DATE_FIXES
from tests.helpers import assert_same_rows, spark_rows


def _line(order, product, date, ship=20240120, amount=10):
    return (order, product, 1, date, ship, 20240130, amount, 1, amount)


# Made-up sales: order A has no date until the first load brings one, B gets more lines, the second load is all new.
EXTRACT = [_line("A", "p", 0, 20240620), _line("A", "q", 0, 20240620), _line("B", "p", 20240105), _line("B", "p", 20240105), _line("U", "none", 20240105)]
LOADS = {3: [_line("A", "q", 20240110), _line("B", "p", 0), _line("C", "p", 17)], 5: [_line("D", "q", 20240107, amount=None)], 9: []}


@pytest.fixture
def tables(spark):
    customers = spark.createDataFrame([(7, 1)], "customer_key bigint, customer_id bigint")
    day = dt.date(2024, 3, 1)
    products = spark.createDataFrame(
        [(1, "p", None, day - dt.timedelta(1)), (2, "p", day, None), (3, "q", None, None)],
        "product_key bigint, product_number string, start_date date, end_date date")
    frame = lambda rows: spark.createDataFrame(rows, CRM_SALES_DETAILS.schema.simpleString().removeprefix("struct<").removesuffix(">").replace("decimal(10,2)", "int")).selectExpr(
        *[f"cast({c.name} as {c.dtype.simpleString()}) {c.name}" for c in CRM_SALES_DETAILS.columns])
    return frame, spark.createDataFrame([], ORDER_DATE_FIXES.schema), customers, products


def _whole(frame, fixes, customers, products, rows):
    return star.fact_lines(cleaning.clean_sales_repaired(frame(rows), fixes), customers, products)


def test_every_load_leaves_the_fact_of_a_full_refresh(spark, tmp_path, tables):
    frame, fixes, customers, products = tables
    root, received = str(tmp_path), list(EXTRACT)
    assert refresh.apply_load(spark, root, None, frame(EXTRACT), fixes, customers, products)
    keys = {r["sales_key"] for r in refresh.read_fact(spark, root).collect()}
    for load_seq, rows in LOADS.items():
        assert refresh.apply_load(spark, root, load_seq, frame(rows), fixes, customers, products)
        received += rows
        fact = refresh.read_fact(spark, root)
        expected = _whole(frame, fixes, customers, products, received)
        assert_same_rows(spark_rows(fact.select(*expected.columns)), spark_rows(expected))
        now = [r["sales_key"] for r in fact.collect()]
        assert len(now) == len(set(now)) and keys <= set(now)
        keys = set(now)
    done = [(r["load_seq"], r["lines"], r["rows_added"], r["rows_changed"], r["fact_rows"], r["revenue"]) for r in refresh.applied_loads(spark, root)]
    assert done == [(None, 5, 4, 0, 4, 40), (3, 3, 3, 2, 7, 70), (5, 1, 1, 0, 8, 70), (9, 0, 0, 0, 8, 70)]


def test_a_stopped_or_repeated_load_changes_nothing(spark, tmp_path, tables, monkeypatch):
    frame, fixes, customers, products = tables
    root = str(tmp_path)
    refresh.apply_load(spark, root, None, frame(EXTRACT), fixes, customers, products)
    before = sorted(refresh.read_fact(spark, root).collect())

    def stopped(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "commit_versions", stopped)
        with pytest.raises(RuntimeError):
            refresh.apply_load(spark, root, 3, frame(LOADS[3]), fixes, customers, products)
    assert sorted(refresh.read_fact(spark, root).collect()) == before
    assert refresh.apply_load(spark, root, 3, frame(LOADS[3]), fixes, customers, products)
    after = sorted(refresh.read_fact(spark, root).collect(), key=str)
    assert not refresh.apply_load(spark, root, 3, frame(LOADS[3]), fixes, customers, products)
    assert sorted(refresh.read_fact(spark, root).collect(), key=str) == after


@pytest.mark.parametrize("load_seq", [3, 5])
def test_a_withdrawn_load_leaves_the_fact_that_never_saw_it(spark, tmp_path, tables, load_seq):
    frame, fixes, customers, products = tables
    root = str(tmp_path)
    # A made-up load 11 brings an equal line and, for order A, the date that load 3 brought too.
    loads = LOADS | {11: [_line("A", "p", 20240110), _line("D", "q", 20240107, amount=None)]}
    for number, rows in [(None, EXTRACT), *loads.items()]:
        refresh.apply_load(spark, root, number, frame(rows), fixes, customers, products)
    keys = {r["sales_key"] for r in refresh.read_fact(spark, root).collect()}
    assert not refresh.withdraw_load(spark, root, 4, customers, products)
    assert refresh.withdraw_load(spark, root, load_seq, customers, products)
    assert not refresh.withdraw_load(spark, root, load_seq, customers, products)

    def compare(received):
        expected = _whole(frame, fixes, customers, products, received)
        fact = refresh.read_fact(spark, root)
        assert_same_rows(spark_rows(fact.select(*expected.columns)), spark_rows(expected))
        now = [r["sales_key"] for r in fact.collect()]
        last = refresh.applied_loads(spark, root)[-1]
        assert len(set(now)) == len(now) == last["fact_rows"]
        assert last["revenue"] == sum(r["sales_amount"] or 0 for r in fact.collect())
        return set(now)

    others = [line for number, rows in loads.items() if number != load_seq for line in rows]
    assert compare(EXTRACT + others) <= keys
    corrected = [_line("A", "q", 20240105), _line("E", "q", 20240107)]
    assert refresh.apply_load(spark, root, load_seq, frame(corrected), fixes, customers, products)
    compare(EXTRACT + others + corrected)


def test_dates_that_only_a_withdrawn_load_knew_are_determined_anew(spark, tmp_path, tables):
    frame, fixes, customers, products = tables
    root = str(tmp_path)
    for number, rows in [(None, EXTRACT), *LOADS.items()]:
        refresh.apply_load(spark, root, number, frame(rows), fixes, customers, products)
    dates = lambda: {r["order_date"] for r in refresh.read_fact(spark, root).where("order_number = 'A'").collect()}
    assert dates() == {dt.date(2024, 1, 10)}
    refresh.withdraw_load(spark, root, 3, customers, products)
    assert dates() == {dt.date(2024, 6, 19)}


def test_a_load_takes_from_earlier_lines_only_what_dates_depend_on(spark, tmp_path, tables):
    frame, fixes, customers, products = tables
    root = str(tmp_path)
    refresh.apply_load(spark, root, None, frame(EXTRACT), fixes, customers, products)
    loads = refresh.applied_loads(spark, root)
    needed = lambda *rows: sorted((r["sls_ord_num"], r["sls_order_dt"], r["sls_prd_key"]) for r in refresh._lines_of_same_orders(spark, loads, frame(rows)).collect())
    assert needed(_line("B", "q", 20240107), _line("U", "p", 20240107)) == []
    assert needed(_line("B", "q", 0)) == [("B", 20240105, None)] * 2
    assert needed(_line("A", "q", 20240107)) == [("A", 0, "p"), ("A", 0, "q")]
