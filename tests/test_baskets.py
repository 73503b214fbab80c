"""Products bought together and the revenue forecast, on made-up sales."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from starloom.plans import baskets
from starloom.plans.baskets import bought_together, forecast_revenue, predict_year


@pytest.mark.parametrize("block", [500, 4])
def test_companions_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(baskets, "BLOCK", block)
    draw = random.Random(5)
    lines = [(f"o{draw.randint(0, 60)}", f"p{draw.randint(0, 14)}") for _ in range(250)] + [("large", f"p{i}") for i in range(40)] + [("alone", "single")]
    held = defaultdict(set)
    for order, product in lines:
        held[order].add(product)
    orders = Counter(p for products in held.values() for p in products)
    together = Counter((a, b) for products in held.values() for a in products for b in products if a != b)
    expected = []
    for a in orders:
        best = sorted((-n, b) for (x, b), n in together.items() if x == a)[:5]
        expected += [(a, rank, b, -n, -n / orders[a], -n / orders[a] / (orders[b] / len(held))) for rank, (n, b) in enumerate(best, 1)]
    found = sorted(bought_together(spark.createDataFrame(lines, "order_number string, product_number string")).collect())
    assert [tuple(r)[:4] for r in found] == [r[:4] for r in sorted(expected)]
    assert [x for r in found for x in r[4:]] == pytest.approx([x for r in sorted(expected) for x in r[4:]])


def _monthly(spark, until):
    draw = random.Random(6)
    rows = [(category, dt.date(year, month, 1), round(level * 1.1 ** (year - 2020) * (1 + month / 12) * draw.uniform(0.7, 1.3)))
            for year in range(2020, 2025) for category, level in (("a", 1000), (None, 400)) for month in range(1, 13)]
    rows.append(("new", dt.date(2024, 5, 1), 50))
    return spark.createDataFrame([r for r in rows if r[1].year < until], "category string, month date, revenue int").selectExpr(
        "category", "month", "cast(revenue as decimal(20,2)) revenue")


def test_forecast_beats_repetition_and_never_sees_its_year(spark):
    rows = forecast_revenue(_monthly(spark, 2025), 2024).collect()
    assert len(rows) == 48 and {r["category"] for r in rows} == {"a", None}
    proof = [r for r in rows if r["month"].year == 2024]
    repeated = {(r["category"], r["month"]): r["repeated"] for r in predict_year(_monthly(spark, 2025), 2024).collect()}
    error = sum(abs(r["forecast"] - float(r["actual"])) for r in proof)
    assert error <= sum(abs(repeated[r["category"], r["month"]] - float(r["actual"])) for r in proof)
    assert all(r["actual"] is None and r["forecast"] > 0 for r in rows if r["month"].year == 2025)
    blind = {(r["category"], r["month"]): r["forecast"] for r in forecast_revenue(_monthly(spark, 2024), 2024).collect()}
    assert all(blind[r["category"], r["month"]] == r["forecast"] for r in proof)


def test_forecast_without_history(spark):
    assert forecast_revenue(_monthly(spark, 2020), 2024).count() == 0
