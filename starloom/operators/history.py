"""Version history: keep the newest version per key, rebuild validity ranges, impute order dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_to_int, int_to_date
from starloom.operators.joins import lookup


def keep_latest(df: DataFrame, keys: Sequence[str], latest: str, tie_breakers: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest ``latest`` (NULL loses), ties broken by the smallest
    ``tie_breakers`` tuple in code-point order, then by the remaining columns.

    Written as a ``min`` over a struct rather than a window, so each task combines its rows before
    the shuffle: a key holding a large share of the rows costs one partial aggregate, not one task."""
    rest = [c for c in df.columns if c not in keys and c != latest and c not in tie_breakers]
    order = F.struct(
        F.col(latest).isNull().alias("__nulls_last"),
        (-F.unix_date(F.col(latest))).alias("__newest_first"),
        *[F.col(c) for c in tie_breakers],
        *[F.col(c) for c in rest],
        F.struct(*[F.col(c) for c in df.columns]).alias("__row"),
    )
    return (
        df.groupBy(*[F.col(k) for k in keys])
        .agg(F.min(order).alias("__best"))
        .select(*[F.col(f"__best.__row.{c}").alias(c) for c in df.columns])
    )


def close_validity(df: DataFrame, key: str, start: str, end: str, tie_breaker: str) -> DataFrame:
    """Rebuild each version's ``end``: the next version's ``start`` minus one day, within ``key``,
    versions ordered by ``start`` (NULLs last) then ``tie_breaker``. The last version, a version
    whose successor has no start, and every version with a NULL key get NULL."""
    w = Window.partitionBy(key).orderBy(F.asc_nulls_last(start), F.asc_nulls_last(tie_breaker))
    nxt = F.lead(F.col(start)).over(w)
    return df.withColumn(end, F.when(F.col(key).isNotNull(), F.date_sub(nxt, 1)))


def impute_order_date(
    df: DataFrame,
    order: str,
    date: str,
    ship: str,
    source: str | None = None,
) -> DataFrame:
    """Repair a ``yyyymmdd`` order date that is not a real date, as ``date_from_order`` does with all lines of ``df``.
    Valid dates are kept, and valid lines never leave their partition. With ``source`` set, a column of that name says
    where each date came from: 'own', 'order', 'shipping' or 'none'."""
    d = int_to_date(F.col(date))
    valid = df.where(d.isNotNull())
    if source:
        valid = valid.withColumn(source, F.lit("own"))
    return valid.unionByName(date_from_order(df.where(d.isNull()), df, order, date, ship, source))


def date_from_order(undated: DataFrame, lines: DataFrame, order: str, date: str, ship: str, source: str | None = None) -> DataFrame:
    """Give ``undated`` lines the earliest valid order date among the ``lines`` of their order, else the order's earliest
    valid ship date minus one day, else NULL, written as a ``yyyymmdd`` integer. ``source`` as in ``impute_order_date``.

    Only orders that have an undated line are reduced (map-side combined) to their two candidate dates: those order
    numbers are usually few, so Spark can broadcast them to filter all lines, and the dates are joined back to the
    undated lines only. Of ``lines`` no more than order number, order date and ship date is read."""
    undated_orders = undated.select(F.col(order).alias("__bo")).where(F.col("__bo").isNotNull()).distinct()
    lines_of_undated = lines.join(undated_orders, lines[order] == undated_orders["__bo"], "left_semi")
    per_order = lines_of_undated.groupBy(F.col(order).alias("__ord")).agg(
        F.min(int_to_date(F.col(date))).alias("__order_min"), F.min(int_to_date(F.col(ship))).alias("__ship_min")
    )
    joined = lookup(undated, per_order, [order], ["__ord"], how="left")
    from_ship = F.date_sub(F.col("__ship_min"), 1)
    repaired = F.coalesce(F.col("__order_min"), from_ship)
    cols = [date_to_int(repaired).alias(c) if c == date else F.col(c) for c in undated.columns]
    if source:
        cols.append(
            F.when(F.col("__order_min").isNotNull(), F.lit("order"))
            .when(from_ship.isNotNull(), F.lit("shipping"))
            .otherwise(F.lit("none"))
            .alias(source)
        )
    return joined.select(*cols)
