"""Cleaning jobs: raw extract -> cleaned (transformation) table.

Each job is a pure DataFrame function. Empty strings count as NULL from the start, and every job
ends with the loader's pass (strip every string column, then empty -> NULL), whose effect on values
is part of the result: a code such as ' M' is stripped only after decoding and stays 'M'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import runtime
from starloom.functions.dates import null_if_future
from starloom.functions.numbers import floor_at_zero, magnitude, unit_price
from starloom.functions.text import (
    decode,
    fill_default,
    key_prefix,
    key_rest,
    key_suffix,
    replace_text,
    strip,
)
from starloom.operators.frames import drop_incomplete, load_pass, nulls_from_empty, patch_values
from starloom.operators.history import close_validity, impute_order_date, keep_latest
from starloom.schemas import (
    COUNTRY_CODES,
    GENDER_CODES,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    PRODUCT_LINE_DEFAULT,
)

# Columns that break ties between customer versions created on the same day, in priority order.
CUSTOMER_TIE_BREAKERS = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def complete_customers(raw: DataFrame) -> DataFrame:
    """CRM customer rows with no missing value (empty strings counted as missing)."""
    return drop_incomplete(nulls_from_empty(raw))


def clean_customers(raw: DataFrame) -> DataFrame:
    """Drop incomplete rows, keep each id's newest complete version, strip names, decode codes."""
    return clean_customer_values(keep_latest(complete_customers(raw), ["cst_id"], "cst_create_date", CUSTOMER_TIE_BREAKERS))


def clean_customer_values(rows: DataFrame) -> DataFrame:
    """Strip names and decode codes of customer rows, whichever versions they are."""
    return load_pass(
        rows.select(
            "cst_id",
            "cst_key",
            strip("cst_firstname").alias("cst_firstname"),
            strip("cst_lastname").alias("cst_lastname"),
            decode("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
            decode("cst_gndr", GENDER_CODES).alias("cst_gndr"),
            "cst_create_date",
        )
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Floor costs, decode lines, split the key into category id and product number, and rebuild
    each version's end date from the next version's start."""
    df = nulls_from_empty(raw)
    shaped = df.select(
        "prd_id",
        key_rest("prd_key").alias("prd_key"),
        replace_text(key_prefix("prd_key"), "-", "_").alias("prd_subcategory"),
        "prd_nm",
        floor_at_zero("prd_cost").cast("decimal(10,2)").alias("prd_cost"),
        fill_default(decode(strip("prd_line"), PRODUCT_LINE_CODES), PRODUCT_LINE_DEFAULT).alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
    )
    return load_pass(close_validity(shaped, "prd_key", "prd_start_dt", "prd_end_dt", "prd_id"))


SALES_COLUMNS = ("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                 "sls_sales", "sls_quantity", "sls_price")


def _sales_amounts(df: DataFrame) -> DataFrame:
    sales = magnitude("sls_sales")
    qty = magnitude("sls_quantity")
    extra = [c for c in df.columns if c not in SALES_COLUMNS]
    return df.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_order_dt",
        "sls_ship_dt",
        "sls_due_dt",
        sales.alias("sls_sales"),
        qty.alias("sls_quantity"),
        unit_price(sales, qty).alias("sls_price"),
        *extra,
    )


def clean_sales(raw: DataFrame, fixes: DataFrame, fixed_flag: str | None = None) -> DataFrame:
    """Apply the listed order-date corrections, make amounts positive and recompute the unit price.
    No line is dropped and dates stay ``yyyymmdd`` integers.

    Columns beyond the sales layout pass through unchanged (audits carry raw values this way), and
    ``fixed_flag`` names an optional boolean column telling whether a correction was applied."""
    patched = patch_values(
        nulls_from_empty(raw), "sls_ord_num", "sls_order_dt",
        nulls_from_empty(fixes), "sls_ord_num", "sls_order_dt", flag=fixed_flag,
    )
    return load_pass(_sales_amounts(patched))


def clean_sales_repaired(raw: DataFrame, fixes: DataFrame, source: str | None = None,
                         fixed_flag: str | None = None, write_first: bool = True) -> DataFrame:
    """``clean_sales``, then order dates that are not real dates are imputed from the order's other
    lines, else from its shipping date minus one day. ``source`` names an optional column saying
    where each order date came from ('own', 'order', 'shipping' or 'none').

    The cleaned lines are written once to the shared work folder before the repair, which reads
    them several times (to find broken orders, to reduce those orders, to pass valid lines on). Without
    ``write_first`` they are cleaned at each reading instead: best if the result itself is written at once."""
    cleaned = clean_sales(raw, fixes, fixed_flag)
    if write_first:
        cleaned = runtime.materialize(cleaned, "clean_sales")
    return impute_order_date(cleaned, "sls_ord_num", "sls_order_dt", "sls_ship_dt", source)


def demographics_id(c, strip_id: bool = False):
    """An ERP demographics id cut to its last five characters (stripped first with ``strip_id``)."""
    c = F.col(c) if isinstance(c, str) else c
    return key_suffix(strip(c) if strip_id else c)


def location_id(c):
    """An ERP location id, stripped, then cut to its last five characters."""
    c = F.col(c) if isinstance(c, str) else c
    return key_suffix(strip(c))


def clean_demographics(raw: DataFrame, as_of: dt.date | str | None = None, strip_id: bool = False) -> DataFrame:
    """Shorten ids to their last five characters, decode gender, and null birth dates after
    ``as_of`` (default today). ``strip_id`` strips the id before shortening it."""
    df = nulls_from_empty(raw)
    return load_pass(
        df.select(
            demographics_id("cid", strip_id).alias("cid"),
            null_if_future("bdate", as_of).alias("bdate"),
            decode(strip("gen"), GENDER_CODES).alias("gen"),
        )
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Strip and shorten ids to five characters; unify country codes and aliases."""
    df = nulls_from_empty(raw)
    return load_pass(
        df.select(
            location_id("cid").alias("cid"),
            decode(strip("cntry"), COUNTRY_CODES).alias("cntry"),
        )
    )


def clean_categories(raw: DataFrame) -> DataFrame:
    """Only the load pass: values are stripped and blanks become NULL."""
    return load_pass(nulls_from_empty(raw))
