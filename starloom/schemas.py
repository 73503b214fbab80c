"""Declared table layouts, code mappings and other constants of the warehouse.

Each table is described once by a ``TableSpec``: its columns in declared order, their Spark types and,
for text columns, the declared maximum length. Readers, writers and checks all take the spec.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Whitespace removed by the strip rule: every character for which Python's str.isspace() is true,
# that is Unicode White_Space plus the separators U+001C..U+001F. U+200B (zero-width space) is not
# whitespace and is kept.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Code mappings applied by the cleaning jobs. Values not listed pass through unchanged.
MARITAL_STATUS_CODES = {"M": "Married", "S": "Single"}
GENDER_CODES = {"M": "Male", "F": "Female"}
PRODUCT_LINE_CODES = {"R": "Road", "S": "Sport", "M": "Mountain", "T": "Touring"}
COUNTRY_CODES = {"US": "United States", "USA": "United States", "DE": "Germany"}
PRODUCT_LINE_DEFAULT = "Other"

# Order dates before every real sale; an undated sale is matched as if ordered on this day.
UNDATED_ORDER_DAY = _dt.date(1, 1, 1)

VARCHAR_50 = 50
VARCHAR_100 = 100

DEC = DecimalType(10, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: DataType
    max_length: int | None = None
    nullable: bool = True


@dataclass(frozen=True)
class TableSpec:
    """A table's declared layout: ordered columns, types, text lengths and key columns."""

    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, c.nullable) for c in self.columns])

    @property
    def string_schema(self) -> StructType:
        """All columns as strings, in declared order: how text extracts are parsed before conversion."""
        return StructType([StructField(c.name, StringType(), True) for c in self.columns])

    def ddl(self) -> str:
        parts = []
        for c in self.columns:
            t = f"VARCHAR({c.max_length})" if c.max_length else c.dtype.simpleString().upper()
            parts.append(f"`{c.name}` {t}")
        return ", ".join(parts)


def _s(name: str, n: int = VARCHAR_50) -> Column:
    return Column(name, StringType(), n)


def _c(name: str, dtype: DataType, nullable: bool = True) -> Column:
    return Column(name, dtype, None, nullable)


# Raw extracts as the warehouse receives them (ingestion layer).
CRM_CUST_INFO = TableSpec(
    "crm_cust_info",
    (
        _c("cst_id", LongType()),
        _s("cst_key"),
        _s("cst_firstname"),
        _s("cst_lastname"),
        _s("cst_marital_status"),
        _s("cst_gndr"),
        _c("cst_create_date", DateType()),
    ),
)
CRM_PRD_INFO = TableSpec(
    "crm_prd_info",
    (
        _c("prd_id", LongType()),
        _s("prd_key"),
        _s("prd_nm"),
        _c("prd_cost", IntegerType()),
        _s("prd_line"),
        _c("prd_start_dt", DateType()),
        _c("prd_end_dt", DateType()),
    ),
)
CRM_SALES_DETAILS = TableSpec(
    "crm_sales_details",
    (
        _s("sls_ord_num"),
        _s("sls_prd_key"),
        _c("sls_cust_id", LongType()),
        _c("sls_order_dt", IntegerType()),
        _c("sls_ship_dt", IntegerType()),
        _c("sls_due_dt", IntegerType()),
        _c("sls_sales", DEC),
        _c("sls_quantity", IntegerType()),
        _c("sls_price", DEC),
    ),
)
ERP_CUST_AZ12 = TableSpec(
    "erp_cust_az12", (_s("cid"), _c("bdate", DateType()), _s("gen"))
)
ERP_LOC_A101 = TableSpec("erp_loc_a101", (_s("cid"), _s("cntry")))
ERP_PX_CAT_G1V2 = TableSpec(
    "erp_px_cat_g1v2", (_s("id"), _s("cat"), _s("subcat"), _s("maintenance"))
)
ORDER_DATE_FIXES = TableSpec(
    "order_date_fixes",
    (_s("sls_ord_num"), _c("sls_order_dt", IntegerType()), _s("reason", VARCHAR_100)),
)

RAW_TABLES: tuple[TableSpec, ...] = (
    CRM_CUST_INFO,
    CRM_PRD_INFO,
    CRM_SALES_DETAILS,
    ERP_CUST_AZ12,
    ERP_LOC_A101,
    ERP_PX_CAT_G1V2,
)
RAW_WITH_FIXES: tuple[TableSpec, ...] = RAW_TABLES + (ORDER_DATE_FIXES,)

# Cleaned tables (transformation layer). All keep their raw layout except products.
CLEAN_CUSTOMERS = TableSpec("crm_cust_info", CRM_CUST_INFO.columns, ("cst_id",))
CLEAN_PRODUCTS = TableSpec(
    "crm_prd_info",
    (
        _c("prd_id", LongType()),
        _s("prd_key"),
        _s("prd_subcategory"),
        _s("prd_nm"),
        _c("prd_cost", DEC),
        _s("prd_line"),
        _c("prd_start_dt", DateType()),
        _c("prd_end_dt", DateType()),
    ),
    ("prd_id",),
)
CLEAN_SALES = TableSpec("crm_sales_details", CRM_SALES_DETAILS.columns)
CLEAN_DEMOGRAPHICS = TableSpec("erp_cust_az12", ERP_CUST_AZ12.columns)
CLEAN_LOCATIONS = TableSpec("erp_loc_a101", ERP_LOC_A101.columns)
CLEAN_CATEGORIES = TableSpec("erp_px_cat_g1v2", ERP_PX_CAT_G1V2.columns, ("id",))

CLEAN_TABLES: tuple[TableSpec, ...] = (
    CLEAN_CUSTOMERS,
    CLEAN_PRODUCTS,
    CLEAN_SALES,
    CLEAN_DEMOGRAPHICS,
    CLEAN_LOCATIONS,
    CLEAN_CATEGORIES,
)

# Curated star schema.
DIM_CUSTOMERS = TableSpec(
    "dim_customers",
    (
        _c("customer_key", LongType(), False),
        _c("customer_id", LongType()),
        _s("customer_number"),
        _s("first_name"),
        _s("last_name"),
        _s("country"),
        _s("marital_status"),
        _s("gender"),
        _c("birthdate", DateType()),
        _c("create_date", DateType()),
    ),
    ("customer_key",),
)
DIM_PRODUCTS = TableSpec(
    "dim_products",
    (
        _c("product_key", LongType(), False),
        _s("product_number"),
        _s("product_name", VARCHAR_100),
        _s("category_id"),
        _s("category"),
        _s("subcategory"),
        _s("maintenance"),
        _c("cost", DEC),
        _s("product_line"),
        _c("start_date", DateType()),
        _c("end_date", DateType()),
    ),
    ("product_key",),
)
FACT_SALES = TableSpec(
    "fact_sales",
    (
        _c("sales_key", LongType(), False),
        _s("order_number"),
        _c("product_key", LongType()),
        _c("customer_key", LongType()),
        _c("order_date", DateType()),
        _c("shipping_date", DateType()),
        _c("due_date", DateType()),
        _c("sales_amount", DEC),
        _c("quantity", IntegerType()),
        _c("price", DEC),
    ),
    ("sales_key",),
)
CURATED_TABLES: tuple[TableSpec, ...] = (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)

# Foreign keys of the fact: (fact column, dimension table, dimension column).
FACT_FOREIGN_KEYS = (
    ("product_key", "dim_products", "product_key"),
    ("customer_key", "dim_customers", "customer_key"),
)

BOOLEAN = BooleanType()
