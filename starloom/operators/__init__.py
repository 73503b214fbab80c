"""DataFrame operators: each takes and returns a DataFrame and is built from Spark's own operators."""

from starloom.operators.checks import (
    CheckFailed,
    conform,
    foreign_key_violations,
    primary_key_violations,
    require_foreign_key,
    require_primary_key,
    require_unique,
)
from starloom.operators.frames import (
    drop_incomplete,
    drop_orphans,
    load_pass,
    nulls_from_empty,
    project,
)
from starloom.operators.history import close_validity, impute_order_date, keep_latest
from starloom.operators.joins import lookup
from starloom.operators.keys import surrogate_key
from starloom.operators.profile import column_profile, distinct_values, repeated_rows, union_all

__all__ = [
    "CheckFailed",
    "close_validity",
    "column_profile",
    "conform",
    "distinct_values",
    "drop_incomplete",
    "drop_orphans",
    "foreign_key_violations",
    "impute_order_date",
    "keep_latest",
    "load_pass",
    "lookup",
    "nulls_from_empty",
    "primary_key_violations",
    "project",
    "repeated_rows",
    "require_foreign_key",
    "require_primary_key",
    "require_unique",
    "surrogate_key",
    "union_all",
]
