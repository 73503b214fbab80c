"""Text rules: stripping, key slicing and code decoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schemas import WHITESPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of every kind (``F.trim`` only removes ASCII spaces)."""
    c = _col(c)
    # Most values begin and end with a visible ASCII character. Seeing that is much cheaper than trimming.
    bare = F.left(c, F.lit(1)).between("!", "~") & F.right(c, F.lit(1)).between("!", "~")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def empty_to_null(c: Column | str) -> Column:
    """An empty string becomes NULL; everything else is kept."""
    return F.nullif(_col(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """Non-empty text made only of whitespace."""
    c = _col(c)
    return (F.length(c) > 0) & (strip(c) == F.lit(""))


def is_padded(c: Column | str) -> Column:
    """Text that is not blank but has whitespace at either end."""
    c = _col(c)
    s = strip(c)
    return (s != F.lit("")) & (F.length(s) < F.length(c))


def key_suffix(c: Column | str, n: int = 5) -> Column:
    """The last ``n`` characters; shorter values are unchanged."""
    return F.right(_col(c), F.lit(n))


def key_prefix(c: Column | str, n: int = 5) -> Column:
    """The first ``n`` characters."""
    return F.substring(_col(c), 1, n)


def key_rest(c: Column | str, skip: int = 6) -> Column:
    """Everything after the first ``skip`` characters; a shorter key becomes empty."""
    return F.substr(_col(c), F.lit(skip + 1))


def replace_text(c: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of ``old`` with ``new``, without regular expressions."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def decode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map whole values case-sensitively; values not in ``mapping`` (and NULL) pass through."""
    c = _col(c)
    out = None
    for code, label in mapping.items():
        out = (F.when(c == F.lit(code), F.lit(label)) if out is None
               else out.when(c == F.lit(code), F.lit(label)))
    return c if out is None else out.otherwise(c)


def fill_default(c: Column | str, value: str) -> Column:
    """NULL becomes ``value``."""
    return F.coalesce(_col(c), F.lit(value))
