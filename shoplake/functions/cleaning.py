"""Column expressions that normalize the shop's dirty codes, money and text.

All of these are built-in Spark expressions (JVM-side, code-generated), except
:func:`fold_text`: Spark has no Unicode normalization function, so NFKC
folding runs as a vectorized pandas UDF.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode-aware white space at either end of a string.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Trim white space (tabs, newlines and Unicode spaces too) from both ends."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def lower_code(c: str | Column) -> Column:
    """A code such as a status or event type: trimmed and lower-cased."""
    return F.lower(strip(c))


def upper_code(c: str | Column) -> Column:
    """A code such as a currency or country: trimmed and upper-cased."""
    return F.upper(strip(c))


def empty_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def is_number(c: str | Column) -> Column:
    """True for a non-null, non-NaN double."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def number_or_null(c: str | Column) -> Column:
    """The value when it is a number, null for null and NaN."""
    c = col_of(c)
    return F.when(is_number(c), c)


def line_value(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price",
               discount: str | Column = "discount") -> Column:
    """Exact worth of a purchase line: quantity x unit_price x (1 - discount).

    Decimal arithmetic throughout; a null discount counts as no discount and a
    null unit price makes the value null.  The result is DECIMAL(38,5).
    """
    disc = F.coalesce(col_of(discount), F.lit(0).cast("decimal(4,3)"))
    value = col_of(quantity).cast("decimal(10,0)") * col_of(unit_price) * (F.lit(1) - disc)
    return value.cast("decimal(38,5)")


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two timestamps in whole microseconds."""
    return F.unix_micros(col_of(later).cast("timestamp")) - F.unix_micros(
        col_of(earlier).cast("timestamp"))


def as_utc_instant(c: str | Column) -> Column:
    """A zone-free timestamp read as UTC (the session zone is pinned to UTC)."""
    return col_of(c).cast("timestamp")


_SPACE_RUN = re.compile(r"\s+")


def _fold_one(text: str | None) -> str | None:
    if text is None:
        return None
    return _SPACE_RUN.sub(" ", unicodedata.normalize("NFKC", text).lower()).strip()


@F.pandas_udf(T.StringType())
def fold_text(texts: pd.Series) -> pd.Series:
    """NFKC form, lower case, white-space runs made one space, trimmed."""
    return texts.map(_fold_one, na_action="ignore")


def code_points(c: str | Column) -> Column:
    """Number of Unicode code points (Spark counts characters, not UTF-16 units)."""
    return F.char_length(col_of(c))
