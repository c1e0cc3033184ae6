"""Number parsing for raw exports and uploaded sheets, and KPI deltas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mostrador.functions.text import trim_ws

# Plain decimal: optional sign, digits, optional point and fraction.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Sheet number: a plain decimal with an optional exponent.
_SHEET_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Wide intermediate decimal used while parsing, before sums are narrowed.
PARSE_DECIMAL = T.DecimalType(38, 14)
SHEET_DECIMAL = T.DecimalType(38, 19)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_plain_decimal(c: Column | str) -> Column:
    """Trimmed text read as a plain decimal; anything else (empty, NULL,
    separators, currency signs, words) is 0."""
    t = trim_ws(_c(c))
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast(PARSE_DECIMAL)).otherwise(
        F.lit(0).cast(PARSE_DECIMAL)
    )


def _blank(t: Column) -> Column:
    return t.isNull() | (t == "") | (F.lower(t) == "nan")


def sheet_number(c: Column | str) -> Column:
    """Sheet cell as a number cut after 19 decimal places; empty cells and
    'NaN' are 0, text that is not a number is NULL."""
    t = trim_ws(_c(c))
    cut = F.when(t.rlike("[eE]"), t).otherwise(F.regexp_extract(t, r"^[+-]?[0-9]*(\.[0-9]{0,19})?", 0))
    parsed = F.when(t.rlike(_SHEET_NUMBER), cut.try_cast(SHEET_DECIMAL))
    return F.when(_blank(t), F.lit(0).cast(SHEET_DECIMAL)).otherwise(parsed)


def sheet_double(c: Column | str) -> Column:
    """Sheet cell as a floating-point number; NULL unless it is a number."""
    t = trim_ws(_c(c))
    return F.when(t.rlike(_SHEET_NUMBER), t.try_cast("double"))


def sheet_decimal(c: Column | str, scale: int = 2, precision: int = 18) -> Column:
    """Sheet cell as a decimal rounded half to even to ``scale`` places.

    Empty cells and 'NaN' are 0.  Text that is not a number (exponent
    allowed), or a number too large for ``decimal(precision, scale)``, is
    NULL.
    """
    t = trim_ws(_c(c))
    value = sheet_number(c)
    # Digits after the cut decide a tie away from zero.
    last = F.lit("0.0000000000000000001").cast(SHEET_DECIMAL)
    beyond = t.rlike(r"^[^eE]*\.[0-9]{19}0*[1-9][0-9]*$")
    value = F.when(beyond, (value + F.when(t.startswith("-"), -last).otherwise(last)).cast(SHEET_DECIMAL)).otherwise(value)
    return F.bround(value, scale).try_cast(T.DecimalType(precision, scale))


def sheet_decimal_is_valid(c: Column | str, scale: int = 2, precision: int = 18) -> Column:
    """True when a sheet cell is empty, 'NaN' or a number that fits
    ``decimal(precision, scale)``."""
    return sheet_decimal(c, scale, precision).isNotNull()


def period_delta(current: Column | str, previous: Column | str) -> tuple[Column, Column]:
    """Percentage change and its kind for a KPI card.

    ``(current - previous) / previous * 100``; kind is 'pos' when that is at
    least 0 and 'neg' otherwise.  When ``previous <= 0`` the change is NULL and
    the kind 'neutral'.
    """
    cur = _c(current).cast("double")
    prev = _c(previous).cast("double")
    pct = F.when(prev > 0, (cur - prev) / prev * F.lit(100.0))
    kind = (
        F.when(prev.isNull() | (prev <= 0), F.lit("neutral"))
        .when(pct >= 0, F.lit("pos"))
        .otherwise(F.lit("neg"))
    )
    return pct, kind
