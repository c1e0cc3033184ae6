"""Column expressions shared by the operators (all JVM-side built-ins)."""

from mostrador.functions.dates import (
    day_first_date,
    first_ten_chars_date,
    last_sunday_before,
    local_date_at_offset,
    month_end,
    period_end,
    sheet_date,
    sunday_on_or_before,
    week_end,
)
from mostrador.functions.numbers import (
    lenient_plain_decimal,
    period_delta,
    sheet_decimal,
    sheet_decimal_is_valid,
)
from mostrador.functions.text import fold_accents, normalize_lower, normalize_upper, trim_ws

__all__ = [
    "day_first_date",
    "first_ten_chars_date",
    "fold_accents",
    "last_sunday_before",
    "lenient_plain_decimal",
    "local_date_at_offset",
    "month_end",
    "normalize_lower",
    "normalize_upper",
    "period_delta",
    "period_end",
    "sheet_date",
    "sheet_decimal",
    "sheet_decimal_is_valid",
    "sunday_on_or_before",
    "trim_ws",
    "week_end",
]
