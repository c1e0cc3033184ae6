"""Calendar expressions: period labels, week anchors and date parsing.

Weeks run Monday to Sunday and are labelled by their Sunday.  ``weekday``
numbers Monday 0 to Sunday 6, so a date's Sunday is ``d + (6 - weekday(d))``
(``next_day(d, 'Sun')`` would move a Sunday a week on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mostrador.functions.text import trim_ws


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_end(d: Column | str) -> Column:
    """The Sunday that ends the Monday-to-Sunday week holding ``d``."""
    d = _c(d)
    return F.date_add(d, F.lit(6) - F.weekday(d))


def month_end(d: Column | str) -> Column:
    return F.last_day(_c(d))


def period_end(d: Column | str, freq: str) -> Column:
    """Label a date by its period end: itself, its week's Sunday or its month's last day."""
    if freq == "daily":
        return _c(d)
    if freq == "weekly":
        return week_end(d)
    if freq == "monthly":
        return month_end(d)
    raise ValueError(f"unknown frequency {freq!r}; use daily, weekly or monthly")


def sunday_on_or_before(d: Column | str) -> Column:
    """Latest Sunday on or before ``d`` (a Sunday maps to itself)."""
    d = _c(d)
    return F.date_sub(d, F.pmod(F.weekday(d) + 1, F.lit(7)))


def last_sunday_before(d: Column | str) -> Column:
    """Latest Sunday strictly before ``d``."""
    d = _c(d)
    return F.date_sub(d, F.weekday(d) + 1)


def first_ten_chars_date(c: Column | str) -> Column:
    """Business date as written: the ``yyyy-mm-dd`` prefix of a timestamp text,
    with no zone conversion."""
    return F.try_to_date(F.substring(_c(c), 1, 10), "yyyy-MM-dd")


def local_date_at_offset(c: Column | str, offset_hours: float) -> Column:
    """Date of a timestamp text's instant at a fixed UTC offset.

    The text must carry its own offset or ``Z``.  The arithmetic is on epoch
    seconds, so the result does not depend on the session time zone.
    """
    secs = F.unix_seconds(F.try_to_timestamp(_c(c)))
    shifted = secs + F.lit(int(round(offset_hours * 3600)))
    return F.date_from_unix_date(F.floor(shifted / F.lit(86400)).cast("int"))


def _ymd(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


# Day-first date: d/m/yyyy or d/m/yy, then an optional time that is ignored.
_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})(?:[ T].*)?$"
_DAY_FIRST_4 = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T].*)?$"
# ISO calendar date, year first.
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"


def day_first_date(c: Column | str, two_digit_years: bool = True) -> Column:
    """Parse a day-first date text, or an ISO ``yyyy-mm-dd`` one.

    Two-digit years are read as 20yy.  Any text after the date (a time) is
    ignored.  Impossible dates such as 31/02/2025 give NULL.
    """
    t = trim_ws(_c(c))
    pattern = _DAY_FIRST if two_digit_years else _DAY_FIRST_4
    y = F.regexp_extract(t, pattern, 3)
    year = F.when(F.length(y) == 2, F.concat(F.lit("20"), y)).otherwise(y)
    dmy = _ymd(year, F.regexp_extract(t, pattern, 2), F.regexp_extract(t, pattern, 1))
    iso = _ymd(F.regexp_extract(t, _ISO_DATE, 1), F.regexp_extract(t, _ISO_DATE, 2), F.regexp_extract(t, _ISO_DATE, 3))
    return (
        F.when(t.rlike(_ISO_DATE), iso)
        .when(t.rlike(pattern), dmy)
        .otherwise(F.lit(None).cast("date"))
    )


def sheet_date(c: Column | str) -> Column:
    """Date cell of an uploaded sheet: trimmed ``yyyy-mm-dd``, else day-first
    ``d/m/yyyy`` with any time ignored."""
    return day_first_date(c, two_digit_years=False)


def period_start(d: Column | str, grain: str, n_days: int | None = None, anchor: Column | str | None = None) -> Column:
    """Label a date by the start of its bucket: itself (``day``), its Monday
    (``week``), the first of its month (``month``) or its ``n_days`` bucket
    counted from ``anchor`` (``custom``; dates before the anchor fall in the
    first bucket)."""
    d = _c(d)
    if grain == "day":
        return d
    if grain == "week":
        return F.date_sub(d, F.weekday(d))
    if grain == "month":
        return F.trunc(d, "month").cast("date")
    if grain == "custom":
        if not n_days or n_days < 1 or anchor is None:
            raise ValueError("custom buckets need n_days >= 1 and an anchor")
        a = _c(anchor)
        k = F.greatest(F.floor(F.datediff(d, a) / F.lit(n_days)), F.lit(0)).cast("int")
        return F.date_add(a, k * F.lit(n_days))
    raise ValueError(f"unknown grain {grain!r}; use day, week, month or custom")


def span_days(grain: str, n_days: int | None = None) -> int:
    """Length in days of one bucket: 1, 7, 31 or ``n_days`` (at least 1)."""
    spans = {"day": 1, "week": 7, "month": 31}
    if grain == "custom":
        return max(int(n_days or 1), 1)
    if grain not in spans:
        raise ValueError(f"unknown grain {grain!r}")
    return spans[grain]


def lookback_start(last: Column | str, grain: str, n_days: int | None = None, past_spans: int = 4) -> Column:
    """First date of a report showing ``past_spans`` buckets up to ``last``."""
    return F.date_sub(_c(last), span_days(grain, n_days) * past_spans - 1)


def horizon_days(grain: str, periods: int, n_days: int | None = None) -> int:
    """Days of forecast needed to fill ``periods`` buckets."""
    return span_days(grain, n_days) * periods
