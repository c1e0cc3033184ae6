"""Daily totals, weekly totals and gap-free period series.

Flows (revenue, units, expenses, ad spend) are summed over time; a bank
snapshot is a balance, summed across accounts but never over time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.dates import period_end, week_end
from mostrador.schemas import AD_CHANNELS, BANK_ACCOUNTS, MONEY, PRODUCTS


def row_total(columns: list[str]) -> Column:
    """Sum of measure columns across a row, NULL counted as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in columns])


def _daily(df: DataFrame, columns: list[str], name: str, dtype=MONEY) -> DataFrame:
    return df.groupBy("store_id", "date").agg(F.sum(row_total(columns)).cast(dtype).alias(name))


def sales_daily_totals(daily_revenue: DataFrame) -> DataFrame:
    """Revenue per store and date over all products and markets."""
    return _daily(daily_revenue, PRODUCTS, "sales_total")


def units_daily_totals(daily_units: DataFrame) -> DataFrame:
    """Units per store and date over all products and markets."""
    return _daily(daily_units, PRODUCTS, "units_total", "long")


def expenses_daily_totals(expense_entries: DataFrame) -> DataFrame:
    """Expenses per store and date over all concepts, planned dates included."""
    return _daily(expense_entries, ["total"], "expenses_total")


def bank_totals(bank_snapshots: DataFrame) -> DataFrame:
    """Balance per store and snapshot date across the seven accounts."""
    return _daily(bank_snapshots, BANK_ACCOUNTS, "banks_total")


def ad_spend_totals(ad_spend: DataFrame) -> DataFrame:
    """Ad spend per store and date across the seven channels."""
    return _daily(ad_spend, AD_CHANNELS, "acquisition_expense_total")


def sales_weekly_totals(daily_revenue: DataFrame) -> DataFrame:
    """Monday-to-Sunday revenue per store labelled by the Sunday; weeks
    without rows are absent."""
    return daily_revenue.groupBy("store_id", week_end("date").alias("week_end")).agg(
        F.sum(row_total(PRODUCTS)).cast(MONEY).alias("sales_total")
    )


def period_ends(first: Column, last: Column, freq: str) -> Column:
    """Array of every period end from ``first`` to ``last`` (both period ends).

    Monthly ends are generated from month starts and then moved to the
    month's last day, so a series starting on the 29th of February still
    yields every month end.
    """
    if freq == "daily":
        return F.sequence(first, last, F.expr("INTERVAL 1 DAY"))
    if freq == "weekly":
        return F.sequence(first, last, F.expr("INTERVAL 7 DAY"))
    if freq == "monthly":
        starts = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
        return F.transform(starts, lambda d: F.last_day(d))
    raise ValueError(f"unknown frequency {freq!r}; use daily, weekly or monthly")


def fill_periods(periods: DataFrame, keys: list[str], freq: str) -> DataFrame:
    """``periods`` (one row per key and period end ``ds``) with each row
    repeated for the missing periods up to the next row.  ``filled`` marks the
    repeats, whose flows count as 0 and whose balances carry forward."""
    following = F.lead("ds").over(Window.partitionBy(*keys).orderBy("ds"))
    rows = periods.withColumn("__until", F.coalesce(following, F.col("ds")))
    ends = F.filter(period_ends(F.col("ds"), F.col("__until"), freq), lambda d: (d == F.col("ds")) | (d < F.col("__until")))
    rows = rows.withColumn("__end", F.explode(ends))
    others = [c for c in periods.columns if c != "ds"]
    return rows.select(*others, F.col("__end").alias("ds"), (F.col("__end") != F.col("ds")).alias("filled"))


def resample_series(
    daily: DataFrame, value_col: str, freq: str, keys: list[str] | None = None, out_col: str = "y"
) -> DataFrame:
    """Gap-free series of period sums labelled by period end.

    ``daily`` holds ``(*keys, date, value_col)``.  Each key gets every period
    end from its first to its last labelled period; empty periods are 0.
    Sums over periods equal sums over days.
    """
    keys = keys or ["store_id"]
    per = daily.groupBy(*keys, period_end("date", freq).alias("ds")).agg(F.sum(value_col).alias("__v"))
    dtype = daily.schema[value_col].dataType
    value = F.when(~F.col("filled"), F.col("__v"))
    return fill_periods(per, keys, freq).select(*keys, "ds", F.coalesce(value, F.lit(0)).cast(dtype).alias(out_col))
