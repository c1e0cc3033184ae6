"""Return on ad spend: weekly revenue against weekly ad spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.numbers import period_delta
from mostrador.operators.totals import ad_spend_totals, resample_series, sales_weekly_totals
from mostrador.schemas import MONEY

ROAS_COLUMNS = ["store_id", "date", "sales_total", "acquisition_expense_total", "roas"]


def _combine(sales: DataFrame, spend: DataFrame, positive_only: bool) -> DataFrame:
    j = sales.join(spend, ["store_id", "date"], "full")
    s = F.coalesce(F.col("sales_total"), F.lit(0)).cast(MONEY)
    a = F.coalesce(F.col("acquisition_expense_total"), F.lit(0)).cast(MONEY)
    cond = a > 0 if positive_only else a != 0
    roas = F.when(cond, s.cast("double") / a.cast("double")).otherwise(F.lit(0.0))
    return j.select("store_id", "date", s.alias("sales_total"), a.alias("acquisition_expense_total"), roas.alias("roas"))


def roas_history(daily_revenue: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Weekly revenue (labelled by the Sunday) against ad spend entries on the
    exact same date; a missing side is 0 and ROAS is 0 when spend is 0."""
    sales = sales_weekly_totals(daily_revenue).withColumnRenamed("week_end", "date")
    return _combine(sales, ad_spend_totals(ad_spend), positive_only=False)


def roas_weekly_aligned(daily_revenue: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Both sides first bucketed into gap-free Sunday-ending weeks (each from
    its own first to last week), then matched; ROAS is 0 unless spend > 0."""
    from mostrador.operators.totals import sales_daily_totals

    sales = resample_series(sales_daily_totals(daily_revenue), "sales_total", "weekly", out_col="sales_total")
    spend = resample_series(
        ad_spend_totals(ad_spend), "acquisition_expense_total", "weekly", out_col="acquisition_expense_total"
    )
    return _combine(sales.withColumnRenamed("ds", "date"), spend.withColumnRenamed("ds", "date"), positive_only=True)


def roas_last_weeks(daily_revenue: DataFrame, ad_spend: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` latest weeks per store where revenue and spend were both
    positive (not necessarily consecutive)."""
    hist = roas_history(daily_revenue, ad_spend).filter(
        (F.col("sales_total") > 0) & (F.col("acquisition_expense_total") > 0)
    )
    w = Window.partitionBy("store_id").orderBy(F.desc("date"))
    return hist.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def roas_change(daily_revenue: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Latest valid weekly ROAS per store and the one before it (0 if none)."""
    last = roas_last_weeks(daily_revenue, ad_spend, n=2)
    agg = last.groupBy("store_id").agg(
        F.max_by(F.struct(*ROAS_COLUMNS[1:]), F.col("date")).alias("cur"),
        F.min_by(F.col("roas"), F.col("date")).alias("first_roas"),
        F.count("*").alias("n"),
    )
    prev = F.when(F.col("n") > 1, F.col("first_roas")).otherwise(F.lit(0.0))
    pct, kind = period_delta(F.col("cur.roas"), prev)
    return agg.select(
        "store_id",
        F.col("cur.date").alias("date"),
        F.col("cur.sales_total").alias("sales_total"),
        F.col("cur.acquisition_expense_total").alias("acquisition_expense_total"),
        F.col("cur.roas").alias("roas"),
        prev.alias("previous_roas"),
        pct.alias("delta_pct"),
        kind.alias("delta_kind"),
    )
