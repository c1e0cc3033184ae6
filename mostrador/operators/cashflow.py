"""Cash flow: revenue, expenses and bank balances side by side, weekly
history with carried-forward balances, real balances, balance lookups,
custom bucketing and the balance projection.

A missing flow is 0; a missing balance is NULL (not 0) except in the plain
daily side-by-side view.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.dates import period_end, week_end
from mostrador.operators.totals import bank_totals, fill_periods, row_total
from mostrador.schemas import BANK_ACCOUNTS, MONEY, PRODUCTS


def daily_flows(daily_revenue: DataFrame, expense_entries: DataFrame, bank_snapshots: DataFrame) -> DataFrame:
    """Per store and date present in any of the three tables: revenue,
    expenses (0 when absent) and the bank balance (NULL without a snapshot).

    The three tables are stacked and summed in one aggregation instead of
    being aggregated and full-joined separately.
    """
    null = F.lit(None).cast(MONEY)
    s = daily_revenue.select("store_id", "date", row_total(PRODUCTS).cast(MONEY).alias("s"), null.alias("e"), null.alias("b"))
    e = expense_entries.select("store_id", "date", null.alias("s"), F.col("total").cast(MONEY).alias("e"), null.alias("b"))
    b = bank_snapshots.select("store_id", "date", null.alias("s"), null.alias("e"), row_total(BANK_ACCOUNTS).cast(MONEY).alias("b"))
    agg = s.unionByName(e).unionByName(b).groupBy("store_id", "date").agg(
        F.sum("s").alias("s"), F.sum("e").alias("e"), F.sum("b").alias("b")
    )
    return agg.select(
        "store_id",
        "date",
        F.coalesce(F.col("s"), F.lit(0)).cast(MONEY).alias("sales_total"),
        F.coalesce(F.col("e"), F.lit(0)).cast(MONEY).alias("expenses_total"),
        F.col("b").cast(MONEY).alias("banks_total"),
    )


def cashflow_base(daily_revenue: DataFrame, expense_entries: DataFrame, bank_snapshots: DataFrame) -> DataFrame:
    """Daily revenue, expenses and bank totals per store and date; every
    missing value is 0, the bank total on days without a snapshot included."""
    d = daily_flows(daily_revenue, expense_entries, bank_snapshots)
    return d.withColumn("banks_total", F.coalesce(F.col("banks_total"), F.lit(0)).cast(MONEY))


def cashflow_periods(daily_revenue: DataFrame, expense_entries: DataFrame, bank_snapshots: DataFrame, freq: str) -> DataFrame:
    """Cash-flow history per store and day, week or month (``ds``: the period's
    end), gap-free from the first to the last date of any table.

    Revenue and expenses are summed, 0 without rows.  ``banks_total`` is the
    balance of the period's latest snapshot, carried forward over periods
    without one (NULL before the first).  ``real_balance`` is that of the
    period's latest snapshot above 0 and is never carried forward.
    """
    d = daily_flows(daily_revenue, expense_entries, bank_snapshots)
    bank = F.col("banks_total")
    per = d.groupBy("store_id", period_end("date", freq).alias("ds")).agg(
        F.sum("sales_total").alias("s"),
        F.sum("expenses_total").alias("e"),
        F.max_by("banks_total", F.when(bank.isNotNull(), F.col("date"))).alias("b"),
        F.max_by("banks_total", F.when(bank > 0, F.col("date"))).alias("r"),
    )
    so_far = Window.partitionBy("store_id").orderBy("ds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per = per.withColumn("b", F.last("b", ignorenulls=True).over(so_far))
    sales, expenses = (F.when(F.col("filled"), F.lit(0)).otherwise(F.col(c)).cast(MONEY) for c in "se")
    return fill_periods(per, ["store_id"], freq).select(
        "store_id",
        "ds",
        sales.alias("sales_total"),
        expenses.alias("expenses_total"),
        (sales - expenses).cast(MONEY).alias("net_income"),
        F.col("b").cast(MONEY).alias("banks_total"),
        F.when(~F.col("filled"), F.col("r")).cast(MONEY).alias("real_balance"),
    )


def cashflow_history(daily_revenue: DataFrame, expense_entries: DataFrame, bank_snapshots: DataFrame) -> DataFrame:
    """Weekly cash-flow history per store, weeks labelled by the Sunday."""
    weekly = cashflow_periods(daily_revenue, expense_entries, bank_snapshots, "weekly")
    return weekly.select("store_id", "ds", "sales_total", "expenses_total", "banks_total", "net_income")


def real_balances(bank_snapshots: DataFrame) -> DataFrame:
    """Per store and week (ds = Sunday): the balance of the week's latest
    snapshot whose balance is above 0; weeks without one are absent."""
    b = bank_totals(bank_snapshots).filter(F.col("banks_total") > 0)
    return b.groupBy("store_id", week_end("date").alias("ds")).agg(
        F.max_by("banks_total", "date").cast(MONEY).alias("real_balance")
    )


def balance_change(cash_history: DataFrame) -> DataFrame:
    """Latest positive weekly balance per store, its week and the previous
    positive one (0 if none); carried-forward weeks count."""
    pos = cash_history.filter(F.col("banks_total") > 0)
    w = Window.partitionBy("store_id").orderBy(F.desc("ds"))
    top2 = pos.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= 2)
    agg = top2.groupBy("store_id").agg(
        F.max(F.when(F.col("__rn") == 1, F.col("ds"))).alias("latest_ds"),
        F.max(F.when(F.col("__rn") == 1, F.col("banks_total"))).alias("latest_balance"),
        F.max(F.when(F.col("__rn") == 2, F.col("banks_total"))).alias("prev"),
    )
    return agg.select(
        "store_id",
        "latest_ds",
        F.col("latest_balance").cast(MONEY).alias("latest_balance"),
        F.coalesce(F.col("prev"), F.lit(0)).cast(MONEY).alias("previous_balance"),
    )


def as_of(rows: DataFrame, targets: DataFrame, date: str) -> DataFrame:
    """Each target with the row of its store that holds for its ``date``, as the
    struct ``match``: the row on that day, else the earliest later one, else the
    latest one, else NULL.

    ``rows`` have ``store_id`` and ``ds``.  Rows and targets are stacked and read
    once from the last day to the first, so there may be any number of either.
    """
    known = rows.select("store_id", F.col("ds").alias("__at"), F.lit(0).alias("__asks"), F.struct(*[c for c in rows.columns if c != "store_id"]).alias("match"))
    asked = targets.select("store_id", F.col(date).alias("__at"), F.lit(1).alias("__asks"), F.struct(*targets.columns).alias("__target"))
    backwards = Window.partitionBy("store_id").orderBy(F.desc("__at"), "__asks")
    next_row = F.last("match", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last_row = F.first("match", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = known.unionByName(asked, allowMissingColumns=True).select("__asks", "__target", F.coalesce(next_row, last_row).alias("match"))
    return found.filter("__asks = 1").select("__target.*", "match")


def balance_at_date(rows: DataFrame, stores: DataFrame, targets: list[dt.date]) -> DataFrame:
    """The real balance of each of ``stores`` for each target date, by
    :func:`as_of`; 0 for a store without ``rows`` of
    ``(store_id, ds, real_balance)``."""
    asked = stores.select("store_id").distinct().select("store_id", F.explode(F.array(*[F.lit(t) for t in targets])).alias("target"))
    return as_of(rows.select("store_id", "ds", "real_balance"), asked, "target").select(
        "store_id", "target", F.col("match.ds").alias("matched_ds"), F.coalesce("match.real_balance", F.lit(0)).cast(MONEY).alias("value")
    )


def planned_expense_cover(expenses: DataFrame, projection: DataFrame) -> DataFrame:
    """Planned expenses with the projected balances for their dates.  A store is
    ``covered`` if even its lowest scenario stays at 0 or above, ``at_risk`` if
    only that one falls below, ``short`` if the middle one does, and ``unknown``
    without a projected balance."""
    balances = {"balance": "projected_bank_balance", "balance_min": "projected_bank_balance_min", "balance_max": "projected_bank_balance_max"}
    weeks = projection.filter("projected_bank_balance is not null").select("store_id", "ds", *[F.col(c).alias(name) for name, c in balances.items()])
    status = F.when(F.col("match").isNull(), "unknown").when(F.col("match.balance") < 0, "short").when(F.col("match.balance_min") < 0, "at_risk").otherwise("covered")
    values = [F.coalesce(f"match.{name}", F.lit(0.0)).alias(name) for name in balances]
    return as_of(weeks, expenses, "date").select("store_id", "date", "concept", "total", F.col("match.ds").alias("matched_ds"), *values, status.alias("status"))


def shortfall_warnings(projection: DataFrame, balances: DataFrame) -> DataFrame:
    """Per store and scenario, the lowest projected balance after the store's
    latest real one, the first week below 0 and the amount then missing at
    worst.  Stores without a real balance or a later projected week are absent."""
    anchor = balances.groupBy("store_id").agg(F.max("ds").alias("anchor_ds"), F.max_by("real_balance", "ds").alias("anchor_balance"))
    scenarios = {"base": "projected_bank_balance", "min": "projected_bank_balance_min", "max": "projected_bank_balance_max"}
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("scenario"), F.col(c).alias("balance")) for name, c in scenarios.items()]))
    weeks = projection.join(anchor, "store_id").filter("ds > anchor_ds").select("store_id", "anchor_ds", "anchor_balance", "ds", each)
    lowest = weeks.groupBy("store_id", "scenario", "anchor_ds", "anchor_balance").agg(
        F.max("ds").alias("last_ds"), F.min(F.struct("balance", "ds")).alias("lowest"), F.min(F.when(F.col("balance") < 0, F.col("ds"))).alias("shortfall_ds")
    )
    return lowest.select(
        "store_id", "scenario", "anchor_ds", F.col("anchor_balance").cast(MONEY).alias("anchor_balance"), "last_ds", F.col("lowest.ds").alias("lowest_ds"),
        F.col("lowest.balance").alias("lowest_balance"), "shortfall_ds", F.greatest(-F.col("lowest.balance"), F.lit(0.0)).alias("shortfall"),
    )


def rebucket_cashflow(
    daily: DataFrame, n_days: int, as_of: dt.date, future_buckets: int
) -> DataFrame:
    """Regroup daily cash-flow rows into N-day buckets from each store's first
    date.  Rows on or after ``as_of`` are future and bucketed apart from the
    past, so one bucket can appear twice.  Flows are summed, the balance is
    the latest non-NULL one; all past buckets and the first
    ``future_buckets`` future ones are kept."""
    if n_days < 1:
        raise ValueError("bucket size must be at least 1 day")
    out = rebucket(daily, "custom", as_of, future_buckets, n_days)
    return out.select("store_id", "is_future", "bucket_start", "sales_total", "expenses_total", "banks_total")


def cashflow_projection(forecast: DataFrame, cash_history: DataFrame, balances: DataFrame) -> DataFrame:
    """Base, min and max bank balance projected from a revenue forecast.

    ``forecast`` rows ``(store_id, ds, yhat, yhat_lower, yhat_upper)`` are the
    output rows.  Expenses are looked up in ``cash_history`` (0 when absent)
    and are the same in every scenario.  The anchor is the store's newest
    real balance: up to its week the balances equal that week's real balance
    (or NULL); after it each is the anchor plus the scenario's running net
    income over the output rows after the anchor.  No real balance gives
    NULL balances.
    """
    exp = cash_history.select("store_id", "ds", F.col("expenses_total").alias("__exp"))
    anchor = balances.groupBy("store_id").agg(
        F.max_by(F.struct(F.col("ds").alias("a_ds"), F.col("real_balance").alias("a_bal")), "ds").alias("__a")
    )
    j = (
        forecast.join(exp, ["store_id", "ds"], "left")
        .join(balances, ["store_id", "ds"], "left")
        .join(anchor, "store_id", "left")
    )
    w = Window.partitionBy("store_id").orderBy("ds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expenses = F.coalesce(F.col("__exp"), F.lit(0)).cast(MONEY)
    cols = {
        "": F.col("yhat"),
        "_min": F.col("yhat_lower"),
        "_max": F.col("yhat_upper"),
    }
    after = F.col("ds") > F.col("__a.a_ds")
    out = [
        "store_id",
        "ds",
        F.col("yhat").cast("double").alias("projected_sales"),
        F.col("yhat_lower").cast("double").alias("projected_sales_min"),
        F.col("yhat_upper").cast("double").alias("projected_sales_max"),
        expenses.alias("projected_expenses"),
    ]
    for suffix, sales in cols.items():
        out.append((sales.cast("double") - expenses.cast("double")).alias(f"projected_net_income{suffix}"))
    for suffix, sales in cols.items():
        net = sales.cast("double") - expenses.cast("double")
        running = F.sum(F.when(after, net).otherwise(F.lit(0.0))).over(w)
        bal = (
            F.when(F.col("__a").isNull(), F.lit(None).cast("double"))
            .when(~after, F.col("real_balance").cast("double"))
            .otherwise(F.col("__a.a_bal").cast("double") + running)
        )
        out.append(bal.alias(f"projected_bank_balance{suffix}"))
    out.append(F.col("real_balance").cast(MONEY).alias("real_balance"))
    return j.select(*out)


def next_forecast_value(forecast: DataFrame) -> DataFrame:
    """Per store: yhat of the earliest row with no actual, else the latest
    non-NULL yhat, else 0."""
    agg = forecast.groupBy("store_id").agg(
        F.min_by(F.struct("ds", "yhat"), F.when(F.col("real").isNull(), F.col("ds"))).alias("__next"),
        F.max_by(F.struct("ds", "yhat"), F.when(F.col("yhat").isNotNull(), F.col("ds"))).alias("__last"),
    )
    pick = F.coalesce(F.col("__next"), F.col("__last"))
    return agg.select(
        "store_id",
        pick["ds"].alias("ds"),
        F.coalesce(pick["yhat"], F.lit(0.0)).cast("double").alias("value"),
    )


def missing_week_entries(latest: DataFrame, as_of: dt.date) -> DataFrame:
    """Dates still to be entered: latest + 7, + 14, ... up to the last Sunday
    strictly before ``as_of``.  ``latest`` holds ``(store_id, table_name,
    latest)``."""
    from mostrador.functions.dates import last_sunday_before

    sunday = last_sunday_before(F.lit(as_of))
    first = F.date_add("latest", 7)
    seq = F.when(first <= sunday, F.sequence(first, sunday, F.expr("INTERVAL 7 DAY"))).otherwise(
        F.array().cast("array<date>")
    )
    return latest.select("store_id", "table_name", F.explode(seq).alias("due_date"))


def latest_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """Newest date per store in each named table."""
    out = None
    for name, df in tables.items():
        part = df.groupBy("store_id").agg(F.max("date").alias("latest")).select(
            "store_id", F.lit(name).alias("table_name"), "latest"
        )
        out = part if out is None else out.unionByName(part)
    return out


__all__ = [
    "as_of",
    "balance_at_date",
    "planned_expense_cover",
    "balance_change",
    "cashflow_base",
    "cashflow_history",
    "cashflow_periods",
    "cashflow_projection",
    "daily_flows",
    "latest_dates",
    "missing_week_entries",
    "next_forecast_value",
    "real_balances",
    "rebucket_cashflow",
]


def clean_cashflow(history: DataFrame) -> DataFrame:
    """Cash-flow rows ready for projection: rows without a date are dropped,
    missing flows are 0, a missing balance stays NULL, and net income is
    revenue minus expenses."""
    date_col = "ds" if "ds" in history.columns else "date"
    sales = F.coalesce(F.col("sales_total"), F.lit(0)).cast(MONEY)
    exp = F.coalesce(F.col("expenses_total"), F.lit(0)).cast(MONEY)
    return history.filter(F.col(date_col).isNotNull()).select(
        *[c for c in history.columns if c not in ("sales_total", "expenses_total", "banks_total", "net_income")],
        sales.alias("sales_total"),
        exp.alias("expenses_total"),
        F.col("banks_total").cast(MONEY).alias("banks_total"),
        (sales - exp).cast(MONEY).alias("net_income"),
    )


def rebucket(daily: DataFrame, grain: str, as_of: dt.date, future_buckets: int, n_days: int | None = None,
             flows: tuple[str, ...] = ("sales_total", "expenses_total"), balances: tuple[str, ...] = ("banks_total",)) -> DataFrame:
    """Regroup dated rows by day, Monday week, month or N days from each
    key's first date; past (before ``as_of``) and future rows are bucketed
    apart.  Flows are summed, balances keep their latest non-NULL value; all
    past buckets and the first ``future_buckets`` future ones are kept."""
    from mostrador.functions.dates import period_start

    anchor = F.min("date").over(Window.partitionBy("store_id"))
    d = daily.withColumn("__anchor", anchor)
    d = d.withColumn("is_future", F.col("date") >= F.lit(as_of)).withColumn(
        "bucket_start", period_start("date", grain, n_days, "__anchor")
    )
    aggs = [F.sum(c).cast(MONEY).alias(c) for c in flows] + [
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("date"))).cast(MONEY).alias(c) for c in balances
    ]
    b = d.groupBy("store_id", "is_future", "bucket_start").agg(*aggs)
    w = Window.partitionBy("store_id", "is_future").orderBy("bucket_start")
    return b.withColumn("__rn", F.row_number().over(w)).filter(~F.col("is_future") | (F.col("__rn") <= future_buckets)).drop("__rn")


def scenario_view(rows: DataFrame, detail: bool = False, keys: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """Present a forecast as ``date, forecast, min, max, real``, or a
    projection as its cash-flow detail (sales, expenses, net income and bank
    balance per scenario, and the real balance)."""
    if not detail:
        return rows.select(
            *keys,
            F.col("ds").alias("date"),
            F.col("yhat").alias("forecast"),
            F.col("yhat_lower").alias("min"),
            F.col("yhat_upper").alias("max"),
            "real",
        )
    return rows.select(
        *keys,
        F.col("ds").alias("date"),
        F.col("projected_sales").alias("sales_forecast"),
        F.col("projected_sales_min").alias("sales_min"),
        F.col("projected_sales_max").alias("sales_max"),
        F.col("projected_expenses").alias("expenses"),
        *[F.col(f"projected_net_income{s}").alias(f"net_income{s}") for s in ("", "_min", "_max")],
        *[F.col(f"projected_bank_balance{s}").alias(f"balance{s}") for s in ("", "_min", "_max")],
        F.col("real_balance").alias("real"),
    )


def monthly_summary(
    daily_revenue: DataFrame, expense_entries: DataFrame, bank_snapshots: DataFrame, ad_spend: DataFrame
) -> DataFrame:
    """Per store and month (labelled by its last day) with any recorded row:
    revenue, expenses (planned ones included), ad spend, net income
    (revenue minus expenses, as in the cash-flow history), ROAS (revenue over
    ad spend, NULL without spend) and the month's latest bank balance
    (NULL without a snapshot).  The four tables are stacked and summed in one
    aggregation."""
    from mostrador.schemas import AD_CHANNELS

    null = F.lit(None).cast(MONEY)
    parts = [
        daily_revenue.select("store_id", "date", row_total(PRODUCTS).cast(MONEY).alias("s"), null.alias("e"), null.alias("a"), null.alias("b")),
        expense_entries.select("store_id", "date", null.alias("s"), F.col("total").cast(MONEY).alias("e"), null.alias("a"), null.alias("b")),
        ad_spend.select("store_id", "date", null.alias("s"), null.alias("e"), row_total(AD_CHANNELS).cast(MONEY).alias("a"), null.alias("b")),
        bank_snapshots.select("store_id", "date", null.alias("s"), null.alias("e"), null.alias("a"), row_total(BANK_ACCOUNTS).cast(MONEY).alias("b")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    daily = rows.groupBy("store_id", "date").agg(F.sum("s").alias("s"), F.sum("e").alias("e"), F.sum("a").alias("a"), F.sum("b").alias("b"))
    monthly = daily.groupBy("store_id", F.last_day("date").alias("month_end")).agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("e"), F.lit(0)).cast(MONEY).alias("expenses"),
        F.coalesce(F.sum("a"), F.lit(0)).cast(MONEY).alias("ad_spend"),
        F.max_by("b", F.when(F.col("b").isNotNull(), F.col("date"))).cast(MONEY).alias("month_end_balance"),
    )
    return monthly.select(
        "store_id",
        "month_end",
        "revenue",
        "expenses",
        "ad_spend",
        (F.col("revenue") - F.col("expenses")).cast(MONEY).alias("net_income"),
        F.when(F.col("ad_spend") != 0, F.col("revenue").cast("double") / F.col("ad_spend").cast("double")).alias("roas"),
        "month_end_balance",
    )
