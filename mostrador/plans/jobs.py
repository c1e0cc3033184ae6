"""Named jobs over a folder of tables (``<folder>/<table>.parquet``).

Every job takes ``(spark, folder)``, reads what it needs and returns a lazy
DataFrame.  Parameters that a report screen would ask for (date ranges,
as-of dates, horizons) are keyword arguments with the defaults used by the
standard reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.dates import horizon_days
from mostrador.operators import cashflow, forecast, kpis, orders, reshape, roas, totals
from mostrador.schemas import MONEY, PRODUCTS
from mostrador.sources.tables import Tables, table_scan as _table_scan

# Defaults of the standard reports.
REPORT_AS_OF = dt.date(2026, 7, 1)
RANGE_START = dt.date(2026, 1, 1)
RANGE_END = dt.date(2026, 3, 31)
REFRESH_START = dt.date(2025, 11, 1)
REFRESH_END = dt.date(2025, 11, 30)
RANGE_MARKETS = ["amzn", "ml"]
BALANCE_TARGETS = [dt.date(2025, 1, 1), dt.date(2025, 6, 15), dt.date(2026, 12, 31)]


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# ---- stored tables ---------------------------------------------------------


def table_scan(spark: SparkSession, folder: str, table: str = "daily_revenue") -> DataFrame:
    return _table_scan(spark, folder, table)


def sales_daily_totals(spark, folder):
    return totals.sales_daily_totals(_t(spark, folder).daily_revenue)


def units_daily_totals(spark, folder):
    return totals.units_daily_totals(_t(spark, folder).daily_units)


def expenses_daily_totals(spark, folder):
    return totals.expenses_daily_totals(_t(spark, folder).expense_entries)


def bank_totals(spark, folder):
    return totals.bank_totals(_t(spark, folder).bank_snapshots)


def ad_spend_totals(spark, folder):
    return totals.ad_spend_totals(_t(spark, folder).ad_spend)


def sales_weekly_totals(spark, folder):
    return totals.sales_weekly_totals(_t(spark, folder).daily_revenue)


def resample_series(spark, folder, freq: str = "weekly"):
    daily = totals.sales_daily_totals(_t(spark, folder).daily_revenue)
    return totals.resample_series(daily, "sales_total", freq)


def conform_facts(spark, folder):
    t = _t(spark, folder)
    return reshape.conform_facts(t.daily_units, t.daily_revenue)


def unpivot_products(spark, folder):
    return reshape.unpivot_products(_t(spark, folder).daily_revenue)


def filter_sales(spark, folder, start=RANGE_START, end=RANGE_END, markets=tuple(RANGE_MARKETS)):
    return reshape.filter_sales(_t(spark, folder).daily_revenue, start, end, list(markets))


def upcoming_expenses(spark, folder, as_of=REPORT_AS_OF):
    return reshape.upcoming_expenses(_t(spark, folder).expense_entries, as_of)


def report_labels(spark, folder):
    return reshape.report_labels(_t(spark, folder).daily_revenue)


def latest_date(spark, folder):
    t = _t(spark, folder)
    return cashflow.latest_dates({"bank_snapshots": t.bank_snapshots, "ad_spend": t.ad_spend})


def missing_week_entries(spark, folder, as_of=REPORT_AS_OF):
    return cashflow.missing_week_entries(latest_date(spark, folder), as_of)


def latest_row(spark, folder):
    return kpis.latest_row(_t(spark, folder).daily_revenue)


def sales_domain(spark, folder):
    return kpis.sales_domain(_t(spark, folder).daily_revenue)


# ---- weekly KPIs -----------------------------------------------------------


def latest_complete_week(spark, folder):
    return kpis.latest_complete_week(_t(spark, folder).daily_revenue)


def week_over_week(spark, folder):
    t = _t(spark, folder)
    return kpis.week_over_week(t.daily_revenue, t.daily_units)


def detailed_sales(spark, folder, start=None, end=None, markets=()):
    return kpis.detailed_sales(_t(spark, folder).daily_revenue, start, end, list(markets))


def units_by_product(spark, folder):
    return kpis.units_by_product(_t(spark, folder).daily_units)


def income_by_market(spark, folder):
    return kpis.income_by_market(_t(spark, folder).daily_revenue)


def market_product_sales(spark, folder):
    return kpis.market_product_sales(_t(spark, folder).daily_revenue)


def sales_hierarchy(spark, folder):
    return kpis.sales_hierarchy(_t(spark, folder).daily_revenue)


def top_market_product(spark, folder):
    return kpis.top_market_product(_t(spark, folder).daily_revenue)


def range_leaders(spark, folder, start=RANGE_START, end=RANGE_END, markets=tuple(RANGE_MARKETS)):
    return kpis.range_leaders(_t(spark, folder).daily_revenue, start, end, list(markets))


# ---- return on ad spend ----------------------------------------------------


def roas_history(spark, folder):
    t = _t(spark, folder)
    return roas.roas_history(t.daily_revenue, t.ad_spend)


def roas_weekly_aligned(spark, folder):
    t = _t(spark, folder)
    return roas.roas_weekly_aligned(t.daily_revenue, t.ad_spend)


def roas_last_weeks(spark, folder):
    t = _t(spark, folder)
    return roas.roas_last_weeks(t.daily_revenue, t.ad_spend)


def roas_change(spark, folder):
    t = _t(spark, folder)
    return roas.roas_change(t.daily_revenue, t.ad_spend)


# ---- cash flow ---------------------------------------------------------------


def _cash_inputs(spark, folder):
    t = _t(spark, folder)
    return t.daily_revenue, t.expense_entries, t.bank_snapshots


def cashflow_base(spark, folder):
    return cashflow.cashflow_base(*_cash_inputs(spark, folder))


def cashflow_history(spark, folder):
    return cashflow.cashflow_history(*_cash_inputs(spark, folder))


def real_balances(spark, folder):
    return cashflow.real_balances(_t(spark, folder).bank_snapshots)


def balance_change(spark, folder):
    return cashflow.balance_change(cashflow_history(spark, folder))


def balance_at_date(spark, folder, targets=tuple(BALANCE_TARGETS)):
    banks = _t(spark, folder).bank_snapshots
    return cashflow.balance_at_date(cashflow.real_balances(banks), banks, list(targets))


def rebucket_forecast(spark, folder, n_days: int = 10, as_of=REPORT_AS_OF, future_buckets: int = 3):
    daily = cashflow.daily_flows(*_cash_inputs(spark, folder))
    return cashflow.rebucket_cashflow(daily, n_days, as_of, future_buckets)


# ---- forecasts -----------------------------------------------------------------


def weekly_revenue_series(spark, folder):
    return totals.resample_series(totals.sales_daily_totals(_t(spark, folder).daily_revenue), "sales_total", "weekly")


def forecast_series(spark, folder, periods: int = 15, past: int = 4):
    """Weekly units per store and product, one model per series."""
    units = reshape.product_cells(_t(spark, folder).daily_units, "units")
    daily = units.groupBy("store_id", "product", "date").agg(F.sum("units").alias("units"))
    series = totals.resample_series(daily, "units", "weekly", keys=["store_id", "product"])
    return forecast.forecast_series(series, ["store_id", "product"], periods=periods, freq="weekly", past_periods_to_show=past)


def sales_forecast(spark, folder, periods: int = 15, past: int = 4):
    series = totals.resample_series(totals.sales_daily_totals(_t(spark, folder).daily_revenue), "sales_total", "daily")
    return forecast.forecast_series(series, ["store_id"], periods=periods, freq="daily", past_periods_to_show=past)


def units_forecast(spark, folder, periods: int = 15, past: int = 4):
    series = totals.resample_series(totals.units_daily_totals(_t(spark, folder).daily_units), "units_total", "daily")
    return forecast.forecast_series(series, ["store_id"], periods=periods, freq="daily", past_periods_to_show=past)


def seasonal_trend_forecast(spark, folder, periods: int = 15):
    return forecast.seasonal_trend_forecast(weekly_revenue_series(spark, folder), periods)


def forecast_backtest(spark, folder, holdout: int = 8, min_weeks: int = 20):
    return forecast.forecast_backtest(weekly_revenue_series(spark, folder), ["store_id"], holdout, min_weeks)


def next_forecast_value(spark, folder):
    return cashflow.next_forecast_value(sales_forecast(spark, folder))


def overview_window(spark, folder):
    fc = forecast.forecast_series(
        weekly_revenue_series(spark, folder), ["store_id"], periods=5, freq="weekly", past_periods_to_show=None
    )
    return forecast.overview_window(fc, kpis.latest_complete_week(_t(spark, folder).daily_revenue))


def cashflow_projection(spark, folder, periods: int = 15, past: int = 4):
    return _projected_balances(*_cash_inputs(spark, folder), periods, past)


def _projected_balances(rev, exp, banks, periods: int, past: int):
    weekly = totals.resample_series(totals.sales_daily_totals(rev), "sales_total", "weekly")
    fc = forecast.forecast_series(weekly, ["store_id"], periods=periods, freq="weekly", past_periods_to_show=past)
    hist = cashflow.clean_cashflow(cashflow.cashflow_history(rev, exp, banks))
    return cashflow.cashflow_projection(fc, hist, cashflow.real_balances(banks))


def planned_expense_cover(spark, folder, as_of=REPORT_AS_OF):
    """Whether each planned expense is covered by its store's projected balance."""
    return cashflow.planned_expense_cover(upcoming_expenses(spark, folder, as_of), cashflow_projection(spark, folder))


def summary_forecast(spark, folder, past_spans: int = 4, periods: int = 5, custom_days: int = 10):
    """Recent and forecast revenue by day, week, month and a span of days."""
    series = totals.resample_series(totals.sales_daily_totals(_t(spark, folder).daily_revenue), "sales_total", "daily")
    ahead = max(horizon_days(grain, periods, custom_days) for grain in ("month", "custom"))
    daily = forecast.forecast_series(series, ["store_id"], periods=ahead, freq="daily", past_periods_to_show=None)
    return forecast.spans_around_today(daily, past_spans, periods, custom_days)


def forecast_detail(spark, folder, periods: int = 15, past: int = 4):
    """Weekly and monthly revenue and units of every store, forecast beside the actuals."""
    t = _t(spark, folder)
    daily = None
    for measure, wide in (("sales", t.daily_revenue), ("units", t.daily_units)):
        part = wide.groupBy("store_id", F.lit(measure).alias("measure"), "date").agg(F.sum(totals.row_total(PRODUCTS)).cast(MONEY).alias("total"))
        daily = part if daily is None else daily.unionByName(part)
    series = None
    for freq in ("weekly", "monthly"):
        part = totals.resample_series(daily, "total", freq, keys=["store_id", "measure"])
        part = forecast.forecast_series(part, ["store_id", "measure"], periods=periods, freq=freq, past_periods_to_show=past)
        part = cashflow.scenario_view(part, keys=("store_id", "measure")).withColumn("freq", F.lit(freq))
        series = part if series is None else series.unionByName(part)
    return series.select("store_id", "measure", "freq", "date", "forecast", "min", "max", "real")


def cashflow_detail(spark, folder, periods: int = 15, past: int = 4):
    """Bank balance projected by day, week and month in three scenarios."""
    rev, exp, banks = _cash_inputs(spark, folder)
    out = None
    for freq in ("daily", "weekly", "monthly"):
        series = totals.resample_series(totals.sales_daily_totals(rev), "sales_total", freq)
        ahead = forecast.forecast_series(series, ["store_id"], periods=periods, freq=freq, past_periods_to_show=past)
        history = cashflow.cashflow_periods(rev, exp, banks, freq)
        balances = history.filter("real_balance is not null").select("store_id", "ds", "real_balance")
        rows = cashflow.cashflow_projection(ahead, history, balances)
        part = cashflow.scenario_view(rows, detail=True).withColumn("freq", F.lit(freq))
        out = part if out is None else out.unionByName(part)
    return out.select("store_id", "freq", *[c for c in out.columns if c not in ("store_id", "freq")])


def cashflow_by_period(spark, folder):
    """Cash-flow history by day and by month."""
    out = None
    for freq in ("daily", "monthly"):
        part = cashflow.cashflow_periods(*_cash_inputs(spark, folder), freq)
        part = part.select("store_id", F.lit(freq).alias("freq"), *part.columns[1:])
        out = part if out is None else out.unionByName(part)
    return out


# ---- marketplace orders ----------------------------------------------------------


def amazon_by_day(spark, folder):
    t = _t(spark, folder)
    return orders.amazon_by_day(t.amazon_report, t.listing_map)


def liverpool_by_day(spark, folder):
    t = _t(spark, folder)
    daily, _ = orders.liverpool_by_day(t.liverpool_report, t.listing_map)
    return daily


def liverpool_quarantine(spark, folder):
    t = _t(spark, folder)
    _, quarantine = orders.liverpool_by_day(t.liverpool_report, t.listing_map)
    return quarantine


def ml_by_day(spark, folder):
    t = _t(spark, folder)
    return orders.ml_by_day(t.ml_order_pages, t.title_rules)


def shopify_by_day(spark, folder):
    t = _t(spark, folder)
    return orders.shopify_by_day(t.shopify_order_pages, t.title_rules)


def orders_created_between(spark, folder, start=REFRESH_START, end=REFRESH_END):
    """Orders of both page sources created in a range of days, whatever their status."""
    t = _t(spark, folder)
    return orders.created_order_list(orders.current_ml_orders(t.ml_order_pages), "ml", start, end).unionByName(
        orders.created_order_list(orders.current_shopify_orders(t.shopify_order_pages), "shopify", start, end)
    )


def shopify_order_lines(spark, folder):
    t = _t(spark, folder)
    return orders.shopify_order_lines(t.shopify_order_pages, t.title_rules)


def product_summary(spark, folder):
    t = _t(spark, folder)
    return orders.product_summary(t.liverpool_report, t.listing_map)


# ---- uploaded sheets ---------------------------------------------------------


def _sheets(spark, folder, kind):
    from mostrador.sources.sheets import load_sheets

    return load_sheets(_t(spark, folder).sheet_uploads, kind)


def sheet_load_units(spark, folder):
    return _sheets(spark, folder, "units")[0]


def sheet_load_revenue(spark, folder):
    return _sheets(spark, folder, "sales")[0]


def sheet_load_expenses(spark, folder):
    return _sheets(spark, folder, "expenses")[0]


def sheet_load_banks(spark, folder):
    return _sheets(spark, folder, "banks")[0]


def sheet_rejections(spark, folder, kind: str):
    """Quarantine of rejected uploads of one kind, with the first reason."""
    return _sheets(spark, folder, kind)[1]


def lenient_sheet_scan(spark, folder):
    from mostrador.sources.sheets import lenient_sheet_scan as scan

    return scan(_t(spark, folder).sheet_uploads)


# ---- merges into stored tables ----------------------------------------------
#
# Each job takes a ``store``: tables merged there are what the next job with the
# same store starts from.  Without one, a run merges into a new store.


def upsert_daily_facts(spark, folder, store=None):
    from mostrador.plans.refresh import upsert_daily_facts as run

    return run(spark, folder, store)


def load_summary(spark, folder, store=None):
    from mostrador.plans.refresh import load_summary as run

    return run(spark, folder, store)


def trailing_refresh(spark, folder, weeks: int = 4, as_of=REPORT_AS_OF, store=None):
    from mostrador.plans.refresh import trailing_refresh as run

    return run(spark, folder, weeks, as_of, store)


def refresh_report(spark, folder, weeks: int = 4, as_of=REPORT_AS_OF, store=None):
    from mostrador.plans.refresh import refresh_report as run

    return run(spark, folder, weeks, as_of, store)


def upsert_expenses(spark, folder, store=None):
    from mostrador.plans.refresh import upsert_sheet_table

    return upsert_sheet_table(spark, folder, "expenses", store)


def upsert_banks(spark, folder, store=None):
    from mostrador.plans.refresh import upsert_sheet_table

    return upsert_sheet_table(spark, folder, "banks", store)


def upsert_ad_spend(spark, folder, store=None):
    from mostrador.plans.refresh import upsert_ad_spend_entries

    return upsert_ad_spend_entries(spark, folder, _t(spark, folder).ad_spend_entries, store)


def refresh_date_range(spark, folder, start=REFRESH_START, end=REFRESH_END, store=None):
    from mostrador.plans.refresh import refresh_date_range as run

    return run(spark, folder, start, end, store)


def load_all_and_report(spark, folder, store=None):
    """Load every export, sheet and entry, then report the overview KPIs from
    the tables just written."""
    from mostrador.plans.refresh import load_everything, run_store

    store = store or run_store(spark)
    load_everything(spark, folder, store)
    return overview_kpis(spark, folder, store)


def cash_shortfall_warning(spark, folder, periods: int = 15, past: int = 4, store=None):
    """Load every export, sheet and entry, project each store's balance from the
    tables just written and warn which stores run short, when and by how much.
    The projection stays in the store as ``weekly_projection``."""
    from mostrador.plans.refresh import current_table, load_everything, run_store

    store = store or run_store(spark)
    load_everything(spark, folder, store)
    rev, exp, banks = (current_table(store, spark, folder, name) for name in ("daily_revenue", "expense_entries", "bank_snapshots"))
    store.commit("weekly_projection", _projected_balances(rev, exp, banks, periods, past))
    return cashflow.shortfall_warnings(store.read("weekly_projection"), cashflow.real_balances(banks))


def single_count_reports(spark, folder, store=None):
    """Daily figures of overlapping report files, each sale counted once."""
    from mostrador.plans.refresh import single_count_reports as run

    return run(spark, folder, store)


# ---- overview and monitoring -------------------------------------------------


def overview_kpis(spark, folder, store=None):
    """The six overview KPIs from the tables in ``store``, or else in ``folder``.
    Each stored table is read once: revenue and units through weekly summaries,
    which the store keeps up to date."""
    from mostrador.plans.refresh import current_table, run_store, weekly_table

    store = store or run_store(spark)
    revenue, units = (weekly_table(spark, folder, store, name) for name in ("daily_revenue", "daily_units"))
    expenses, banks, ad_spend = (current_table(store, spark, folder, name) for name in ("expense_entries", "bank_snapshots", "ad_spend"))
    balances = cashflow.balance_change(cashflow.cashflow_history(revenue, expenses, banks))
    return kpis.overview_kpis(revenue, units, balances, roas.roas_change(revenue, ad_spend))


def late_restatements(spark, folder):
    from mostrador.operators import monitoring

    t = _t(spark, folder)
    return monitoring.late_restatements(t.ml_order_pages, t.shopify_order_pages, t.title_rules)


def approx_daily_orders(spark, folder):
    from mostrador.operators import monitoring

    t = _t(spark, folder)
    return monitoring.approx_daily_orders(t.amazon_report, t.liverpool_report, t.ml_order_pages, t.shopify_order_pages)


def order_value_quantiles(spark, folder):
    from mostrador.operators import monitoring

    t = _t(spark, folder)
    return monitoring.order_value_quantiles(t.ml_order_pages, t.shopify_order_pages)


def overlapping_report_files(spark, folder):
    from mostrador.operators import monitoring

    return monitoring.overlapping_report_files(_t(spark, folder).amazon_report)


def order_drop_report(spark, folder):
    from mostrador.operators import monitoring

    t = _t(spark, folder)
    return monitoring.order_drop_report(
        t.amazon_report, t.liverpool_report, t.ml_order_pages, t.shopify_order_pages, t.listing_map, t.title_rules
    )


def unmatched_titles(spark, folder):
    from mostrador.operators import monitoring

    t = _t(spark, folder)
    return monitoring.unmatched_titles(t.ml_order_pages, t.shopify_order_pages, t.title_rules)


def title_rule_audit(spark, folder):
    """What each title rule matches and wins, and its strongest rival."""
    from mostrador.operators import monitoring

    t = _t(spark, folder)
    return monitoring.title_rule_audit(t.ml_order_pages, t.shopify_order_pages, t.title_rules)


def product_pairs(spark, folder):
    """Products bought together in one order, across all marketplaces."""
    from mostrador.operators.baskets import product_pairs as pairs
    from mostrador.plans.refresh import SOURCES, source_lines

    t = _t(spark, folder)
    return pairs(*[source_lines(t, s) for s in SOURCES])


# ---- streaming over landed pages ----------------------------------------------


def _stream_pages(spark, folder, store):
    """Process the pages that landed since the last run with the same store.
    The default store belongs to the page tables: a folder of landed files is
    followed from run to run, a single file that is replaced starts anew."""
    from mostrador.plans.refresh import shared_root
    from mostrador.sources.store import TableStore
    from mostrador.sources.tables import table_path
    from mostrador.streaming.order_pages import input_identity, run_page_stream

    paths = {source: table_path(folder, f"{source}_order_pages") for source in ("ml", "shopify")}
    store = store or TableStore(spark, f"{shared_root(spark)}/mostrador-order-streams/{input_identity(spark, *paths.values())}")
    rules = _t(spark, folder).title_rules
    for source, path in paths.items():
        run_page_stream(spark, source, path, rules, store)
    return store


def order_version_merge(spark, folder, store=None):
    from mostrador.streaming.order_pages import current_order_table

    store = _stream_pages(spark, folder, store)
    return current_order_table(store, "ml").unionByName(current_order_table(store, "shopify"))


def streaming_order_facts(spark, folder, store=None):
    from mostrador.streaming.order_pages import daily_facts_table

    store = _stream_pages(spark, folder, store)
    return daily_facts_table(store, "ml").unionByName(daily_facts_table(store, "shopify"))


# ---- data-quality reports ------------------------------------------------------


def sheet_rejections_all(spark, folder):
    """Rejected uploads of every sheet kind, with the first reason."""
    from mostrador.sources.sheets import REQUIRED, load_sheets

    uploads = _t(spark, folder).sheet_uploads
    out = None
    for kind in REQUIRED:
        part = load_sheets(uploads, kind)[1]
        out = part if out is None else out.unionByName(part)
    return out


def facts_reconciliation(spark, folder):
    """Stored daily figures against figures recomputed from all exports."""
    from mostrador.plans.refresh import SOURCES, source_lines

    t = _t(spark, folder)
    recomputed = None
    for s in SOURCES:
        part = orders.daily_facts(source_lines(t, s))
        recomputed = part if recomputed is None else recomputed.unionByName(part)
    stored = reshape.conform_facts(t.daily_units, t.daily_revenue)
    return reshape.facts_reconciliation(stored, recomputed)


def monthly_summary(spark, folder):
    t = _t(spark, folder)
    return cashflow.monthly_summary(t.daily_revenue, t.expense_entries, t.bank_snapshots, t.ad_spend)
