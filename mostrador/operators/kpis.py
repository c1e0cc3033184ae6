"""Weekly KPIs of the overview: latest complete week, week over week,
leaders, breakdowns and the revenue hierarchy.

Each report first finds every store's latest complete week from the dates
alone, keeps the stored rows of the one or two weeks it reports, and only then
turns those into *weekly cells*: sums per store, week, market and product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.dates import sunday_on_or_before, week_end
from mostrador.functions.numbers import period_delta
from mostrador.operators.reshape import filter_sales, product_cells, product_label
from mostrador.operators.totals import row_total
from mostrador.schemas import MONEY, PRODUCTS


def weekly_cells(wide: DataFrame) -> DataFrame:
    """``(store_id, week_end, mkp_name, product)`` with ``net`` (all cells) and
    ``pos`` (cells above 0; NULL when there is none)."""
    cells = product_cells(wide)
    return cells.groupBy("store_id", week_end("date").alias("week_end"), "mkp_name", "product").agg(
        F.sum("value").alias("net"),
        F.sum(F.when(F.col("value") > 0, F.col("value"))).alias("pos"),
    )


def latest_complete_week(wide: DataFrame) -> DataFrame:
    """Per store: the Monday-to-Sunday week ending on the latest Sunday on or
    before the store's newest date."""
    end = sunday_on_or_before("__newest")
    newest = wide.groupBy("store_id").agg(F.max("date").alias("__newest"))
    return newest.select("store_id", F.date_sub(end, 6).alias("week_start"), end.alias("week_end"))


def _latest_weeks(wide: DataFrame, weeks: int, and_newest: bool = False) -> DataFrame:
    """Stored rows of each store's last ``weeks`` complete weeks, and on request
    of the days since."""
    bounds = latest_complete_week(wide).select("store_id", F.col("week_end").alias("__end"))
    inside = F.col("date") > F.date_sub("__end", 7 * weeks)
    if not and_newest:
        inside &= F.col("date") <= F.col("__end")
    return wide.join(bounds, "store_id").filter(inside).drop("__end")


def _latest_week_cells(wide: DataFrame) -> DataFrame:
    return weekly_cells(_latest_weeks(wide, 1))


def week_over_week(daily_revenue: DataFrame, daily_units: DataFrame) -> DataFrame:
    """Revenue and units of each store's latest complete week and the week
    before (each table finds its own week); negatives count, no rows give 0."""
    out = None
    for measure, wide in (("sales", daily_revenue), ("units", daily_units)):
        weekly = _latest_weeks(wide, 2).groupBy("store_id", week_end("date").alias("week")).agg(F.sum(row_total(PRODUCTS)).alias("total"))
        week_of = F.col("week_end")
        total = lambda week: F.coalesce(F.sum(F.when(F.col("week") == week, F.col("total"))), F.lit(0)).cast(MONEY)
        part = latest_complete_week(wide).join(weekly, "store_id", "left").groupBy("store_id", "week_end").agg(
            total(week_of).alias("current_total"), total(F.date_sub(week_of, 7)).alias("previous_total")
        )
        part = part.select("store_id", F.lit(measure).alias("measure"), "week_end", "current_total", "previous_total")
        out = part if out is None else out.unionByName(part)
    return out


def units_by_product(daily_units: DataFrame) -> DataFrame:
    """Units per product in each store's latest complete week; positive totals."""
    cur = _latest_week_cells(daily_units)
    return (
        cur.groupBy("store_id", "product")
        .agg(F.sum("net").cast("long").alias("units"))
        .filter(F.col("units") > 0)
    )


def income_by_market(daily_revenue: DataFrame) -> DataFrame:
    """Revenue per market (as stored) in each store's latest complete week;
    positive totals."""
    cur = _latest_week_cells(daily_revenue)
    return (
        cur.groupBy("store_id", "mkp_name")
        .agg(F.sum("net").cast(MONEY).alias("sales_total"))
        .filter(F.col("sales_total") > 0)
    )


def market_product_sales(daily_revenue: DataFrame) -> DataFrame:
    """Revenue per market and product in the latest complete week, from
    positive cells only."""
    cur = _latest_week_cells(daily_revenue)
    return cur.filter(F.col("pos").isNotNull()).select(
        "store_id", "mkp_name", "product", F.col("pos").cast(MONEY).alias("sales_total")
    )


def sales_hierarchy(daily_revenue: DataFrame) -> DataFrame:
    """Three-level revenue tree per store for the latest complete week:
    total, market (upper-cased) and market-and-product, with parent links.
    Only positive cells count."""
    cur = _latest_week_cells(daily_revenue).filter(F.col("pos").isNotNull())
    tree = cur.select("store_id", F.upper("mkp_name").alias("market"), "product", "pos").rollup(
        "store_id", "market", "product"
    ).agg(F.sum("pos").alias("value"), F.grouping_id().alias("level"))
    # grouping_id bits: store 4, market 2, product 1; 7 is the grand total.
    tree = tree.filter((F.col("level") != 7) & F.col("value").isNotNull())
    market_id = F.concat(F.lit("market::"), F.col("market"))
    return tree.select(
        "store_id",
        F.when(F.col("level") == 3, F.lit("total"))
        .when(F.col("level") == 1, market_id)
        .otherwise(F.concat(market_id, F.lit("::"), F.col("product")))
        .alias("id"),
        F.when(F.col("level") == 3, F.lit("")).when(F.col("level") == 1, F.lit("total")).otherwise(market_id).alias("parent"),
        F.when(F.col("level") == 3, F.lit("Total Sales"))
        .when(F.col("level") == 1, F.col("market"))
        .otherwise(product_label(F.col("product")))
        .alias("label"),
        F.col("value").cast(MONEY).alias("value"),
    )


def _leader(df: DataFrame, keys: list[str], name: str, value: str) -> DataFrame:
    """Item with the largest ``value`` per ``keys``, ties by smaller name."""
    return df.groupBy(*keys).agg(
        F.min_by(F.struct(F.col(name).alias("name"), F.col(value).alias("value")), F.struct(-F.col(value), F.col(name))).alias("__lead")
    ).select(*keys, "__lead.name", "__lead.value")


def weekly_summary(wide: DataFrame) -> DataFrame:
    """A daily table by week: one row per store, market and week, ``date`` being
    its Sunday.

    Product columns hold sums, ``above_<product>`` the sum of cells above 0 (NULL
    without one) and ``last_date`` the newest date.  Reports that add up whole
    weeks give the same from this table as from the daily one.
    """
    above = lambda p: F.sum(F.when(F.col(p) > 0, F.col(p))).alias(f"above_{p}")
    sums = [F.sum(p).alias(p) for p in PRODUCTS] + [above(p) for p in PRODUCTS]
    return wide.groupBy("store_id", "mkp_name", week_end("date").alias("__week")).agg(*sums, F.max("date").alias("last_date")).withColumnRenamed("__week", "date")


def latest_weeks(summary: DataFrame) -> DataFrame:
    """Per store, from its weekly summary: ``week_end`` of the latest complete
    week, ``current_total`` and ``previous_total`` of that week and the one
    before, and the best ``market`` and ``product`` (NULL without a cell above 0)
    as ``name, current, previous``."""
    end = sunday_on_or_before(F.max("last_date").over(Window.partitionBy("store_id")))
    weeks = summary.withColumn("week_end", end)
    in_week = {"current": F.col("date") == F.col("week_end"), "previous": F.col("date") == F.date_sub("week_end", 7)}
    sums = [F.sum(F.when(inside, F.col(f"above_{p}"))).alias(f"{week}_{p}") for week, inside in in_week.items() for p in PRODUCTS]
    sums += [F.sum(F.when(inside, row_total(PRODUCTS))).alias(f"{week}_total") for week, inside in in_week.items()]
    markets = weeks.groupBy("store_id", "week_end", "mkp_name").agg(*sums)

    def best(name: Column, current: Column, previous: Column) -> Column:
        # The smallest of these has the largest total, and the smaller name of equals.
        return F.when(current.isNotNull(), F.struct((-current).alias("below"), name.alias("name"), previous.alias("previous")))

    above = lambda week: F.when(F.coalesce(*[F.col(f"{week}_{p}") for p in PRODUCTS]).isNotNull(), row_total([f"{week}_{p}" for p in PRODUCTS]))
    stores = markets.groupBy("store_id", "week_end").agg(
        *[F.coalesce(F.sum(f"{week}_total"), F.lit(0)).cast(MONEY).alias(f"{week}_total") for week in in_week],
        F.min(best(F.col("mkp_name"), above("current"), above("previous"))).alias("market"),
        F.array_min(F.array(*[best(F.lit(p), F.sum(f"current_{p}"), F.sum(f"previous_{p}")) for p in PRODUCTS])).alias("product"),
    )
    leader = lambda kind: F.when(F.col(kind).isNotNull(), F.struct(F.col(f"{kind}.name").alias("name"), (-F.col(f"{kind}.below")).cast(MONEY).alias("current"), F.coalesce(f"{kind}.previous", F.lit(0)).cast(MONEY).alias("previous")))
    return stores.select("store_id", "week_end", "current_total", "previous_total", leader("market").alias("market"), leader("product").alias("product"))


def _leaders(weeks: DataFrame) -> DataFrame:
    """Best market and product per store of :func:`latest_weeks`."""
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("best")) for kind in ("market", "product")])
    found = weeks.select("store_id", "week_end", F.col("current_total").alias("week_total"), F.inline(kinds)).filter("best is not null")
    return found.select("store_id", "week_end", "week_total", "kind", "best.*")


def top_market_product(daily_revenue: DataFrame) -> DataFrame:
    """Best market and best product of each store's latest complete week,
    with share of the week's revenue and change on the same item's previous
    week."""
    # The newest date tells which week is the latest, so its week stays as well.
    found = _leaders(latest_weeks(weekly_summary(_latest_weeks(daily_revenue, 2, and_newest=True))))
    share = F.when(F.col("week_total") != 0, F.col("current").cast("double") / F.col("week_total").cast("double") * F.lit(100.0)).otherwise(F.lit(0.0))
    pct, kind = period_delta("current", "previous")
    return found.select("store_id", "kind", "name", "current", share.alias("share"), "previous", pct.alias("delta_pct"), kind.alias("delta_kind"))


def detailed_sales(daily_revenue: DataFrame, start: dt.date | None = None, end: dt.date | None = None, markets: list[str] | None = None, days: int = 30) -> DataFrame:
    """Revenue per store, market and product in an inclusive date range, from
    cells above 0.  Without ``end`` the range ends on each store's newest date,
    without ``start`` it covers ``days`` days; no markets means all."""
    if start is not None and end is not None and start > end:
        raise ValueError("start must not be after end")
    newest = daily_revenue.groupBy("store_id").agg(F.max("date").alias("__newest"))
    last = F.lit(end) if end is not None else F.col("__newest")
    first = F.lit(start) if start is not None else F.date_sub(last, days - 1)
    rows = daily_revenue.join(newest, "store_id").filter(F.col("date").between(first, last)).drop("__newest")
    if markets:
        rows = rows.filter(F.col("mkp_name").isin(*markets))
    cells = product_cells(rows).filter(F.col("value") > 0)
    return cells.groupBy("store_id", "mkp_name", "product").agg(F.sum("value").cast(MONEY).alias("sales_total"))


def range_leaders(daily_revenue: DataFrame, start: dt.date, end: dt.date, markets: list[str] | None) -> DataFrame:
    """For a date range and market list: product ranking, total revenue and
    top market per store, counting only cells above 0."""
    cells = product_cells(filter_sales(daily_revenue, start, end, markets)).filter(F.col("value") > 0)
    by_product = cells.groupBy("store_id", "product").agg(F.sum("value").alias("product_sales"))
    by_market = cells.groupBy("store_id", "mkp_name").agg(F.sum("value").alias("market_sales"))
    top = _leader(by_market, ["store_id"], "mkp_name", "market_sales").select(
        "store_id", F.col("name").alias("top_market")
    )
    w = Window.partitionBy("store_id")
    ranked = by_product.select(
        "store_id",
        "product",
        F.col("product_sales").cast(MONEY).alias("product_sales"),
        F.row_number().over(w.orderBy(F.desc("product_sales"), F.asc("product"))).cast("int").alias("rank"),
        F.sum("product_sales").over(w).cast(MONEY).alias("total_sales"),
    )
    return ranked.join(top, "store_id", "left")


def sales_domain(daily_revenue: DataFrame, default_days: int = 30) -> DataFrame:
    """Markets, first and last date and the default report range per store."""
    agg = daily_revenue.groupBy("store_id").agg(
        F.sort_array(F.collect_set("mkp_name")).alias("markets"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return agg.withColumn(
        "default_start", F.greatest(F.col("first_date"), F.date_sub("last_date", default_days - 1))
    )


def latest_row(daily_revenue: DataFrame) -> DataFrame:
    """The stored row with each store's newest date; among markets on that
    date the smallest name.  One aggregation with partial sums, no window."""
    cols = [c for c in daily_revenue.columns if c != "store_id"]
    pick = F.min_by(F.struct(*cols), F.struct(-F.unix_date("date"), F.col("mkp_name")))
    return daily_revenue.groupBy("store_id").agg(pick.alias("__r")).select("store_id", *[F.col(f"__r.{c}").alias(c) for c in cols])


def overview_kpis(weekly_revenue: DataFrame, weekly_units: DataFrame, balance_change: DataFrame, roas_change: DataFrame) -> DataFrame:
    """The six overview KPIs per store with their change on the previous
    period: sales, units, top market, top product, balance and ROAS.  The first
    four come from the weekly summaries of both daily tables."""
    revenue, null_name = latest_weeks(weekly_revenue), F.lit(None).cast("string")
    total = lambda weeks, kpi: weeks.select("store_id", F.lit(kpi).alias("kpi"), null_name.alias("name"), F.col("week_end").alias("period_end"), F.col("current_total").alias("current"), F.col("previous_total").alias("previous"))
    parts = [
        total(revenue, "sales"),
        total(latest_weeks(weekly_units), "units"),
        _leaders(revenue).select("store_id", F.concat(F.lit("top_"), F.col("kind")).alias("kpi"), "name", F.col("week_end").alias("period_end"), "current", "previous"),
        balance_change.select(
            "store_id", F.lit("balance").alias("kpi"), null_name.alias("name"), F.col("latest_ds").alias("period_end"),
            F.col("latest_balance").alias("current"), F.col("previous_balance").alias("previous"),
        ),
        roas_change.select(
            "store_id", F.lit("roas").alias("kpi"), null_name.alias("name"), F.col("date").alias("period_end"),
            F.col("roas").alias("current"), F.col("previous_roas").alias("previous"),
        ),
    ]
    out = None
    for p in parts:
        p = p.select("store_id", "kpi", "name", "period_end", F.col("current").cast("double").alias("current"), F.col("previous").cast("double").alias("previous"))
        out = p if out is None else out.unionByName(p)
    pct, kind = period_delta("current", "previous")
    return out.select("*", pct.alias("delta_pct"), kind.alias("delta_kind"))
