"""Wide/long reshaping of the stored daily tables and simple selections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.functions.text import trim_ws
from mostrador.schemas import MONEY, PRODUCTS


def product_cells(wide: DataFrame, value_name: str = "value", columns: list[str] | None = None) -> DataFrame:
    """One row per stored row and product column: ``(store_id, date, mkp_name,
    product, value)``.  A narrow transformation, no shuffle."""
    columns = columns or PRODUCTS
    cells = F.array(*[F.struct(F.lit(p).alias("product"), F.col(p).alias(value_name)) for p in columns])
    keep = [c for c in wide.columns if c not in columns]
    return wide.select(*keep, F.inline(cells))


def unpivot_products(daily_revenue: DataFrame) -> DataFrame:
    """Product rows of the wide revenue table, keeping only cells above 0."""
    return product_cells(daily_revenue).filter(F.col("value") > 0)


def conform_facts(daily_units: DataFrame, daily_revenue: DataFrame) -> DataFrame:
    """Stored units and revenue as one long table per store, date, market and
    product.

    Both tables are stacked (not joined) and summed per normalised key in a
    single aggregation: a key in only one table gets 0 for the other's
    measures, and keys that coincide after trimming and lower-casing the
    market are added together.
    """
    u = daily_units.select(
        "store_id", "date", "mkp_name",
        *[F.col(p).cast("long").alias(f"u_{p}") for p in PRODUCTS],
        *[F.lit(None).cast(MONEY).alias(f"r_{p}") for p in PRODUCTS],
    )
    r = daily_revenue.select(
        "store_id", "date", "mkp_name",
        *[F.lit(None).cast("long").alias(f"u_{p}") for p in PRODUCTS],
        *[F.col(p).cast(MONEY).alias(f"r_{p}") for p in PRODUCTS],
    )
    both = u.unionByName(r).withColumn("mkp_name", F.lower(trim_ws("mkp_name")))
    summed = both.groupBy("store_id", "date", "mkp_name").agg(
        *[F.sum(f"u_{p}").alias(f"u_{p}") for p in PRODUCTS],
        *[F.sum(f"r_{p}").alias(f"r_{p}") for p in PRODUCTS],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(p).alias("product"),
                F.coalesce(F.col(f"u_{p}"), F.lit(0)).cast("long").alias("units"),
                F.coalesce(F.col(f"r_{p}"), F.lit(0)).cast(MONEY).alias("revenue"),
            )
            for p in PRODUCTS
        ]
    )
    return summed.select("store_id", "date", "mkp_name", F.inline(cells))


def filter_sales(daily_revenue: DataFrame, start: dt.date, end: dt.date, markets: list[str] | None = None) -> DataFrame:
    """Stored revenue rows in ``[start, end]`` and in ``markets`` (an empty
    list means all markets); markets compare exactly."""
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    out = daily_revenue.filter(F.col("date").between(F.lit(start), F.lit(end)))
    if markets:
        out = out.filter(F.col("mkp_name").isin(*markets))
    return out


def upcoming_expenses(expense_entries: DataFrame, as_of: dt.date) -> DataFrame:
    """Planned expenses dated on or after ``as_of``, by store, date and concept."""
    return expense_entries.filter(F.col("date") >= F.lit(as_of)).orderBy("store_id", "date", "concept")


def product_label(product):
    """'agua_de_rosas' -> 'Agua De Rosas'."""
    return F.initcap(F.regexp_replace(product, "_", " "))


def report_labels(daily_revenue: DataFrame) -> DataFrame:
    """Readable labels per stored revenue row and product cell: product name,
    ISO date, money with thousands separators and the cell's share of the
    row total to four places."""
    total = sum((F.col(p) for p in PRODUCTS[1:]), F.col(PRODUCTS[0]))
    cells = product_cells(daily_revenue.withColumn("__total", total))
    share = F.when(F.col("__total") != 0, F.round(F.col("value") / F.col("__total"), 4).cast("decimal(20,4)").cast("string"))
    return cells.select(
        "store_id",
        "date",
        "mkp_name",
        "product",
        product_label(F.col("product")).alias("product_label"),
        F.date_format("date", "yyyy-MM-dd").alias("date_label"),
        F.format_number(F.col("value"), 2).alias("amount_label"),
        share.alias("share_label"),
    )


def facts_reconciliation(stored_long: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Where stored daily figures and figures recomputed from the exports
    disagree, per store, date, market and product.

    Both inputs are long ``(store_id, date, mkp_name, product, units,
    revenue)``; markets are compared trimmed and lower-cased.  A key missing
    on one side counts as 0 there.  Only keys whose units or revenue differ
    are returned.
    """
    key = ["store_id", "date", "mkp_name", "product"]
    both = figures_to_compare(stored_long, "stored").unionByName(figures_to_compare(recomputed, "recomputed"))
    sums = both.groupBy(*key).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in both.columns if c not in key])
    differing = sums.filter("units_stored <> units_recomputed or cents_stored <> cents_recomputed")
    revenue = [(F.col(f"cents_{t}").cast("decimal(20,0)") / 100).cast(MONEY).alias(f"revenue_{t}") for t in ("stored", "recomputed")]
    return differing.select(*key, "units_stored", "units_recomputed", *revenue)


def figures_to_compare(facts: DataFrame, tag: str) -> DataFrame:
    """One side of :func:`facts_reconciliation`.  Revenue is in cents and cells
    with neither units nor revenue are left out: they change no sum, and sums of
    all cells of a wide table would fill a task's memory."""
    sold = facts.select(
        "store_id", "date", F.lower(trim_ws("mkp_name")).alias("mkp_name"), "product",
        F.col("units").cast("long").alias("units"), (F.col("revenue").cast(MONEY) * 100).cast("long").alias("cents"),
    ).filter("units <> 0 or cents <> 0")
    sides = [F.when(F.lit(t == tag), F.col(m)).alias(f"{m}_{t}") for m in ("units", "cents") for t in ("stored", "recomputed")]
    return sold.select("store_id", "date", "mkp_name", "product", *sides)
