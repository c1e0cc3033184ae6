"""Marketplace order exports to daily units and revenue.

Each source first becomes *annotated lines*: one row per order line (or per
line and product for kits) with its business date, product, units, amount
and a ``reason`` that is ``'kept'`` or the first rule the line fails.  The
daily figures, the drop report and the unmatched-title report are all
aggregations of those lines, so the rules live in one place.

Landed order pages can hold several versions of one order (refetches); only
the version on the latest-fetched page counts (ties: larger ``page_id``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.dates import first_ten_chars_date, local_date_at_offset
from mostrador.functions.numbers import lenient_plain_decimal
from mostrador.functions.text import fold_accents, trim_ws
from mostrador.operators.rules import attach_listing, title_match
from mostrador.schemas import (
    MKP_AMAZON,
    MKP_LIVERPOOL,
    MKP_MERCADO_LIBRE,
    MKP_SHOPIFY,
    MONEY,
    PRODUCTS,
)
from mostrador.functions.dates import day_first_date

# Amazon lines count only with this exact (trimmed) status.
AMAZON_KEPT_STATUS = "Shipped"
# Liverpool lines with these (trimmed) statuses are refunds or cancellations.
LIVERPOOL_DROPPED_STATUSES = ["Reembolsado", "Cancelado"]
# Shopify orders count with these financial statuses.
SHOPIFY_KEPT_STATUSES = ["paid", "partially_refunded"]
# Shopify store time is UTC-06:00.
SHOPIFY_UTC_OFFSET_HOURS = -6.0

# Where each page source says when an order was created.
CREATED = {"ml": "date_created", "shopify": "created_at"}

LINE_COLUMNS = [
    "store_id",
    "mkp_name",
    "order_id",
    "date",
    "product",
    "units",
    "amount",
    "reason",
]


# --------------------------------------------------------------------------
# Current order versions
# --------------------------------------------------------------------------


def current_orders(pages: DataFrame, orders_field: str) -> DataFrame:
    """Latest version of every order across landed pages.

    Returns ``order_id, store_id, page_id, fetched_at, order`` plus
    ``first_fetched_at`` and ``versions`` (pages holding the order).  The
    exploded orders are shuffled once by order id and sorted within each
    order; refetches are rare inside one map partition, so a partial
    aggregation would not shrink the shuffle and would only add a sort.  An
    order listed twice on one page takes its later entry on that page.
    """
    exploded = pages.select(
        "page_id", "store_id", "fetched_at", F.posexplode(orders_field).alias("pos", "o")
    ).withColumn("order_id", F.col("o.id"))
    newest_first = Window.partitionBy("order_id").orderBy(F.desc("fetched_at"), F.desc("page_id"), F.desc("pos"))
    whole = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return exploded.select(
        "order_id",
        "store_id",
        "page_id",
        "fetched_at",
        F.col("o").alias("order"),
        F.row_number().over(newest_first).alias("__rn"),
        F.min("fetched_at").over(whole).alias("first_fetched_at"),
        F.size(F.collect_set("page_id").over(whole)).cast("long").alias("versions"),
    ).filter(F.col("__rn") == 1).drop("__rn")


def current_ml_orders(ml_pages: DataFrame) -> DataFrame:
    return current_orders(ml_pages, "results")


def current_shopify_orders(shopify_pages: DataFrame) -> DataFrame:
    return current_orders(shopify_pages, "orders")


def order_date(order: Column, source: str) -> Column:
    """Business date of an order struct of a page source."""
    if source == "ml":
        return first_ten_chars_date(order["date_created"])
    created = order["created_at"]
    return local_date_at_offset(F.when(created != "", created), SHOPIFY_UTC_OFFSET_HOURS)


# --------------------------------------------------------------------------
# Annotated lines per source
# --------------------------------------------------------------------------


def amazon_lines(report: DataFrame, listing_map: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Amazon report lines with product, units, amount and keep/drop reason;
    ``carry`` names extra report columns kept on every line.

    Kept: trimmed status exactly 'Shipped' and a known SKU (trimmed,
    upper-cased).  Units are quantity times the listing's pack size; the
    amount is the line's item price as written (not per unit).
    """
    status_ok = F.coalesce(trim_ws("order_status") == F.lit(AMAZON_KEPT_STATUS), F.lit(False))
    df = attach_listing(report, F.upper(trim_ws("sku")), listing_map, "amzn")
    reason = (
        F.when(~status_ok, "status")
        .when(F.col("product").isNull(), "unknown_listing")
        .otherwise("kept")
    )
    return df.select(
        "store_id",
        F.lit(MKP_AMAZON).alias("mkp_name"),
        F.col("amazon_order_id").alias("order_id"),
        *carry,
        "report_file",
        "line_no",
        first_ten_chars_date("purchase_date").alias("date"),
        "product",
        (lenient_plain_decimal("quantity") * F.col("pack_size")).alias("units"),
        lenient_plain_decimal("item_price").alias("amount"),
        reason.alias("reason"),
    )


def liverpool_lines(report: DataFrame, listing_map: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Liverpool report lines with product, units, amount and reason; ``carry``
    names extra report columns kept on every line.

    Refunded and cancelled lines are dropped (a NULL status is kept); the
    trimmed product name must equal a listing exactly.  Dates are read
    day-first; a kept line whose date cannot be read is ``bad_date``.
    """
    status = trim_ws("estado")
    status_bad = F.coalesce(status.isin(*LIVERPOOL_DROPPED_STATUSES), F.lit(False))
    df = attach_listing(report, trim_ws("nombre_del_producto"), listing_map, "lvp")
    date = day_first_date("fecha", two_digit_years=True)
    reason = (
        F.when(status_bad, "status")
        .when(F.col("product").isNull(), "unknown_listing")
        .when(date.isNull(), "bad_date")
        .otherwise("kept")
    )
    return df.select(
        "store_id",
        F.lit(MKP_LIVERPOOL).alias("mkp_name"),
        F.col("numero_de_pedido").alias("order_id"),
        *carry,
        "report_file",
        "line_no",
        "fecha",
        date.alias("date"),
        "product",
        (lenient_plain_decimal("cantidad") * F.col("pack_size")).alias("units"),
        lenient_plain_decimal("subtotal_seller").alias("amount"),
        reason.alias("reason"),
    )


def ml_lines(ml_pages: DataFrame, title_rules: DataFrame) -> DataFrame:
    """Order items of current Mercado Libre orders, classified by title.

    Orders count when ``paid_amount > 0`` (status is ignored).  The title is
    lower-cased with accents kept.  The line amount is ``unit_price * qty``,
    else ``full_unit_price * qty``, else the order's whole paid amount.
    """
    return ml_lines_from_orders(current_ml_orders(ml_pages), title_rules)


def ml_lines_from_orders(orders: DataFrame, title_rules: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``ml_lines`` over current orders (the output of ``current_ml_orders``);
    ``carry`` names extra order columns kept on every line."""
    return _classified(ml_titled_lines(orders, carry), title_rules, "ml")


def ml_titled_lines(orders: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Order items with title and amount, before any rule; ``dropped`` says why
    one doesn't count, whatever its title."""
    paid = F.coalesce(F.col("order.paid_amount") > 0, F.lit(False))
    items = orders.select(
        "store_id",
        "order_id",
        *carry,
        F.col("order.date_created").alias("date_created"),
        F.col("order.paid_amount").alias("paid_amount"),
        paid.alias("paid"),
        F.posexplode("order.order_items").alias("item_no", "it"),
    )
    qty = F.coalesce(F.col("it.quantity"), F.lit(0))
    amount = F.coalesce(
        F.col("it.unit_price") * qty,
        F.col("it.full_unit_price") * qty,
        F.col("paid_amount"),
    ).cast(MONEY)
    title = F.col("it.item.title")
    return items.select(
        "store_id",
        F.lit(MKP_MERCADO_LIBRE).alias("mkp_name"),
        F.col("order_id").cast("string").alias("order_id"),
        *carry,
        "item_no",
        first_ten_chars_date("date_created").alias("date"),
        title.alias("raw_title"),
        F.lower(title).alias("title"),
        qty.cast("long").alias("quantity"),
        amount.alias("line_amount"),
        F.when(~F.col("paid"), "unpaid").alias("dropped"),
    )


def discount_sum(discounts: Column) -> Column:
    return F.aggregate(
        F.coalesce(discounts, F.array().cast("array<struct<amount:decimal(18,2)>>")),
        F.lit(0).cast("decimal(38,2)"),
        lambda acc, d: (acc + F.coalesce(d["amount"], F.lit(0))).cast("decimal(38,2)"),
    )


def shopify_lines(shopify_pages: DataFrame, title_rules: DataFrame) -> DataFrame:
    """Line items of current Shopify orders, classified and priced.

    Orders count with status 'paid' or 'partially_refunded' and a
    ``created_at``; the business date is that instant at UTC-06:00.  The
    title is the variant ``name``, else ``title``; lower-cased and folded
    without accents.  The line amount is ``price * qty`` minus discounts,
    floored at 0.  A kit rule gives each accessory its fixed unit price times
    the quantity and the device the rest (floored at 0).
    """
    return shopify_lines_from_orders(current_shopify_orders(shopify_pages), title_rules)


def shopify_lines_from_orders(orders: DataFrame, title_rules: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``shopify_lines`` over current orders (``current_shopify_orders``);
    ``carry`` names extra order columns kept on every line."""
    return _classified(shopify_titled_lines(orders, carry), title_rules, "shopify")


def shopify_titled_lines(orders: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Line items with title and amount, before any rule; ``dropped`` says why
    one doesn't count, whatever its title."""
    status_ok = F.coalesce(F.col("order.financial_status").isin(*SHOPIFY_KEPT_STATUSES), F.lit(False))
    created = F.col("order.created_at")
    items = orders.select(
        "store_id",
        "order_id",
        *carry,
        F.col("order.financial_status").alias("financial_status"),
        status_ok.alias("status_ok"),
        local_date_at_offset(F.when(created != "", created), SHOPIFY_UTC_OFFSET_HOURS).alias("date"),
        F.posexplode("order.line_items").alias("item_no", "it"),
    )
    qty = F.coalesce(F.col("it.quantity"), F.lit(0))
    gross = F.coalesce(F.col("it.price"), F.lit(0)) * qty
    line_amount = F.greatest(gross - discount_sum(F.col("it.discount_allocations")), F.lit(0)).cast(MONEY)
    raw_title = F.coalesce(F.nullif(F.col("it.name"), F.lit("")), F.col("it.title"))
    return items.select(
        "store_id",
        F.lit(MKP_SHOPIFY).alias("mkp_name"),
        F.col("order_id").cast("string").alias("order_id"),
        *carry,
        "item_no",
        "financial_status",
        "date",
        raw_title.alias("raw_title"),
        fold_accents(F.lower(raw_title)).alias("title"),
        qty.cast("long").alias("quantity"),
        line_amount.alias("line_amount"),
        F.when(~F.col("status_ok"), "status").when(F.col("date").isNull(), "no_date").alias("dropped"),
    )


def _classified(lines: DataFrame, title_rules: DataFrame, source: str) -> DataFrame:
    match = title_match(F.col("raw_title"), title_rules, source)
    reason = F.coalesce("dropped", F.when(match.isNull(), "no_rule"), F.lit("kept"))
    kept = [c for c in lines.columns if c != "dropped"]
    return _explode_rule_products(lines.select(*kept, match.alias("rule"), reason.alias("reason")))


def _explode_rule_products(lines: DataFrame) -> DataFrame:
    """One row per line and product of its rule (a kit gives three rows).

    ``part`` numbers the products of a line.  Lines without a rule keep one row
    with a NULL product.  Every product
    gets the full quantity.  With fixed accessory prices the accessories get
    ``unit_price * quantity`` and the device ``max(amount - their sum, 0)``;
    other multi-product rules split the amount equally, and the first products
    get a cent more where it doesn't come out even.
    """
    products = F.coalesce(F.col("rule.products"), F.array(F.lit(None).cast("string")))
    df = lines.select("*", F.posexplode(products).alias("part", "product"))
    fixed = F.col("rule.fixed_prices")
    qty = F.col("quantity")
    fixed_unit = F.try_element_at(F.map_from_entries(fixed), F.col("product"))
    fixed_total = F.aggregate(
        fixed, F.lit(0).cast("decimal(38,2)"), lambda acc, f: (acc + F.coalesce(f["unit_price"], F.lit(0))).cast("decimal(38,2)")
    ) * qty
    n = F.size(F.col("rule.products"))
    cents = (F.col("line_amount") * 100).cast("bigint")
    spare = F.pmod(cents, n)
    even_share = ((cents - spare).cast("decimal(20,0)") / n + (F.col("part") < spare).cast("int")) / 100
    amount = (
        F.when(F.col("rule").isNull(), F.col("line_amount"))
        .when(fixed.isNull() & (n <= 1), F.col("line_amount"))
        .when(fixed.isNull(), even_share)
        .when(fixed_unit.isNotNull(), fixed_unit * qty)
        .otherwise(F.greatest(F.col("line_amount") - fixed_total, F.lit(0)))
    ).cast(MONEY)
    return df.withColumn("amount", amount).withColumn("units", qty)


# --------------------------------------------------------------------------
# Daily figures
# --------------------------------------------------------------------------


def daily_wide(lines: DataFrame, more_keys: tuple[str, ...] = ()) -> DataFrame:
    """Kept lines summed per ``(store_id, date, mkp_name)``, and ``more_keys`` if
    any, with one units and one revenue column per product, in one aggregation."""
    kept = lines.filter(F.col("reason") == "kept")
    aggs = []
    for p in PRODUCTS:
        aggs.append(F.sum(F.when(F.col("product") == p, F.col("units"))).alias(f"units_{p}"))
    for p in PRODUCTS:
        aggs.append(F.sum(F.when(F.col("product") == p, F.col("amount"))).alias(f"revenue_{p}"))
    wide = kept.groupBy("store_id", "date", "mkp_name", *more_keys).agg(*aggs)
    return wide.select(
        "store_id",
        "date",
        "mkp_name",
        *more_keys,
        *[F.coalesce(F.col(f"units_{p}"), F.lit(0)).cast("long").alias(f"units_{p}") for p in PRODUCTS],
        *[F.coalesce(F.col(f"revenue_{p}"), F.lit(0)).cast(MONEY).alias(f"revenue_{p}") for p in PRODUCTS],
    )


def wide_to_facts(wide: DataFrame) -> DataFrame:
    """Wide daily figures to long rows: all seven products per key."""
    cells = F.array(
        *[
            F.struct(
                F.lit(p).alias("product"),
                F.col(f"units_{p}").alias("units"),
                F.col(f"revenue_{p}").alias("revenue"),
            )
            for p in PRODUCTS
        ]
    )
    return wide.select("store_id", "date", "mkp_name", F.inline(cells))


def daily_facts(lines: DataFrame) -> DataFrame:
    """Daily units and revenue per store, date, market and product."""
    return wide_to_facts(daily_wide(lines))


def lines_counted_once(lines: DataFrame, sale: str) -> DataFrame:
    """Kept report lines as sales, where several files may hold the same one.

    ``lines`` come from reports; those equal in ``sale`` are the same sale.  It
    counts as often as it stands in the file that has most of it; a repeated row
    of one file and line number is one line.  Each sale comes twice: with
    ``counted`` 'once' for its units and amount so counted, and 'each' for those
    of all rows.  Sums are formed per file first, so no task gathers a sale's
    lines.
    """
    keys = ["store_id", "mkp_name", "date", "product", sale]
    kept = lines.filter("reason = 'kept'")
    per_line = kept.groupBy(*keys, "report_file", "line_no").agg(
        *[f(c).alias(name) for c in ("units", "amount") for f, name in ((F.min, c), (F.sum, f"all_{c}"))]
    )
    per_file = per_line.groupBy(*keys, "report_file").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in ("units", "amount", "all_units", "all_amount")])
    sales = per_file.groupBy(*keys).agg(F.max(F.struct("n", "units", "amount")).alias("most"), F.sum("all_units").alias("units"), F.sum("all_amount").alias("amount"))
    ways = [F.struct(F.lit("once").alias("counted"), F.col("most.units").alias("units"), F.col("most.amount").alias("amount")), F.struct(F.lit("each").alias("counted"), "units", "amount")]
    return sales.select(*keys[:-1], F.lit("kept").alias("reason"), F.inline(F.array(*ways)))


def amazon_by_day(report: DataFrame, listing_map: DataFrame) -> DataFrame:
    return daily_facts(amazon_lines(report, listing_map))


def liverpool_by_day(report: DataFrame, listing_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily figures and the quarantine of kept lines whose date cannot be read."""
    lines = liverpool_lines(report, listing_map)
    quarantine = lines.filter(F.col("reason") == "bad_date").select(
        "store_id", "report_file", "line_no", "fecha", "reason"
    )
    return daily_facts(lines), quarantine


def ml_by_day(ml_pages: DataFrame, title_rules: DataFrame) -> DataFrame:
    return daily_facts(ml_lines(ml_pages, title_rules))


def shopify_by_day(shopify_pages: DataFrame, title_rules: DataFrame) -> DataFrame:
    return daily_facts(shopify_lines(shopify_pages, title_rules))


def shopify_order_lines(shopify_pages: DataFrame, title_rules: DataFrame) -> DataFrame:
    """The classified Shopify lines behind the daily figures, one row per line
    and product."""
    lines = shopify_lines(shopify_pages, title_rules).filter(F.col("reason") == "kept")
    return lines.select(
        "store_id",
        F.col("order_id").cast("long").alias("order_id"),
        "date",
        "financial_status",
        "raw_title",
        "product",
        F.col("quantity").cast("long").alias("quantity"),
        F.col("amount").cast(MONEY).alias("amount"),
    )


def product_summary(liverpool_report: DataFrame, listing_map: DataFrame) -> DataFrame:
    """Units and revenue per store and product from Liverpool reports, over all
    dates; products with neither are dropped."""
    kept = liverpool_lines(liverpool_report, listing_map).filter(F.col("reason") == "kept")
    return (
        kept.groupBy("store_id", "product")
        .agg(F.sum("units").cast("long").alias("units"), F.sum("amount").cast(MONEY).alias("revenue"))
        .filter((F.col("units") != 0) | (F.col("revenue") != 0))
    )


def orders_created_between(current: DataFrame, source: str, start: dt.date, end: dt.date) -> DataFrame:
    """Current orders whose creation instant falls on an inclusive range of
    UTC days (Mercado Libre) or of days at the store's UTC-06:00 offset
    (Shopify), as a marketplace API would return them.  Orders without an id or
    without a creation time at a stated offset are left out."""
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    created = F.col("order")[CREATED[source]]
    offset = 0.0 if source == "ml" else SHOPIFY_UTC_OFFSET_HOURS
    day = local_date_at_offset(F.when(created.rlike(r"\d(Z|[+-]\d{2}:?\d{2})\s*$"), created), offset)
    return current.filter(F.col("order_id").isNotNull() & day.between(F.lit(start), F.lit(end)))


def created_order_list(current: DataFrame, source: str, start: dt.date, end: dt.date) -> DataFrame:
    """:func:`orders_created_between` as a list: when each order was created, the
    date its sales count for, its status and its number of lines."""
    order = F.col("order")
    status, items = ("status", "order_items") if source == "ml" else ("financial_status", "line_items")
    return orders_created_between(current, source, start, end).select(
        F.lit(source).alias("source"),
        "order_id",
        "store_id",
        F.try_to_timestamp(order[CREATED[source]]).alias("created_at"),
        order_date(order, source).alias("business_date"),
        order[status].alias("status"),
        F.coalesce(F.array_size(order[items]), F.lit(0)).alias("line_count"),
    )
