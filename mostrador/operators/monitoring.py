"""Data-quality and monitoring reports over the raw order sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.dates import day_first_date, first_ten_chars_date, local_date_at_offset
from mostrador.operators import orders
from mostrador.operators.rules import title_matches
from mostrador.schemas import MKP_AMAZON, MKP_LIVERPOOL, MKP_MERCADO_LIBRE, MKP_SHOPIFY, MONEY

# Binary logarithm of the distinct-count sketch's size: a standard error of 1.6%.
SKETCH_LOG_SIZE = 12
# Accuracy parameter of the quantile sketch (rank error about 1/accuracy).
QUANTILE_ACCURACY = 10_000


def approx_daily_orders(
    amazon_report: DataFrame, liverpool_report: DataFrame, ml_pages: DataFrame, shopify_pages: DataFrame
) -> DataFrame:
    """Approximate distinct orders per store, market and day across all four
    marketplaces, every row or version counted whatever its status.

    A HyperLogLog sketch per group is merged map-side, so a store with a
    third of all orders still shuffles only one small sketch per map task.
    A sketch of few orders is a short list of them, and only some sketches are
    held at a time, so many small groups don't fill a task's memory.
    """
    amzn = amazon_report.select(
        "store_id", F.lit(MKP_AMAZON).alias("mkp_name"), first_ten_chars_date("purchase_date").alias("date"), F.col("amazon_order_id").alias("oid")
    )
    lvp = liverpool_report.select(
        "store_id", F.lit(MKP_LIVERPOOL).alias("mkp_name"), day_first_date("fecha").alias("date"), F.col("numero_de_pedido").alias("oid")
    )
    ml = ml_pages.select("store_id", F.explode("results").alias("o")).select(
        "store_id", F.lit(MKP_MERCADO_LIBRE).alias("mkp_name"), first_ten_chars_date("o.date_created").alias("date"), F.col("o.id").cast("string").alias("oid")
    )
    created = F.col("o.created_at")
    sh = shopify_pages.select("store_id", F.explode("orders").alias("o")).select(
        "store_id",
        F.lit(MKP_SHOPIFY).alias("mkp_name"),
        local_date_at_offset(F.when(created != "", created), orders.SHOPIFY_UTC_OFFSET_HOURS).alias("date"),
        F.col("o.id").cast("string").alias("oid"),
    )
    allrows = amzn.unionByName(lvp).unionByName(ml).unionByName(sh).filter(F.col("date").isNotNull() & F.col("oid").isNotNull())
    return order_sketches(allrows).select("store_id", "mkp_name", "date", F.hll_sketch_estimate("sketch").alias("orders"))


def order_sketches(ids: DataFrame) -> DataFrame:
    """A sketch of the distinct order ids (``oid``) per store, market and day."""
    # Hashed first, as the sketch would ignore an empty id.
    return ids.select("store_id", "mkp_name", "date", F.xxhash64("oid").alias("oid")).groupBy("store_id", "mkp_name", "date").agg(
        F.hll_sketch_agg("oid", SKETCH_LOG_SIZE).alias("sketch")
    )


def order_value_quantiles(ml_pages: DataFrame, shopify_pages: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile value of current paid
    orders per store and marketplace, with the exact count."""
    ml = orders.current_ml_orders(ml_pages).filter(F.col("order.paid_amount") > 0).select(
        "store_id", F.lit(MKP_MERCADO_LIBRE).alias("mkp_name"), F.col("order.paid_amount").cast("double").alias("value")
    )
    cur = orders.current_shopify_orders(shopify_pages)
    created = F.col("order.created_at")
    kept = cur.filter(
        F.col("order.financial_status").isin(*orders.SHOPIFY_KEPT_STATUSES)
        & created.isNotNull()
        & (created != "")
    )

    def line_value(it):
        gross = F.coalesce(it["price"], F.lit(0)) * F.coalesce(it["quantity"], F.lit(0))
        return F.greatest(gross - orders.discount_sum(it["discount_allocations"]), F.lit(0)).cast("decimal(38,2)")

    total = F.aggregate(
        F.coalesce(F.col("order.line_items"), F.array()), F.lit(0).cast("decimal(38,2)"), lambda acc, it: (acc + line_value(it)).cast("decimal(38,2)")
    )
    sh = kept.select("store_id", F.lit(MKP_SHOPIFY).alias("mkp_name"), total.cast("double").alias("value"))
    both = ml.unionByName(sh)
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = both.groupBy("store_id", "mkp_name").agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select(
        "store_id",
        "mkp_name",
        "n",
        *[F.col("q")[i].cast(MONEY).alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def overlapping_report_files(amazon_report: DataFrame) -> DataFrame:
    """Amazon report files of one store that share lines and would double
    count if loaded together, and files that repeat a line within themselves.

    A line's identity is the exact text of order id, SKU, purchase date,
    quantity and price (NULL equal to NULL).  Identities are first reduced
    to the set of files holding them, and identities with the same file set
    are counted together, so pairs are formed once per distinct file set
    rather than once per shared line.
    """
    ident_key = F.struct(*[F.col(c) for c in ["amazon_order_id", "sku", "purchase_date", "quantity", "item_price"]])
    lines = amazon_report.select("store_id", "report_file", "line_no", ident_key.alias("ident"))
    per_file = lines.groupBy("store_id", "ident", "report_file").agg(F.countDistinct("line_no").alias("n_lines"))
    self_rows = (
        per_file.filter(F.col("n_lines") > 1)
        .groupBy("store_id", "report_file")
        .agg(F.count("*").alias("shared"))
        .select("store_id", F.col("report_file").alias("file_a"), F.col("report_file").alias("file_b"), "shared")
    )
    file_sets = per_file.groupBy("store_id", "ident").agg(F.array_sort(F.collect_set("report_file")).alias("files"))
    by_set = file_sets.filter(F.size("files") > 1).groupBy("store_id", "files").agg(F.count("*").alias("n"))
    pairs = by_set.select(
        "store_id",
        "n",
        F.explode(
            F.flatten(
                F.transform(
                    F.col("files"),
                    lambda a, i: F.transform(F.slice(F.col("files"), i + 2, F.size("files")), lambda b: F.struct(a.alias("file_a"), b.alias("file_b"))),
                )
            )
        ).alias("p"),
    )
    cross = pairs.groupBy("store_id", F.col("p.file_a").alias("file_a"), F.col("p.file_b").alias("file_b")).agg(
        F.sum("n").alias("shared")
    )
    return cross.unionByName(self_rows).select("store_id", "file_a", "file_b", F.col("shared").cast("long").alias("shared"))


def order_drop_report(
    amazon_report: DataFrame,
    liverpool_report: DataFrame,
    ml_pages: DataFrame,
    shopify_pages: DataFrame,
    listing_map: DataFrame,
    title_rules: DataFrame,
) -> DataFrame:
    """Order lines per store, source and reason: the first rule each line
    fails, or 'kept'.  Page sources use each order's current version; a kit
    line counts once."""
    parts = [
        orders.amazon_lines(amazon_report, listing_map).select("store_id", "mkp_name", "reason"),
        orders.liverpool_lines(liverpool_report, listing_map).select("store_id", "mkp_name", "reason"),
        _one_row_per_line(orders.ml_lines(ml_pages, title_rules)),
        _one_row_per_line(orders.shopify_lines(shopify_pages, title_rules)),
    ]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return allrows.groupBy("store_id", F.col("mkp_name").alias("source"), "reason").agg(F.count("*").alias("lines"))


def _one_row_per_line(lines: DataFrame) -> DataFrame:
    first = F.coalesce(F.array_position(F.col("rule.products"), F.col("product")), F.lit(1)) <= 1
    return lines.filter(first | F.col("product").isNull()).select("store_id", "mkp_name", "reason")


def unmatched_titles(ml_pages: DataFrame, shopify_pages: DataFrame, title_rules: DataFrame) -> DataFrame:
    """Normalised titles that no rule of their source matches, among lines the
    daily figures would consider, with line counts and quantities."""
    ml = orders.ml_lines(ml_pages, title_rules).filter(F.col("reason") == "no_rule")
    sh = orders.shopify_lines(shopify_pages, title_rules).filter(F.col("reason") == "no_rule")
    both = ml.select("mkp_name", "title", "quantity").unionByName(sh.select("mkp_name", "title", "quantity"))
    return both.groupBy(F.col("mkp_name").alias("source"), "title").agg(
        F.count("*").alias("lines"), F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("long").alias("quantity")
    )


def late_restatements(ml_pages: DataFrame, shopify_pages: DataFrame, title_rules: DataFrame) -> DataFrame:
    """How late new versions of an order still change revenue, per source and
    full weeks between the order's business date and the fetch (UTC).

    Every version is valued by the rules of the daily figures, as if it were
    the current one, and compared with the version before it.
    """
    out = None
    for source, pages, field, lines_of in (
        ("ml", ml_pages, "results", orders.ml_lines_from_orders),
        ("shopify", shopify_pages, "orders", orders.shopify_lines_from_orders),
    ):
        place = ("fetched_at", "page_id", "pos")
        versions = pages.select("store_id", "fetched_at", "page_id", F.posexplode(field).alias("pos", "order")).withColumn("order_id", F.col("order.id"))
        dated = versions.select(F.col("order_id").cast("string").alias("order_id"), *place, orders.order_date(F.col("order"), source).alias("date"), F.lit(0).cast(MONEY).alias("amount"))
        lines = lines_of(versions, title_rules, place).filter("reason = 'kept'").select("order_id", *place, F.lit(None).cast("date").alias("date"), "amount")
        valued = dated.unionByName(lines).groupBy("order_id", *place).agg(F.max("date").alias("date"), F.sum("amount").alias("value"))
        history = Window.partitionBy("order_id").orderBy(*place)
        moved = valued.select(
            "fetched_at",
            F.coalesce("date", F.lag("date").over(history)).alias("date"),
            F.abs(F.col("value") - F.lag("value").over(history)).alias("moved"),
        )
        fetched = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
        weeks = F.floor(F.datediff(fetched, F.col("date")) / 7).cast("int")
        part = moved.filter("moved > 0 and date is not null").groupBy(F.lit(source).alias("source"), weeks.alias("lag_weeks")).agg(
            F.count("*").alias("changes"), F.sum("moved").cast(MONEY).alias("revenue_moved")
        )
        out = part if out is None else out.unionByName(part)
    return out


def title_rule_audit(ml_pages: DataFrame, shopify_pages: DataFrame, title_rules: DataFrame) -> DataFrame:
    """What each title rule matches and wins, and which rule takes most of the
    lines that it matches but loses.

    A rule that matches nothing is dead, one that wins little of what it matches
    stands behind a rival.  Lines are summed per title first, so each title is
    compared with the rules once, however often it was sold.
    """
    sold = {
        "ml": orders.ml_titled_lines(orders.current_ml_orders(ml_pages)),
        "shopify": orders.shopify_titled_lines(orders.current_shopify_orders(shopify_pages)),
    }
    hits = None
    for source, lines in sold.items():
        titles = lines.filter("dropped is null and raw_title is not null").groupBy(F.lower("raw_title").alias("lowered"), "title")
        titles = titles.agg(F.count("*").alias("lines"), F.sum("line_amount").alias("amount"))
        part = titles.select(F.lit(source).alias("source"), "title", "lines", "amount", title_matches(F.col("lowered"), title_rules, source).alias("rules"))
        hits = part if hits is None else hits.unionByName(part)
    won = F.col("priority") == F.col("winner")
    contests = hits.select("source", "title", "lines", "amount", F.col("rules")[0].alias("winner"), F.explode(F.array_distinct("rules")).alias("priority"))
    contests = contests.groupBy("source", "priority", "winner").agg(
        F.sum("lines").alias("lines"), F.sum("amount").alias("amount"), F.count_distinct(F.when(won, F.col("title"))).alias("titles")
    )
    found = contests.groupBy("source", "priority").agg(
        F.sum("lines").alias("matched"),
        F.sum(F.when(won, F.col("lines"))).alias("won"),
        F.sum("titles").alias("titles"),
        F.sum(F.when(won, F.col("amount"))).alias("revenue"),
        F.max(F.when(~won, F.struct("lines", (-F.col("winner")).alias("above")))).alias("rival"),
    )
    none = F.lit(0).cast("bigint")
    return title_rules.select("source", "priority").join(found, ["source", "priority"], "left").select(
        "source", "priority", *[F.coalesce(c, none).alias(c) for c in ("matched", "won", "titles")],
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"), (-F.col("rival.above")).alias("top_rival"),
    )
