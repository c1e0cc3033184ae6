"""Products that customers buy together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_pairs(*sources: DataFrame) -> DataFrame:
    """How often two products share an order, per store, over the annotated lines
    of any marketplaces.

    Only kept lines of a single product count; those of kits say nothing about
    what customers combine.  ``lift`` compares the orders with both products to
    what chance would give.

    Orders become sets of products first and equal sets are counted, so pairs
    are formed once per set: a store with a third of all orders has no more
    sets than any other.
    """
    parts = []
    for lines in sources:
        single = F.size("rule.products") == 1 if "rule" in lines.columns else F.lit(True)
        parts.append(lines.filter((F.col("reason") == "kept") & single & F.col("order_id").isNotNull()).select("store_id", "mkp_name", "order_id", "product"))
    orders = reduce(DataFrame.unionByName, parts).groupBy("store_id", "mkp_name", "order_id").agg(F.array_sort(F.collect_set("product")).alias("products"))
    baskets = orders.filter(F.size("products") > 0).groupBy("store_id", "products").agg(F.count("*").alias("n"))

    # Pairs of a product with itself count its orders, the pair of NULLs all orders.
    products = F.col("products")
    from_each = F.transform(products, lambda a, i: F.transform(F.slice(products, i + 1, F.size(products)), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    nothing = F.lit(None).cast("string")
    pairs = F.concat(F.flatten(from_each), F.array(F.struct(nothing.alias("a"), nothing.alias("b"))))
    counts = baskets.select("store_id", "n", F.inline(pairs)).groupBy("store_id", "a", "b").agg(F.sum("n").alias("n"))

    alone = F.when(F.col("a") == F.col("b"), F.col("n"))
    found = counts.select(
        "store_id",
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        F.col("n").alias("orders_both"),
        F.max(alone).over(Window.partitionBy("store_id", "a")).alias("orders_a"),
        F.max(alone).over(Window.partitionBy("store_id", "b")).alias("orders_b"),
        F.max(F.when(F.col("a").isNull(), F.col("n"))).over(Window.partitionBy("store_id")).alias("orders_total"),
    )
    lift = F.col("orders_both").cast("double") * F.col("orders_total") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return found.filter("product_a < product_b").withColumn("lift", lift)
