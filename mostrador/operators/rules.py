"""Rule tables applied to order lines.

Listings are joined, so their map may have any size.  Title rules are ordered
configuration: they are read once and applied to every title inside the JVM.  A
few are tried in turn.  Many are found by an index: each rule is filed under one
run of three characters that its titles must hold, so a title meets only the
rules filed under its own runs.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mostrador.functions.text import fold_accents, without_accents

MATCH_TYPE = T.StructType(
    [
        T.StructField("priority", T.IntegerType()),
        T.StructField("products", T.ArrayType(T.StringType())),
        T.StructField(
            "fixed_prices",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("product", T.StringType()),
                        T.StructField("unit_price", T.DecimalType(18, 2)),
                    ]
                )
            ),
        ),
    ]
)


def attach_listing(df: DataFrame, key: Column, listing_map: DataFrame, channel: str) -> DataFrame:
    """Add ``product`` and ``pack_size`` for the listing ``key`` of ``channel``;
    both are NULL for an unknown listing."""
    entries = listing_map.filter(F.col("channel") == channel).groupBy(F.col("listing").alias("__listing"))
    entries = entries.agg(F.min(F.struct("product", "pack_size")).alias("__entry"))
    hit = df.withColumn("__listing", key).join(entries, "__listing", "left")
    return hit.withColumns({"product": F.col("__entry.product"), "pack_size": F.col("__entry.pack_size")}).drop("__listing", "__entry")


FEW_RULES = 50  # trying so many in turn costs less than looking them up
RUN = 3


def _runs(text: str) -> list[str]:
    return [text[i : i + RUN] for i in range(len(text) - RUN + 1)]


def _candidates(rules: list[dict], texts: Column) -> Column:
    """Numbers of the rules that may match a title, among them all that do."""
    if len(rules) <= FEW_RULES:
        return F.from_json(F.lit(json.dumps([*range(len(rules))])), "array<int>")
    needed = [{(rule["fold"], run) for term in rule["all_of"] for run in _runs(term)} for rule in rules]
    common = Counter(run for runs in needed for run in runs)
    found = F.from_json(F.lit(json.dumps([n for n, runs in enumerate(needed) if not runs])), "array<int>")
    for fold, name in ((False, "lowered"), (True, "folded")):
        shelves: list[list[int]] = [[] for _ in range(2 * len(rules))]
        for n, runs in enumerate(needed):
            if runs and rules[n]["fold"] == fold:
                _, rarest = min(runs, key=lambda run: (common[run], run))
                shelves[zlib.crc32(rarest.encode()) % len(shelves)].append(n)
        if any(shelves):
            index, text = F.from_json(F.lit(json.dumps(shelves)), "array<array<int>>"), texts[name]
            places = F.sequence(F.lit(1), F.greatest(F.length(text) - RUN + 1, F.lit(1)))
            shelf = lambda place: F.get(index, (F.crc32(F.substring(text, place, F.lit(RUN))) % len(shelves)).cast("int"))
            found = F.concat(found, F.flatten(F.transform(places, shelf)))
    return F.array_distinct(found)


def title_match(title: Column, title_rules: DataFrame, source: str) -> Column:
    """First matching title rule of ``source`` as a struct
    ``(priority, products, fixed_prices)``, or NULL when none matches.

    The title is lower-cased; rules with ``fold_accents`` also compare it
    without accents.  A rule matches when all of its ``all_of`` terms occur
    in the title and none of its ``none_of`` terms do; the lowest priority
    wins.
    """
    return _look_up(title, title_rules, source, lambda rules, found: F.get(rules, F.array_min(found))["match"])


def title_matches(title: Column, title_rules: DataFrame, source: str) -> Column:
    """Priorities of all rules of ``source`` that match a title, the winner's
    first; NULL for a NULL title."""
    return _look_up(title, title_rules, source, lambda rules, found: F.transform(F.array_sort(found), lambda n: F.get(rules, n)["match"]["priority"]))


def _look_up(title: Column, title_rules: DataFrame, source: str, pick: Callable[[Column, Column], Column]) -> Column:
    """``pick`` of the rules in order of priority and the numbers of those that
    match the title."""
    listed = []
    for r in title_rules.filter(F.col("source") == source).orderBy("priority").collect():
        fold = bool(r["fold_accents"])
        terms = {name: [without_accents(t) if fold else t for t in r[name] or []] for name in ("all_of", "none_of")}
        fixed = r["fixed_prices"]
        prices = None if fixed is None else [{"product": p["product"], "unit_price": p["unit_price"]} for p in fixed]
        listed.append({"fold": fold, **terms, "match": {"priority": r["priority"], "products": r["products"], "fixed_prices": prices}})
    kind = f"array<struct<fold:boolean,all_of:array<string>,none_of:array<string>,match:{MATCH_TYPE.simpleString()}>>"
    rules = F.from_json(F.lit(json.dumps(listed, default=str)), kind)

    def matching(texts: Column) -> Column:
        def holds(number: Column) -> Column:
            rule = F.get(rules, number)
            text = F.when(rule["fold"], texts["folded"]).otherwise(texts["lowered"])
            return F.forall(rule["all_of"], text.contains) & ~F.exists(rule["none_of"], text.contains)

        return pick(rules, F.filter(_candidates(listed, texts), holds))

    # Each step works on what the one before it made, so that no title is lowered or folded twice.
    both = lambda lowered: F.struct(lowered.alias("lowered"), fold_accents(lowered).alias("folded"))
    return F.when(title.isNotNull(), F.transform(F.transform(F.array(F.lower(title)), both), matching)[0])
