"""Accents, dates and amounts at their edges.  Titles and lines are made up."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from mostrador.functions.dates import day_first_date
from mostrador.functions.numbers import lenient_plain_decimal
from mostrador.functions.text import fold_accents, without_accents
from mostrador.operators.orders import _explode_rule_products
from mostrador.operators.rules import MATCH_TYPE, title_match

RULES = "source string, priority int, all_of array<string>, none_of array<string>, products array<string>, fold_accents boolean, fixed_prices array<struct<product:string, unit_price:decimal(18,2)>>"


def test_every_character_folds_as_its_decomposition_says(spark):
    codes = [c for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(map(chr, codes[at : at + 64])) for at in range(0, len(codes), 64)] + ["Depilación n.º 5", "ﬁn Ǆ ά й ½ 한국어", ""]
    got = spark.createDataFrame([(t,) for t in texts], "t string").repartition(8).select("t", fold_accents("t").alias("folded")).collect()
    assert {r.t: r.folded for r in got} == {t: without_accents(t) for t in texts}


def test_rules_and_titles_fold_alike(spark):
    rules = spark.createDataFrame([("shopify", 1, ["n.º 5"], [], ["repuestos"], True, None)], RULES)
    titles = spark.createDataFrame([("Navaja n.º 5",), ("navaja N.O 5",), ("navaja",), (None,)], "title string")
    match = title_match(F.col("title"), rules, "shopify")
    assert [r[0] for r in titles.select(match["priority"]).collect()] == [1, 1, None, None]


def test_many_rules_match_as_if_tried_in_turn(spark):
    draw = random.Random(5)
    syllables = ["na", "vá", "ja", "li", "so", "ñu", "º", " ", "x", "té"]
    word = lambda most: "".join(draw.choices(syllables, k=draw.randint(1, most)))
    rules = [("shopify", n, [word(4) for _ in range(draw.randint(1, 3))], [word(3)] * draw.randint(0, 1), [f"p{n}"], draw.random() < 0.5, None) for n in range(400)]
    rules.append(("shopify", 400, [], ["na"], ["rest"], False, None))
    titles = [word(14).upper() for _ in range(500)] + ["", "x"]

    def expected(title):
        texts = {False: title.lower(), True: without_accents(title.lower())}
        for _, n, all_of, none_of, _, fold, _ in rules:
            fit = lambda term: (without_accents(term) if fold else term) in texts[fold]
            if all(map(fit, all_of)) and not any(map(fit, none_of)):
                return n
        return None

    match = title_match(F.col("title"), spark.createDataFrame(rules, RULES), "shopify")
    got = spark.createDataFrame([(t,) for t in titles], "title string").select("title", match["priority"].alias("n")).collect()
    assert [r.n for r in got] == [expected(r.title) for r in got]
    assert len({r.n for r in got}) > 20


def test_equal_shares_add_up_to_the_amount(spark):
    amounts = [Decimal(x) for x in ("10.00", "0.01", "-10.00", "0.00", "9999999999999.99")]
    rows = spark.createDataFrame([(i, a, 1) for i, a in enumerate(amounts)], "line int, line_amount decimal(18,2), quantity int")
    rule = F.from_json(F.lit('{"priority": 1, "products": ["a", "b", "c"]}'), MATCH_TYPE)
    shares = {}
    for r in _explode_rule_products(rows.withColumn("rule", rule)).collect():
        shares.setdefault(r.line, []).append(r.amount)
    assert [sum(shares[i]) for i in range(len(amounts))] == amounts
    assert sorted(shares[0]) == [Decimal("3.33"), Decimal("3.33"), Decimal("3.34")]


def test_dates_and_amounts_as_written(spark):
    texts = spark.createDataFrame([("2025-01-05",), ("2025-1-5",), ("5/1/2025",)], "t string")
    assert [str(r[0]) for r in texts.select(day_first_date("t")).collect()] == ["2025-01-05", "None", "2025-01-05"]
    amounts = spark.createDataFrame([("0.0000004",)] * 25_000, "t string")
    assert amounts.agg(F.sum(lenient_plain_decimal("t"))).first()[0] == Decimal("0.01")


def test_a_title_is_lowered_once_for_all_its_rules(spark, capsys):
    rules = [(["té"], ["verde"], True), (["ﬁn"], [], True), (["é"], [], False)]
    rules = spark.createDataFrame([("shopify", n, *terms, ["x"], fold, None) for n, (*terms, fold) in enumerate(rules, 1)], RULES)
    # Made-up titles: ASCII, accents, a ligature, a symbol that folding keeps, and one that only the last rule takes.
    titles = spark.createDataFrame([("TE negro",), ("Té – negro",), ("Té verde",), ("ﬁnal",), ("FINAL…",), ("nada",), (None,)], "title string")
    found = titles.select("title", title_match(F.col("title"), rules, "shopify")["priority"].alias("rule"))
    assert {r.title: r.rule for r in found.collect()} == {"TE negro": 1, "Té – negro": 1, "Té verde": 3, "ﬁnal": 2, "FINAL…": 2, "nada": None, None: None}
    found.explain()
    assert capsys.readouterr().out.count("lower(") == 1
