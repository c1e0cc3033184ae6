"""Ranked search against scores of all documents."""

import collections
import math
import random
import re

from mostrador.llm import impact_search

WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
SCHEMA = "doc_id bigint, text string, score string, query int"


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def expected(documents, queries, k):
    texts = [(i, collections.Counter(words(text))) for i, text in documents if words(text)]
    length = sum(sum(count.values()) for _, count in texts)
    found = set()
    for item, text in set(queries):
        scores = []
        for i, count in texts:
            norm, score = 10 + 90 * sum(count.values()) * len(texts) // length, 0
            for word in set(words(text)):
                holding = sum(word in other for _, other in texts)
                weight = math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * holding + 1)))
                score += weight * (1_000_000_000 * count[word] // (1000 * count[word] + 8 * norm))
            scores.append((-score, i is None, i or 0))
        found |= {(item, rank, None if no_id else i, -score) for rank, (score, no_id, i) in enumerate(sorted(scores)[:k], 1) if score}
    return found


def test_best_documents_equal_those_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(impact_search, "DOCUMENTS_AT_ONCE", 16)
    monkeypatch.setattr(impact_search, "QUERIES_AT_ONCE", 7)
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["été", "DE", "x-y", "of,"]
    text = lambda n: " ".join(vocabulary[int(len(vocabulary) * rng.random() ** 3)] for _ in range(n))
    documents = [(i, text(rng.randrange(1, 60))) for i in range(400)]
    documents += [(500, None), (501, ""), (502, " .,"), (None, "été w50 w51"), (503, "été w50 w51"), (503, "été w50 w51"), (504, text(5_000))]
    queries = [(i, text(rng.randrange(1, 25))) for i in range(20)] + [(20, None), (21, "nowhere"), (22, "été w50 w51"), (22, "été w50 w51"), (None, "W1 w2")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in documents], SCHEMA).repartition(3)
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    got = impact_search.search(table, asked, k=5)
    assert {tuple(row) for row in got.collect()} == expected(documents, queries, 5)
    assert impact_search.search(table.limit(0), asked).count() == 0
    assert impact_search.search(table, asked.limit(0)).count() == 0


def test_pairs_bound_less_than_their_words_do(spark):
    """One word is frequent in some texts, the other in others, never both."""
    documents = [(i, "a a a a a b " if i % 2 else "b b b b b a") for i in range(50)] + [(99, "c")]
    table = spark.createDataFrame(documents, "id bigint, text string")
    queries = impact_search.Queries.read(spark.createDataFrame([("a b c",)], "text string").toArrow().column(0).combine_chunks())
    indexed = impact_search.index(table, queries)
    queries.weigh(51, impact_search._holding(indexed, 3))
    single, joint = impact_search.highest_impacts(indexed, queries, 51, 301)
    assert sorted(queries.pair.tolist()) == [-1, 0, 0]
    assert 0 < joint[0] < single[queries.pair == 0].sum()
