"""Draws of the quality classifier."""

import numpy as np

from mostrador.llm import quality_model


def test_draws_follow_the_weights(spark):
    """Drawing few of many, the odds of two groups are those of their weights."""
    n, k = 60_000, 3_000
    weights = spark.createDataFrame([(i, float(np.log(4)) if i % 2 else 0.0) for i in range(n)], "id bigint, weight double")
    heavy = light = 0
    for seed in (1, 2, 3):
        drawn = weights.filter(quality_model._draw(weights, n, k, 1.0, seed))
        counts = {r[0]: r[1] for r in drawn.groupBy("weight").count().collect()}
        assert abs(sum(counts.values()) - k) <= 1
        heavy, light = heavy + max(counts.items())[1], light + counts[0.0]
    assert 3.5 < heavy / light < 4.4  # a little under 4, as the heavy ones run out first


def test_share_is_drawn_and_prefers_good_documents(spark):
    rows = [(i, " ".join(["plain words here"] * 10 + ["vile"] * (i % 4 == 0))) for i in range(2000)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(1000)], "doc_id bigint, quality int")
    judged = quality_model.classify(spark.createDataFrame(rows, "doc_id bigint, text string"), labels, "quality = 1", share=0.5)
    got = {r.doc_id: r.drawn for r in judged.collect()}
    good, bad = np.mean([got[i] for i in got if i % 4]), np.mean([got[i] for i in got if i % 4 == 0])
    assert abs(sum(got.values()) - 1000) <= 1 and good > 3 * bad > 0


def test_no_documents_give_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")
    assert quality_model.classify(documents, labels, "quality = 1", share=0.5).count() == 0
