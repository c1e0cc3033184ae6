"""The language model against plain Python, and how it grows with its texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mostrador.llm import language_model

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_counts_and_base_scores_equal_plain_python(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(1500)] + ["Été", "A", "a"]
    texts = [None, "", " \n", *[" ".join(rng.choices(words, k=rng.randrange(1, 300))) for _ in range(60)]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (None, "w1 unseen")]
    tokens = [[*WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})), None] for _, t in rows]
    counts = Counter(w for (i, _), t in zip(rows, tokens) if i is not None and i % 4 for w in t)
    total = sum(counts.values())
    base = lambda t: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
    want = sorted((i is None or i % 4 == 0, len(t), sum(counts[w] > 0 for w in t), total, base(t)) for (i, _), t in zip(rows, tokens))
    scored = language_model.score(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") % 4 != 0).collect()
    got = sorted((r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in scored)
    assert [r[:4] for r in got] == [r[:4] for r in want] and [r[4] for r in got] == pytest.approx([r[4] for r in want])
    assert all(r.score < 0 for r in scored)


def _vocabulary(spark, n_words):
    words = [(i, i % language_model.ENDINGS, 1 + 5000 // (i + 1)) for i in range(n_words)]
    return language_model.read_vocabulary(spark.createDataFrame(words, "word bigint, ending int, n bigint"), 10)


def test_words_of_a_class_share_its_probability(spark):
    vocabulary = _vocabulary(spark, 4000)
    classes, counts = vocabulary.with_vectors()
    rng = np.random.default_rng(0)
    contexts = rng.normal(0, 1, (language_model.CLASSES, language_model.DIMENSIONS)).astype(np.float32)
    vectors = rng.normal(0, 0.3, (len(counts), language_model.DIMENSIONS)).astype(np.float32)
    sums = 10.0 ** language_model.word_sums(vocabulary, contexts, vectors)
    held = classes[0]
    with_vectors = ((counts + 0.1) * np.exp(contexts[7] @ vectors.T))[classes == held].sum()
    others = vocabulary.class_tokens[held] - counts[classes == held].sum() + 0.1 * (vocabulary.class_words[held] - (classes == held).sum() + 1)
    assert (with_vectors + others) / sums[7, held] == pytest.approx(1, abs=1e-4)


def test_more_text_gives_more_words_a_vector(spark):
    few, many = (len(_vocabulary(spark, n).with_vectors()[0]) for n in (2000, 8000))
    assert 0 < few < many


def test_no_documents_give_no_rows(spark):
    assert language_model.score(spark.createDataFrame([], "doc_id bigint, text string"), F.lit(True)).count() == 0
