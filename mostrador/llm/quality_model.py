"""Quality classifier by importance resampling.

Two generative models of hashed n-grams are fitted on labelled documents: one
on the target (good and not toxic), one on all of them (raw).  The weight of a
document is the log ratio of its probabilities under both.  Gumbel noise on the
weights and a cut at the k-th largest draw k documents without replacement, in
proportion to their importance.

N-grams are whole words and their first letters, so that a word's other forms
count too.  In the models an n-gram counts once per document.  The weight is
relative to a document's length, as long documents hold more of everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.staging import stage
from mostrador.llm.words import SPACES, distinct, find_words, slices

SMOOTH = 1.0  # documents added to both counts of an n-gram
PIECES = range(4, 9)  # bytes of a longer word's beginning that are n-grams too
PASSAGE = 100  # words that a weight refers to
REPEATED = 0  # n-gram of a word that stands three times in a row
NONE = 1  # stands for a piece that a short word lacks


def _kinds() -> np.ndarray:
    """Letters and digits make up words, other characters words of their own."""
    kinds = np.full(256, 2, np.uint8)
    kinds[list(SPACES)] = 0
    kinds[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
    return kinds


def find_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and distinct word of every word in a column of texts, and the
    n-grams of each distinct word: its 64-bit hash and the bytes of its pieces."""
    words = find_words(texts, kinds=_kinds())
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    again = np.zeros(len(text), bool)
    again[2:] = (words.hashes[2:] == words.hashes[1:-1]) & (words.hashes[2:] == words.hashes[:-2]) & (text[2:] == text[:-2])
    hashes, first, word = np.unique(np.where(again, np.uint64(REPEATED), words.hashes), return_index=True, return_inverse=True)
    ngrams = np.full((len(hashes), 1 + len(PIECES)), NONE, np.uint64)
    ngrams[:, 0] = hashes
    starts, ends, piece = words.starts[first], words.ends[first], np.zeros(len(first), np.uint64)
    for size in range(1, PIECES.stop):
        letter = words.data[np.minimum(starts + size, ends) - 1].astype(np.uint64)
        letter[(letter >= 65) & (letter <= 90)] += np.uint64(32)
        piece |= letter << np.uint64(8 * size - 8)
        if size in PIECES:
            longer = (ends - starts > size) & (hashes != REPEATED)
            ngrams[longer, 1 + PIECES.index(size)] = piece[longer]
    return text, word, ngrams


def fit(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """N-grams in ascending order and their log ratios.  ``labelled`` has a text
    and whether it is a target.  An n-gram of a single document says nothing
    about others and is left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                target = part.column(1).to_numpy(zero_copy_only=False).astype(bool)
                text, word, ngrams = find_ngrams(part.column(0))
                once = distinct((text * len(ngrams) + word).astype(np.uint64)).astype(np.int64)
                held, which = np.unique(ngrams, return_inverse=True)
                which = which.reshape(ngrams.shape)[once % max(len(ngrams), 1)]
                once = distinct((which * len(target) + (once // max(len(ngrams), 1))[:, None]).ravel().astype(np.uint64)).astype(np.int64)
                which, text = once // len(target), once % len(target)
                raw, good = np.bincount(which, minlength=len(held)), np.bincount(which[target[text]], minlength=len(held))
                real = held != NONE
                columns = [np.append(held[real].view(np.int64), NONE), np.append(raw[real], len(target)), np.append(good[real], target.sum())]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["ngram", "raw", "target"])

    counts = stage(labelled.mapInArrow(run, "ngram bigint, raw bigint, target bigint").groupBy("ngram").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))
    texts = counts.filter(F.col("ngram") == NONE).first()
    if texts is None or not texts.target:
        return np.zeros(0, np.uint64), np.zeros(0, np.float32)
    ratio = F.log((F.col("target") + SMOOTH) / (F.col("raw") * F.lit(texts.target / texts.raw) + SMOOTH))
    found = counts.filter((F.col("ngram") != NONE) & (F.col("raw") > 1)).select("ngram", ratio.cast("float").alias("ratio")).toArrow()
    ngrams, ratios = found["ngram"].to_numpy().view(np.uint64), found["ratio"].to_numpy()
    order = np.argsort(ngrams)
    return ngrams[order], ratios[order]


def weigh(documents: DataFrame, model: tuple[np.ndarray, np.ndarray], id_col: str, text_col: str) -> DataFrame:
    """Log importance weight of each document per ``PASSAGE`` words; a shorter
    one has the sum of its words."""
    known, ratios = np.append(model[0], np.uint64(2**64 - 1)), np.append(model[1], np.float32(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                text, word, ngrams = find_ngrams(part.column(1))
                at = np.minimum(np.searchsorted(known, ngrams), len(known) - 1)
                ratio = np.where(known[at] == ngrams, ratios[at], 0).sum(1, dtype=np.float64)
                total, n = np.bincount(text, ratio[word], part.num_rows), np.bincount(text, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(total * PASSAGE / np.maximum(n, PASSAGE), pa.float64())], names=["id", "weight"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, weight double")


def classify(documents: DataFrame, labels: DataFrame, target: Column | str, least_weight: float = -2.0, temperature: float = 0.05, most_labelled: int = 200_000, id_col: str = "doc_id", text_col: str = "text", share: float | None = None) -> DataFrame:
    """Per row of ``documents``: id, ``log_weight`` and ``kept``; with a ``share``
    also ``drawn``.

    The models are fitted on ``most_labelled`` labelled documents or so at
    most; ``target`` is a condition on the columns of ``labels``.  As many
    documents are drawn as have ``least_weight``; a low ``temperature`` keeps
    the noise from drawing much worse ones, so ``kept`` serves as a filter.
    ``drawn`` is a sample of that share of the documents in proportion to their
    importance, at temperature 1: likelier among good documents, possible for
    all.  Repeated rows are weighed alike.  Null texts count as empty and
    weigh 0, as do all documents if nothing is labelled as target.
    """
    target = F.expr(target) if isinstance(target, str) else target
    labels = labels.select(F.col(id_col).alias("labelled"), F.coalesce(target, F.lit(False)).alias("target")).filter("labelled is not null")
    fitted = most_labelled / max(labels.count(), 1)
    if fitted < 1:
        labels = labels.filter(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < int(1_000_000 * fitted))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = texts.join(F.broadcast(labels), F.col("id") == F.col("labelled")).select("text", "target")
    weights = stage(weigh(documents, fit(labelled), id_col, text_col))
    rows, k = weights.agg(F.count("*"), F.count(F.when(F.col("weight") > least_weight, 1))).first()
    draws = [_draw(weights, rows, k, temperature, 7).alias("kept")]
    if share is not None:
        draws.append(_draw(weights, rows, round(share * rows), 1.0, 11).alias("drawn"))
    return weights.select(F.col("id").alias(id_col), F.col("weight").alias("log_weight"), *draws)


def _draw(weights: DataFrame, rows: int, k: int, temperature: float, seed: int) -> Column:
    """Whether a row of ``weights`` is among ``k`` drawn without replacement, in
    proportion to the exponential of its weight over ``temperature``: the k
    largest sums of weight and Gumbel noise.  Equal ids get equal noise."""
    if not 0 < k < rows:
        return F.lit(k > 0)
    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    key = F.col("weight") / temperature - F.log(-F.log(uniform))
    return key > weights.agg(F.percentile_approx(key, (rows - k) / rows, 1_000_000)).first()[0]
