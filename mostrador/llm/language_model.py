"""A log-bilinear language model over word classes, trained and applied in Spark.

Frequent words are classes of their own; other words form classes by their
ending.  The two classes before a word predict its class: their context vectors
are added and multiplied with the class's vector.  Noise-contrastive estimation
trains the vectors without normalising.  Scores are normalised exactly: as the
two context positions add up, the sums over all classes for every pair of
contexts are one product of two matrices.

Within its class, a word has the probability of its smoothed count, changed by
what stands before it: each of the more frequent words has a vector of its own
that is multiplied with the context vector of the class before.  The more text
there is, the more words have vectors.  These sums are exact too, as there are
few classes before and few classes of several words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.staging import TEXTS_AT_ONCE, at_most, stage
from mostrador.llm.words import Words, find_words, slices

CLASSES, ENDINGS = 1024, 192
OWN = CLASSES - ENDINGS - 1  # words with a class of their own; class 0 is the end of a text
KNOWN_WORDS = 1 << 18  # words whose counts every worker holds; the others are joined
VECTORS = 8  # words with vectors of their own, for each root of the number of tokens
DIMENSIONS = 16
NOISE = 64
SMOOTH = 0.1
RATE, FIRM = 0.2, 3.0  # steps of the words' vectors, and what keeps those of rare words short


@dataclass
class Vocabulary:
    """Counts of the most frequent words, sorted by hash, with their classes and
    the places of their vectors (-1: none), and totals of all words: texts,
    tokens (with ends), distinct tokens, and per class the tokens and distinct
    words in it.  Words with vectors are in order of their classes."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    places: np.ndarray
    texts: int
    tokens: int
    distinct: int
    class_tokens: np.ndarray
    class_words: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word, and whether it is there."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def with_vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """Classes and counts of the words with vectors."""
        some = np.flatnonzero(self.places >= 0)
        some = some[np.argsort(self.places[some])]
        return self.classes[some], self.counts[some]

    def find_vectors(self, at: np.ndarray, known: np.ndarray, words: Words) -> np.ndarray:
        """Place of each token's vector, with an end after each text."""
        return np.insert(np.where(known, self.places[at] if len(self.places) else -1, -1), words.first[1:], -1)

    def classify(self, words: Words, at: np.ndarray, known: np.ndarray) -> np.ndarray:
        classes = 1 + OWN + _endings(words)
        classes[known] = self.classes[at[known]]
        return classes


def _endings(words: Words) -> np.ndarray:
    """A number under ``ENDINGS`` from each word's last two bytes."""
    last = words.data[words.ends - 1].astype(np.int64)
    before = words.data[np.maximum(words.ends - 2, words.starts)].astype(np.int64)
    fold = lambda x: np.where((x >= 65) & (x <= 90), x + 32, x)
    return (fold(before) * 263 + fold(last) * 7919) % 65521 % ENDINGS


def with_ends(words: Words, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Classes with an end after each text, the two before each, and where the
    texts begin."""
    tokens = np.insert(classes, words.first[1:], 0)
    first = words.first + np.arange(len(words.first))
    one, two = np.concatenate(([0], tokens[:-1])), np.concatenate(([0, 0], tokens[:-2]))[: len(tokens)]
    two[first[:-1]] = 0
    return tokens, one, two, first


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of every word of ``texts`` (text): word, ending, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            hashes, endings = np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held])
            order = np.argsort(hashes)
            hashes = hashes[order]
            at = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
            return pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array(endings[order[at]].astype(np.int32)), pa.array(np.diff(np.append(at, len(hashes))))], names=["word", "ending", "n"])

        for batch in batches:
            for part in slices(batch, 0):
                words = find_words(part.column(0))
                if len(words.starts):
                    held.append((words.hashes, _endings(words)))
                if sum(len(h[0]) for h in held) > 3_000_000:
                    yield flush()
                    held.clear()
        if held:
            yield flush()

    return texts.mapInArrow(run, "word bigint, ending int, n bigint").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def read_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    vectors = int(VECTORS * ((counts.agg(F.sum("n")).first()[0] or 0) ** 0.5))
    top = counts.orderBy(F.desc("n"), "word").limit(max(KNOWN_WORDS, OWN + vectors)).toArrow()
    word, n, ending = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy(), top["ending"].to_numpy()
    classes = np.where(np.arange(len(word)) < OWN, np.arange(len(word)) + 1, 1 + OWN + ending)
    tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tokens[1 + OWN + r.ending], words[1 + OWN + r.ending] = r.n, r.words
    total, distinct = int(tokens.sum()), int(words.sum())
    own = min(OWN, len(word))
    np.subtract.at(tokens, 1 + OWN + ending[:own], n[:own])
    np.subtract.at(words, 1 + OWN + ending[:own], 1)
    tokens[1 : own + 1], words[1 : own + 1] = n[:own], 1
    tokens[0], words[0] = texts, 1
    places = np.full(len(word), -1)
    places[OWN + np.argsort(classes[OWN : OWN + vectors], kind="stable")] = np.arange(len(classes[OWN : OWN + vectors]))
    order = np.argsort(word)
    return Vocabulary(word[order], n[order], classes[order], places[order], texts, total + texts, distinct + (texts > 0), tokens, words)


def class_bias(vocabulary: Vocabulary) -> np.ndarray:
    return np.log((vocabulary.class_tokens + SMOOTH) / (vocabulary.class_tokens.sum() + SMOOTH * CLASSES)).astype(np.float32)


class Trainer:
    """Noise-contrastive estimation with shared noise and adaptive steps."""

    def __init__(self, bias: np.ndarray, model: np.ndarray | None = None):
        self.random = np.random.default_rng(1)
        start = np.concatenate([self.random.normal(0, 0.1, (CLASSES, 3 * DIMENSIONS)).astype(np.float32), bias[:, None]], axis=1)
        self.model = start if model is None else model.copy()
        self.steps = np.full_like(self.model, 1e-2)
        self.noise = bias
        self.cumulated = np.cumsum(np.exp(bias.astype(np.float64)))

    def _move(self, rows: np.ndarray, columns: slice, gradient: np.ndarray) -> None:
        order = np.argsort(rows.astype(np.uint16), kind="stable")
        rows = rows[order]
        at = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
        total, rows = np.add.reduceat(gradient[order], at, axis=0), rows[at]
        self.steps[rows, columns] += total * total
        self.model[rows, columns] += 0.1 * total / np.sqrt(self.steps[rows, columns])

    def learn(self, tokens: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        d = DIMENSIONS
        noise = np.minimum(np.searchsorted(self.cumulated, self.random.random(NOISE) * self.cumulated[-1]), CLASSES - 1)
        context = self.model[one, :d] + self.model[two, d : 2 * d]
        out, noisy = self.model[tokens, 2 * d :], self.model[noise, 2 * d :]
        odds = np.log(NOISE)
        sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
        real = 1 - sigmoid((context * out[:, :d]).sum(1) + out[:, d] - self.noise[tokens] - odds)
        false = -sigmoid(context @ noisy[:, :d].T + noisy[:, d] - self.noise[noise] - odds)
        toward = real[:, None] * out[:, :d] + false @ noisy[:, :d]
        self._move(one, slice(0, d), toward)
        self._move(two, slice(d, 2 * d), toward)
        ahead = np.concatenate([real[:, None] * context, real[:, None]], axis=1)
        away = np.concatenate([false.T @ context, false.sum(0)[:, None]], axis=1)
        self._move(np.concatenate((tokens, noise)), slice(2 * d, 3 * d + 1), np.concatenate((ahead, away)))


def train(texts: DataFrame, vocabulary: Vocabulary, batch_tokens: int = 4096) -> np.ndarray:
    """Train on all ``texts`` (text): each partition from the same start, then
    the average of their models, weighted by their tokens."""
    bias = class_bias(vocabulary)
    names = [f"v{i}" for i in range(3 * DIMENSIONS + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, seen = Trainer(bias), 0
        for batch in batches:
            for part in slices(batch, 0):
                words = find_words(part.column(0))
                tokens, one, two, _ = with_ends(words, vocabulary.classify(words, *vocabulary.find(words.hashes)))
                order = trainer.random.permutation(len(tokens))
                for low in range(0, len(order), batch_tokens):
                    some = order[low : low + batch_tokens]
                    trainer.learn(tokens[some], one[some], two[some])
                seen += len(tokens)
        if seen:
            columns = [pa.array(np.arange(CLASSES, dtype=np.int32)), pa.array(np.full(CLASSES, float(seen)))]
            yield pa.RecordBatch.from_arrays([*columns, *[pa.array(c.astype(np.float64)) for c in trainer.model.T]], names=["class", "seen", *names])

    models = texts.mapInArrow(run, ", ".join(["class int", "seen double", *[f"{n} double" for n in names]]))
    mean = models.groupBy("class").agg(*[(F.sum(F.col(n) * F.col("seen")) / F.sum("seen")).alias(n) for n in names]).orderBy("class").collect()
    return np.array([r[1:] for r in mean], np.float32) if mean else Trainer(bias).model


def word_contexts(model: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """What a class says about the word after it: its context vector, scaled so
    that every dimension varies alike over the corpus."""
    near, weights = model[:, :DIMENSIONS].astype(np.float64), vocabulary.class_tokens + SMOOTH
    near = near - np.average(near, axis=0, weights=weights)
    return (near / np.sqrt(np.average(near**2, axis=0, weights=weights) + 1e-9)).astype(np.float32)


def train_words(texts: DataFrame, vocabulary: Vocabulary, contexts: np.ndarray, batch_tokens: int = 16384) -> np.ndarray:
    """Vectors that tell a word from the others of its class by the class before.

    Noise words come from the same class.  As the contexts stay as they are, each
    partition solves a convex problem, and the average of their vectors, weighted
    by the word's occurrences, is a solution for all."""
    classes, counts = vocabulary.with_vectors()
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(2)
        vectors, steps, seen = np.zeros((len(counts), DIMENSIONS), np.float32), np.full((len(counts), DIMENSIONS), FIRM, np.float32), np.zeros(len(counts))
        before = np.concatenate(([0.0], np.cumsum(counts, dtype=np.float64)))
        low, high = before[np.searchsorted(classes, classes)], before[np.searchsorted(classes, classes, "right")]
        for batch in batches:
            for part in slices(batch, 0):
                words = find_words(part.column(0))
                at, known = vocabulary.find(words.hashes)
                _, one, _, _ = with_ends(words, vocabulary.classify(words, at, known))
                place = vocabulary.find_vectors(at, known, words)
                order = random.permutation(np.flatnonzero(place >= 0))
                for some in (order[k : k + batch_tokens] for k in range(0, len(order), batch_tokens)):
                    real, context = place[some], contexts[one[some]]
                    drawn = low[real] + random.random(len(real)) * (high[real] - low[real])
                    rows = np.concatenate((real, np.minimum(np.searchsorted(before, drawn, "right") - 1, len(counts) - 1)))
                    context = np.concatenate((context, context))
                    chance = 1 / (1 + np.exp(-np.clip((context * vectors[rows]).sum(1), -30, 30)))
                    chance[: len(real)] -= 1
                    sort = np.argsort(rows, kind="stable")
                    rows = rows[sort]
                    first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
                    gradient, rows = np.add.reduceat((context * chance[:, None])[sort], first, axis=0), rows[first]
                    steps[rows] += gradient * gradient
                    vectors[rows] -= RATE * gradient / np.sqrt(steps[rows])
                seen += np.bincount(place[order], minlength=len(counts))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some]), *[pa.array(v) for v in vectors[some].T]], names=["place", "seen", *names])

    vectors = np.zeros((len(counts), DIMENSIONS), np.float32)
    if len(counts):
        found = texts.mapInArrow(run, ", ".join(["place bigint, seen double", *[f"{n} float" for n in names]]))
        mean = found.groupBy("place").agg(*[(F.sum(F.col(n) * F.col("seen")) / F.sum("seen")).cast("float").alias(n) for n in names]).toArrow()
        vectors[mean["place"].to_numpy()] = np.stack([mean[n].to_numpy() for n in names], axis=1)
    return vectors


def word_sums(vocabulary: Vocabulary, contexts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """log10 of the weights of all words of each class, after each class."""
    classes, counts = vocabulary.with_vectors()
    total = np.tile(vocabulary.class_tokens + SMOOTH * (vocabulary.class_words + 1), (CLASSES, 1))
    if len(counts):
        held, first = np.unique(classes, return_index=True)
        some = max(1, (1 << 24) // len(counts))
        for low in range(0, CLASSES, some):
            change = np.expm1(contexts[low : low + some] @ vectors.T) * (counts + SMOOTH)
            total[low : low + some, held] += np.add.reduceat(change, first, axis=1)
    return np.log10(total).astype(np.float32)


def log_tables(model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 weights of each class after each context, for both positions, with
    the nearer one's bias in it, and the log10 sums over all classes."""
    d = DIMENSIONS
    one, two = model[:, :d] @ model[:, 2 * d : 3 * d].T + model[:, 3 * d], model[:, d : 2 * d] @ model[:, 2 * d : 3 * d].T
    total = np.log(np.exp(one.astype(np.float64)) @ np.exp(two.astype(np.float64)).T)
    return np.stack([one, two]).astype(np.float32) / np.log(10), (total / np.log(10)).astype(np.float32)


def score(documents: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows where ``training`` holds and score all of them.

    Tokens are words (A-Z read as a-z) and one end per text; a null text has
    only its end.  Per row: id, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (log10
    probability under smoothed word counts) and ``score`` (under the model).
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learned = rows.filter("training").select("text")
    counts = stage(count_words(learned))
    vocabulary = read_vocabulary(counts, learned.count())
    base_of = np.log10(vocabulary.tokens + SMOOTH * (vocabulary.distinct + 1))
    with at_most(documents.sparkSession, TEXTS_AT_ONCE):
        model = train(learned, vocabulary)
        contexts = word_contexts(model, vocabulary)
        vectors = train_words(learned, vocabulary, contexts)
    class_of = word_sums(vocabulary, contexts, vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (near, far), total = log_tables(model)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, 1):
                words = find_words(part.column(1))
                at, known = vocabulary.find(words.hashes)
                classes = vocabulary.classify(words, at, known)
                tokens, one, two, first = with_ends(words, classes)
                count = np.zeros(len(tokens))
                ends = first[1:] - 1
                inner = np.ones(len(tokens), bool)
                inner[ends] = False
                count[inner] = np.where(known, vocabulary.counts[at] if len(vocabulary.counts) else 0, 0)
                count[ends] = vocabulary.texts
                word = np.log10(count + SMOOTH)
                place = vocabulary.find_vectors(at, known, words)
                own = np.flatnonzero(place >= 0)
                within = np.where(tokens <= OWN, 0, word - class_of[one, tokens])
                within[own] += (contexts[one[own]] * vectors[place[own]]).sum(1) / np.log(10)
                chance = near[one, tokens] + far[two, tokens] - total[one, two] + within
                sums = [np.add.reduceat(x, first[:-1]) if len(first) > 1 else x for x in (word - base_of, chance, (count > 0).astype(np.int64))]
                n = part.num_rows
                rare = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(~known)))[words.first].astype(np.int32)), pa.array(words.hashes[~known].view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(row + np.arange(n)), part.column(0), part.column(2), pa.array(np.diff(first)), pa.array(sums[2]), pa.array(sums[0]), pa.array(sums[1]), rare], names=["row", "id", "training", "n_tokens", "n_known", "base", "score", "rare"])
                row += n

    kind = documents.schema[id_col].dataType.simpleString()
    scored = stage(rows.select("id", "text", "training").mapInArrow(run, f"row bigint, id {kind}, training boolean, n_tokens bigint, n_known bigint, base double, score double, rare array<bigint>"))
    more = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    more = more.groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10((F.col("n") + SMOOTH) / SMOOTH)).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        F.col("id").alias(id_col), (~F.col("training")).alias("held_out"), "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"), (F.col("base") + gain).alias("base_score"), (F.col("score") + gain).alias("score"),
    )
