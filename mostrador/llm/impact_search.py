"""Ranked word search over all documents, for a set of queries at once.

A document's score is the sum of its *impacts*: what each query word in it
counts for, by how rare the word is and how often it occurs for the document's
length.  Most documents need not be scored in full.  The highest impact that a
word has anywhere bounds what it can add; words whose bounds together stay below
the last score on a query's list can't put a document there, so only documents
with another word are looked at.

Common words often come together, yet no document gives all of them their highest
impact.  So frequent words are paired, and the documents that hold both tell the
highest *joint* impact of a pair.  With that as the bound of two words, more of a
query's words fall below the line, and more documents are passed over.

Queries are handled in blocks; each block's words travel to the tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.staging import stage
from mostrador.llm.words import distinct, find_words, slices

QUERIES_AT_ONCE = 1000
DOCUMENTS_AT_ONCE = 512  # scored together by a task
PAIRED_WORDS = 12  # most frequent words of a query that may form pairs
_NO_ID = np.iinfo(np.int64).max
_INDEX = "id bigint, length bigint, words binary, counts binary"
_BOUNDS = "pair boolean, number int, highest bigint"
_FOUND = "query int, id bigint, score bigint"
#: Letters, digits and all bytes of characters beyond ASCII form words.
_KINDS = np.array([int(byte >= 0x80 or chr(byte).isalnum()) for byte in range(256)], np.uint8)


@dataclass
class Queries:
    """A block of queries: ``words`` are the hashes of all their words, sorted;
    entry ``e`` says that query ``query[e]`` has the word ``word[e]``."""

    words: np.ndarray
    query: np.ndarray
    word: np.ndarray
    weight: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    pair: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # of each word, or -1

    @classmethod
    def read(cls, texts: pa.Array) -> "Queries":
        found = find_words(texts, kinds=_KINDS)
        own = [distinct(found.hashes[low:high]) for low, high in zip(found.first[:-1], found.first[1:])]
        words = distinct(np.concatenate([*own, np.zeros(0, np.uint64)]))
        query = np.repeat(np.arange(len(own)), [len(x) for x in own])
        return cls(words, query, np.searchsorted(words, np.concatenate([*own, np.zeros(0, np.uint64)])))

    def weigh(self, documents: int, holding: np.ndarray) -> None:
        """Set the words' weights, and pair words that many documents hold and
        many queries have in common."""
        self.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        together: Counter = Counter()
        for query in range(int(self.query.max(initial=-1)) + 1):
            words = self.word[self.query == query]
            words = sorted(words[np.argsort(-holding[words], kind="stable")][:PAIRED_WORDS].tolist())
            together.update((a, b) for i, a in enumerate(words) for b in words[i + 1 :])
        self.pair, pairs = np.full(len(self.words), -1), 0
        for (a, b), _ in sorted(together.items(), key=lambda x: (-x[1], -min(holding[list(x[0])]), x[0])):
            if self.pair[a] < 0 and self.pair[b] < 0:
                self.pair[[a, b]], pairs = pairs, pairs + 1


def index(documents: DataFrame, queries: Queries) -> DataFrame:
    """Per document with words: its length, and which of the queries' words it
    holds how often (32-bit numbers)."""
    words = queries.words
    likely = np.zeros(1 << 20, bool)
    likely[(words >> np.uint64(44)).astype(np.int64)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, 1)):
            found = find_words(part.column(1), kinds=_KINDS)
            at = np.flatnonzero(likely[(found.hashes >> np.uint64(44)).astype(np.int64)])
            word = np.minimum(np.searchsorted(words, found.hashes[at]), len(words) - 1)
            known = words[word] == found.hashes[at]
            row = np.searchsorted(found.first, at[known], "right") - 1
            key, counts = np.unique(row * len(words) + word[known], return_counts=True)
            ends = 4 * np.searchsorted(key, np.arange(part.num_rows + 1) * len(words))
            cells = lambda x: pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(x.astype("<i4"))])
            made = pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(found.first)), cells(key % len(words)), cells(counts)], names=["id", "length", "words", "counts"])
            yield made.filter(pa.array(np.diff(found.first) > 0))

    return documents.mapInArrow(run, _INDEX)


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.int64)


@dataclass
class Impacts:
    """Impacts of the queries' words in a few documents, by document and word."""

    ids: np.ndarray
    row: np.ndarray
    word: np.ndarray
    impact: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch], weight: np.ndarray, documents: int, length: int) -> Iterator["Impacts"]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                word, count = _numbers(part.column(2)), _numbers(part.column(3))
                row = np.repeat(np.arange(part.num_rows), np.array([len(x) // 4 for x in part.column(2).to_pylist()], np.int64))
                norm = 10 + 90 * part.column(1).to_numpy() * documents // length
                impact = weight[word] * (1_000_000_000 * count // (1000 * count + 8 * norm[row]))
                yield cls(part.column(0).fill_null(_NO_ID).to_numpy(), row, word, impact)


def highest_impacts(indexed: DataFrame, queries: Queries, documents: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest impact of each word, and the highest joint impact of each
    pair in the documents that hold both."""
    weight, pair = queries.weight, queries.pair

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, joint = np.zeros(len(weight), np.int64), np.zeros(int(pair.max(initial=-1)) + 1, np.int64)
        for part in Impacts.read(batches, weight, documents, length):
            np.maximum.at(single, part.word, part.impact)
            paired = np.flatnonzero(pair[part.word] >= 0)
            key, place, count = np.unique(part.row[paired] * len(joint) + pair[part.word[paired]], return_inverse=True, return_counts=True)
            total = np.bincount(place, part.impact[paired], len(key)).astype(np.int64)
            np.maximum.at(joint, key[count == 2] % max(len(joint), 1), total[count == 2])
        for is_pair, found in ((False, single), (True, joint)):
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([is_pair] * len(at), pa.bool_()), pa.array(at.astype(np.int32)), pa.array(found[at])], names=["pair", "number", "highest"])

    rows = indexed.mapInArrow(run, _BOUNDS).groupBy("pair", "number").agg(F.max("highest").alias("highest")).toArrow()
    bounds = np.zeros(len(weight), np.int64), np.zeros(int(pair.max(initial=-1)) + 1, np.int64)
    is_pair, number, highest = (rows.column(i).to_numpy() for i in range(3))
    for kind, into in enumerate(bounds):
        into[number[is_pair == bool(kind)]] = highest[is_pair == bool(kind)]
    return bounds


def reachable(queries: Queries, single: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """Per entry: the most that its word and all words of the query with lower
    bounds can add up to.  Two words of a pair count as one."""
    pair = queries.pair[queries.word]
    both = Counter(zip(queries.query.tolist(), pair.tolist()))
    bound, total = single[queries.word], np.zeros(len(pair), np.int64)
    for query in range(int(queries.query.max(initial=-1)) + 1):
        units: dict = {}
        for entry in np.flatnonzero(queries.query == query).tolist():
            paired = pair[entry] >= 0 and both[query, int(pair[entry])] == 2
            units.setdefault(("pair", int(pair[entry])) if paired else ("word", entry), []).append(entry)
        # A document with only one word of a pair has that word's impact at most.
        most = {unit: max(int(bound[entries].max()), int(joint[unit[1]]) if unit[0] == "pair" else 0) for unit, entries in units.items()}
        reached = 0
        for unit in sorted(units, key=lambda unit: (most[unit], unit)):
            reached += most[unit]
            total[units[unit]] = reached
    return total


def best_documents(indexed: DataFrame, queries: Queries, reach: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents per query."""
    order = np.argsort(queries.word, kind="stable")
    query, word, reach = queries.query[order], queries.word[order], reach[order]
    by_query = np.argsort(query, kind="stable")
    first = np.searchsorted(query[by_query], np.arange(int(query.max(initial=-1)) + 2))
    weight, words, n = queries.weight, len(queries.words), len(first) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64) for _ in range(3)]  # query, id, score
        least = np.zeros(n, np.int64)  # a document must reach this to get on a query's list
        for part in Impacts.read(batches, weight, documents, length):
            rows = len(part.ids)
            needed = reach >= np.maximum(least, 1)[query]
            entries = np.flatnonzero(needed)
            start = np.searchsorted(word[entries], np.arange(words + 1))
            times = np.diff(start)[part.word]
            ends = np.cumsum(times)
            if not len(ends) or not ends[-1]:
                continue
            own = query[entries[np.repeat(start[part.word] - ends + times, times) + np.arange(ends[-1])]]
            score = np.bincount(own * rows + np.repeat(part.row, times), np.repeat(part.impact, times), n * rows)
            spare = np.zeros(n, np.int64)
            np.maximum.at(spare, query[~needed], reach[~needed])
            at = np.flatnonzero(score)
            at = at[score[at] + spare[at // rows] >= least[at // rows]]
            score = score[at].astype(np.int64)
            # The words passed over so far, for the documents that may get on a list.
            low, high = first[at // rows], first[at // rows + 1]
            ends = np.cumsum(high - low)
            if len(at):
                entry = by_query[np.repeat(low - ends + high - low, high - low) + np.arange(ends[-1])]
                place = np.repeat(np.arange(len(at)), high - low)
                place, entry = place[~needed[entry]], entry[~needed[entry]]
                key = at[place] % rows * words + word[entry]
                there = part.row * words + part.word
                found = np.minimum(np.searchsorted(there, key), len(there) - 1)
                score += np.bincount(place, np.where(there[found] == key, part.impact[found], 0), len(at)).astype(np.int64)
            good = (score > 0) & (score >= least[at // rows])
            held = [np.concatenate(x) for x in zip(held, (at[good] // rows, part.ids[at[good] % rows], score[good]))]
            ranked = np.lexsort((held[1], -held[2], held[0]))
            held = [x[ranked] for x in held]
            begins = np.searchsorted(held[0], np.arange(n))
            place = np.arange(len(ranked)) - begins[held[0]]
            full = held[0][place == k - 1]
            least[full] = held[2][place == k - 1]
            held = [x[place < k] for x in held]
        ids = pa.array(held[1], mask=held[1] == _NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(held[0].astype(np.int32)), ids, pa.array(held[2])], names=["query", "id", "score"])

    return indexed.mapInArrow(run, _FOUND)


def search(documents: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query:
    ``query_col``, ``rank`` (from 1), ``id_col`` and ``score``.

    Words are runs of letters, digits and characters beyond ASCII, A-Z read as
    a-z; null texts have none.  Equal scores rank by ascending id, rows without id
    last.  Every row is a document of its own, repeated ones too.  Repeated
    queries count once; those without words, or whose words no document holds,
    get no row.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("item"), F.col(query_text_col).alias("text")).distinct()
    blocks = -(-asked.count() // QUERIES_AT_ONCE)
    spark, kind = documents.sparkSession, asked.schema["item"].dataType.simpleString()
    out = spark.createDataFrame([], f"`{query_col}` {kind}, rank int, `{id_col}` bigint, score bigint")
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        wanted = Queries.read(rows.column("text").combine_chunks())
        if not len(wanted.words):
            continue
        indexed = stage(index(texts, wanted))
        documents_with, length = indexed.agg(F.count("*"), F.sum("length")).first()
        if not documents_with:
            continue
        wanted.weigh(documents_with, _holding(indexed, len(wanted.words)))
        reach = reachable(wanted, *highest_impacts(indexed, wanted, documents_with, length))
        best = best_documents(indexed, wanted, reach, documents_with, length, k)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
        best = best.withColumn("rank", place).filter(F.col("rank") <= k)
        names = spark.createDataFrame(pa.table({"query": pa.array(range(len(rows)), pa.int32()), "item": rows.column("item")}))
        found = best.join(F.broadcast(names), "query")
        out = out.unionByName(found.select(F.col("item").alias(query_col), "rank", F.col("id").alias(id_col), "score"))
    return out


def _holding(indexed: DataFrame, words: int) -> np.ndarray:
    """How many documents hold each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(words, np.int64)
        for batch in batches:
            held += np.bincount(_numbers(batch.column(0)), minlength=words)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(held[at])], names=["word", "documents"])

    rows = indexed.select("words").mapInArrow(run, "word int, documents bigint").groupBy("word").agg(F.sum("documents").alias("documents")).toArrow()
    held = np.zeros(words, np.int64)
    held[rows.column("word").to_numpy()] = rows.column("documents").to_numpy()
    return held
