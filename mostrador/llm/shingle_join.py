"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Two documents link when their sets of distinct word shingles overlap by at
least ``percent`` of their union.  The join never compares all documents:

* documents with equal sets form a class, and only classes are joined;
* each set is ordered rare shingles first; sets that similar must share one of
  the first few shingles (the prefix), so classes meet on those only;
* shingles that the same classes share, such as those of a common passage,
  bring the same pairs, so one of them stands for all;
* set sizes, positions of the shared shingle and parity bitmaps of the sets
  bound the overlap from above and discard most pairs;
* each pair that is left is verified once, on the whole sets.  Only the texts of
  such pairs travel, and their sets are made where two of them meet: a text takes
  a fraction of the room of its hashed shingles.

The classes of each shingle are first tried in chains, shuffled per shingle and
round.  Pairs that such links already connect need no check of their own; all
others follow.  A group of
many near copies thus takes work in proportion to its size, and no link between
components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.graph import components
from mostrador.llm.staging import at_most, discard, small, stage
from mostrador.llm.words import distinct, find_words, mix, shingle_hashes, slices

FREQUENT_SHINGLES = 1 << 18  # only the order within a set depends on it, never the result
BITMAP_LONGS = 16  # of the shortest bitmap; a set of n shingles has 2n bits or more
BRIEF_LONGS = 16  # of the bitmap that prefix rows carry along
MOST_SEEN = 100_000  # sets that a task remembers, to pass over their copies
COUNTED_AT_ONCE = 3_000_000  # shingles among which a task looks for frequent ones
PAIRS_PER_BATCH = 256  # pairs sent to a worker at once, each with two whole texts
CHAIN_REACH = (1, 8)  # how far apart in a chain two classes are tried, by round

_PROFILE = "id bigint, n_shingles bigint, print bigint, shingle bigint, documents bigint"
_PREFIX = "shingle bigint, n int, print bigint, position int"
_BITMAPS = "id bigint, n int, bitmap array<bigint>, brief array<bigint>"


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text in a batch (id, text)."""
    for part in slices(batch, 1):
        words = find_words(part.column(1))
        for low, high in zip(words.first[:-1], words.first[1:]):
            yield distinct(shingle_hashes(words.hashes[low:high], size))


def set_print(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of a set, as a signed number."""
    return int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64))


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit per range of hashes: whether the set has an odd number there.  The
    more shingles, the more bits, so that sets of any size tell apart."""
    bits = 64 * BITMAP_LONGS
    while bits < 2 * len(shingles):
        bits *= 2
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def profile(documents: DataFrame, size: int) -> DataFrame:
    """Per document its set's size and fingerprint; besides, rows with
    ``shingle`` and ``documents``: shingles that recur among some of a task's
    texts."""
    names = ["id", "n_shingles", "print", "shingle", "documents"]

    def often(held: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate([*held, np.zeros(0, np.uint64)])
        every.sort()
        found = every[3:][every[3:] == every[:-3]]  # those in four texts or more, three times less
        at = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
        counts = np.diff(at, append=len(found)) + 3
        empty = pa.nulls(len(at), pa.int64())
        return pa.RecordBatch.from_arrays([empty, empty, empty, _signed(found[at]), pa.array(counts.astype(np.int64))], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for part in (part for batch in batches for part in slices(batch, 1)):
            sets = list(shingle_sets(part, size))
            empty = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_print(s) for s in sets], pa.int64()), empty, empty], names=names)
            held += sets
            if sum(map(len, held)) >= COUNTED_AT_ONCE:
                yield often(held)
                held.clear()
        yield often(held)

    return documents.mapInArrow(run, _PROFILE)


def prefixes(documents: DataFrame, size: int, percent: int, frequent: np.ndarray, counts: np.ndarray) -> DataFrame:
    """The rarest shingles of each distinct set, as many as a similar set
    cannot miss altogether."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for part in (part for batch in batches for part in slices(batch, 1)):
            heads, sizes, prints = [], [], []
            for shingles in shingle_sets(part, size):
                n = len(shingles)
                key = (n, set_print(shingles))
                if not n or key in seen:
                    continue
                if len(seen) == MOST_SEEN:
                    seen.clear()
                seen.add(key)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                    often = np.where(frequent[at] == shingles, counts[at], 0)
                    if often.any():
                        shingles = shingles[np.argsort(often, kind="stable")]
                heads.append(shingles[: n - -(-percent * n // 100) + 1])
                sizes.append(n)
                prints.append(key[1])
            if heads:
                lengths = np.array([len(h) for h in heads])
                position = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                yield pa.RecordBatch.from_arrays(
                    [_signed(np.concatenate(heads)), pa.array(np.repeat(sizes, lengths).astype(np.int32)), pa.array(np.repeat(np.array(prints, np.int64), lengths)), pa.array(position.astype(np.int32))],
                    names=["shingle", "n", "print", "position"],
                )

    return documents.mapInArrow(run, _PREFIX)


def shared_shingles(prefix: DataFrame) -> DataFrame:
    """Prefix rows of the shingles that several classes share, one per shingle
    and class.  Of shingles with the same classes only the lowest is left: two
    similar sets pass the filters at each shingle they share."""
    by_class = Window.partitionBy("shingle").orderBy("n", "print")
    so_far = by_class.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_class = F.struct("n", "print")
    rows = prefix.select("*", F.lead(of_class).over(by_class).alias("after"), F.first(of_class).over(so_far).alias("lowest"))
    rows = rows.filter((F.col("after") != of_class) | F.col("after").isNull() & (F.col("lowest") != of_class)).drop("after", "lowest")
    together = Window.partitionBy("shingle")
    rows = stage(rows.select("*", F.count("*").over(together).alias("held"), F.bit_xor(F.xxhash64("n", "print")).over(together).alias("holders")))
    kept = rows.groupBy("held", "holders").agg(F.min("shingle").alias("shingle")).select("shingle")
    return rows.drop("held", "holders").join(small(stage(kept)), "shingle", "left_semi")


def _may_link(percent: int, a: str, b: str) -> Column:
    """Length and positional filter of two prefix rows with a common shingle."""
    n_a, n_b, i, j = (F.col(x) for x in (f"{a}.n", f"{b}.n", f"{a}.position", f"{b}.position"))
    most = F.least(i, j) + 1 + F.least(n_a - i - 1, n_b - j - 1)
    return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & ((100 + percent) * most >= percent * (n_a + n_b))


def _alike(percent: int, apart: Column, n: Column) -> Column:
    """Suffix filter: two sets of ``n`` shingles together differ in at least one
    for every bit in which their parity bitmaps differ."""
    return (100 + percent) * apart <= (100 - percent) * n


def _bits_apart(a: Column, b: Column) -> Column:
    """Differing bits of two bitmaps; the longer one is folded to the other's
    length, which is half of it for sets of similar size."""

    def fold(bitmap: Column, other: Column) -> Column:
        half = F.size(bitmap) / 2
        halves = F.zip_with(F.slice(bitmap, 1, half.cast("int")), F.slice(bitmap, half.cast("int") + 1, half.cast("int")), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bitmap) > F.size(other), halves).otherwise(bitmap)

    both = F.zip_with(fold(a, b), fold(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(both, F.lit(0), lambda total, bits: total + bits)


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def member_bitmaps(documents: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Set sizes and parity bitmaps of the documents with the given distinct ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, 1)):
            found = list(shingle_sets(part, size))
            bitmaps = [_parity_bitmap(s) for s in found]
            briefs = [np.bitwise_xor.reduce(b.reshape(-1, BRIEF_LONGS), 0) for b in bitmaps]
            longs = lambda rows: pa.array(rows, pa.list_(pa.int64()))
            columns = [part.column(0), pa.array([len(s) for s in found], pa.int32()), longs(bitmaps), longs(briefs)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "bitmap", "brief"])

    return documents.join(small(ids), "id", "left_semi").mapInArrow(run, _BITMAPS)


def verify(pairs: DataFrame, bitmaps: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the distinct pairs (a, b) whose whole sets are similar."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.concat_arrays([batch.column(2), batch.column(3)]).dictionary_encode()
            sets = list(shingle_sets(pa.RecordBatch.from_arrays([texts.dictionary] * 2, names=["id", "text"]), size))
            at = texts.indices.to_numpy()
            keep = []
            for x, y in zip(at[: batch.num_rows], at[batch.num_rows :]):
                both = np.sort(np.concatenate((sets[x], sets[y])))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(keep, pa.bool_())) for k in (0, 1)], names=["a", "b"])

    ends = small(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    bitmaps = bitmaps.join(ends, "id", "left_semi")
    x, y = (bitmaps.select(F.col("id").alias(k), F.struct("n", "bitmap").alias(f"set_{k}")) for k in "ab")
    alike = _alike(percent, _bits_apart(F.col("set_a.bitmap"), F.col("set_b.bitmap")), F.col("set_a.n") + F.col("set_b.n"))
    possible = stage(pairs.join(x, "a").join(y, "b").filter(alike).select("a", "b"))
    needed = small(possible.select(F.col("a").alias("id")).union(possible.select("b")).distinct())
    texts = stage(documents.join(needed, "id", "left_semi"))
    x, y = (texts.select(F.col("id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    with at_most(texts.sparkSession, PAIRS_PER_BATCH):
        links = stage(possible.join(x, "a").join(y, "b").select("a", "b", "text_a", "text_b").mapInArrow(similar, "a bigint, b bigint"))
    discard(possible, texts)
    return links


def _merged(rows: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Component renamings (id, component_id) that new links between ids
    bring, and the rows under them without the shingles whose rows are now all
    in one component."""
    owner = rows.select("id", "component_id").distinct()
    ends = [owner.select(F.col("id").alias(x), F.col("component_id").alias(f"component_{x}")) for x in "ab"]
    joined = components(links.join(ends[0], "a").join(ends[1], "b"), "component_a", "component_b")
    renamed = rows.join(small(joined.select(F.col("id").alias("component_id"), F.col("component_id").alias("merged"))), "component_id", "left")
    renamed = renamed.select("shingle", "id", "n", "position", F.coalesce("merged", "component_id").alias("component_id"))
    together = Window.partitionBy("shingle")
    open_ = F.min("component_id").over(together) < F.max("component_id").over(together)
    return joined, stage(renamed.withColumn("open", open_).filter("open").drop("open"))


def link_classes(rows: DataFrame, bitmaps: DataFrame, documents: DataFrame, size: int, percent: int) -> list[DataFrame]:
    """Renamings of components, to be applied in turn, that join all classes
    connected by similar pairs.  ``rows`` holds the shared prefix shingles."""
    rows = stage(rows.withColumn("component_id", F.col("id")))
    tried, renamings = None, []
    for reach in (*CHAIN_REACH, None):
        if reach:
            chain = Window.partitionBy("shingle").orderBy(F.xxhash64("shingle", "id", F.lit(reach)))
            x = F.struct("id", "n", "position", "component_id")
            near = rows.select("component_id", x.alias("x"), F.array(*[F.lag(x, k).over(chain) for k in range(1, reach + 1)]).alias("near"))
            pairs = near.select("x", F.explode(F.expr("filter(near, y -> y.component_id <> component_id)")).alias("y")).filter(_may_link(percent, "x", "y"))
        else:
            held = rows.groupBy("shingle", "component_id").agg(F.count("*").alias("held"))
            largest = held.groupBy("shingle").agg(F.max_by("component_id", F.struct("held", "component_id")).alias("largest"))
            rest = rows.join(largest, "shingle").join(small(bitmaps.select("id", "brief")), "id")
            apart = F.expr("x.shingle = y.shingle and x.component_id <> y.component_id and (y.component_id = y.largest or x.id < y.id)")
            bits = sum((F.bit_count(F.col("x.brief")[i].bitwiseXOR(F.col("y.brief")[i])) for i in range(BRIEF_LONGS)), F.lit(0))
            pairs = rest.filter("component_id <> largest").alias("x").join(rest.alias("y"), apart & _may_link(percent, "x", "y") & _alike(percent, bits, F.col("x.n") + F.col("y.n")))
        pairs = pairs.select(*_pair("x.id", "y.id"))
        pairs = pairs.distinct()
        pairs = stage(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        tried = pairs if tried is None else tried.unionByName(pairs)
        links = verify(pairs, bitmaps, documents, size, percent)
        renaming, following = _merged(rows, links)
        renamings.append(renaming)
        discard(rows, links)
        rows = following
    return renamings


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``documents``: the id, ``n_shingles`` (size of its
    set) and ``component_id`` (smallest id that links reach, its own included).

    Words are runs of other than ASCII white space, A-Z read as a-z.  A text
    of fewer than ``size`` words is one shingle; null and blank texts have none
    and link with nothing.  Rows with the same id count as one document.  A row
    without id gets no component.  Other columns are ignored.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    profiles = stage(profile(texts, size))
    frequent = profiles.filter("shingle is not null").groupBy("shingle").agg(F.sum("documents").alias("documents"))
    frequent = frequent.orderBy(F.desc("documents"), "shingle").limit(FREQUENT_SHINGLES).toArrow()
    shingles = frequent["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    sized = profiles.filter("shingle is null")
    known = sized.filter("id is not null and n_shingles > 0")
    classes = stage(known.groupBy(F.col("n_shingles").cast("int").alias("n"), "print").agg(F.min("id").alias("id")))

    prefix = prefixes(texts.filter("id is not null"), size, percent, shingles[order], frequent["documents"].to_numpy()[order])
    shared = shared_shingles(prefix).join(small(classes.select("n", "print", "id")), ["n", "print"])
    shared = stage(shared.select("shingle", "id", "n", "position"))
    bitmaps = stage(member_bitmaps(texts, shared.select("id").distinct(), size))

    owner = classes.select("n", "print", F.col("id").alias("component_id"))
    for renaming in link_classes(shared, bitmaps, texts, size, percent):
        owner = owner.join(renaming.select(F.col("id").alias("component_id"), F.col("component_id").alias("merged")), "component_id", "left")
        owner = owner.select("n", "print", F.coalesce("merged", "component_id").alias("component_id"))
    discard(shared, bitmaps)
    found = sized.join(owner, (F.col("n_shingles") == owner.n) & (sized.print == owner.print), "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
