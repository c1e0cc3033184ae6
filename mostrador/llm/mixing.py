"""A mix of sources in which every stretch has the target shares.

Each source's documents are shuffled and cut into blocks of equally many
words.  The multiples of the golden ratio, taken modulo one, spread evenly over
[0, 1); mapped through the cumulated shares they name the source of each slot
of the mix.  The n-th slot of a source takes its n-th block, beginning anew
when a source is used up.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.host_rules import split_words
from mostrador.llm.staging import stage

BLOCK_WORDS = 512
GOLDEN = 0.6180339887498949
_RUN = 1 << 16  # slots or documents ranked together


@dataclass
class Mix:
    """``documents``: row, id, source, size, source_size, target.  ``pieces``:
    row, id, crc (of the text), slot, place (order in the slot), pass_, start and
    length in words."""

    documents: DataFrame
    pieces: DataFrame


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words of each source (rows: source, source_size).

    Sources in code point order, null last, get the weights in turn and share
    ``share`` times all words by them.  None gets more than ``most`` times its
    own; what it leaves is shared by the others.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(in_order) - 1
    cap = F.col("source_size") * F.lit(float(most))
    rows = sizes.select("source", "source_size", number.alias("source_no"), cap.alias("cap"), F.array(*map(F.lit, weights))[number % len(weights)].cast("double").alias("weight"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    all_ = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (all_ - before) / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", level)
    level = F.max(F.when(F.col("cap") > F.col("weight") * F.col("level"), F.col("level"))).over(Window.partitionBy())
    return rows.select("source", "source_no", "source_size", F.least("cap", F.coalesce(F.col("weight") * level, "cap")).alias("target"))


def _numbered(rows: DataFrame, run: Column, order: list, step: Column | str, name: str) -> DataFrame:
    """Adds the sum of ``step`` over a source's earlier rows, without bringing
    a source into one task: totals of runs first, then the rows of each run."""
    rows = rows.withColumn("run", run)
    runs = rows.groupBy("source_no", "run").agg(F.sum(step).alias("held"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("source_no", "run", F.coalesce(F.sum("held").over(earlier(Window.partitionBy("source_no").orderBy("run"))), F.lit(0)).alias("held"))
    inside = F.coalesce(F.sum(step).over(earlier(Window.partitionBy("source_no", "run").orderBy(*order))), F.lit(0))
    return rows.withColumn("inside", inside).join(runs, ["source_no", "run"]).withColumn(name, F.col("held") + F.col("inside")).drop("run", "held", "inside")


def schedule(quotas: list[tuple[int, int]], spark) -> DataFrame:
    """Slots of the mix (slot, source_no, nth) for (source_no, blocks) pairs.
    The spread sequence misses a quota by a few slots; those come last."""
    total = sum(q for _, q in quotas)
    bounds, at = [], 0
    for _, quota in quotas[:-1]:
        at += quota
        bounds.append(at / total)
    names = F.from_json(F.lit(json.dumps([no for no, _ in quotas])), "array<int>")
    point = (F.col("slot") * F.lit(GOLDEN)) % 1
    source = names[F.size(F.filter(F.from_json(F.lit(json.dumps(bounds)), "array<double>"), lambda b: b <= point))]
    slots = spark.range(total).withColumnRenamed("id", "slot").withColumn("source_no", source)
    slots = stage(_numbered(slots, F.floor(F.col("slot") / _RUN), ["slot"], F.lit(1), "nth").select("slot", "source_no", "nth"))
    quota = F.from_json(F.lit(json.dumps({str(no): q for no, q in quotas})), "map<string,bigint>")
    had = {r.source_no: r.n for r in slots.groupBy("source_no").agg(F.count("*").alias("n")).collect()}
    late = json.dumps([{"source_no": no, "low": had.get(no, 0), "high": q - 1} for no, q in quotas if had.get(no, 0) < q])
    missing = spark.sql("SELECT inline(from_json(:late, 'array<struct<source_no:int,low:bigint,high:bigint>>'))", args={"late": late})
    missing = missing.select((F.lit(total) + F.col("source_no")).alias("slot"), "source_no", F.explode(F.sequence("low", "high")).alias("nth"))
    return slots.filter(F.col("nth") < quota[F.col("source_no").cast("string")]).unionByName(missing)


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> Mix:
    """Mix all ``documents``; see :class:`Mix` for what comes back.

    Documents without words take no slot.  The number of sources has to be
    small enough for one list on the driver (one row each).  The same rows give
    the same mix again.
    """
    spark = documents.sparkSession
    size = F.size(split_words(F.col(text_col))).cast("bigint")
    sized = documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("crc"))
    sized = stage(sized.withColumn("row", F.monotonically_increasing_id()))
    goals = stage(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most))
    known = F.broadcast(goals.withColumnRenamed("source", "named"))
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    shuffled = F.xxhash64("id", "crc", F.lit(seed))
    placed = _numbered(rows.filter("size > 0").withColumn("order", shuffled), F.shiftrightunsigned(F.col("order"), 52), ["order", "id", "crc", "row"], "size", "first")
    block = F.explode(F.sequence(F.floor(F.col("first") / BLOCK_WORDS), F.floor((F.col("first") + F.col("size") - 1) / BLOCK_WORDS)))
    parts = placed.select("row", "id", "crc", "source_no", "source_size", "target", "first", "size", block.alias("block"))

    quotas = []
    for g in goals.filter("target > 0").orderBy("source_no").collect():
        blocks = -(-g.source_size // BLOCK_WORDS)
        whole, rest = divmod(round(g.target), g.source_size)
        quotas.append((g.source_no, whole * blocks + -(-rest // BLOCK_WORDS)))
    if not quotas:
        quotas = [(-1, 1)]
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    slots = schedule(quotas, spark).join(F.broadcast(goals.select("source_no", "source_size")), "source_no")
    slots = slots.select("slot", "source_no", F.floor(F.col("nth") / blocks).alias("pass_"), (F.col("nth") % blocks).alias("block"))
    low = F.greatest("first", F.col("block") * BLOCK_WORDS)
    until = F.round("target").cast("bigint") - F.col("pass_") * F.col("source_size")
    high = F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS, until)
    pieces = parts.join(slots, ["source_no", "block"]).select("row", "id", "crc", "slot", low.alias("place"), "pass_", (low - F.col("first")).alias("start"), (high - low).alias("length"))
    return Mix(rows.select("row", "id", "source", "size", "source_size", "target"), pieces.filter("length > 0"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix as documents again: all columns, in mixed order, a document once
    for each time it is taken.  The last document of a source's share may be
    cut; it then keeps its first words, one space apart.  Rows with the same id
    and text are taken together; a missing id counts as an id."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    taken = mix(documents, **options).pieces.groupBy("id", "crc", "pass_").agg(F.min(F.struct("slot", "place")).alias("at"), F.sum("length").alias("words"))
    held = F.col(f"d.{text_col}")
    words = split_words(held)
    text = F.when(F.size(words) > F.col("t.words"), F.array_join(F.slice(words, 1, F.col("t.words").cast("int")), " ")).otherwise(held)
    same = F.col(f"d.{id_col}").eqNullSafe(F.col("t.id")) & (F.crc32(F.coalesce(held, F.lit(""))) == F.col("t.crc"))
    rows = documents.alias("d").join(taken.alias("t"), same).repartitionByRange("t.at").sortWithinPartitions("t.at")
    return rows.select(*[text.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in documents.columns])
