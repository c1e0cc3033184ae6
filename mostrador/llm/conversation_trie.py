"""The trie of all beginnings that conversations share.

Each distinct sequence of first turns is a node.  Neither naming the nodes nor
adding up what lies below them walks a conversation turn by turn: sequences are
cut at half their depth, over and over, and all halves of one size are handled
at once.

* Going down, the first half of every piece names the tree that its second half
  belongs to, until pieces are single turns.
* Going up, the totals of the lower trees are grafted onto the last nodes of the
  upper half, and so onto all nodes above those within it.

The number of steps grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.staging import discard, stage

CHUNK_MEMBERS = 100_000  # conversation ids written as one text on the way to a digest
_NAME = "struct<a:bigint,b:bigint>"


def _both(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _xor(x: Column, y: Column) -> Column:
    return _both(x["a"].bitwiseXOR(y["a"]), x["b"].bitwiseXOR(y["b"]))


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and beginning of it, the empty one included:
    ``conv_id, depth, name, parent, chars`` (of its last text) and ``ends``
    (whether that is the whole conversation)."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", text("role"), text("text"))
    content = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    rows = rows.select("conv_id", F.row_number().over(order).alias("depth"), F.length("text").cast("bigint").alias("chars"), content.alias("content"))
    own = _both(F.xxhash64("depth", "content"), F.xxhash64("content", "depth"))
    rows = stage(rows.select("conv_id", "depth", "chars", own.alias("own"), F.lit(None).cast(_NAME).alias("parent")))

    deepest = rows.agg(F.max("depth")).first()[0] or 0
    nothing = _both(F.lit(0).cast("bigint"), F.lit(0).cast("bigint"))
    named = rows.withColumn("parent", nothing)
    half = 1 << max(deepest - 1, 0).bit_length() >> 1
    while half:
        place = F.col("depth") - 1
        upper = (place % (2 * half)) < half
        piece = Window.partitionBy("conv_id", F.floor(place / (2 * half)))
        cut = _both(*[F.coalesce(F.bit_xor(F.when(upper, F.col(f"own.{x}"))).over(piece), F.lit(0)) for x in "ab"])
        named = named.withColumn("cut", cut).withColumn("parent", F.when(upper, F.col("parent")).otherwise(_xor(F.col("parent"), F.col("cut")))).drop("cut")
        half >>= 1
    last = F.max("depth").over(Window.partitionBy("conv_id"))
    named = named.select("conv_id", "depth", _xor(F.col("parent"), F.col("own")).alias("name"), "parent", "chars", (F.col("depth") == last).alias("ends"))

    members = rows.select("conv_id", F.lit(1).alias("turns"))
    if conversations is not None:
        members = members.unionByName(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(0).alias("turns")))
    tops = members.groupBy("conv_id").agg(F.max("turns").alias("turns"))
    tops = tops.select("conv_id", F.lit(0).alias("depth"), nothing.alias("name"), F.lit(None).cast(_NAME).alias("parent"), F.lit(0).cast("bigint").alias("chars"), (F.col("turns") == 0).alias("ends"))
    found = stage(named.unionByName(tops))
    discard(rows)
    return found


def member_digests(ends: DataFrame) -> DataFrame:
    """``name`` and SHA-256 of its rows' ``conv_id`` in ascending order, joined by
    commas.  Ids are first joined in sorted runs, which may split a name that
    many conversations share; one digest then reads the runs one by one."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[int] = []
        name = None

        def flush() -> pa.RecordBatch:
            row = [name["a"]], [name["b"]], [held[0]], [",".join(map(str, held))]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(row, (pa.int64(), pa.int64(), pa.int64(), pa.string()))], names=["a", "b", "first", "ids"])

        for batch in batches:
            for row in batch.to_pylist():
                here = {"a": row["a"], "b": row["b"]}
                if held and (here != name or len(held) == CHUNK_MEMBERS):
                    yield flush()
                    held.clear()
                name = here
                held.append(row["conv_id"])
        if held:
            yield flush()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, hashlib.sha256()

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([name[0]], pa.int64()), pa.array([name[1]], pa.int64()), pa.array([digest.hexdigest()])], names=["a", "b", "ends_sha256"])

        for batch in batches:
            for row in batch.to_pylist():
                here = row["a"], row["b"]
                if here != name:
                    if name:
                        yield done()
                    name, digest = here, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(row["ids"].encode())
        if name:
            yield done()

    rows = ends.select("name.a", "name.b", "conv_id")
    joined = rows.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInArrow(runs, "a bigint, b bigint, first bigint, ids string")
    found = joined.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digests, "a bigint, b bigint, ends_sha256 string")
    return found.select(_both(F.col("a"), F.col("b")).alias("name"), "ends_sha256")


def _add_up(total: DataFrame, found: DataFrame) -> DataFrame:
    """Give every node the sums of ``leaves`` and ``saved`` over its subtree."""
    deepest, half = total.agg(F.max("depth")).first()[0] or 0, 1
    while half <= deepest:
        roots = total.filter(F.col("depth") % (2 * half) == half)
        grafts = roots.groupBy("parent").agg(F.min("conv_id").alias("conv_id"), F.min(F.floor((F.col("depth") - 1) / half)).alias("piece"), F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        above = found.filter(F.col("depth") % (2 * half) < half).select("conv_id", F.floor(F.col("depth") / half).alias("piece"), "name")
        more = grafts.join(above, ["conv_id", "piece"]).groupBy("name").agg(F.sum("more_leaves").alias("more_leaves"), F.sum("more_saved").alias("more_saved"))
        grown = lambda name: (F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name)
        kept = [c for c in total.columns if c not in ("leaves", "saved")]
        following = stage(total.join(more, "name", "left").select(*kept, grown("leaves"), grown("saved")))
        discard(total)
        total, half = following, 2 * half
    return total


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are ordered by ``turn``,
    null first, then by role and text; a null role or text is empty, and a
    repeated row is a turn of its own.  Rows without ``conv_id`` belong to no
    conversation.  ``conversations`` may list further ids, whose conversations
    have no turns.  Other columns are ignored; without conversations there is no
    row.

    Returns ``conv_id`` (smallest one beginning so), ``depth`` (turns),
    ``parent_conv_id`` (that of the beginning one turn shorter), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes at or below it), ``saved``
    (characters at or below it that a cache of beginnings need not read again)
    and ``ends_sha256`` (digest of the ids of conversations that end there).
    """
    found = paths(turns, conversations)
    nodes = found.groupBy("name", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"))
    nodes = stage(nodes)
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint")))
    total = stage(nodes.withColumn("leaves", (F.col("n_children") == 0).cast("bigint")).withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")))
    total = _add_up(total, found)
    above = total.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    rows = total.join(above, "parent", "left").join(member_digests(found.filter("ends")), "name", "left")
    digest = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))
    return rows.select("conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), "saved", digest.alias("ends_sha256"))
