"""Shards of near equal size through a fixed set of virtual slots.

Records are hashed into some thousands of slots, which never change.  A small
versioned map says which shard holds each slot; rebalancing writes a new
version that moves as few bytes as it can, and records follow their slot.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.llm.staging import stage
from mostrador.sources.store import TableStore

SLOTS = 8192
MAP_TABLE = "slot_map"


def virtual_slot(*keys: str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def rebalance(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None, slack: float = 0.002) -> dict[int, int]:
    """Shard of each slot.  Slots move as long as that makes the fullest shard
    smaller, so with unchanged sizes a second call moves none."""

    def fullest(shard_of: dict[int, int]) -> int:
        load = [0] * shards
        for slot, size in sizes.items():
            load[shard_of[slot]] += size
        return max(load)

    usable = current is not None and current.keys() >= sizes.keys() and max(current.values(), default=0) < shards
    best = current if usable else _move(sizes, shards, current, slack)
    while fullest(moved := _move(sizes, shards, best, slack)) < fullest(best):
        best = moved
    return best


def _move(sizes: dict[int, int], shards: int, current: dict[int, int] | None, slack: float) -> dict[int, int]:
    """Shard of each slot after one pass.  Slots stay where ``current`` has them unless their
    shard is gone or over its share by more than ``slack``; the others go,
    largest first, to the shard with the fewest bytes."""
    current = {slot: shard for slot, shard in (current or {}).items() if shard < shards}
    limit = (1 + slack) * sum(sizes.values()) / shards
    load, kept = [0] * shards, {}
    for slot in sorted(current, key=lambda s: (-sizes.get(s, 0), s)):
        if load[current[slot]] + sizes.get(slot, 0) <= limit:
            kept[slot] = current[slot]
            load[current[slot]] += sizes.get(slot, 0)
    heap = [(held, shard) for shard, held in enumerate(load)]
    heapq.heapify(heap)
    for slot in sorted(sizes.keys() - kept.keys(), key=lambda s: (-sizes[s], s)):
        held, shard = heapq.heappop(heap)
        kept[slot] = shard
        heapq.heappush(heap, (held + sizes[slot], shard))
    return kept


def update_map(spark: SparkSession, store: TableStore, slot_sizes: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Commit the next version of the slot map for ``slot_sizes`` (virtual_slot,
    bytes; at most ``slots`` rows) and return it: virtual_slot, shard."""
    current = {r.virtual_slot: r.shard for r in store.read(MAP_TABLE).collect()} if store.exists(MAP_TABLE) else None
    sizes = dict.fromkeys(range(slots), 0) | {r.virtual_slot: r.bytes for r in slot_sizes.collect()}
    shard_of = rebalance(sizes, shards, current)
    if shard_of == current:
        return store.read(MAP_TABLE)
    listed = json.dumps([shard_of[slot] for slot in range(slots)])
    version = spark.sql("SELECT posexplode(from_json(:map, 'array<int>')) AS (virtual_slot, shard)", args={"map": listed})
    store.commit(MAP_TABLE, version)
    return store.read(MAP_TABLE)


def shard(documents: DataFrame, store: TableStore, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``documents``: id, ``size`` (UTF-8 bytes of the text and 8
    for the id), ``text_crc32``, ``virtual_slot``, ``shard`` and ``place``, the
    row's gapless position in its shard.

    Rows are hashed by id and text, so rows that lack an id spread too.  Null
    texts count as empty.  Equal rows take neighbouring places.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col), (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = stage(rows.withColumn("virtual_slot", virtual_slot(id_col, "text_crc32")))
    held = stage(rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")))
    slot_map = update_map(documents.sparkSession, store, held, shards)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    slot_map = slot_map.join(held, "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("virtual_slot").orderBy(id_col, "text_crc32", "size")
    placed = rows.withColumn("nth", F.row_number().over(inside) - 1).join(F.broadcast(slot_map), "virtual_slot")
    return placed.select(id_col, "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("nth")).alias("place"))
