"""Token files: ids in byte-aligned variable length, most frequent ones shortest.

A file is a Parquet table of blocks, so any storage that Spark writes will do.
A block holds whole documents: their ids and lengths, the tokens by falling
frequency in the block, and the documents' tokens as ranks in that list.  A rank
takes one to four bytes in ``data``; ``control`` has two bits for each, four
ranks a byte, which say how many.  A table of the 256 control bytes gives the
places of all data bytes, so decoding is one lookup and one copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.llm.token_ids import encoder, read_tokenizer
from mostrador.llm.words import slices

_BLOCKS = "file int, first_token bigint, tokens bigint, documents binary, lengths binary, ranked binary, control binary, data binary"
_DOCUMENTS = "id bigint, file int, start bigint, n_tokens bigint, ids binary"
#: Of each control byte: which of the 16 bytes of four ranks are stored.
STORED = np.array([[byte <= (control >> 2 * rank & 3) for rank in range(4) for byte in range(4)] for control in range(256)])


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[: len(ranks)] = ranks
    more = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (more.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), padded.view(np.uint8)[STORED[control].ravel()].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    control = np.frombuffer(control, np.uint8)
    out = np.zeros(16 * len(control), np.uint8)
    out[STORED[control].ravel()] = np.frombuffer(data, np.uint8)
    return out.view("<u4")[:n]


def encode_block(names: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> list[bytes]:
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[ranked] = np.arange(len(ranked))
    return [names.astype("<i8").tobytes(), lengths.astype("<u4").tobytes(), ranked.astype("<u4").tobytes(), *encode_ranks(rank[ids])]


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", block: int = 1 << 21) -> None:
    """Write the tokens of all texts to ``path`` in ascending order of ids,
    each text ended by ``end_id``.  Null texts are empty; rows without id are
    not written."""
    definition = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, file, first = encoder(definition), TaskContext.get().partitionId(), 0
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            names, lengths, ids = (np.concatenate(x) for x in zip(*held))
            row = [file, first, len(ids), *encode_block(names, lengths, ids)]
            return pa.RecordBatch.from_pylist([dict(zip(_names(_BLOCKS), row))], schema=_arrow(_BLOCKS))

        for batch in batches:
            for part in slices(batch, 1):
                ids, offsets = tokens.encode_ended(part.column(1), end_id)
                held.append((part.column(0).to_numpy(zero_copy_only=False), np.diff(offsets), ids))
                if sum(len(x[2]) for x in held) >= block:
                    yield flush()
                    first += sum(len(x[2]) for x in held)
                    held.clear()
        if held:
            yield flush()

    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    texts.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, _BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``id``, ``start`` (tokens of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                file, first, n, names, lengths, ranked, control, data = (c[row].as_py() for c in batch.columns)
                ids = np.frombuffer(ranked, "<u4")[decode_ranks(control, data, n)]
                ends = np.concatenate(([0], np.cumsum(np.frombuffer(lengths, "<u4"), dtype=np.int64)))
                inside = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                columns = [pa.array(np.frombuffer(names, "<i8")), pa.array(np.full(len(ends) - 1, file, np.int32)), pa.array(first + ends[:-1]), pa.array(np.diff(ends)), inside]
                yield pa.RecordBatch.from_arrays(columns, names=_names(_DOCUMENTS))

    blocks = spark.read.schema(_BLOCKS).parquet(path)
    before = F.sum("tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = blocks.groupBy("file").agg(F.sum("tokens").alias("tokens")).select("file", F.coalesce(before, F.lit(0)).alias("before"))
    documents = blocks.mapInArrow(run, _DOCUMENTS).join(F.broadcast(files), "file")
    return documents.select("id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])
