"""Token sequences of fixed length, cut where it hurts least.

Documents stay in order.  Cuts may fall at the end of a document for free, at
the end of a sentence for a small penalty, and elsewhere for a larger one.
Dynamic programming picks the cuts with the least padding plus penalties: the
best predecessor of a cut lies within one window before it, and a monotone
queue holds the candidates.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.token_ids import encoder, read_tokenizer
from mostrador.llm.words import slices

#: In windows: what a cut costs after a sentence and inside one, and how far
#: apart the possible cuts inside a long sentence are.
SENTENCE_PENALTY, INNER_PENALTY, INNER_STEP = 1 / 256, 1 / 32, 1 / 16
_PIECES = "id bigint, start bigint, length bigint, ids binary, document_tokens bigint, sequence_id bigint, offset bigint"


def best_cuts(places: list[int], penalties: list[int], window: int) -> list[int]:
    """Indexes of the cuts to make.  ``places`` ascend, begin with 0, lie at
    most ``window`` apart and end with the end of the tokens, always a cut."""
    cost, before = [0] * len(places), [0] * len(places)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + place, index), both ascending
    for j in range(1, len(places)):
        place = places[j]
        while place - places[queue[0][1]] > window:
            queue.popleft()
        value, i = queue[0]
        before[j], cost[j] = i, value + window - place + penalties[j]
        value = cost[j] + place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(j)
        j = before[j]
    return cuts[::-1]


def _possible_cuts(total: int, documents: np.ndarray, sentences: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    step = max(1, int(window * INNER_STEP))
    penalty = np.full(total + 1, -1, np.int32)
    penalty[sentences] = int(window * SENTENCE_PENALTY)
    penalty[documents] = 0
    penalty[[0, total]] = 0
    places = np.flatnonzero(penalty >= 0)
    inner = (np.diff(places) - 1) // step
    steps = np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner) + 1
    penalty[np.repeat(places[:-1], inner) + steps * step] = int(window * INNER_PENALTY)
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def pack(documents: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", block: int = 1 << 20) -> DataFrame:
    """Pieces of documents in sequences of at most ``window`` tokens.

    Each row is a piece: ``id``, ``start`` and ``length`` in its document's
    tokens, the token ``ids`` (little-endian unsigned 32-bit), the
    ``document_tokens``, and ``sequence_id`` with the ``offset`` there.  Every
    document ends with ``end_id``, so a null or empty text is one token.

    ``tokenizer`` is a tokenizer file.  Each partition is packed as it is read,
    without a shuffle, ``block`` tokens at a time; what a block's last sequence
    holds begins the next block, so only a partition's last one stays short.
    """
    definition = read_tokenizer(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(definition)
        stops = np.array([i for t, i in tokens.whole.get_vocab().items() if t.removesuffix("</w>")[-1:] in (".", "!", "?", "。")])
        stop = np.zeros(tokens.whole.get_vocab_size() + end_id + 1, bool)
        stop[stops] = True
        sequence = TaskContext.get().partitionId() << 40
        # ids held back, and for each document in them: id, its tokens before them, all its tokens, where it ends
        ids, names, done, sizes, ends = np.zeros(0, np.uint32), [], np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

        def solve(last: bool) -> tuple[pa.RecordBatch, int]:
            places, penalties = _possible_cuts(len(ids), ends, np.flatnonzero(stop[ids]) + 1, window)
            cuts = places[best_cuts(places.tolist(), penalties.tolist(), window)]
            if not last:
                cuts = cuts[:-1]
            edge = np.unique(np.concatenate(([0], cuts, ends[ends < cuts[-1]])))
            low, high = edge[:-1], edge[1:]
            document, nth = np.searchsorted(ends, low, "right"), np.searchsorted(cuts, low, "right")
            begins = np.concatenate(([0], ends[:-1]))
            inside = pa.Array.from_buffers(pa.binary(), len(low), [None, pa.py_buffer((4 * edge).astype(np.int32)), pa.py_buffer(ids)])
            columns = [names.take(pa.array(document)), low - begins[document] + done[document], high - low, inside, sizes[document], sequence + nth, low - np.concatenate(([0], cuts))[nth]]
            return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=["id", "start", "length", "ids", "document_tokens", "sequence_id", "offset"]), len(cuts)

        names = pa.array([], pa.int64())
        for batch in batches:
            for part in slices(batch, 1):
                new, offsets = tokens.encode_ended(part.column(1), end_id)
                ends = np.concatenate((ends, len(ids) + offsets[1:]))
                ids = np.concatenate((ids, new))
                names = pa.concat_arrays([names, part.column(0)])
                done, sizes = np.concatenate((done, np.zeros(part.num_rows, np.int64))), np.concatenate((sizes, np.diff(offsets)))
                if len(ids) >= max(block, 2 * window):
                    pieces, n = solve(last=False)
                    yield pieces
                    sequence += n
                    cut = int(np.sum(pieces.column(2).to_numpy()))
                    first = int(np.searchsorted(ends, cut, "right"))
                    begin = ends[first - 1] if first else 0
                    names, done, sizes = names.slice(first), done[first:].copy(), sizes[first:]
                    done[:1] += cut - begin
                    ids, ends = ids[cut:], ends[first:] - cut
        if len(ids):
            yield solve(last=True)[0]

    return documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, _PIECES)
