"""Pack tokenised documents into training windows by multiway number partitioning.

Documents longer than a window fill whole windows first. What is left is
dealt to windows by the Karmarkar-Karp differencing method: it keeps merging
the two partial partitions with the greatest imbalance, the fullest windows
of one with the emptiest of the other, until all windows are nearly equal.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dapur.llm.tokens import piece_encoder

WINDOW = 2048
_WINDOWS_AT_ONCE = 128


def partition(sizes: np.ndarray, parts: int) -> np.ndarray:
    """Deal sizes to ``parts`` windows with nearly equal sums; returns the window of each."""
    n = len(sizes)
    if parts == 1 or n < 2:
        return np.zeros(n, int)
    # A partial partition: sums in falling order with the tree node of each window's items. Node n is empty.
    heap = []
    for k, size in enumerate(sizes):
        sums, nodes = np.zeros(parts, np.int64), np.full(parts, n)
        sums[0], nodes[0] = size, k
        heap.append((-int(size), k, sums, nodes))
    heapq.heapify(heap)
    merges, free = [], n + 1
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, other, others = heapq.heappop(heap)
        total = sums + other[::-1]
        order = np.argsort(-total, kind="stable")
        merged = np.arange(free, free + parts)
        merges.append((merged, nodes[order], others[::-1][order]))
        total = total[order]
        heapq.heappush(heap, (int(total[-1] - total[0]), free, total - total[-1], merged))
        free += parts
    window = np.zeros(free, int)
    window[heap[0][3]] = np.arange(parts)
    for merged, left, right in reversed(merges):
        window[left] = window[merged]
        window[right] = window[merged]
    return window[:n]


def plan(tokens: np.ndarray, window: int = WINDOW, longest_rest: int | None = None) -> tuple[np.ndarray, ...]:
    """Cut documents of the given token counts and place the pieces.

    Returns document, start, length, sequence and offset of each piece. No
    sequence holds more than ``window`` tokens: whenever one would, the rest is
    partitioned anew into one more.
    """
    longest_rest = longest_rest or window // 4
    whole = tokens // window
    rest = tokens % window
    cuts = -(-rest // longest_rest)
    doc = np.concatenate([np.repeat(np.arange(len(tokens)), whole), np.repeat(np.arange(len(tokens)), cuts)])
    nth = np.concatenate([np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole),
                          np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)]).astype(int)
    full = int(whole.sum())
    start = nth * window
    start[full:] = whole[doc[full:]] * window + nth[full:] * longest_rest
    length = np.full(len(doc), window)
    length[full:] = np.minimum(tokens[doc[full:]] - start[full:], longest_rest)
    sequence = np.arange(len(doc))
    if len(doc) > full:
        small = length[full:]
        parts = -(-int(small.sum()) // window)
        while np.bincount(own := partition(small, parts), small).max() > window:
            parts += 1
        sequence[full:] = full + own
    order = np.lexsort((start, doc, sequence))
    doc, start, length, sequence = doc[order], start[order], length[order], sequence[order]
    before = np.cumsum(length) - length
    first = np.flatnonzero(np.diff(sequence, prepend=-1))
    offset = before - np.repeat(before[first], np.diff(np.append(first, len(doc))))
    return doc, start, length, sequence, offset


def pack(docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text", window: int = WINDOW,
         end_id: int = 1, windows_at_once: int = _WINDOWS_AT_ONCE) -> DataFrame:
    """Pieces of all documents in sequences of at most ``window`` tokens.

    Returns per piece the key, ``start`` (the document's ids before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids`` (little-endian unsigned 32-bit). Each document ends with ``end_id``,
    so null and empty texts are one token. Tasks pack what they read, about
    ``windows_at_once`` sequences at a time; nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = piece_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        next_sequence = TaskContext.get().partitionId() << 40
        keys, held, waiting = [], [], 0

        def emit() -> pa.RecordBatch:
            nonlocal next_sequence
            sizes = np.array([len(x) // 4 for x in held])
            doc, start, length, sequence, offset = plan(sizes, window)
            ids = [held[d][4 * a:4 * (a + n)] for d, a, n in zip(doc, start, length, strict=True)]
            columns = [pa.array(keys, key_type).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(sizes[doc]),
                       pa.array(sequence + next_sequence), pa.array(offset), pa.array(ids, pa.binary())]
            next_sequence += int(sequence.max()) + 1
            keys.clear(), held.clear()
            return pa.RecordBatch.from_arrays(columns, [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            key_type = batch.schema.field(0).type
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                for own, ids in zip(part.column(0).to_pylist(), encode(part.column(1)), strict=True):
                    keys.append(own), held.append(ids + end)
                    waiting += len(ids) // 4 + 1
                    if waiting >= windows_at_once * window:
                        yield emit()
                        waiting = 0
        if keys:
            yield emit()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(
        run, f"{key} {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
