"""Pack tokenised documents into training sequences without cutting any that fits into one.

Bounded-space online best fit: documents are placed as they arrive, each into
the open sequence that it leaves the least room in. A bit set with one bit per
amount of free space finds that sequence in one step. Only a fixed number of
sequences stay open; when one too many would be, the fullest is closed. Of the
documents that are read together, the longest are placed first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dapur.llm.tokens import piece_encoder

WINDOW = 2048
_OPEN = 1024
_READ_TOGETHER = 1024
_WRITTEN_TOGETHER = 256

Piece = tuple  # key, number of the piece in its document, its ids as bytes


class OpenSequences:
    """At most ``most`` unfinished sequences, found by the space that is left in them."""

    def __init__(self, window: int, most: int) -> None:
        self.window, self.most, self.count = window, most, 0
        self.bits = 0  # bit f is set if a sequence with f free places is open
        self.by_free: list[list[list[Piece]]] = [[] for _ in range(window + 1)]

    def _take(self, free: int) -> list[Piece]:
        held = self.by_free[free]
        sequence = held.pop()
        self.count -= 1
        if not held:
            self.bits ^= 1 << free
        return sequence

    def place(self, piece: Piece, size: int) -> list[Piece] | None:
        """Put a piece where it fits best; returns the sequence that this closes, if any."""
        closed = None
        if roomy := self.bits >> size:
            free = size + (roomy & -roomy).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.window, []
            if self.count == self.most and size < self.window:
                closed = self._take((self.bits & -self.bits).bit_length() - 1)
        sequence.append(piece)
        if free == size:
            return sequence
        self.by_free[free - size].append(sequence)
        self.bits |= 1 << (free - size)
        self.count += 1
        return closed

    def rest(self) -> Iterator[list[Piece]]:
        return chain.from_iterable(self.by_free)


def pack_whole(docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text", window: int = WINDOW,
               end_id: int = 0, most_open: int = _OPEN) -> DataFrame:
    """Every document in sequences of at most ``window`` tokens, cut only where it is longer than one.

    Returns per piece the key, ``piece`` (its number in the document, from 0),
    ``start`` (the document's ids before it), ``length``, ``sequence_id``,
    ``offset`` in the sequence and ``ids`` (little-endian unsigned 32-bit).
    Each document ends with ``end_id``, so null and empty texts are one token.
    Repeated rows and null keys are packed like any others, and an empty table
    gives no pieces. Each task packs what it reads and holds ``most_open``
    sequences; nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = piece_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        next_sequence = TaskContext.get().partitionId() << 40
        open_sequences = OpenSequences(window, most_open)
        closed: list[list[Piece]] = []

        def emit() -> pa.RecordBatch:
            nonlocal next_sequence
            pieces = [*chain.from_iterable(closed)]
            lengths = np.fromiter((len(ids) // 4 for *_, ids in pieces), np.int64, len(pieces))
            counts = np.fromiter(map(len, closed), np.int64, len(closed))
            before = np.cumsum(lengths) - lengths
            numbers = np.fromiter((number for _, number, _ in pieces), np.int32, len(pieces))
            columns = [pa.array([own for own, *_ in pieces], key_type), pa.array(numbers), pa.array(numbers.astype(np.int64) * window),
                       pa.array(lengths), pa.array(next_sequence + np.repeat(np.arange(len(closed)), counts)),
                       pa.array(before - np.repeat(before[np.cumsum(counts) - counts], counts)), pa.array([ids for *_, ids in pieces], pa.binary())]
            next_sequence += len(closed)
            closed.clear()
            return pa.RecordBatch.from_arrays(columns, [key, "piece", "start", "length", "sequence_id", "offset", "ids"])

        for batch in batches:
            key_type = batch.schema.field(0).type
            for at in range(0, len(batch), _READ_TOGETHER):
                part = batch.slice(at, _READ_TOGETHER)
                pieces = [(own, number, ids[cut:cut + 4 * window])
                          for own, coded in zip(part.column(0).to_pylist(), encode(part.column(1)), strict=True)
                          for ids in [coded + end] for number, cut in enumerate(range(0, len(ids), 4 * window))]
                pieces.sort(key=lambda piece: -len(piece[2]))
                for piece in pieces:
                    if done := open_sequences.place(piece, len(piece[2]) // 4):
                        closed.append(done)
                    if len(closed) == _WRITTEN_TOGETHER:
                        yield emit()
        closed.extend(open_sequences.rest())
        if closed:
            yield emit()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(
        run, f"{key} {kind}, piece int, start long, length long, sequence_id long, offset long, ids binary")
