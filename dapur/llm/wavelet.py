"""Token-id shards stored as compressed wavelet matrices.

A shard holds the ids of consecutive documents as one bit-plane per bit of an
id. Small rank directories let a reader fetch a token, count a token in a
range and find its n-th occurrence without unpacking the ids. Shards are
written through Spark, one row per shard, so a retried task leaves no half file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dapur.llm.tokens import piece_encoder
from dapur.runtime import work_path

SHARD_TOKENS = 1 << 23
_BLOCK = 64  # bytes of a plane per entry of its rank directory


@dataclass
class WaveletMatrix:
    """Bit-planes from the highest bit down; ``zeros`` counts the zero bits of each."""

    size: int
    zeros: np.ndarray
    planes: np.ndarray  # planes x bytes, least significant bit first
    ranks: np.ndarray  # planes x blocks: ones before each block

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        width = -(-(len(ids) // 8 + 1) // _BLOCK) * _BLOCK
        planes, zeros = np.zeros((depth, width), np.uint8), np.zeros(depth, np.int64)
        for k in range(depth):
            ones = (ids >> (depth - 1 - k)) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            planes[k, :len(packed)] = packed
            low = ids[~ones]
            zeros[k] = len(low)
            ids = np.concatenate([low, ids[ones]])
        counts = np.bitwise_count(planes).reshape(depth, -1, _BLOCK).sum(2, dtype=np.int64)
        return cls(len(ids), zeros, planes, (np.cumsum(counts, 1) - counts).astype(np.uint32))

    def to_bytes(self) -> bytes:
        head = np.array([self.size, *self.planes.shape, *self.zeros], "<i8")
        return zstandard.compress(len(head).to_bytes(4, "little") + head.tobytes() + self.ranks.astype("<u4").tobytes() + self.planes.tobytes(), 1)

    @classmethod
    def from_bytes(cls, stored: bytes) -> WaveletMatrix:
        raw = zstandard.decompress(stored)
        n = int.from_bytes(raw[:4], "little")
        head = np.frombuffer(raw, "<i8", n, 4)
        depth, width = int(head[1]), int(head[2])
        ranks = np.frombuffer(raw, "<u4", depth * width // _BLOCK, 4 + 8 * n)
        planes = np.frombuffer(raw, np.uint8, depth * width, 4 + 8 * n + ranks.nbytes)
        return cls(int(head[0]), head[3:], planes.reshape(depth, width), ranks.reshape(depth, -1))

    def _ones(self, plane: int, end: int) -> int:
        """Ones of a plane before a position."""
        block, bits = divmod(end, 8 * _BLOCK)
        if block == self.ranks.shape[1]:
            return self.size - int(self.zeros[plane])
        part = self.planes[plane, block * _BLOCK:block * _BLOCK + bits // 8]
        rest = int(self.planes[plane, end // 8]) & ((1 << end % 8) - 1)
        return int(self.ranks[plane, block]) + int(np.bitwise_count(part).sum()) + rest.bit_count()

    def access(self, position: int) -> int:
        """The token at a position."""
        token = 0
        for k in range(len(self.planes)):
            bit = int(self.planes[k, position // 8]) >> position % 8 & 1
            ones = self._ones(k, position)
            position = int(self.zeros[k]) + ones if bit else position - ones
            token = 2 * token + bit
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token between two positions lie behind the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for k in range(len(self.planes)):
            a, b = self._ones(k, start), self._ones(k, end)
            if token >> (len(self.planes) - 1 - k) & 1:
                start, end = int(self.zeros[k]) + a, int(self.zeros[k]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs between two positions."""
        a, b = self._range(token, start, self.size if end is None else end)
        return b - a

    def select(self, token: int, nth: int) -> int:
        """Position of the ``nth`` occurrence of a token, counted from 0; -1 if there are fewer."""
        first, last = self._range(token, 0, self.size)
        if not 0 <= nth < last - first:
            return -1
        position = first + nth
        for k in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - k) & 1
            wanted = position - int(self.zeros[k]) if one else position
            low, high = 0, self.size  # the last position with ``wanted`` such bits before it
            while low < high - 1:
                middle = (low + high) // 2
                ones = self._ones(k, middle)
                low, high = (middle, high) if (ones if one else middle - ones) <= wanted else (low, middle)
            position = low
        return position

    def tokens(self) -> np.ndarray:
        """All ids in order, from the last plane up."""
        ids = np.zeros(self.size, np.uint32 if len(self.planes) > 16 else np.uint16)
        for k in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[k], count=self.size, bitorder="little").view(bool)
            before = np.empty_like(ids)
            before[~ones] = ids[:self.zeros[k]]
            before[ones] = ids[self.zeros[k]:] | ids.dtype.type(1 << (len(self.planes) - 1 - k))
            ids = before
        return ids


def write_shards(docs: DataFrame, out: str, tokenizer: str, *, key: str = "doc_id", text: str = "text",
                 end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode all texts in ascending key order, end each with ``end_id``, and write shards into the new folder ``out``.

    A null text is empty, so only its end id is stored. Rows with equal keys
    lie side by side; a null key comes first.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = piece_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        keys: list = []
        held: list[np.ndarray] = []
        sizes: list[int] = []

        def emit() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(held)).to_bytes()
            row = [[keys[0]], [sum(sizes)], [list(keys)], [list(sizes)], [matrix]]
            keys.clear(), held.clear(), sizes.clear()
            kinds = [key_type, pa.int64(), pa.list_(key_type), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(row, kinds, strict=True)],
                                              ["first_key", "n_tokens", "keys", "sizes", "matrix"])

        waiting = 0
        for batch in batches:
            key_type = batch.schema.field(0).type
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                for own, ids in zip(part.column(0).to_pylist(), encode(part.column(1)), strict=True):
                    tokens = np.frombuffer(ids + end, "<u4")
                    keys.append(own), held.append(tokens.astype(np.uint16) if tokens.max() < 1 << 16 else tokens), sizes.append(len(tokens))
                    waiting += len(tokens)
                    if waiting >= shard_tokens:
                        yield emit()
                        waiting = 0
        if keys:
            yield emit()

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))
    ordered.mapInArrow(shards, f"first_key {kind}, n_tokens long, keys array<{kind}>, sizes array<int>, matrix binary").write.option(
        "compression", "none").parquet(out)


def read_shards(spark: SparkSession, folder: str, *, key: str = "doc_id") -> DataFrame:
    """Every stored document: key, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit)."""
    shards = spark.read.parquet(folder)
    before = Window.orderBy("first_key", "file", "row").rowsBetween(Window.unboundedPreceding, -1)
    where = [F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("row")]
    # one small row per shard: a shard holds millions of ids
    starts = shards.select("first_key", "n_tokens", *where).select(
        F.col("first_key").alias("k"), F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"), "row")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = WaveletMatrix.from_bytes(batch.column(3)[row].as_py()).tokens().astype("<u4")
                keys, sizes = batch.column(1)[row].values, batch.column(2)[row].values.to_numpy()
                ends = np.cumsum(sizes, dtype=np.int64)
                for at in range(0, len(ends), 4096):
                    some = slice(at, at + 4096)
                    first = int(ends[at] - sizes[at])
                    buffer = pa.py_buffer(ids[first:int(ends[some][-1])].tobytes())
                    offsets = np.concatenate([[0], ends[some] - first]).astype(np.int32) * 4
                    own = len(offsets) - 1
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([row] * own)), keys.slice(at, own), pa.array(ends[some] - sizes[some]),
                         pa.BinaryArray.from_buffers(pa.binary(), own, [None, pa.py_buffer(offsets), buffer])],
                        ["row", key, "inside", "ids"])

    kind = shards.schema["first_key"].dataType.simpleString()
    found = shards.select(where[1], "keys", "sizes", "matrix").mapInArrow(
        documents, f"row long, {key} {kind}, inside long, ids binary")
    return found.join(F.broadcast(starts), "row").select(key, (F.col("base") + F.col("inside")).alias("start"), "ids")


def store_tokens(docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """Write all texts into token shards in the shared work area and return what the files hold."""
    out = work_path(docs.sparkSession, "token_shards")
    write_shards(docs, out, tokenizer, key=key, text=text, end_id=end_id)
    return read_shards(docs.sparkSession, out, key=key)
