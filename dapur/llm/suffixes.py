"""Passages that repeat across documents, found with a sparse suffix array over words.

Only suffixes at content-selected positions are kept: a position counts if its
four-word hash is the smallest of some 35 in a row, so equal passages select equal
positions. Only around suffixes whose next two eight-word blocks stand in several
documents, every window of the least length is hashed whole and matched with
the earliest document that has it. A match is then extended word by word to
both sides in the two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dapur.llm.prefilter import split_by_keys
from dapur.llm.sampling import materialise
from dapur.llm.wordhash import find_words, text_slices, windows

MIN_WORDS = 50
_BLOCK = 8
_GRAM = 4


def _selected(order: np.ndarray, docs: np.ndarray, whole: np.ndarray, reach: int) -> np.ndarray:
    """Positions whose hash is the smallest of some ``reach`` consecutive positions of one text."""
    n = len(order)
    if n < reach:
        return np.zeros(0, int)
    least = _slide(order, reach, np.minimum)
    inside = (docs[reach - 1:] == docs[:n - reach + 1]) & whole[reach - 1:]
    least = np.where(inside, least, 0)
    padded = np.concatenate([np.zeros(reach - 1, np.uint64), least, np.zeros(reach - 1, np.uint64)])
    return np.flatnonzero(_slide(padded, reach, np.maximum) == order)


def _slide(values: np.ndarray, reach: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``reach`` neighbours, by doubling."""
    size, out = 1, values
    while size < reach:
        step = min(size, reach - size)
        out = pick(out[:-step], out[step:])
        size += step
    return out


def sparse_suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """(a, b, id, position) of the selected suffixes; ``docs`` has id and text."""
    reach = min_words - 2 * _BLOCK + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets)
                hashes = words.hashes()
                grams, whole = windows(hashes, words.firsts, _GRAM)
                blocks, full = windows(hashes, words.firsts, _BLOCK)
                at = _selected(grams | np.uint64(1), words.docs, whole, reach)
                at = at[at + _BLOCK < len(full)]
                at = at[full[at + _BLOCK] & (words.docs[at + _BLOCK] == words.docs[at])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks[at].view(np.int64)), pa.array(blocks[at + _BLOCK].view(np.int64)),
                     batch.column(0).take(pa.array(row + words.docs[at])), pa.array((at - words.firsts[words.docs[at]]).astype(np.int32))],
                    ["a", "b", "id", "position"])

    return docs.mapInArrow(run, "a long, b long, id long, position int")


def _windows_around(selected: DataFrame, min_words: int) -> DataFrame:
    """(window, id, position, lead) of every window of ``min_words`` words that holds the beginning of a selected suffix.

    ``selected`` has id, text and positions. ``position`` is the first selected
    one in the window and ``lead`` the number of words before it there.
    """
    reach = min_words - 2 * _BLOCK + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets)
                hashes, whole = windows(words.hashes(), words.firsts, min_words)
                own = batch.column(2).slice(row, len(offsets) - 1)
                at = np.sort(np.repeat(words.firsts[:-1], own.value_lengths().to_numpy()) + own.flatten().to_numpy())
                starts = np.flatnonzero(whole)
                after = np.searchsorted(at, starts)
                starts, after = starts[after < len(at)], after[after < len(at)]
                lead = at[after] - starts
                starts, lead = starts[lead < reach], lead[lead < reach]
                docs = words.docs[starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[starts].view(np.int64)), batch.column(0).take(pa.array(row + docs)),
                     pa.array((starts + lead - words.firsts[docs]).astype(np.int32)), pa.array(lead.astype(np.int32))],
                    ["window", "id", "position", "lead"])

    return selected.select("id", "text", "positions").mapInArrow(run, "window long, id long, position int, lead int")


def matching_windows(texts: DataFrame, copies: DataFrame, min_words: int) -> DataFrame:
    """(id, position, other, other_position) of words in windows that an earlier document has too.

    Rows in ``copies`` (id and digest) are left out. ``other`` is the earliest document with the same window. Windows that hold
    the same selected position and match the same place give one row.
    """
    some, others = split_by_keys(texts, copies, ["id", "digest"])
    different = others.union(some.join(copies, ["id", "digest"], "left_anti").select(texts.columns))
    suffixes = materialise(sparse_suffixes(different.select("id", "text"), min_words), "suffixes")
    shared = suffixes.groupBy("a", "b").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    selected = materialise(suffixes.join(shared, ["a", "b"], "left_semi").groupBy("id").agg(F.collect_set("position").alias("positions")), "selected")
    found = materialise(_windows_around(split_by_keys(texts, selected, ["id"])[0].join(selected, "id"), min_words), "windows")
    first = found.groupBy("window").agg(F.min(F.struct("id", (F.col("position") - F.col("lead")).alias("start"))).alias("first"), F.max("id").alias("last"))
    matched = found.join(first.where("first.id < last").select("window", "first"), "window").where("id > first.id")
    return matched.select("id", "position", F.col("first.id").alias("other"), (F.col("first.start") + F.col("lead")).alias("other_position")).distinct()


def later_copies(texts: DataFrame) -> DataFrame:
    """(id, digest, first) of every text that a document with a smaller id, ``first``, has as a whole."""
    rows = materialise(texts.select("id", "digest"), "digests")
    first = rows.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return materialise(rows.join(first.select("digest", "first"), "digest").where("id > first").select("id", "digest", "first").distinct(), "copies")


def _whole(text: Column) -> Column:
    """Span from the first to the last word of a text."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [np.zeros((3, 0), np.int32)]
            for _, data, offsets in text_slices(column):
                words = find_words(data, offsets)
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                n = np.diff(words.firsts)
                span = np.zeros((3, len(n)), np.int32)
                span[0, n > 0] = (chars[words.starts[words.firsts[:-1][n > 0]]] - chars[offsets[:-1][n > 0]])
                span[1, n > 0] = (chars[words.ends[words.firsts[1:][n > 0] - 1]] - chars[offsets[:-1][n > 0]])
                span[2] = n
                parts.append(span)
            yield pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, 1)], ["start", "end", "n_words"])

    return F.arrow_udf(run, "start int, end int, n_words int").asNondeterministic()(text)


def _extend(columns: list[Column], min_words: int) -> Column:
    """Spans of the first text that the second has too, grown from matching word positions."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("n_words", pa.int32())]))

    def spans(x: tuple, y: np.ndarray, pairs: list[dict]) -> list[dict]:
        own, starts, ends = x
        found, reached = {}, {}
        for p, q in sorted((pair["position"], pair["other_position"]) for pair in pairs):
            if reached.get(p - q, -1) >= p:
                continue
            left, right = own[:p + 1][::-1], y[:q + 1][::-1]
            n = min(len(left), len(right))
            unlike = left[:n] != right[:n]
            first = p - (int(unlike.argmax()) if unlike.any() else n) + 1
            n = min(len(own) - p, len(y) - q)
            unlike = own[p:p + n] != y[q:q + n]
            last = reached[p - q] = p + (int(unlike.argmax()) if unlike.any() else n) - 1
            if last - first + 1 >= min_words:
                found[first, last] = {"start": int(starts[first]), "end": int(ends[last]), "n_words": last - first + 1}
        return list(found.values())

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for own, other, pairs in batches:
            texts = []
            for column in (own, other):
                parts: list[tuple] = []
                for _, data, offsets in text_slices(column):
                    words = find_words(data, offsets)
                    hashes = words.hashes()
                    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if column is own else np.zeros(len(data) + 1, int)
                    parts += [(hashes[a:b], chars[words.starts[a:b]] - chars[at], chars[words.ends[a:b]] - chars[at])
                              for a, b, at in zip(words.firsts, words.firsts[1:], offsets, strict=False)]
                texts.append(parts)
            yield pa.array([spans(x, y[0], p) for x, y, p in zip(*texts, pairs.to_pylist(), strict=True)], kind)

    return F.arrow_udf(run, "array<struct<start: int, end: int, n_words: int>>").asNondeterministic()(*columns)


def repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that a document with a smaller key has too.

    Returns the key, ``earlier`` (the key of a document that has the passage
    already), ``start`` and ``end`` in code points, and ``n_words``. The first
    document of a passage has no row for it. Words are compared exactly, white
    space isn't. Keys are whole numbers; rows without one are left out, and a row repeated exactly counts once. Null and short texts have no passage.
    """
    texts = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.unhex(F.md5(text)).alias("digest"))
    copies = later_copies(texts)
    matches = matching_windows(texts, copies, min_words)
    pairs = materialise(matches.groupBy("id", "other").agg(F.collect_list(F.struct("position", "other_position")).alias("pairs")), "matches")
    own = pairs.join(split_by_keys(texts, pairs, ["id"])[0].select("id", "text"), "id")
    others = texts.select(F.col("id").alias("other"), F.col("text").alias("other_text"))
    both = own.join(split_by_keys(others, pairs, ["other"])[0], "other")
    found = both.select("id", "other", F.explode(_extend([F.col("text"), F.col("other_text"), F.col("pairs")], min_words)).alias("span"))
    whole = split_by_keys(texts, copies, ["id", "digest"])[0].select("id", "digest", _whole(F.col("text")).alias("span")).where(F.col("span.n_words") >= min_words)
    equal = whole.join(copies, ["id", "digest"]).select("id", "first", "span")
    return found.union(equal).select(F.col("id").alias(key), F.col("other").alias("earlier"), "span.*").distinct()


def _without(text: Column, spans: Column) -> Column:
    """A text without the given spans of code points."""
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, cuts in batches:
            result = []
            for value, own in zip(texts.to_pylist(), cuts.to_pylist(), strict=True):
                if own:
                    kept, done = [], 0
                    for span in sorted(own, key=lambda s: s["start"]):
                        kept.append(value[done:max(done, span["start"])])
                        done = max(done, span["end"])
                    value = "".join([*kept, value[done:]])
                result.append(value)
            yield pa.array(result, pa.string())

    return F.arrow_udf(run, "string").asNondeterministic()(text, spans)


def cut_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every repeated passage left only in its first document; columns unchanged.

    A document of which no word is left is dropped.
    """
    spans = materialise(repeated_passages(docs, key=key, text=text, min_words=min_words).groupBy(F.col(key).alias("__key")).agg(
        F.collect_set(F.struct("start", "end")).alias("__spans")), "spans")
    joined = docs.join(spans, docs[key] == spans["__key"], "left")
    cut = joined.withColumn(text, _without(F.col(text), F.col("__spans")))
    return cut.where(F.col("__spans").isNull() | F.col(text).rlike(r"[^ \t-\r]")).select(docs.columns)
