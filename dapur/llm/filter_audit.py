"""What each filter of a corpus removes, alone and behind the others, in every order of the filters.

Documents that fail a filter are kept as sorted lists of ids, one per filter,
part of the corpus and range of ids. The sizes of their unions tell what any
order of the filters removes, so no order is ever run over the documents. A
union is merged list by list; the ids of the shorter list are searched in the
longer one, so a short list costs little beside a long one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dapur.llm.sampling import materialise

_SMALLEST = -(1 << 63)


def style_filters(text: Column) -> dict[str, Column]:
    """Filters on length (A), repeated words (B), capitals (C) and marks (D); true means that a text fails."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame, filters: Mapping[str, Column], marks: DataFrame, *, copies: bool, key: str, text: str, part: str) -> DataFrame:
    """One row per document: ``id``, ``part``, and bits for the filters that it fails and the marks that it has.

    The smallest id of each text passes the filter on copies. These ids, the
    documents and the marks meet in one aggregation by id, without a join, so
    a text that a third of all rows share is no burden to any task.
    """
    bits = lambda flags: sum((F.coalesce(flag, F.lit(False)).cast("int") * (1 << k) for k, flag in enumerate(flags)), F.lit(0))
    own, value = F.coalesce(F.col(key).cast("long"), F.lit(_SMALLEST)), F.coalesce(F.col(text), F.lit(""))
    rows = materialise(docs.select(
        own.alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), bits(filters.values()).alias("failed"),
        F.xxhash64(value).alias("x"), F.xxhash64(F.lit(1), value).alias("y")), "failures")
    none = F.lit(None).cast("string").alias("part")
    marked = marks.select(own.alias("id"), none, F.lit(0).alias("failed"), F.lit(False).alias("first"),
                          bits(F.col(name) for name in marks.columns if name != key).alias("marks"))
    seen = rows.select("id", "part", "failed", F.lit(not copies).alias("first"), F.lit(0).alias("marks")).union(marked)
    if copies:
        first = rows.groupBy("x", "y").agg(F.min("id").alias("id"))
        seen = seen.union(first.select("id", none, F.lit(0), F.lit(True), F.lit(0)))
    found = seen.groupBy("id").agg(F.min("part").alias("part"), F.bit_or("failed").alias("failed"), F.max("first").alias("first"), F.bit_or("marks").alias("marks"))
    failed = F.col("failed") + F.when(F.col("first"), 0).otherwise(1 << len(filters))
    return found.where("part is not null").select("id", "part", failed.alias("failed"), "marks")


def posting_lists(failed: DataFrame, filters: int, marks: int) -> DataFrame:
    """Sorted id lists per part and range of ids: ``ids`` of all documents, ``failing`` per filter, ``marked`` per mark.

    Ranges follow the number of rows, so a large part has more of them, not longer lists.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bits, marked = (batch.column(k).to_numpy() for k in (1, 2, 3))
            runs = batch.column(0).dictionary_encode()
            starts = np.flatnonzero(np.diff(runs.indices.to_numpy(), prepend=-1))
            rows = []
            for a, b in zip(starts, [*starts[1:], len(ids)], strict=True):
                chosen = lambda flags, n: [ids[a:b][flags[a:b] >> k & 1 == 1] for k in range(n)]
                rows.append({"part": batch.column(0)[int(a)].as_py(), "ids": ids[a:b], "failing": chosen(bits, filters), "marked": chosen(marked, marks)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"part": pa.string(), "ids": pa.list_(pa.int64()), "failing": pa.list_(pa.list_(pa.int64())),
                                                              "marked": pa.list_(pa.list_(pa.int64()))}))

    ordered = failed.select("part", "id", "failed", "marks").repartitionByRange("part", "id").sortWithinPartitions("part", "id")
    return ordered.mapInArrow(build, "part string, ids array<long>, failing array<array<long>>, marked array<array<long>>")


def found_in(ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each id in the sorted ``others``, and whether it stands there."""
    at = np.searchsorted(others, ids)
    return at, others[np.minimum(at, len(others) - 1)] == ids if len(others) else np.zeros(len(ids), bool)


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Both sorted lists as one, each id once."""
    short, long = sorted((a, b), key=len)
    at, known = found_in(short, long)
    return np.insert(long, at[~known], short[~known])


def union_sizes(failing: Sequence[np.ndarray], marked: Sequence[np.ndarray]) -> np.ndarray:
    """For every set of filters (as bits), how many documents fail any of them: all, and those with each mark."""
    unions = [np.zeros(0, np.int64)]
    for number in range(1, 1 << len(failing)):
        lowest = (number & -number).bit_length() - 1
        unions.append(union(unions[number & (number - 1)], failing[lowest]))
    common = lambda a, b: int(found_in(*sorted((a, b), key=len))[1].sum())
    return np.array([[len(ids), *(common(ids, own) for own in marked)] for ids in unions])


def order_report(part: str, total: int, sizes: np.ndarray, names: Sequence[str], marks: Sequence[str]) -> list[dict]:
    """Rows of one part: each order of the filters and each of its steps."""
    everything = len(sizes) - 1
    orders = [*permutations(range(len(names)))]
    removed = lambda before, own: sizes[before | 1 << own] - sizes[before]
    steps = [(order, step, sum(1 << k for k in order[:step]), own) for order in orders for step, own in enumerate(order)]
    shapley = dict.fromkeys(range(len(names)), 0)
    for _, _, before, own in steps:
        shapley[own] += int(removed(before, own)[0])
    return [{
        "part": part, "filter_order": "".join(names[k] for k in order), "step": step + 1, "kept": total - int(sizes[before | 1 << own][0]),
        "removed": int(removed(before, own)[0]), "redundant": int(sizes[1 << own][0] - removed(before, own)[0]),
        "unique_fails": int(removed(everything ^ 1 << own, own)[0]),
        **{f"{mark}_lost": int(lost) for mark, lost in zip(marks, removed(before, own)[1:], strict=True)}, "shapley": shapley[own],
    } for order, step, before, own in steps]


def audit_filters(docs: DataFrame, filters: Mapping[str, Column], marks: DataFrame, *, copies: str | None = None, key: str = "doc_id",
                  text: str = "text", part: str = "source") -> DataFrame:
    """Per part of the corpus, order of the filters and step: what is kept, removed and lost.

    ``filters`` maps one-letter names to conditions under which a document
    fails (null: it passes); with ``copies``, a last filter of that name fails
    each document whose text one with a smaller id has too. ``marks`` holds the key and boolean
    columns; each gives a column ``<name>_lost``. ``redundant`` counts failing documents that earlier
    steps removed, ``unique_fails`` those that fail no other filter, and
    ``shapley`` what the filter removes in all orders together.

    Null texts are empty and null parts the part ``""``. Rows that share an id
    (null: the smallest) are one document of their first part that fails what
    any of them fails, but is no copy if one of its texts is new. An empty table
    gives no rows. All orders are listed, so this is meant for up to about six filters.
    """
    names, marked = [*filters, *([copies] if copies else [])], [name for name in marks.columns if name != key]
    failed = failures(docs, filters, marks, copies=copies is not None, key=key, text=text, part=part)
    lists = materialise(posting_lists(failed, len(names), len(marked)), "posting_lists")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, ids, failing, own in zip(*batch.columns, strict=True):
                arrays = lambda column: [x.values.to_numpy() for x in column]
                sizes = union_sizes(arrays(failing), arrays(own))
                sizes[0, 0] = len(ids.values)  # no filter removes nothing: its place holds all documents
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * sizes.size), pa.array(np.arange(sizes.size)), pa.array(sizes.ravel())], ["part", "at", "size"])

    def report(table: pa.Table) -> pa.Table:
        sizes = np.zeros((1 << len(names), 1 + len(marked)), np.int64)
        sizes.ravel()[table["at"].to_numpy()] = table["size"].to_numpy()
        total, sizes[0, 0] = int(sizes[0, 0]), 0
        return pa.Table.from_pylist(order_report(table["part"][0].as_py(), total, sizes, names, marked))

    sums = lists.mapInArrow(count, "part string, at long, size long").groupBy("part", "at").agg(F.sum("size").alias("size"))
    counts = ["kept", "removed", "redundant", "unique_fails", *(f"{name}_lost" for name in marked), "shapley"]
    return sums.groupBy("part").applyInArrow(report, "part string, filter_order string, step long, " + ", ".join(f"{name} long" for name in counts)).withColumn(
        "step", F.col("step").cast("int"))
