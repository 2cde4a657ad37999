"""Shards of nearly equal size by minimax contiguous partition of atomic groups.

Equal texts form a group that no cut may split. Groups are laid in one order,
and the smallest shard capacity for which filling shard after shard needs no
more shards than there are is found by binary search; the cuts of that filling
are the shards' borders.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dapur.llm.order import number_rows
from dapur.llm.sampling import materialise

_RUNS_PER_SHARD = 2000


def _fill(ends: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """Ends of the shards when each takes all it can; None if they don't hold everything."""
    cuts, done = [], 0
    for _ in range(shards):
        at = int(np.searchsorted(ends, done + capacity, "right")) - 1
        if at < 0 or ends[at] == done and done < ends[-1]:
            return None
        done = int(ends[at])
        cuts.append(done)
        if done == ends[-1]:
            return cuts
    return None


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Running totals at which to cut ordered sizes so that the largest of ``shards`` parts is smallest."""
    ends = np.cumsum(sizes, dtype=np.int64)
    if not len(ends):
        return []
    low, high = max(int(max(sizes)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fill(ends, middle, shards) else (middle + 1, high)
    return _fill(ends, low, shards)


def shard_by_size(docs: DataFrame, shards: int, *, key: str = "doc_id", text: str = "text", overhead: int = 16) -> DataFrame:
    """Shard and slot of every document, with its ``size`` and ``text_crc32``.

    A document's size is its text's UTF-8 bytes plus ``overhead``; a null text
    has none and equals an empty one. Groups larger than 1/64 of a shard come
    first, largest first, and the others in the order of their smallest key. A
    group at least as large as an even share gets a shard of its own. Neighbouring small
    groups are cut as runs of up to 1/2000 of a shard, which bounds what the
    driver searches. Slots count the documents of a shard from 0.
    """
    value = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = materialise(docs.select(
        F.col(key).alias("key"), (F.octet_length(value) + overhead).cast("long").alias("size"), F.crc32(value).alias("text_crc32"),
        F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b")), "sizes")
    groups = materialise(rows.groupBy("a", "b").agg(F.sum("size").alias("total"), F.min("key").alias("first")), "groups")
    everything = groups.agg(F.sum("total")).first()[0] or 0
    share = everything / shards
    large = F.when(F.col("total") > share / 64, -F.col("total")).otherwise(0)
    ordered = materialise(number_rows(groups.withColumn("large", large), "large", "first", "a", "b", amount="total"), "ordered_groups")
    cuts, done = [], 0
    for row in ordered.where(F.col("total") >= share).orderBy("position").limit(shards).collect() if everything else []:
        if len(cuts) < shards - 1 and row["total"] * (shards - len(cuts)) >= everything - done:
            done += row["total"]
            cuts.append(done)
    run = F.floor(F.col("total_before") / max(1.0, share / _RUNS_PER_SHARD))
    runs = ordered.where(F.col("total_before") >= done).groupBy(run.alias("run")).agg(F.sum("total").alias("total")).orderBy("run").collect()
    cuts += [done + cut for cut in minimax_cuts(np.array([r["total"] for r in runs], np.int64), shards - len(cuts))]
    shard = sum(((F.col("total_before") >= cut).cast("int") for cut in cuts[:-1]), F.lit(0))
    placed = rows.join(ordered.select("a", "b", "position", shard.alias("shard")), ["a", "b"]).drop("a", "b")
    numbered = number_rows(placed.withColumnRenamed("position", "group"), "shard", "group", "key", name="place")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard").count().select("shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return numbered.join(F.broadcast(starts), "shard").select(
        F.col("key").alias(key), "size", "text_crc32", F.col("shard").cast("int"), (F.col("place") - F.col("start")).alias("slot"))
