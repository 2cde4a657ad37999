"""Joins of whole texts with the keys of some rows, where only rows that may match are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dapur.llm.sampling import materialise

_BITS = 1 << 26  # 8 MB of marks, however many keys there are


def split_by_keys(rows: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that may have a partner in ``keys``, and rows that surely have none.

    Every key sets one of a fixed number of bits, which all tasks share. Some
    rows without a partner stay in the first part, more of them the more keys
    there are, so a join must still decide there. The second part needs none.
    Key columns must have the same types on both sides; nulls count as a value.
    """
    place = F.pmod(F.xxhash64(*on), F.lit(_BITS)) + 1
    places = keys.select(place.alias("__place")).withColumn("__bucket", F.bitmap_bucket_number("__place"))
    marks = materialise(places.repartition("__bucket").groupBy("__bucket").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("__place")).alias("__marks")), "marks")
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("__marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    bit = F.call_function("shiftright", byte, (at % 8).cast("int")).bitwiseAND(1)
    marked = rows.withColumn("__bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "__bucket", "left")
    marked = marked.withColumn("__may", F.coalesce(bit == 1, F.lit(False)))
    return tuple(marked.where(part).select(rows.columns) for part in (F.col("__may"), ~F.col("__may")))
