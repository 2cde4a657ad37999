"""Global row numbers without a single task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dapur.llm.sampling import materialise

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above the row's number in it


def number_rows(rows: DataFrame, *order: str | Column, name: str = "position", amount: str | None = None) -> DataFrame:
    """Add the 0-based place of each row in the given order over the whole table.

    With ``amount``, also adds ``<amount>_before``: its sum over all earlier
    rows. Rows are dealt by ranges of the order, numbered inside each range,
    and moved up by the ranges before, of which there are only as many as
    shuffle partitions.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialise(ranged.withColumn("__at", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("__part", F.shiftright("__at", _ROW_BITS))
    value = F.col(amount) if amount else F.lit(0)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("__part").agg(F.count("*").alias("__n"), F.sum(value).alias("__sum")).select(
        F.col("__part"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"),
        F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__base"))
    joined = placed.join(F.broadcast(ranges), "__part")
    result = joined.withColumn(name, F.col("__first") + F.col("__at").bitwiseAND((1 << _ROW_BITS) - 1))
    if amount:
        inside = Window.partitionBy("__part").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
        result = result.withColumn(f"{amount}_before", F.col("__base") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return result.drop("__at", "__part", "__first", "__base")
