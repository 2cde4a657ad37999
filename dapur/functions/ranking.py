"""Ranking rows without gathering them in one task.

A plain ``row_number()`` over an unpartitioned window moves every row to a
single task. Here rows are counted per bucket (a prefix of the sort key,
such as a timestamp), each bucket's offset is the running count of the
buckets before it — computed on the small table of bucket counts — and
rows are numbered only within their bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bucketed_rank(df: DataFrame, buckets: list[str], ties: list[str], partition: list[str] | None = None,
                  name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based place of each row by ``buckets`` then ``ties`` (ascending).

    ``partition`` columns restart the numbering. ``buckets`` columns must
    not be null; rows tying on all of them are numbered by ``ties``, so a
    bucket only ever holds rows with one bucket value.
    """
    partition = list(partition or [])
    counts = df.groupBy(*partition, *buckets).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*partition, *buckets, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*partition, *buckets).orderBy(*ties))
    return (
        df.withColumn("_local", local)
        .join(offsets, [*partition, *buckets], "inner")
        .select(*df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(name))
    )
