"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dapur.llm.sampling import materialise


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that can be reached) of every end of a link ``(a, b)``.

    In each round every node joins its neighbour of smallest random rank, and
    links between joined nodes disappear. That shrinks chains and stars alike
    by a constant factor, so the rounds grow with the logarithm of the nodes.
    """
    links = materialise(links.select("a", "b").where("a != b").distinct(), "links")
    roots = materialise(links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("root", F.col("id")), "roots")
    turn = 0
    while not links.isEmpty():
        turn += 1
        rank = lambda column: F.struct(F.xxhash64(column, F.lit(turn)).alias("rank"), F.col(column).alias("id"))
        ends = links.union(links.select("b", "a"))
        joined = materialise(ends.groupBy("a").agg(F.min(rank("b")).alias("other")).select(
            F.col("a").alias("root"), F.least(rank("a"), F.col("other"))["id"].alias("to")), "joined")
        roots = materialise(roots.join(joined, "root", "left").select("id", F.coalesce("to", "root").alias("root")), "roots")
        first = links.join(joined, links["a"] == joined["root"]).select(F.col("to").alias("a"), "b")
        links = materialise(first.join(joined, first["b"] == joined["root"]).select("a", F.col("to").alias("b")).where("a != b").distinct(), "links")
    smallest = roots.groupBy("root").agg(F.min("id").alias("component"))
    return roots.join(smallest, "root").select("id", "component")
