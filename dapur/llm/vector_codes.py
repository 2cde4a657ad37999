"""Compress vectors to one short code per part, with codebooks learned by Lloyd's method.

The parts of all vectors are rows that live with the other members of their
codebook entry, in files dealt by (position, entry, salt). In each round every
member seeks its nearest entry, and entries are averaged where their members
are, so little but the averages is sent. Members that keep their entry stay where
they are; only those that change it move in the next shuffle. The salt spreads an
entry that very many parts share.

All arithmetic is on whole numbers, so the result depends on neither order nor
number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dapur.llm.sampling import materialise

_SALTS = 64
_LARGEST = 2.0**23  # keeps squared distances exact in double precision
_OWNER = ["position", "entry", "salt"]


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """Usable rows with their own number ``row`` and the components times ``scale``, rounded down."""
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(_LARGEST)), F.lit(-_LARGEST))))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (F.size(vector) > 0)
    others = [name for name in vectors.columns if name not in ("codes", "error")]
    rows = vectors.where(usable).select(F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("source"),
                                        F.col(key).alias("key"), whole.alias("whole"))
    return materialise(rows, "vectors")


def nearest(position: Column, part: Column, codebooks: np.ndarray) -> Column:
    """Nearest codebook entry of each part (the first of equally near ones) and its squared distance."""
    squares = (codebooks.astype(float) ** 2).sum(2)

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for positions, parts in batches:
            where, x = positions.to_numpy(), parts.flatten().to_numpy().astype(float).reshape(len(parts), -1)
            entry, error = np.zeros(len(x), np.int32), np.zeros(len(x), np.int64)
            for k in np.unique(where):
                own = np.flatnonzero(where == k)
                apart = squares[k] - 2 * (x[own] @ codebooks[k].T.astype(float))
                entry[own] = apart.argmin(1)
                error[own] = apart.min(1) + (x[own] ** 2).sum(1)
            yield pa.StructArray.from_arrays([pa.array(entry), pa.array(error)], ["entry", "error"])

    return F.arrow_udf(run, "entry int, error long")(position, part)


def averages(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry as the average of its members, rounded down; entries without members stay."""
    size = codebooks.shape[2]
    sums = members.groupBy("position", "entry").agg(F.count("*").alias("n"), *[F.sum(F.col("part")[k]).alias(f"s{k}") for k in range(size)])
    result = codebooks.copy()
    for position, entry, n, *total in sums.collect():  # at most one row for each entry of the codebooks
        result[position, entry] = [s // n for s in total]
    return result


def compress(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4,
             scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors and the codebooks (parts x entries x components).

    The result has the columns of ``vectors``, ``codes`` (an entry per part) and
    ``error``, the squared distance to these entries over all parts, in units of
    1 / ``scale``. Codebooks start as the parts of the ``entries`` vectors with the
    smallest keys, fewer if there are fewer vectors.

    Left out are null and empty vectors, those with null or non-finite
    components, and those whose length isn't that of the first one by key.
    That length must be a multiple of ``parts``. Repeated rows and null keys are
    coded like any others; an empty table gives no rows. Components beyond
    2**23 / ``scale`` count as that.
    """
    found = whole_vectors(vectors, key, vector, scale)
    in_order = [F.col("key").asc_nulls_last(), "row"]
    first = found.orderBy(*in_order).select(F.size("whole").alias("length")).first()
    length = first.length if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    found = found.where(F.size("whole") == length)
    smallest = found.orderBy(*in_order).limit(entries).select("whole").toArrow()["whole"].to_pylist()
    size = length // parts
    codebooks = np.array(smallest, np.int64).reshape(-1, parts, size).transpose(1, 0, 2)
    cut = F.posexplode(F.array(*[F.slice("whole", 1 + k * size, size) for k in range(parts)])).alias("position", "part")
    members = found.select("row", cut, F.lit(-1).alias("entry"), F.lit(0).alias("salt"))
    for turn in range(rounds + 1):
        salt = F.pmod(F.xxhash64("row"), F.lit(_SALTS)).cast("int")
        coded = members.select("row", "position", "part", F.col("entry").alias("left"), salt.alias("salt"), nearest(F.col("position"), F.col("part"), codebooks).alias("found"))
        coded = coded.select("row", "position", "part", "found.*", "salt", (F.col("left") != F.col("found.entry")).alias("moves"))
        coded = materialise(coded, "members", str(turn))
        if turn < rounds:
            codebooks = averages(coded, codebooks)
            members = coded.where("not moves").union(coded.where("moves").repartition(*_OWNER)).select("row", "position", "part", "entry", "salt")
    entry = lambda k: F.max(F.when(F.col("position") == k, F.col("entry")))
    codes = coded.groupBy("row").agg(F.array(*[entry(k) for k in range(parts)]).alias("codes"), F.sum("error").alias("error"))
    return found.select("row", "source").join(codes, "row").select("source.*", "codes", "error"), codebooks


def add_group_error(coded: DataFrame, group: str, name: str) -> DataFrame:
    """Add the sum of ``error`` over all rows of equal ``group``; nulls are a group too."""
    coded = materialise(coded, "coded")
    total = coded.groupBy(F.col(group).alias("__group")).agg(F.sum("error").alias(name))
    return coded.join(total, F.col(group).eqNullSafe(F.col("__group"))).drop("__group")
