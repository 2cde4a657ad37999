"""Near-duplicate documents by HyperMinHash registers, checked on their full shingle sets.

Each of 128 buckets hashes a text's word shingles in its own way and keeps its
smallest hash as a count of leading zeros and ten mantissa bits. Texts that
agree in all registers of a band are candidates. Candidates are compared with
one pivot per band value first; whatever is still apart is then compared
with all that it could be linked to, in blocks. The registers' estimate
discards most pairs, and full sets confirm every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dapur.llm.graph import components
from dapur.llm.sampling import materialise
from dapur.llm.wordhash import LOWER, find_words, mix, text_slices, windows

BUCKETS = 128
_BAND = 4  # registers
_MANTISSA = 10
# Two different hashes share leading zeros and mantissa about this often.
_COLLISIONS = 2.0**-_MANTISSA / 3
_BLOCK = 1024
_MULTIPLIERS = np.random.default_rng(11).integers(0, 2**31, BUCKETS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _shingles(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of texts: first row, number of texts, and text and hash of every different shingle, in text order."""
    for row, data, offsets in text_slices(column):
        words = find_words(data, offsets, fold=LOWER)
        hashes, whole = windows(words.hashes(), words.firsts, size)
        # a text with fewer words than a shingle is one shingle
        counts = np.diff(words.firsts)
        short = words.firsts[:-1][(counts > 0) & (counts < size)]
        if len(short):
            ends = words.firsts[1:][(counts > 0) & (counts < size)] - 1
            own = words.hashes()
            for a, b in zip(short, ends, strict=True):
                hashes[a] = mix(own[a:b + 1] * np.arange(3, 2 * (b - a) + 4, 2, dtype=np.uint64)).sum(dtype=np.uint64) + np.uint64(b - a)
            whole[short] = True
        at = np.flatnonzero(whole)
        at = at[np.sort(np.unique(mix(hashes[at] + words.docs[at].astype(np.uint64)), return_index=True)[1])]
        yield row, len(offsets) - 1, words.docs[at], hashes[at]


def registers(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Registers of each set: sets start at ``firsts`` in ``hashes`` and aren't empty."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    result = np.empty((len(firsts), BUCKETS), np.uint16)
    for k, multiplier in enumerate(_MULTIPLIERS):
        smallest = np.minimum.reduceat(short * multiplier, firsts)
        bits = np.frexp(smallest.astype(np.float64))[1]  # position of the leading one
        mantissa = (smallest.astype(np.uint64) << np.uint64(_MANTISSA) >> np.maximum(bits - 1, 0).astype(np.uint64)) & np.uint64((1 << _MANTISSA) - 1)
        result[:, k] = (32 - bits) << _MANTISSA | mantissa.astype(int)
    return result


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from equal registers, corrected for registers that agree by chance."""
    return ((a == b).mean(-1) - _COLLISIONS) / (1 - _COLLISIONS)


def sketch(text: Column, size: int) -> Column:
    """Struct of a text's shingle count ``n``, 128-bit set digest ``(x, y)`` and registers (null for empty sets)."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            count = np.zeros(len(column), np.int64)
            digests = np.zeros((2, len(column)), np.uint64)
            stored: list[bytes | None] = [None] * len(column)
            for row, n, docs, hashes in _shingles(column, size):
                own = np.bincount(docs, minlength=n)
                count[row:row + n] = own
                filled = np.flatnonzero(own)
                if len(filled):
                    firsts = (np.cumsum(own) - own)[filled]
                    for digest, value in zip(digests, (hashes, mix(hashes + np.uint64(1))), strict=True):
                        digest[row + filled] = np.add.reduceat(value, firsts)
                    for at, part in zip(row + filled, registers(hashes, firsts), strict=True):
                        stored[at] = part.tobytes()
            yield pa.StructArray.from_arrays([pa.array(count), *(pa.array(d.view(np.int64)) for d in digests), pa.array(stored, pa.binary())],
                                             ["n", "x", "y", "registers"])

    return F.arrow_udf(run, "n long, x long, y long, registers binary").asNondeterministic()(text)


def smallest_hashes(text: Column, size: int, n: int) -> Column:
    """Smallest hash of a text's shingles in each of ``n`` orders, as an array of longs that differ between orders.

    Two texts share each of them with a probability equal to their sets'
    similarity. Texts without a word have an empty array.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            found, filled = [np.zeros((0, n), np.int64)], [np.zeros(0, bool)]
            for _, texts, docs, hashes in _shingles(column, size):
                own = np.bincount(docs, minlength=texts)
                filled.append(own > 0)
                if len(hashes):
                    firsts, short = (np.cumsum(own) - own)[own > 0], (hashes >> np.uint64(32)).astype(np.uint32)
                    found.append(np.stack([np.minimum.reduceat(short * m, firsts).astype(np.int64) * n + k
                                           for k, m in enumerate(_MULTIPLIERS[:n])], 1))
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(filled) * n)])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found).ravel()))

    return F.arrow_udf(run, "array<long>").asNondeterministic()(text)


def _confirm(a: Column, b: Column, size: int, percent: int) -> Column:
    """Whether two texts' full shingle sets are similar enough."""
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pair in batches:
            sets = []
            for column in pair:
                own: list[np.ndarray] = []
                for _, n, docs, hashes in _shingles(column, size):
                    own += np.split(hashes, np.searchsorted(docs, np.arange(1, n)))
                sets.append(own)
            similar = []
            for x, y in zip(*sets, strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield pa.array(similar, pa.bool_())

    return F.arrow_udf(run, "boolean").asNondeterministic()(a, b)


def _likely(columns: list[Column], least: float) -> Column:
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, BUCKETS) for x in (a, b))
        return pa.array(estimate(left, right) >= least)

    return F.arrow_udf(run, "boolean").asNondeterministic()(*columns)


def _short_set(text: Column, size: int) -> Column:
    """A text's shingle set as sorted 32-bit hashes."""
    def run(column: pa.Array) -> pa.Array:
        sets = []
        for _, n, docs, hashes in _shingles(column, size):
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            sets += [np.unique(own).tobytes() for own in np.split(short, np.searchsorted(docs, np.arange(1, n)))]
        return pa.array(sets, pa.binary())

    return F.arrow_udf(run, "binary").asNondeterministic()(text)


def _link_in_blocks(members: DataFrame, least: float, percent: int) -> DataFrame:
    """Links that join components which share a cluster, found in blocks of about 1024 documents.

    ``members`` has cluster, id, component, registers and set. Members of a
    cluster's largest component needn't be compared with each other, so the
    others ask and all answer. Each pair of blocks is one task's work, and it
    returns only links that join what it hasn't joined yet, at most one per member.
    """
    sizes = members.groupBy("cluster", "component").count()
    whole = sizes.groupBy("cluster").agg(F.sum("count").alias("all"), F.max(F.struct("count", "component")).alias("top")).select(
        "cluster", F.ceil(F.col("all") / _BLOCK).alias("blocks"), F.ceil((F.col("all") - F.col("top.count")) / _BLOCK).alias("asking"), "top.component")
    dealt = members.join(whole.withColumnRenamed("component", "largest"), "cluster").where("asking > 0")
    row = ["cluster", "id", "component", "registers", "set"]
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    asks = dealt.where("component != largest").select(*row, F.lit(True).alias("asks"), own("asking").alias("i"), every("blocks").alias("j"))
    answers = dealt.select(*row, F.lit(False).alias("asks"), own("blocks").alias("j"), every("asking").alias("i"))

    def run(table: pa.Table) -> pa.Table:
        ids, component, asks = (table[c].to_numpy() for c in ("id", "component", "asks"))
        stored = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, BUCKETS)
        sets = [np.frombuffer(x, np.uint32) for x in table["set"].to_pylist()]
        n = np.array([len(x) for x in sets])
        label = component.copy()
        links = []
        answering = np.flatnonzero(~asks)
        for k in np.flatnonzero(asks):
            rest = answering[label[answering] != label[k]]
            rest = rest[100 * np.minimum(n[k], n[rest]) >= percent * np.maximum(n[k], n[rest])]
            rest = rest[estimate(stored[rest], stored[k]) >= least]
            if not len(rest):
                continue
            values = np.concatenate([sets[j] for j in rest])
            at = np.minimum(np.searchsorted(sets[k], values), n[k] - 1)
            both = np.add.reduceat(sets[k][at] == values, np.cumsum(n[rest]) - n[rest], dtype=np.int64)
            for j in rest[100 * both >= percent * (n[k] + n[rest] - both)]:
                if label[j] != label[k]:
                    links.append((ids[k], ids[j]))
                    label[label == label[j]] = label[k]
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    return asks.unionByName(answers).groupBy("cluster", "i", "j").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked when their sets of ``size``-word shingles share at
    least ``percent`` percent; ASCII letters' case is ignored. A component's id
    is its smallest key, and that document is kept. Texts without a word are
    linked with nothing and kept. Keys are whole numbers; rows with a null key
    are linked with nothing either. Repeated rows have equal results.
    """
    least = percent / 100 - 5.5 * (0.16 / BUCKETS) ** 0.5
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = materialise(texts.select("id", sketch(F.col("text"), size).alias("s")).select("id", "s.*"), "sketches")
    # equal sets first: one representative each, however many copies there are
    sets = materialise(sketches.where("n > 0").groupBy("x", "y").agg(F.min("id").alias("id")), "sets")
    distinct = materialise(sketches.join(sets.select("id"), "id", "left_semi").select("id", "n", "registers").dropDuplicates(["id"]), "distinct")
    band = [F.xxhash64(F.lit(k), F.substring("registers", 2 * _BAND * k + 1, 2 * _BAND)) for k in range(BUCKETS // _BAND)]
    bands = materialise(distinct.select("id", F.explode(F.array(*band)).alias("band")), "bands")
    shared = materialise(bands.groupBy("band").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1").select("band", "pivot"), "shared")
    members = materialise(bands.join(shared, "band"), "members")
    involved = materialise(texts.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "involved")

    def confirmed(pairs: DataFrame) -> DataFrame:
        left, right = (involved.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
        both = pairs.join(left, "a").join(right, "b")
        return both.select("a", "b", _confirm(F.col("text_a"), F.col("text_b"), size, percent).alias("ok")).where("ok").select("a", "b")

    pivots = materialise(members.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct(), "pivots")
    stored = lambda c: distinct.select(F.col("id").alias(c), F.col("registers").alias(f"registers_{c}"))
    likely = pivots.join(stored("a"), "a").join(stored("b"), "b").select(
        "a", "b", _likely([F.col("registers_a"), F.col("registers_b")], least).alias("ok")).where("ok").select("a", "b")
    links = materialise(confirmed(likely), "links")
    found = materialise(components(links), "components")
    # Candidates that no pivot linked: everything that shares band values, directly or not, is one cluster.
    clusters = components(pivots).select("id", F.col("component").alias("cluster"))
    labelled = materialise(clusters.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")), "clusters")
    apart = labelled.groupBy("cluster").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("cluster")
    rest = labelled.join(apart, "cluster", "left_semi").join(distinct.select("id", "registers"), "id").join(involved, "id").select(
        "cluster", "id", "component", "registers", _short_set(F.col("text"), size).alias("set"))
    more = materialise(_link_in_blocks(materialise(rest, "apart"), least, percent).distinct(), "more_links")
    more = materialise(confirmed(more), "late_links")
    if not more.isEmpty():
        found = components(links.union(more))
    of_set = sets.join(found, "id", "left").select("x", "y", F.coalesce("component", "id").alias("component"))
    result = sketches.join(of_set, ["x", "y"], "left")
    component = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return result.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("component_id") == F.col(key), F.lit(True)))


def keep_one_each(docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the near copies of a document with a smaller key; columns unchanged."""
    dropped = materialise(near_duplicates(docs, key=key, text=text, size=size, percent=percent).where("not kept").select(
        F.col(key).alias("__dropped")), "dropped")
    return docs.join(dropped, docs[key] == dropped["__dropped"], "left_anti")
