"""SimHash fingerprints of texts, and the search for fingerprints within a Hamming radius.

Every pair of neighbouring words is a term. Its 128-bit hash votes on each
bit, weighted by the term's length, and the majority sets the fingerprint.
Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dapur.llm.order import number_rows
from dapur.llm.sampling import materialise

_SPACE = " \t\n\x0b\x0c\r"
_LANES = 0x0000_0001_0000_0001  # two 32-bit counters in one long
# Texts that share 80 percent of their five-word sequences lie up to 23 bits apart, half of them 10 or more.
NEAR_BITS = 23
_LIST = 256


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` with ``high`` and ``low``, the two halves of the fingerprint of each row's whole text.

    ``keys`` must be unique. A text of one word has that word as its only
    term; null, empty and blank texts share one fingerprint.
    """
    words = F.split(F.trim(F.coalesce(F.col(text), F.lit("")), F.lit(_SPACE)), "[ \\t-\\r]+")
    place = F.explode(F.sequence(F.lit(0), F.greatest(F.size("w") - 2, F.lit(0))))
    terms = texts.select(*keys, words.alias("w")).select(*keys, "w", place.alias("i"))
    first, second = F.get("w", F.col("i")), F.coalesce(F.get("w", F.col("i") + 1), F.lit(""))
    hashed = terms.select(*keys, F.xxhash64(first, second).alias("high"), F.xxhash64(second, F.lit(1), first).alias("low"),
                          F.least(F.octet_length(first) + F.octet_length(second), F.lit(16)).cast("long").alias("weight"))
    votes = [F.sum(F.shiftrightunsigned(half, i).bitwiseAND(F.lit(_LANES)) * F.col("weight")).alias(f"{half}{i}")
             for half in ("high", "low") for i in range(32)]
    counted = hashed.groupBy(*keys).agg(F.sum("weight").alias("all"), *votes)

    def majority(half: str) -> Column:
        bits = []
        for i in range(32):
            lanes = F.col(f"{half}{i}")
            for count, bit in ((lanes.bitwiseAND(F.lit(0xFFFF_FFFF)), i), (F.shiftrightunsigned(lanes, 32), i + 32)):
                value = (1 << bit) - (1 << 64 if bit == 63 else 0)
                bits.append(F.when(2 * count > F.col("all"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
        return reduce(Column.bitwiseOR, bits)

    return counted.select(*keys, majority("high").alias("high"), majority("low").alias("low"))


def distance(a: str, b: str) -> Column:
    """Differing bits of two fingerprints held in structs."""
    return F.bit_count(F.col(f"{a}.high").bitwiseXOR(F.col(f"{b}.high"))) + F.bit_count(F.col(f"{a}.low").bitwiseXOR(F.col(f"{b}.low")))


def likeness(a: str, b: str) -> Column:
    """Estimated cosine of two texts' weighted terms, 0 to 1: 1 for equal fingerprints, about 0 for unrelated texts."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(3.141592653589793 / 128)))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(f"{fingerprint}.{half}"), 16, "0") for half in ("high", "low"))))


def near_counts(prints: DataFrame, wanted: DataFrame, *, key: str, radius: int = NEAR_BITS, blocks: int = 8) -> DataFrame:
    """For every row of ``wanted``: how many other rows of ``prints`` have a fingerprint within ``radius`` bits.

    Both have ``key``, ``high`` and ``low``. The 128 bits are cut into
    ``blocks`` blocks, each the key of a table. Fingerprints within the radius
    differ in at most ``radius // blocks`` bits of some block, so asking each
    table for all such variants of a block finds all of them. A table keeps the
    fingerprints of a block in a list, or in several of about 256 if it has more; lists are counted in place.
    """
    if radius < 0 or 64 % (128 // blocks):
        raise ValueError("the radius can't be negative, and blocks must cut each half evenly")
    width, flips = 128 // blocks, radius // blocks
    mask = F.lit((1 << width) - 1 if width < 64 else -1).cast("long")
    piece = lambda high, low, k: F.shiftrightunsigned(high if k * width < 64 else low, k * width % 64).bitwiseAND(mask)
    tables = F.explode(F.array(*(F.struct(F.lit(k).alias("table"), piece(F.col("high"), F.col("low"), k).alias("block")) for k in range(blocks))))
    changes = [sum(1 << bit for bit in chosen) for n in range(flips + 1) for chosen in combinations(range(width), n)]
    variants = prints.sparkSession.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for x in changes], "change long")

    distinct = prints.groupBy("high", "low").count().select("high", "low", "count", tables.alias("t")).select("high", "low", "count", "t.*")
    # Only blocks that many fingerprints share are split, each by its own size.
    large = distinct.groupBy("table", "block").agg(F.ceil(F.count("*") / _LIST).alias("parts")).where("parts > 1")
    part = F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("high", "low"), F.col("parts"))).otherwise(F.lit(0))
    lists = distinct.join(large, ["table", "block"], "left").groupBy("table", "block", part.alias("part")).agg(
        F.collect_list(F.struct("high", "low", "count")).alias("prints"))
    asked = wanted.select("high", "low").distinct().select("high", "low", tables.alias("t")).crossJoin(variants).select(
        "high", "low", "t.table", F.col("t.block").bitwiseXOR(F.col("change")).alias("block"))

    def add(total: Column, other: Column) -> Column:
        high, low = F.col("high").bitwiseXOR(other["high"]), F.col("low").bitwiseXOR(other["low"])
        near = F.bit_count(high) + F.bit_count(low) <= radius
        for k in range(blocks - 1):  # count a pair in the first table that finds it
            near = near & ((F.col("table") <= k) | (F.bit_count(piece(high, low, k)) > flips))
        return total + F.when(near, other["count"]).otherwise(F.lit(0).cast("long"))

    found = asked.join(lists, ["table", "block"]).select("high", "low", F.aggregate("prints", F.lit(0).cast("long"), add).alias("n"))
    near = found.groupBy("high", "low").agg(F.sum("n").alias("n"))
    return wanted.join(near, ["high", "low"]).select(key, (F.col("n") - 1).alias("near_docs"))


def compare_edited(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text, its edited form and its successor, and compare them.

    In the edited form the last half of a text gives way to the beginning of
    the next document's text, in ascending key order; the last document is
    followed by the first. Null texts are empty. Rows without a key have no
    place in the order and are left out; a row repeated exactly counts once.

    Returns the key, ``n_chars``, ``edited_sha256``, the fingerprints as
    structs ``own``, ``edited`` and ``next``, and ``near_docs``: for keys
    divisible by 100, the number of other documents within 23 bits, else null.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ids = number_rows(texts.select("id", F.length("text").alias("n")).groupBy("id").agg(F.max("n").alias("n")), "id")
    ids = materialise(ids, "order")
    count = max(ids.count(), 1)
    behind = ids.select(F.col("id").alias("next_id"), F.pmod(F.col("position") - 1, F.lit(count)).alias("position"))
    pairs = materialise(ids.join(behind, "position").select("id", "next_id", "n"), "pairs")
    # each document hands the beginning of its text to the one before it
    heads = texts.join(pairs.select(F.col("next_id").alias("id"), F.col("id").alias("to"), "n"), "id").select(
        F.col("to").alias("id"), F.expr("substring(text, 1, cast(n div 2 as int))").alias("head"))
    edited = F.expr("concat(substring(text, 1, cast(length(text) - length(text) div 2 as int)), head)")
    changed = texts.join(heads, "id").select("id", "text", edited.alias("edited_text"))
    forms = changed.select("id", F.length("text").alias("n_chars"), F.unhex(F.sha2("edited_text", 256)).alias("digest"), F.explode(F.array(
        F.struct(F.lit(False).alias("edited"), F.col("text")), F.struct(F.lit(True).alias("edited"), F.col("edited_text").alias("text")))).alias("form"))
    prints = materialise(fingerprints(forms.select("id", "n_chars", "digest", "form.*"), ["id", "edited", "n_chars", "digest"], "text"), "prints")
    whole = prints.where(~F.col("edited"))
    half = F.struct("high", "low")
    near = near_counts(whole, whole.where(F.col("id") % 100 == 0), key="id")
    return (whole.select("id", F.col("n_chars").cast("long"), F.lower(F.hex("digest")).alias("edited_sha256"), half.alias("own"))
            .join(prints.where("edited").select("id", F.lower(F.hex("digest")).alias("edited_sha256"), half.alias("edited")), ["id", "edited_sha256"])
            .join(pairs.select("id", "next_id"), "id")
            .join(whole.select(F.col("id").alias("next_id"), half.alias("next")), "next_id")
            .join(near, "id", "left").withColumnRenamed("id", key).drop("next_id"))
