"""Bounded training samples and small shared pieces of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dapur.runtime import work_path

_SCALE = 1_000_000


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """The ``documents`` table below a location."""
    return spark.read.parquet(f"{location}/documents.parquet")


def fold(column: str, parts: int) -> Column:
    """Stable fold 0 to ``parts - 1`` of a row, from the CRC of its key's decimal text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def materialise(df: DataFrame, *name: str) -> DataFrame:
    """Write ``df`` into a new folder of the shared work area and read it back.

    Later reads start from these files, so a lost executor costs only the
    tasks it ran, and a table used twice is computed once.
    """
    path = work_path(df.sparkSession, *name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_per_label(df: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all rows of rarer ones), chosen by a hash of ``key``.

    The expected size is exact and the spread small; the rows chosen don't
    depend on partitions or on the run.
    """
    shares = df.groupBy(F.col(label).alias("__label")).count().select(
        "__label", (F.lit(float(per_label)) * _SCALE / F.col("count")).alias("__share"))
    picked = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_SCALE)) < F.col("__share")
    return df.join(shares, F.col(label) == F.col("__label")).where(picked).drop("__label", "__share")


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """The documents of about ``per_label`` labelled keys of each label, with the label.

    The sample is drawn from the labels alone, so other documents' texts never move.
    """
    picked = materialise(sample_per_label(labels.select(key, label), label, key, per_label), "sample")
    return docs.join(picked, key)
