"""Typed scans of the point-of-sale tables.

``load_tables`` gives a lazy bundle: a table is only planned when a job asks
for it, always with its declared schema, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dapur import schemas

_EXTENSIONS = {"parquet": "parquet", "json": "json", "csv": "csv", "orc": "orc"}


class SchemaMismatch(ValueError):
    """A stored column has a different type than its declaration."""


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    ext = _EXTENSIONS.get(fmt)
    return f"{location.rstrip('/')}/{name}.{ext}" if ext else f"{location.rstrip('/')}/{name}"


def check_stored_types(spark: SparkSession, path: str, fmt: str, declared: T.StructType) -> None:
    """Raise when a stored column's type disagrees with the declared one.

    Only self-describing formats are checked; the check reads file footers,
    not data.
    """
    if fmt not in ("parquet", "orc"):
        return
    stored = {f.name: f.dataType for f in spark.read.format(fmt).load(path).schema.fields}
    for field in declared.fields:
        got = stored.get(field.name)
        if got is not None and got != field.dataType:
            raise SchemaMismatch(
                f"{path}: column {field.name} is stored as {got.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_table(
    spark: SparkSession,
    location: str,
    name: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read one table with its declared schema (never inferred)."""
    declared = schemas.ALL_TABLES[name]
    path = table_path(location, name, fmt)
    if strict:
        check_stored_types(spark, path, fmt, declared)
    reader = spark.read.schema(declared).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


class PosTables:
    """The restaurant's tables as DataFrames, loaded on first use.

    Tables can also be replaced, e.g. with the output of a batch change, so
    that later operators see the new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        fmt: str = "parquet",
        options: Mapping[str, str] | None = None,
        strict: bool = False,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self.options = dict(options or {})
        self.strict = strict
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in schemas.ALL_TABLES:
                raise KeyError(name)
            if self.location is None:
                raise KeyError(f"table {name} is not loaded")
            self._frames[name] = read_table(
                self.spark, self.location, name, self.fmt, self.options, self.strict
            )
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL_TABLES:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "PosTables":
        """A new bundle with some tables swapped; the others are shared."""
        merged = dict(self._frames)
        merged.update(frames)
        return PosTables(self.spark, self.location, self.fmt, self.options, self.strict, merged)

    def names(self) -> Iterable[str]:
        return schemas.ALL_TABLES.keys()


def load_tables(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    strict: bool = False,
) -> PosTables:
    """Typed scan of the restaurant tables at ``location`` in format ``fmt``."""
    return PosTables(spark, location, fmt, options, strict)


def table_inventory(db: PosTables, names: Iterable[str] | None = None) -> DataFrame:
    """One row per table: name, stored row count and declared column count.

    Every table is read with its declared schema and a mismatching stored
    type raises. The counts come from one aggregate per table, unioned.
    """
    names = list(names or schemas.SNAPSHOT_TABLES)
    parts = []
    for name in names:
        df = db[name]
        if db.location is not None:
            check_stored_types(db.spark, table_path(db.location, name, db.fmt), db.fmt,
                               schemas.ALL_TABLES[name])
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.lit(len(schemas.ALL_TABLES[name].fields)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CORRUPT_COLUMN = "_corrupt_record"


def import_csv(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Load CSV files (with a header) into ``table``'s typed, conformed rows, setting bad lines aside.

    Lines whose values do not fit the declared types are kept in a second
    DataFrame, with what could be parsed and the raw line in
    ``_corrupt_record``, instead of failing the load or being dropped. Both
    results read every declared column, so every value is checked.
    """
    from dapur.sources.conform import conform

    declared = schemas.ALL_TABLES[table]
    schema = T.StructType(declared.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
    raw = (spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).option("escape", '"').csv(path))
    bad = F.col(CORRUPT_COLUMN).isNotNull()
    return conform(raw.filter(~bad), table), raw.filter(bad)
