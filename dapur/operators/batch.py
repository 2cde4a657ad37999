"""Results of batch changes and how they are written.

A batch change turns a DataFrame of requests into one decision per request
plus the rows it adds or changes in each table. Every output table derives
from the same decisions, so a request is accepted or rejected once.
Each run writes into its own new folder (an existing folder is an error,
never overwritten), so re-running a batch over the same input writes the
same rows again elsewhere and never appends them twice to one table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dapur.functions.ranking import bucketed_rank


@dataclass
class BatchChange:
    """Per-request outcome plus output tables (appended rows, changed rows, quarantine)."""

    result: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def write(self, out: str, fmt: str = "parquet") -> dict[str, str]:
        """Write the result and every output table under ``out``, which must not exist yet."""
        paths = {}
        for name, df in {"result": self.result, **self.tables}.items():
            path = f"{out.rstrip('/')}/{name}"
            df.write.mode("errorifexists").format(fmt).save(path)
            paths[name] = path
        return paths


def first_per_key(requests: DataFrame, key: str) -> DataFrame:
    """Per key, the (at, request_id) of its first request.

    A grouped min with a map-side partial step, so a key hit by many
    requests never has them gathered in one task.
    """
    return requests.groupBy(key).agg(F.min(F.struct("at", "request_id")).alias("_first")).select(
        key, F.col("_first.request_id").alias("_first_request")
    )


def last_value(value: str, *, when=None) -> F.Column:
    """Aggregate: the value of the latest request (by at, request_id) where it is not null."""
    cond = F.col(value).isNotNull() if when is None else when
    return F.max(F.when(cond, F.struct("at", "request_id", F.col(value).alias("v"))))["v"]


def last_at(when) -> F.Column:
    """Aggregate: the ``at`` of the latest request satisfying ``when``."""
    return F.max(F.when(when, F.struct("at", "request_id")))["at"]


def rank_by_time(df: DataFrame, key: str) -> DataFrame:
    """Add ``rank``: 1-based place of each request within ``key`` by (at, request_id).

    A busy key (one day holding most requests) is never ranked in one task:
    requests are numbered within each instant and offset by the count of
    the key's earlier instants.
    """
    return bucketed_rank(df, ["at"], ["request_id"], partition=[key], name="rank")


def next_ids(df: DataFrame, existing: DataFrame, id_col: str = "id", offset_col: str = "request_id") -> DataFrame:
    """New ids for appended rows: the table's current maximum id plus the request id.

    Request ids are unique, so new ids are unique and stable across
    re-runs without a global numbering window.
    """
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_max_id"))
    return df.crossJoin(top).withColumn("new_id", F.col("_max_id") + F.col(offset_col)).drop("_max_id")


def requested(table: DataFrame, requests: DataFrame, request_key: str, key: str = "id") -> DataFrame:
    """The rows of ``table`` whose ``key`` some request names.

    The requests are the small side of a semi join, so a few of them never
    make a large table move.
    """
    wanted = requests.select(F.col(request_key).alias("_wanted")).filter(F.col("_wanted").isNotNull()).distinct()
    return table.join(wanted, table[key] == F.col("_wanted"), "left_semi")


def changed_rows(table: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows of ``table`` named in ``changed`` (by ``id``), with its columns replacing theirs."""
    cols = [c for c in changed.columns if c != "id"]
    renamed = changed.select(F.col("id").alias("_cid"), *[F.col(c).alias(f"_n_{c}") for c in cols])
    j = table.join(renamed, F.col("id") == F.col("_cid"), "inner")
    return with_values(j, table.columns, {c: F.col(f"_n_{c}") for c in cols})


def read_updated(base: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """``base`` as it stands after a batch: rows written under ``path`` replace those with their id or are added.

    Reading changes nothing, so reading twice gives the same table.
    """
    changed = base.sparkSession.read.schema(base.schema).format(fmt).load(path)
    return base.join(changed.select("id").distinct(), "id", "left_anti").select(base.columns).unionByName(changed)


def with_values(df: DataFrame, columns: list[str], values: dict[str, F.Column]) -> DataFrame:
    """``df`` projected to ``columns`` in order, with some of them replaced by new values."""
    return df.select(*[values[c].alias(c) if c in values else F.col(c) for c in columns])
