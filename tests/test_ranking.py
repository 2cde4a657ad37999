"""Bucketed ranking equals a plain sort, ties and partitions included (rows made up)."""

from __future__ import annotations

import random

from dapur.functions.ranking import bucketed_rank


def test_bucketed_rank_matches_sorting(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b"]), rng.randint(0, 5), rng.randint(0, 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, part string, bucket int, sub int")
    got = {r["id"]: r["position"] for r in bucketed_rank(df, ["bucket", "sub"], ["id"], ["part"]).collect()}
    want = {}
    for part in ("a", "b"):
        ordered = sorted((r for r in rows if r[1] == part), key=lambda r: (r[2], r[3], r[0]))
        want.update({r[0]: i + 1 for i, r in enumerate(ordered)})
    assert got == want
    whole = {r["id"]: r["position"] for r in bucketed_rank(df, ["bucket"], ["sub", "id"]).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[3], r[0]))
    assert whole == {r[0]: i + 1 for i, r in enumerate(ordered)}
