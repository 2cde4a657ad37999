"""Vector codes against the same rounds in plain Python, on vectors invented for the tests."""

from collections import defaultdict
from hashlib import sha256
from math import floor, isfinite

import numpy as np
import pytest

from dapur.llm import queries, vector_codes


def by_hand(vectors, parts, entries, rounds):
    """Lloyd's method on whole numbers, one part at a time; returns codes and errors by key, and the codebooks."""
    whole = {k: [floor(1024 * x) for x in v] for k, v in vectors.items() if v and all(x is not None and isfinite(x) for x in v)}
    size = len(next(iter(whole.values()))) // parts
    cut = {k: [tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for k, v in whole.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for turn in range(rounds + 1):
        codes = {k: [min(range(len(books[p])), key=lambda e: (apart(v[p], books[p][e]), e)) for p in range(parts)] for k, v in cut.items()}
        if turn < rounds:
            for p in range(parts):
                members = defaultdict(list)
                for k, v in cut.items():
                    members[codes[k][p]].append(v[p])
                for e, own in members.items():
                    books[p][e] = tuple(sum(x) // len(own) for x in zip(*own, strict=True))
    return codes, {k: sum(apart(v[p], books[p][codes[k][p]]) for p in range(parts)) for k, v in cut.items()}, books


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(8)
    found = {int(k): rng.normal(0, 0.2, 16).round(3).astype(np.float32).tolist() for k in rng.permutation(500)}
    found |= {k: found[3] for k in range(600, 900)}  # one vector that a third of all rows share
    found |= {900: None, 901: [], 902: [None] * 16, 903: [float("nan")] + [0.0] * 15, 904: [float("-inf")] * 16}
    return found


def test_codes_and_errors_equal_plain_rounds(spark, vectors, tmp_path):
    label = lambda k: None if k % 5 == 0 else k % 3
    rows = [(k, v, label(k)) for k, v in vectors.items()]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(6).write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, books = by_hand(vectors, 4, 256, 4)
    by_label = defaultdict(int)
    for k, error in errors.items():
        by_label[label(k)] += error
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = {r.vec_id: r for r in queries.compressed_vectors(spark, str(tmp_path)).collect()}
    assert found.keys() == codes.keys()
    for k, row in found.items():
        assert [*row][1:] == ["".join(f"{c:02x}" for c in codes[k]), errors[k], by_label[label(k)], digest]


def test_odd_rows(spark):
    rows = [(None, [0.5] * 4, "x"), (2, [0.25] * 4, "y"), (2, [0.25] * 4, "y"), (3, [1.0] * 3, "z"), (4, [1e30] * 4, "big")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, error string")
    coded, codebooks = vector_codes.compress(table, entries=2, rounds=1, parts=2)
    assert coded.columns == ["vec_id", "embedding", "codes", "error"]
    assert sorted((r.vec_id or 0) for r in coded.collect()) == [0, 2, 2, 4] and codebooks.shape == (2, 2, 2)
    empty, codebooks = vector_codes.compress(table.limit(0))
    assert empty.count() == 0 and codebooks.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress(table, parts=3)
