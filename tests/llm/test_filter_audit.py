"""The filter audit against counting every order document by document, on rows invented for the tests."""

import re
from itertools import permutations

import numpy as np
import pytest

from dapur.llm import queries

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def fails(text):
    words = WORDS.findall(text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


def by_hand(rows, labels):
    """Run each order of the filters over the documents of each part."""
    first, failing, parts = {}, {}, {}
    for key, text, part in sorted(rows, key=lambda r: r[0]):
        failing[key] = {name for name, failed in fails(text or "").items() if failed} | ({"E"} if (text or "") in first else set())
        first.setdefault(text or "", key)
        parts.setdefault(part or "", []).append(key)
    found = {}
    for part, keys in parts.items():
        for order in permutations("ABCDE"):
            left = keys
            for step, name in enumerate(order, 1):
                gone = [k for k in left if name in failing[k]]
                left = [k for k in left if name not in failing[k]]
                all_failing = [k for k in keys if name in failing[k]]
                found[part, "".join(order), step] = [
                    len(left), len(gone), len(all_failing) - len(gone), sum(failing[k] == {name} for k in keys),
                    sum(labels.get(k, (0, 0))[0] == 1 for k in gone), sum(labels.get(k, (0, 0))[1] == 1 for k in gone)]
        for name in "ABCDE":
            places = [(part, "".join(order), order.index(name) + 1) for order in permutations("ABCDE")]
            total = sum(found[place][1] for place in places)
            for place in places:
                found[place].append(total)
    return found


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "A B C" * 20, "100% sure", "word " * 70_000]
    for k in range(150):
        words = [f"w{j}" for j in rng.integers(0, rng.choice([20, 500]), rng.integers(30, 90))]
        texts.append(" ".join(w.upper() if rng.random() < 0.06 else w for w in words) + rng.choice(["", " #", " |"], p=[0.7, 0.2, 0.1]))
    rows = [(int(k), texts[rng.integers(len(texts))] if k % 3 else texts[7], [None, "", "hot", "hot", "other"][k % 5]) for k in rng.permutation(600) * 10**12]
    labels = {int(k) * 10**12: (int(rng.integers(2)), [0, 1, None][rng.integers(3)]) for k in range(-5, 400)}
    folder = tmp_path_factory.mktemp("audit")
    spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as id", "'x' as part", "2 as failed").repartition(7).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), rows, labels


def test_every_order_equals_a_run_over_the_documents(spark, tables):
    folder, rows, labels = tables
    found = queries.filter_effects(spark, folder)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r.part, r.filter_order, r.step): [*r[3:]] for r in found.collect()} == by_hand(rows, labels)


def test_rows_that_share_an_id_are_one_document(spark, tmp_path):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(None, "short", "a"), (1, long, "b"), (1, long, "b"), (1, "100%", "a"), (2, long, "b")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {(r.part, r.step): r for r in queries.filter_effects(spark, str(tmp_path)).where("filter_order = 'EDCBA'").collect()}
    assert [(found["a", k].removed, found["a", k].kept) for k in range(1, 6)] == [(0, 2), (1, 1), (0, 1), (0, 1), (1, 0)]
    assert found["b", 1].removed == 1 and found["b", 5].kept == 0


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.filter_effects(spark, str(tmp_path)).count() == 0
