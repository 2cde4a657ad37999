"""Whole-document packing over small tables, invented for the tests."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from dapur.llm import queries
from dapur.llm.best_fit import OpenSequences, pack_whole
from dapur.llm.tokens import tokenizer_path

PATH = tokenizer_path("word_bpe_49k.json")
TEXTS = {1: "one two", 2: None, 3: "", 4: " \n", 5: "word, " * 1024, 6: "x" * 70_000, 7: "the and " * 300_000, None: "no key"}
TEXTS |= {k: "some words " * k for k in range(10, 200)}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, 7, "clash") for k, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, piece int, ids string")


def test_pieces_hold_every_document_once(docs):
    library = Tokenizer.from_file(PATH)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_whole(docs, PATH).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    assert pieces.keys() == TEXTS.keys()
    for key, own in pieces.items():
        own.sort(key=lambda r: r.piece)
        expected = [*library.encode(TEXTS[key] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == expected
        assert [(r.piece, r.start) for r in own] == [(k, 2048 * k) for k in range(-(-len(expected) // 2048))]
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in rows])
        assert [r.offset for r in rows] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_repeated_rows_and_empty_tables(docs):
    twice = pack_whole(docs.union(docs.where("doc_id = 1")), PATH)
    assert twice.where("doc_id = 1").count() == 2
    assert pack_whole(docs.limit(0), PATH).count() == 0


def test_few_sequences_are_wasted():
    sizes = np.random.default_rng(3).integers(1, 2049, 20_000)
    open_sequences = OpenSequences(2048, 256)
    closed = [done for k, size in enumerate(sizes.tolist()) if (done := open_sequences.place((k, 0, size), size))]
    assert open_sequences.count <= 256
    closed += open_sequences.rest()
    assert sorted(k for sequence in closed for k, *_ in sequence) == [*range(20_000)]
    assert all(sum(size for *_, size in sequence) <= 2048 for sequence in closed)
    assert len(closed) < 1.03 * sizes.sum() / 2048


def test_the_fullest_sequence_closes_first():
    open_sequences = OpenSequences(10, 2)
    assert open_sequences.place(("a",), 6) is None and open_sequences.place(("b",), 7) is None
    assert open_sequences.place(("c",), 8) == [("b",)]
    assert open_sequences.place(("d",), 4) == [("a",), ("d",)]  # it fits there exactly
    assert open_sequences.place(("e",), 10) == [("e",)]


def test_job_reads_a_folder_of_tables(docs, tmp_path):
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.whole_packed_documents(docs.sparkSession, str(tmp_path))
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert found.where("doc_id = 2").first().ids_crc32 == 0x2144DF1C  # of four zero bytes
