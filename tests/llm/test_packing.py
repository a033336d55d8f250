import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from boardwalk.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_and_places(spark, vocabulary):
    texts = [None, "", "  \n", "One two, three.\tdon't STOP", "word " * 70, "naïve café é  x <|endoftext|>", "a<|endoftext|><|startoftext|>'t b <|ENDOFTEXT|> <|endoftext", "<|endoftext|>", "One two"] * 30
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, piece string").repartition(5)
    rows = packing.pack_documents(docs, vocabulary, capacity=32).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = {}
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), 32):
            part = ids[start : start + 32]
            expected[k, start // 32] = (start, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    assert len(rows) == len(expected)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 32
    assert len(sequences) <= -(-sum(r.length for r in rows) // 32) + 1


def test_rounds_stop_when_a_task_is_full(spark):
    pieces = spark.range(0, 200, 1, 10).selectExpr("id as doc_id", "0 as piece", "0L as start", "20L as length", "0L as ids_crc32")
    rows = packing.pack(pieces, capacity=32, most=50).collect()
    assert len({r.sequence_id for r in rows}) == len(rows) == 200


def test_many_groups_that_no_task_holds_together(spark):
    length = "1 + pmod(xxhash64(id), 400) as length"
    pieces = spark.range(0, 10_000, 1, 100).selectExpr("id as doc_id", "0 as piece", "0L as start", length, "0L as ids_crc32")
    rows = packing.pack(pieces, capacity=1000, most=300).collect()
    assert len(rows) == len({r.doc_id for r in rows}) == 10_000
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1000
    assert len(ends) <= 1.01 * sum(ends.values()) / 1000


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, vocabulary).count() == 0
