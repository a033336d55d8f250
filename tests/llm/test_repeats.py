import random
import re

import pyarrow as pa
import pytest

from boardwalk.llm.byte_repeats import remove_repeated_bytes
from boardwalk.llm.repeats import _shared
from boardwalk.llm.word_repeats import remove_repeated_words


def plain_removal(texts, window):
    """Flags of the units that an earlier document repeats; ``texts`` by id."""
    first = {}
    for doc in sorted(texts):
        for k in range(len(texts[doc]) - window + 1):
            first.setdefault(tuple(texts[doc][k : k + window]), doc)
    flags = {}
    for doc, units in texts.items():
        gone = flags[doc] = [False] * len(units)
        for k in range(len(units) - window + 1):
            if first[tuple(units[k : k + window])] < doc:
                gone[k : k + window] = [True] * window
    return flags


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    some = lambda n: [rng.choice(["the", "of", "Stone", "é", "rain,"]) + rng.choice(["", "s", "ing", "x9"]) for _ in range(n)]
    passages = [some(n) for n in (12, 13, 14, 40, 200)]
    out = [None, "", "a " * 60, "b a " + "a " * 100, "é" * 60, "é" * 70, "a " * 13]
    for _ in range(120):
        parts = [some(rng.randrange(40)), rng.choice(passages), some(rng.randrange(3)), rng.choice(passages)[rng.randrange(12) :], some(rng.randrange(60))]
        out.append(rng.choice([" ", "\n"]).join(w for part in parts for w in part))
    return {(k * 37) % 1009: t for k, t in enumerate(out + out[40:60])}


def test_words(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in texts.items()}
    flags = plain_removal(words, 13)
    rows = remove_repeated_words(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        kept = " ".join(w for w, gone in zip(words[r.doc_id], flags[r.doc_id]) if not gone)
        assert (r.n_words, r.n_removed, r.kept) == (len(words[r.doc_id]), sum(flags[r.doc_id]), kept)


def test_bytes(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    raw = {k: (t or "").encode() for k, t in texts.items()}
    flags = plain_removal(raw, 50)
    rows = remove_repeated_bytes(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        gone = flags[r.doc_id]
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(raw[r.doc_id], gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(gone), sum(gone), spans, kept)


def test_null_ids_and_no_rows(spark):
    long = "one two three " * 20
    odd = spark.createDataFrame([(None, long), (None, long), (3, long), (3, long), (4, long)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_words(odd).collect()) == [0, 0, 0, 0, 60]
    assert sorted(r.n_removed for r in remove_repeated_bytes(odd).collect()) == [0, 0, 0, 0, 280]
    assert remove_repeated_words(odd.limit(0)).count() == remove_repeated_bytes(odd.limit(0)).count() == 0


def test_different_texts_under_one_id(spark):
    passage, other = "one two three " * 20, "four five six seven " * 3
    odd = spark.createDataFrame([(1, passage), (2, other), (2, other + passage), (2, None), (3, other)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in remove_repeated_words(odd).collect()) == [(1, 60, 0), (2, 0, 0), (2, 12, 0), (2, 72, 60), (3, 12, 0)]
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in remove_repeated_bytes(odd).collect()) == [(1, 280, 0), (2, 0, 0), (2, 60, 0), (2, 340, 281), (3, 60, 60)]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 500])
def test_keys_that_span_batches(size):
    rng = random.Random(size)
    rows = sorted((key, rng.randrange(2) if key % 2 else 0, rng.randrange(4)) for key in (rng.randrange(90) for _ in range(300)))
    docs = {}
    for key, more, doc in rows:
        docs.setdefault((key, more), set()).add(doc)
    expected = {(key, d) for (key, _), own in docs.items() for d in own if (d > min(own) if key % 2 else len(own) > 1)}
    table = pa.table([pa.array(c, pa.int64()) for c in zip(*rows)], ["anchor", "more", "doc_id"])
    found = _shared(iter(table.to_batches(max_chunksize=size)))
    assert {(r["anchor"], r["doc_id"]) for b in found for r in b.to_pylist()} == expected
