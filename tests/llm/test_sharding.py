import zlib
from collections import Counter

from pyspark.sql import functions as F

from boardwalk.llm import sharding
from boardwalk.llm.sharding import Shard


def test_places_sizes_and_growth(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RUN_ROWS", 1000)
    texts = [None, "", "é!", "same", "same"]
    docs = spark.createDataFrame([(k, texts[k % 5], k) for k in range(8000)], "doc_id long, text string, shard int")
    rows = sharding.shard_documents(docs).collect()
    assert len(rows) == 8000
    slots = {}
    for r in rows:
        data = (texts[r.doc_id % 5] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 16, zlib.crc32(data), "key")
        assert r.grown_shard in (r.shard, 40)
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(120 < len(s) < 290 for s in slots.values())
    assert 120 < sum(r.grown_shard == 40 for r in rows) < 290


def test_a_weight_moves_rows_only_within_its_subtree(spark):
    before = [Shard(r, k, 4 * r + 2 * k + s) for r in range(2) for k in range(2) for s in range(2)]
    after = [Shard(x.region, x.rack, x.shard, 0.0 if x.shard == 3 else 2.0 if x.shard == 2 else 1.0) for x in before]
    ids = spark.range(20000)
    moves = ids.select(sharding.shard_of(F.col("id"), before).alias("a"), sharding.shard_of(F.col("id"), after).alias("b")).collect()
    assert {(m.a, m.b) for m in moves if m.a != m.b} == {(3, 2)}
    counts = Counter(m.b for m in moves)
    assert abs(counts[2] - 5000) < 300 and abs(counts[0] - 2500) < 250


def test_empty_and_null(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.shard_documents(empty).count() == 0
    odd = spark.createDataFrame([(None, None), (1, "a"), (1, "a")], "doc_id long, text string")
    assert sharding.shard_documents(odd).count() == 3
