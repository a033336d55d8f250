import random
import re

import xxhash

from boardwalk.llm import simhash
from boardwalk.llm.components import connected

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(lowered)
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_groups_match_all_pairs(spark):
    rng = random.Random(7)
    vocabulary = ["Über", "a", "THE", "stone", "rain,", "x y", "z", "É"]
    texts = [None, "", " \t", "one", "One  two", "one two\n", "one two three"]
    for _ in range(60):
        words = [rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(rng.randrange(1, 400))]
        for _ in range(rng.randrange(1, 6)):
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
            words[rng.randrange(len(words))] = "edit"
    docs = spark.createDataFrame([(k * 3 % 1009, t, k) for k, t in enumerate(texts)], "doc_id long, text string, fingerprint int").repartition(4)
    prints = {k * 3 % 1009: plain_fingerprint(t) for k, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = plain_components(links, prints)
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {k: (f"{p:016x}", expected[k]) for k, p in prints.items()}


def test_large_block_and_empty_table(spark):
    near = [(i << 8 | j,) for i in range(40) for j in range(40)]
    links = simhash.link_fingerprints(spark.createDataFrame(near, "fingerprint long")).collect()
    found = plain_components([(r.a, r.b) for r in links], [n for n, in near])
    truth = plain_components([(a, b) for a, in near for b, in near if a < b and (a ^ b).bit_count() <= 2], [n for n, in near])
    assert found == truth
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark, tmp_path):
    chain = [(k, k + 1) for k in range(1, 60)] + [(100, 90), (-5, 200)]
    rows = connected(spark.createDataFrame(chain, "a long, b long"), str(tmp_path)).collect()
    assert {r.node: r.component for r in rows} == {**{k: 1 for k in range(1, 61)}, 100: 90, 90: 90, -5: -5, 200: -5}
    assert len(rows) == 64
