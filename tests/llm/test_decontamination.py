import random
import re

import pytest

from boardwalk.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(text, items):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(13, len(own))
        windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1):
            if size and tuple(words[k : k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(str(name))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("block_words", [10, 10**6])
def test_search_matches_brute_force(spark, block_words):
    rng = random.Random(5)
    some = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choice(["Ab", "c", "É", "9", "the", "of", "x_y"]) for _ in range(n))
    items = [(k, some(rng.choice([0, 1, 3, 12, 13, 14, 30]))) for k in range(8)] + [(9, None), (10, "...")]
    items = [(k, t) for k, t in items if len(words_of(t)) != 1]
    texts = [None, "", "!"]
    for _ in range(60):
        item = rng.choice(items)[1] or ""
        cut = rng.randrange(len(item) + 1)
        texts.append(some(rng.randrange(40)) + " " + rng.choice([item, item[cut:], item.upper()]) + " " + some(rng.randrange(300)))
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, items int").repartition(3)
    rows = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"), block_words=block_words).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == plain_search(texts[r.doc_id], items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, doc_id long, text string")
    docs = spark.createDataFrame([(None, "a b"), (1, "c")], "doc_id long, text string")
    assert sorted(r.n_hit for r in decontamination.contamination(docs, none).collect()) == [0, 0]
    assert decontamination.contamination(none, none).count() == 0
