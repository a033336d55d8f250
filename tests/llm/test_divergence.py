import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from boardwalk.llm import words as W
from boardwalk.llm.divergence import LETTERS, TOP_TERMS, divergence, sort_pointers

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def by_hand(rows):
    """The same audit with dictionaries and Python's own whole numbers."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        own = {s: counts[lang, s] for la, s in groups if la == lang}
        whole = Counter(t for s in own.values() for t in s.elements())
        size = lambda c: sum(c[t] for t in kept) + len(kept)
        p = lambda c, t: 1 + 10**9 * (c[t] + 1) // size(c)
        f = lambda a, b: (a - b) ** 2 // b
        mine = own[source]
        pairs = [(-sum(f(p(mine, t), p(own[o], t)) for t in kept), o.encode()) for o in own if o != source]
        terms = [(-f(p(mine, t), p(whole, t)), t.encode()) for t in kept if mine[t] and p(mine, t) > p(whole, t)]
        for part, found in (("pair", pairs), ("term", terms)):
            ranked = enumerate(sorted(found)[: TOP_TERMS if part == "term" else None], 1)
            out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in ranked}
    return out


def test_sorted_pointers_group_equal_words():
    texts = ["abcdefgh abcdefghi abcdefgh a", "abcdefghijklmnopq abcdefghijklmnopr abcdefghi", "é a " + "x" * 50 + " " + "x" * 50 + "y"]
    words = W.find_words(pa.array(texts), LETTERS, lower=True)
    spelled = [bytes(words.raw[a:b]) for a, b in zip(words.starts, words.ends)]
    for groups in (np.zeros(len(spelled), int), np.arange(len(spelled)) % 2):
        order, new = sort_pointers(words, groups)
        keys = [(groups[k], spelled[k], k) for k in order]
        assert keys == sorted(keys)
        assert new.tolist() == [k == 0 or keys[k][:2] != keys[k - 1][:2] for k in range(len(keys))]


def test_matches_a_count_by_hand(spark):
    rng = np.random.default_rng(5)
    stock = ["the", "The", "of", "naïve", "ÉTÉ", "état", "internationalisation", "internationalisations", "x1y", "日本語", "a-b", "\x00"]
    rows = [
        (k, " ".join(rng.choice(stock, int(rng.integers(0, 30)))), str(rng.choice(["en", "fr"])), str(rng.choice(["hot", "hot", "b", "c"])))
        for k in range(120)
    ]
    rows += [(1000, None, "en", None), (1001, "the the", None, "a"), (1001, "the the", None, "a"), (None, "the", None, "b"), (1002, "", "de", "only")]
    rows += [(1003, "of " * 60_000, "fr", "long")]
    found = divergence(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(set(result))
    assert set(result) == by_hand(rows)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_without_terms(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS term", "2 AS count", "3 AS value")
    assert divergence(frame).count() == 0
