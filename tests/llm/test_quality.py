import math
import random
import re
from collections import Counter

import pytest
import xxhash

from boardwalk.llm import quality_model, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = {}
    for k in range(len(words) - 4):
        windows.setdefault(tuple(words[k : k + 5]), []).append(k)
    repeated = {k + i for at in windows.values() if len(at) > 1 for k in at for i in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def some_text(rng, junk=False):
    words = [rng.choice(["the", "stone", "Über", "was", "lifted.", "by", "old", "hands,"]) + rng.choice(["", "x", "yz"]) for _ in range(rng.randrange(12, 80))]
    return rng.choice([" ", "\n", " \t"]).join(w + "###" * junk for w in words)


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "\n\na\n a\na", "|#a", "a b c d e " * 3, "x " * 9, "\x0ba\x0cb\x1cc"]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randrange(40))) for _ in range(60)] + [some_text(rng) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = quality_rules.judge(docs, spark.createDataFrame([], "doc_id long")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert r.kept == (not r.base_failed)


@pytest.fixture(scope="module")
def marked(spark):
    rng = random.Random(2)
    docs = [(k, some_text(rng, junk=k % 5 == 0), "x") for k in range(1000)]
    return spark.createDataFrame(docs, "doc_id long, text string, words string"), spark.range(1000).selectExpr("id as doc_id", "int(id % 5 != 0) as quality")


def test_likelihood_rejects_what_trusted_texts_lack(marked):
    docs, labels = marked
    rows = quality_rules.judge(docs, labels.where("quality = 1")).where("not base_failed").collect()
    assert len(rows) > 500
    assert all(r.kept == (r.doc_id % 5 != 0) for r in rows)
    assert rows[0].row.words == "x"


def test_rule_ensemble_on_held_out_documents(marked):
    docs, labels = marked
    rows = quality_model.score(docs, labels).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == 1000 and 100 < len(held) < 300
    assert sum(r.predicted == (r.doc_id % 5 != 0) for r in held) >= 0.98 * len(held)


def test_rules_come_from_all_tree_paths():
    tree = "Tree\n  If (feature 0 <= 1.5)\n   If (feature 1 <= 2.0)\n    Predict: 0.0\n   Else (feature 1 > 2.0)\n    Predict: 1.0\n  Else (feature 0 > 1.5)\n   Predict: 1.0\n"
    assert quality_model.tree_rules(tree) == [
        "words <= 1.5D",
        "words <= 1.5D AND word_bytes <= 2.0D",
        "words <= 1.5D AND word_bytes > 2.0D",
        "words > 1.5D",
    ]


def test_scores_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (2, "")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, text string")
    assert [r.score for r in quality_model.score(docs, none).collect()] == [0.5] * 4
    assert quality_model.score(none, none).count() == 0
    assert quality_rules.judge(none, none).count() == 0


def _buckets(words):
    """The n-gram buckets of a text by the hash function itself."""
    signed = lambda h: h - (1 << 64) if h >> 63 else h
    hashes = [xxhash.xxh64_intdigest(w.encode(), seed=42) for w in words]
    pairs = [xxhash.xxh64_intdigest(h.to_bytes(8, "little"), seed=xxhash.xxh64_intdigest(p.to_bytes(8, "little"), seed=42) if p is not None else 42) for p, h in zip([None, *hashes], hashes)]
    return [signed(h) % quality_rules.BUCKETS for h in hashes + pairs]


def test_likelihood_ratio_by_hand_and_junk_with_normal_endings(spark):
    rng = random.Random(8)
    stock = [s + e for s in ("walk", "talk", "jump", "paint", "build", "learn") for e in ("ing", "ed", "er", "s")]
    junk = [s + e for s in ("xqz", "vvk", "zzq", "qxj") for e in ("ing", "ed", "er", "s")]
    text = lambda words: " ".join(rng.choices(words, k=40))
    docs = [(k, text(stock)) for k in range(120)] + [(200 + k, text(junk)) for k in range(30)] + [(300, "one " * 100_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    trusted = range(60)
    rows = {r.doc_id: r for r in quality_rules.judge(frame, spark.createDataFrame([(k,) for k in trusted], "doc_id long")).collect()}
    assert list(rows[0].asDict())[-1] == "llr"

    grams = {k: Counter(_buckets(t.split())) for k, t in docs}
    raw, target = sum(grams.values(), Counter()), sum((grams[k] for k in trusted), Counter())
    share = lambda counts, b: math.log((counts[b] + quality_rules.SMOOTHING) / (counts.total() + quality_rules.SMOOTHING * quality_rules.BUCKETS))
    for k, t in docs:
        assert abs(rows[k].llr - sum(n * (share(target, b) - share(raw, b)) for b, n in grams[k].items()) / len(t.split())) < 1e-4
    clean = [r for k, r in rows.items() if k < 200 and not r.base_failed]
    assert len(clean) > 60 and all(r.kept for r in clean)
    assert not any(r.kept for k, r in rows.items() if k >= 200)
