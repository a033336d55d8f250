import random
import zlib

import pyarrow as pa

from boardwalk.llm import toxicity
from boardwalk.llm.toxicity import choose_stems, compile_lexicon, evidence, find_hits, read_text, score, spelled

SCHEMA = "doc_id long, text string"


def distance(a, b):
    """Edit distance from the whole table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_automaton_against_edit_distances():
    rng = random.Random(1)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(1, 8))) for _ in range(3000)]
    stems = ["abba", "abéba", "babaab", "aaéaaa", "abéabb"]
    text = read_text(pa.array([" ".join(words[:1000]), None, "", " ".join(words[1000:])]))
    hits, misspelled = find_hits(text, compile_lexicon(stems))
    begins = [any(w.startswith(s) for s in stems) for w in words]
    near = [not b and any(len(s) >= 5 and distance(w, s) <= 1 for s in stems) for w, b in zip(words, begins)]
    assert hits.tolist() == [k for k, b in enumerate(begins) if b] and len(hits) > 20
    assert misspelled.tolist() == [k for k, n in enumerate(near) if n] and len(misspelled) > 20
    assert spelled(text, range(len(words))) == words


def test_quoted_words_count_less():
    text = read_text(pa.array(["you ZORBLAX here", 'he wrote "you zorblax" to me', "zorblaxes, zorblax", '"fine" and now some more words, you zorblax', ""]))
    hits, _ = find_hits(text, compile_lexicon(["zorblax"]))
    assert evidence(text, hits).tolist() == [1, toxicity.REPORTED, 2, 1, 0]


def test_copies_bring_in_few_words():
    copies = [(1, [0, 1, 2, 3, 4, 5, 6, 7])] * 10
    chosen = choose_stems(list("abcdefghi"), [*copies, *[(1, [8])] * 5, (0, [])])
    assert "i" in chosen and len(chosen) == toxicity.COVER + 1


def made_up(n, seed):
    """Invented abuse in invented words: every eighth text calls names, some of them misspelled."""
    rng = random.Random(seed)
    calm = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    docs, labels = [], []
    for k in range(n):
        words, toxic = rng.choices(calm, k=rng.randint(5, 60)), k % 8 == 0
        if toxic:
            words += rng.choices(["zorblax", "quibbert", "vexwugen", "vexwugish"], k=4)
            rng.shuffle(words)
        docs.append((k, " ".join(words)))
        labels.append((k, int(toxic)))
    return docs, labels


def test_held_out_accuracy_and_odd_rows(spark):
    docs, labels = made_up(1200, 2)
    odd = [(5000, None), (5001, ""), (5002, "you zorblix, you quibert! zorblix"), (5003, "calm " * 200_000), (None, "zorblax zorblax"), (8, docs[8][1])]
    frame = spark.createDataFrame(docs + odd, SCHEMA).selectExpr("*", "1 AS toxic", "'x' AS score").repartition(6)
    rows = score(frame, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(rows) == len(docs) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert all(r.held_out == (r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    held_out = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 5000]
    assert len(held_out) > 300 and all(r.predicted == (r.doc_id % 8 == 0) for r in held_out)
    found = {r.doc_id: r.predicted for r in rows}
    assert [found[k] for k in (5000, 5001, 5002, 5003, None)] == [0, 0, 1, 0, 1]


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in score(docs, none).collect()] == [0.5, 0.5]
    assert score(docs.limit(0), none).count() == 0
    # The hash of 1 keeps it in the training part.
    toxic = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert all(r.score > 0.5 for r in score(docs, toxic).collect())
