"""Score how toxic a text is, from a lexicon of abusive word stems learnt from labels.

The stems form a trie.  Levenshtein automata for all of them run over the trie
at once, compiled into one transition table, so a word is read a single time.
A word that begins with a stem is a hit.  So is one that misspells a stem by one
character, unless harmless training texts use that word.  Hits between
quotation marks a few words away report abuse rather than utter it and count
less.  A logistic curve turns the hits of a text into its score.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk.llm import words as W
from boardwalk.plans.storage import fresh_path, write_new
from boardwalk.session import new_work_dir
from boardwalk.sources.tables import table_path

# Labels are learnt from this many documents at most, chosen by a hash of their id.
LEARN_DOCS = 20_000
# One document in so many is held out from learning.
FOLDS, HELD_OUT = 3, 1
CUT = 0.7

STEM_LENGTHS = range(4, 13)
# Stems need this log-likelihood ratio; the best ones compete for the lexicon.
EVIDENCE, CANDIDATES, LEXICON = 20.0, 4000, 200
# A stem must be this many times as frequent in toxic documents, and explain so many new ones.
LIFT, SUPPORT, COVER = 12.0, 3, 4
# Shorter stems have too many harmless neighbours to allow for a misspelling.
MISSPELLED_FROM = 5
# Quotation marks count within so many words; a quoted hit counts by this weight.
WINDOW, REPORTED = 6, 0.25
QUOTES = "\"«»“”„‟‹›「」"


@cache
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per code point: its lower case, whether words hold it, whether it quotes."""
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    inside = np.ones(sys.maxunicode + 1, bool)
    for code in range(0x3100):
        char = chr(code)
        if len(char.lower()) == 1:
            lower[code] = ord(char.lower())
        inside[code] = char.isalnum() or char in "@$" or unicodedata.category(char)[0] == "M"
    inside[0xFF00:0xFF10] = False
    quotes = np.zeros(sys.maxunicode + 1, bool)
    quotes[[ord(c) for c in QUOTES]] = True
    return lower, inside, quotes


@dataclass
class Text:
    """Lower-case code points of many texts; word ``k`` is ``codes[starts[k]:ends[k]]``."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    quotes: np.ndarray


def read_text(column: pa.Array) -> Text:
    """The words of each row; null has none, and bytes that are no text become one mark each."""
    raw, offsets = W.utf8(column)
    texts = [raw[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])]
    lower, inside, quotes = _characters()
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    rows = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    word = np.concatenate([[False], inside[codes], [False]])
    first, last = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    cuts = rows[(rows > 0) & (rows < len(codes))]
    first[cuts], last[cuts - 1] = word[1:-1][cuts], word[1:-1][cuts - 1]
    starts = np.flatnonzero(first)
    return Text(lower[codes], starts, np.flatnonzero(last) + 1, np.searchsorted(starts, rows), np.flatnonzero(quotes[codes]))


@dataclass
class Automaton:
    """Transitions ``table[state, symbol]``; state 0 is dead, 1 begins, 2 has read a stem."""

    symbols: np.ndarray
    table: np.ndarray
    misspelled: np.ndarray


def compile_lexicon(stems: Iterable[str]) -> Automaton:
    """One automaton for all stems, each allowing for one inserted, lost or changed character.

    Its states are the sets of trie nodes that a word may have reached, with and
    without an error so far.
    """
    children: list[dict[str, int]] = [{}]
    ends, long_below = set(), {0}
    for stem in stems:
        node, path = 0, [0]
        for char in stem:
            if char not in children[node]:
                children[node][char] = len(children)
                children.append({})
            node = children[node][char]
            path.append(node)
        ends.add(node)
        if len(stem) >= MISSPELLED_FROM:
            long_below.update(path)
    alphabet = sorted({char for node in children for char in node})
    long_ends = ends & long_below

    def closed(clean: set[int], wrong: set[int]) -> tuple[frozenset, frozenset]:
        """Add the nodes reached by losing a character of the stem."""
        lost = {child for node in clean for child in children[node].values() if child in long_below}
        return frozenset(clean), frozenset(wrong | lost)

    def step(state: tuple[frozenset, frozenset], char: str | None) -> tuple[frozenset, frozenset]:
        clean, wrong = state
        follow = lambda nodes: {children[node][char] for node in nodes if char in children[node]}
        changed = {child for node in clean for child in children[node].values() if child in long_below}
        inserted = {node for node in clean if node in long_below}
        return closed(follow(clean), (follow(wrong) & long_below) | changed | inserted)

    start = closed({0}, set())
    numbers, queue = {(frozenset(), frozenset()): 0, start: 1}, [start]
    rows: dict[int, list[int]] = {0: [0] * (len(alphabet) + 1), 2: [2] * (len(alphabet) + 1)}
    accepted = {}
    while queue:
        state = queue.pop()
        row = []
        for char in [None, *alphabet]:
            after = step(state, char)
            if after[0] & ends:
                row.append(2)
                continue
            if after not in numbers:
                numbers[after] = len(numbers) + 1
                queue.append(after)
            row.append(numbers[after])
        rows[numbers[state]] = row
        accepted[numbers[state]] = bool(state[1] & long_ends)
    symbols = np.zeros(sys.maxunicode + 1, np.uint8 if len(alphabet) < 256 else np.uint16)
    symbols[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
    size = max(rows) + 1
    return Automaton(symbols, np.array([rows[k] for k in range(size)], np.int32), np.array([accepted.get(k, False) for k in range(size)]))


def find_hits(text: Text, automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """The words that begin with a stem, and those that misspell one."""
    stems, misspelled = [], []
    word, state, at = np.arange(len(text.starts)), np.ones(len(text.starts), np.int32), 0
    while len(word):
        ended = text.starts[word] + at >= text.ends[word]
        misspelled.append(word[ended][automaton.misspelled[state[ended]]])
        word, state = word[~ended], state[~ended]
        state = automaton.table[state, automaton.symbols[text.codes[text.starts[word] + at]]]
        stems.append(word[state == 2])
        word, state = word[state > 2], state[state > 2]
        at += 1
    join = lambda found: np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return join(stems), join(misspelled)


def spelled(text: Text, words: np.ndarray) -> list[str]:
    return [text.codes[text.starts[w] : text.ends[w]].tobytes().decode("utf-32-le", "replace") for w in words]


def evidence(text: Text, hits: np.ndarray) -> np.ndarray:
    """Per text: its abusive words, weighed by what stands around them."""
    rows = np.searchsorted(text.bounds, hits, "right") - 1
    left = text.starts[np.maximum(hits - WINDOW, text.bounds[rows])]
    right = text.ends[np.minimum(hits + WINDOW, text.bounds[rows + 1] - 1)] + 1
    marks = lambda a, b: np.searchsorted(text.quotes, b) > np.searchsorted(text.quotes, a)
    reported = marks(np.maximum(left - 1, 0), text.starts[hits]) & marks(text.ends[hits], right)
    return np.bincount(rows, np.where(reported, REPORTED, 1.0), len(text.bounds) - 1).astype(float)


def features(weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What the logistic curve sees: whether and how much abuse there is, and its share of the words."""
    return np.stack([np.minimum(weights, 1), np.log1p(weights), np.log1p(1000 * weights / np.maximum(counts, 1))], 1)


def _stems(text: Text, row: int) -> set[str]:
    first, last = text.bounds[row], text.bounds[row + 1]
    words = set(spelled(text, range(first, last)))
    return {word[:k] for word in words for k in STEM_LENGTHS if len(word) >= k}


def stem_counts(labelled: DataFrame) -> DataFrame:
    """``stem, toxic, clean``: how many toxic and other documents have a word with that beginning."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text"):
            text, found = read_text(batch.column("text")), (Counter(), Counter())
            for row, label in enumerate(batch.column("toxic").to_pylist()):
                found[label].update(_stems(text, row))
            stems = list(found[0] | found[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems, pa.string()), *(pa.array([found[label][s] for s in stems], pa.int64()) for label in (1, 0))],
                ["stem", "toxic", "clean"],
            )

    found = labelled.select("text", "toxic").mapInArrow(counted, "stem string, toxic long, clean long")
    return found.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def telling(counts: DataFrame, toxic: int, clean: int) -> list[str]:
    """The stems that tell toxic documents best, by log-likelihood ratio."""
    total, seen = toxic + clean, F.col("toxic") + F.col("clean")
    part = lambda is_, share: F.when(is_ > 0, is_ * F.log(is_ / share)).otherwise(0.0)
    rest = lambda all_, column: F.lit(all_) - F.col(column)
    ratio = 2 * (
        part(F.col("toxic"), seen * toxic / total)
        + part(F.col("clean"), seen * clean / total)
        + part(rest(toxic, "toxic"), (total - seen) * toxic / total)
        + part(rest(clean, "clean"), (total - seen) * clean / total)
    )
    often = (F.col("toxic") + 0.5) * (clean + 1) >= LIFT * (F.col("clean") + 0.5) * (toxic + 1)
    rows = counts.where((F.col("toxic") >= SUPPORT) & often).withColumn("ratio", ratio).where(F.col("ratio") >= EVIDENCE)
    return [r.stem for r in rows.orderBy(F.desc("ratio"), F.desc(F.length("stem")), "stem").limit(CANDIDATES).collect()]


def choose_stems(candidates: list[str], documents: list[tuple[int, list[int]]]) -> list[str]:
    """Pick stems one by one, each for the toxic documents that the others leave unexplained.

    ``documents`` holds a label and the candidates found, by number.  Copies of
    one document therefore bring in one of its words, not all of them.  Of
    equally good stems the longest is taken.
    """
    if not candidates:
        return []
    toxic = [found for label, found in documents if label]
    harm = Counter(k for label, found in documents if not label for k in found)
    holders: dict[int, set[int]] = {}
    for number, found in enumerate(toxic):
        for k in found:
            holders.setdefault(k, set()).add(number)
    explained, chosen = Counter(), []
    while len(chosen) < LEXICON and holders:
        best = max(holders, key=lambda k: (len(holders[k]) - harm[k], len(candidates[k]), candidates[k]))
        gained = holders.pop(best)
        if len(gained) - harm[best] < SUPPORT:
            break
        stem = candidates[best]
        if not any(stem.startswith(other) or other.startswith(stem) for other in chosen):
            chosen.append(stem)
            explained.update(gained)
            done = {number for number in gained if explained[number] >= COVER}
            for numbers in holders.values():
                numbers -= done
    return chosen


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def apply_curve(curve: np.ndarray, x: np.ndarray) -> np.ndarray:
    return _logistic(x @ curve[:-1] + curve[-1])


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic weights, the constant last, by Newton's method with a small ridge penalty."""
    x, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = _logistic(x @ weights)
        slope = x.T @ (y - p) - ridge * weights
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
        weights = weights + change
        if np.abs(change).max() < 1e-9:
            break
    return weights


@dataclass
class Model:
    automaton: Automaton
    harmless: set[str]
    curve: np.ndarray


def learn(labelled: DataFrame) -> Model:
    """Lexicon, harmless neighbours and curve from ``text, toxic`` of at most ``LEARN_DOCS`` rows."""
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    candidates = telling(stem_counts(labelled), toxic, clean) if toxic and clean else []
    numbers = {stem: k for k, stem in enumerate(candidates)}

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text"):
            text = read_text(batch.column("text"))
            found = [sorted(numbers[s] for s in _stems(text, row) & numbers.keys()) for row in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["toxic", "found"])

    documents = labelled.select("text", "toxic").mapInArrow(held, "toxic int, found array<int>").collect() if candidates else []
    stems = choose_stems(candidates, [(r.toxic, r.found) for r in documents])
    automaton = compile_lexicon(stems)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text"):
            text = read_text(batch.column("text"))
            hits, near = find_hits(text, automaton)
            near = near[batch.column("toxic").to_numpy()[np.searchsorted(text.bounds, near, "right") - 1] == 0]
            words = [sorted(set(spelled(text, near)))] + [[]] * (batch.num_rows - 1)
            columns = [pa.array(evidence(text, hits)), pa.array(np.diff(text.bounds)), pa.array(words, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *columns], ["toxic", "weight", "words", "harmless"])

    rows = labelled.select("text", "toxic").mapInArrow(measured, "toxic int, weight double, words long, harmless array<string>").collect()
    harmless = {word for row in rows for word in row.harmless}
    weight, words, toxic = np.array([[r.weight, r.words, r.toxic] for r in rows], float).reshape(-1, 3).T
    return Model(automaton, harmless, fit_curve(features(weight, words), toxic))


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    Documents whose id hashes to ``HELD_OUT`` among ``FOLDS`` are held out:
    their labels are never learnt from.  Null texts count as empty.  Rows with a
    null id are scored, and held out.  Without labels every score is a half.
    """
    folder = new_work_dir(docs.sparkSession, "toxicity")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(True))
    marks = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where(~held_out)
    sample = marks.orderBy(F.xxhash64("doc_id"), "toxic").limit(LEARN_DOCS)
    model = learn(write_new(docs.join(F.broadcast(sample), "doc_id").select("text", "toxic"), fresh_path(folder, "labelled")))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text"):
            text = read_text(batch.column("text"))
            hits, near = find_hits(text, model.automaton)
            near = near[[word not in model.harmless for word in spelled(text, near)]] if len(near) else near
            seen = features(evidence(text, np.concatenate([hits, near])), np.diff(text.bounds))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(apply_curve(model.curve, seen))], ["doc_id", "score"])

    found = docs.mapInArrow(scored, "doc_id long, score double")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every stored document."""
    return score(*(spark.read.parquet(table_path(folder, t)) for t in ("documents", "labels")))
