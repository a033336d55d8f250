"""Find passages of benchmark items in documents by a prefix-filtered set join.

A window of an item counts only if a document has all of its words, so a
document that lacks the window's rarest word cannot contain it.  The join is on
that one word.  Its place in the window then fixes where the window would lie;
candidates that cross the document's ends are discarded, and the rest are
verified word by word.  Benchmark items are the query set: they are read in
blocks of bounded size, and each block is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk.llm import words as W
from boardwalk.sources.tables import table_path

WINDOW = 13
# Benchmark words searched for in one pass over the documents.
BLOCK_WORDS = 1_000_000
# A document is contaminated if at least one word in so many is hit.
ONE_IN = 20
HITS = "doc_id long, text_key long, n_words long, begins array<long>, ends array<long>, items array<string>"


class Windows:
    """All distinct windows of a block of items, arranged by their rarest word."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        words = W.find_words(pa.array([text for _, text in items], pa.string()), W.ALPHANUMERIC, lower=True)
        hashes = W.hash_words(words)
        self.names = np.array([name for name, _ in items], object)
        item, first, length = [], [], []
        for k, (begin, end) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
            own = min(window, end - begin)
            starts = range(begin, end - own + 1) if own else range(0)
            item += [k] * len(starts)
            first += starts
            length += [own] * len(starts)
        self.item, self.length = np.array(item, np.int64), np.array(length, np.int64)
        padded = np.concatenate([hashes, np.zeros(window, np.uint64)])
        self.words = padded[np.array(first, np.int64)[:, None] + np.arange(window)]
        self.vocabulary = np.unique(hashes)

    def arrange(self, counts: dict[int, int]) -> None:
        """Choose each window's join word, given how often documents use each word."""
        often = np.array([counts.get(k, 0) for k in range(len(self.vocabulary))], np.int64)
        rarity = often[np.minimum(np.searchsorted(self.vocabulary, self.words), max(len(often) - 1, 0))] if len(often) else self.words.astype(np.int64)
        rarity[np.arange(self.words.shape[1]) >= self.length[:, None]] = np.iinfo(np.int64).max
        self.offset = rarity.argmin(axis=1)
        token = self.words[np.arange(len(self.words)), self.offset]
        order = np.argsort(token, kind="stable")
        self.item, self.length, self.words, self.offset = (x[order] for x in (self.item, self.length, self.words, self.offset))
        self.tokens, self.begins = np.unique(token[order], return_index=True)
        self.sizes = np.diff(np.append(self.begins, len(order)))

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur in the rows' words: first word, window."""
        at, token = look_up(hashes, self.tokens)
        sizes = self.sizes[token]
        ends = np.cumsum(sizes)
        window = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begins[token] - ends + sizes, sizes)
        at = np.repeat(at, sizes)
        row = np.searchsorted(bounds, at, "right") - 1
        start = at - self.offset[window]
        kept = (start >= bounds[row]) & (start + self.length[window] <= bounds[row + 1])
        start, window = start[kept], window[kept]
        for k in range(self.words.shape[1]):
            inside = k < self.length[window]
            same = ~inside | (hashes[np.minimum(start + k, len(hashes) - 1)] == self.words[window, k])
            start, window = start[same], window[same]
        return start, window


def look_up(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``hashes`` of values in the sorted ``known``, and their places there."""
    low = np.uint64(0xFFFF)
    maybe = np.zeros(1 << 16, bool)
    maybe[known & low] = True
    at = np.flatnonzero(maybe[hashes & low])
    place = np.searchsorted(known, hashes[at])
    same = known[np.minimum(place, len(known) - 1)] == hashes[at] if len(known) else np.zeros(0, bool)
    return at[same], place[same]


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often the documents use each word of a block of items."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in W.chunks(batches, "text"):
            hashes = W.hash_words(W.find_words(batch.column("text"), W.ALPHANUMERIC, lower=True))
            total += np.bincount(look_up(hashes, shared.value)[1], minlength=len(total))
        word = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(total[word])], ["word", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in counts.toLocalIterator()}


def _search(docs: DataFrame, windows: Windows) -> DataFrame:
    """One row per document with the passages (in words) and items that occur there."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in W.chunks(batches, "text"):
            words = W.find_words(batch.column("text"), W.ALPHANUMERIC, lower=True)
            start, window = block.find(W.hash_words(words), words.bounds)
            row = np.searchsorted(words.bounds, start, "right") - 1
            begins, ends, items = ([[] for _ in range(batch.num_rows)] for _ in range(3))
            for r, a, b, item in zip(row.tolist(), (start - words.bounds[row]).tolist(), block.length[window].tolist(), block.names[block.item[window]]):
                begins[r].append(a)
                ends[r].append(a + b)
                items[r].append(item)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(words.counts),
                    pa.array(begins, pa.list_(pa.int64())),
                    pa.array(ends, pa.list_(pa.int64())),
                    pa.array([sorted({x for x in own if x is not None}) for own in items], pa.list_(pa.string())),
                ],
                ["doc_id", "text_key", "n_words", "begins", "ends", "items"],
            )

    return docs.mapInArrow(searched, HITS)


def _covered(begins: Column, ends: Column) -> Column:
    """The number of words in the union of passages."""
    step = lambda s, p: F.struct(
        (s["n"] + F.greatest(F.lit(0), p["ends"] - F.greatest(p["begins"], s["end"]))).alias("n"), F.greatest(s["end"], p["ends"]).alias("end")
    )
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(F.array_sort(F.arrays_zip(begins.alias("begins"), ends.alias("ends"))), start, step, lambda s: s["n"])


def _blocks(items: DataFrame, window: int, most_words: int) -> Iterator[Windows]:
    held, size, told = [], 0, False
    for item in items.select(F.col("item_id").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit(""))).toLocalIterator():
        held.append(tuple(item))
        size += item[1].count(" ") + 1
        if size >= most_words:
            yield Windows(held, window)
            held, size, told = [], 0, True
    if held or not told:
        yield Windows(held, window)


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per row of ``docs``: ``n_words``, ``n_hit``, the ``items`` found (as strings, sorted) and ``contaminated``.

    Words are runs of ASCII letters and digits and all characters beyond ASCII,
    in lower case.  Null texts have none.  An item with fewer words than
    ``window`` is one window; one without words never occurs.  Items without an
    id hit words but are not listed.
    """
    text = F.col("text").cast("string")
    keyed = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    found = None
    for windows in _blocks(items, window, block_words):
        windows.arrange(_word_counts(keyed, windows.vocabulary))
        hits = _search(keyed, windows)
        if found is None:
            found = hits
            continue
        key = F.struct(F.coalesce("doc_id", F.lit(0)), F.col("doc_id").isNull(), "text_key")
        more = hits.where(F.size("begins") > 0).groupBy(key.alias("key")).agg(*[F.first(c).alias(f"more_{c}") for c in ("begins", "ends", "items")])
        joined = found.withColumn("key", key).join(more, "key", "left")
        found = joined.select("doc_id", "text_key", "n_words", *[F.concat(c, F.coalesce(f"more_{c}", F.slice(c, 1, 0))).alias(c) for c in ("begins", "ends", "items")])
    n_hit = _covered(F.col("begins"), F.col("ends"))
    told = found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"))
    return told.withColumn("contaminated", (F.col("n_hit") > 0) & (ONE_IN * F.col("n_hit") >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every stored document comes from benchmark items, and from which."""
    found = contamination(*(spark.read.parquet(table_path(folder, t)) for t in ("documents", "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated"
    )
