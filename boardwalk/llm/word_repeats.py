"""Remove passages of words that occur in earlier documents, found by recompression.

Rounds of recompression rename neighbouring symbols that form a pair.  Whether
two symbols pair depends on their own names only: one has to be a left symbol
and the other a right one.  Names are hashes of content, so they are the same in
every task without a dictionary, and a repeated passage gets the same symbols
inside wherever it stands.  A run of one symbol never pairs and keeps one name.
The longest symbols inside a window then tell which documents may share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk.llm import words as W
from boardwalk.llm.repeats import Windows, covered, unpacked, with_passages
from boardwalk.sources.tables import table_path

WINDOW = 13
ROUNDS = 2
# So many words at either end of a window may be named by what lies outside it:
# one symbol a round, each up to twice as long as before.
MARGIN = 2**ROUNDS - 1
# Words that name an anchor: its first one and those before or after it.
NEAR = WINDOW // 2 + 1
NOTHING = np.uint64(2**64 - 1)


def recompress(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, ...]:
    """One round: name all pairs of a left and a right symbol within a row."""
    left = (W.mix(symbols) & np.uint64(1)).astype(bool)
    pair = np.flatnonzero(left[:-1] & ~left[1:] & (row[:-1] == row[1:]))
    symbols, ends = symbols.copy(), ends.copy()
    symbols[pair] = W.mix(symbols[pair] * np.uint64(0x9E3779B97F4A7C15) + symbols[pair + 1])
    ends[pair] = ends[pair + 1]
    kept = np.ones(len(symbols), bool)
    kept[pair + 1] = False
    return symbols[kept], starts[kept], ends[kept], row[kept]


def find_windows(column: pa.Array) -> tuple[Windows, np.ndarray]:
    """All windows of words, anchored at the longest symbol inside.

    Of equally long symbols the one with the smallest name counts, and of its
    copies the first.  The anchor's name takes in the words on that side of the
    symbol where the window has more of them, as short symbols are common.
    """
    words = W.find_words(column)
    hashes, row = W.hash_words(words), words.rows()
    n = max(len(hashes) - WINDOW + 1, 0)
    symbols, starts, ends, rows = hashes, np.arange(len(hashes)), np.arange(len(hashes)) + 1, row
    for _ in range(ROUNDS):
        symbols, starts, ends, rows = recompress(symbols, starts, ends, rows)
    length = ends - starts
    rank, size = np.full(len(hashes), NOTHING), np.full(len(hashes), WINDOW)
    rank[starts] = (2**ROUNDS - length).astype(np.uint64) << np.uint64(61) | symbols >> np.uint64(35) << np.uint64(32) | starts.astype(np.uint64)
    size[starts] = length
    best = np.full(n, NOTHING)
    for k in range(MARGIN, WINDOW - MARGIN):
        inside = size[k : k + n] <= WINDOW - MARGIN - k
        np.minimum(best, np.where(inside, rank[k : k + n], NOTHING), out=best)
    whole = np.flatnonzero(row[:n] == row[WINDOW - 1 :][:n])
    at = (best[whole] & np.uint64(2**32 - 1)).astype(np.int64)
    anchor = W.hash_runs(hashes, NEAR)[np.where(at - whole <= WINDOW - NEAR, at, at - NEAR + 1)]
    windows = W.hash_runs(hashes, WINDOW)
    return (anchor, row[whole], whole - words.bounds[row[whole]], whole), windows.view(np.uint8)


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words, one space between.

    A word goes if a window that covers it also starts in a document with a
    smaller id.  Null texts have no words.  Each row of ``docs`` gives a row.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(unpacked(batches), "text"):
            words = W.single_spaced(W.find_words(batch.column("text")))
            gone = covered(batch, words.bounds)
            raw, kept = words.raw.tobytes(), []
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.bounds])
            for row, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                if removed[row]:
                    left = np.flatnonzero(~gone[a:b]) + a
                    kept.append(b" ".join(raw[s:e] for s, e in zip(words.starts[left].tolist(), words.ends[left].tolist())))
                else:
                    kept.append(raw[words.starts[a] : words.ends[b - 1]] if b > a else b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"]
            )

    found = with_passages(docs, find_windows, WINDOW, stride=8, width=8)
    return found.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def deduplicated_words(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every stored document repeats earlier ones, and a digest of the rest."""
    out = remove_repeated_words(spark.read.parquet(table_path(folder, "documents")))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
