"""Remove byte strings that occur in earlier documents, by longest previous factors.

Texts are too large for one suffix array.  Each window of bytes is anchored at
the short string in it with the smallest hash, and only stretches around anchors
that several documents share are put in suffix order.  There each suffix's
longest previous factor tells whether an earlier document has the same string.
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

WINDOW = 50
ANCHOR = 16


def _smallest(values: np.ndarray, length: int) -> np.ndarray:
    """The minimum of every ``length`` neighbouring values."""
    size = 1
    while 2 * size <= length:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = length - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_windows(column: pa.Array) -> tuple[Windows, np.ndarray]:
    """All windows of bytes with their anchors."""
    raw, offsets = W.utf8(column)
    if len(raw) < WINDOW:
        none = np.zeros(0, np.int64)
        return (none.view(np.uint64), none, none, none), raw
    lanes = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    hashes = W.mix(lanes[:-8] * np.uint64(0x9E3779B97F4A7C15) + lanes[8:])
    anchor = _smallest(hashes, WINDOW - ANCHOR + 1)
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    whole = np.flatnonzero(row[: len(anchor)] == row[WINDOW - 1 :])
    return (anchor[whole], row[whole], whole - offsets[row[whole]], whole), raw


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and the ``kept`` bytes.

    A byte goes if a window that covers it also starts in a document with a
    smaller id.  Null texts are empty.  Each row of ``docs`` gives a row.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(unpacked(batches), "text"):
            raw, offsets = W.utf8(batch.column("text"))
            gone = covered(batch, offsets)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = offsets[:-1][offsets[:-1] < len(raw)]
            begins[edges] = gone[edges]
            removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, begins))
            kept = [raw[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            columns = [batch.column("doc_id"), *map(pa.array, (np.diff(offsets), removed, spans)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = with_passages(docs, find_windows, WINDOW, stride=1, width=WINDOW)
    return found.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every stored document repeat earlier ones, and a digest of the rest."""
    out = remove_repeated_bytes(spark.read.parquet(table_path(folder, "documents")))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
