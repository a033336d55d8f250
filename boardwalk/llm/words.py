"""Words of Arrow text columns as numpy arrays, without a Python object per word."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Text handled at once; a longer text is handled alone.
CHUNK_BYTES = 2 << 20
LONG_WORD = 256


def byte_class(separators: bytes) -> np.ndarray:
    """A table that tells for every byte whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


# Words are runs of anything but ASCII white space.
SPACED = byte_class(b" \t\n\x0b\x0c\r")
# Words are runs of lower-case letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_class(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def release_memory() -> None:
    """Give memory that is no longer used back to the system.

    Python workers outlive their tasks, and would hold the most that any task took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds little text in ``column``, or one row.

    Memory left over from earlier tasks is released at the start, this task's own at the end.
    """
    release_memory()
    for batch in batches:
        ends = utf8(batch.column(column))[1][1:]
        row = 0
        while row < batch.num_rows:
            begun = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, begun + limit, "right")))
            yield batch.slice(row, end - row)
            row = end
        del batch, ends
    release_memory()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each row in them; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


@dataclass
class Words:
    """Word ``k`` is ``raw[starts[k]:ends[k]]``; row ``r`` has words ``bounds[r]`` to ``bounds[r + 1]``."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def find_words(column: pa.Array, table: np.ndarray = SPACED, lower: bool = False) -> Words:
    raw, offsets = utf8(column)
    if lower:
        raw = LOWER[raw]
    inside = table[raw]
    first, last = inside.copy(), inside.copy()
    if len(raw):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = offsets[(offsets > 0) & (offsets < len(raw))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return Words(raw, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def single_spaced(words: Words) -> Words:
    """The same words in a buffer where exactly one space follows each."""
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    raw = np.full(int(ends[-1]) + 1 if len(ends) else 0, 32, np.uint8)
    inside = np.ones(len(raw), bool)
    inside[ends] = False
    taken = np.zeros(len(words.raw) + 1, np.int8)
    taken[words.starts] += 1
    taken[words.ends] -= 1
    raw[inside] = words.raw[np.cumsum(taken[:-1], dtype=np.int8).view(bool)]
    return Words(raw, starts, ends, words.bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal on every machine."""
    raw = np.concatenate([words.raw, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    lengths = words.ends - words.starts
    masks = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    out = lengths.astype(np.uint64)
    for k in np.flatnonzero(lengths > LONG_WORD):
        out[k] = xxhash.xxh64_intdigest(raw[words.starts[k] : words.ends[k]].data)
    left = np.flatnonzero(lengths <= LONG_WORD)
    at = 0
    while len(left):
        rest = lengths[left] - at
        lane = lanes[words.starts[left] + at] & masks[np.minimum(rest, 8)]
        out[left] = mix(out[left] * np.uint64(0x9E3779B97F4A7C15) + lane)
        at += 8
        left = left[rest > 8]
    return out


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` neighbouring values."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    base, done, total = 0x9E3779B97F4A7C15, 0, np.zeros(len(hashes) - length + 1, np.uint64)
    power, size = hashes, 1
    while True:
        if length & size:
            total = total * np.uint64(pow(base, size, 1 << 64)) + power[done : done + len(total)]
            done += size
        if done == length:
            return mix(total)
        power = power[:-size] * np.uint64(pow(base, size, 1 << 64)) + power[size:]
        size *= 2
