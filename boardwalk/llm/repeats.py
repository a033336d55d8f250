"""Find stretches of text that already occur in a document with a smaller id.

A window is a fixed number of neighbouring units (words or bytes).  Each window
names an anchor that depends on its content alone, so equal windows name equal
anchors.  Anchors of one document only are discarded.  What is left around the
others meets by anchor, where windows are put in suffix order: a window repeats
an earlier document exactly if one stands among its equals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwalk.llm import words as W

KEYS = "anchor long, more long, doc_id long"
SHARED = "anchor long, doc_id long"
STRETCHES = "anchor long, doc_id long, version int, start int, n int, content binary"
REMOVED = "doc_id long, version int, begin int, end int"
# Content that is put in suffix order together.
SORTED_BYTES = 4 << 20

# Stretches that a task remembers, to send equal ones only once.
REMEMBERED_BYTES = 32 << 20
# Anchors only select what is compared, so 48 bits do; zeros at the end compress well.
ANCHOR_BITS = np.uint64(2**64 - 2**16)
# Stretches in a block, on average.
BLOCK = 8
# Texts that are expanded together.
UNPACKED_ROWS = 256

# For the texts of a batch: each window's anchor, the row and place of each
# window, and the content of all windows, ``stride`` bytes apart.
Windows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it; true at the start."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted keys, the anchors with several documents and the blocks that an earlier document has.

    Only the first document of the last key is carried on, so no key's rows are held together.
    """
    last, lead, waiting = None, 0, False  # waiting: the first document's own row was not given yet
    for batch in batches:
        anchor, more, doc = (batch.column(c).to_numpy() for c in ("anchor", "more", "doc_id"))
        if not len(anchor):
            continue
        first = np.flatnonzero(_changes(anchor) | _changes(more))
        leads, again = doc[first], last == (anchor[0], more[0])
        if again:
            leads[0] = lead
        group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(anchor))))
        other = doc != leads[group]
        many = np.logical_or.reduceat(other, first)
        late = int(again and waiting and many[0] and not anchor[0] & 1)
        many[0] |= again and not waiting
        told = np.where(anchor & 1 == 1, other, many[group])
        last, lead, waiting = (anchor[-1], more[-1]), leads[-1], not many[-1]
        keys, docs = np.append(anchor[told], anchor[:late]), np.append(doc[told], leads[:late])
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(docs)], ["anchor", "doc_id"])


def _blocks(stretches: tuple[np.ndarray, ...], raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join some neighbouring stretches to blocks: the first stretch of each, and 127 bits of its content's hash.

    Content alone tells where blocks begin, so long copies have the same ones.
    """
    anchor, row, _, _, begin, end = stretches
    first = np.flatnonzero(_changes(row) | ((anchor >> np.uint64(16)) % np.uint64(BLOCK) == 0)) if len(row) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(row))[: len(first)] - 1
    digests = b"".join(xxhash.xxh3_128_digest(raw[a:b]) for a, b in zip(begin[first].tolist(), end[last].tolist()))
    hashes = np.frombuffer(digests, np.int64).reshape(-1, 2)
    return first, hashes[:, 0] | 1, hashes[:, 1]


def _listed(lists: pa.Array, row: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key is in the list of its own row."""
    known, code = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    if not len(known):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    own = pc.list_parent_indices(lists).to_numpy() * len(known) + code
    return (known[at] == keys) & np.isin(row * len(known) + at, own)


def _stretches(windows: Windows, stride: int, width: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: anchor, row, start, number, and their content's span."""
    anchor, row, place, at = windows
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(anchor)))
    return anchor[first], row[first], place[first], n, at[first] * stride, (at[first] + n - 1) * stride + width


def _suffix_order(content: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``width`` bytes; tell where new values begin."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    keys = [lanes[starts + k].astype(np.uint64) >> np.uint64(8 * max(0, k + 8 - width)) for k in range(0, width, 8)]
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
    return order, new


def _earlier(content: np.ndarray, starts: np.ndarray, docs: np.ndarray, width: int) -> np.ndarray:
    """Whether each suffix shares ``width`` bytes with one of a smaller document.

    In suffix order the longest previous factor of a suffix starts at the nearest
    position, before or after it, that belongs to an earlier document.  It is
    long enough exactly if the smallest document among equal prefixes is earlier.
    """
    order, new = _suffix_order(content, starts, width)
    out = np.zeros(len(starts), bool)
    if len(starts):
        smallest = np.minimum.reduceat(docs[order], np.flatnonzero(new))
        out[order] = smallest[np.cumsum(new) - 1] < docs[order]
    return out


def _has_earlier_copy(stretches: pa.Array, docs: np.ndarray) -> np.ndarray:
    """Whether an earlier document has the same whole stretch, which then needs no sorting."""
    code = stretches.dictionary_encode().indices.fill_null(0).to_numpy()
    smallest = np.full(len(docs) + 1, np.iinfo(np.int64).max)
    there = stretches.is_valid().to_numpy(False)
    np.minimum.at(smallest, code[there], docs[there])
    return there & (smallest[code] < docs)


def _resolve(stride: int, width: int, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def passages(table: pa.Table) -> pa.RecordBatch:
        docs, version, start, n = (table.column(c).to_numpy() for c in ("doc_id", "version", "start", "n"))
        stretches = table.column("content").combine_chunks()
        raw = stretches.cast(pa.large_binary())
        offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
        content = np.frombuffer(raw.buffers()[2], np.uint8) if raw.buffers()[2] else np.zeros(0, np.uint8)
        settled = stretches.is_null().to_numpy(False)
        settled |= _has_earlier_copy(stretches, docs)
        count = np.where(settled, 0, n)
        row = np.repeat(np.arange(len(n)), count)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        found = np.flatnonzero(_earlier(content, offsets[row] + inside * stride, docs[row], width))
        row, inside = row[found], inside[found]
        new = np.ones(len(found), bool)
        new[1:] = (np.diff(row) != 0) | (np.diff(inside) != 1)
        first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)) if len(new) else np.zeros(0, np.int64)
        doc, version = (np.concatenate([x[row[first]], x[settled]]) for x in (docs, version))
        begin = np.concatenate([start[row[first]] + inside[first], start[settled]])
        end = np.concatenate([start[row[last]] + inside[last], start[settled] + n[settled] - 1]) + window
        columns = [pa.array(doc), pa.array(version), *(pa.array(x.astype(np.int32)) for x in (begin, end))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "begin", "end"])

    def resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if held and cut == 0 and len(anchors) and held[-1].column("anchor")[-1].as_py() != anchors[0]:
                yield passages(pa.Table.from_batches(held))
                held = []
            held.append(batch)
            if cut and sum(b.nbytes for b in held) > SORTED_BYTES:
                yield passages(pa.Table.from_batches([*held[:-1], batch.slice(0, cut)]))
                held = [batch.slice(cut)]
        if held:
            yield passages(pa.Table.from_batches(held))

    return resolved


def _versions(column: pa.Array) -> np.ndarray:
    """A number for every text, to tell apart different texts stored under one id."""
    raw, offsets = W.utf8(column)
    hashes = (xxhash.xxh32_intdigest(raw[a:b].data) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()))
    return np.fromiter(hashes, np.uint32, len(column)).view(np.int32)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress every text, so that less of it crosses the shuffle."""
    compress = zstandard.ZstdCompressor().compress
    for batch in W.chunks(batches, "text"):
        texts = [None if text is None else compress(text) for text in batch.column("text").cast(pa.large_binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "packed"])


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small batches with the ``text`` again instead of ``packed``."""
    expand = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        at = batch.schema.get_field_index("packed")
        for start in range(0, batch.num_rows, UNPACKED_ROWS):
            part = batch.slice(start, UNPACKED_ROWS)
            texts = pa.array([None if text is None else expand(text) for text in part.column(at).to_pylist()], pa.large_binary())
            yield part.set_column(at, "text", pa.LargeStringArray.from_buffers(len(texts), *texts.buffers()[1:], texts.buffers()[0]))


def with_passages(docs: DataFrame, find: Callable[[pa.Array], tuple[Windows, np.ndarray]], window: int, stride: int, width: int) -> DataFrame:
    """``doc_id``, ``packed`` text (see ``unpacked``) and the ``passages`` that repeat windows of earlier documents.

    ``find`` gives the windows of a text column and the bytes that hold their
    content.  Rows with a null id take no part; rows with one id are one document.
    Texts are shuffled once, by id: both joins below use the same exchange.
    """

    def located(batch: pa.RecordBatch) -> tuple[tuple[np.ndarray, ...], bytes]:
        (anchor, *where), content = find(batch.column("text"))
        return _stretches((anchor & ANCHOR_BITS, *where), stride, width), content.tobytes()

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text"):
            found, raw = located(batch)
            first, block, more = _blocks(found, raw)
            anchor, row = found[0].view(np.int64), found[1]
            order = np.lexsort((anchor, row))
            anchor, row = anchor[order], row[order]
            new = _changes(anchor) | _changes(row)
            keys = np.append(anchor[new], block), np.append(np.zeros(new.sum(), np.int64), more)
            doc = batch.column("doc_id").to_numpy()[np.append(row[new], found[1][first])]
            yield pa.RecordBatch.from_arrays([*map(pa.array, keys), pa.array(doc)], ["anchor", "more", "doc_id"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[bytes, int] = {}
        remembered = 0
        for batch in W.chunks(unpacked(b.filter(b.column("shared").is_valid()) for b in batches), "text"):
            found, raw = located(batch)
            first_of, block, _ = _blocks(found, raw)
            anchor, row, start, n, begin, end = found
            size = np.diff(np.append(first_of, len(row)))
            repeated = _listed(batch.column("shared"), found[1][first_of], block)
            kept = _listed(batch.column("shared"), row, anchor.view(np.int64)) & ~np.repeat(repeated, size)
            whole = first_of[repeated]
            windows = np.add.reduceat(n, first_of)[repeated] if len(n) else n
            anchor, row, start, n, begin, end = (x[kept] for x in found)
            doc = batch.column("doc_id").to_numpy()[row]
            parts: list[bytes | None] = []
            for a, b, d in zip(begin.tolist(), end.tolist(), doc.tolist()):
                part = raw[a:b]
                if first.get(part, d) < d:
                    # A copy of a whole earlier stretch needs no further proof.
                    parts.append(None)
                    continue
                parts.append(part)
                first[part] = d
                remembered += b - a
            if remembered > REMEMBERED_BYTES:
                first, remembered = {}, 0
            # Nor does a block that an earlier document has: one row tells of all its windows.
            parts += [None] * len(whole)
            anchor, row, start = (np.append(x, y[whole]) for x, y in zip((anchor, row, start), found))
            n, doc = np.append(n, windows), batch.column("doc_id").to_numpy()[row]
            columns = [pa.array(anchor.view(np.int64)), pa.array(doc), pa.array(_versions(batch.column("text"))[row])]
            columns += [pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "version", "start", "n", "content"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    told = texts.where("doc_id is not null").mapInArrow(anchors, KEYS).repartition("anchor").sortWithinPartitions("anchor", "more", "doc_id")
    # Few anchors of a document are in one partition, so rows are moved as they are before they are grouped.
    lists = told.mapInArrow(_shared, SHARED).repartition("doc_id").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
    packed = texts.mapInArrow(_packed, "doc_id long, packed binary")
    around = packed.join(lists, "doc_id", "left").mapInArrow(stretches, STRETCHES)
    met = around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_resolve(stride, width, window), REMOVED)
    found = met.repartition("doc_id").groupBy("doc_id").agg(F.collect_set(F.struct("version", "begin", "end")).alias("passages"))
    return packed.join(found, "doc_id", "left")


def covered(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Which units lie in a passage of their row; ``bounds`` tells where rows begin."""
    passages = batch.column("passages")
    row = pc.list_parent_indices(passages).to_numpy()
    version, begin, end = (x.to_numpy() for x in passages.flatten().flatten())
    own = version == _versions(batch.column("text"))[row]
    row, begin, end = row[own], begin[own], end[own]
    units = int(bounds[-1]) + 1
    steps = np.bincount(bounds[row] + begin, minlength=units) - np.bincount(bounds[row] + end, minlength=units)
    return np.cumsum(steps[:-1]) > 0
