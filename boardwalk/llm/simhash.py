"""Group near-duplicate documents by SimHash fingerprints and pivot distance tables.

Each distinct fingerprint is compared only with those that share all but
``distance`` of its segments, which every fingerprint within ``distance`` bits
does for some choice of segments.  Inside such a block a table holds each
fingerprint's Hamming distances to fixed reference fingerprints (pivots).  By
the triangle inequality a pair whose distances to some pivot differ by more than
``distance`` cannot link; the survivors are verified on their bits.  The segments
that a block leaves open bound its distinct fingerprints, however many documents
are alike, and only the links of a spanning forest leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk.llm import words as W
from boardwalk.llm.components import connected
from boardwalk.plans.storage import fresh_path, write_new
from boardwalk.session import new_work_dir
from boardwalk.sources.tables import table_path

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42
BITS = 64
# A block leaves DISTANCE of these segments open: at most 2**16 fingerprints for 2 of 8.
SEGMENTS_PER_BIT = 4
PIVOTS = W.mix(np.arange(1, 9, dtype=np.uint64))
HASHED = 1 << 17  # shingles whose bits are counted at once
COMPARED = 1 << 20  # pairs that are looked at together


def _shingle_hashes(words: W.Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every row's shingles, and where each row's begin."""
    spaced = W.single_spaced(words)
    counts = words.counts
    shingles = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], shingles) + np.arange(bounds[-1])
    last = np.minimum(first + length, np.repeat(words.bounds[1:], shingles)) - 1
    view, digest = memoryview(spaced.raw), xxhash.xxh64_intdigest
    spans = zip(spaced.starts[first].tolist(), spaced.ends[last].tolist())
    return np.fromiter((digest(view[a:b], SEED) for a, b in spans), np.uint64, len(first)), bounds


def _majority(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per row the bits that over half of its hashes have; zero without hashes."""
    ones = np.zeros((len(bounds) - 1, BITS), np.int64)
    for k in range(0, len(hashes), HASHED):
        bits = np.unpackbits(hashes[k : k + HASHED].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        begins = np.clip(bounds - k, 0, len(bits))
        rows = np.flatnonzero(np.diff(begins))
        ones[rows] += np.add.reduceat(bits, begins[rows], axis=0, dtype=np.int32)
    majority = 2 * ones > np.diff(bounds)[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every text.

    Case of ASCII letters and white space do not count.  A text with fewer words
    than a shingle is one shingle; one without words, or null, has zero.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text"):
            prints = _majority(*_shingle_hashes(W.find_words(batch.column("text"), lower=True), shingle_words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(hashed, "doc_id long, fingerprint long")


def _links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Pairs of positions within ``distance`` bits, found through pivot distances."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    until = np.searchsorted(table[:, 0], table[:, 0] + distance, "right")
    row = 0
    while row < len(prints):
        stop = min(len(prints), row + max(1, COMPARED // int(until[row] - row + 1)))
        left = np.repeat(np.arange(row, stop), until[row:stop] - np.arange(row, stop) - 1)
        begins = np.cumsum(until[row:stop] - np.arange(row, stop) - 1)
        right = np.arange(len(left)) - np.repeat(np.concatenate([[0], begins[:-1]]), np.diff(np.concatenate([[0], begins]))) + left + 1
        for pivot in range(1, len(PIVOTS)):
            near = np.abs(table[left, pivot] - table[right, pivot]) <= distance
            left, right = left[near], right[near]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= distance
        yield from zip(order[left[near]].tolist(), order[right[near]].tolist())
        row = stop


def _forest(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """For each linked fingerprint the smallest one it is connected with here."""
    root = list(range(len(prints)))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    for a, b in _links(prints, distance):
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [(k, find(k)) for k in range(len(prints)) if find(k) != k]


def link_fingerprints(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints within ``distance`` bits of each other.

    ``distinct`` has each ``fingerprint`` once.
    """
    segments = SEGMENTS_PER_BIT * distance if distance else 1
    edges = np.linspace(0, BITS, segments + 1).astype(int)
    masks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    shared = [signed(~sum(opened) & ((1 << 64) - 1)) for opened in combinations(masks, distance)]
    blocks = F.explode(F.array(*[F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared")) for k, m in enumerate(shared)]))
    met = distinct.select("fingerprint", blocks.alias("block")).groupBy("block").agg(F.collect_list("fingerprint").alias("members"))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = []
            for members in batch["members"]:
                prints = np.sort(np.asarray(members, np.int64))
                if len(prints) == 2:
                    near = int(np.bitwise_count((prints[0] ^ prints[1]).view(np.uint64))) <= distance
                    pairs += [(prints[1], prints[0])] if near else []
                else:
                    pairs += [(prints[a], prints[b]) for a, b in _forest(prints.view(np.uint64), distance)]
            yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return met.where(F.size("members") > 1).select("members").mapInPandas(linked, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id``, the smallest id it is linked with.

    Links are followed through other documents.  Texts without words link with
    each other.  A row with a null id belongs to a group but never names it.
    """
    folder = new_work_dir(docs.sparkSession, "simhash")
    prints = write_new(fingerprints(docs, shingle_words), fresh_path(folder, "fingerprints"))
    distinct = write_new(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), fresh_path(folder, "distinct"))
    links = write_new(link_fingerprints(distinct.select("fingerprint"), distance), fresh_path(folder, "links"))
    groups = connected(links, folder)
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
