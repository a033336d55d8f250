"""Pack tokenized documents into as few fixed-length training sequences as possible.

Packing is hierarchical.  Every partition places its pieces best-fit, longest
first.  Sequences that are nearly full are final.  The others become items of
the next round, dealt anew to fewer groups, until one group is left or as few as
tasks can hold.  Such groups are large and hold a like mix of lengths, so merging
them further would save at most a few sequences each.  Only lengths and ids
travel; token ids are summed up by a checksum where the text is.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk.llm import words as W
from boardwalk.plans.storage import fresh_path, write_new
from boardwalk.session import new_work_dir
from boardwalk.sources.tables import table_path

CAPACITY = 4096
END_OF_TEXT = 1
# Text and distinct words that are tokenized together.
TOKENIZED_BYTES = 4 << 20
ENCODED_WORDS = 20_000
# How many times fewer groups the next round has, and the pieces that a group may hold on average.
FAN_IN = 8
TASK_PIECES = 1_000_000
LETTER = np.isin(np.arange(256), list(string.ascii_lowercase.encode()))
PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.replace("'", "").encode()))
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, group int, sequence_id long, offset long, open boolean"


def _units(column: pa.Array) -> W.Words:
    """Lower-cased words, also cut where an ASCII letter meets ASCII punctuation.

    The tokenizer ignores case, drops white space and never joins across these
    cuts.  An apostrophe is no cut, as it starts contractions.
    """
    words = W.find_words(column, lower=True)
    before, after = words.raw[:-1], words.raw[1:]
    cuts = np.flatnonzero((LETTER[before] & PUNCTUATION[after]) | (PUNCTUATION[before] & LETTER[after])) + 1
    starts, ends = (np.sort(np.concatenate([x, cuts]), kind="stable") for x in (words.starts, words.ends))
    _, offsets = W.utf8(column)
    return W.Words(words.raw, starts, ends, np.searchsorted(starts, offsets))


class WordTokens:
    """Token ids by word: each is tokenized once, and its ids are copied to every occurrence.

    A special token that is spelled out in a text is one token, as for the tokenizer.
    The store starts anew when it is full, which costs time but changes no result.
    """

    def __init__(self, tokenizer, most_words: int = 2_000_000):
        self.tokenizer, self.most_words = tokenizer, most_words
        self.marks = {token.content: k for k, token in tokenizer.get_added_tokens_decoder().items()}
        self.clear()

    def clear(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of words, sorted
        self.begins = self.sizes = np.zeros(0, np.int64)  # where their ids lie in self.ids
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: W.Words, hashes: np.ndarray, first: np.ndarray) -> None:
        raw = words.raw.tobytes()
        sizes, ids = [np.zeros(0, np.int64)], [self.ids]
        for k in range(0, len(first), ENCODED_WORDS):
            part = first[k : k + ENCODED_WORDS]
            texts = [raw[a:b].decode() for a, b in zip(words.starts[part].tolist(), words.ends[part].tolist())]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter((i for word in found for i in word), np.uint32))
        sizes = np.concatenate(sizes)
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.known, hashes)
        self.known, self.begins, self.sizes = (np.insert(x, at, y) for x, y in ((self.known, hashes), (self.begins, begins), (self.sizes, sizes)))
        self.ids = np.concatenate(ids)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows and the offset of each row in them."""
        if not any(pc.any(pc.match_substring(column, mark)).as_py() for mark in self.marks):
            return self._encode_words(column)
        mark = re.compile(f"({'|'.join(map(re.escape, sorted(self.marks, key=len, reverse=True)))})")
        rows = [mark.split(text.as_py() or "") for text in column]  # texts and marks in turn
        ids, ends = self._encode_words(pa.array([text for row in rows for text in row[::2]], pa.large_string()))
        first = np.cumsum([0, *(len(row) // 2 + 1 for row in rows)])  # the first text of each row
        marked = np.delete(np.arange(1, len(ends)), first[1:] - 1)  # texts that follow a mark
        found = np.array([self.marks[x] for row in rows for x in row[1::2]], np.uint32)
        return np.insert(ids, ends[marked], found), ends[first] + first - np.arange(len(first))

    def _encode_words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _units(column)
        distinct, first, kind = np.unique(W.hash_words(words), return_index=True, return_inverse=True)
        if len(self.known) > self.most_words:
            self.clear()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        self._learn(words, distinct[new], first[new])
        at = np.searchsorted(self.known, distinct)[kind]
        sizes = self.sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.begins[at] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[places], ends[words.bounds]


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut the token ids of each document, plus an end mark, into pieces of ``capacity``.

    A null or empty text has only the end mark.  Null ids stay null.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        store = WordTokens(tokenizer)
        for batch in W.chunks(batches, "text", TOKENIZED_BYTES):
            ids, bounds = store.encode(batch.column("text"))
            rows = []
            for row, (begin, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                own = np.append(ids[begin:end], np.uint32(END_OF_TEXT)).astype("<u4")
                for k, start in enumerate(range(0, len(own), capacity)):
                    piece = own[start : start + capacity]
                    rows.append((row, k, start, len(piece), zlib.crc32(piece.data)))
            row, k, start, length, crc = (np.array(x, np.int64) for x in zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(k, pa.int32()), pa.array(start), pa.array(length), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin of every item and its offset there."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, made = 0, 0  # bit s of spaces: some bin has exactly s left
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen, made = capacity, made, made + 1
        bins[item], offsets[item] = chosen, capacity - space
        if space > length:
            by_space[space - length].append(chosen)
            spaces |= 1 << (space - length)
    return bins, offsets


def _place(items: pd.DataFrame, group: int, stage: int, capacity: int, slack: int) -> pd.DataFrame:
    """Put the sequences of ``items``, whole as they are, into new sequences."""
    kind, item = np.unique(items["sequence_id"].to_numpy(), return_inverse=True)
    lengths = np.bincount(item, items["length"].to_numpy(), len(kind)).astype(np.int64)
    bins, offsets = best_fit(lengths, capacity)
    filled = np.bincount(bins, lengths)
    return items.assign(
        group=np.int32(group),
        sequence_id=(stage << 56) + (group << 32) + bins[item],
        offset=items["offset"].to_numpy() + offsets[item],
        open=filled[bins[item]] < capacity - slack,
    )


def _next_round(stage: int, capacity: int, slack: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda items: _place(items, int(items["group"].iloc[0]), stage, capacity, slack)


def pack(pieces: DataFrame, capacity: int = CAPACITY, slack: int = 4, most: int = TASK_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, gapless from 0.

    Sequences with at most ``slack`` free places are final at once.  Pieces
    longer than ``capacity`` are not allowed.  An empty table gives an empty one.
    """
    folder = new_work_dir(pieces.sparkSession, "packing")

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        group, held = TaskContext.get().partitionId(), list(batches)
        if held:
            items = pd.concat(held, ignore_index=True)
            yield _place(items.assign(sequence_id=np.arange(len(items)), offset=0), group, 0, capacity, slack)

    placed = write_new(pieces.mapInPandas(first, PLACED), fresh_path(folder, "placed"))
    final, stage = [placed.where("not open")], 0
    groups = placed.where("open").agg(F.count_distinct("group")).first()[0]
    while groups > 1:
        merged = max(-(-groups // FAN_IN), -(-placed.where("open").count() // most))
        if stage and merged >= groups:
            break
        stage, groups = stage + 1, merged
        # Sequences are dealt by hash, so groups are of one size and alike in their lengths.
        waiting = placed.where("open").withColumn("group", F.pmod(F.xxhash64("sequence_id"), F.lit(groups)).cast("int"))
        placed = write_new(waiting.groupBy("group").applyInPandas(_next_round(stage, capacity, slack), PLACED), fresh_path(folder, "placed"))
        final.append(placed.where("not open"))
    final.append(placed.where("open"))
    out = final[0]
    for part in final[1:]:
        out = out.unionByName(part)
    return out.drop("group", "open")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack the pieces; one row per piece."""
    return pack(tokenize_pieces(docs, tokenizer_file, capacity), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every stored document lies in the packed training sequences."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
