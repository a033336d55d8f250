"""Audit how far the wording of each source diverges from the rest of its language.

Terms are counted in shards of text: pointers to the start of every word are
sorted by what they point at, so equal words stand in runs.  A run tells how
often its term occurs and in how many documents.  Only these sums are shuffled.

Shares are whole numbers of billionths, smoothed by one occurrence of each kept
term, so all results are exact and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwalk.llm import words as W
from boardwalk.plans.storage import fresh_path, write_new
from boardwalk.session import new_work_dir
from boardwalk.sources.tables import table_path

# Terms are runs of ASCII letters and characters beyond ASCII.
LETTERS = W.byte_class(bytes([*range(0x61), *range(0x7B, 0x80)]))
# Text whose word pointers are sorted together.
SHARD_BYTES = 8 << 20
# A term is kept in a language that has it in so many documents.
MIN_DOCS = 3
# Telling terms reported for each source.
TOP_TERMS = 200
BILLION = 1_000_000_000
# Shares that are compared at once, to bound a task's memory.
COMPARED = 1 << 20


def sort_pointers(words: W.Words, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort words by group and bytes; tell where a new group or word begins.

    This is a multikey quicksort over eight bytes at a time: only words that are
    still equal and go on are sorted by their next bytes.  Equal words keep
    their order in the text.
    """
    raw = np.concatenate([words.raw, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(raw) - 7, ">u8", raw, strides=(1,))
    masks = np.array([((1 << 8 * k) - 1) << (64 - 8 * k) for k in range(9)], np.uint64)
    lengths = words.ends - words.starts

    def key(pointers: np.ndarray, depth: int) -> np.ndarray:
        left = lengths[pointers] - depth
        return lanes[words.starts[pointers] + np.minimum(depth, lengths[pointers])].astype(np.uint64) & masks[np.clip(left, 0, 8)]

    first = key(np.arange(len(lengths)), 0)
    order = np.lexsort((first, groups))
    changes = lambda *keys: np.concatenate([[True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])])[: len(keys[0])]
    new, depth, places = changes(first[order], groups[order]), 8, np.arange(len(order))
    while True:
        run = np.cumsum(new[places]) if depth == 8 else run
        tied = np.bincount(run)[run] > 1
        goes_on = np.zeros(int(run[-1]) + 1 if len(run) else 1, bool)
        goes_on[run[lengths[order[places]] > depth]] = True
        chosen = tied & goes_on[run]
        places, run = places[chosen], run[chosen]
        if not len(places):
            return order, new
        pointers = order[places]
        after = key(pointers, depth)
        again = np.lexsort((after, run))
        order[places] = pointers[again]
        split = changes(after[again], run)
        new[places] |= split
        run, depth = np.cumsum(split), depth + 8


def _group_codes(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Table]:
    """A number for the language and source of each row, and what the numbers mean."""
    codes = [batch.column(c).dictionary_encode() for c in ("lang", "source")]
    width = len(codes[1].dictionary)
    both = codes[0].indices.to_numpy().astype(np.int64) * width + codes[1].indices.to_numpy()
    known, code = np.unique(both, return_inverse=True)
    return code, pa.table([codes[0].dictionary.take(pa.array(known // width)), codes[1].dictionary.take(pa.array(known % width))], ["lang", "source"])


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, docs, count``: documents with the term, and its occurrences."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text", SHARD_BYTES):
            words = W.find_words(batch.column("text"), LETTERS, lower=True)
            code, names = _group_codes(batch)
            rows = words.rows()
            order, new = sort_pointers(words, code[rows])
            first = np.flatnonzero(new[: len(order)])
            rows = rows[order]
            fresh = new[: len(order)].copy()
            fresh[1:] |= rows[1:] != rows[:-1]
            docs_, count = (np.add.reduceat(fresh.astype(np.int64), first), np.diff(np.append(first, len(order)))) if len(first) else (first, first)
            picked = order[first]
            sizes = words.ends[picked] - words.starts[picked]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            letters = words.raw[np.repeat(words.starts[picked] - ends[:-1], sizes) + np.arange(ends[-1])]
            terms = pa.Array.from_buffers(pa.large_string(), len(picked), [None, pa.py_buffer(ends), pa.py_buffer(letters)]).cast(pa.string())
            named = names.take(pa.array(code[rows[first]]))
            columns = [*(named.column(c).combine_chunks() for c in ("lang", "source")), terms, pa.array(docs_), pa.array(count)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "docs", "count"])

    found = docs.select("lang", "source", "text").mapInArrow(counted, "lang string, source string, term string, docs long, count long")
    return found.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))


def kept_terms(counts: DataFrame) -> DataFrame:
    """``lang, term, total, counts``: every kept term with its sources."""
    terms = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("total"), F.collect_list(F.struct("source", "count")).alias("counts")
    )
    return terms.where(F.col("docs") >= MIN_DOCS).drop("docs")


def share(count: Column, size: Column) -> Column:
    """``1 + floor(10^9 * (count + 1) / size)``, by long division in base 1000 so that nothing overflows."""
    rest, out = count + 1, F.lit(0).cast("long")
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + F.call_function("div", rest, size), rest % size
    return out + 1


def surprise(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    rest, out = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // sizes, rest % sizes
    return out + 1


def _pairs(kept: DataFrame, sizes: dict[str, dict[str, int]]) -> DataFrame:
    """``lang, source, item, value``: the summed surprise between the sources of a language."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.filter(pc.equal(langs.indices, k)).column("counts")
                names, size = pa.array(list(sizes[lang])), np.array(list(sizes[lang].values()), np.int64)
                total = sums.setdefault(lang, np.zeros((len(size), len(size)), np.int64))
                step = max(1, COMPARED // len(size))
                for part in (own.slice(at, step) for at in range(0, len(own), step)):
                    source, count = part.flatten().flatten()
                    counts = np.zeros((len(size), len(part)), np.int64)
                    counts[pc.index_in(source, names).to_numpy(), pc.list_parent_indices(part).to_numpy()] = count.to_numpy()
                    p = _shares(counts, size[:, None])
                    for other in range(len(size)):
                        total[:, other] += ((p - p[other]) ** 2 // p[other]).sum(axis=1)
        for lang, total in sums.items():
            names = list(sizes[lang])
            for number, source in enumerate(names):
                columns = [pa.array([x] * len(names), pa.string()) for x in (lang, source)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(total[number])], ["lang", "source", "item", "value"])

    parts = kept.select("lang", "counts").mapInArrow(compared, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for documents (``text, lang, source``).

    Part ``pair`` ranks the other sources of the language by how surprising the
    source's wording is to them.  Part ``term`` ranks the terms that the source
    uses more than its language does, ``TOP_TERMS`` at most.  Nulls count as
    empty texts.  Every row is a document.  A source without terms is compared
    too; a language without kept terms gives zeros, and no rows give none.

    The list of sources goes to every task.  The result has a row for each pair
    of them, so the list is small beside it.
    """
    folder = new_work_dir(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = write_new(kept_terms(term_counts(docs)), fresh_path(folder, "terms"))
    counts = kept.select("lang", "term", "total", F.inline("counts"))
    in_lang = kept.groupBy("lang").agg((F.sum("total") + F.count("*")).alias("lang_size"), F.count("*").alias("terms"))
    held = counts.groupBy("lang", "source").agg(F.sum("count").alias("held"))
    groups = docs.select("lang", "source").distinct().join(held, ["lang", "source"], "left").join(in_lang, "lang", "left")
    size = F.greatest(F.coalesce("held", F.lit(0)) + F.coalesce("terms", F.lit(0)), F.lit(1))
    groups = write_new(groups.select("lang", "source", size.alias("size"), "lang_size"), fresh_path(folder, "sources"))

    p, q = share(F.col("count"), F.col("size")), share(F.col("total"), F.col("lang_size"))
    terms = counts.join(groups, ["lang", "source"]).withColumns({"p": p, "q": q}).where("p > q")
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), surprise(F.col("p"), F.col("q")).alias("value"))

    sizes: dict[str, dict[str, int]] = {}
    for row in groups.collect():
        sizes.setdefault(row.lang, {})[row.source] = row["size"]
    other = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(other, "lang").where("source != item").join(_pairs(kept, sizes), ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the wording of every stored source diverges from its language and its other sources."""
    return divergence(spark.read.parquet(table_path(folder, "documents")))
