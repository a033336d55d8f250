"""Score text quality with a sparse ensemble of rules.

Shallow trees over text statistics are grown on labelled documents.  Every path
from a root becomes a rule, a conjunction of thresholds.  A logistic regression
with a lasso penalty keeps few rules and weighs them.  The result is one column
expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk.llm import words as W
from boardwalk.plans.storage import fresh_path, write_new
from boardwalk.session import new_work_dir
from boardwalk.sources.tables import table_path

TREES, DEPTH, PENALTY, SEED = 12, 3, 0.001, 17
# One document in so many is held out from learning.
FOLDS = 5
CUT = 0.3

_ASCII = lambda text: np.isin(np.arange(256), list(text.encode()))
CLASSES = {
    "upper": _ASCII("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digits": _ASCII("0123456789"),
    "stops": _ASCII(".,;:?"),
    "marks": _ASCII("!"),
    "symbols": _ASCII("#*$%&|<>@^~=+_{}[]\\/"),
}
STATISTICS = ["words", "word_bytes", "distinct", "commonest", "lines", *CLASSES]


def _statistics(column: pa.Array) -> np.ndarray:
    """One row per text: the log of its words, then shares and means."""
    raw, offsets = W.utf8(column)
    words = W.find_words(column, lower=True)
    n, size = np.maximum(words.counts, 1), np.maximum(np.diff(offsets), 1)
    sums = lambda flags, bounds: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
    pairs = np.stack([words.rows().astype(np.uint64), W.hash_words(words)], 1)
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(pairs[order], axis=0) != 0).any(axis=1)
    at = np.flatnonzero(first)
    times, commonest = np.diff(np.append(at, len(order))), np.zeros(len(n))
    np.maximum.at(commonest, pairs[order][at, 0].astype(np.int64), times)
    out = [np.log1p(words.counts), sums(words.ends - words.starts, words.bounds) / n, sums(first, words.bounds) / n, commonest / n, sums(raw == 10, offsets) / n]
    return np.stack([*out, *(sums(table[raw], offsets) / size for table in CLASSES.values())], 1)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each text; null counts as empty."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.chunks(batches, "text"):
            columns = _statistics(batch.column("text")).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *STATISTICS])

    schema = ", ".join(["doc_id long", *(f"{s} double" for s in STATISTICS)])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measured, schema)


def tree_rules(tree: str) -> list[str]:
    """Every path of a tree, given as its printed form, as an SQL condition."""
    rules, path = [], []
    for line in tree.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, f"{STATISTICS[int(found[2])]} {found[3]} {float(found[4])!r}D")]
            rules.append(" AND ".join(c for _, c in path))
    return rules


def learn(labelled: DataFrame) -> Column:
    """The probability of ``quality`` 1 as an expression over the statistics.

    With labels of one kind, or none, it is their share, or a half.
    """
    counts = {r.quality: r["count"] for r in labelled.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return F.lit(float(max(counts, default=0.5)))
    assemble = lambda names, rows: VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("features", "quality")
    forest = RandomForestClassifier(labelCol="quality", numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(assemble(STATISTICS, labelled))
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
    if not rules:
        return F.lit(counts[1] / sum(counts.values()))
    names = [f"rule_{k}" for k in range(len(rules))]
    fired = labelled.select("quality", *[F.expr(rule).cast("double").alias(name) for rule, name in zip(rules, names)])
    lasso = LogisticRegression(labelCol="quality", elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(assemble(names, fired).cache())
    total = F.lit(float(lasso.intercept))
    for rule, weight in zip(rules, lasso.coefficients.toArray().tolist()):
        if weight:
            total += F.when(F.expr(rule), F.lit(weight)).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    Documents whose id hashes to a multiple of ``FOLDS`` are held out: their
    labels are never learnt from.  Rows of unlabelled documents are scored too.
    """
    folder = new_work_dir(docs.sparkSession, "quality-model")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(True))
    measured = write_new(text_statistics(docs).withColumn("held_out", held_out), fresh_path(folder, "statistics"))
    marks = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int"))
    labelled = write_new(measured.where("not held_out").join(marks, "doc_id"), fresh_path(folder, "labelled"))
    scored = measured.select("doc_id", "held_out", learn(labelled).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every stored document."""
    return score(*(spark.read.parquet(table_path(folder, t)) for t in ("documents", "labels")))
