"""Reject documents of low quality by counts and by n-gram likelihood, in column expressions only.

The likelihood test compares two multinomials over hashed n-grams: a trusted
target (documents that people marked as good) and the whole raw corpus.  An
n-gram is a whole word, or a word with the one before it.  A document's
log-likelihood ratio, divided by its length, must reach a fixed limit.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk.sources.tables import table_path

SPACES = " \t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
LEAST_WORDS = 10
MOST_REPEATED = 20  # per cent of words in repeated windows
WINDOW = 5
BUCKETS = 1 << 16
# Added to every bucket's count, so that words which few documents have say little.
SMOOTHING = 2
# Least mean log-likelihood ratio per word, in nats.
LIMIT = -0.5


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    trimmed = F.trim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of words that occurs twice or more.

    Repeated windows are neighbours once windows are sorted by hash.  Their
    places, sorted again, tell how many words they cover.
    """
    runs = lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - (window - 1), F.lit(0))), lambda w, i: F.xxhash64(w, *[F.get(h, i + k) for k in range(1, window)])
    )
    hashed = _let(F.transform(words, lambda w: F.xxhash64(w)), runs)

    def covered(hashes: Column) -> Column:
        def repeats(placed: Column) -> Column:
            same = lambda x, other: F.coalesce(F.get(placed, other)["hash"] == x["hash"], F.lit(False))
            return F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1))

        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        at = F.sort_array(F.transform(_let(placed, repeats), lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        step = lambda s, a: F.struct((s["n"] + a + window - F.greatest(a, s["end"])).alias("n"), (a + window).alias("end"))
        return F.aggregate(at, start, step, lambda s: s["n"])

    return _let(hashed, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _grams(words: Column) -> Column:
    """The buckets of all words, then those of all words with the one before, from -2^15 on."""
    bucket = lambda h: (h.bitwiseAND(BUCKETS - 1) - BUCKETS // 2).cast("short")
    pair = lambda h: F.transform(h, lambda x, i: bucket(F.xxhash64(F.get(h, i - 1), x)))
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.concat(F.transform(h, bucket), pair(h)))


def _split(docs: DataFrame) -> DataFrame:
    """Each whole row in ``row``, apart from what is measured on it.

    Words come out of a generator, as the optimizer would else copy the split
    into every place that uses them.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.struct("*").alias("row"), "doc_id", text.alias("text"), F.explode(F.array(words_of(text))).alias("words"))


def gram_weights(docs: DataFrame, trusted: DataFrame) -> Column:
    """The log-likelihood ratio of every bucket as one constant array.

    ``trusted`` lists the ``doc_id`` of target documents.  Without any, all
    ratios are zero.  It grows with the corpus, so it is never broadcast.
    """
    target = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(1))
    grams = _split(docs).select("doc_id", _grams(F.col("words")).alias("grams")).join(target.hint("merge"), "doc_id", "left")
    each = grams.select("trusted", F.explode("grams").alias("gram")).groupBy("gram")
    counts = {r.gram: (r.target, r.raw) for r in each.agg(F.count("trusted").alias("target"), F.count("*").alias("raw")).collect()}
    target_size, raw_size = (sum(c[k] for c in counts.values()) for k in (0, 1))
    ratios = [0.0] * BUCKETS
    if target_size:
        share = lambda n, size: log((n + SMOOTHING) / (size + SMOOTHING * BUCKETS))
        ratios = [share(t, target_size) - share(r, raw_size) for t, r in (counts.get(b, (0, 0)) for b in range(-BUCKETS // 2, BUCKETS // 2))]
    return F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The counts of every document, ``llr``, ``base_failed`` and ``kept``, with the whole row in ``row``.

    Null counts as empty, and empty texts fail.  Each row of ``docs`` gives a
    row, repeated ids too.
    """
    weights = gram_weights(docs, trusted)
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    counts = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        (F.size(F.split("text", SYMBOL, -1)) - 1).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.aggregate(_grams(F.col("words")), F.lit(0.0), lambda s, g: s + F.get(weights, g.cast("int") + BUCKETS // 2)).alias("total"),
    )
    measured = _split(docs).select("row", "doc_id", F.inline(F.array(counts)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    scored = measured.withColumn("llr", F.col("total") / F.greatest("n_words", F.lit(1))).drop("total").withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & (F.col("llr") >= LIMIT)
    return scored.withColumn("kept", kept).select(*[c for c in scored.columns if c != "llr"], "kept", "llr")


def _trusted(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "labels")).where("quality = 1").select("doc_id")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts and verdict of every stored document."""
    return judge(spark.read.parquet(table_path(folder, "documents")), _trusted(spark, folder)).drop("row")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that pass; the folder's labels name the trusted ones."""
    return judge(docs, _trusted(spark, folder)).where("kept").select("row.*")
