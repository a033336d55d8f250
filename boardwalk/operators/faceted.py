"""TF-IDF search in which every facet choice has an index of its own.

Terms are first counted per facet cell (flags, and the company if a query names it).
The cells that a facet choice accepts add up to its document frequencies.  Postings
then meet the vocabulary of each choice they pass in blocks.  Their terms are counted
and weighted there beside the text, and only weights of terms that a query of the
choice asks for are moved on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwalk.functions.terms import terms, tokens
from boardwalk.operators import facets, tfidf
from boardwalk.plans.storage import fresh_path, write_new
from boardwalk.session import new_work_dir, ship_with_tasks

# Parts in which the terms of one choice are ranked before its vocabulary is cut.
RANKED_PARTS = 64
# Postings of one choice that are weighted in one task.
BLOCK = 5_000

# Task code of this module travels with the task, so executors need not have
# the package installed.
ship_with_tasks(__name__)


def _vocabularies(stats: DataFrame, sizes: DataFrame, min_df: int, max_features: int) -> DataFrame:
    """``choice, term, idf``: the most frequent terms of each choice's own corpus.

    The terms of one choice are first cut in parts, so no task sorts them all.
    """
    ranked = lambda *part: F.row_number().over(Window.partitionBy("choice", *part).orderBy(F.desc("cf"), "term"))
    part = F.pmod(F.xxhash64("term"), F.lit(RANKED_PARTS))
    kept = stats.where(F.col("df") >= min_df).withColumn("part", part)
    kept = kept.withColumn("place", ranked("part")).where(F.col("place") <= max_features)
    kept = kept.withColumn("place", ranked()).where(F.col("place") <= max_features)
    idf = F.log((F.lit(1.0) + F.col("n_docs")) / (F.col("df") + 1.0)) + 1.0
    return kept.join(sizes, "choice").select("choice", "term", idf.alias("idf"))


def _weigh_block(held: pa.Table, known: pa.Table) -> pa.Table:
    """Weights of the asked terms in a block of postings, by the vocabulary of their choice."""
    vocabulary, idf = known.column("term").combine_chunks(), known.column("idf").to_numpy()
    asked = known.column("asked").to_numpy()
    found = [pa.table({"job_key": pa.array([], pa.string()), "term": pa.array([], pa.string()), "weight": pa.array([], pa.float64())})]
    for at in range(0, held.num_rows if len(vocabulary) else 0, tfidf.COUNTED):
        part = held.slice(at, tfidf.COUNTED).combine_chunks()
        words = pc.split_pattern(part.column("words").combine_chunks(), " ")
        texts = pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1), pa.int32()), words)
        document, distinct, term, count = tfidf.counted(texts)
        document, term, _, weight, place = tfidf.weigh(document, distinct, term, count, vocabulary, idf)
        kept = np.flatnonzero(asked[place])
        names = pc.binary_join_element_wise(known.column("choice")[0].cast(pa.string()), distinct, " ").take(pa.array(term[kept]))
        found.append(pa.table({"job_key": part.column("job_key").combine_chunks().take(pa.array(document[kept])), "term": names, "weight": weight[kept]}))
    return pa.concat_tables(found)


def _weights(members: DataFrame, vocabulary: DataFrame, sizes: DataFrame) -> DataFrame:
    """``job_key, term, weight``: terms are named by number of the choice and term."""
    parts = F.broadcast(sizes.select("choice", F.ceil(F.col("n_docs") / BLOCK).cast("int").alias("parts")))
    held = members.join(parts, "choice").select("choice", "job_key", F.array_join(tokens(F.col("job_text")), " ").alias("words"),
                                                F.pmod(F.xxhash64("job_key"), F.col("parts")).cast("int").alias("part"))
    known = vocabulary.join(parts, "choice").select("choice", "term", "idf", "asked", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return held.groupBy("choice", "part").cogroup(known.groupBy("choice", "part")).applyInArrow(
        _weigh_block, "job_key string, term string, weight double")


def search(view: DataFrame, queries: DataFrame, min_df: int = tfidf.MIN_DF,
           max_features: int = tfidf.MAX_FEATURES) -> DataFrame:
    """``query_id, rank, job_key, score``: each query's best postings among those passing its facets.

    ``view`` holds normalised postings, ``queries`` texts with facets and ``k``.
    Postings that share no term with the query fill its list at score 0, so it
    has ``min(k, passing postings)`` rows.
    """
    folder = new_work_dir(view.sparkSession, "faceted-search")
    docs = write_new(facets.with_flags(view.where("job_text != ''"), "job_key", "job_text"), fresh_path(folder, "corpus"))
    queries = queries.withColumn("facets", facets.facet_choice())
    # Choices go by number, as their number stands beside every weight.
    choices = write_new(queries.dropDuplicates(["facets"]).select(
        "facets", "us_only", "role_family", "company", F.monotonically_increasing_id().alias("choice")), fresh_path(folder, "choices"))
    queries = queries.join(choices.select("facets", "choice"), "facets")

    passing = facets.passing(choices, docs, docs.drop("company_name"), "choice")
    members = write_new(passing.select("choice", "job_key"), fresh_path(folder, "members"))
    sizes = members.groupBy("choice").agg(F.count("*").alias("n_docs"))

    named = choices.select(F.col("company").alias("company_name"), F.lit(True).alias("named")).distinct()
    cell = F.struct(F.when(F.col("named"), F.col("company_name")).alias("company_name"), *facets.FLAGS)
    texts = docs.join(F.broadcast(named), "company_name", "left").select(cell.alias("cell"), F.array("job_text").alias("texts"))
    cells = tfidf.document_counts(texts, "cell", ()).groupBy("cell", "term").agg(F.count("*").alias("df"), F.sum("count").alias("cf"))
    by_company = write_new(cells.select("cell.*", "term", "df", "cf"), fresh_path(folder, "cells"))
    overall = by_company.groupBy(*facets.FLAGS, "term").agg(F.sum("df").alias("df"), F.sum("cf").alias("cf"))
    stats = facets.passing(choices, by_company, overall, "choice").groupBy("choice", "term").agg(
        F.sum("df").alias("df"), F.sum("cf").alias("cf"))
    vocabulary = write_new(_vocabularies(stats, sizes, min_df, max_features), fresh_path(folder, "vocabulary"))

    weight = F.col("count") * F.col("idf")
    asked = queries.select("query_id", "choice", F.explode(terms(F.col("text"))).alias("term"))
    asked = asked.groupBy("query_id", "choice", "term").agg(F.count("*").alias("count")).join(vocabulary, ["choice", "term"])
    length = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("query_id")))
    asked = write_new(asked.select("query_id", "choice", "term", (weight / length).alias("weight")), fresh_path(folder, "asked"))

    marked = vocabulary.join(asked.select("choice", "term", F.lit(True).alias("asked")).distinct(), ["choice", "term"], "left")
    weights = _weights(passing, marked.withColumn("asked", F.coalesce("asked", F.lit(False))), sizes)
    depth = F.coalesce(F.col("k"), F.lit(tfidf.DEFAULT_K))
    deepest = queries.agg(F.max(depth)).first()[0] or 0
    # A query only meets the weights of its own choice, as terms are named by it.
    index = tfidf.TfidfIndex(vocabulary, weights, docs.select("job_key"))
    scores = tfidf.scores(index, asked.select("query_id", F.concat_ws(" ", "choice", "term").alias("term"), "weight"), most=max(deepest, 1))

    first = members.withColumn("place", F.row_number().over(Window.partitionBy("choice").orderBy("job_key"))).where(
        F.col("place") <= deepest)
    unscored = queries.select("query_id", "choice", depth.alias("k")).join(first, "choice").where("place <= k").select(
        "query_id", "job_key", F.lit(0.0).alias("score"))
    found = scores.unionByName(unscored).groupBy("query_id", "job_key").agg(F.max("score").alias("score"))
    return tfidf.top_k(found, queries, "job_key")
