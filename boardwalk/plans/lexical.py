"""Lexical (TF-IDF) index and search jobs over the stored US postings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk.operators import faceted, facets, normalize, ranking, tfidf
from boardwalk.operators.sequence import global_rank
from boardwalk.session import new_work_dir
from boardwalk.sources.tables import Tables

# The index covers non-empty US postings of all roles and companies; search
# never changes these facets.
INDEX_FACETS = {"us_only": True, "role_family": facets.ALL, "company": facets.ALL}


def corpus_from_store(store: DataFrame) -> DataFrame:
    v = normalize.posting_view(store)
    return v.where((F.col("job_text") != "") & facets.facet_predicate(**INDEX_FACETS)).select(
        "job_key", "job_text")


def tfidf_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings the lexical index covers: non-empty text, US only."""
    return corpus_from_store(Tables(spark, tables_dir).job_store)


def tfidf_terms(spark: SparkSession, tables_dir: str, stop_words: Sequence[str] = ()) -> DataFrame:
    """Unigram and bigram counts per corpus posting."""
    return tfidf.term_counts(tfidf_corpus(spark, tables_dir), stop_words=stop_words)


def build(spark: SparkSession, tables_dir: str, stop_words: Sequence[str] = ()) -> tfidf.TfidfIndex:
    return tfidf.build_index(tfidf_corpus(spark, tables_dir), stop_words=stop_words)


def tfidf_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index vocabulary: df >= 2, then the 60,000 highest total counts."""
    return build(spark, tables_dir).vocabulary.select("term", "df", "cf")


def tfidf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed idf of every vocabulary term."""
    return build(spark, tables_dir).vocabulary.select("term", "df", "idf")


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length TF-IDF vector of each corpus posting."""
    return build(spark, tables_dir).weights.select("job_key", "term", "weight")


def build_tfidf_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, write (vocabulary, weights, keys) and return the written weights."""
    folder = out_dir or new_work_dir(spark, "tfidf-index")
    tfidf.save_index(build(spark, tables_dir), folder)
    return tfidf.load_index(spark, folder).weights.select("job_key", "term", "count", "weight")


def tfidf_index_io(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the index as three tables, reload it and return the reloaded vocabulary."""
    folder = out_dir or new_work_dir(spark, "tfidf-index")
    tfidf.save_index(build(spark, tables_dir), folder)
    return tfidf.load_index(spark, folder).vocabulary.select("term", "df", "cf", "idf")


def tfidf_query_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length TF-IDF vector of each search query over the frozen vocabulary."""
    index = build(spark, tables_dir)
    return tfidf.query_vectors(index, Tables(spark, tables_dir).search_queries)


def tfidf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine of every (query, posting) pair sharing a term."""
    index = build(spark, tables_dir)
    qv = tfidf.query_vectors(index, Tables(spark, tables_dir).search_queries)
    return tfidf.scores(index, qv)


def ranked_with(index: tfidf.TfidfIndex, queries: DataFrame) -> DataFrame:
    """Top k indexed postings per query, zero scores included."""
    most = queries.agg(F.max(F.coalesce("k", F.lit(tfidf.DEFAULT_K)))).first()[0] or 1
    scored = tfidf.scores(index, tfidf.query_vectors(index, queries), most=max(most, 1))
    return tfidf.top_k(scored, queries, index.id_col, pad_ids=index.keys)


def search_with(index: tfidf.TfidfIndex, queries: DataFrame, store: DataFrame) -> DataFrame:
    """``ranked_with``, with the metadata of the stored postings."""
    return ranked_output(ranking.hydrate(ranked_with(index, queries), store))


def ranked_output(df: DataFrame) -> DataFrame:
    return df.select("query_id", "rank", "job_key", "company_name", "title", "primary_location",
                     F.col("score").cast("double").alias("score"))


def tfidf_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each search query, the k best US postings by TF-IDF cosine."""
    t = Tables(spark, tables_dir)
    return search_with(build(spark, tables_dir), t.search_queries, t.job_store)


def faceted_tfidf_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each search query, the k best postings within its own facets, by an index over just those."""
    t = Tables(spark, tables_dir)
    ranked = faceted.search(normalize.posting_view(t.job_store), t.search_queries)
    return ranked_output(ranking.hydrate(ranked, t.job_store))


def hydrate_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash-reset requests as a ranked key list (by reset id), hydrated with metadata."""
    t = Tables(spark, tables_dir)
    hits = global_rank(t.hash_resets.select("reset_id", "job_key"), ["reset_id"]).select("rank", "job_key")
    return ranking.hydrate(hits, t.job_store).select("rank", "job_key", "company_name", "title",
                                                     "primary_location")


def approx_term_frequencies(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Terms in at least ``min_share`` of indexed postings, with document counts.

    Each posting contributes its distinct terms once; the count per term is a
    partial aggregation, so only per-partition term counts are shuffled (not
    the posting text), and the threshold drops all rarer terms.
    """
    from boardwalk.functions.terms import terms

    corpus = tfidf_corpus(spark, tables_dir)
    n = corpus.count()
    per_doc = corpus.select(F.explode(F.array_distinct(terms(F.col("job_text")))).alias("term"))
    df = per_doc.groupBy("term").agg(F.count("*").alias("df_estimate"))
    return df.where(F.col("df_estimate") >= F.lit(min_share * n))
