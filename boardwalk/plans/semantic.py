"""Dense retrieval jobs: embedding runs, vectors, semantic search and comparisons."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from boardwalk.functions import encoders, vectors
from boardwalk.operators import dense, facets, families, latent, normalize, ranking, topics, vector_index
from boardwalk.operators.tfidf import DEFAULT_K
from boardwalk.plans import lexical
from boardwalk.plans import vectors as run_vectors
from boardwalk.plans.storage import fresh_path, write_new
from boardwalk.session import new_work_dir
from boardwalk.sources.tables import Tables

RESULT_COLUMNS = ["query_id", "rank", "job_key", "company_name", "title", "primary_location", "score"]


def _run_view(store: DataFrame, embeddings: DataFrame, run_id: str) -> DataFrame:
    """Posting view restricted to the keys that have a vector in the run."""
    keys = embeddings.where(F.col("embedding_run_id") == F.lit(run_id)).select("job_key")
    return normalize.posting_view(store.join(keys, "job_key", "left_semi"))


def _nearest(spark: SparkSession, runs: DataFrame, embeddings: DataFrame, store: DataFrame, queries: DataFrame,
             query_vectors: DataFrame, approximate: bool = False) -> DataFrame:
    """Ranked keys per query in the latest run, facets applied before ranking."""
    run = dense.require_latest_run(runs)
    found = dense.run_candidates(embeddings, _run_view(store, embeddings, run.embedding_run_id),
                                 run.embedding_run_id, run.dim)
    asked = dense.query_inputs(queries, query_vectors, run.model_name, run.dim).withColumnRenamed("query_id", "query")
    ranked = vector_index.nearest(facets.with_flags(found, "job_key", "embedding"), asked, approximate)
    return ranked.withColumnRenamed("query", "query_id")


def semantic_search_with(spark: SparkSession, runs: DataFrame, embeddings: DataFrame, store: DataFrame,
                         queries: DataFrame, query_vectors: DataFrame) -> DataFrame:
    """Exact top k per query in the latest run, with metadata."""
    ranked = _nearest(spark, runs, embeddings, store, queries, query_vectors)
    return ranking.hydrate(ranked, store).select(*RESULT_COLUMNS)


def semantic_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each search query, the top k postings of the latest run by cosine, after its facets."""
    t = Tables(spark, tables_dir)
    return semantic_search_with(spark, t.embedding_runs, t.job_embeddings, t.job_store, t.search_queries,
                                t.query_vectors)


def approx_semantic_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Semantic search through a vector index, which reads only the closest lists of each query.

    On average at least 90% of the exact lists' postings are found.
    """
    t = Tables(spark, tables_dir)
    return _nearest(spark, t.embedding_runs, t.job_embeddings, t.job_store, t.search_queries, t.query_vectors, True)


def _usable_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest run's vectors that have its width and a direction, with posting metadata."""
    return join_run_embeddings(spark, tables_dir).where((F.size("embedding") == F.col("dim")) & ~vectors.is_zero(F.col("embedding")))


def similar_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 postings most similar to each embedded posting, by the latest run's vectors."""
    found = _usable_vectors(spark, tables_dir).select("job_key", "embedding")
    return vector_index.similar(write_new(found, new_work_dir(spark, "vectors")))


def suggest_role_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each role family is for each embedded posting, and which ones its title does not tell."""
    return families.suggest(_usable_vectors(spark, tables_dir).select("job_key", "title", "embedding"))


def posting_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic of each embedded posting, by the latest run's vectors."""
    return topics.topics(_usable_vectors(spark, tables_dir).select("job_key", "title", "embedding"))


def compare_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each query's lexical list, semantic list or both, as its mode asks; no fusion."""
    t = Tables(spark, tables_dir)
    q = t.search_queries
    lex_q = q.where(F.col("mode").isin("tfidf", "both"))
    sem_q = q.where(F.col("mode").isin("semantic", "both"))
    lex = lexical.search_with(lexical.build(spark, tables_dir), lex_q, t.job_store)
    sem = semantic_search_with(spark, t.embedding_runs, t.job_embeddings, t.job_store, sem_q, t.query_vectors)
    cols = ["query_id", "ranker", "rank", "job_key", "company_name", "title", "primary_location", "score"]
    return lex.withColumn("ranker", F.lit("tfidf")).select(*cols).unionByName(
        sem.withColumn("ranker", F.lit("semantic")).select(*cols))


def ranker_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per query, how far the lexical and semantic top-k key sets agree."""
    t = Tables(spark, tables_dir)
    q = t.search_queries
    lex = lexical.search_with(lexical.build(spark, tables_dir), q, t.job_store).select(
        "query_id", "job_key", F.lit(True).alias("in_l"))
    sem = semantic_search_with(spark, t.embedding_runs, t.job_embeddings, t.job_store, q,
                               t.query_vectors).select("query_id", "job_key", F.lit(True).alias("in_s"))
    both = lex.join(sem, ["query_id", "job_key"], "full_outer")
    per_q = both.groupBy("query_id").agg(
        F.count_if(F.col("in_l").isNotNull()).alias("n_lexical"),
        F.count_if(F.col("in_s").isNotNull()).alias("n_semantic"),
        F.count_if(F.col("in_l").isNotNull() & F.col("in_s").isNotNull()).alias("n_both"),
        F.count("*").alias("n_union"),
    )
    out = q.select("query_id").join(per_q, "query_id", "left")
    return out.select(
        "query_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_lexical", "n_semantic", "n_both")],
        F.when(F.coalesce("n_union", F.lit(0)) > 0, F.col("n_both") / F.col("n_union")).cast("double")
        .alias("jaccard"),
    )


def cosine_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine of every vector of the latest run with every query vector of its model and width."""
    t = Tables(spark, tables_dir)
    run = dense.latest_run(t.embedding_runs)
    if run is None:
        return spark.createDataFrame([], dense.SCORE_SCHEMA)
    vecs = t.job_embeddings.where(F.col("embedding_run_id") == F.lit(run.embedding_run_id)).where(
        F.size("embedding") == F.lit(run.dim)).dropDuplicates(["job_key", "embedding_run_id"])
    qv = t.query_vectors.where((F.col("model_name") == F.lit(run.model_name))
                               & (F.size("embedding") == F.lit(run.dim))).dropDuplicates(["model_name", "query_id"])
    return dense.pair_scores(vecs, qv)


def join_run_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of the latest run with posting metadata; vectors of missing postings dropped."""
    t = Tables(spark, tables_dir)
    run = dense.latest_run(t.embedding_runs)
    if run is None:
        return spark.createDataFrame([], "job_key string, embedding_run_id string, dim int, "
                                         "embedding array<float>, company_name string, title string, "
                                         "primary_location string, is_us boolean")
    vecs = t.job_embeddings.where(F.col("embedding_run_id") == F.lit(run.embedding_run_id)).dropDuplicates(
        ["job_key", "embedding_run_id"])
    meta = _run_view(t.job_store, t.job_embeddings, run.embedding_run_id).select(
        "job_key", "company_name", "title", "primary_location", "is_us")
    return vecs.join(meta, "job_key").select(
        "job_key", "embedding_run_id", F.lit(run.dim).cast("int").alias("dim"), "embedding",
        "company_name", "title", "primary_location", "is_us")


def embedding_run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: vectors, zero vectors, off-width vectors, orphans, coverage, latest flag."""
    t = Tables(spark, tables_dir)
    runs = t.embedding_runs
    latest = dense.latest_run(runs)
    store_keys = t.job_store.select("job_key", F.lit(True).alias("stored"))
    n_text = normalize.posting_view(t.job_store).where(F.col("job_text") != "").count()
    vecs = t.job_embeddings.join(F.broadcast(runs.select("embedding_run_id", "dim")), "embedding_run_id", "left")
    vecs = vecs.join(store_keys, "job_key", "left")
    per_run = vecs.groupBy("embedding_run_id").agg(
        F.count("*").alias("n_vectors"),
        F.count_if(vectors.is_zero(F.col("embedding"))).alias("n_zero"),
        F.count_if(F.size("embedding") != F.col("dim")).alias("n_off_width"),
        F.count_if(F.col("stored").isNull()).alias("n_orphan"),
    )
    out = runs.join(per_run, "embedding_run_id", "left")
    counts = ["n_vectors", "n_zero", "n_off_width", "n_orphan"]
    return out.select(
        "embedding_run_id", "model_name", "dim",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        (F.coalesce("n_vectors", F.lit(0)) / F.lit(float(n_text)) if n_text else F.lit(None)).cast("double")
        .alias("coverage"),
        (F.col("embedding_run_id") == F.lit(latest.embedding_run_id if latest else None)).alias("is_latest"),
    )


def backlog(view: DataFrame, run: Row, run_vectors: DataFrame) -> DataFrame:
    """Postings with text that need a vector in ``run``, with the first ``reason`` and their text."""
    cands = view.where(F.col("job_text") != "").select("job_key", "job_text", "last_seen_at")
    vecs = run_vectors.where(F.col("embedding_run_id") == F.lit(run.embedding_run_id)).dropDuplicates(
        ["job_key", "embedding_run_id"]).select("job_key", "embedding", F.col("created_at").alias("vec_at"))
    reason = (
        F.when(F.col("embedding").isNull(), F.lit("missing"))
        .when(vectors.is_zero(F.col("embedding")), F.lit("zero"))
        .when(F.size("embedding") != F.lit(run.dim), F.lit("width"))
        .when(F.col("last_seen_at") > F.col("vec_at"), F.lit("stale"))
    )
    return cands.join(vecs, "job_key", "left").select("job_key", "job_text", reason.alias("reason")).where("reason is not null")


def embedding_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings with text that need a vector in the latest run, with the first reason."""
    t = Tables(spark, tables_dir)
    run = dense.require_latest_run(t.embedding_runs)
    return backlog(normalize.posting_view(t.job_store), run, t.job_embeddings).select("job_key", "reason")


def refresh_run(spark: SparkSession, view: DataFrame, run: Row, folder: str, created_at: datetime) -> DataFrame:
    """Encode the backlog of ``run``, merge it into the vector table at ``folder``, and compare coverage.

    Only postings of the backlog are encoded, and only the run's partition is
    rewritten.  One row each for ``stage`` before and after: the run's vectors,
    its backlog by reason, and vectors per posting with text.
    """
    work = new_work_dir(spark, "refresh")
    view = write_new(view.where("job_text != ''").select("job_key", "job_text", "last_seen_at"), fresh_path(work, "postings"))
    waiting = write_new(backlog(view, run, run_vectors.read_vector_table(spark, folder)), fresh_path(work, "backlog"))

    def described(stage: str, missing: DataFrame) -> DataFrame:
        n = run_vectors.read_vector_table(spark, folder).where(F.col("embedding_run_id") == run.embedding_run_id).count()
        counts = missing.agg(*[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in ("missing", "zero", "width", "stale")])
        share = F.try_divide(F.lit(float(n)), F.lit(view.count()))
        row = counts.select(F.lit(stage).alias("stage"), F.lit(n).cast("long").alias("n_vectors"), "*", share.alias("coverage"))
        return write_new(row, fresh_path(work, stage))

    before = described("before", waiting)
    batch = embed_texts_with(waiting, run.model_name).select("job_key", "embedding")
    run_vectors.upsert_run(spark, folder, batch, run.embedding_run_id, run.model_name, created_at)
    return before.unionByName(described("after", backlog(view, run, run_vectors.read_vector_table(spark, folder))))


def stale_embedding_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            created_at: datetime = datetime(2024, 12, 20, tzinfo=timezone.utc)) -> DataFrame:
    """Bring the latest run up to date, in a copy of the vector table; its coverage before and after."""
    t = Tables(spark, tables_dir)
    run = dense.require_latest_run(t.embedding_runs)
    folder = os.path.join(out_dir or new_work_dir(spark, "refreshed"), "job_embeddings")
    run_vectors.copy_vector_table(t.job_embeddings.dropDuplicates(["job_key", "embedding_run_id"]), folder)
    return refresh_run(spark, normalize.posting_view(t.job_store), run, folder, created_at)


def text_semantic_search(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each search text, the closest postings by an encoder learnt from the postings themselves.

    The postings' vectors are written first, then their run is registered.  The
    queries are encoded by the model that the run names.
    """
    t = Tables(spark, tables_dir)
    folder = out_dir or new_work_dir(spark, "text-search")
    view = write_new(normalize.posting_view(t.job_store).where("job_text != ''").select(
        "job_key", "job_text", "company_name", "title", "primary_location", "is_us"), os.path.join(folder, "postings"))
    model = f"latent-{uuid.uuid4().hex[:12]}"
    encoder = latent.fit(view.select("job_text"), "job_text")
    encoder.write().save(os.path.join(folder, "models", model))
    runs, _ = run_vectors.register_embedding_run(
        spark, t.embedding_runs, latent.encode(encoder, view, "job_text"), str(uuid.uuid4()), model, latent.width(encoder),
        datetime.now(timezone.utc), os.path.join(folder, "job_embeddings"), os.path.join(folder, "embedding_runs"))

    run = dense.require_latest_run(runs.where(F.col("model_name") == model))
    encoder = latent.load(os.path.join(folder, "models", run.model_name))
    queries = t.search_queries.withColumn("k", F.coalesce("k", F.lit(DEFAULT_K))).withColumnRenamed("query_id", "query")
    asked = latent.encode(encoder, queries, "text").select("query", "embedding", "us_only", "role_family", "company", "k")
    found = spark.read.parquet(os.path.join(folder, "job_embeddings")).where(F.col("embedding_run_id") == run.embedding_run_id)
    candidates = facets.with_flags(found.select("job_key", "embedding").join(view, "job_key"), "job_key", "embedding")
    ranked = vector_index.nearest(candidates, asked).withColumnRenamed("query", "query_id")
    return ranked.join(view, "job_key").select(*RESULT_COLUMNS)


def embed_texts_with(texts: DataFrame, model_name: str, text_col: str = "job_text",
                     batch_size: int = 64) -> DataFrame:
    """Encode a text column in batches into unit-length float vectors."""
    enc = encoders.encode_udf(model_name, batch_size)
    return texts.select("*", enc(F.col(text_col)).alias("embedding"))


def embed_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of every posting with text, by the latest run's model."""
    t = Tables(spark, tables_dir)
    run = dense.require_latest_run(t.embedding_runs)
    corpus = normalize.posting_view(t.job_store).where(F.col("job_text") != "").select("job_key", "job_text")
    return embed_texts_with(corpus, run.model_name).select(
        "job_key", F.lit(run.model_name).alias("model_name"), "embedding")


def embed_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search query encoded with the latest run's model, components rounded to 8 decimals."""
    t = Tables(spark, tables_dir)
    run = dense.require_latest_run(t.embedding_runs)
    q = t.search_queries.select("query_id", F.coalesce("text", F.lit("")).alias("text"))
    enc = embed_texts_with(q, run.model_name, "text")
    return enc.select("query_id", F.lit(run.model_name).alias("model_name"),
                      F.transform("embedding", lambda x: F.round(x.cast("double"), 8)).alias("embedding"))


def embed_corpus_with(spark: SparkSession, store: DataFrame, runs: DataFrame, model_name: str,
                      work_dir: str, run_id: str | None = None, created_at: datetime | None = None):
    """Embed every posting with text under a new run: vectors first, run row last.

    Returns ``(vectors, runs)`` as read back from ``work_dir``.
    """
    run_id = run_id or str(uuid.uuid4())
    created_at = created_at or datetime.now(timezone.utc)
    dim = encoders.model_dim(model_name)
    corpus = normalize.posting_view(store).where(F.col("job_text") != "").select("job_key", "job_text")
    vecs = embed_texts_with(corpus, model_name).select(
        "job_key", F.lit(run_id).alias("embedding_run_id"), F.lit(model_name).alias("model_name"),
        "embedding", F.lit(created_at).cast("timestamp").alias("created_at"))
    written = write_new(vecs, fresh_path(work_dir, "job_embeddings"), partition_by=["embedding_run_id"])
    row = spark.createDataFrame([(run_id, model_name, dim, created_at)],
                                "embedding_run_id string, model_name string, dim int, created_at timestamp")
    all_runs = write_new(runs.unionByName(row), fresh_path(work_dir, "embedding_runs"))
    return written, all_runs


def embed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed all postings with text under a new run of the latest model; return the new vectors."""
    t = Tables(spark, tables_dir)
    latest = dense.latest_run(t.embedding_runs)
    model = latest.model_name if latest else "textenc-mini-v2"
    vecs, _ = embed_corpus_with(spark, t.job_store, t.embedding_runs, model, new_work_dir(spark, "embed"))
    return vecs.select("job_key", "embedding_run_id", "model_name", "embedding", "created_at")


# SQL stating the expected result, for tests (DuckDB, tables registered as views by name).
COSINE_SCORES_SQL = """
WITH run AS (SELECT * FROM embedding_runs ORDER BY created_at DESC, embedding_run_id LIMIT 1),
v AS (
  SELECT DISTINCT e.job_key, CAST(e.embedding AS DOUBLE[]) AS a
  FROM job_embeddings e JOIN run ON e.embedding_run_id = run.embedding_run_id
  WHERE len(e.embedding) = run.dim
),
q AS (
  SELECT DISTINCT qv.query_id, CAST(qv.embedding AS DOUBLE[]) AS b
  FROM query_vectors qv JOIN run ON qv.model_name = run.model_name
  WHERE len(qv.embedding) = run.dim
)
SELECT q.query_id, v.job_key,
       CASE WHEN list_dot_product(v.a, v.a) = 0 OR list_dot_product(q.b, q.b) = 0 THEN NULL
            ELSE list_dot_product(v.a, q.b) / (sqrt(list_dot_product(v.a, v.a)) * sqrt(list_dot_product(q.b, q.b)))
       END AS score
FROM v CROSS JOIN q
"""
